"""Column expressions: built-in Spark functions only, so they stay in codegen."""

from galecast.functions.casts import as_date, as_decimal_double, as_double, as_int, is_decimal_text, strip_ws
from galecast.functions.geo import EARTH_RADIUS_KM, MERCATOR_RADIUS_M, compass_to_degrees, haversine_km, web_mercator_x, web_mercator_y
from galecast.functions.text import storm_name_from_title
from galecast.functions.timefmt import compact_timestamp, feed_timestamp, iso_utc, pad_time_field, week_start
from galecast.functions.weather import day_phase, fahrenheit_whole, weather_category, weather_label

__all__ = [
    "EARTH_RADIUS_KM", "MERCATOR_RADIUS_M", "as_date", "as_decimal_double", "as_double", "as_int",
    "compact_timestamp", "compass_to_degrees", "day_phase", "fahrenheit_whole", "feed_timestamp",
    "haversine_km", "is_decimal_text", "iso_utc", "pad_time_field", "storm_name_from_title", "strip_ws",
    "weather_category", "weather_label", "web_mercator_x", "web_mercator_y", "week_start",
]
