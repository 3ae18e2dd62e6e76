"""Weather display rules: category, day phase, label and Fahrenheit."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def weather_category(code: Column, ok: Column) -> Column:
    """Category of a weather code; unreadable observations are ``clear``."""
    cat = (F.when(code == 0, "clear")
           .when(code <= 3, "partly_cloudy")
           .when(code <= 48, "cloudy")
           .when(code <= 82, "rain")
           .when(code >= 95, "storm")
           .otherwise("cloudy"))
    return F.when(~F.coalesce(ok, F.lit(False)), F.lit("clear")).otherwise(cat)


def day_phase(ok: Column, is_day: Column, local_time: Column, sunrise: Column, sunset: Column,
              observed_at: Column, utc_offset_min: Column, window_min: int = 40) -> Column:
    """``dawn`` / ``dusk`` within ``window_min`` of sun times, else ``day`` / ``night``.

    Without sun times the day flag decides.  Unreadable observations fall back
    to the site's local hour: day from 06 to 19.
    """
    win = F.make_dt_interval(F.lit(0), F.lit(0), F.lit(window_min))
    by_flag = F.when(is_day == 1, "day").otherwise("night")
    with_sun = (F.when((local_time >= sunrise - win) & (local_time < sunrise + win), "dawn")
                .when((local_time >= sunset - win) & (local_time < sunset + win), "dusk")
                .otherwise(by_flag))
    readable = F.when(sunrise.isNull() | sunset.isNull(), by_flag).otherwise(with_sun)
    local_hour = F.hour(observed_at + F.make_dt_interval(F.lit(0), F.lit(0), F.coalesce(utc_offset_min, F.lit(0))))
    fallback = F.when((local_hour >= 6) & (local_hour <= 19), "day").otherwise("night")
    return F.when(F.coalesce(ok, F.lit(False)), readable).otherwise(fallback)


def weather_label(category: Column, phase: Column) -> Column:
    clear = (F.when(phase == "night", "Clear Night").when(phase == "dawn", "Sunrise")
             .when(phase == "dusk", "Sunset").otherwise("Clear"))
    return (F.when(category == "clear", clear).when(category == "partly_cloudy", "Partly Cloudy")
            .when(category == "cloudy", "Overcast").when(category == "rain", "Rain")
            .when(category == "storm", "Thunderstorm"))


def fahrenheit_whole(celsius: Column) -> Column:
    """Celsius to whole Fahrenheit, halves rounded up; null stays null."""
    return F.floor(celsius * 9 / 5 + 32 + 0.5).cast("int")
