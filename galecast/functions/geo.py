"""Coordinates and distances as column arithmetic (no geometry library)."""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Mean Earth radius of the great-circle distance, in kilometres.
EARTH_RADIUS_KM = 6371.0
# Sphere radius of the Web Mercator projection (EPSG:3857), in metres.
MERCATOR_RADIUS_M = 6378137.0


def compass_to_degrees(text: Column, negative_letter: str) -> Column:
    """Signed degrees from compass text such as ``29.8N`` or ``93.3W``.

    The value is the first run of digits and dots; it is negative when the text
    holds ``negative_letter`` (``S`` for latitude, ``W`` for longitude, upper
    case only) or starts with a minus after blanks.  No range check.
    """
    digits = F.regexp_extract(text, r"[0-9.]+", 0)
    value = F.when(digits != "", digits.try_cast("double"))
    negative = text.contains(negative_letter) | text.rlike(r"^\s*-")
    return F.when(negative, -value).otherwise(value)


def haversine_km(lat1: Column, lon1: Column, lat2: Column, lon2: Column,
                 radius_km: float = EARTH_RADIUS_KM) -> Column:
    """Great-circle distance; ``h`` is capped at 1 so rounding never yields NaN.

    The cap uses ``when`` rather than ``least`` so that a null coordinate keeps
    the distance null.
    """
    p1, p2 = F.radians(lat1), F.radians(lat2)
    dlat = p2 - p1
    dlon = F.radians(lon2) - F.radians(lon1)
    h = F.pow(F.sin(dlat / 2), 2) + F.cos(p1) * F.cos(p2) * F.pow(F.sin(dlon / 2), 2)
    h = F.when(h > 1.0, F.lit(1.0)).otherwise(h)
    return 2 * radius_km * F.asin(F.sqrt(h))


def web_mercator_x(lon: Column) -> Column:
    return MERCATOR_RADIUS_M * F.radians(lon)


def web_mercator_y(lat: Column) -> Column:
    return MERCATOR_RADIUS_M * F.ln(F.tan(F.lit(math.pi / 4) + F.radians(lat) / 2))
