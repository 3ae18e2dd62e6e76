"""Text helpers for advisory titles."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_WS_RUN = r"[\s\x1c-\x1f\x85\p{Z}]+"


def storm_name_from_title(title: Column, marker: str = "ADVISORY") -> Column:
    """Upper-cased token just before the first token equal to ``marker``.

    The title is upper-cased and split on runs of white space.  The result is
    ``''`` when the marker is absent or is the first token, so
    ``Tropical Storm Ana Public Advisory 3`` gives ``PUBLIC``.
    """
    tokens = F.filter(F.split(F.upper(F.coalesce(title, F.lit(""))), _WS_RUN), lambda t: t != "")
    pos = F.array_position(tokens, marker)
    return F.when(pos > 1, F.element_at(tokens, (pos - 1).cast("int"))).otherwise(F.lit(""))
