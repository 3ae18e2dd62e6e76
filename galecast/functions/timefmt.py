"""Timestamp parsing and formatting for the feeds (session time zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# English month abbreviations of RSS dates, in calendar order.
MONTH_ABBREVIATIONS = ["JAN", "FEB", "MAR", "APR", "MAY", "JUN", "JUL", "AUG", "SEP", "OCT", "NOV", "DEC"]

_FEED_RE = r"^(?:[A-Za-z]+, )?([0-9]{1,2}) ([A-Za-z]{3}) ([0-9]{4}) ([0-9]{2}):([0-9]{2}):([0-9]{2}) GMT$"


def feed_timestamp(text: Column) -> Column:
    """Instant of an RSS date ``[Www, ]d MMM yyyy HH:mm:ss GMT``; null otherwise.

    The weekday is optional and not checked.  The parts are rebuilt as an ISO
    text and parsed with ``try_to_timestamp`` so invalid dates become null.
    """
    def g(i: int) -> Column:
        return F.regexp_extract(text, _FEED_RE, i)

    month = F.array_position(F.array(*[F.lit(m) for m in MONTH_ABBREVIATIONS]), F.upper(g(2)))
    iso = F.concat_ws("-", g(3), F.lpad(month.cast("string"), 2, "0"), F.lpad(g(1), 2, "0"))
    iso = F.concat(iso, F.lit(" "), g(4), F.lit(":"), g(5), F.lit(":"), g(6))
    ok = text.rlike(_FEED_RE) & (month > 0)
    return F.when(ok, F.try_to_timestamp(iso, F.lit("yyyy-MM-dd HH:mm:ss")))


def pad_time_field(time_field: Column) -> Column:
    """Left-pad an ``HHMM`` time with zeros to 4 characters; longer text is kept."""
    return F.when(F.length(time_field) >= 4, time_field).otherwise(F.lpad(time_field, 4, "0"))


def compact_timestamp(text: Column) -> Column:
    """Instant of ``yyyyMMdd HHmm`` (dates back to 1851); null for other text."""
    return F.when(text.rlike(r"^[0-9]{8} [0-9]{4}$"), F.try_to_timestamp(text, F.lit("yyyyMMdd HHmm")))


def week_start(ts: Column) -> Column:
    """Monday on or before the instant (UTC), as a date."""
    return F.date_trunc("week", ts).cast("date")


def iso_utc(ts: Column) -> Column:
    """ISO-8601 UTC text; ``.ffffff`` only when the microseconds are not zero."""
    base = F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss")
    frac = F.date_format(ts, "SSSSSS")
    return F.when(ts.isNotNull(), F.concat(base, F.when(frac != "000000", F.concat(F.lit("."), frac)).otherwise(F.lit("")),
                                           F.lit("+00:00")))
