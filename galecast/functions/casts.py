"""Lenient text-to-value conversions: malformed text gives null, never an error.

Sessions run with ANSI mode on, where a plain ``cast`` of bad text raises.
Each conversion first checks the text's shape with a regular expression and
then uses ``try_cast`` / ``try_to_date`` so out-of-range values are null too.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Whitespace as Python's str.strip() sees it (ASCII controls 0x1c-0x1f, NEL and
# the Unicode separators included), so trimmed fields match the source text.
_WS = r"[\s\x1c-\x1f\x85\p{Z}]"

_INT_RE = r"^[+-]?[0-9]+$"
_DOUBLE_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
_DECIMAL_RE = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"
_DATE_RE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"


# The characters Python's str.strip() removes, for the faster ``btrim``.
WHITESPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005"
                    "\u2006\u2007\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000")


def json_document(c: Column) -> Column:
    """The text if it is one JSON value with nothing after it, else null.

    JSON readers stop after the first value, so the text is read as a member
    that another one follows.
    """
    wrapped = F.concat(F.lit('{"text":'), c, F.lit(',"end":0}'))
    return F.when(F.json_object_keys(wrapped) == F.array(F.lit("text"), F.lit("end")), c)


def strip_ws(c: Column) -> Column:
    """Remove leading and trailing white space (Unicode aware)."""
    return F.btrim(c, F.lit(WHITESPACE_CHARS))


def as_int(c: Column) -> Column:
    """Optional sign and digits within int range, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(_INT_RE), t.try_cast("int"))


def as_double(c: Column) -> Column:
    """Optional sign, digits, optional fraction and exponent, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(_DOUBLE_RE), t.try_cast("double"))


def is_decimal_text(c: Column) -> Column:
    """True when the text is a plain decimal number (no exponent)."""
    return F.coalesce(strip_ws(c).rlike(_DECIMAL_RE), F.lit(False))


def as_decimal_double(c: Column) -> Column:
    """Plain decimal text as a double, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(_DECIMAL_RE), t.try_cast("double"))


def as_date(c: Column) -> Column:
    """A valid ``yyyy-MM-dd`` date, else null."""
    t = strip_ws(c)
    return F.when(t.rlike(_DATE_RE), F.try_to_date(t, "yyyy-MM-dd"))
