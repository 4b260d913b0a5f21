"""String helpers for normalizing and formatting names and assessment ids."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    concat,
    lit,
    lower,
    nullif,
    regexp_like,
    regexp_replace,
)

# The characters with Unicode's White_Space property.
WHITESPACE = (
    "\t\n\v\f\r \x85\xa0\u1680\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007"
    "\u2008\u2009\u200a\u2028\u2029\u202f\u205f\u3000"
)


def strip(value: Column | str) -> Column:
    """Trim leading and trailing whitespace, including tabs and non-breaking spaces."""
    return btrim(value, lit(WHITESPACE))


def is_blank(value: Column | str) -> Column:
    """Return true for null, empty or whitespace-only strings."""
    return ~coalesce(regexp_like(value, lit(r"\P{IsWhite_Space}")), lit(False))


def normalize_name(value: Column | str) -> Column:
    """Trim and lowercase a manually entered name for matching; return null if it is blank."""
    return nullif(lower(strip(value)), lit(""))


def display_name(preferred: Column | str, legal: Column | str) -> Column:
    """Return the student's preferred name, falling back to the legal name if it is blank."""
    return coalesce(nullif(strip(preferred), lit("")), strip(legal))


def full_name(last: Column | str, first: Column | str) -> Column:
    """Format a name as ``Last, First``; return null if either part is null."""
    return concat(last, lit(", "), first)


def normalize_id(value: Column | str) -> Column:
    """Strip spreadsheet formatting from numeric ids (``007.0`` to ``7``); leave others as is."""
    return regexp_replace(value, r"^0*(0|[1-9]\d*)(?:\.0)?\z", "$1")
