"""Helpers for school years (July to June) in the three formats used by the sources.

The student information system uses the end year (``2026``), most assessments use a label
(``25-26``) and the benchmark vendor uses a span (``2025-2026``).
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    date_sub,
    expr,
    floor,
    lit,
    lpad,
    make_date,
    pmod,
    substring,
)

FIRST_MONTH = 7

MONTH_NAMES = (
    "january february march april may june july august september october november december"
).split()


def format_year_label(end_year: Column) -> Column:
    """Format an end year as a label: ``2024`` becomes ``23-24`` and ``2000`` becomes ``99-00``."""
    end = pmod(end_year, lit(100))
    start_yy, end_yy = (
        lpad(part.cast("string"), 2, "0") for part in ((end + 99) % 100, end)
    )
    return concat(start_yy, lit("-"), end_yy)


def format_span_label(span: Column | str) -> Column:
    """Format a span as a label: ``2025-2026`` becomes ``25-26``."""
    return concat(substring(span, 3, 3), substring(span, 8, 2))


def format_year_span(end_year: int) -> str:
    """Format an end year as a span: ``2026`` becomes ``2025-2026``."""
    return f"{end_year - 1}-{end_year}"


def parse_month_index(col_name: str) -> Column:
    """Parse text like ``March 2025`` into months since January of year 0, or null if invalid."""
    month_cases = " ".join(
        f"WHEN '{month}' THEN {index}" for index, month in enumerate(MONTH_NAMES)
    )
    return expr(rf"""CASE WHEN `{col_name}` RLIKE r'^[A-Za-z]+ \d{{4}}\z' THEN
            12 * try_cast(right(`{col_name}`, 4) AS INT)
            + CASE lower(substring_index(`{col_name}`, ' ', 1)) {month_cases} END
        END""")


def month_to_school_year(month_index: Column, first_month: int = FIRST_MONTH) -> Column:
    """Return the end year of the school year containing a :func:`parse_month_index` value."""
    return floor((month_index + (13 - first_month)) / 12)


def first_day(end_year: Column) -> Column:
    """Return the start date of the school year (July 1)."""
    return make_date(end_year - 1, lit(FIRST_MONTH), lit(1))


def last_day(end_year: Column) -> Column:
    """Return the end date of the school year (June 30)."""
    return date_sub(make_date(end_year, lit(FIRST_MONTH), lit(1)), 1)
