"""Enrollment spells. Every source row is kept, so this needs no shuffle."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, nanvl

from rollbook.functions import school_years
from rollbook.functions.cells import cast_columns
from rollbook.operators.columns import filter_not_null
from rollbook.settings import DEFAULT_SETTINGS
from rollbook.warehouse.tables import ENROLLMENT


def spells(
    raw: DataFrame, full_year_days: int = DEFAULT_SETTINGS.full_year_days
) -> DataFrame:
    """Cast enrollment spells and flag those that individually reach a full year of membership."""
    derived_columns = {
        "membership_multiplier": nanvl("membership_multiplier", lit(None)),
        "enrolled_160_days": coalesce(col("membership") >= full_year_days, lit(False)),
    }
    df = cast_columns(raw, ENROLLMENT.columns, csv=False)
    return df.withColumns(derived_columns).selectExpr(*ENROLLMENT.columns)


def filter_full_time(fact: DataFrame) -> DataFrame:
    """Return the spells that are not marked as part-time."""
    return fact.filter("is_part_time IS NOT TRUE")


def with_interval_bounds(fact: DataFrame) -> DataFrame:
    """Add ``first_day`` and ``last_day``, dropping spells without a student id or an entry date.

    A spell that is still open runs to the end of its school year.
    """
    year_end = school_years.last_day(col("school_year"))
    return filter_not_null(fact, "local_id", "entry_date").withColumns(
        {"first_day": col("entry_date"), "last_day": coalesce("exit_date", year_end)}
    )
