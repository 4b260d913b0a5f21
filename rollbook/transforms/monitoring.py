"""Progress monitoring. A student often reads several passages a day; their median is the score."""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from rollbook.functions.cells import cast_columns
from rollbook.functions.text import is_blank
from rollbook.operators.dedup import filter_duplicate_key_rows, filter_unique_key_rows
from rollbook.operators.medians import reduce_median_cardinality
from rollbook.operators.screening import PASSED, ScreenedRows
from rollbook.transforms.school_names import with_canonical_school
from rollbook.warehouse.tables import MONITORING

KEY = MONITORING.key


def screen(raw: DataFrame) -> ScreenedRows:
    """Validate that each probe has a key and a school. The score may be null."""
    return ScreenedRows(
        cast_columns(raw, {**MONITORING.columns, "score": "double"}),
        {
            "no_id": "ssid IS NULL",
            "no_measure": "measure IS NULL",
            "no_school": is_blank("school_name"),
            "no_date": "assessment_date IS NULL",
            "no_year": "school_year IS NULL",
        },
    )


def validate_probes(raw: DataFrame) -> DataFrame:
    """Return all probes, typed, with their ``row_id`` and the ``reason`` from :func:`screen`."""
    return screen(raw).with_reason().selectExpr(*MONITORING.columns, "row_id", "reason")


def filter_valid_probes(probes: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the probes that passed :func:`validate_probes`, with canonical school names."""
    valid = with_canonical_school(probes.filter(col("reason") == PASSED), aliases)
    return valid.selectExpr(*MONITORING.columns, "row_id")


def clean_probes(raw: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return the valid individual probes, typed, each with its ``row_id``."""
    return filter_valid_probes(validate_probes(raw), aliases)


def compute_daily_medians(
    probes: DataFrame, stack: ExitStack | None = None
) -> DataFrame:
    """Aggregate :func:`clean_probes` output to one row per key, school, grade and subject.

    Each row has the exact median score, rounded half to even, and the first non-null level.
    """
    first_level_expr = (
        "min_by(monitor_level, row_id) FILTER (WHERE monitor_level IS NOT NULL)"
    )
    group_columns = [*KEY, "school_name", "grade", "subject"]
    grouped = reduce_median_cardinality(probes, group_columns, "score", stack).groupBy(
        group_columns
    )
    return grouped.agg(
        expr(f"{first_level_expr} AS monitor_level"),
        expr("try_cast(rint(median(score)) AS INT) AS score"),
    )


def filter_non_conflicting(
    medians: DataFrame, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Return the :func:`compute_daily_medians` rows with a unique key, for the fact table."""
    return filter_unique_key_rows(medians, KEY, duplicate_keys)


def filter_conflicting(
    medians: DataFrame, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Return rows that share a key but differ on school, grade or subject. Any may be correct."""
    return filter_duplicate_key_rows(medians, KEY, duplicate_keys).selectExpr(
        "*", "'shared_key' AS reason"
    )
