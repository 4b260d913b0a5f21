"""ACT sittings, joined to state ids and ranked on six scores within school and year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, isnotnull, isnull, struct, when

from rollbook.assessments import ACT_SECTIONS
from rollbook.functions.cells import text, cast_columns, parse_integer
from rollbook.functions.school_years import (
    format_year_label,
    parse_month_index,
    month_to_school_year,
)
from rollbook.functions.text import normalize_id
from rollbook.operators.columns import conform_to_schema
from rollbook.operators.dedup import deduplicate
from rollbook.operators.ranking import with_multi_score_ranks
from rollbook.operators.screening import PASSED, ScreenedRows
from rollbook.warehouse.tables import ACT

COHORT = ("school_year", "school_org_number")


def screen(roster: DataFrame) -> ScreenedRows:
    """Validate that each sitting has an id and a test date such as ``March 2025``."""
    df = roster.withColumn("act_id", normalize_id(text("act_id")))
    is_missing_date = isnull(parse_month_index("test_date"))
    return ScreenedRows(df, {"no_id": "act_id IS NULL", "no_date": is_missing_date})


def extract_id_mappings(crosswalks: DataFrame) -> DataFrame:
    """Return crosswalk rows with both ids populated. An unparseable state id gives a null ssid."""
    has_both_ids = isnotnull(text("id_act")) & isnotnull(text("id_state_assign"))
    return crosswalks.filter(has_both_ids).select(
        normalize_id("id_act").alias("act_id"),
        parse_integer("id_state_assign").alias("ssid"),
        "file_name",
        "row_id",
    )


def resolve_state_ids(crosswalks: DataFrame) -> DataFrame:
    """Map each ACT id to a state id, using its first mapping in the earliest file."""
    first_mappings = deduplicate(
        extract_id_mappings(crosswalks), ["act_id"], "file_name, row_id"
    )
    return first_mappings.select("act_id", "ssid")


def clean_roster(screened: ScreenedRows) -> DataFrame:
    """Cast roster rows and add their ``reason``. Rejected rows keep their uncast values in ``raw``."""
    raw = when(col("reason") != PASSED, struct("*"))
    df = cast_columns(
        screened.with_reason().select("*", raw.alias("raw")), ACT.columns, csv=False
    )
    return df.withColumn(
        "school_year",
        format_year_label(month_to_school_year(parse_month_index("test_date"))),
    )


def build_sittings(df: DataFrame, crosswalks: DataFrame) -> DataFrame:
    """Build one row per student and test date from the output of :func:`clean_roster`.

    A duplicated sitting is stored once, but all of its rows count toward the ranks.
    """
    valid = df.filter(col("reason") == PASSED).drop("raw")
    score_columns = {section: f"{section}_score" for section in ACT_SECTIONS}
    deduplicated = deduplicate(valid, ACT.key, "row_id")
    ranked = with_multi_score_ranks(
        deduplicated, score_columns, COHORT, ACT.key, among=valid
    )
    return conform_to_schema(
        ranked.join(resolve_state_ids(crosswalks), "act_id", "left"), ACT.columns
    )
