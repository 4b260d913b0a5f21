"""TOSCRF silent-reading fluency scores, from workbooks that teachers fill in by hand."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rollbook.functions.cells import cast_columns
from rollbook.operators.columns import conform_to_schema
from rollbook.operators.dedup import deduplicate
from rollbook.operators.ranking import with_rank_columns
from rollbook.operators.screening import ScreenedRows
from rollbook.sources.extracts import SHEET_COLUMNS, SHEET_DETAIL_COLUMNS
from rollbook.warehouse.tables import TOSCRF, Table

COHORT = ("school_year", "assessment_window", "school_name", "grade")

ENTRY_COLUMNS = {**TOSCRF.types(*TOSCRF.key, *SHEET_COLUMNS), "row_id": "bigint"}


def screen(sheets: DataFrame) -> ScreenedRows:
    """Validate that each row has a descriptive term and a student id.

    The sheets list every student, but only those with a descriptive term have been tested.
    """
    df = sheets.selectExpr(
        "*", "workbook_year AS school_year", "tab_name AS assessment_window"
    )
    return ScreenedRows(
        cast_columns(df, TOSCRF.columns, csv=False),
        {"no_term": "coalesce(descriptive_term, '') = ''", "no_id": "local_id IS NULL"},
    )


def deduplicate_entries(entries: DataFrame) -> DataFrame:
    """Keep the topmost row for each student in each tab."""
    return deduplicate(entries, TOSCRF.key, "row_id")


def build_entries(sheets: DataFrame) -> DataFrame:
    """Build one unranked row per student and assessment window, dropping names and birth dates."""
    return deduplicate_entries(_conform_entries(screen(sheets).passed()))


def rank_entries(entries: DataFrame, table: Table = TOSCRF) -> DataFrame:
    """Rank :func:`build_entries` rows by index score. The input must contain complete cohorts."""
    return conform_to_schema(
        with_rank_columns(entries, "index_score", COHORT), table.columns
    )


def fact(firsts: DataFrame) -> DataFrame:
    """Build the fact table by applying :func:`rank_entries` to the first valid row for each key."""
    return rank_entries(_conform_entries(firsts))


def _conform_entries(df: DataFrame) -> DataFrame:
    missing_columns = {
        name: lit(None) for name in SHEET_DETAIL_COLUMNS if name not in df.columns
    }
    return conform_to_schema(df.withColumns(missing_columns), ENTRY_COLUMNS)
