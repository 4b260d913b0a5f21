"""The homeroom dimension. The source is a current-state snapshot, so the load supplies the year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from rollbook.functions.cells import cast_columns
from rollbook.functions.text import full_name
from rollbook.operators.dedup import filter_duplicate_key_rows, filter_unique_key_rows
from rollbook.operators.screening import ScreenedRows
from rollbook.warehouse.tables import HOMEROOM


def screen(assignments: DataFrame, school_year: int) -> ScreenedRows:
    """Convert assignments to dimension rows and validate that each has a student id."""
    df = cast_columns(assignments, HOMEROOM.columns, csv=False).withColumns(
        {
            "school_year": lit(school_year),
            "homeroom_teacher": full_name("teacher_last_name", "teacher_first_name"),
        }
    )
    return ScreenedRows(df.selectExpr(*HOMEROOM.columns), {"no_id": "local_id IS NULL"})


def homerooms(assignments: DataFrame, school_year: int) -> DataFrame:
    """Return homerooms for students listed once. The source has no ordering to deduplicate by."""
    return filter_unique_key_rows(
        screen(assignments, school_year).passed(), HOMEROOM.key
    )


def get_rejected_assignments(assignments: DataFrame, school_year: int) -> DataFrame:
    """Return the assignments that :func:`homerooms` excludes, with the rejection ``reason``."""
    screened = screen(assignments, school_year)
    duplicates = filter_duplicate_key_rows(screened.passed(), ["local_id"])
    return screened.dropped().unionByName(
        duplicates.selectExpr("*", "'repeated_key' AS reason")
    )
