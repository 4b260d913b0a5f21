"""Aspire Plus, the state test for grades 9 and 10. Its subjects vary by year."""

from pyspark.sql import DataFrame

from rollbook.assessments import ASPIRE_SUBJECTS
from rollbook.functions.cells import cast_columns
from rollbook.operators.columns import conform_to_schema
from rollbook.operators.dedup import deduplicate
from rollbook.operators.ranking import with_multi_score_ranks
from rollbook.operators.screening import ScreenedRows
from rollbook.warehouse.tables import ASPIRE_PLUS

COHORT = ("school_year", "school_number", "grade")


def with_school_year(files: DataFrame) -> DataFrame:
    """Add ``school_year``, which is only available from the file name (e.g. ``24-25.csv``)."""
    return files.selectExpr(
        "*", r"regexp_replace(file_name, r'\.csv\z', '') AS school_year"
    )


def screen(files: DataFrame) -> ScreenedRows:
    """Validate that each result has the student's district id."""
    df = cast_columns(with_school_year(files), ASPIRE_PLUS.types("local_id"))
    return ScreenedRows(df, {"no_id": "local_id IS NULL"})


def results(files: DataFrame) -> DataFrame:
    """Return each student's first row per year, with scale scores ranked within school and grade.

    Columns missing from every file are omitted, so that an upsert preserves their stored values.
    """
    return fact(deduplicate(screen(files).passed(), ASPIRE_PLUS.key, "row_id"))


def fact(firsts: DataFrame) -> DataFrame:
    """Build the output of :func:`results` from the first valid row for each key."""
    df = cast_columns(firsts, ASPIRE_PLUS.columns, csv=False)
    score_columns = {subject: f"{subject}_scale_score" for subject in ASPIRE_SUBJECTS}
    available_scores = {
        subject: column
        for subject, column in score_columns.items()
        if column in firsts.columns
    }
    return conform_to_schema(
        with_multi_score_ranks(df, available_scores, COHORT, ASPIRE_PLUS.key),
        ASPIRE_PLUS.columns,
    )
