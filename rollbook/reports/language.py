"""English learner reports. ``wida_df`` is the WIDA English proficiency fact table."""

from pyspark.sql import DataFrame

from rollbook.assessments import WIDA_SKILLS
from rollbook.operators.columns import filter_not_null


def compute_yearly_growth(wida_df: DataFrame) -> DataFrame:
    """Compute overall growth since each student's previous test and the weakest of the four skills."""
    over_clause = "OVER (PARTITION BY local_id ORDER BY school_year)"
    when_clauses = " ".join(f"WHEN {skill} THEN '{skill}'" for skill in WIDA_SKILLS)
    return filter_not_null(wida_df, "overall").selectExpr(
        "local_id",
        "school_year",
        f"row_number() {over_clause} AS test_no",
        "overall",
        f"lag(school_year) {over_clause} AS previous_year",
        f"lag(overall) {over_clause} AS previous_overall",
        f"overall - lag(overall) {over_clause} AS growth",
        f"CASE least({', '.join(WIDA_SKILLS)}) {when_clauses} END AS weakest_skill",
    )
