"""ACT reports. ``act_df`` is the ACT fact table, with one row per test sitting."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnotnull, struct, when

from rollbook.functions.school_years import parse_month_index
from rollbook.operators.asof import greatest_after
from rollbook.operators.columns import filter_not_null

SUPERSCORE_SECTIONS = ("english", "math", "reading", "science")


def compute_best_scores(act_df: DataFrame) -> DataFrame:
    """Compute each student's first, latest and best composite scores, and their superscore.

    The superscore is the rounded mean of the student's best score in each section.
    """
    sort_key = struct(parse_month_index("test_date"), "composite_score")
    section_sum_expr = " + ".join(
        f"int(max({section}_score))" for section in SUPERSCORE_SECTIONS
    )
    return (
        act_df.withColumn("place", when(isnotnull("composite_score"), sort_key))
        .groupBy("act_id")
        .agg(
            expr("max(ssid) AS ssid"),
            expr("count(*) AS sittings"),
            expr("min_by(composite_score, place) AS first_composite"),
            expr("max_by(composite_score, place) AS latest_composite"),
            expr("max(composite_score) AS best_composite"),
            expr(
                f"smallint(round(({section_sum_expr}) / {len(SUPERSCORE_SECTIONS)})) AS superscore"
            ),
        )
    )


def compute_prediction_error(aspire_plus_df: DataFrame, act_df: DataFrame) -> DataFrame:
    """Compare Aspire Plus (grades 9-10) predictions with the best ACT composite of a later year."""
    group_cols = ("school_year", "school_number", "grade")
    predictions_df = filter_not_null(
        aspire_plus_df, "ssid", *group_cols, "composite_predicted_act"
    )
    actuals_df = act_df.selectExpr("ssid", "school_year", "composite_score AS actual")
    student_years_df = predictions_df.select("ssid", "school_year").distinct()
    outcomes_df = greatest_after(
        student_years_df, actuals_df, ["ssid"], "school_year", "actual"
    )
    in_range_expr = (
        "actual BETWEEN composite_predicted_act_low AND composite_predicted_act_high"
    )
    return (
        predictions_df.join(
            filter_not_null(outcomes_df, "actual"), ["ssid", "school_year"]
        )
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS students"),
            expr("avg(actual - composite_predicted_act) AS mean_error"),
            expr("avg(abs(actual - composite_predicted_act)) AS mean_abs_error"),
            expr(f"count_if({in_range_expr}) AS within_range"),
        )
    )
