"""Early-warning models that predict student outcomes from prior results."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, lit, when

from rollbook.assessments import PROFICIENT_LEVEL
from rollbook.functions.school_years import format_span_label
from rollbook.models import regression
from rollbook.models.regression import Forecast
from rollbook.operators.columns import filter_not_null
from rollbook.operators.dedup import deduplicate
from rollbook.reports.attendance import IS_CHRONIC, sum_attendance
from rollbook.session import materialize

ACT_SCALE = (1.0, 36.0)


def forecast_act_composite(aspire_plus_df: DataFrame, act_df: DataFrame) -> Forecast:
    """Predict each student's ACT composite from their latest grade 9-10 scale scores.

    Every student with complete features is scored. A 20% split by state ID is held out for
    evaluation.
    """
    features = [f"{subject}_scale_score" for subject in ("reading", "math", "science")]
    complete_df = filter_not_null(aspire_plus_df, "ssid", *features)
    latest_df = deduplicate(complete_df, ["ssid"], "school_year DESC, local_id")
    best_scores_df = act_df.groupBy("ssid").agg(expr("max(composite_score) AS actual"))
    examples_df = latest_df.join(best_scores_df, "ssid", "left").selectExpr(
        "ssid", "ssid % 5 = 0 AS held_out", "actual", *features
    )
    examples_df = materialize(examples_df, "act-examples")
    min_score, max_score = ACT_SCALE
    prediction = regression.fit_linear_regression(
        examples_df, features, "actual", prior=(min_score + max_score) / 2
    )
    clamped = greatest(lit(min_score), least(prediction, lit(max_score)))
    scored_df = examples_df.select(
        "ssid", "held_out", "actual", clamped.alias("predicted")
    )
    return Forecast(
        scored_df, regression.evaluate_regression(scored_df, "predicted", "actual")
    )


def forecast_spring_proficiency(
    reading_df: DataFrame, rise_ela_df: DataFrame
) -> Forecast:
    """Predict the probability of spring ELA proficiency from the autumn reading benchmark.

    The composite's scale differs by grade, so scores are centred on each grade's mean in the
    training years. The latest year is held out.
    """
    autumn_df = filter_not_null(reading_df, "reading_composite_score").filter(
        "benchmark_period = 'Beginning' AND grade IN ('3', '4', '5', '6')"
    )
    outcomes_df = rise_ela_df.groupBy("ssid", expr("school_year AS label")).agg(
        expr(f"max(performance) >= {PROFICIENT_LEVEL} AS proficient")
    )
    examples_df = (
        autumn_df.withColumn("label", format_span_label("school_year"))
        .join(outcomes_df, ["ssid", "label"], "left")
        .selectExpr(
            "ssid",
            "school_year",
            "proficient",
            "grade",
            "reading_composite_score score",
        )
    )
    examples_df = _hold_out_latest_year(
        materialize(examples_df, "proficiency-examples")
    )
    grade_means = dict(
        examples_df.filter("NOT held_out").groupBy("grade").avg("score").collect()
    )
    centred_scores = [
        when(col("grade") == grade, col("score") - mean)
        for grade, mean in grade_means.items()
    ]
    examples_df = examples_df.withColumn(
        "above_grade", coalesce(*centred_scores, lit(0.0))
    )
    probability = regression.fit_logistic_regression(
        examples_df, ["above_grade"], "proficient"
    )
    scored_df = examples_df.select(
        "ssid",
        "school_year",
        "held_out",
        "proficient",
        probability.alias("probability"),
    )
    return Forecast(
        scored_df,
        regression.evaluate_classifier(scored_df, "probability", "proficient"),
    )


def chronic_absence(attendance_df: DataFrame) -> Forecast:
    """Predict the probability of chronic absence in a school year from prior years' attendance.

    Students with no attendance in the previous year are not scored. The latest year is held out.
    """
    student_window = "PARTITION BY local_id ORDER BY school_year"
    history_window = (
        f"{student_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    yearly_df = sum_attendance(attendance_df, "local_id", "school_year").selectExpr(
        "local_id",
        "school_year",
        f"{IS_CHRONIC} AS chronic",
        f"lag(school_year) OVER ({student_window}) AS prior_year",
        f"lag(absences / periods) OVER ({student_window}) AS prior_absence_rate",
        f"sum(absences) OVER ({history_window}) / sum(periods) OVER ({history_window}) AS past_absence_rate",
    )
    examples_df = materialize(
        yearly_df.filter("prior_year = school_year - 1"), "absence-examples"
    )
    # Most rates are near zero; a square-root transform reduces the skew enough for a linear model.
    examples_df = _hold_out_latest_year(examples_df).selectExpr(
        "*", "sqrt(prior_absence_rate) AS prior", "sqrt(past_absence_rate) AS past"
    )
    probability = regression.fit_logistic_regression(
        examples_df, ["prior", "past"], "chronic"
    )
    scored_df = examples_df.select(
        *("local_id", "school_year", "held_out", "chronic", "prior_absence_rate"),
        probability.alias("probability"),
    )
    return Forecast(
        scored_df, regression.evaluate_classifier(scored_df, "probability", "chronic")
    )


def _hold_out_latest_year(examples_df: DataFrame) -> DataFrame:
    latest_year = examples_df.agg(F.max("school_year")).first()[0]
    return examples_df.withColumn(
        "held_out", col("school_year").eqNullSafe(latest_year)
    )
