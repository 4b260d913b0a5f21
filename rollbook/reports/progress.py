"""Early reading and math progress reports, built from the benchmark and monitoring fact tables."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    count_if,
    datediff,
    expr,
    percentile_approx,
    struct,
)

from rollbook.assessments import READING_MEASURES
from rollbook.operators.asof import greatest_so_far, least_after
from rollbook.operators.columns import filter_not_null, union_by_name
from rollbook.operators.lookup import salted_left_join
from rollbook.warehouse.tables import MONITORING, READING
from rollbook.warehouse.views import STUDENT_NAME, unpivot_measures

CUT_POINT_PERCENTILES = (10, 25, 50, 75, 90)

# Maps each output count column to one of the vendor's four status labels.
_BENCHMARK_STATUSES = {
    "well_below": "Well Below Benchmark",
    "below": "Below Benchmark",
    "at_benchmark": "At Benchmark",
    "above": "Above Benchmark",
}

# Limits the rank error of each cut point to 0.1% of the group size.
_PERCENTILE_ACCURACY = 1000


def build_chart_lines(points_df: DataFrame, students_df: DataFrame) -> DataFrame:
    """Aggregate points from the series views into lines for each student's progress charts.

    Each line has at most about one point per day. Names are joined after aggregation, so a
    state ID shared by many students does not fan out the points before the shuffle.
    """
    lines_df = points_df.groupBy("subject", "ssid", "measure", "series").agg(
        expr(
            "sort_array(collect_set(struct(assessment_date, score IS NULL, score))) AS points"
        ),
        expr(
            "max(struct(assessment_date, score)) FILTER (WHERE score IS NOT NULL) AS latest"
        ),
    )
    names_df = students_df.selectExpr("ssid", STUDENT_NAME).distinct()
    return salted_left_join(lines_df, names_df, ["ssid"]).selectExpr(
        *("subject", "ssid", "student_name", "measure", "series"),
        "points.assessment_date AS dates",
        "points.score AS scores",
        "latest.score AS latest_score",
    )


def count_quartile_transitions(reading_df: DataFrame) -> DataFrame:
    """Count students per fall-to-spring quartile transition, grouped by their spring school."""

    def build_period_expr(period: str, column: str) -> str:
        return f"max({column}) FILTER (WHERE benchmark_period = '{period}')"

    score_col = "reading_composite_score"
    quartile_col = "reading_composite_quartile"
    transitions_df = (
        reading_df.filter("benchmark_period IN ('Beginning', 'End')")
        .groupBy("ssid", "school_year")
        .agg(
            expr(f"{build_period_expr('End', 'school_name')} AS school_name"),
            expr(f"{build_period_expr('Beginning', quartile_col)} AS from_quartile"),
            expr(f"{build_period_expr('End', quartile_col)} AS to_quartile"),
            expr(
                f"{build_period_expr('End', score_col)} - {build_period_expr('Beginning', score_col)} AS gain"
            ),
        )
    )
    return (
        filter_not_null(transitions_df, "from_quartile", "to_quartile")
        .groupBy("school_year", "school_name", "from_quartile", "to_quartile")
        .agg(expr("count(*) AS students"), expr("avg(gain) AS mean_gain"))
    )


def compute_status_rates(facts_by_subject: Mapping[str, DataFrame]) -> DataFrame:
    """Count students at each benchmark status per subject, measure, period, grade and school.

    Totals across all schools have a null school. Values other than the four known statuses
    are excluded.
    """

    def unpivot_statuses(subject: str) -> DataFrame:
        status_cols = [
            name
            for name in facts_by_subject[subject].columns
            if name.endswith("_status")
        ]
        stack_args = ", ".join(
            f"'{name.removesuffix('_status')}', {name}" for name in status_cols
        )
        return facts_by_subject[subject].selectExpr(
            f"'{subject}' AS subject",
            *("school_year", "benchmark_period", "grade", "school_name"),
            f"stack({len(status_cols)}, {stack_args}) AS (measure, status)",
        )

    group_cols = ["subject", "measure", "school_year", "benchmark_period", "grade"]
    count_exprs = (
        count_if(col("status") == label).alias(name)
        for name, label in _BENCHMARK_STATUSES.items()
    )
    return (
        union_by_name(map(unpivot_statuses, facts_by_subject))
        .filter(col("status").isin(*_BENCHMARK_STATUSES.values()))
        .groupingSets(
            [[*group_cols, "school_name"], group_cols], *group_cols, "school_name"
        )
        .agg(expr("count(*) AS assessed"), *count_exprs)
        .selectExpr("*", "(at_benchmark + above) / assessed AS at_or_above_share")
    )


def compute_growth_rates(monitoring_df: DataFrame, min_probes: int = 3) -> DataFrame:
    """Compute each student's weekly gain per measure as the least-squares slope of probe scores."""
    weekly_gain_expr = "7 * regr_slope(score, unix_date(assessment_date))"
    return (
        filter_not_null(monitoring_df, "score")
        .groupBy("ssid", "school_year", "measure")
        .agg(
            expr("count(*) AS probes"),
            expr("min(assessment_date) AS first_date"),
            expr("max(assessment_date) AS last_date"),
            expr("min_by(score, assessment_date) AS first_score"),
            expr("max_by(score, assessment_date) AS last_score"),
            # Treat near-zero slopes as zero so floating-point error is not reported as a gain or loss.
            expr(
                f"if(abs({weekly_gain_expr}) <= 1e-9, 0, {weekly_gain_expr}) AS weekly_gain"
            ),
        )
        .filter(col("probes") >= min_probes)
    )


def compute_gains_since_benchmark(
    reading_df: DataFrame, monitoring_df: DataFrame
) -> DataFrame:
    """Compute each reading probe's gain over the latest benchmark on or before its date.

    The as-of join matches on student, school year and measure.
    """
    measures_df = reading_df.selectExpr(
        "ssid", "school_year", unpivot_measures(READING_MEASURES)
    )
    benchmarks_df = filter_not_null(measures_df, "score").withColumn(
        "benchmark", struct("assessment_date", "score")
    )
    probes_df = _filter_reading_probes(monitoring_df).selectExpr(
        *MONITORING.key, "score"
    )
    join_keys = ["ssid", "school_year", "measure"]
    return greatest_so_far(
        probes_df, benchmarks_df, join_keys, "assessment_date", "benchmark"
    ).selectExpr(
        "* EXCEPT (benchmark)",
        "benchmark.assessment_date AS benchmark_date",
        "benchmark.score AS benchmark_score",
        "score - benchmark.score AS gain",
    )


def find_unmonitored_readers(
    reading_df: DataFrame, monitoring_df: DataFrame, max_gap_days: int = 30
) -> DataFrame:
    """Find bottom-quartile fall and winter benchmarks with no timely follow-up.

    A follow-up is timely if a reading probe occurs within ``max_gap_days`` after the benchmark.
    """
    at_risk_df = reading_df.filter(
        "benchmark_period IN ('Beginning', 'Middle') AND reading_composite_quartile = 1"
        " AND reading_composite_date IS NOT NULL"
    ).selectExpr(
        *READING.key,
        "school_name",
        "grade",
        "reading_composite_score AS composite_score",
        "reading_composite_date AS benchmark_date",
    )
    probes_df = _filter_reading_probes(monitoring_df).selectExpr(
        "ssid",
        "assessment_date AS benchmark_date",
        "assessment_date AS next_probe_date",
    )
    with_next_probe_df = least_after(
        at_risk_df, probes_df, ["ssid"], "benchmark_date", "next_probe_date"
    )
    gap_days = datediff("next_probe_date", "benchmark_date")
    return with_next_probe_df.filter(gap_days.isNull() | (gap_days > max_gap_days))


def estimate_score_cut_points(reading_df: DataFrame) -> DataFrame:
    """Compute approximate percentiles of the reading composite across all schools."""
    group_cols = ("school_year", "benchmark_period", "grade")
    quantiles = [percentile / 100 for percentile in CUT_POINT_PERCENTILES]
    percentiles_df = (
        filter_not_null(reading_df, "grade", "reading_composite_score")
        .groupBy(*group_cols)
        .agg(
            expr("count(*) AS scored"),
            percentile_approx(
                "reading_composite_score", quantiles, _PERCENTILE_ACCURACY
            ).alias("cuts"),
        )
    )
    cut_point_exprs = (
        f"cuts[{index}] AS p{percentile}"
        for index, percentile in enumerate(CUT_POINT_PERCENTILES)
    )
    return percentiles_df.selectExpr(*group_cols, "scored", *cut_point_exprs)


def _filter_reading_probes(monitoring_df: DataFrame) -> DataFrame:
    return monitoring_df.filter("subject = 'reading'")
