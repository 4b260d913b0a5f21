"""Tests for data skew handling, predicate pushdown and column pruning.

Broadcast joins are disabled and the AQE skew thresholds are lowered, so the query plans match
those of tables too large to broadcast.
"""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, spark_partition_id, struct, to_json

from rollbook.operators.dedup import filter_duplicate_key_rows
from rollbook.operators.lookup import salted_left_join, skew_aware_join
from rollbook.operators.medians import reduce_median_cardinality
from rollbook.operators.ranking import compute_score_ranks, with_rank_columns
from rollbook.reports import jobs as reports
from rollbook.sources.landed import LandedSources
from tests.support import collect_sorted, get_sample_extracts_dir

NUM_ROWS = 90_000


@pytest.fixture(scope="module")
def crowded(spark) -> DataFrame:
    """Return a skewed DataFrame in which a third of the rows share one school and score."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    session.conf.set("spark.sql.adaptive.skewJoin.skewedPartitionFactor", 2)
    return session.range(NUM_ROWS, numPartitions=12).selectExpr(
        "sha2(string(id), 256) AS student",
        "if(id % 3 = 0, -1, id % 5000) AS school",
        "if(id % 3 = 0, 0, id % 37) AS score",
    )


def get_max_partition_fraction(df: DataFrame) -> float:
    partition_counts = df.groupBy(spark_partition_id()).agg(count(to_json(struct("*"))))
    sizes = [size for _, size in partition_counts.collect()]
    assert sum(sizes) == NUM_ROWS
    return max(sizes) / NUM_ROWS


def test_skew_aware_join_splits_hot_key_unlike_plain_join(crowded):
    counts_df = crowded.groupBy("school").count()

    assert get_max_partition_fraction(crowded.join(counts_df, "school", "left")) > 1 / 3
    assert (
        get_max_partition_fraction(skew_aware_join(crowded, counts_df, ["school"]))
        < 1 / 6
    )


def test_salted_left_join_splits_right_side_hot_key_unlike_plain_join(crowded):
    schools_df = crowded.sparkSession.range(-1, 5000).toDF("school")

    assert (
        get_max_partition_fraction(schools_df.join(crowded, "school", "left")) > 1 / 3
    )
    assert (
        get_max_partition_fraction(salted_left_join(schools_df, crowded, ["school"]))
        < 1 / 6
    )


def test_ranking_spreads_skewed_cohort_across_partitions(crowded):
    assert (
        get_max_partition_fraction(with_rank_columns(crowded, "score", ["school"]))
        < 1 / 6
    )


def test_score_ranks_spread_high_cardinality_cohort_across_partitions(crowded):
    df = crowded.sparkSession.range(NUM_ROWS).selectExpr(
        "least(id % 50, 1) school", "sqrt(id) score"
    )
    with_ties_df = df.union(df.filter("score < 100"))

    ranked_df = compute_score_ranks(with_ties_df, "score", ["school"])

    assert get_max_partition_fraction(ranked_df) < 1 / 2
    expected_df = with_ties_df.selectExpr(
        "*",
        "bigint(rank() OVER (PARTITION BY school ORDER BY score DESC)) AS class_rank",
        "count(*) OVER (PARTITION BY school) AS cohort_size",
    )
    assert (
        ranked_df.select(expected_df.columns)
        .exceptAll(expected_df.distinct())
        .isEmpty()
    )


def test_reduce_median_cardinality_preserves_medians_and_bounds_distinct_values(
    crowded,
):
    score_exprs = {
        "even": "sqrt(id)",
        "odd": "if(id = 0, NULL, sin(id))",
        "two heaps": "id + 1e9 * (id % 2)",
        "one heavy value": "if(id % 3 = 0, 5e4, id)",
        "few values": "id % 7",
        None: "-id",
    }
    stack_args = ", ".join(
        f"nullif('{name}', 'None'), double({v})" for name, v in score_exprs.items()
    )
    df = crowded.sparkSession.range(100_000).selectExpr(
        f"stack(6, {stack_args}) AS (name, score)"
    )

    def summarize(scores_df: DataFrame) -> DataFrame:
        agg_exprs = (
            "median(score) middle",
            "count(score) n",
            "count(DISTINCT score) different",
        )
        return scores_df.groupBy("name").agg(*map(expr, agg_exprs))

    actual = collect_sorted(summarize(reduce_median_cardinality(df, ["name"], "score")))

    assert [row[:3] for row in actual] == collect_sorted(
        summarize(df).drop("different")
    )
    assert max(distinct_count for *_, distinct_count in actual) < 15_000


def test_duplicate_key_filter_spreads_hot_key_across_partitions(crowded):
    assert (
        get_max_partition_fraction(filter_duplicate_key_rows(crowded, ["school"]))
        < 1 / 6
    )


def explain_plan(df: DataFrame, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


def test_attendance_report_pushes_down_year_filter_and_prunes_columns(spark, capsys):
    plan = explain_plan(
        reports.attendance_trend(spark, get_sample_extracts_dir("sf0.001")), capsys
    )

    assert "In(school_year, [2021,2022,2023,2024,2025,2026])" in plan
    assert "istardy" not in plan and "entered_at" not in plan


def test_nightly_load_skips_older_exports(spark, capsys):
    latest_df = LandedSources(
        spark, get_sample_extracts_dir("sf0.001")
    ).student_exports(latest_only=True)

    assert "GreaterThanOrEqual(row_id" in explain_plan(latest_df, capsys)


def test_unused_rank_columns_are_pruned_from_report_plan(spark, capsys):
    plan = explain_plan(
        reports.approx_score_cut_points(spark, get_sample_extracts_dir("sf0.001")),
        capsys,
    )

    assert "_tied" not in plan and "orf_wc_score" not in plan
