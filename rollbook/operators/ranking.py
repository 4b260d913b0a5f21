"""Class rank, percent rank and quartile of a score within its cohort.

A window over student rows would sort an entire cohort in one task, and one cohort can be a third
of the table. Instead, the window runs over each cohort's counts per distinct score, and the ranks
are joined back to the students. Cohorts with many distinct scores are split into ranges at sampled
boundaries. Each range's running sum is computed separately and offset by the higher ranges' totals.

Rank 1 is the highest score and ties share the best rank. The percent rank is the average position
of the tied students divided by the number scored, and quartile 4 is the top quarter: scores of 90,
90, 70, 60 get quartiles 3, 3, 2, 1. Rows with a null score or cohort column are not ranked.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    expr,
    isnotnull,
    size,
    sort_array,
    when,
    xxhash64,
)

from rollbook.operators.columns import filter_not_null

# Sample one in N distinct scores as a range boundary, capped so the boundaries can be broadcast.
_SAMPLING_INTERVAL = 8192
_MAX_BOUNDARIES = 2**16 - 1
# Cohorts with fewer boundaries than this are not worth splitting.
_MIN_BOUNDARIES = 3
# These types have at most 65,536 distinct values, so they never need range splitting.
_NARROW_TYPES = ("tinyint", "smallint")


def bisect_range_index(
    value_col: str, boundaries_col: str, max_boundaries: int
) -> Column:
    """Count the ascending boundaries less than or equal to the value, using binary search."""
    step_sizes = ", ".join(
        str(1 << bit) for bit in reversed(range(max_boundaries.bit_length()))
    )
    next_index_expr = f"_passed + if(get({boundaries_col}, _passed + _step - 1) <= {value_col}, _step, 0)"
    return expr(
        f"aggregate(array({step_sizes}), 0, (_passed, _step) -> {next_index_expr})"
    )


def compute_score_ranks(
    df: DataFrame, score_col: str, cohort_cols: Sequence[str]
) -> DataFrame:
    """Compute the rank columns for each distinct score in each cohort."""
    score_counts = (
        filter_not_null(df, *cohort_cols, score_col)
        .groupBy(*cohort_cols, score_col)
        .agg(expr("count(*) AS _tied"))
    )
    cumulative_counts = _with_cumulative_counts(
        score_counts, score_col, list(cohort_cols)
    )
    # Twice the average rank is an integer, so quartile boundaries are evaluated exactly.
    twice_avg_rank = "(2 * _last - _tied + 1)"
    return cumulative_counts.selectExpr(
        *cohort_cols,
        score_col,
        "_last - _tied + 1 AS class_rank",
        f"{twice_avg_rank} / (2 * cohort_size) AS pct_rank",
        f"4 - (2 * {twice_avg_rank} - 1) DIV cohort_size AS quartile",
        "cohort_size",
    )


def with_rank_columns(
    df: DataFrame,
    score_col: str,
    cohort_cols: Sequence[str],
    among: DataFrame | None = None,
) -> DataFrame:
    """Add ``class_rank``, ``pct_rank``, ``quartile`` and ``cohort_size`` (the number scored).

    If ``df`` is only a subset of its cohorts, pass the full cohorts to rank against as ``among``.
    """
    population = df if among is None else among
    return df.join(
        compute_score_ranks(population, score_col, cohort_cols),
        [*cohort_cols, score_col],
        "left",
    )


def with_multi_score_ranks(
    df: DataFrame,
    score_cols: Mapping[str, str],
    cohort_cols: Sequence[str],
    key_cols: Sequence[str],
    among: DataFrame | None = None,
) -> DataFrame:
    """Add ``{name}_class_rank`` and ``{name}_quartile`` for each name and column in ``score_cols``.

    All scores are unpivoted, ranked together and joined back on ``key_cols``, which must be unique
    and non-null. The number of shuffles therefore does not grow with the number of scores.
    """
    if not score_cols:
        return df
    unpivot_expr = (
        f"posexplode(array({', '.join(score_cols.values())})) AS (_slot, _score)"
    )
    population = (df if among is None else among).selectExpr("*", unpivot_expr)
    ranked = with_rank_columns(
        df.selectExpr("*", unpivot_expr), "_score", [*cohort_cols, "_slot"], population
    )
    pivot_aggs = [
        expr(f"max({metric}) FILTER (WHERE _slot = {index}) AS {name}_{metric}")
        for index, name in enumerate(score_cols)
        for metric in ("class_rank", "quartile")
    ]
    return df.join(
        filter_not_null(ranked, "_score").groupBy(*key_cols).agg(*pivot_aggs),
        list(key_cols),
        "left",
    )


def _with_cumulative_counts(
    score_counts: DataFrame, score_col: str, cohort_cols: list[str]
) -> DataFrame:
    """Add ``_last`` (the position of the last student with each score) and ``cohort_size``."""
    if dict(score_counts.dtypes)[score_col] in _NARROW_TYPES:
        return score_counts.selectExpr(
            "*",
            *_running_sum_exprs(
                "_tied", cohort_cols, score_col, "_last", "cohort_size"
            ),
        )

    # Sampling is deterministic, so every branch sees the same boundaries. Including the count in the
    # hash stops the filter from being pushed below the aggregation, so all branches reuse its shuffle.
    row_hash = xxhash64(*score_counts.columns)
    sample = (
        score_counts.filter(row_hash % _SAMPLING_INTERVAL == 0)
        .orderBy(row_hash, *cohort_cols, score_col)
        .limit(_MAX_BOUNDARIES)
    )
    boundaries = sample.groupBy(cohort_cols).agg(
        sort_array(collect_list(score_col)).alias("_borders")
    )
    boundaries = broadcast(boundaries.filter(size("_borders") >= _MIN_BOUNDARIES))
    range_index = when(
        isnotnull("_borders"),
        bisect_range_index(score_col, "_borders", _MAX_BOUNDARIES),
    )

    ranges = score_counts.join(boundaries, cohort_cols).groupBy(
        *cohort_cols, range_index.alias("_range")
    )
    offsets = ranges.agg(expr("sum(_tied) AS _size")).selectExpr(
        "*",
        *_running_sum_exprs(
            "_size", cohort_cols, "_range", "_through_range", "_in_cohort"
        ),
    )
    with_range = (
        score_counts.join(boundaries, cohort_cols, "left")
        .withColumn("_range", range_index)
        .drop("_borders")
    )
    partition_cols = [*cohort_cols, "_range"]
    running_sums = with_range.selectExpr(
        "*",
        *_running_sum_exprs(
            "_tied", partition_cols, score_col, "_through", "_in_range"
        ),
    )
    return running_sums.join(broadcast(offsets), partition_cols, "left").selectExpr(
        *score_counts.columns,
        "_through + coalesce(_through_range - _size, 0) AS _last",
        "coalesce(_in_cohort, _in_range) AS cohort_size",
    )


def _running_sum_exprs(
    value_col: str, partition_cols: Sequence[str], order_col: str, *aliases: str
) -> list[str]:
    """Build SQL for the descending running sum and the partition total, named by the two ``aliases``."""
    window = f"PARTITION BY {', '.join(partition_cols)} ORDER BY {order_col} DESC"
    return [
        f"sum({value_col}) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND {frame_end}) AS {alias}"
        for frame_end, alias in zip(("CURRENT ROW", "UNBOUNDED FOLLOWING"), aliases)
    ]
