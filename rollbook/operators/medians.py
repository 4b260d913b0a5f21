"""Exact medians for groups of any size.

Spark's ``median`` keeps the counts of a group's distinct values in a single buffer. The buffer is
usually small, but not for a group with millions of distinct values. Clamping values to a range
that contains the middle values does not change the median, so high-cardinality groups are clamped
first. Histograms narrow the range iteratively until few distinct values remain.
"""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    collect_list,
    count,
    greatest,
    isnotnull,
    least,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from rollbook.operators.lookup import skew_aware_join
from rollbook.operators.ranking import bisect_range_index
from rollbook.session import materialize

# Sample one in N distinct values. A group is high-cardinality if it has _MIN_BOUNDARIES or more samples.
_SAMPLING_INTERVAL = 1024
_MIN_BOUNDARIES = 8
_MAX_BOUNDARIES = 127


def reduce_median_cardinality(
    df: DataFrame,
    group_cols: Sequence[str],
    value_col: str,
    exit_stack: ExitStack | None = None,
) -> DataFrame:
    """Clamp ``value_col`` to at most a few thousand distinct values per group, preserving the median.

    Group columns may be null, and null values stay null. If no group is high-cardinality, this
    costs one scan and changes no rows. Intermediates stay materialized until ``exit_stack`` closes.
    """
    df = df.withColumn("_group", struct(*group_cols))
    while not (boundaries := _sample_boundaries(df, value_col)).isEmpty():
        median_ranges = materialize(
            _find_median_ranges(df, boundaries, value_col), "median-bands", exit_stack
        )
        clamped = when(
            isnotnull(value_col), least(greatest(value_col, "_low"), "_high")
        )
        df = (
            skew_aware_join(df, median_ranges, ["_group"])
            .withColumn(value_col, clamped)
            .drop("_low", "_high")
        )
    return df.drop("_group")


def _sample_boundaries(df: DataFrame, value_col: str) -> DataFrame:
    """Return sorted bin boundaries per high-cardinality group, sampled deterministically by hash."""
    hashed = df.select(
        "_group", value_col, xxhash64("_group", value_col).alias("_draw")
    )
    sample = hashed.filter(
        f"{value_col} IS NOT NULL AND _draw % {_SAMPLING_INTERVAL} = 0"
    ).distinct()
    row_number_expr = "row_number() OVER (PARTITION BY _group ORDER BY _draw) AS _place"
    capped_sample = sample.selectExpr("*", row_number_expr).filter(
        f"_place <= {_MAX_BOUNDARIES}"
    )
    boundaries = capped_sample.groupBy("_group").agg(
        sort_array(collect_list(value_col)).alias("_borders")
    )
    return boundaries.filter(size("_borders") >= _MIN_BOUNDARIES)


def _find_median_ranges(
    df: DataFrame, boundaries: DataFrame, value_col: str
) -> DataFrame:
    """Return the range of the one or two bins holding each high-cardinality group's middle values."""
    with_boundaries = skew_aware_join(
        df.filter(isnotnull(value_col)), boundaries, ["_group"], "inner"
    )
    bins = with_boundaries.groupBy(
        "_group",
        bisect_range_index(value_col, "_borders", _MAX_BOUNDARIES).alias("_bin"),
    )
    histogram = bins.agg(
        count("*").alias("_rows"),
        F.min(value_col).alias("_low"),
        F.max(value_col).alias("_high"),
    )
    cumulative = histogram.selectExpr(
        "*",
        "sum(_rows) OVER (PARTITION BY _group ORDER BY _bin) AS _upto",
        "sum(_rows) OVER (PARTITION BY _group) AS _all",
    )
    median_bins = cumulative.filter("2 * _upto >= _all AND 2 * (_upto - _rows) <= _all")
    return median_bins.groupBy("_group").agg(
        F.min("_low").alias("_low"), F.max("_high").alias("_high")
    )
