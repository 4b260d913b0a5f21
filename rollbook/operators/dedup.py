"""Deduplication and duplicate key detection."""

from collections.abc import Sequence
from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.operators.lookup import few, skew_aware_join
from rollbook.session import materialize


def deduplicate(df: DataFrame, key_cols: Sequence[str], order_by: str) -> DataFrame:
    """Keep the first row per key. ``order_by`` is an ``ORDER BY`` list that must break all ties.

    Spark plans this as a group limit on both sides of the shuffle, so a hot key shuffles only one
    row per input partition, and unused columns are still pruned from the scan.
    """
    row_number_expr = f"row_number() OVER (PARTITION BY {', '.join(key_cols)} ORDER BY {order_by}) AS _place"
    return df.selectExpr("*", row_number_expr).filter("_place = 1").drop("_place")


def find_duplicate_keys(
    df: DataFrame, key_cols: Sequence[str], exit_stack: ExitStack | None = None
) -> DataFrame:
    """Return the keys that occur more than once, materialized until ``exit_stack`` closes.

    The keys are counted so that a small set can be broadcast to filter rows without a shuffle.
    """
    duplicate_keys = materialize(
        _repeated(df, key_cols).select(*key_cols), "shared-keys", exit_stack
    )
    return few(duplicate_keys, duplicate_keys.count())


def filter_unique_key_rows(
    df: DataFrame, key_cols: Sequence[str], duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Return the rows whose key occurs exactly once. Duplicates are aggregated before the shuffle.

    If no key is null, pass the result of :func:`find_duplicate_keys` to skip the aggregation.
    """
    if duplicate_keys is not None:
        return df.join(duplicate_keys, list(key_cols), "left_anti")
    value_aggs = [
        expr(f"first(`{name}`) AS `{name}`")
        for name in df.columns
        if name not in key_cols
    ]
    per_key = df.groupBy(*key_cols).agg(expr("count(*) AS _rows"), *value_aggs)
    return per_key.filter("_rows = 1").drop("_rows")


def filter_duplicate_key_rows(
    df: DataFrame, key_cols: Sequence[str], duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Return all rows with a duplicated non-null key, including the first occurrence.

    Pass ``duplicate_keys`` to reuse an existing result of :func:`find_duplicate_keys`.
    """
    return skew_aware_join(
        df,
        _repeated(df, key_cols) if duplicate_keys is None else duplicate_keys,
        key_cols,
        "left_semi",
    )


def _repeated(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    return df.groupBy(*key_cols).count().filter("count > 1")
