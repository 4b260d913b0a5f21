"""A ``lag`` for window partitions that may be too large for one task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_previous_value(
    df: DataFrame, key_cols: Sequence[str], bucket_col: str, value_col: str
) -> DataFrame:
    """Pair each value with the ``previous`` value for its key, ordered by bucket and then value.

    This is a two-level ``lag``. Each bucket is sorted separately, and the window over the whole key
    sees only each bucket's first and last values. A key's first value produces no row.
    """
    bucket_window = (
        f"PARTITION BY {', '.join(key_cols)}, {bucket_col} ORDER BY {value_col}"
    )
    key_window = f"PARTITION BY {', '.join(key_cols)} ORDER BY {bucket_col}"
    within_buckets = df.selectExpr(
        *key_cols, value_col, f"lag({value_col}) OVER ({bucket_window}) AS previous"
    )
    bucket_bounds = df.groupBy(*key_cols, bucket_col).agg(
        F.min(value_col).alias(value_col), F.max(value_col).alias("_last")
    )
    across_buckets = bucket_bounds.selectExpr(
        *key_cols, value_col, f"lag(_last) OVER ({key_window}) AS previous"
    )
    return within_buckets.unionByName(across_buckets).filter("previous IS NOT NULL")
