"""Join hints and joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

# Number of salt buckets a hot key on the right side of a left join is spread across.
NUM_SALT_BUCKETS = 1024

# Maximum number of keys to broadcast (about 50 MB).
FEW_KEYS = 1_000_000


def few(keys: DataFrame, max_row_count: int) -> DataFrame:
    """Broadcast a narrow DataFrame if its known row bound is small enough; otherwise add no hint."""
    return broadcast(keys) if max_row_count <= FEW_KEYS else keys


def many(keys: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that a DataFrame of unbounded size is not broadcast.

    Spark estimates size from compressed files, which can make millions of keys look small.
    """
    return keys.hint("merge")


def skew_aware_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table just aggregated by ``key``, allowing skewed partitions to be split.

    Adaptive query execution (AQE) spreads a hot key, including null, across tasks only when both
    sides come directly from a shuffle. An aggregate on the join key does not: Spark reuses its
    partitioning, so all rows for the key land in one task. Adding a hash of the key to the join
    matches the same rows but forces a separate shuffle of the lookup table. This also gives Spark
    the table's actual size, so it can switch to a broadcast join if the table is small.
    """
    key_hash_expr = f"xxhash64({', '.join(key)}) AS _key_hash"
    left = rows.selectExpr("*", key_hash_expr)
    right = lookup_df.selectExpr("*", key_hash_expr)
    return left.join(right, [*key, "_key_hash"], how).drop("_key_hash")


def salted_left_join(
    rows: DataFrame, lookup_df: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Left-join to a lookup table of distinct rows that may have a hot key.

    AQE never splits the right side of a left join, so that side is salted. Each left row is first
    joined to the salt buckets containing its key, so only rows with multiple matches are replicated.
    """
    salted_lookup = lookup_df.selectExpr(
        "*", f"pmod(xxhash64(*), {NUM_SALT_BUCKETS}) AS _slice"
    )
    salted_rows = rows.join(
        salted_lookup.select(*key, "_slice").distinct(), list(key), "left"
    )
    return salted_rows.join(salted_lookup, [*key, "_slice"], "left").drop("_slice")
