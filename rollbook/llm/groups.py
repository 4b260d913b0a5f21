"""Attach group aggregates to each row, using salting to spread skewed groups across tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    lit,
    pmod,
    row_number,
    xxhash64,
)

_MIN_SALT_BUCKETS = 1024


def get_salt_bucket_count(df: DataFrame) -> int:
    """Return the number of salt buckets per hot key, which scales with the shuffle partitions."""
    return max(
        _MIN_SALT_BUCKETS, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )


def salt(df: DataFrame, id_column: str) -> Column:
    """Return each row's salt bucket, derived from its id so that task retries are deterministic."""
    return pmod(xxhash64(id_column), lit(get_salt_bucket_count(df))).cast("int")


def with_group_leader(
    df: DataFrame, keys: Sequence[str], id_column: str, ties: Sequence[str] = ()
) -> DataFrame:
    """Select one leader row for each group of rows with the same non-null ``keys``.

    Adds ``leader_id`` (the smallest id, null only if all ids are null), ``group_size``, ``copy`` (a
    1-based row number among the group's rows with the same id, ordered by ``ties``) and
    ``is_leader`` (true for exactly one row per group). Group aggregates are computed with partial
    aggregation and replicated only to the group's non-empty salt buckets.
    """
    salted = df.withColumn("salt", salt(df, id_column))
    group_stats = salted.groupBy(*keys).agg(
        F.min(id_column).alias("leader_id"),
        count("*").alias("group_size"),
        collect_set("salt").alias("salt"),
    )
    members = salted.join(
        group_stats.withColumn("salt", explode("salt")), [*keys, "salt"]
    )
    id_window = Window.partitionBy(*keys, "salt", id_column).orderBy(
        *ties or [id_column]
    )
    is_leader = col(id_column).eqNullSafe(col("leader_id")) & (col("copy") == 1)
    numbered = members.withColumn("copy", row_number().over(id_window))
    return numbered.withColumn("is_leader", is_leader).drop("salt")
