"""Repartition by row count when compressed size is a poor estimate of the work per task."""

from pyspark.sql import DataFrame

# Maximum rows a task can group and sort without spilling, and minimum rows that justify a task.
MOST_ROWS = 1_000_000
_MIN_ROWS = 10_000


def repartition_by_bounded_range(rows: DataFrame, *range_cols: str) -> DataFrame:
    """Range-partition by ``range_cols``, with at most about ``MOST_ROWS`` rows per partition.

    Grouping by these columns or a superset, and writing output partitioned by the first of them,
    then needs no further shuffle. A large output partition is split across several tasks.
    """
    row_count = rows.count()
    parallelism = rows.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        1, -(-row_count // MOST_ROWS), min(parallelism, row_count // _MIN_ROWS)
    )
    return rows.repartitionByRange(num_partitions, *range_cols)
