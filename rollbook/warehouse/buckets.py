"""Bucket count sizing for keyed tables.

Each bucket is one merge task and one file per year. Too few buckets limit parallelism on a large
table, and too many split a small table into thousands of tiny files. The count therefore scales
with data size, using the same settings that Spark uses to size file scan splits.
"""

from pyspark.sql import DataFrame, SparkSession

# Sets a fixed bucket count for new and compacted tables, and disables automatic rebucketing.
BUCKETS_CONF = "spark.rollbook.buckets"


def compute_bucket_count(spark: SparkSession, *dfs: DataFrame) -> int:
    """Compute the bucket count for a table that will hold all the given DataFrames.

    No bucket exceeds the maximum split size, and each core gets a bucket as long as the bucket
    size is at least the file open cost.
    """
    if fixed_count := spark.conf.get(BUCKETS_CONF, None):
        return int(fixed_count)
    conf = spark._jsparkSession.sessionState().conf()
    cores = spark.sparkContext.defaultParallelism
    min_bytes = max(conf.filesOpenCostInBytes(), 1)
    max_bytes = conf.filesMaxPartitionBytes()
    # Database sources have no size statistics. Use all cores for them; they are measured once stored.
    sizes = map(_get_largest_input_bytes, dfs)
    total_bytes = sum(
        size if size < conf.defaultSizeInBytes() else cores * min_bytes
        for size in sizes
    )
    target_count = max(
        1, -(-total_bytes // max_bytes), min(cores, total_bytes // min_bytes)
    )
    return min(target_count, conf.bucketingMaxBuckets())


def needs_rebucketing(num_buckets: int, stored: DataFrame, batch: DataFrame) -> bool:
    """Return whether the table plus the batch needs more than twice the current bucket count.

    Doubling amortizes rewrites: their total cost is at most twice that of the last one.
    """
    spark = stored.sparkSession
    is_fixed = spark.conf.get(BUCKETS_CONF, None)
    return not is_fixed and compute_bucket_count(spark, stored, batch) > 2 * num_buckets


def _get_largest_input_bytes(rows: DataFrame) -> int:
    """Return the size in bytes of the plan's largest leaf relation, without running a Spark job."""
    leaves = rows._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        leaves.apply(i).computeStats().sizeInBytes() for i in range(leaves.size())
    )
