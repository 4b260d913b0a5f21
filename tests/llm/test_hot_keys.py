"""Skew tests: a hot key with a third of all rows is spread across tasks, even with AQE disabled."""

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id, struct, to_json

from rollbook.llm.crawl import archive_pages
from rollbook.llm.exact_dedup import exact_duplicates
from rollbook.llm.mixing import build_schedule
from rollbook.llm.simhash import near_duplicates

NUM_ROWS = 9000


@pytest.fixture(scope="module")
def crowded(spark) -> DataFrame:
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    session.conf.set("spark.sql.adaptive.enabled", False)
    return session.range(NUM_ROWS, numPartitions=4).selectExpr(
        "id AS doc_id",
        "if(id % 3 = 0, 'the same', sha2(string(id), 256)) AS text",
        "if(id % 3 = 0, 'hot', string(id % 7)) AS source",
    )


@pytest.mark.parametrize(
    "operator",
    [
        exact_duplicates,
        near_duplicates,
        lambda docs_df: build_schedule(docs_df, {"hot": 1, None: 2}),
    ],
    ids=["exact copies", "near copies", "mixing"],
)
def test_spreads_hot_key_across_partitions(crowded, operator):
    result_df = operator(crowded).select(
        spark_partition_id().alias("task"), struct("*").alias("row")
    )

    partition_sizes = result_df.groupBy("task").agg(count(to_json("row"))).collect()

    assert sum(size for _, size in partition_sizes) == NUM_ROWS
    assert max(size for _, size in partition_sizes) < NUM_ROWS / 5


def test_spreads_duplicate_pages_across_archives(crowded, tmp_path):
    pages_df = crowded.toDF("page_id", "html", "url")

    archives_df = archive_pages(pages_df, str(tmp_path), min_revisit_bytes=1)

    assert archives_df.agg(
        F.sum("records"), F.max("records") < NUM_ROWS / 5
    ).first() == (NUM_ROWS, True)
