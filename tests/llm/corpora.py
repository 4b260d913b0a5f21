"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import create_map, lit

from tests.support import make_df, get_sample_extracts_dir

# Column names that the operators use internally.
COLLIDING_COLUMNS = (
    "row row_key hash salt copy kept data content count lane rank score words twin place"
    " fingerprint position payload sha turns terms shard"
).split()


def generate_text(seed: int, num_words: int, vocabulary: int = 5000) -> str:
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(num_words))


def with_colliding_columns(df: DataFrame) -> DataFrame:
    """Add columns with colliding or dotted names, which must not affect an operator's result."""
    extra_columns = {name: lit(name) for name in COLLIDING_COLUMNS}
    return df.withColumns({**extra_columns, "a.b": create_map(lit(1), lit(2))})


def make_corpus_df(
    spark: SparkSession, rows: Iterable[Sequence], partitions: int = 3
) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return with_colliding_columns(
        make_df(spark, "doc_id long, text string", rows).repartition(partitions)
    )


def read_sample_table(name: str, *columns: str, size: str = "sf0.001") -> list[tuple]:
    table = pq.read_table(
        f"{get_sample_extracts_dir(size)}/{name}.parquet", columns=list(columns)
    )
    return list(zip(*(column.to_pylist() for column in table.columns)))


def assert_no_python_operators(df: DataFrame) -> None:
    plan = df._jdf.queryExecution().executedPlan().toString()
    slow_operators = (
        "Python",
        "InPandas",
        "InArrow",
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
    )
    assert not [operator for operator in slow_operators if operator in plan]
