"""Helpers for reading a documents table and applying per-row keep/drop decisions to it."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    monotonically_increasing_id,
    struct,
    to_json,
    xxhash64,
)

from rollbook.operators.lookup import few
from rollbook.session import materialize


def text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return coalesce(col("text").cast("string"), lit(""))


def row_key() -> Column:
    """Return a compact key that identifies a document even if ``doc_id`` is null or duplicated."""
    doc_id = col("doc_id").cast("long")
    key_fields = coalesce(doc_id, lit(0)).alias("id"), xxhash64(doc_id, text()).alias(
        "hash"
    )
    return struct(*key_fields).alias("row_key")


def duplicate_row_id() -> Column:
    """Return an id that separates rows sharing a :func:`row_key` across explode and aggregation.

    The id can change on task retry, so group by it only after repartitioning by the key alone.
    """
    return monotonically_increasing_id()


def filter_by_verdicts(docs: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Filter ``docs``, preserving all columns, using each row's ``row_key`` and ``kept`` flag.

    Only keys with at least one dropped row are joined to the documents, so no text is shuffled as
    long as those keys can be broadcast. If duplicate rows are only partly kept, exactly one remains.
    """
    key_verdicts = verdicts.groupBy("row_key").agg(
        bool_or("kept").alias("one_stays"), bool_and("kept").alias("all_stay")
    )
    drop_keys = materialize(
        key_verdicts.filter("NOT all_stay").drop("all_stay"), "losing-keys"
    )
    n_drop_keys, n_dedup_keys = drop_keys.agg(count("*"), count_if("one_stays")).first()

    keyed_docs = docs.select(row_key(), struct("*").alias("row"))
    unaffected = keyed_docs.join(few(drop_keys, n_drop_keys), "row_key", "left_anti")
    duplicates = keyed_docs.join(
        few(drop_keys.filter("one_stays"), n_dedup_keys), "row_key", "left_semi"
    )
    # Rows with the same key can differ in other columns, whose types may not be orderable.
    tiebreaker = to_json(col("row").withField("text", col("row.text").isNull()))
    row_number = F.row_number().over(Window.partitionBy("row_key").orderBy(tiebreaker))
    deduplicated = (
        duplicates.withColumn("place", row_number).filter("place = 1").drop("place")
    )
    return unaffected.union(deduplicated).select("row.*")


def with_storage_position(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text`` and ``position`` for rows read directly from Parquet files.

    Spark writes sorted rows in file name order, but may read the files in any order. ``position``
    is a 0-based row index across the files sorted by name, which recovers the original order.
    """
    metadata = docs.metadataColumn("_metadata")
    rows = docs.select(
        "doc_id",
        "text",
        metadata.file_path.alias("file"),
        metadata.row_index.alias("n"),
    )
    offset = expr("sum(count) OVER (ORDER BY file) - count AS earlier")
    file_offsets = few(
        rows.groupBy("file").count().select("file", offset), len(docs.inputFiles())
    )
    return rows.join(file_offsets, "file").selectExpr(
        "doc_id", "text", "earlier + n AS position"
    )
