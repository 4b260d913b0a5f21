"""Shared streaming helpers: the file source and exactly-once micro-batch processing."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from rollbook.sources.extracts import Extract
from rollbook.warehouse.versions import IdempotencyKey


def read_extract_stream(
    spark: SparkSession,
    folder: str,
    extract: Extract,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream an extract's Parquet files as they land in ``folder``, using its declared schema."""
    reader = spark.readStream.schema(extract.schema).option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def build_foreach_batch_writer(
    stream_df: DataFrame,
    checkpoint: str,
    process_batch: Callable[[DataFrame, IdempotencyKey], object],
) -> DataStreamWriter:
    """Build a writer that calls ``process_batch`` with each micro-batch and its idempotency key.

    After a restart, Spark may replay the last micro-batch with the same key. Non-idempotent writes
    must pass the key to the warehouse, which commits it atomically with the rows.
    """

    def on_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        process_batch(batch_df, IdempotencyKey(query_id or checkpoint, str(batch_id)))

    writer = stream_df.writeStream.outputMode("update").option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(on_batch)
