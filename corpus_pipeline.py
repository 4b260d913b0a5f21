"""Pipeline that turns raw documents into packed training sequences.

Each stage takes the session, the previous stage's output and the input table directory. Every
stage except the last returns complete, unmodified document rows.

All stages treat null text as empty, process long text without truncation, allow null ids, pass
through extra columns of any name, and return empty output for empty input.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession

from rollbook.llm import documents, jobs, mixing
from rollbook.llm.exact_dedup import drop_exact_duplicates
from rollbook.llm.simhash import drop_near_duplicates
from rollbook.llm.toxicity import drop_toxic
from rollbook.session import materialize, working_copies


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by their nearest labelled examples.

    Duplicate rows are kept or dropped together, and a score equal to the threshold is dropped. If
    there are no labels, all documents are kept.
    """
    return drop_toxic(
        docs, jobs.read_training_labels(spark, sf_dir), jobs.TOXICITY_THRESHOLD
    )


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the smallest id.

    Null ids sort last, and exactly one of any identical rows is kept.
    """
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop SimHash near-duplicates, keeping the smallest id in each connected component.

    Texts with no words form a single component, and exactly one of any identical rows is kept.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Interleave sources by target weight, producing as many rows as the input.

    Small sources are upsampled and large ones are downsampled. Null is treated as its own source,
    and ties between scheduling deadlines are broken by source sort order.
    """
    return mixing.mix(docs, jobs.compute_target_weights(docs), slots=docs.count())


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise the materialized mixture and pack it into 4096-token sequences, numbered in order.

    Empty text yields only the EOS token, and duplicate rows are packed once per occurrence.
    """
    return jobs.build_training_sequences(
        documents.with_storage_position(docs), order_by="position"
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("simhash_near_dedup", remove_near_copies),
    ("mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table.

    Each stage's output is materialized as Parquet and deleted once the next output is written.
    A stage's temporary data is deleted as soon as its own output is written.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    cleanup_stack = ExitStack()
    for name, stage in STAGES:
        with cleanup_stack.pop_all(), working_copies():
            docs = materialize(stage(spark, docs, sf_dir), name, until=cleanup_stack)
    return docs
