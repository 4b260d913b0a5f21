"""Exact deduplication: group by a 128-bit content hash, then compare bytes within each group.

Texts are duplicates if they are identical after collapsing each run of ASCII whitespace to a single
space. The initial grouping uses only ids and hashes. Texts are then fetched and compared for groups
with more than one row, so a hash collision never merges two different documents.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, regexp_replace, sha2, substring, unhex

from rollbook.llm import documents
from rollbook.llm.groups import with_group_leader
from rollbook.session import materialize

# Matches any whitespace run except a single space, which is already normalised.
IRREGULAR_WHITESPACE_PATTERN = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"


def exact_duplicates(docs: DataFrame, hash_bytes: int = 16) -> DataFrame:
    """Assign each document to its group of exact duplicates, with one output row per input row.

    Returns ``doc_id``, ``keep_id`` (the group's smallest id), ``group_size``, ``kept``,
    ``text_sha256`` (of the normalised text; its first ``hash_bytes`` are the content hash) and
    ``row_key``.

    Null text is treated as empty, and empty texts are duplicates of each other. Texts are compared
    in full regardless of length. Null ids sort last. Duplicate rows are all counted, and exactly
    one row per group is ``kept`` even if its id appears twice. Other columns are ignored, and empty
    input produces empty output.
    """

    def add_content_hash(df: DataFrame) -> DataFrame:
        content = regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " ").cast(
            "binary"
        )
        return (
            df.select("doc_id", "row_key", content.alias("content"))
            .withColumn("text_sha256", sha2("content", 256))
            .withColumn("hash", unhex(substring("text_sha256", 1, 2 * hash_bytes)))
        )

    def assign_groups(df: DataFrame, *keys: str) -> DataFrame:
        return with_group_leader(df, keys, "doc_id", ties=["row_key"]).select(
            "doc_id",
            col("leader_id").alias("keep_id"),
            "group_size",
            col("is_leader").alias("kept"),
            "text_sha256",
            "row_key",
        )

    texts = docs.select("doc_id", documents.row_key(), documents.text().alias("text"))
    hashes = materialize(add_content_hash(texts).drop("content"), "content-hashes")
    hash_groups = materialize(assign_groups(hashes, "hash"), "hash-groups")
    candidates = texts.join(
        hash_groups.filter("group_size > 1"), "row_key", "left_semi"
    )
    content_groups = assign_groups(
        materialize(add_content_hash(candidates), "suspected-copies"), "hash", "content"
    )
    return hash_groups.filter("group_size = 1").unionByName(content_groups)


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the rows kept by :func:`exact_duplicates`, with all columns unchanged."""
    return documents.filter_by_verdicts(docs, exact_duplicates(docs))
