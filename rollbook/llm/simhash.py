"""Near-duplicate detection by SimHash fingerprints and a binary trie self-join.

Fingerprints are deduplicated before the join. The top levels of their trie partition them into
shards of bounded size, with longer prefixes in dense regions. A self-join of those levels finds the
shard pairs that can contain close fingerprints, and a task then traverses each such pair down to
the leaves. Both traversals prune a node pair as soon as its prefixes differ in too many bits.
"""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    arrow_udf,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    xxhash64,
)

from rollbook.llm import documents
from rollbook.llm.arrays import slice_by_bytes, concat_ranges, releasing
from rollbook.llm.groups import with_group_leader
from rollbook.llm.hamming_trie import BITS, HammingTrie
from rollbook.operators.components import connected_components, relabel_nodes
from rollbook.session import materialize

_SEED = 42
_BATCH_BYTES = 1 << 19
_SHINGLES_PER_BATCH = 1 << 17
_SAMPLES_PER_SHARD = 64
_MAX_SHARDS = 1 << 13


def near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    shard_size: int = 1 << 16,
) -> DataFrame:
    """Assign each document to a near-duplicate cluster, returning one row per input row.

    Documents are linked if their fingerprints (see :func:`compute_fingerprints`) differ in at most
    ``max_distance`` bits. Returns ``doc_id``, ``fingerprint``, ``component_id`` (the smallest id in
    the connected component), ``component_size``, ``kept`` (true for exactly one row per component)
    and ``row_key``.

    Null, empty and blank texts have fingerprint zero and are linked like any other. Long texts are
    not truncated. Null ids rank last, and duplicate rows share a component. Other columns are
    ignored, and empty input produces empty output.
    """
    fingerprints = materialize(
        compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    components = connected_components(
        find_close_pairs(fingerprints, max_distance, shard_size)
    )
    labelled = relabel_nodes(
        fingerprints.withColumn("component", col("fingerprint")),
        "component",
        materialize(components, "components"),
    )
    clusters = with_group_leader(
        materialize(labelled, "classes"), ["component"], "doc_id", ["row_key"]
    )
    return clusters.select(
        "doc_id",
        "fingerprint",
        col("leader_id").alias("component_id"),
        col("group_size").alias("component_size"),
        col("is_leader").alias("kept"),
        "row_key",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 3, max_distance: int = 2
) -> DataFrame:
    """Return the rows that :func:`near_duplicates` keeps, with all columns unchanged."""
    return documents.filter_by_verdicts(
        docs, near_duplicates(docs, shingle_words, max_distance)
    )


def compute_fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """Return ``doc_id``, ``row_key`` and each text's 64-bit SimHash as ``fingerprint``.

    Words are split on ASCII whitespace, with A-Z lowercased. A shingle is ``shingle_words``
    consecutive words joined by spaces, or all the words if there are fewer. A bit is set if it is
    set in the XXH64 hash of more than half the shingles, counting duplicates.
    """

    @releasing
    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["data"]
            chunks = [
                _compute_simhash(texts[row_slice], shingle_words)
                for row_slice in slice_by_bytes(texts, _BATCH_BYTES)
            ]
            fingerprints = np.concatenate([np.empty(0, np.int64), *chunks])
            yield batch.drop_columns("data").append_column(
                "fingerprint", pa.array(fingerprints)
            )

    texts = docs.select(
        "doc_id", documents.row_key(), documents.text().cast("binary").alias("data")
    )
    return texts.mapInArrow(
        fingerprint_batches, texts.drop("data").schema.add("fingerprint", "long")
    )


def find_close_pairs(
    fingerprints: DataFrame, max_distance: int = 2, shard_size: int = 1 << 16
) -> DataFrame:
    """Return each pair ``a``, ``b`` of distinct ``fingerprint`` values within ``max_distance`` once.

    Shards hold up to about ``shard_size`` values, and grow if there would otherwise be more than
    roughly ten thousand shards. The top of the trie is built from a sample of up to about half a
    million values; the sample affects only the partitioning, not the result.
    """
    distinct = materialize(
        fingerprints.select("fingerprint").dropna().distinct(), "distinct-prints"
    )
    shard_size = max(shard_size, distinct.count() // _MAX_SHARDS)
    sample_interval = max(1, shard_size // _SAMPLES_PER_SHARD)
    sample = distinct.filter(
        pmod(xxhash64("fingerprint"), lit(sample_interval)) == 0
    ).toArrow()
    starts, prefix_bits = _compute_shard_prefixes(
        sample["fingerprint"].to_numpy().view(np.uint64), shard_size // sample_interval
    )

    @arrow_udf("long")
    def assign_shard(values: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(starts, values.to_numpy().view(np.uint64), "right") - 1
        )

    def join_shard_pair(table: pa.Table) -> pa.Table:
        is_cross_shard = table["left"][0] != table["right"][0]
        values = np.sort(
            table["members"].combine_chunks().flatten().to_numpy().view(np.uint64)
        )
        pair_indices = [np.empty((2, 0), np.int32)]
        if table.num_rows == 1 + is_cross_shard:
            pair_indices += HammingTrie(values).pairs(
                max_distance, across_root=is_cross_shard
            )
        a, b = values.view(np.int64)[np.concatenate(pair_indices, axis=1)]
        return pa.table({"a": a, "b": b})

    shard_ids = np.arange(len(starts))
    left, right = np.hstack(
        [(shard_ids, shard_ids), *HammingTrie(starts, prefix_bits).pairs(max_distance)]
    )
    shard_pairs = fingerprints.sparkSession.createDataFrame(
        pa.table({"left": left, "right": right})
    )
    pairs_by_shard = shard_pairs.withColumn(
        "shard", explode(array_distinct(array("left", "right")))
    )
    shards = distinct.withColumn("shard", assign_shard("fingerprint")).groupBy("shard")
    pair_members = shards.agg(collect_list("fingerprint").alias("members")).join(
        pairs_by_shard, "shard"
    )
    partitioned = pair_members.repartition(
        min(len(left), 4 * len(starts)), "left", "right"
    )
    return partitioned.groupBy("left", "right").applyInArrow(
        join_shard_pair, "a long, b long"
    )


def _compute_shard_prefixes(
    sample: np.ndarray, max_samples: int
) -> tuple[np.ndarray, np.ndarray]:
    """Partition the value space into prefixes that each match at most ``max_samples`` samples.

    Returns the start value and bit length of each prefix.
    """
    sample = sorted(sample.tolist())

    def iter_leaves(start: int, prefix_bits: int) -> Iterator[tuple[int, int]]:
        width = 1 << (BITS - prefix_bits)
        if (
            bisect_left(sample, start + width) - bisect_left(sample, start)
            <= max_samples
        ):
            yield start, prefix_bits
        else:
            yield from iter_leaves(start, prefix_bits + 1)
            yield from iter_leaves(start + width // 2, prefix_bits + 1)

    starts, prefix_bits = zip(*iter_leaves(0, 0))
    return np.array(starts, np.uint64), np.array(prefix_bits, np.uint8)


def _compute_simhash(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = [text.lower().split() for text in texts.to_pylist()]
    word_counts = np.array([len(doc_words) for doc_words in words])
    buffer = (
        b" ".join([b" ".join(doc_words) for doc_words in words if doc_words]) + b" "
    )
    word_starts = np.append(
        0, np.flatnonzero(np.frombuffer(buffer, np.uint8) == ord(" ")) + 1
    )

    widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - widths + 1, 0)
    doc_index = np.repeat(np.arange(len(texts)), shingle_counts)
    first_word = concat_ranges(np.cumsum(word_counts) - word_counts, shingle_counts)
    starts = word_starts[first_word]
    ends = word_starts[first_word + widths[doc_index]] - 1
    hashes = np.empty(len(doc_index), "<u8")
    for chunk_start in range(0, len(doc_index), _SHINGLES_PER_BATCH):
        chunk = slice(chunk_start, chunk_start + _SHINGLES_PER_BATCH)
        shingles = map(
            buffer.__getitem__, map(slice, starts[chunk].tolist(), ends[chunk].tolist())
        )
        hashes[chunk] = np.fromiter(
            map(xxhash.xxh64_intdigest, shingles, repeat(_SEED)), "<u8"
        )

    has_words = shingle_counts > 0
    offsets = (np.cumsum(shingle_counts) - shingle_counts)[has_words]
    result = np.zeros(len(texts), np.uint64)
    for bit in np.arange(BITS, dtype=np.uint64):
        votes = np.add.reduceat(hashes >> bit & np.uint64(1), offsets).astype(np.int64)
        result[has_words] |= (2 * votes > shingle_counts[has_words]).astype(
            np.uint64
        ) << bit
    return result.view(np.int64)
