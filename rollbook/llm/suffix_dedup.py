"""Exact substring deduplication across a corpus, using a distributed suffix sort.

1. Splitters are chosen from a sample of suffixes.
2. Suffixes are range-partitioned into buckets by their leading tokens. See
   :mod:`rollbook.llm.suffix_runs` for the sort order and for how suffixes share their bytes. As in
   any distribution sort, a single pass has limited fan-out, so oversized buckets are repartitioned
   in a second pass within the same job.
3. Each bucket is sorted with multikey quicksort and adjacent suffixes are compared. The bucket's
   two boundary splitters are included in the sort. They are real suffixes, so duplicates are found
   across bucket boundaries, and any number of copies of a passage can span many buckets.
4. The duplicate spans are joined back to their documents and removed.

Comparisons use the actual bytes, never hashes. For the motivation, see Lee et al., "Deduplicating
training data makes language models better" (ACL 2022).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_set,
    expr,
    inline,
    lit,
    pmod,
    sequence,
    struct,
    substring,
    transform,
    xxhash64,
)

from rollbook.llm import documents
from rollbook.llm.arrays import flag_group_starts, strings_to_buffers, slice_by_bytes
from rollbook.llm.suffix_runs import (
    RUN_DTYPE,
    SuffixRuns,
    merge_adjacent_runs,
    count_prefix_frequencies,
    sort_distinct_keys,
)
from rollbook.llm.suffix_sort import TOKEN_BYTES
from rollbook.session import materialize

_SAMPLES_PER_BUCKET = 32
_BLOCK_BYTES = 1 << 21
_SUFFIXES_PER_TASK = 1 << 24

# A shuffle message for a bucket contains compressed runs ("records" and "data"), records of windows
# already known to be duplicates ("settled"), or one of the bucket's boundary splitters ("fence").
_PAYLOAD_COLUMNS = ("records", "data", "settled", "fence")
_MESSAGE_SCHEMA = pa.schema(
    {"bucket": pa.int64(), **dict.fromkeys(_PAYLOAD_COLUMNS, pa.binary())}
)
_MESSAGE_DDL = ", ".join(
    ["bucket long", *(f"{name} binary" for name in _PAYLOAD_COLUMNS)]
)
_SALTED_BUCKET_KEY = ("bucket", "share")
_REPEATS_DDL = "id long, hash long, start int, count int"
_CLEANED_DDL = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"


def remove_duplicate_substrings(
    docs: DataFrame,
    min_length: int = 200,
    bucket_suffixes: int = 1 << 23,
    max_sample: int = 1 << 17,
) -> DataFrame:
    """Remove every byte covered by a window of ``min_length`` UTF-8 bytes that also occurs elsewhere.

    Returns one row per input row: ``doc_id``, ``n_bytes``, ``removed`` (maximal spans, as half-open
    byte ranges) and ``kept`` (the remaining bytes; a removal may split a multi-byte character).
    All occurrences are removed, including repeats within a document. Matches never cross document
    boundaries.

    Each task sorts about ``bucket_suffixes`` suffixes, using roughly 15 bytes of memory per suffix.
    The driver collects about ``max_sample`` sampled keys and broadcasts no more than that. The rest
    of the sample stays in a table and provides the splitters that subdivide the first-pass buckets.

    Null text is treated as empty. Texts shorter than ``min_length`` are unchanged, and long texts
    are processed in blocks. Ids may be null or non-unique; duplicate rows count as copies of each
    other. Other columns are ignored, and empty input produces empty output.
    """
    if min_length < TOKEN_BYTES:
        raise ValueError(f"min_length must be at least {TOKEN_BYTES}")
    texts = docs.select(
        col("doc_id").cast("long"),
        documents.row_key(),
        documents.text().cast("binary").alias("data"),
    )
    eligible_texts = texts.select("row_key.*", lit(0).alias("start"), "data").filter(
        F.length("data") >= min_length
    )
    repeats = _find_repeated_windows(
        eligible_texts, min_length, bucket_suffixes, max_sample
    )
    span = array("start", col("start") + col("count") + min_length - 1)
    spans = repeats.groupBy(struct("id", "hash").alias("row_key")).agg(
        collect_set(span).alias("spans")
    )
    texts_with_spans = texts.mapInArrow(_compress_texts, texts.schema).join(
        spans, "row_key", "left"
    )
    return texts_with_spans.drop("row_key").mapInArrow(
        _remove_spans_from_batches, _CLEANED_DDL
    )


def _find_repeated_windows(
    texts: DataFrame, length: int, bucket_size: int, max_sample: int
) -> DataFrame:
    spark = texts.sparkSession
    step = max(1, bucket_size // _SAMPLES_PER_BUCKET)
    sample = materialize(_sample_keys(texts, length, step), "suffix-sample")
    sample_size = sample.count()
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    n_partitions = max(shuffle_partitions, sample_size * step // _SUFFIXES_PER_TASK)

    downsample_factor = max(1, -(-sample_size // max_sample))
    driver_sample = sample.filter(xxhash64("key") % downsample_factor == 0).toArrow()
    splitters = _choose_splitters(
        _collect_sorted_keys(driver_sample["key"], length), length
    )

    def partition_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for runs, known_repeats in _iter_suffix_runs(length, batch):
                yield _partition_suffixes(runs, known_repeats, splitters)

    messages = texts.mapInArrow(partition_batches, _MESSAGE_DDL)
    if downsample_factor > 1:
        messages = _repartition_buckets(
            messages, sample, splitters, length, downsample_factor, n_partitions
        )
    else:
        messages = messages.union(
            spark.createDataFrame(
                pa.table(_build_boundary_messages(splitters)), _MESSAGE_DDL
            )
        )
    # Buckets are similar in size, so assign them round-robin; hash partitioning would cause skew.
    partition_id = expr(
        f"int(pmod(hash(shiftright(bucket, 32)) + (bucket & 4294967295), {n_partitions}))"
    )
    partitioned = messages.withColumn("task", partition_id).repartitionById(
        n_partitions, "task"
    )
    buckets = partitioned.groupBy("task", "bucket")
    return buckets.applyInArrow(
        lambda bucket: _find_bucket_repeats(bucket, length), _REPEATS_DDL
    )


def _sample_keys(texts: DataFrame, length: int, step: int) -> DataFrame:
    """Sample the key of every ``step``-th suffix, from a pseudorandom offset in each document."""

    def extract_keys(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = SuffixRuns.of_texts(
                length, *strings_to_buffers(batch["data"]), _build_origin_records(batch)
            )
            yield pa.record_batch({"key": _to_binary_array(runs.keys())})

    first = pmod("hash", lit(step)).cast("int")
    last = F.length("data") - length
    windows = transform(
        sequence(first, last, lit(step)),
        lambda pos: struct(
            pos.alias("start"), substring("data", pos + 1, length).alias("data")
        ),
    )
    sampled_windows = texts.filter(first <= last).select("id", "hash", inline(windows))
    return sampled_windows.mapInArrow(extract_keys, "key binary")


def _collect_sorted_keys(column: pa.Array | pa.ChunkedArray, length: int) -> np.ndarray:
    return sort_distinct_keys(length, column.drop_null().to_pylist())


def _choose_splitters(keys: np.ndarray, length: int) -> np.ndarray:
    # Suffixes with a very common prefix are shuffled individually, so fewer fit in a bucket.
    is_splitter = count_prefix_frequencies(length, keys) > 2 * _SAMPLES_PER_BUCKET
    is_splitter[_SAMPLES_PER_BUCKET::_SAMPLES_PER_BUCKET] = True
    return keys[is_splitter]


def _repartition_buckets(
    messages: DataFrame,
    sample: DataFrame,
    boundaries: np.ndarray,
    length: int,
    n_salts: int,
    n_partitions: int,
) -> DataFrame:
    """Subdivide each bucket by the sampled keys in its range, salting it across ``n_salts`` tasks."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for keys in (_collect_sorted_keys(batch["key"], length) for batch in batches):
            buckets = np.searchsorted(boundaries, keys, "right")
            yield pa.record_batch({"bucket": buckets, "key": _to_binary_array(keys)})

    def choose_inner_splitters(bucket_sample: pa.Table) -> pa.Table:
        keys = _choose_splitters(
            _collect_sorted_keys(bucket_sample["key"], length), length
        )
        return pa.table(
            {"bucket": bucket_sample["bucket"][:1], "keys": [keys.tobytes()]}
        )

    def split_bucket(
        group_key: tuple[pa.Scalar, ...],
        bucket_messages: pa.Table,
        inner_splitters: pa.Table,
    ) -> pa.Table:
        bucket, salt = (part.as_py() for part in group_key)
        splitters = np.union1d(
            _collect_sorted_keys(inner_splitters["keys"], length),
            _get_adjacent_splitters(boundaries, bucket),
        )
        runs = SuffixRuns.of_bytes(
            length,
            _opened(bucket_messages["records"]),
            _opened(bucket_messages["data"]),
        )
        known_repeats = np.frombuffer(_opened(bucket_messages["settled"]), RUN_DTYPE)
        output_batches = [
            _partition_suffixes(runs, known_repeats, splitters, bucket << 32)
        ]
        # A bucket with no sampled keys may have no group for salt 0, and has at most two
        # boundary splitters, so each of its groups emits them.
        if salt == 0 or not inner_splitters.num_rows:
            output_batches.append(_build_boundary_messages(splitters, bucket << 32))
        return pa.Table.from_batches(output_batches)

    keys_by_bucket = sample.mapInArrow(
        assign_buckets, "bucket long, key binary"
    ).groupBy("bucket")
    inner_splitters = keys_by_bucket.applyInArrow(
        choose_inner_splitters, "bucket long, keys binary"
    )
    salted_dfs = (
        messages.withColumn(
            "share", pmod(xxhash64("records", "settled"), lit(n_salts))
        ),
        inner_splitters.withColumn(
            "share", expr(f"explode(sequence(0L, {n_salts - 1}L))")
        ),
    )
    bucket_messages, inner_splitters = (
        df.repartition(n_partitions, *_SALTED_BUCKET_KEY).groupBy(*_SALTED_BUCKET_KEY)
        for df in salted_dfs
    )
    return bucket_messages.cogroup(inner_splitters).applyInArrow(
        split_bucket, _MESSAGE_DDL
    )


def _partition_suffixes(
    runs: SuffixRuns,
    known_repeats: np.ndarray,
    splitters: np.ndarray,
    first_bucket: int = 0,
) -> pa.RecordBatch:
    """Range-partition suffixes by ``splitters`` and return the shuffle messages for each bucket."""
    runs, buckets = runs.split_at(splitters)
    order = np.argsort(buckets, kind="stable")
    compress = zstandard.ZstdCompressor(level=1).compress
    messages = []
    for run_indices in np.split(
        order, np.flatnonzero(flag_group_starts(buckets[order]))
    )[1:]:
        records, data = map(compress, runs.only(run_indices).to_bytes())
        bucket = first_bucket + buckets[run_indices[0]]
        messages.append({"bucket": bucket, "records": records, "data": data})
    if len(known_repeats):
        bucket = first_bucket + known_repeats["hash"][0] % (len(splitters) + 1)
        messages.append(
            {
                "bucket": bucket,
                "settled": compress(merge_adjacent_runs(known_repeats).tobytes()),
            }
        )
    return pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _build_boundary_messages(
    splitters: np.ndarray, first_bucket: int = 0
) -> pa.RecordBatch:
    """Build the messages that send each splitter to both of its adjacent buckets."""
    indexed_keys = enumerate(_to_binary_array(splitters).to_pylist(), first_bucket)
    messages = [
        {"bucket": lower_bucket + side, "fence": key}
        for lower_bucket, key in indexed_keys
        for side in (0, 1)
    ]
    return pa.RecordBatch.from_pylist(messages, _MESSAGE_SCHEMA)


def _find_bucket_repeats(bucket: pa.Table, length: int) -> pa.Table:
    """Sort a bucket together with its boundary splitters and return the repeated windows."""
    records = _opened(bucket["records"])
    data = _opened(bucket["data"])
    boundary_runs = SuffixRuns.of_keys(
        length, _collect_sorted_keys(bucket["fence"], length)
    )
    bucket_runs = SuffixRuns.of_bytes(length, bytes(records), b"")
    is_missing = np.array(
        [not bucket_runs.holds(window) for window in boundary_runs.records], bool
    )
    boundary_records, boundary_data = boundary_runs.only(is_missing).to_bytes()
    records += boundary_records
    data += boundary_data
    known_repeats = np.frombuffer(_opened(bucket["settled"]), RUN_DTYPE)
    repeats = np.concatenate(
        [SuffixRuns.of_bytes(length, records, data).repeated(), known_repeats]
    )
    return pa.table({name: repeats[name] for name in ("id", "hash", "start", "count")})


def _iter_suffix_runs(
    length: int, batch: pa.RecordBatch
) -> Iterator[tuple[SuffixRuns, np.ndarray]]:
    """Yield the suffix runs and known repeats of each block.

    Duplicates within a block are resolved before the shuffle, which limits the cost of copied and
    periodic text.
    """
    data, offsets = strings_to_buffers(batch["data"])
    origins = _build_origin_records(batch)
    for block_start in range(0, len(data), _BLOCK_BYTES):
        block = data[block_start : block_start + _BLOCK_BYTES + length - 1]
        yield SuffixRuns.of_texts(
            length, block, offsets - block_start, origins
        ).without_twins()


def _compress_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compress texts before a shuffle. Prose is just over half the size Spark's default codec gives."""
    compress = zstandard.ZstdCompressor(level=1).compress
    for batch in batches:
        for row_slice in slice_by_bytes(batch["data"], _BLOCK_BYTES):
            data = pa.array(
                map(compress, batch["data"][row_slice].to_pylist()), pa.binary()
            )
            yield batch[row_slice].drop_columns("data").append_column("data", data)


def _remove_spans_from_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    span_type = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
    decompress = zstandard.ZstdDecompressor().decompress
    for batch in batches:
        for row_slice in slice_by_bytes(batch["data"], _BLOCK_BYTES):
            texts = list(map(decompress, batch["data"][row_slice].to_pylist()))
            removed = [
                _merge_spans(spans or [])
                for spans in batch["spans"][row_slice].to_pylist()
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][row_slice],
                    "n_bytes": pa.array(map(len, texts), pa.int64()),
                    "removed": pa.array(removed, span_type),
                    "kept": pa.array(map(_remove_spans, texts, removed), pa.binary()),
                }
            )


def _merge_spans(spans: list[list[int]]) -> list[tuple[int, int]]:
    merged = []
    for start, end in sorted(spans):
        if merged and start <= merged[-1][1]:
            merged[-1] = merged[-1][0], max(end, merged[-1][1])
        else:
            merged.append((start, end))
    return merged


def _remove_spans(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    offsets = [0, *(offset for span in spans for offset in span), len(text)]
    return b"".join(text[start:end] for start, end in zip(offsets[::2], offsets[1::2]))


def _build_origin_records(batch: pa.RecordBatch) -> np.ndarray:
    origins = np.zeros(batch.num_rows, RUN_DTYPE)
    for name in ("id", "hash", "start"):
        origins[name] = batch[name].to_numpy()
    return origins


def _get_adjacent_splitters(splitters: np.ndarray, bucket: int) -> np.ndarray:
    return splitters[max(bucket - 1, 0) : bucket + 1]


def _to_binary_array(keys: np.ndarray) -> pa.Array:
    return pa.array(keys.view(f"V{keys.itemsize}").tolist(), pa.binary())


def _opened(blobs: pa.Array | pa.ChunkedArray) -> bytearray:
    content = bytearray()
    decompress = zstandard.ZstdDecompressor().decompress
    for blob in blobs.drop_null():
        content += decompress(blob.as_buffer())
    return content
