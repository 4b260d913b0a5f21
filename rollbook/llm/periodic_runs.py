"""Detect and collapse periodic runs (maximal repetitions) of any period in text.

A run is a word sequence that is at least twice as long as its smallest period and cannot be
extended in either direction. If its period is between ``2b - 1`` and ``4b - 2``, it contains an
aligned block of ``b`` words that recurs one period later. Each dyadic block is therefore looked up
in the windows immediately to its right. The occurrences within one window form an arithmetic
progression, their distances from the block are the candidate periods, and each candidate is
extended in both directions. The number of candidates is linear, so ``n`` words take ``O(n log n)``
steps after the suffix sort.

Texts are processed independently, so no shuffle is needed.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.llm import documents
from rollbook.llm.arrays import (
    buffers_to_strings,
    flag_group_starts,
    strings_to_buffers,
    slice_by_bytes,
    concat_ranges,
    split_words,
)
from rollbook.llm.suffix_index import Blocks, SuffixIndex

# Short texts are batched into one index, which is fastest when it fits in the CPU cache.
_INDEX_BATCH_BYTES = 1 << 19
_RUN_FIELDS = ("start", "length", "period")
_COLLAPSED_SCHEMA = (
    "doc_id long, n_words long, n_dropped long,"
    " runs array<struct<start: long, length: long, period: long>>, text binary"
)

Candidates = Iterator[tuple[np.ndarray, np.ndarray]]


def collapse_runs(docs: DataFrame, min_words: int = 12) -> DataFrame:
    """Find all runs of at least ``min_words`` in each text and truncate each to its first period.

    Returns ``doc_id``, ``n_words``, ``n_dropped``, ``runs`` (``start``, ``length`` and ``period``
    in words, ordered by start and then period) and the remaining ``text``. Words are split on ASCII
    whitespace and compared exactly. A word and its preceding whitespace are removed if the word
    falls after the first period of any run; all other bytes are preserved.

    Runs may overlap or nest, and all are detected on the original text. Null text is treated as
    empty and has no runs. Long texts are indexed in full, using about 130 bytes per word. Rows with
    null ids and duplicate rows each produce an output row. Other columns are ignored, and empty
    input produces empty output.
    """
    if min_words < 2:
        raise ValueError("a run has at least two words")

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"], _INDEX_BATCH_BYTES):
                yield _collapse_batch(batch[row_slice], min_words)

    texts = docs.select(
        col("doc_id").cast("long"), documents.text().cast("binary").alias("text")
    )
    return texts.mapInArrow(collapse_batches, _COLLAPSED_SCHEMA).withColumn(
        "text", col("text").cast("string")
    )


def find_runs(symbols: np.ndarray, min_length: int) -> np.ndarray:
    """Return run starts, lengths and periods for non-negative symbols, sorted by start and period."""
    index = SuffixIndex(symbols)
    # At least half of a run recurs one period later, and that half fits a block of this level.
    first_level = ((min_length + 3) // 4).bit_length() - 1
    run_batches = [np.empty((3, 0), np.int64)]
    for pos, period in _generate_candidates(index, first_level):
        start = pos - index.match_before(pos, pos + period)
        length = pos - start + period + index.match_after(pos, pos + period)
        is_run = length >= np.maximum(min_length, 2 * period)
        run_batches.append(
            _deduplicate_runs(np.stack([start, length, period])[:, is_run])
        )
    runs = _deduplicate_runs(np.hstack(run_batches))
    return runs[:, np.lexsort((runs[2], runs[0]))]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Deduplicate runs by start and length, keeping the smallest period.

    The same run can be found from several blocks and at multiples of its period.
    """
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, flag_group_starts(runs[0], runs[1])]


def _generate_candidates(index: SuffixIndex, first_level: int) -> Candidates:
    """Yield batches of block start positions and their candidate periods."""
    for blocks in index.repeated_blocks(first_level):
        min_period = np.where(blocks.size == 1 << first_level, 1, 2 * blocks.size - 1)
        yield from _find_recurrences(index, blocks, blocks.start + min_period)


def _find_recurrences(
    index: SuffixIndex, blocks: Blocks, search_start: np.ndarray
) -> Candidates:
    """Yield candidates for ``blocks`` one window at a time, beginning at ``search_start``."""
    while len(search_start):
        first = index.next_occurrence(blocks, search_start)
        in_range = first <= _search_limit(blocks)
        blocks = blocks.only(in_range)
        first = first[in_range]
        second = index.next_occurrence(blocks, first + 1)
        window_end = np.minimum(first + blocks.size - 1, _search_limit(blocks))

        step = second - first
        count = np.ones_like(first)
        has_multiple = second <= window_end
        count[has_multiple] = _count_progression_terms(
            index,
            blocks.only(has_multiple),
            first[has_multiple],
            step[has_multiple],
            window_end[has_multiple],
        )
        distance = np.repeat(first - blocks.start, count) + concat_ranges(
            0, count
        ) * step.repeat(count)
        yield blocks.start.repeat(count), distance

        search_start = np.maximum(second, window_end + 1)
        is_active = search_start <= _search_limit(blocks)
        blocks = blocks.only(is_active)
        search_start = search_start[is_active]


def _search_limit(blocks: Blocks) -> np.ndarray:
    """Return the last position to search for each block. Larger blocks cover longer periods."""
    return blocks.start + 4 * blocks.size - 2


def _count_progression_terms(
    index: SuffixIndex,
    blocks: Blocks,
    first: np.ndarray,
    step: np.ndarray,
    window_end: np.ndarray,
) -> np.ndarray:
    """Return the number of terms to check in each arithmetic progression of occurrences.

    If the text has period ``step`` from the block through its first recurrence, no later term can
    be a smallest period, by the Fine-Wilf periodicity lemma. Skipping them keeps the work linear.
    """
    overlap = blocks.size - step
    last = np.minimum(
        first + index.match_after(first, first + step) - overlap, window_end
    )
    last_from_block = (
        blocks.start + index.match_after(blocks.start, blocks.start + step) - overlap
    )
    return np.where(last_from_block >= first, 1, (last - first) // step + 1)


def _collapse_batch(texts: pa.RecordBatch, min_words: int) -> pa.RecordBatch:
    data, offsets = strings_to_buffers(texts["text"])
    words, word_ends = split_words(
        data, offsets, (data != 0x20) & ((data < 0x09) | (data > 0x0D))
    )
    word_offsets = np.searchsorted(word_ends, offsets, "right")
    n_words = np.diff(word_offsets)
    # Give each text a disjoint symbol range to prevent matches across texts.
    symbols = (
        np.repeat(np.arange(len(texts)) * len(words), n_words)
        + words.indices.to_numpy()
    )
    start, length, period = find_runs(symbols, min_words)
    run_offsets = np.searchsorted(start, word_offsets)
    runs = start - word_offsets[:-1].repeat(np.diff(run_offsets)), length, period

    drop_starts = np.bincount(start + period, minlength=len(words) + 1)
    dropped = np.flatnonzero(
        np.cumsum(drop_starts - np.bincount(start + length, minlength=len(drop_starts)))
    )
    dropped_sizes = word_ends[dropped] - word_ends[dropped - 1]
    dropped_offsets = np.searchsorted(dropped, word_offsets)
    retained_data = np.delete(
        data, concat_ranges(word_ends[dropped - 1], dropped_sizes)
    )
    return pa.record_batch(
        {
            "doc_id": texts["doc_id"],
            "n_words": n_words,
            "n_dropped": np.diff(dropped_offsets),
            "runs": pa.ListArray.from_arrays(
                run_offsets, pa.StructArray.from_arrays(runs, _RUN_FIELDS)
            ),
            "text": buffers_to_strings(
                retained_data,
                offsets - np.append(0, np.cumsum(dropped_sizes))[dropped_offsets],
            ),
        }
    )
