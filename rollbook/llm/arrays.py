"""Helpers for the NumPy and Arrow code that runs inside tasks."""

import ctypes
import re
import sys
from collections.abc import Callable, Iterable, Iterator
from contextlib import AbstractContextManager, contextmanager
from functools import wraps
from urllib.parse import quote

import numpy as np
import pyarrow as pa
import pyarrow.fs
from pyspark.sql import SparkSession

BatchTransform = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


@contextmanager
def with_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Override a Spark config value for the duration of the ``with`` block."""
    previous_value = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, previous_value)


def use_small_batches(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit the size of Arrow batches sent to Python within the block. Results are unaffected.

    Executors retain several off-heap copies of the largest batch long after the task finishes.
    """
    return with_setting(spark, "spark.sql.execution.arrow.maxBytesPerBatch", "4m")


def release_memory() -> None:
    """Return this process's freed memory to the operating system.

    The Arrow and libc allocators both retain freed memory, and neither can reuse the other's.
    """
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and (
        trim := getattr(ctypes.CDLL(None), "malloc_trim", None)
    ):
        trim(0)


def releasing(step: BatchTransform) -> BatchTransform:
    """Wrap a ``mapInArrow`` function to call :func:`release_memory` before and after each task.

    Spark reuses Python workers, so retained memory would otherwise accumulate across steps.
    """

    @wraps(step)
    def wrapper(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        yield from step(batches)
        release_memory()

    return wrapper


def arrow_path(path: str) -> tuple[pyarrow.fs.FileSystem, str]:
    """Resolve a Spark path or URI to a PyArrow file system and a path within it."""
    if "://" not in path and not path.startswith("file:"):
        return pyarrow.fs.LocalFileSystem(), path
    return pyarrow.fs.FileSystem.from_uri(
        quote(re.sub("^s3[an]:", "s3:", path), safe="/:@")
    )


def batch_by_size(
    items: Iterable, size_fn: Callable[..., int], size: int
) -> Iterator[list]:
    """Group consecutive items into batches, yielding each once its total reaches ``size``."""
    batch, batch_size = [], 0
    for item in items:
        batch.append(item)
        batch_size += size_fn(item)
        if batch_size >= size:
            yield batch
            batch, batch_size = [], 0
    if batch:
        yield batch


def strings_to_buffers(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of an array of non-null strings."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def buffers_to_strings(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from bytes and offsets; the inverse of :func:`strings_to_buffers`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def split_words(
    data: np.ndarray, text_offsets: np.ndarray, word_mask: np.ndarray
) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split concatenated texts into dictionary-encoded words, returned with their end offsets."""
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
    continues_word[text_offsets] = False
    starts = np.flatnonzero(word_mask & ~continues_word[:-1])
    ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
    words = buffers_to_strings(data[word_mask], np.append(0, np.cumsum(ends - starts)))
    return words.dictionary_encode(), ends


def slice_by_bytes(values: pa.Array, size: int) -> Iterator[slice]:
    """Split non-null strings into slices of about ``size`` bytes, plus at most one more string."""
    starts = strings_to_buffers(values)[1][:-1]
    boundaries = [
        *np.flatnonzero(flag_group_starts(starts // size)).tolist(),
        len(values),
    ]
    return map(slice, boundaries, boundaries[1:])


def flag_group_starts(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and every row that differs from the previous one."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return is_start


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(starts[i], starts[i] + counts[i])`` for every ``i``."""
    return np.repeat(starts - (np.cumsum(counts) - counts), counts) + np.arange(
        counts.sum()
    )


def count_leading_zeros(values: np.ndarray) -> np.ndarray:
    """Count the leading zero bits of each unsigned 64-bit value."""
    for shift in (1, 2, 4, 8, 16, 32):
        values = values | (values >> np.uint64(shift))
    return 64 - np.bitwise_count(values)
