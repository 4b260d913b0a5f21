"""Compact encoding of suffixes for the shuffle, and duplicate detection on that encoding.

Only the first ``length`` bytes of a suffix, its *window*, are compared. A window is keyed by its
*anchor*, the token in it with the minimum hash (its minimizer). Equal windows have their anchor at
the same offset, and adjacent windows usually share an anchor. A *run* of such windows therefore has
the same leading tokens, goes to the same bucket and stores its bytes only once: about three bytes
per suffix instead of ``length``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import Self

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from rollbook.llm.arrays import flag_group_starts, concat_ranges
from rollbook.llm.suffix_sort import TOKEN_BYTES, sort_suffixes, view_as_tokens

# ``count`` windows from byte ``start`` of a document; ``reach`` is the first one's anchor offset.
RUN_DTYPE = np.dtype(
    [("id", "i8"), ("hash", "i8"), ("start", "i4"), ("count", "i4"), ("reach", "i4")]
)

_LEADING_TOKENS = 4
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_LOW_32_BITS_MASK = np.uint64(0xFFFFFFFF)
_WINDOWS_PER_BATCH = 1 << 15


@dataclass(frozen=True)
class SuffixRuns:
    """Runs of ``length``-byte windows. The bytes of ``records[i]`` start at ``data[at[i]]``."""

    length: int
    records: np.ndarray
    data: np.ndarray
    at: np.ndarray

    @classmethod
    def of_texts(
        cls, length: int, data: np.ndarray, bounds: np.ndarray, texts: np.ndarray
    ) -> Self:
        """Build runs from all windows of ``data`` that lie within a single text.

        Text ``i`` spans ``bounds[i]`` to ``bounds[i + 1]``, which may lie outside the data. The
        record ``texts[i]`` holds its source document and its start offset in that document.
        """
        anchors = _find_anchors(data, length)
        is_run_start = flag_group_starts(anchors)
        edges = np.concatenate([bounds, bounds - length + 1])
        is_run_start[edges[(edges >= 0) & (edges < len(anchors))]] = True
        starts = np.flatnonzero(is_run_start)
        text_idx = np.searchsorted(bounds, starts, "right") - 1
        records = texts[text_idx]
        records["start"] += starts - bounds[text_idx]
        records["count"] = np.diff(starts, append=len(anchors))
        records["reach"] = anchors[starts] - starts
        return cls(length, records, data, starts).only(
            starts + length <= bounds[text_idx + 1]
        )

    @classmethod
    def of_bytes(cls, length: int, records: bytes, data: bytes) -> Self:
        """Deserialise the output of :meth:`to_bytes`, or several such outputs concatenated."""
        records = np.frombuffer(records, RUN_DTYPE)
        sizes = records["count"].astype(np.int64) + length - 1
        return cls(
            length, records, np.frombuffer(data, np.uint8), np.cumsum(sizes) - sizes
        )

    @classmethod
    def of_keys(cls, length: int, keys: np.ndarray) -> Self:
        """Decode the output of :meth:`keys` into single-window runs."""
        fields = keys.view(_key_dtype(length))
        return cls.of_bytes(
            length, fields["record"].tobytes(), fields["window"].tobytes()
        )

    def to_bytes(self) -> tuple[bytes, bytes]:
        ends = self.at + self.records["count"] + self.length - 1
        chunks = map(
            self.data.data.__getitem__, map(slice, self.at.tolist(), ends.tolist())
        )
        return self.records.tobytes(), b"".join(chunks)

    def only(self, selection: np.ndarray | slice) -> Self:
        return replace(self, records=self.records[selection], at=self.at[selection])

    def keys(self) -> np.ndarray:
        """Return the sort key of each run's first window as a byte string.

        Keys sort by the leading tokens at the anchor, the anchor offset and the window, so equal
        windows are adjacent. The position comes last, so a splitter can divide a group of equal
        windows of any size.
        """
        fields = np.empty(len(self.at), _key_dtype(self.length))
        fields["lead"] = self._leads()
        fields["reach"] = self.records["reach"]
        fields["window"] = _extract_substrings(self.data, self.at, self.length)
        fields["record"] = self.records
        fields["record"]["count"] = 1
        return fields.view(f"S{fields.itemsize}")

    def split_at(self, splitters: np.ndarray) -> tuple[Self, np.ndarray]:
        """Split the runs at bucket boundaries and return them with the bucket of each.

        Splitter ``i`` is the first key of bucket ``i + 1``.
        """
        prefixes = self._leads()
        splitter_prefixes = splitters.view(_key_dtype(self.length))["lead"]
        buckets = np.searchsorted(splitter_prefixes, prefixes)
        is_tied = buckets != np.searchsorted(splitter_prefixes, prefixes, "right")

        counts = self.records["count"][is_tied]
        run_idx = np.repeat(np.flatnonzero(is_tied), counts)
        offsets = concat_ranges(0, counts)
        window_buckets = np.empty(len(run_idx), np.int64)
        for start in range(0, len(run_idx), _WINDOWS_PER_BATCH):
            batch = slice(start, start + _WINDOWS_PER_BATCH)
            keys = self._parts(run_idx[batch], offsets[batch], 1).keys()
            window_buckets[batch] = np.searchsorted(splitters, keys, "right")

        splits = np.flatnonzero(flag_group_starts(run_idx, window_buckets))
        unsplit = np.flatnonzero(~is_tied)
        subruns = self._parts(
            np.concatenate([unsplit, run_idx[splits]]),
            np.concatenate([np.zeros_like(unsplit), offsets[splits]]),
            np.concatenate(
                [self.records["count"][unsplit], np.diff(splits, append=len(run_idx))]
            ),
        )
        return subruns, np.concatenate([buckets[unsplit], window_buckets[splits]])

    def without_twins(self) -> tuple[Self, np.ndarray]:
        """Return the deduplicated runs, and the records of all runs that have a duplicate."""
        order, lcp = sort_suffixes(self.data, self.at, 2 * self.length)
        counts = self.records["count"][order]
        is_duplicate = ~flag_group_starts(counts) & (lcp >= counts + self.length - 1)
        has_duplicate = is_duplicate | np.roll(is_duplicate, -1)
        return (
            self.only(np.sort(order[~is_duplicate])),
            self.records[order[has_duplicate]],
        )

    def holds(self, window: np.void) -> bool:
        """Return whether any run contains the window described by the given record."""
        runs = self.records
        doc_runs = runs[(runs["id"] == window["id"]) & (runs["hash"] == window["hash"])]
        offsets = window["start"] - doc_runs["start"]
        return bool(((offsets >= 0) & (offsets < doc_runs["count"])).any())

    def repeated(self) -> np.ndarray:
        """Return the records of the windows that occur more than once in these runs.

        Sorts the suffixes at the anchors, and separately the reversed text before the anchors. Two
        windows with anchor offset ``reach`` are equal if they share an LCP interval of
        ``length - reach`` bytes in the forward order and one of ``reach`` bytes in the reverse order.
        """
        order, forward_lcp = sort_suffixes(
            self.data, self.at + self.records["reach"], self.length
        )
        max_lcp = np.maximum(forward_lcp, np.roll(forward_lcp, -1))
        shares_prefix = max_lcp >= _prefix_bytes(self.length)
        runs = self.only(order[shares_prefix])
        forward_lcp = forward_lcp[shares_prefix]
        max_offset = runs.records["reach"].copy()
        min_offset = max_offset - runs.records["count"] + 1
        reverse_starts = len(self.data) - (runs.at + max_offset)
        reverse_order, reverse_lcp = sort_suffixes(
            self.data[::-1], reverse_starts, self.length
        )
        reverse_rank = np.argsort(reverse_order)

        # Sweep over anchor offsets, opening and closing spans of repeated windows in each run.
        spans = []
        span_start = np.full(len(max_offset), -1)
        for offset in range(max_offset.max(initial=0), -2, -1):
            active = np.flatnonzero((min_offset <= offset) & (offset <= max_offset))
            forward_group = np.cumsum(forward_lcp < self.length - offset)[active]
            reverse_group = np.cumsum(reverse_lcp < offset)[reverse_rank[active]]
            is_repeat = np.zeros(len(max_offset), bool)
            is_repeat[
                active[_find_duplicate_indexes(forward_group << 32 | reverse_group)]
            ] = True
            ended = np.flatnonzero(~is_repeat & (span_start >= 0))
            spans.append(
                runs._parts(
                    ended,
                    max_offset[ended] - span_start[ended],
                    span_start[ended] - offset,
                )
            )
            span_start = np.where(is_repeat, np.maximum(span_start, offset), -1)
        return np.concatenate([span.records for span in spans])

    def _leads(self) -> np.ndarray:
        return _extract_substrings(
            self.data, self.at + self.records["reach"], _prefix_bytes(self.length)
        )

    def _parts(
        self, run_idx: np.ndarray, offsets: np.ndarray, counts: np.ndarray | int
    ) -> Self:
        records = self.records[run_idx]
        records["start"] += offsets
        records["reach"] -= offsets
        records["count"] = counts
        return replace(self, records=records, at=self.at[run_idx] + offsets)


def sort_distinct_keys(length: int, keys: Sequence[bytes]) -> np.ndarray:
    """Return the distinct keys in ascending order."""
    return np.unique(np.frombuffer(b"".join(keys), f"S{_key_dtype(length).itemsize}"))


def count_prefix_frequencies(length: int, keys: np.ndarray) -> np.ndarray:
    """For each of the sorted keys, count the keys that have the same leading tokens."""
    counts = np.unique(keys.view(_key_dtype(length))["lead"], return_counts=True)[1]
    return np.repeat(counts, counts)


def merge_adjacent_runs(records: np.ndarray) -> np.ndarray:
    """Merge each record into the previous one of its document if it starts where that one ends."""
    records = records[np.lexsort((records["start"], records["hash"], records["id"]))]
    is_adjacent = records["start"] == np.roll(records["start"] + records["count"], 1)
    group_starts = np.flatnonzero(
        flag_group_starts(records["id"], records["hash"]) | ~is_adjacent
    )
    merged = records[group_starts]
    merged["count"] = np.add.reduceat(records["count"], group_starts)
    return merged


def _prefix_bytes(length: int) -> int:
    return TOKEN_BYTES * max(1, min(_LEADING_TOKENS, length // (2 * TOKEN_BYTES)))


def _key_dtype(length: int) -> np.dtype:
    prefix_type = f"S{_prefix_bytes(length)}"
    window_type = f"S{length}"
    return np.dtype(
        [
            ("lead", prefix_type),
            ("reach", ">u4"),
            ("window", window_type),
            ("record", RUN_DTYPE),
        ]
    )


def _extract_substrings(data: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    if not len(starts):
        return np.empty(0, f"S{size}")
    return sliding_window_view(data, size)[starts].view(f"S{size}").ravel()


def _find_anchors(data: np.ndarray, length: int) -> np.ndarray:
    """Locate each window's anchor: the leftmost minimum-hash token with room for the key prefix."""
    num_candidates = length - _prefix_bytes(length) + 1
    tokens = view_as_tokens(data)
    anchors = np.empty(max(len(data) - length + 1, 0), np.uint32)
    for start in range(0, len(anchors), _WINDOWS_PER_BATCH):
        end = min(start + _WINDOWS_PER_BATCH, len(anchors))
        positions = np.arange(start, end + num_candidates - 1, dtype=np.uint64)
        minima = (
            tokens[start : end + num_candidates - 1] * _HASH_MULTIPLIER
        ) & ~_LOW_32_BITS_MASK | positions
        covered = 1
        while covered < num_candidates:
            step = min(covered, num_candidates - covered)
            minima = np.minimum(minima[:-step], minima[step:])
            covered += step
        anchors[start:end] = minima & _LOW_32_BITS_MASK
    return anchors


def _find_duplicate_indexes(values: np.ndarray) -> np.ndarray:
    """Return the indexes of the values that occur more than once."""
    order = np.argsort(values, kind="stable")
    is_duplicate = ~flag_group_starts(values[order])
    return order[is_duplicate | np.roll(is_duplicate, -1)]
