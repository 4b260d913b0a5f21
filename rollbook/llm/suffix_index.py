"""Internal pattern matching: find the next occurrence of a substring within the same text.

The suffixes that start with a substring form one range of the suffix array, so its next occurrence
is a range successor query, answered with a wavelet tree (Keller, Kopelowitz, Landau Feibish and
Lewenstein, 2014). All methods are vectorised over arrays of queries.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import flag_group_starts

NOT_FOUND = 2**40

_BLOCKS_AT_ONCE = 1 << 16
# Store the rank array only at every Nth prefix-doubling step.
_RANK_LEVEL_STRIDE = 3
_LOW_BIT_MASKS = np.array([(1 << bit) - 1 for bit in range(64)], np.uint64)


class Blocks(NamedTuple):
    """Substrings of the text, each with the suffix array range of the suffixes it prefixes."""

    start: np.ndarray
    size: np.ndarray
    low: np.ndarray
    high: np.ndarray

    def only(self, selection: np.ndarray) -> "Blocks":
        return self._make(column[selection] for column in self)


class BitVector:
    """A bit vector with constant-time rank queries, using two bits of memory per flag."""

    def __init__(self, flags: np.ndarray):
        packed = np.packbits(flags, bitorder="little")
        self._words = np.append(packed, np.zeros(8 - len(packed) % 8, np.uint8)).view(
            "<u8"
        )
        counts = np.bitwise_count(self._words).astype(np.int64)
        self._earlier = np.cumsum(counts) - counts
        self.total = counts.sum()

    def count_before(self, place: np.ndarray) -> np.ndarray:
        word = place >> 6
        return self._earlier[word] + np.bitwise_count(
            self._words[word] & _LOW_BIT_MASKS[place & 63]
        )


class WaveletTree:
    """A wavelet tree over non-negative integers, with one bit vector per level."""

    def __init__(self, values: np.ndarray):
        self._beyond = int(values.max(initial=0)) + 1
        self._levels = []
        for bit in reversed(range(self._beyond.bit_length())):
            is_zero = values & (1 << bit) == 0
            self._levels.append((1 << bit, BitVector(is_zero)))
            values = np.concatenate(
                [values.compress(is_zero), values.compress(~is_zero)]
            )

    def successor(
        self, low: np.ndarray, high: np.ndarray, min_value: np.ndarray
    ) -> np.ndarray:
        """Return the smallest of ``values[low:high]`` that is >= ``min_value``, or ``NOT_FOUND``."""
        num_smaller = self._count_below(low, high, np.minimum(min_value, self._beyond))
        result = np.full(len(low), NOT_FOUND)
        exists = num_smaller < high - low
        result[exists] = self._select(low[exists], high[exists], num_smaller[exists])
        return result

    def _count_below(
        self, low: np.ndarray, high: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        count = np.zeros(len(low), np.int64)
        span = np.stack([low, high])
        for bit, level in self._levels:
            zeros = level.count_before(span)
            is_one = limit & bit != 0
            count += is_one * (zeros[1] - zeros[0])
            span = np.where(is_one, level.total + span - zeros, zeros)
        return count

    def _select(
        self, low: np.ndarray, high: np.ndarray, skipped: np.ndarray
    ) -> np.ndarray:
        value = np.zeros(len(low), np.int64)
        span = np.stack([low, high])
        for bit, level in self._levels:
            zeros = level.count_before(span)
            num_zeros = zeros[1] - zeros[0]
            is_one = skipped >= num_zeros
            value = value + is_one * bit
            skipped = skipped - is_one * num_zeros
            span = np.where(is_one, level.total + span - zeros, zeros)
        return value


class SuffixIndex:
    """A suffix array of non-negative symbols, built by prefix doubling and stored in a wavelet tree.

    The ranks from some doubling steps are retained. Two substrings of such a step's length are
    equal if and only if their ranks are, so comparisons are exact and need no hashing.
    """

    def __init__(self, symbols: np.ndarray):
        self._ranks: dict[int, np.ndarray] = {}
        self._repeated: list[np.ndarray] = []
        self._starts = WaveletTree(self._sort_suffixes(symbols))

    def repeated_blocks(self, first_level: int) -> Iterator[Blocks]:
        """Yield batches of the repeated dyadic blocks of at least ``2 ** first_level`` symbols."""
        blocks = np.hstack([np.empty((4, 0), np.int32), *self._repeated[first_level:]])
        for offset in range(0, blocks.shape[1], _BLOCKS_AT_ONCE):
            yield Blocks(*blocks[:, offset : offset + _BLOCKS_AT_ONCE].astype(np.int64))

    def next_occurrence(self, blocks: Blocks, min_start: np.ndarray) -> np.ndarray:
        """Return each block's first occurrence at or after ``min_start``, or ``NOT_FOUND``."""
        return self._starts.successor(blocks.low, blocks.high, min_start)

    def match_after(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        """Return the longest common prefix length of the suffixes at two distinct positions."""
        return self._match(first, second, lambda matched, _: matched)

    def match_before(self, earlier: np.ndarray, later: np.ndarray) -> np.ndarray:
        """Return the longest common suffix length of the prefixes ending before two positions."""
        return self._match(earlier, later, lambda matched, size: -matched - size)

    def _match(
        self, first: np.ndarray, second: np.ndarray, next_offset: Callable
    ) -> np.ndarray:
        """Extend matches by blocks of decreasing size; ``next_offset`` gives each block's offset."""
        matched = np.zeros(len(first), np.int64)
        for size, rank in reversed(self._ranks.items()):
            active = np.arange(len(first))
            while len(active):
                offset = next_offset(matched[active], size)
                left = first[active] + offset
                right = second[active] + offset
                active = active[
                    (left >= 0) & (rank[left.clip(0)] == rank[right.clip(0)])
                ]
                matched[active] += size
        return matched

    def _sort_suffixes(self, symbols: np.ndarray) -> np.ndarray:
        """Build the suffix array, recording ranks and repeated dyadic blocks as a side effect."""
        keys = np.append(symbols, -1)
        length = len(keys)
        suffixes, tied_slots, rank = (
            np.arange(length, dtype=np.int32) for _ in range(3)
        )
        while len(tied_slots):
            level = len(self._repeated)
            size = 1 << level
            order = np.argsort(keys).astype(np.int32)
            starts = suffixes[tied_slots] = suffixes[tied_slots[order]]
            group_starts = np.flatnonzero(flag_group_starts(keys[order]))
            counts = np.diff(group_starts, append=len(starts)).astype(np.int32)
            low = np.repeat(tied_slots[group_starts], counts)
            count = np.repeat(counts, counts)
            rank[starts] = low
            if level % _RANK_LEVEL_STRIDE == 0:
                self._ranks[size] = rank.copy()

            tied = np.flatnonzero(count > 1)
            aligned = tied[starts[tied] & (size - 1) == 0]
            sizes = np.full(len(aligned), size, np.int32)
            ranges = low[aligned], low[aligned] + count[aligned]
            self._repeated.append(np.stack([starts[aligned], sizes, *ranges]))
            tied_slots = tied_slots[tied]
            keys = low[tied] * np.int64(length) + rank[starts[tied] + size]
        return suffixes
