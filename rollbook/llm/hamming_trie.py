"""Hamming distance self-join over a binary trie."""

from collections.abc import Iterator

import numpy as np

from rollbook.llm.arrays import count_leading_zeros

BITS = 64
_PAIRS_PER_BATCH = 1 << 16


class HammingTrie:
    """A path-compressed binary trie over sorted, distinct, unsigned 64-bit values.

    Nodes ``0 .. n-1`` are the leaves, and node ``n`` is the root. With ``leaf_bits``, each value is
    treated as a prefix of that many bits, and the values must be prefix-free.
    """

    def __init__(self, values: np.ndarray, leaf_bits: np.ndarray | int = BITS):
        self._leaves = n_leaves = len(values)
        n_nodes = max(2 * n_leaves - 1, 0)
        self._prefix = np.empty(n_nodes, np.uint64)
        self._bits = np.empty(n_nodes, np.uint8)
        self._children = np.zeros((2, n_nodes), np.int32)
        self._prefix[:n_leaves], self._bits[:n_leaves] = values, leaf_bits

        # Build breadth-first. Each internal node spans the leaves from ``first`` to ``last``.
        first = np.array([0])
        last = np.array([n_leaves - 1])
        n_built = n_leaves
        while n_built < n_nodes:
            level = slice(n_built, n_built + len(first))
            prefix_bits = count_leading_zeros(values[first] ^ values[last])
            self._prefix[level], self._bits[level] = values[first], prefix_bits
            shift = (BITS - 1 - prefix_bits).astype(np.uint64)
            split = np.searchsorted(values, values[last] >> shift << shift)
            first = np.concatenate([first, split])
            last = np.concatenate([split - 1, last])
            is_internal = first < last
            children = np.where(
                is_internal, level.stop + np.cumsum(is_internal) - 1, first
            )
            self._children[:, level] = children.reshape(2, -1)
            first = first[is_internal]
            last = last[is_internal]
            n_built = level.stop

    def pairs(
        self, max_distance: int, across_root: bool = False
    ) -> Iterator[np.ndarray]:
        """Yield each pair of leaves within Hamming distance ``max_distance`` once, in 2 x m arrays.

        With ``across_root``, yield only pairs with one leaf in each subtree of the root.
        """
        start_nodes = slice(self._leaves, self._leaves + 1 if across_root else None)
        pending = [self._children[:, start_nodes]]
        while pending:
            batch = pending.pop()
            if batch.shape[1] > _PAIRS_PER_BATCH:
                pending += np.array_split(batch, 2, axis=1)
                continue
            a, b = batch
            a_bits, b_bits = self._bits[a], self._bits[b]
            suffix_bits = (BITS - np.minimum(a_bits, b_bits)).astype(np.uint64)
            is_close = (
                np.bitwise_count((self._prefix[a] ^ self._prefix[b]) >> suffix_bits)
                <= max_distance
            )
            a_is_leaf, b_is_leaf = batch < self._leaves
            is_leaf_pair = a_is_leaf & b_is_leaf
            if (is_match := is_close & is_leaf_pair).any():
                yield batch[:, is_match]
            if (should_expand := is_close & ~is_leaf_pair).any():
                # Expand the shallower node to keep both sides at a similar depth.
                expand_a = b_is_leaf | (~a_is_leaf & (a_bits <= b_bits))
                parent = np.where(expand_a, a, b)[should_expand]
                other = np.where(expand_a, b, a)[should_expand]
                pending.append(
                    np.stack([self._children[:, parent].ravel(), np.tile(other, 2)])
                )
