"""Sort selected suffixes of a byte array within a single task.

Implements multikey quicksort (Bentley and Sedgewick, SODA 1997) on eight-byte tokens. Each step is
vectorised over all unsorted partitions, so the loop runs once per level, not once per partition.
"""

import numpy as np

from rollbook.llm.arrays import count_leading_zeros

TOKEN_BYTES = 8


def view_as_tokens(data: np.ndarray) -> np.ndarray:
    """Return a zero-copy view of the token at each byte, as an integer that sorts like its bytes."""
    return np.ndarray(max(len(data) - TOKEN_BYTES + 1, 0), ">u8", data, strides=1)


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int
) -> tuple[np.ndarray, np.ndarray]:
    """Sort the suffixes at ``starts`` by their first ``depth`` bytes; return the order and LCP array.

    ``lcp[i]`` is the length of the longest common prefix of the suffix at sorted position ``i`` and
    its predecessor, capped at ``depth``; ``lcp[0]`` is 0. The data is zero-padded past its end.
    """
    tokens = view_as_tokens(
        np.concatenate([data, np.zeros(depth + TOKEN_BYTES, np.uint8)])
    )
    order = np.argsort(_ranks(tokens, starts, depth), kind="stable")
    return order, _compute_lcp(tokens, starts[order], depth)


def _ranks(tokens: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    ranks = np.zeros(len(starts), np.int64)
    # Each partition pivots on its last member, so permuting the members randomises the pivots.
    members = np.random.default_rng(0).permutation(len(starts))
    partition = np.zeros(len(starts), np.int64)
    sizes = np.array([len(starts)])
    first_rank = np.array([0])
    prefix_len = np.array([0])
    while len(members):
        is_unsorted = (sizes > 1) & (prefix_len < depth)
        is_active = is_unsorted[partition]
        ranks[members[~is_active]] = first_rank[partition[~is_active]]
        members = members[is_active]
        partition = (np.cumsum(is_unsorted) - 1)[partition[is_active]]
        first_rank = first_rank[is_unsorted]
        prefix_len = prefix_len[is_unsorted]

        token = tokens[starts[members] + prefix_len[partition]].astype(np.uint64)
        pivots = np.empty(len(prefix_len), np.uint64)
        pivots[partition] = token
        pivot = pivots[partition]

        # Three-way partition (less, equal, greater); only the equal part advances to the next token.
        partition = 3 * partition + (token >= pivot) + (token > pivot)
        sizes = np.bincount(partition, minlength=3 * len(prefix_len))
        first_rank = np.repeat(first_rank, 3)
        prefix_len = np.repeat(prefix_len, 3)
        first_rank[1::3] += sizes[::3]
        first_rank[2::3] += sizes[::3] + sizes[1::3]
        prefix_len[1::3] += TOKEN_BYTES
    return ranks


def _compute_lcp(tokens: np.ndarray, starts: np.ndarray, depth: int) -> np.ndarray:
    lcp = np.zeros(len(starts), np.int64)
    tied = np.arange(1, len(starts))
    for offset in range(0, depth, TOKEN_BYTES):
        difference = tokens[starts[tied] + offset] ^ tokens[starts[tied - 1] + offset]
        is_mismatch = difference != 0
        lcp[tied[is_mismatch]] = (
            offset + count_leading_zeros(difference[is_mismatch]).astype(np.int64) // 8
        )
        tied = tied[~is_mismatch]
    lcp[tied] = depth
    return np.minimum(lcp, depth)
