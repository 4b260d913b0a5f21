"""Exact top-k inner product search with MaxScore pruning (Turtle and Flood, 1995).

Each dimension is treated as a term, and a vector's component is its impact for that term. A task
searches one shard of the vectors, segment by segment in id order. For each query and segment, terms
whose combined upper bounds cannot exceed the current k-th best score are non-essential. Only the
postings of essential terms are traversed. The remaining terms are probed in descending order of
upper bound until the candidate can no longer reach the top k. :mod:`rollbook.llm.shards` partitions
the vectors into shards and merges the per-shard hits.
"""

from functools import cache, partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from rollbook.llm.shards import TopKHits, Search, prepare_queries, search_shards
from rollbook.llm.vectors import NO_SCORE, choose_exact_dtype, select_valid_vectors

_MAX_SEGMENT_SIZE = 4096
_ROUNDING_TOLERANCE = 1e-9


def search_top_k(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    skip_own: bool = False,
    shard_rows: int = 1 << 15,
    block_rows: int = 1 << 8,
) -> DataFrame:
    """Return the ``k`` highest inner products for each query, or all of them if there are fewer.

    Both inputs have an integer ``vec_id`` and a ``vector`` of signed integers. Returns
    ``query_id``, ``rank`` (one-based), ``vec_id`` and ``score``; ties are broken by the smaller id.
    ``skip_own`` excludes rows with the same id as the query. Each task holds about ``shard_rows``
    vectors and ``block_rows`` queries.

    Rows with a null id, vector or component are dropped. Short or empty vectors are zero-padded,
    and very long ones are placed in separate shards. Duplicate candidates can each be returned.
    Duplicate queries are deduplicated, but an id with several distinct vectors gets a result list
    for each. Other columns are ignored, and empty input produces empty output. Raises an error if
    scores could exceed 2**61.
    """
    build_index = partial(_build_index, k=k, skip_own=skip_own)
    queries_df = prepare_queries(select_valid_vectors(queries))
    hits_df = search_shards(
        select_valid_vectors(vectors),
        queries_df,
        k,
        build_index,
        shard_rows,
        block_rows,
    )
    return hits_df.drop("query_hash")


def _build_index(
    shard: pa.Table, impacts: np.ndarray, k: int, skip_own: bool
) -> Search:
    ids = shard["vec_id"].to_numpy()
    impact_range = np.stack([impacts.min(0), impacts.max(0)])
    # Start with small segments, as there may be no pruning threshold yet, and grow them as it rises.
    offsets = [0]
    while offsets[-1] < len(ids):
        offsets.append(
            offsets[-1] + min(max(8 * k, 3 * offsets[-1]), _MAX_SEGMENT_SIZE)
        )

    @cache
    def get_segments(number: type) -> list[Segment]:
        return [
            Segment(ids[start:end], impacts[start:end], number)
            for start, end in pairwise(offsets)
        ]

    def search(query_block: pa.Table, weights: np.ndarray, top_hits: TopKHits) -> None:
        query_ids = query_block["query_id"].to_numpy()
        for start, segment in zip(
            offsets, get_segments(choose_exact_dtype(impact_range, weights))
        ):
            query, vec_id, score = segment.above(weights, top_hits.to_beat(ids[start]))
            mask = vec_id != query_ids[query] if skip_own else slice(None)
            top_hits.add(query[mask], vec_id[mask], score[mask])

    return search


class Segment:
    """Posting lists for a range of vectors, storing each term's impacts in id order."""

    def __init__(self, ids: np.ndarray, impacts: np.ndarray, number: type):
        self._ids = ids
        self._postings = np.ascontiguousarray(impacts.T, number)
        self._lowest = impacts.min(axis=0, initial=0)
        self._highest = impacts.max(axis=0, initial=0)
        self._longest = np.linalg.norm(impacts, axis=1).max() * (
            1 + _ROUNDING_TOLERANCE
        )

    def above(
        self, weights: np.ndarray, thresholds: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the query index, vector id and score of each hit above its query's threshold."""
        term_bounds = np.maximum(weights * self._lowest, weights * self._highest)
        term_order = np.argsort(term_bounds, axis=1)
        weights = np.take_along_axis(weights, term_order, axis=1).astype(
            self._postings.dtype
        )
        # ``max_gain[q, n]`` bounds the contribution of query ``q``'s ``n`` lowest-bound terms: the
        # sum of their bounds or, if smaller, their norm times the max vector norm (Cauchy-Schwarz).
        sum_bounds = np.cumsum(np.sort(term_bounds, axis=1), axis=1)
        norm_bounds = (
            np.sqrt(np.cumsum(np.square(weights, dtype=float), axis=1)) * self._longest
        )
        max_gain = np.minimum(
            sum_bounds, np.minimum(norm_bounds, -NO_SCORE).astype(np.int64)
        )
        # With dense postings, every vector is a candidate. Capping the non-essential terms at half
        # the threshold lets the essential terms prune most candidates before the first probe.
        n_non_essential = (max_gain <= thresholds[:, None] // 2).sum(axis=1)
        max_gain = np.pad(max_gain, ((0, 0), (1, 0)))

        rows, scores = [], []
        for query, n_skipped in enumerate(n_non_essential.tolist()):
            essential_scores = (
                weights[query, n_skipped:]
                @ self._postings[term_order[query, n_skipped:]]
            )
            rows.append(
                np.flatnonzero(
                    essential_scores > thresholds[query] - max_gain[query, n_skipped]
                )
            )
            scores.append(essential_scores[rows[-1]])
        query = np.repeat(
            np.arange(len(rows)), [len(query_rows) for query_rows in rows]
        )
        row, score = np.concatenate(rows), np.concatenate(scores)

        hits, n_remaining = [], n_non_essential[query]
        while True:
            is_done = n_remaining == 0
            hits.append((query[is_done], row[is_done], score[is_done]))
            if is_done.all():
                break
            query, row, score = query[~is_done], row[~is_done], score[~is_done]
            n_remaining = n_remaining[~is_done] - 1
            score += (
                weights[query, n_remaining]
                * self._postings[term_order[query, n_remaining], row]
            )
            is_competitive = score > thresholds[query] - max_gain[query, n_remaining]
            query, row, score, n_remaining = (
                column[is_competitive] for column in (query, row, score, n_remaining)
            )
        query, row, score = map(np.concatenate, zip(*hits))
        return query, self._ids[row], score.astype(np.int64)
