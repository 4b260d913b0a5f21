"""Exact nearest-neighbour search over sparse vectors using a block-max inverted index.

Vectors are split into blocks by row index, and each term's postings record their maximum weight
per block (Ding and Suel, SIGIR 2011). These maxima give an upper bound on a block's score for a
query. Each query scans blocks in descending order of upper bound until no remaining block can reach
its k-th best score. Queries are batched, and those at the same block are scored together.
"""

from typing import NamedTuple, Self

import numpy as np

from rollbook.llm.arrays import flag_group_starts, concat_ranges

# Scores are quantized to this step so that floating-point summation order cannot break ties.
RESOLUTION = 2.0**-30
# A term is stored densely if it occurs in more than about 1 in this many of a block's vectors.
_DENSE_THRESHOLD = 24
# Approximate limit on terms per query batch, since each term loads its postings.
_TERMS_PER_BATCH = 1 << 16


class SparseVectors(NamedTuple):
    """Sparse vectors in CSR format. Vector ``i`` spans ``starts[i]:starts[i + 1]``."""

    starts: np.ndarray
    terms: np.ndarray
    values: np.ndarray

    @property
    def count(self) -> int:
        return len(self.starts) - 1

    def owners(self) -> np.ndarray:
        return np.repeat(np.arange(self.count), np.diff(self.starts))

    def take(self, indices: np.ndarray) -> Self:
        sizes = np.diff(self.starts)[indices]
        entries = concat_ranges(self.starts[indices], sizes)
        return self._make(
            (np.append(0, np.cumsum(sizes)), self.terms[entries], self.values[entries])
        )


class BlockMaxIndex:
    """An index of positive-valued vectors. Pruning works best when similar vectors are adjacent."""

    def __init__(self, vectors: SparseVectors, num_terms: int, block: int = 512):
        self._count, self._block = vectors.count, block
        block_rows = np.split(
            np.arange(vectors.count), range(block, vectors.count, block)
        )
        self._blocks = [
            _PostingBlock(vectors.take(rows), num_terms) for rows in block_rows
        ]
        self.blocks_read = 0

    def nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the row indices and scores of each query's top ``k`` vectors by inner product.

        Results are sorted by descending score, with ties broken by the lower index. If fewer than
        ``k`` vectors share a term with the query, the remaining scores are 0.
        """
        boundaries = np.flatnonzero(
            flag_group_starts(queries.starts[:-1] // _TERMS_PER_BATCH)
        )[1:]
        batches = np.split(np.arange(queries.count), boundaries)
        rows, scores = zip(
            *(self._nearest(queries.take(batch), k) for batch in batches)
        )
        return np.vstack(rows), np.vstack(scores)

    def _nearest(self, queries: SparseVectors, k: int) -> tuple[np.ndarray, np.ndarray]:
        query_ids = queries.owners()
        count = max(self._count, 1)
        term_bounds = (
            queries.values * block.maxima[queries.terms] for block in self._blocks
        )
        bounds = np.column_stack(
            [np.bincount(query_ids, x, queries.count) for x in term_bounds]
        )
        # Each hit packs its score and reversed row index into one sort key; column 0 is the worst.
        top_k = np.zeros((queries.count, k), np.int64)
        for block_ids in np.argsort(-bounds, axis=1).T:
            bound = np.ceil(bounds[np.arange(queries.count), block_ids] / RESOLUTION)
            is_candidate = bound >= np.maximum(top_k[:, 0] // count, 1)
            for block_id in np.unique(block_ids[is_candidate]):
                active_ids = np.flatnonzero(is_candidate & (block_ids == block_id))
                scores = self._blocks[block_id].products(queries.take(active_ids))
                reversed_rows = (
                    count - 1 - block_id * self._block - np.arange(scores.shape[1])
                )
                hits = (
                    np.rint(scores / RESOLUTION).astype(np.int64) * count
                    + reversed_rows
                )
                top_k[active_ids] = np.partition(
                    np.hstack([top_k[active_ids], hits]), -k
                )[:, -k:]
                self.blocks_read += len(active_ids)
        scores, reversed_rows = np.divmod(np.sort(top_k)[:, ::-1], count)
        return count - 1 - reversed_rows, scores * RESOLUTION


class _PostingBlock:
    """Posting lists for a block of consecutive vectors."""

    def __init__(self, vectors: SparseVectors, num_terms: int):
        self._size, rows = vectors.count, vectors.owners()
        self.maxima = np.zeros(num_terms)
        np.maximum.at(self.maxima, vectors.terms, vectors.values)

        lengths = np.bincount(vectors.terms, minlength=num_terms)
        is_dense = lengths > self._size // _DENSE_THRESHOLD + 1
        self._place = np.where(is_dense, np.cumsum(is_dense), 0).astype(np.int32)
        # Row 0 is a placeholder for all sparse terms and stays zero.
        self._dense = np.zeros((np.count_nonzero(is_dense) + 1, self._size))
        self._dense[self._place[vectors.terms], rows] = vectors.values
        self._dense[0] = 0

        sparse_entries = np.flatnonzero(~is_dense[vectors.terms])
        sparse_entries = sparse_entries[np.argsort(vectors.terms[sparse_entries])]
        self._starts = np.append(0, np.cumsum(lengths * ~is_dense)).astype(np.int32)
        self._rows = rows[sparse_entries]
        self._weights = vectors.values[sparse_entries]

    def products(self, queries: SparseVectors) -> np.ndarray:
        query_ids = queries.owners()
        dense_queries = np.zeros((queries.count, len(self._dense)))
        dense_queries[query_ids, self._place[queries.terms]] = queries.values

        starts = self._starts[queries.terms]
        lengths = self._starts[queries.terms + 1] - starts
        postings = concat_ranges(starts, lengths)
        flat_indices = np.repeat(query_ids * self._size, lengths) + self._rows[postings]
        contributions = np.repeat(queries.values, lengths) * self._weights[postings]
        sparse_scores = np.bincount(
            flat_indices, contributions, queries.count * self._size
        )
        return dense_queries @ self._dense + sparse_scores.reshape(
            queries.count, self._size
        )
