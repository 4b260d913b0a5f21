"""Cover tree for maximum inner product search within a score range.

Vectors are augmented with one extra component so that all have the maximum norm, and queries get a
zero in that component (Bachrach et al., RecSys 2014). This preserves inner products but makes them
depend only on angular distance, which is a metric. The tree (Beygelzimer, Kakade and Langford, ICML
2006) covers the vectors with spherical caps that shrink at each level. A cap's centre and covering
radius give lower and upper bounds on its scores, so a search can prune caps both above and below
the requested range.
"""

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from rollbook.llm.arrays import flag_group_starts, concat_ranges
from rollbook.llm.shards import TopKHits
from rollbook.llm.vectors import choose_exact_dtype

# Ratio between the radii of consecutive levels.
_BASE = 1.3
# Exceeds the rounding error of an angle. Added to the radii to keep the bounds conservative.
_ROUNDING_TOLERANCE = 1e-5
# Initial and maximum batch sizes for scoring a node's rows. The size doubles after each batch.
_FIRST_PORTION, _LARGEST_PORTION = 128, 1024


class RangeQueries(NamedTuple):
    """Query vectors with their inclusive score ranges and a predicate for eligible rows."""

    vectors: np.ndarray
    lowest: np.ndarray
    highest: np.ndarray
    allows: Callable[[np.ndarray, np.ndarray], np.ndarray]


class Node(NamedTuple):
    """An internal node: its children and the rows stored in its leaf children."""

    centres: np.ndarray
    radii: np.ndarray
    # Node index of each child, or -1 for a leaf.
    nodes: np.ndarray
    rows: np.ndarray
    child_of_row: np.ndarray


class CoverTree:
    """Integer vector index. A cap with at most ``leaf_rows`` rows, or only duplicates, is a leaf."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = 128):
        self._ids, self._vectors = ids, vectors
        self._extremes = np.stack([vectors.min(axis=0), vectors.max(axis=0)])
        norms = np.linalg.norm(vectors, axis=1)
        self._length = norms.max() or 1.0
        extra_component = np.sqrt(1 - np.square(norms / self._length))
        self.points = np.column_stack([vectors / self._length, extra_component])

        self.nodes: list[Node] = []
        caps = [(0, np.arange(len(ids)))]
        for centre, rows in caps:
            centres, child_of_row, angles = self._cover(centre, rows)
            radii = np.zeros(len(centres))
            np.maximum.at(radii, child_of_row, angles)
            is_split = (np.bincount(child_of_row, minlength=len(radii)) > leaf_rows) & (
                radii > _ROUNDING_TOLERANCE
            )
            nodes = np.where(is_split, len(caps) + np.cumsum(is_split) - 1, -1)
            caps += [
                (centres[child], rows[child_of_row == child])
                for child in np.flatnonzero(is_split)
            ]
            in_leaf = ~is_split[child_of_row]
            self.nodes.append(
                Node(
                    centres,
                    radii + _ROUNDING_TOLERANCE,
                    nodes,
                    rows[in_leaf],
                    child_of_row[in_leaf],
                )
            )

    def search(self, queries: RangeQueries, top_k: TopKHits) -> int:
        """Add each query's best hits to ``top_k`` and return the number of scores computed.

        Each query runs a best-first search, expanding the frontier nodes with the highest upper
        bounds and doubling their number every round. Queries that expand the same node are batched.
        """
        exact_queries = queries.vectors.astype(
            choose_exact_dtype(self._extremes, queries.vectors)
        )
        query_idx = np.flatnonzero(queries.lowest <= queries.highest)
        node_idx = np.zeros_like(query_idx)
        bound = np.full(len(query_idx), np.inf)
        n_to_expand, n_scored = 1, 0
        while len(query_idx):
            best_first = np.lexsort((-bound, query_idx))
            rank = concat_ranges(0, np.bincount(query_idx))
            selected = best_first[rank < n_to_expand]
            deferred = best_first[rank >= n_to_expand]
            selected = selected[np.argsort(node_idx[selected])]
            frontier = [(query_idx[deferred], node_idx[deferred], bound[deferred])]
            for group in np.split(
                selected, np.flatnonzero(flag_group_starts(node_idx[selected]))[1:]
            ):
                node = self.nodes[node_idx[group[0]]]
                node_queries = query_idx[group]
                low, high = self._bounds(node, queries.vectors[node_queries])
                min_scores = np.maximum(queries.lowest, top_k.bar)[node_queries, None]
                overlaps = (high >= min_scores) & (
                    low <= queries.highest[node_queries, None]
                )
                query_pos, child = np.nonzero(overlaps & (node.nodes >= 0))
                frontier.append(
                    (node_queries[query_pos], node.nodes[child], high[query_pos, child])
                )

                upper_bounds = np.where(overlaps, high, -np.inf)
                n_scored += self._verify(
                    node, upper_bounds, node_queries, exact_queries, queries, top_k
                )
            query_idx, node_idx, bound = map(np.concatenate, zip(*frontier))
            is_candidate = bound >= top_k.bar[query_idx]
            query_idx = query_idx[is_candidate]
            node_idx = node_idx[is_candidate]
            bound = bound[is_candidate]
            n_to_expand = min(2 * n_to_expand, len(self.nodes))
        return n_scored

    def _cover(
        self, centre: int, rows: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the next level's centres, each row's nearest centre and its angle to that centre.

        Uses farthest-first traversal: starting from the parent's centre, the farthest row is added
        as a centre until all rows are within the level's radius. The centres are therefore more
        than that radius apart.
        """
        points = self.points[rows]
        cosines = points @ self.points[centre]
        child_of_row = np.zeros_like(rows)
        centres = [centre]
        max_angle = max(_cosines_to_angles(cosines.min()), _ROUNDING_TOLERANCE)
        radius = _BASE ** np.floor(np.log(max_angle * 0.99) / np.log(_BASE))
        while cosines[farthest := cosines.argmin()] < np.cos(radius):
            new_cosines = points @ points[farthest]
            new_cosines[farthest] = 1
            child_of_row[new_cosines > cosines] = len(centres)
            np.maximum(cosines, new_cosines, out=cosines)
            centres.append(rows[farthest])
        return np.array(centres), child_of_row, _cosines_to_angles(cosines)

    def _bounds(
        self, node: Node, query_vectors: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return lower and upper bounds on each query's score in each child."""
        norms = np.linalg.norm(query_vectors, axis=1, keepdims=True)
        cos = np.clip(
            query_vectors / np.maximum(norms, 1) @ self.points[node.centres, :-1].T,
            -1,
            1,
        )
        radii = np.minimum(node.radii, np.pi)
        # Compute cos(angle to centre +/- radius) with the angle addition formula.
        cos_term = cos * np.cos(radii)
        sin_term = np.sqrt(1 - cos * cos) * np.sin(radii)
        low = (
            np.where(-cos >= np.cos(radii), -1, cos_term - sin_term)
            - _ROUNDING_TOLERANCE**2
        )
        high = (
            np.where(cos >= np.cos(radii), 1, cos_term + sin_term)
            + _ROUNDING_TOLERANCE**2
        )
        scale = norms * self._length
        return scale * low, scale * high

    def _verify(
        self,
        node: Node,
        upper_bounds: np.ndarray,
        node_queries: np.ndarray,
        exact_queries: np.ndarray,
        queries: RangeQueries,
        top_k: TopKHits,
    ) -> int:
        """Compute exact scores for the rows in a node's leaves and return the number computed.

        ``upper_bounds`` holds the score bound in each child for each of ``node_queries``, and
        ``exact_queries`` holds all query vectors in a dtype that avoids rounding. Leaves that have
        the highest bound for the most queries are scored first. Each batch raises the top-k
        thresholds, so later leaves are pruned or yield few hits.
        """
        child_votes = np.bincount(
            upper_bounds.argmax(axis=1), minlength=len(node.centres)
        )
        pending = np.lexsort((node.child_of_row, -child_votes[node.child_of_row]))
        pending = pending[
            np.isfinite(upper_bounds).any(axis=0)[node.child_of_row[pending]]
        ]
        batch_size, n_scored = _FIRST_PORTION, 0
        while len(pending):
            batch = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = min(2 * batch_size, _LARGEST_PORTION)
            leaves, leaf_of_row = np.unique(
                node.child_of_row[batch], return_inverse=True
            )
            min_scores = np.maximum(queries.lowest, top_k.bar)
            is_candidate = upper_bounds[:, leaves] >= min_scores[node_queries, None]
            active_queries = node_queries[is_candidate.any(axis=1)]
            rows = node.rows[batch[is_candidate.any(axis=0)[leaf_of_row]]]

            scores = exact_queries[active_queries] @ self._vectors[rows].T.astype(
                exact_queries.dtype
            )
            # Casting is safe: any limit this dtype rounds is beyond every score, even once rounded.
            in_range = scores >= min_scores[active_queries, None].astype(
                exact_queries.dtype
            )
            in_range &= scores <= queries.highest[active_queries, None].astype(
                exact_queries.dtype
            )
            query_pos, row_pos = np.unravel_index(
                np.flatnonzero(in_range), in_range.shape
            )
            is_hit = queries.allows(active_queries[query_pos], rows[row_pos])
            query_pos = query_pos[is_hit]
            row_pos = row_pos[is_hit]
            top_k.add(
                active_queries[query_pos],
                self._ids[rows[row_pos]],
                scores[query_pos, row_pos].astype(np.int64),
            )
            n_scored += scores.size
        return n_scored


def _cosines_to_angles(cosines: np.ndarray) -> np.ndarray:
    return np.arccos(np.clip(cosines, -1, 1))
