import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import jobs
from rollbook.llm.cover_tree import CoverTree, RangeQueries
from rollbook.llm.hard_negatives import mine_hard_negatives
from rollbook.llm.shards import TopKHits
from rollbook.llm.vectors import NO_SCORE
from rollbook.plain_sql import load_sql
from tests.llm.corpora import with_colliding_columns
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_sorted,
    get_sample_extracts_dir,
)


def table(spark, rows):
    return with_colliding_columns(
        make_df(spark, "vec_id long, label string, vector array<long>", rows)
    )


def brute_force_hard_negatives(rows, anchors, positives=5, negatives=3):
    for anchor_id, anchor_label, anchor_vector in anchors:
        scored = sorted(
            (-sum(a * b for a, b in zip(anchor_vector, vector)), vec_id, label)
            for vec_id, label, vector in rows
        )
        same_label = [
            (n, -score)
            for score, n, label in scored
            if label == anchor_label and n != anchor_id
        ]
        other_label = [
            (n, -score) for score, n, label in scored if label != anchor_label
        ]
        for positive_id, pos_score in same_label[:positives]:
            in_range = [
                (n, score)
                for n, score in other_label
                if 50 * pos_score <= 100 * score <= 95 * pos_score
            ]
            for rank, (negative_id, score) in enumerate(in_range[:negatives], 1):
                yield anchor_id, positive_id, rank, negative_id, pos_score, score


def generate_clustered_vectors(seed, num_rows, dim, noise):
    rng = np.random.default_rng(seed)
    centres = rng.integers(-300, 300, (40, dim))
    return centres[rng.integers(0, 40, num_rows)] + rng.integers(
        -noise, noise + 1, (num_rows, dim)
    )


def search_tree(tree, queries, min_scores, max_scores, k):
    top_k = TopKHits(k, np.full(len(queries), NO_SCORE), np.zeros(len(queries), int))
    range_queries = RangeQueries(
        queries, min_scores, max_scores, lambda query, row: (query + row) % 3 > 0
    )
    return top_k, tree.search(range_queries, top_k)


@given(
    st.integers(0, 10**6),
    st.integers(1, 9),
    st.sampled_from([0, 2, 300]),
    st.integers(1, 20),
)
@settings(deadline=None, max_examples=60)
def test_tree_search_matches_full_scan(seed, dim, noise, leaf_rows):
    vectors = generate_clustered_vectors(seed, 300, dim, noise)
    vectors[::50] = 0
    queries = vectors[:20]
    scores = vectors[:20] @ vectors.T
    min_scores, max_scores = np.sort(scores[:, 21:23]).T
    tree = CoverTree(np.arange(300), vectors, leaf_rows)

    top_k, _ = search_tree(tree, queries, min_scores, max_scores, 4)

    for query, query_scores in enumerate(scores):
        in_range = np.flatnonzero(
            (min_scores[query] <= query_scores) & (query_scores <= max_scores[query])
        )
        expected = sorted(
            (-query_scores[row], row) for row in in_range if (query + row) % 3
        )[:4]
        query_mask = top_k.query == query
        assert list(zip(-top_k.score[query_mask], top_k.vec_id[query_mask])) == expected


def test_tree_satisfies_nesting_covering_and_separation_invariants():
    tree = CoverTree(
        np.arange(2000), generate_clustered_vectors(1, 2000, 5, 40), leaf_rows=4
    )

    def pairwise_angles(left, right):
        return np.arccos(np.clip(tree.points[left] @ tree.points[right].T, -1, 1))

    def walk_and_validate(node):
        separations = pairwise_angles(node.centres, node.centres)[
            np.triu_indices(len(node.centres), 1)
        ]
        assert separations.min() > node.radii.max() - 1e-4
        for child, (centre, radius, subtree_index) in enumerate(zip(*node[:3])):
            rows = list(node.rows[node.child_of_row == child])
            if subtree_index >= 0:
                assert tree.nodes[subtree_index].centres[0] == centre
                rows = list(walk_and_validate(tree.nodes[subtree_index]))
            assert pairwise_angles(centre, rows).max() <= radius
            yield from rows

    assert sorted(walk_and_validate(tree.nodes[0])) == list(range(2000))


@pytest.mark.parametrize(
    "percent", [(90, 95), (-900, -90)], ids=["high window", "low window"]
)
def test_search_prunes_most_clustered_vectors(percent):
    vectors = generate_clustered_vectors(2, 8000, 16, 10)
    tree = CoverTree(np.arange(8000), vectors, leaf_rows=16)
    queries = vectors[:50]
    min_scores, max_scores = (
        np.square(queries).sum(axis=1) * pct // 100 for pct in percent
    )

    _, num_scored = search_tree(tree, queries, min_scores, max_scores, 3)

    assert num_scored < 0.1 * len(queries) * len(vectors)


def test_early_hits_prune_remaining_leaves_of_node():
    vectors = generate_clustered_vectors(3, 8000, 16, 10)
    tree = CoverTree(np.arange(8000), vectors, leaf_rows=8000)

    top_k, num_scored = search_tree(
        tree, vectors[:1], np.array([NO_SCORE]), np.array([-NO_SCORE]), 3
    )

    ranked_ids = np.argsort(-(vectors @ vectors[0]), kind="stable")
    assert top_k.vec_id.tolist() == ranked_ids[ranked_ids % 3 > 0][:3].tolist()
    (root,) = tree.nodes
    assert num_scored == np.count_nonzero(root.child_of_row == 0) < len(vectors)


@pytest.mark.parametrize(
    "component, shard_rows",
    [
        (lambda rng: rng.randint(-30, 30), 30),
        (lambda rng: rng.randint(-1, 1), 30),
        (lambda rng: rng.randint(-1, 2) * 10**8 + rng.randint(0, 1), 250),
    ],
    ids=["dense", "many ties", "beyond double precision"],
)
def test_triplets_match_brute_force_with_skewed_vectors_and_labels(
    spark, component, shard_rows
):
    rng = random.Random(11)
    rows = [
        (n, rng.choice("aaabcd"), [component(rng) for _ in range(8)])
        for n in range(400)
    ]
    rows += [(n, rng.choice("ab"), rows[0][2]) for n in range(400, 600)] + [
        (600, "alone", [1])
    ]
    anchors = rows[::20]

    result_df = mine_hard_negatives(
        table(spark, rows), table(spark, anchors), shard_rows=shard_rows, block_rows=50
    )

    assert collect_sorted(result_df) == sorted(
        brute_force_hard_negatives(rows, anchors)
    )


def test_handles_edge_case_rows_and_inclusive_score_bounds(spark):
    anchor = (0, "a", [1, 0])
    duplicate = (12, "b", [95])
    rows = [
        anchor,
        (1, "a", [100, 7]),
        (2, "a", []),
        (3, "a", [-4]),
        (10, "b", [96]),
        duplicate,
        duplicate,
    ]
    rows += [
        (13, "b", [50] + [1] * 100_000),
        (14, "b", [49]),
        (15, "b", [0]),
        (16, "b", [-3]),
    ]
    invalid_rows = [
        (None, "b", [70]),
        (20, None, [70]),
        (21, "b", None),
        (22, "b", [70, None]),
    ]

    result_df = mine_hard_negatives(
        table(spark, rows + invalid_rows),
        table(spark, [anchor, anchor, *invalid_rows]),
        negatives=9,
    )

    first_positive_triplets = [
        (0, 1, 1, 12, 100, 95),
        (0, 1, 2, 12, 100, 95),
        (0, 1, 3, 13, 100, 50),
    ]
    assert collect_sorted(result_df) == [*first_positive_triplets, (0, 2, 1, 15, 0, 0)]


def test_returns_no_rows_without_vectors_anchors_or_positives(spark):
    non_empty_df = table(spark, [(1, "a", [1]), (2, "b", [1])])
    empty_df = table(spark, [])

    for vectors_df, anchors_df in (
        (non_empty_df, empty_df),
        (empty_df, non_empty_df),
        (non_empty_df, non_empty_df),
    ):
        assert mine_hard_negatives(vectors_df, anchors_df).count() == 0


def test_job_matches_reference_sql(spark):
    extracts_dir = get_sample_extracts_dir("sf0.1")
    assert_matches_sql(
        jobs.hard_negatives(spark, extracts_dir),
        load_sql("hard_negatives"),
        extracts_dir,
    )
