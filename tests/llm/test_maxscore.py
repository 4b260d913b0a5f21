import random

import pytest
from pyspark.sql.functions import col

from rollbook.llm import jobs
from rollbook.llm.maxscore import search_top_k
from rollbook.llm.vectors import quantise
from rollbook.plain_sql import load_sql
from tests.llm.corpora import with_colliding_columns
from tests.support import (
    assert_matches_sql,
    make_df,
    collect_sorted,
    get_sample_extracts_dir,
    work_done,
)


def table(spark, rows):
    return with_colliding_columns(
        make_df(spark, "vec_id long, vector array<long>", rows)
    )


def brute_force_top_k(rows, queries, k):
    for query_id, query in queries:
        candidates = [(vec_id, vector) for vec_id, vector in rows if vec_id != query_id]
        scored = sorted(
            (-sum(a * b for a, b in zip(query, v)), vec_id) for vec_id, v in candidates
        )
        for rank, (score, vec_id) in enumerate(scored[:k], 1):
            yield query_id, rank, vec_id, -score


@pytest.mark.parametrize(
    "component",
    [
        lambda rng: rng.randint(-30, 30),
        lambda rng: rng.randint(-1, 1),
        lambda rng: int(rng.paretovariate(1.5)) - 1,
        lambda rng: rng.randint(-(10**5), 10**5),
        lambda rng: 2 * 10**8 + rng.randint(0, 1),
    ],
    ids=[
        "dense",
        "many ties",
        "sparse",
        "beyond single precision",
        "beyond double precision",
    ],
)
def test_pruned_search_matches_brute_force(spark, component):
    rng = random.Random(10)
    rows = [(n, [component(rng) for _ in range(12)]) for n in range(900)]
    rows += [(n, rows[0][1]) for n in range(900, 1350)]
    queries = rows[::30]

    result_df = search_top_k(
        table(spark, rows),
        table(spark, queries),
        5,
        True,
        shard_rows=500,
        block_rows=25,
    )

    assert collect_sorted(result_df) == list(brute_force_top_k(rows, queries, 5))


def test_returns_top_k_when_all_scores_are_negative(spark):
    rows = [(n, [500 - n, n % 7 + 1]) for n in range(400)]
    queries = [(-1, [-1, -9])]

    result_df = search_top_k(table(spark, rows), table(spark, queries), 3)

    assert collect_sorted(result_df) == list(brute_force_top_k(rows, queries, 3))


def test_handles_duplicates_nulls_and_ragged_vectors(spark):
    rows = [
        (1, [2, 1]),
        (1, [2, 1]),
        (2, [3]),
        (3, []),
        (4, None),
        (5, [9, None]),
        (None, [9, 9]),
    ]

    result_df = search_top_k(table(spark, rows), table(spark, rows[:2] + rows[4:]), 10)

    assert collect_sorted(result_df) == [
        (1, 1, 2, 6),
        (1, 2, 1, 5),
        (1, 3, 1, 5),
        (1, 4, 3, 0),
    ]


def test_shuffle_size_does_not_scale_with_shards_times_queries(spark):
    rng = random.Random(1)
    rows = [(n, [rng.randint(-2, 2) for _ in range(4)]) for n in range(2000)]
    queries, num_shards = rows[::10], 100

    with work_done(spark) as metrics:
        result_df = search_top_k(
            table(spark, rows), table(spark, queries), 3, True, len(rows) // num_shards
        )

    assert collect_sorted(result_df) == list(brute_force_top_k(rows, queries, 3))
    assert metrics["shuffleWriteRecords"] < num_shards * len(queries)


def test_oversized_vector_does_not_pad_other_vectors(spark):
    rows = [(n, [n % 50, 1]) for n in range(30_000)] + [(-1, [1] * 200_000)]
    queries = [rows[7], (-2, rows[-1][1])]

    result_df = search_top_k(
        table(spark, rows), table(spark, queries), 2, skip_own=True
    )

    assert collect_sorted(result_df) == sorted(brute_force_top_k(rows, queries, 2))


def test_raises_on_potential_score_overflow(spark):
    overflow_df = table(spark, [(1, [2**31, 2**31])])

    with pytest.raises(Exception, match="may not fit in 64 bits"):
        search_top_k(overflow_df, overflow_df, 1).collect()


def test_returns_no_rows_without_vectors_or_queries(spark):
    non_empty_df = table(spark, [(1, [1])])
    empty_df = table(spark, [])
    assert (
        search_top_k(non_empty_df, empty_df, 3).count()
        == search_top_k(empty_df, non_empty_df, 3).count()
        == 0
    )


def test_quantise_rounds_down_and_nulls_non_finite_values(spark):
    df = make_df(
        spark, "v array<float>", [([0.5, -0.001, float("nan"), float("-inf"), None],)]
    )

    assert df.select(quantise(col("v"), 64)).first()[0] == [32, -1, None, None, None]


def test_job_matches_reference_sql(spark):
    extracts_dir = get_sample_extracts_dir("sf0.1")
    assert_matches_sql(
        jobs.nearest_vectors(spark, extracts_dir),
        load_sql("nearest_vectors"),
        extracts_dir,
    )
