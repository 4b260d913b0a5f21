import random

import pandas as pd
import pytest

from rollbook.operators.ranking import with_rank_columns, with_multi_score_ranks
from tests.support import assert_same_rows, make_df, collect_sorted

EXAMPLES = {
    "alone": ([90], [1], [1]),
    "two": ([90, 80], [1, 2], [3, 1]),
    "three": ([90, 80, 70], [1, 2, 3], [3, 2, 1]),
    "four": ([90, 80, 70, 60], [1, 2, 3, 4], [4, 3, 2, 1]),
    "tied at the top": ([90, 90, 70, 60], [1, 1, 3, 4], [3, 3, 2, 1]),
    "all tied": ([50, 50, 50, 50], [1, 1, 1, 1], [2, 2, 2, 2]),
    "one untested": (
        [100, 90, 90, 80, 70, 70, 70, 60, None],
        [1, 2, 2, 4, 5, 5, 5, 8, None],
        [4, 3, 3, 3, 2, 2, 2, 1, None],
    ),
    None: ([90, 80], [None, None], [None, None]),
}


@pytest.fixture(scope="module")
def scores() -> pd.DataFrame:
    """Return two score columns with ties and nulls, skewed so one school has about half the rows."""
    rng = random.Random(3)
    schools = [None, *"abcdefghij", *["online"] * 11]
    score_values = [None, -0.0, 0.0, -2.5, *range(1, 30)]
    rows = [
        (n, rng.choice(schools), *rng.choices(score_values, k=2)) for n in range(800)
    ]
    return pd.DataFrame(rows, columns=["id", "school", "math", "reading"], dtype=object)


def rank_with_pandas(scores: pd.DataFrame, column: str) -> list[list]:
    cohorts = scores[column].astype(float).groupby(scores.school)
    pct_rank = cohorts.rank(pct=True, ascending=False)
    quartile = pd.cut(pct_rank, [0, 0.25, 0.5, 0.75, 1], labels=[4, 3, 2, 1]).astype(
        float
    )
    rank_columns = (cohorts.rank(method="min", ascending=False), pct_rank, quartile)
    return [
        [None if pd.isna(value) else value for value in series]
        for series in rank_columns
    ]


def make_scores_df(spark, scores):
    return make_df(
        spark, "id int, school string, math double, reading double", scores.values
    )


@pytest.mark.parametrize("score_type", ["smallint", "int"])
def test_ranks_match_worked_examples(spark, score_type):
    expected = [
        (name, *row) for name, columns in EXAMPLES.items() for row in zip(*columns)
    ]
    df = make_df(
        spark, f"cohort string, score {score_type}", [row[:2] for row in expected]
    )

    ranked_df = with_rank_columns(df, "score", ["cohort"])

    assert_same_rows(
        collect_sorted(ranked_df, "cohort", "score", "class_rank", "quartile"), expected
    )


@pytest.mark.parametrize("partitions", [1, 7])
def test_ranks_match_pandas(spark, scores, partitions):
    ranked_df = with_rank_columns(
        make_scores_df(spark, scores).repartition(partitions), "math", ["school"]
    )

    expected = zip(scores.id, *rank_with_pandas(scores, "math"))
    assert_same_rows(
        collect_sorted(ranked_df, "id", "class_rank", "pct_rank", "quartile"), expected
    )


def test_multiple_scores_are_ranked_independently(spark, scores):
    score_columns = {"m": "math", "r": "reading"}
    ranked_df = with_multi_score_ranks(
        make_scores_df(spark, scores), score_columns, ["school"], ["id"]
    )

    expected = zip(
        scores.id,
        *rank_with_pandas(scores, "math")[::2],
        *rank_with_pandas(scores, "reading")[::2],
    )
    columns = ("id", "m_class_rank", "m_quartile", "r_class_rank", "r_quartile")
    assert_same_rows(collect_sorted(ranked_df, *columns), expected)


def test_shuffle_count_is_independent_of_score_column_count(spark, scores):
    def count_shuffles(score_columns):
        ranked_df = with_multi_score_ranks(
            make_scores_df(spark, scores), score_columns, ["school"], ["id"]
        )
        return (
            ranked_df._jdf.queryExecution().executedPlan().toString().count("Exchange")
        )

    assert count_shuffles(dict.fromkeys("abcdefg", "math")) == count_shuffles(
        {"a": "math"}
    )


def test_ranks_are_computed_against_full_population(spark):
    population_df = make_df(spark, "school int, score int", [(1, 30), (1, 30), (1, 20)])

    ranked_df = with_rank_columns(
        population_df.distinct(), "score", ["school"], among=population_df
    )

    assert collect_sorted(ranked_df, "score", "class_rank") == [(20, 3), (30, 1)]
