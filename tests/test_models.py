"""Check results that have no reference SQL using brute force, holdout accuracy or error bounds."""

import itertools
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import count_distinct, expr

from rollbook.assessments import WIDA_SKILLS
from rollbook.errors import RollbookError
from rollbook.models import forecasts, jobs
from rollbook.models.profiles import cluster_skill_profiles
from rollbook.models.school_effects import compute_adjusted_scores
from rollbook.plain_sql import load_sql
from rollbook.reports.attendance import estimate_distinct_students
from rollbook.reports.progress import CUT_POINT_PERCENTILES, estimate_score_cut_points
from tests.support import (
    make_df,
    collect_sorted,
    run_duckdb_sql,
    get_sample_extracts_dir,
)

RESULTS_SCHEMA = (
    "ssid long, school_name string, school_year string, grade int, scale_score double"
)
LEVELS_SCHEMA = "local_id long, school_year string, " + ", ".join(
    f"{s} double" for s in WIDA_SKILLS
)
SCALE_SCORE_COLUMNS = [
    f"{subject}_scale_score" for subject in ("reading", "math", "science")
]


def area_under_roc(scores: pd.Series, labels: pd.Series) -> float:
    positives = scores[labels].to_numpy()[:, None]
    negatives = scores[~labels].to_numpy()
    return (positives > negatives).mean() + (positives == negatives).mean() / 2


def load_sample_table(name: str) -> pd.DataFrame:
    return run_duckdb_sql(load_sql(name), get_sample_extracts_dir("sf0.01")).to_pandas()


@pytest.mark.parametrize(
    "broadcast_bytes", [2**20, 0], ids=["few schools", "many schools"]
)
def test_school_effects_match_exact_ridge_solution(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(
        "rollbook.models.school_effects._BROADCAST_BYTES", broadcast_bytes
    )
    rng = random.Random(2)
    schools = [*"abcdef", "online", "online", "online"]
    students = [*range(1, 50), *[0] * 20]
    valid_rows = [
        (rng.choice(students), school, rng.choice("xy"), rng.choice((3, 4)), score)
        for school in rng.choices(schools, k=250)
        for score in [rng.gauss(400 + 9 * schools.index(school), 30)]
    ] + [(99, "island", "x", 3, 500.0)]
    invalid_rows = [(1, None, "x", 3, 9.0), (1, "a", "x", 3, None)]

    result = compute_adjusted_scores(
        make_df(spark, RESULTS_SCHEMA, valid_rows + invalid_rows), 0.5, 4
    ).toPandas()

    rows = pd.DataFrame(
        valid_rows, columns=["ssid", "school", "year", "grade", "score"]
    )
    student_dummies = pd.get_dummies(rows.ssid)
    school_dummies = pd.get_dummies(rows.school)
    design = np.hstack([student_dummies, school_dummies]).astype(float)
    penalties = np.diag(
        [0.5] * student_dummies.shape[1] + [4] * school_dummies.shape[1]
    )
    centered_scores = rows.score - rows.groupby(["year", "grade"]).score.transform(
        "mean"
    )
    effects = np.linalg.solve(design.T @ design + penalties, design.T @ centered_scores)
    result = result.set_index("school_name").loc[school_dummies.columns]
    expected = effects[student_dummies.shape[1] :] + rows.score.mean()
    assert result.adjusted_score.to_numpy() == pytest.approx(expected, abs=1e-6)
    assert result.results.tolist() == school_dummies.sum().tolist()
    assert result.mean_score.tolist() == pytest.approx(
        rows.groupby("school").score.mean().tolist()
    )


def test_school_effects_are_empty_for_empty_input(spark):
    assert compute_adjusted_scores(make_df(spark, RESULTS_SCHEMA, [])).isEmpty()


def test_act_forecast_rmse_matches_least_squares_baseline(spark, warehouse):
    predictions = jobs.predict_act_composite(
        spark, get_sample_extracts_dir("sf0.01"), warehouse.root
    ).toPandas()

    scores = load_sample_table("load_aspire_plus").dropna(
        subset=["ssid", *SCALE_SCORE_COLUMNS]
    )
    latest_first = scores.sort_values(
        ["school_year", "local_id"], ascending=[False, True]
    )
    rows = latest_first.drop_duplicates("ssid").merge(
        predictions, on="ssid", validate="1:1"
    )
    assert len(rows) == len(predictions) == latest_first.ssid.nunique()
    best_scores = load_sample_table("load_act").groupby("ssid").composite_score.max()
    assert (
        rows.actual.fillna(0).tolist() == rows.ssid.map(best_scores).fillna(0).tolist()
    )
    assert (
        rows.held_out.equals(rows.ssid % 5 == 0) and rows.predicted.between(1, 36).all()
    )
    rows = rows.dropna(subset="actual").assign(one=1.0)
    design = rows[[*SCALE_SCORE_COLUMNS, "one"]]
    is_holdout = rows.held_out
    weights = np.linalg.lstsq(design[~is_holdout], rows.actual[~is_holdout])[0]

    def holdout_rmse(predicted):
        return ((predicted - rows.actual)[is_holdout] ** 2).mean() ** 0.5

    assert is_holdout.sum() >= 20 and holdout_rmse(
        rows.predicted
    ) <= 1.001 * holdout_rmse(design @ weights)
    metrics = dict(
        collect_sorted(warehouse.read(jobs.MODEL_QUALITY), "metric", "value")
    )
    assert metrics == pytest.approx(
        {"held_out_rows": is_holdout.sum(), "rmse": holdout_rmse(rows.predicted)}
    )


def test_proficiency_forecast_auc_matches_composite_baseline(spark):
    predictions = jobs.predict_rise_proficiency(
        spark, get_sample_extracts_dir("sf0.01")
    ).toPandas()

    fall_scores = (
        load_sample_table("stored_benchmarks")
        .query("benchmark_period == 'Beginning' and grade in ('3', '4', '5', '6')")
        .dropna(subset="reading_composite_score")
    )
    rows = fall_scores.merge(predictions, on=["ssid", "school_year"], validate="1:1")
    assert (
        len(rows) == len(predictions) == len(fall_scores)
        and rows.probability.between(0, 1).all()
    )
    assert rows.held_out.equals(rows.school_year == rows.school_year.max())
    holdout = rows[rows.held_out].dropna(subset="proficient")
    score = holdout.reading_composite_score
    labels = holdout.proficient.astype(bool)
    baseline_auc = area_under_roc(
        score - score.groupby(holdout.grade).transform("mean"), labels
    )
    assert area_under_roc(holdout.probability, labels) >= baseline_auc - 0.03 > 0.6


def test_absence_forecast_auc_matches_prior_year_baseline(spark):
    predictions = jobs.predict_chronic_absence(
        spark, get_sample_extracts_dir("sf0.01")
    ).toPandas()

    join_keys = ["local_id", "school_year"]
    yearly_totals = (
        load_sample_table("backfill_attendance")
        .groupby(join_keys)[["periods", "absences"]]
        .sum()
    )
    yearly_totals = yearly_totals.reset_index()
    prior_totals = yearly_totals.assign(school_year=yearly_totals.school_year + 1)
    year_pairs = yearly_totals.merge(prior_totals, on=join_keys, suffixes=("", "_0"))
    rows = year_pairs.merge(predictions, on=join_keys, validate="1:1")
    assert (
        len(rows) == len(predictions) == len(year_pairs)
        and rows.probability.between(0, 1).all()
    )
    assert rows.chronic.equals(10 * rows.absences >= rows.periods)
    assert np.allclose(rows.prior_absence_rate, rows.absences_0 / rows.periods_0)
    holdout = rows[rows.held_out]
    baseline_auc = area_under_roc(holdout.prior_absence_rate, holdout.chronic)
    assert (
        area_under_roc(holdout.probability, holdout.chronic)
        >= baseline_auc - 0.01
        > 0.6
    )


def test_holdout_labels_do_not_leak_into_training(spark):
    rng = random.Random(4)
    rows = [
        (n, year, 40, rng.randrange(n % 9 + 1)) for n in range(60) for year in (1, 2, 3)
    ]
    attendance_df = make_df(
        spark, "local_id long, school_year int, periods int, absences int", rows
    )
    perturbed_df = attendance_df.withColumn(
        "absences", expr("if(school_year = 3, 40 - absences, absences)")
    )

    before, after = (
        np.array(
            collect_sorted(
                forecasts.chronic_absence(df).rows,
                *attendance_df.columns[:2],
                "probability",
            )
        )
        for df in (attendance_df, perturbed_df)
    )

    assert np.allclose(before, after)


@pytest.mark.parametrize("years", [(), (2025, 2026), (2022, 2024, 2025, 2026)])
def test_forecast_scores_rows_with_insufficient_training_data(spark, years):
    schema = "local_id long, school_year int, periods int, absences int"
    forecast = forecasts.chronic_absence(
        make_df(spark, schema, [(1, year, 9, 0) for year in years])
    )

    probabilities = [row.probability for row in forecast.rows.collect()]
    assert len(probabilities) == len(years) // 2 and all(
        0 < p < 1 for p in probabilities
    )
    assert forecast.quality["area_under_roc"] is None


def within_cluster_sum_of_squares(points: np.ndarray, labels: np.ndarray) -> float:
    clusters = (points[labels == label] for label in set(labels))
    return sum(((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters)


def test_profiles_match_brute_force_optimal_clustering(spark):
    points = np.random.default_rng(6).uniform(1, 6, (8, 4)).round(1)
    invalid_rows = [(8, "x", 1.0, 2.0, 3.0, None), (9, "x", 1.0, 2.0, 3.0, 312.0)]
    rows = [(n, "x", *point) for n, point in enumerate(points.tolist())] + invalid_rows

    result = cluster_skill_profiles(
        make_df(spark, LEVELS_SCHEMA, rows), 3
    ).students.toPandas()

    assignments = map(np.array, itertools.product(range(3), repeat=len(points)))
    min_wcss = min(
        within_cluster_sum_of_squares(points, labels) for labels in assignments
    )
    assert len(result) == len(points) and (result.distance**2).sum() == pytest.approx(
        min_wcss
    )


@pytest.mark.parametrize(
    "levels, sizes",
    [([], []), ([2.0, 5.0, 5.0], [1, 2]), ([3.0, 3.0, 3.01, 3.02, 3.03], [2, 1, 1, 1])],
    ids=["no points", "two distinct points", "all in one cell"],
)
def test_profile_count_is_limited_by_distinct_points(spark, levels, sizes):
    rows = [(n, "x", *[level] * 4) for n, level in enumerate(levels)]

    result = cluster_skill_profiles(make_df(spark, LEVELS_SCHEMA, rows))

    assert collect_sorted(result.students.groupBy("profile").count()) == list(
        enumerate(sizes, 1)
    )
    assert collect_sorted(result.summary, "profile", "students") == list(
        enumerate(sizes, 1)
    )


def test_clustering_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr("rollbook.models.profiles._MAX_PASSES", 1)
    rows = [(n, "x", *[3 + n / 100] * 4) for n in range(4)]

    with pytest.raises(RollbookError, match="did not settle"):
        cluster_skill_profiles(make_df(spark, LEVELS_SCHEMA, rows))


def test_sample_profiles_are_converged_ordered_and_stored(spark, warehouse):
    sample_dir = get_sample_extracts_dir("sf0.01")
    result = jobs.cluster_language_profiles(
        spark, sample_dir, warehouse.root
    ).toPandas()

    centroids = result.groupby("profile")[list(WIDA_SKILLS)].mean()
    distances = np.linalg.norm(
        result[list(WIDA_SKILLS)].to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    assert (
        centroids.index.tolist() == [1, 2, 3, 4]
        and centroids.sum(axis=1).is_monotonic_increasing
    )
    assert np.allclose(result.distance, distances[result.index, result.profile - 1])
    assert (result.distance <= distances.min(axis=1) + 1e-9).mean() >= 0.99
    stored = collect_sorted(
        warehouse.read(jobs.LANGUAGE_PROFILES), "profile", *WIDA_SKILLS
    )
    assert np.allclose(stored, centroids.reset_index())


def test_distinct_student_estimates_are_within_five_percent(spark):
    attendance_df = spark.range(90_000).selectExpr(
        "nullif(id % 40009, 5) AS suniq",
        "nullif(int(2024 + id % 3), 2024) AS school_year",
        "if(id % 2 = 0, 900, nullif(id % 200, 7)) AS trkuniq",
        "if(id % 200 = 1, NULL, int(id % 7)) AS inclass",
    )
    exact_df = (
        attendance_df.dropna(subset=attendance_df.columns[:3])
        .rollup("school_year", "trkuniq")
        .agg(
            count_distinct("suniq"),
            expr("count(DISTINCT suniq) FILTER (WHERE inclass = 0)"),
        )
    )

    for actual, expected in zip(
        collect_sorted(estimate_distinct_students(attendance_df)),
        collect_sorted(exact_df),
        strict=True,
    ):
        assert actual[:2] == expected[:2] and actual[2:] == pytest.approx(
            expected[2:], rel=0.05
        )


def test_cut_points_are_within_rank_error_bound(spark):
    rng = random.Random(8)
    scores_by_grade = {
        "K": [7.0],
        "1": [1.0, 2.0],
        "2": [rng.expovariate(0.1) for _ in range(30_000)],
    }
    rows = [
        (grade, score) for grade, scores in scores_by_grade.items() for score in scores
    ]
    invalid_rows = [("K", None), (None, 1.0)]
    scores_df = make_df(
        spark, "grade string, reading_composite_score double", rows + invalid_rows
    )
    reading_df = scores_df.selectExpr(
        "*", "'2025-2026' AS school_year", "'End' AS benchmark_period"
    )

    cut_points = estimate_score_cut_points(reading_df).collect()

    assert {row.grade: row.scored for row in cut_points} == {
        g: len(s) for g, s in scores_by_grade.items()
    }
    for row, percentile in itertools.product(cut_points, CUT_POINT_PERCENTILES):
        rank = sorted(scores_by_grade[row.grade]).index(row[f"p{percentile}"]) + 1
        assert abs(rank - percentile / 100 * row.scored) <= 0.01 * row.scored + 1
