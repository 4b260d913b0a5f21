"""Cluster language learners into skill profiles using k-means on their four proficiency levels.

k-means is sensitive to initialization. Levels range from 1 to 6, so Spark can aggregate any number
of students into a grid of at most 11**4 cells, which makes many restarts on the driver cheap. The
best result is then refined on the full dataset, one aggregation per iteration, until convergence.
"""

from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, count, expr

from rollbook.assessments import WIDA_SKILLS
from rollbook.errors import RollbookError
from rollbook.session import materialize, create_small_df

_CELLS_PER_LEVEL = 2
_NUM_RESTARTS = 24
_MAX_PASSES = 100
# Stop iterating once no centre moves by more than this many proficiency levels in any skill.
_CONVERGENCE_TOLERANCE = 1e-3


class SkillProfiles(NamedTuple):
    """Per-student profile assignments and a summary of each profile's size and mean levels."""

    students: DataFrame
    summary: DataFrame


def cluster_skill_profiles(
    levels_df: DataFrame, num_clusters: int = 4, seed: int = 0
) -> SkillProfiles:
    """Cluster the rows of the proficiency fact table that have valid levels for all four skills.

    Profiles are numbered from 1 in ascending order of mean level.
    """
    if num_clusters < 1:
        raise ValueError("at least one profile is needed")
    range_filter = " AND ".join(f"{skill} BETWEEN 1 AND 6" for skill in WIDA_SKILLS)
    points_df = materialize(
        levels_df.filter(range_filter).select("local_id", "school_year", *WIDA_SKILLS),
        "skill-points",
    )
    grid_exprs = (f"floor({skill} * {_CELLS_PER_LEVEL})" for skill in WIDA_SKILLS)
    cells, weights = _compute_cluster_means(points_df, *grid_exprs)
    if len(cells):
        centres = _choose_initial_centres(
            cells, weights, num_clusters, np.random.default_rng(seed)
        )
        centres, means, sizes = _refine_centres(points_df, centres, num_clusters)
    else:
        centres = means = np.zeros((1, len(WIDA_SKILLS)))
        sizes = np.zeros(1)

    # Assign students using the centres that produced the means, so each mean matches its cluster.
    profile_ids = np.argsort(np.argsort(means.sum(axis=1), kind="stable")) + 1
    students_df = points_df.selectExpr(
        "*", f"{_nearest(centres)} AS nearest"
    ).selectExpr(
        "* EXCEPT (nearest)",
        f"array({', '.join(map(str, profile_ids))})[nearest] AS profile",
        f"sqrt({_squared_distances_sql(means)}[nearest]) AS distance",
    )
    summary_rows = [
        {
            "profile": int(profile_id),
            "students": int(size),
            **dict(zip(WIDA_SKILLS, mean.tolist())),
        }
        for profile_id, size, mean in zip(profile_ids, sizes, means)
        if size
    ]
    schema = ", ".join(
        ["profile int", "students bigint", *(f"{s} double" for s in WIDA_SKILLS)]
    )
    return SkillProfiles(
        students_df, create_small_df(levels_df.sparkSession, summary_rows, schema)
    )


def _refine_centres(
    points_df: DataFrame, centres: np.ndarray, num_clusters: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Run Lloyd's algorithm on all points and return the final centres, cluster means and sizes."""
    for _ in range(_MAX_PASSES):
        means, sizes = _compute_cluster_means(points_df, _nearest(centres))
        outlier = (
            _find_farthest_point(points_df, means)
            if len(means) < num_clusters
            else None
        )
        if outlier is not None:
            centres = np.vstack([means, outlier])
        elif (
            len(means) == len(centres)
            and np.abs(means - centres).max() <= _CONVERGENCE_TOLERANCE
        ):
            return centres, means, sizes
        else:
            centres = means
    raise RollbookError(f"the skill profiles did not settle in {_MAX_PASSES} passes")


def _compute_cluster_means(
    points_df: DataFrame, *group_exprs: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and size of each non-empty group, sorted by group key."""
    stats_df = points_df.groupBy(*map(expr, group_exprs)).agg(
        count("*"), *map(avg, WIDA_SKILLS)
    )
    stats = np.array(
        [row[len(group_exprs) :] for row in sorted(stats_df.collect())], dtype=float
    )
    stats = stats.reshape(-1, 1 + len(WIDA_SKILLS))
    return stats[:, 1:], stats[:, 0]


def _find_farthest_point(
    points_df: DataFrame, means: np.ndarray
) -> tuple[float, ...] | None:
    """Return the point farthest from its nearest mean, to seed a new cluster.

    Return None if every point coincides with a mean.
    """
    distances_df = points_df.selectExpr(
        f"array_min({_squared_distances_sql(means)}) AS gap", *WIDA_SKILLS
    )
    squared_distance, *point = distances_df.selectExpr("max(struct(*))").first()[0]
    return tuple(point) if squared_distance > 1e-18 else None


def _squared_distances_sql(centres: np.ndarray) -> str:
    def build_distance_sql(centre: list[float]) -> str:
        diffs = (f"({skill} - {value!r}D)" for skill, value in zip(WIDA_SKILLS, centre))
        return " + ".join(f"{diff} * {diff}" for diff in diffs)

    return f"array({', '.join(map(build_distance_sql, centres.tolist()))})"


def _nearest(centres: np.ndarray) -> str:
    distances_sql = _squared_distances_sql(centres)
    return f"int(array_position({distances_sql}, array_min({distances_sql}))) - 1"


def _choose_initial_centres(
    cells: np.ndarray, weights: np.ndarray, num_clusters: int, rng: np.random.Generator
) -> np.ndarray:
    """Return the lowest-cost centres from several weighted k-means++ runs on the grid cells."""

    def squared_distances(centres: np.ndarray) -> np.ndarray:
        return ((cells[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)

    def run_kmeans() -> np.ndarray:
        centres = np.empty((0, cells.shape[1]))
        sampling_weights = weights
        while len(centres) < num_clusters and sampling_weights.sum() > 0:
            centres = np.vstack(
                [
                    centres,
                    rng.choice(cells, p=sampling_weights / sampling_weights.sum()),
                ]
            )
            sampling_weights = weights * squared_distances(centres).min(axis=1)
        labels = None
        for _ in range(_MAX_PASSES):
            prev_labels, labels = labels, squared_distances(centres).argmin(axis=1)
            if np.array_equal(prev_labels, labels):
                break
            masks = [labels == label for label in np.unique(labels)]
            centres = np.array(
                [np.average(cells[m], axis=0, weights=weights[m]) for m in masks]
            )
        return centres

    candidates = (run_kmeans() for _ in range(_NUM_RESTARTS))
    return min(
        candidates, key=lambda centres: weights @ squared_distances(centres).min(axis=1)
    )
