"""Estimate school effects on test scores, controlling for student effects.

Each score is centred on the mean for its year and grade, then modelled as a student effect plus a
school effect, with a ridge penalty on both. Given the school effects, the optimal student effects
have a closed form, so they are eliminated, leaving a linear system over the schools. The system is
solved with a matrix-free conjugate gradient method on DataFrames, which avoids a self-join of each
student's schools. Only aggregates are collected to the driver.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import avg, broadcast, col, expr

from rollbook.errors import RollbookError
from rollbook.operators.columns import filter_not_null, union_by_name
from rollbook.operators.lookup import skew_aware_join
from rollbook.session import checkpoint

_MAX_ITERATIONS = 1000
_ROWS_PER_TASK = 100_000
_BROADCAST_BYTES = 8 * 2**20
_STATE_COLUMNS = (
    "diagonal",
    "own_weight",
    "effect",
    "residual",
    "direction",
    "direction_image",
)


def compute_adjusted_scores(
    results_df: DataFrame,
    student_penalty: float = 1.0,
    school_penalty: float = 10.0,
    tolerance: float = 1e-6,
) -> DataFrame:
    """Return each school's raw mean score and adjusted score (overall mean plus school effect).

    ``results_df`` is a state test fact table. Every effect is within ``tolerance`` points of the
    optimum.
    """
    if student_penalty < 0 or school_penalty <= 0:
        raise ValueError(
            "the school penalty must be positive, the student penalty not negative"
        )
    scores_df = checkpoint(
        filter_not_null(results_df, "scale_score", "school_name").select(
            "ssid", "school_name", "school_year", "grade", "scale_score"
        )
    )
    student_schools_df = checkpoint(
        _aggregate_student_schools(scores_df, student_penalty)
    )
    # Every iteration reads the transfer students' rows, so cache them partitioned by student.
    transfers_df = student_schools_df.filter("has_moved").select(
        "ssid", "school_name", "rows", "shrink"
    )
    num_partitions = transfers_df.count() // _ROWS_PER_TASK + 1
    transfers_df = (
        transfers_df.repartition(num_partitions, "ssid")
        .sortWithinPartitions("ssid")
        .persist()
    )
    try:
        # The matrix is diagonally dominant by a margin of at least school_penalty, so the error
        # in any effect is bounded by the maximum absolute residual divided by that penalty.
        effects_df = _solve_conjugate_gradient(
            _build_school_system(student_schools_df, school_penalty),
            transfers_df,
            tolerance * school_penalty,
        )
    finally:
        transfers_df.unpersist()
    overall_mean = scores_df.agg(avg("scale_score")).scalar()
    return (
        scores_df.groupBy("school_name")
        .agg(expr("count(*) AS results"), expr("avg(scale_score) AS mean_score"))
        .join(effects_df, "school_name")
        .withColumn("adjusted_score", col("effect") + overall_mean)
        .drop("effect")
    )


def _aggregate_student_schools(
    scores_df: DataFrame, student_penalty: float
) -> DataFrame:
    """Aggregate to one row per student and school, with the terms of the student effect."""
    means_df = scores_df.groupBy("school_year", "grade").agg(
        expr("avg(scale_score) AS expected")
    )
    student_schools_df = (
        skew_aware_join(scores_df, means_df, ["school_year", "grade"])
        .groupBy("ssid", "school_name")
        .agg(
            expr("double(count(*)) AS rows"),
            expr("sum(scale_score - expected) AS excess"),
        )
    )
    student_window = "OVER (PARTITION BY ssid)"
    return student_schools_df.selectExpr(
        "*",
        f"1 / (sum(rows) {student_window} + double({student_penalty!r})) AS shrink",
        f"sum(excess) {student_window} AS student_excess",
        f"count(*) {student_window} > 1 AS has_moved",
    )


def _build_school_system(
    student_schools_df: DataFrame, school_penalty: float
) -> DataFrame:
    """Build the initial solver state, with one row per school.

    Students who never transferred add no off-diagonal terms and are folded into ``own_weight``.
    """
    penalty_sql = f"double({school_penalty!r})"
    return student_schools_df.groupBy("school_name").agg(
        expr(f"{penalty_sql} + sum(rows - rows * rows * shrink) AS diagonal"),
        expr(
            f"{penalty_sql} + sum(rows - if(has_moved, 0, rows * rows * shrink)) AS own_weight"
        ),
        expr("sum(excess - rows * shrink * student_excess) AS residual"),
        *(expr(f"0D AS {name}") for name in ("effect", "direction", "direction_image")),
    )


def _with_preconditioned_product(
    state_df: DataFrame, transfers_df: DataFrame, use_broadcast: bool
) -> DataFrame:
    """Add the Jacobi-preconditioned residual and its matrix-vector product.

    The new columns are ``trial`` (residual / diagonal) and ``trial_image`` respectively.
    """
    preconditioned_df = state_df.selectExpr(
        "school_name", "residual / diagonal AS trial"
    )
    absorbed_df = transfers_df.join(
        broadcast(preconditioned_df) if use_broadcast else preconditioned_df,
        "school_name",
    ).selectExpr(
        "school_name",
        "rows * shrink * sum(rows * trial) OVER (PARTITION BY ssid) AS absorbed",
    )
    merged_df = (
        union_by_name([state_df, absorbed_df])
        .groupBy("school_name")
        .agg(
            *(expr(f"max({name}) AS {name}") for name in _STATE_COLUMNS),
            expr("coalesce(sum(absorbed), 0) AS absorbed"),
        )
    )
    return merged_df.selectExpr(
        "* EXCEPT (absorbed)",
        "residual / diagonal AS trial",
        "own_weight * residual / diagonal - absorbed AS trial_image",
    )


def _solve_conjugate_gradient(
    state_df: DataFrame, transfers_df: DataFrame, residual_tolerance: float
) -> DataFrame:
    """Solve for the school effects by preconditioned conjugate gradients.

    This variant needs only one global reduction per iteration. See Chronopoulos and Gear,
    "s-step iterative methods for symmetric linear systems" (1989).
    """
    state_df = checkpoint(state_df)
    # Broadcast the per-school vector if it is small enough; otherwise use a shuffle join.
    estimated_bytes = state_df.selectExpr(
        "coalesce(sum(octet_length(school_name) + 32), 0)"
    ).first()[0]
    prev_rho = alpha = None
    for _ in range(_MAX_ITERATIONS):
        state_df = checkpoint(
            _with_preconditioned_product(
                state_df, transfers_df, estimated_bytes <= _BROADCAST_BYTES
            )
        )
        max_residual, rho, curvature = state_df.selectExpr(
            "max(abs(residual))", "sum(residual * trial)", "sum(trial_image * trial)"
        ).first()
        if max_residual is None or max_residual <= residual_tolerance:
            return state_df.select("school_name", "effect")
        beta = rho / prev_rho if alpha else 0.0
        alpha = rho / (curvature - beta * rho / alpha) if alpha else rho / curvature
        prev_rho = rho
        direction = col("trial") + beta * col("direction")
        direction_image = col("trial_image") + beta * col("direction_image")
        state_df = state_df.select(
            "school_name",
            "diagonal",
            "own_weight",
            (col("effect") + alpha * direction).alias("effect"),
            (col("residual") - alpha * direction_image).alias("residual"),
            direction.alias("direction"),
            direction_image.alias("direction_image"),
        )
    raise RollbookError(
        f"school effects did not settle in {_MAX_ITERATIONS} iterations"
    )
