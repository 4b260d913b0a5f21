"""Attendance reports.

``attendance_df`` is the daily attendance fact table, whose ``school_id`` is actually a track ID.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rollbook.operators.columns import filter_not_null

# Chronic absence means missing at least 10% of periods, whether excused or not.
IS_CHRONIC = "10 * absences >= periods"

# HLL sketches with 2**14 buckets have a 0.8% standard error and are near-exact for small counts.
_SKETCH_SIZE = 14


def sum_attendance(attendance_df: DataFrame, *group_cols: str) -> DataFrame:
    """Sum ``periods`` and ``absences`` by the given columns."""
    return attendance_df.groupBy(*group_cols).agg(
        *(F.sum(name).alias(name) for name in ("periods", "absences"))
    )


def chronic_absence(attendance_df: DataFrame) -> DataFrame:
    """Compute chronic absence per year and track. Rows with a null track are yearly totals.

    A student who transferred is evaluated once per track and once for the whole year.
    """
    per_track_df = sum_attendance(
        _with_track_id(attendance_df), "school_year", "local_id", "track_id"
    )
    track_and_year_df = per_track_df.selectExpr(
        "* EXCEPT (track_id)", "explode(array(track_id, NULL)) AS track_id"
    )
    student_totals_df = sum_attendance(
        track_and_year_df, "school_year", "local_id", "track_id"
    )
    return student_totals_df.groupBy("school_year", "track_id").agg(
        expr("count(*) AS students"),
        expr(f"count_if({IS_CHRONIC}) AS chronic_students"),
        expr(f"count_if({IS_CHRONIC}) / count(*) AS chronic_share"),
        expr("sum(absences) / sum(periods) AS absence_rate"),
    )


def find_absence_streaks(attendance_df: DataFrame, min_days: int = 3) -> DataFrame:
    """Find streaks of consecutive recorded days on which a student missed every period.

    Uses gaps and islands: absent days with the same running count of attended days form one
    streak. Each window partition is limited to one student and school year.
    """
    window_spec = "PARTITION BY local_id, school_year ORDER BY date"
    with_streak_id_df = attendance_df.selectExpr(
        "*",
        f"count_if(absences != periods) OVER ({window_spec} ROWS UNBOUNDED PRECEDING) AS run",
        f"lead(date) OVER ({window_spec}) IS NULL AS is_last_day",
    )
    streaks_df = (
        with_streak_id_df.filter("absences = periods")
        .groupBy("local_id", "school_year", "run")
        .agg(
            expr("min(date) AS first_date"),
            expr("max(date) AS last_date"),
            expr("count(*) AS days_missed"),
            expr("count_if(unexcused_absences > 0) AS unexcused_days"),
            expr("bool_or(is_last_day) AS is_open"),
        )
    )
    return streaks_df.filter(col("days_missed") >= min_days).drop("run")


def compute_attendance_trend(
    attendance_df: DataFrame, trailing_days: int = 14
) -> DataFrame:
    """Compute daily, rolling and year-to-date attendance rates for each track.

    The rolling window covers the last ``trailing_days`` calendar days.
    """
    daily_df = (
        _with_track_id(attendance_df)
        .groupBy("track_id", "school_year", "date")
        .agg(
            expr("count(*) AS students"),
            expr("sum(periods) AS periods"),
            expr("sum(absences) AS absences"),
        )
    )

    def build_rate_expr(preceding: int | str) -> str:
        window_spec = f"PARTITION BY track_id, school_year ORDER BY day_no RANGE {preceding} PRECEDING"
        return f"sum(periods - absences) OVER ({window_spec}) / sum(periods) OVER ({window_spec})"

    return daily_df.selectExpr("*", "unix_date(date) AS day_no").selectExpr(
        "* EXCEPT (day_no)",
        "(periods - absences) / periods AS day_rate",
        f"{build_rate_expr(trailing_days - 1)} AS trailing_rate",
        f"{build_rate_expr('UNBOUNDED')} AS year_rate",
    )


def estimate_distinct_students(marks_df: DataFrame) -> DataFrame:
    """Estimate distinct total and absent students per year and track, per year, and overall.

    Raw attendance marks are aggregated into HLL sketches once per year and track, and the
    rollup merges those sketches.
    """
    valid_df = filter_not_null(marks_df, "suniq", "school_year", "trkuniq")
    sketches_df = valid_df.groupBy("school_year", expr("trkuniq AS track_id")).agg(
        expr(f"hll_sketch_agg(suniq, {_SKETCH_SIZE}) AS students"),
        expr(
            f"hll_sketch_agg(if(inclass = 0, suniq, NULL), {_SKETCH_SIZE}) AS absent_students"
        ),
    )
    return sketches_df.rollup("school_year", "track_id").agg(
        *(
            expr(f"hll_sketch_estimate(hll_union_agg({name}, true)) AS {name}")
            for name in ("students", "absent_students")
        )
    )


def _with_track_id(attendance_df: DataFrame) -> DataFrame:
    return filter_not_null(attendance_df, "school_id").withColumnRenamed(
        "school_id", "track_id"
    )
