"""Checks that enrollment spells are consistent with each other and with attendance."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.operators.asof import greatest_so_far
from rollbook.operators.intervals import compute_overlap_segments
from rollbook.transforms.enrollment import with_interval_bounds, filter_full_time


def find_overlapping_spells(spells: DataFrame) -> DataFrame:
    """Find students whose full-time spells overlap within a year, which can double-count days.

    Overlapping pairs are counted without being enumerated: spells that start on a given day
    overlap each other and every spell that is already open.
    """
    key = ["local_id", "school_year"]
    new_pairs = "opened * (opened - 1) DIV 2 + opened * (depth - opened)"
    segment_days = "datediff(last_day, first_day) + 1"
    overlaps = (
        compute_overlap_segments(with_interval_bounds(filter_full_time(spells)), key)
        .groupBy(*key)
        .agg(
            expr("sum(opened) AS spell_count"),
            expr(f"sum({new_pairs}) AS overlapping_pairs"),
            expr(f"sum({segment_days}) FILTER (WHERE depth > 1) AS overlap_days"),
            expr("min(first_day) FILTER (WHERE depth > 1) AS first_overlap"),
        )
    )
    return overlaps.filter("overlapping_pairs > 0")


def find_days_outside_enrollment(
    student_days: DataFrame, spells: DataFrame
) -> DataFrame:
    """Find student-days covered by no enrollment spell, or only by a spell on another track.

    A day is covered if it is on or before the latest end date of the spells started by that day.
    Nearly all days are covered on their own track, so few rows reach the second as-of lookup.
    """
    intervals = with_interval_bounds(spells).withColumnRenamed("first_day", "date")
    attendance_df = student_days.selectExpr(
        "local_id", "date", "school_id AS track_id", "periods", "absences"
    )
    is_covered = "coalesce(last_day >= date, false)"
    unmatched_df = (
        greatest_so_far(
            attendance_df, intervals, ["local_id", "track_id"], "date", "last_day"
        )
        .filter(f"NOT {is_covered}")
        .drop("last_day")
    )
    return (
        greatest_so_far(unmatched_df, intervals, ["local_id"], "date", "last_day")
        .filter(f"NOT {is_covered} OR track_id IS NOT NULL")
        .withColumn("reason", expr(f"if({is_covered}, 'other_track', 'not_enrolled')"))
        .drop("last_day")
    )
