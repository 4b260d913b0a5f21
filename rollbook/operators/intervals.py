"""Operations on date intervals from ``first_day`` to ``last_day``, both inclusive.

Intervals are never self-joined or exploded into days. They are aggregated by boundary date, so a
window partition holds at most one row per calendar day, however many intervals its key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def compute_overlap_segments(
    intervals: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Split each key's timeline into segments in which the set of active intervals is constant.

    A segment runs from ``first_day`` to ``last_day``. ``depth`` is the number of intervals covering
    it, and ``opened`` is the number starting on its first day. Gaps are omitted.
    """
    boundary_events = intervals.filter("first_day <= last_day").selectExpr(
        *key_cols, "stack(2, first_day, 1, date_add(last_day, 1), -1) AS (day, step)"
    )
    daily_deltas = boundary_events.groupBy(*key_cols, "day").agg(
        expr("sum(step) AS change"), expr("count_if(step = 1) AS opened")
    )
    day_window = f"PARTITION BY {', '.join(key_cols)} ORDER BY day"
    return daily_deltas.selectExpr(
        *key_cols,
        "day AS first_day",
        f"date_sub(lead(day) OVER ({day_window}), 1) AS last_day",
        f"sum(change) OVER ({day_window} ROWS UNBOUNDED PRECEDING) AS depth",
        "opened",
    ).filter("depth > 0")


def to_disjoint_intervals(intervals: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Return non-overlapping intervals that cover the same days for each key."""
    longest_per_start = intervals.groupBy(*key_cols, "first_day").agg(
        expr("max(last_day) AS last_day")
    )
    previous_max_end = (
        f"max(last_day) OVER (PARTITION BY {', '.join(key_cols)} ORDER BY first_day"
        " ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    return longest_per_start.selectExpr(
        *key_cols,
        f"greatest(first_day, date_add({previous_max_end}, 1)) AS first_day",
        "last_day",
    ).filter("first_day <= last_day")
