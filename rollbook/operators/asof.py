"""As-of joins implemented as a union and a running window, avoiding a many-to-many join per key.

Events are pre-aggregated to one row per key and day. As long as the left side also has few rows per
key and day, window partition size is bounded by the date range, however many events a key has.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollbook.operators.columns import filter_not_null, union_by_name


def greatest_so_far(
    rows: DataFrame, events: DataFrame, key: Sequence[str], day: str, value: str
) -> DataFrame:
    """Add to each row the maximum ``value`` of its key's events on or before its ``day``."""
    return _asof_window_join(
        rows, events, key, day, value, "max", f"{day} NULLS FIRST, _is_event DESC"
    )


def least_after(
    rows: DataFrame, events: DataFrame, key: Sequence[str], day: str, value: str
) -> DataFrame:
    """Add to each row the minimum ``value`` of its key's events strictly after its ``day``."""
    return _asof_window_join(
        rows, events, key, day, value, "min", f"{day} DESC NULLS FIRST, _is_event"
    )


def greatest_after(
    rows: DataFrame, events: DataFrame, key: Sequence[str], day: str, value: str
) -> DataFrame:
    """Add to each row the maximum ``value`` of its key's events strictly after its ``day``."""
    return _asof_window_join(
        rows, events, key, day, value, "max", f"{day} DESC NULLS FIRST, _is_event"
    )


def _asof_window_join(
    rows: DataFrame,
    events: DataFrame,
    key: Sequence[str],
    day: str,
    value: str,
    agg_func: str,
    order_by: str,
) -> DataFrame:
    agg_expr = f"{agg_func}({value})"
    daily_df = (
        filter_not_null(events, *key, day)
        .groupBy(*key, day)
        .agg(expr(f"{agg_expr} AS {value}"))
    )
    timeline_df = union_by_name(
        [
            rows.selectExpr("*", "false AS _is_event"),
            daily_df.selectExpr("*", "true AS _is_event"),
        ]
    )
    window_spec = (
        f"PARTITION BY {', '.join(key)} ORDER BY {order_by} ROWS UNBOUNDED PRECEDING"
    )
    return (
        timeline_df.withColumn(value, expr(f"{agg_expr} OVER ({window_spec})"))
        .filter("NOT _is_event")
        .drop("_is_event")
    )
