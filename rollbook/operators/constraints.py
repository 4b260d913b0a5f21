"""Checks for primary key, not-null and foreign key constraints, which Parquet does not enforce."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, unix_date

from rollbook.errors import InvalidBatchError
from rollbook.operators.columns import filter_not_null
from rollbook.operators.lookup import few


class KeyCheckResult(NamedTuple):
    """A batch's total row count and the number of rows that violate each constraint."""

    rows: int
    null_key_rows: int
    repeated_key_rows: int
    incomplete_rows: int

    def enforce(self, table_name: str) -> None:
        """Reject the whole batch with ``InvalidBatchError`` if any row violates a constraint."""
        violations = [
            f"{count} rows with {description}"
            for count, description in (
                (self.null_key_rows, "a null key"),
                (self.repeated_key_rows, "a repeated key"),
                (self.incomplete_rows, "a null in a required column"),
            )
            if count
        ]
        if violations:
            raise InvalidBatchError(
                f"{table_name} refuses {' and '.join(violations)}", self.rows
            )


def check_keys(
    df: DataFrame, key_cols: Sequence[str], required: Sequence[str] = ()
) -> KeyCheckResult:
    """Count the rows with a null key, a duplicate key or a null in a ``required`` column."""
    key_counts_df = df.groupBy(*key_cols).agg(
        expr("count(*) AS _rows"),
        expr(f"count_if({_any_null_condition(required)}) AS _incomplete"),
    )
    duplicate_condition = (
        f"_rows > 1 AND NOT ({_any_null_condition(key_cols)})" if key_cols else "false"
    )
    totals_df = key_counts_df.selectExpr(
        "sum(_rows)",
        f"sum(_rows) FILTER (WHERE {_any_null_condition(key_cols)})",
        f"sum(_rows) FILTER (WHERE {duplicate_condition})",
        "sum(_incomplete)",
    )
    return KeyCheckResult(*(total or 0 for total in totals_df.first()))


def find_orphan_values(df: DataFrame, parent_df: DataFrame, column: str) -> DataFrame:
    """Return non-null ``column`` values missing from ``parent_df``, each with its row ``count``."""
    return (
        filter_not_null(df, column)
        .groupBy(column)
        .count()
        .join(parent_df, column, "left_anti")
    )


def join_existing_rows(
    batch_df: DataFrame, existing_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Inner join a batch to the existing rows that have the same key.

    Both sides must be unique on ``key_cols``. If the key includes a date column, row counts per day
    are collected first; their size is bounded by the date range. The two sides rarely overlap on a
    day, and when they do, one typically has only a few misdated rows. The keys from the smaller
    side of each overlapping day filter both sides at the scan, which avoids shuffling either one
    and lets Parquet skip data outside those days.
    """
    key_cols = list(key_cols)
    date_col = next(
        (
            name
            for name, dtype in batch_df.dtypes
            if name in key_cols and dtype == "date"
        ),
        None,
    )
    if date_col is None:
        return batch_df.join(existing_df, key_cols)

    def count_by_day(df: DataFrame) -> dict[int, int]:
        return dict(df.groupBy(unix_date(date_col)).count().collect())

    def filter_by_days(df: DataFrame, days: Iterable[int]) -> DataFrame:
        dates_sql = ", ".join(f"date_from_unix_date({day})" for day in days)
        return df.filter(f"`{date_col}` IN ({dates_sql})" if dates_sql else "false")

    batch_counts = count_by_day(batch_df)
    existing_counts = count_by_day(filter_by_days(existing_df, batch_counts))
    batch_smaller_days = {
        day for day in existing_counts if batch_counts[day] <= existing_counts[day]
    }
    candidate_keys_df = filter_by_days(batch_df, batch_smaller_days).select(key_cols)
    candidate_keys_df = candidate_keys_df.union(
        filter_by_days(existing_df, existing_counts.keys() - batch_smaller_days).select(
            key_cols
        )
    )
    max_matches = sum(
        min(batch_counts[day], existing_counts[day]) for day in existing_counts
    )
    matched_df = filter_by_days(existing_df, existing_counts).join(
        few(candidate_keys_df, max_matches), key_cols, "left_semi"
    )
    return filter_by_days(batch_df, existing_counts).join(
        few(matched_df, max_matches), key_cols
    )


def _any_null_condition(columns: Sequence[str]) -> str:
    return " OR ".join(f"`{name}` IS NULL" for name in columns) or "false"
