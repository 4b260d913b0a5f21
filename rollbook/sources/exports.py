"""Select individual exports, identified by ``export_col``, from an extract that contains many.

An export's rows are contiguous, so the filter also includes its ``row_id`` range. This enables
Parquet data skipping, which a predicate on a timestamp without a time zone would not.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, desc, expr, lit


def get_latest_export(df: DataFrame, export_col: str) -> DataFrame:
    """Return the rows of the latest export by name or timestamp; empty if there are no exports."""
    latest_range = _get_row_id_ranges(df, export_col).orderBy(desc("name")).first()
    return _filter_to_export(latest_range, df, export_col) if latest_range else df


def split_by_export(df: DataFrame, export_col: str) -> list[DataFrame]:
    """Return one DataFrame per export, oldest first."""
    return [
        _filter_to_export(id_range, df, export_col)
        for id_range in sorted(_get_row_id_ranges(df, export_col).collect())
    ]


def _get_row_id_ranges(df: DataFrame, export_col: str) -> DataFrame:
    # Casting a timestamp to string preserves its order and avoids time zone conversion in Python.
    ranges_df = df.groupBy(export_col).agg(
        expr("min(row_id) AS first"), expr("max(row_id) AS last")
    )
    return ranges_df.selectExpr(f"string({export_col}) AS name", "first", "last")


def _filter_to_export(id_range: Row, df: DataFrame, export_col: str) -> DataFrame:
    matches_export = col(export_col) == lit(id_range.name).cast(
        df.schema[export_col].dataType
    )
    return df.filter(
        matches_export & col("row_id").between(id_range.first, id_range.last)
    )
