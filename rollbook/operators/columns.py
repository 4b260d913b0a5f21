"""Helpers for selecting, renaming and aligning columns."""

from collections.abc import Collection, Iterable, Mapping

from pyspark.sql import DataFrame

from rollbook.errors import SourceError


def require_columns(
    columns: Collection[str], required: Iterable[str], source_name: str
) -> None:
    """Raise a ``SourceError`` naming ``source_name`` if any required column is missing."""
    missing = [name for name in required if name not in columns]
    if missing:
        raise SourceError(
            f"{source_name} lacks the required columns {', '.join(missing)}"
        )


def select_renamed(
    df: DataFrame,
    column_map: Mapping[str, str],
    source_name: str,
    optional: Collection[str] = (),
) -> DataFrame:
    """Select and rename the columns in ``column_map``, which maps new names to old names.

    A missing column raises an error unless its new name is in ``optional``. Missing optional
    columns are omitted rather than filled with nulls, so an upsert preserves the existing values.
    """
    columns = df.columns
    require_columns(
        columns,
        (old for new, old in column_map.items() if new not in optional),
        source_name,
    )
    return df.selectExpr(
        *(f"`{old}` AS `{new}`" for new, old in column_map.items() if old in columns)
    )


def conform_to_schema(df: DataFrame, schema: Mapping[str, str]) -> DataFrame:
    """Select the ``schema`` columns present in ``df``, in schema order and cast to schema types."""
    source_types = dict(df.dtypes)
    target_dtypes = [
        (name, sql_type) for name, sql_type in schema.items() if name in source_types
    ]
    if target_dtypes == df.dtypes:
        return df
    return df.selectExpr(
        *(
            (
                f"`{name}`"
                if source_types[name] == sql_type
                else f"CAST(`{name}` AS {sql_type}) AS `{name}`"
            )
            for name, sql_type in target_dtypes
        )
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    dfs = list(dfs)
    if len(dfs) <= 1:
        return dfs[0]
    # Union as a balanced tree so Spark does not re-analyze a growing plan for every DataFrame.
    mid = len(dfs) // 2
    return union_by_name(dfs[:mid]).unionByName(
        union_by_name(dfs[mid:]), allowMissingColumns=True
    )


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``.

    Unlike ``dropna``, the predicate is pushed down to the scan.
    """
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns))
