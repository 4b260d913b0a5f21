"""Data-quality checks on raw rows and cells before loading."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, explode, expr, isnotnull, lit, when

from rollbook.functions.cells import parse_cell, text
from rollbook.functions.text import normalize_name, is_blank
from rollbook.operators.columns import filter_not_null, union_by_name
from rollbook.operators.screening import ScreenedRows


def count_rows_by_reason(screened_by_table: Mapping[str, ScreenedRows]) -> DataFrame:
    """Count, per table, the rows that each validation rule drops and the rows that pass."""
    reasons = union_by_name(
        screened.with_reason().selectExpr(f"'{name}' AS table_name", "reason")
        for name, screened in screened_by_table.items()
    )
    return reasons.groupBy("table_name", "reason").agg(expr("count(*) AS row_count"))


def count_duplicates_by_file(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Count duplicate non-null keys within each ``file_name``."""
    key_counts = filter_not_null(df, *key).groupBy("file_name", *key).count()
    return key_counts.groupBy("file_name").agg(
        expr("count(*) AS key_count"),
        expr("count_if(count > 1) AS repeated_keys"),
        expr("sum(if(count > 1, count, 0)) AS rows_sharing_key"),
        expr("sum(count - 1) AS surplus_rows"),
    )


def profile_cell_parsing(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Count missing, parseable and unparseable cells per file and column.

    Also reports the most frequent unparseable value. Cells are grouped by value before parsing,
    so each distinct value is parsed once.
    """
    stack_args = ", ".join(f"'{name}', `{name}`" for name in column_types)
    cells = df.selectExpr(
        "file_name", f"stack({len(column_types)}, {stack_args}) AS (column_name, cell)"
    )
    parse_checks = [
        when(
            col("column_name").isin(
                [name for name in column_types if column_types[name] == sql_type]
            ),
            parse_cell("cell", sql_type).isNotNull(),
        )
        for sql_type in dict.fromkeys(column_types.values())
    ]
    value_counts = (
        filter_not_null(cells, "cell")
        .groupBy("file_name", "column_name", "cell")
        .count()
        .withColumn("readable", when(isnotnull(text("cell")), coalesce(*parse_checks)))
    )
    # Most cells are null, so derive the null count from each file's row count instead.
    file_row_counts = df.groupBy("file_name").agg(expr("count(*) AS file_rows"))
    column_totals = file_row_counts.withColumn(
        "column_name", explode(lit(list(column_types)))
    )
    return (
        union_by_name([value_counts, column_totals])
        .groupBy("file_name", "column_name")
        .agg(
            expr(
                "sum(file_rows) - sum(if(readable IS NULL, 0, count)) AS missing_cells"
            ),
            expr("sum(if(readable, count, 0)) AS readable_cells"),
            expr("sum(if(NOT readable, count, 0)) AS unreadable_cells"),
            expr(
                "min_by(cell, (-count, cell)) FILTER (WHERE NOT readable) AS top_unreadable"
            ),
        )
    )


def find_unknown_school_names(
    benchmarks: DataFrame, monitoring: DataFrame, aliases: DataFrame
) -> DataFrame:
    """Find school names that are missing from the alias table.

    A canonical name is suggested when a known name differs only in case or surrounding whitespace.
    """
    combined_df = union_by_name(
        [
            benchmarks.selectExpr("school_name", "true AS is_benchmark"),
            monitoring.selectExpr("school_name", "false AS is_benchmark"),
        ]
    )
    name_counts = combined_df.groupBy("school_name").agg(
        expr("count_if(is_benchmark) AS benchmark_rows"),
        expr("count_if(NOT is_benchmark) AS monitoring_rows"),
    )
    known_names = aliases.selectExpr(
        "explode(array(alias_name, canonical_name)) AS school_name", "canonical_name"
    )
    suggestions = known_names.groupBy(
        normalize_name("school_name").alias("folded")
    ).agg(expr("min(canonical_name) AS suggested_name"))
    return (
        name_counts.filter(~is_blank(text("school_name")))
        .join(known_names, "school_name", "left_anti")
        .withColumn("folded", normalize_name("school_name"))
        .join(suggestions, "folded", "left")
        .drop("folded")
    )
