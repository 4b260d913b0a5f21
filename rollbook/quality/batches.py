"""Data-quality checks on cleaned batches and the tables built from them."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from rollbook.operators.columns import filter_not_null, union_by_name
from rollbook.operators.ranking import with_rank_columns
from rollbook.session import create_small_df
from rollbook.transforms import benchmarks, students
from rollbook.warehouse.tables import STUDENTS


def profile(batches: Mapping[str, DataFrame]) -> DataFrame:
    """Summarize the rows, distinct students, years and categories of each batch, even if empty.

    Each batch must have ``student``, ``school_year``, ``category`` and ``is_full_year`` columns.
    """
    combined_df = union_by_name(
        batch.selectExpr(
            f"'{job}' AS job",
            *(
                f"string({name}) AS {name}"
                for name in ("student", "school_year", "category")
            ),
            "is_full_year",
        )
        for job, batch in batches.items()
    )
    # Aggregate per student and per (year, category) in one pass; the latter has low cardinality.
    group_counts = combined_df.groupingSets(
        [("job", "student"), ("job", "school_year", "category")],
        *("job", "student", "school_year", "category"),
    ).agg(
        expr("grouping(student) * count(*) AS row_count"),
        expr("grouping(student) * count_if(is_full_year) AS full_year_rows"),
    )
    jobs = create_small_df(
        combined_df.sparkSession, ({"job": job} for job in batches), "job string"
    )
    return (
        union_by_name([group_counts, jobs])
        .groupBy("job")
        .agg(
            expr("coalesce(sum(row_count), 0) AS row_count"),
            expr("count(student) AS student_count"),
            expr("sort_array(collect_set(school_year)) AS school_years"),
            expr("sort_array(collect_set(category)) AS categories"),
            expr("coalesce(sum(full_year_rows), 0) AS full_year_rows"),
        )
    )


def count_orphan_rows(
    child_dfs: Mapping[str, DataFrame], parent_df: DataFrame, column: str
) -> DataFrame:
    """Count the rows of each child table whose non-null ``column`` is missing from ``parent_df``.

    Rows are pre-aggregated by key and all tables share one join, so the parent is scanned once.
    """
    child_keys = union_by_name(
        filter_not_null(df, column).selectExpr(f"'{job}' AS job", column)
        for job, df in child_dfs.items()
    )
    parent_keys = parent_df.selectExpr(column, "true AS is_known").distinct()
    joined_df = (
        child_keys.groupBy("job", column).count().join(parent_keys, column, "left")
    )
    jobs = create_small_df(
        parent_df.sparkSession, ({"job": job} for job in child_dfs), "job string"
    )
    return (
        union_by_name([joined_df, jobs])
        .groupBy("job")
        .agg(
            lit(column).alias("column_name"),
            expr("coalesce(sum(count), 0) AS checked_rows"),
            expr(
                "coalesce(sum(count) FILTER (WHERE is_known IS NULL), 0) AS orphan_rows"
            ),
            expr(f"count({column}) FILTER (WHERE is_known IS NULL) AS orphan_values"),
        )
    )


def count_student_changes(exports: DataFrame) -> DataFrame:
    """Count the inserted, changed, unchanged and unlisted dimension rows for each student export.

    A student's stored row comes from the last export that listed them, so a single window over
    all exports is equivalent to replaying the loads.
    """
    row_struct = f"struct({', '.join(STUDENTS.columns)})"
    versions = students.get_students_per_export(exports).selectExpr(
        "exported_at",
        f"{row_struct} AS incoming",
        f"lag({row_struct}) OVER (PARTITION BY local_id ORDER BY exported_at) AS stored",
    )
    changes = versions.selectExpr(
        "exported_at",
        """CASE WHEN stored IS NULL THEN 'inserted'
                WHEN stored <=> incoming THEN 'unchanged' ELSE 'changed' END AS effect""",
    )
    # Union in the export timestamps so an export with no loaded rows still appears in the output.
    change_types = ("inserted", "changed", "unchanged")
    export_counts = (
        union_by_name([changes, exports.select("exported_at")])
        .groupBy("exported_at")
        .agg(
            *(
                expr(f"count_if(effect = '{change_type}') AS {change_type}")
                for change_type in change_types
            )
        )
    )
    # The unpartitioned window is safe here: there is only one row per export.
    running_total = "sum(inserted) OVER (ORDER BY exported_at)"
    return export_counts.selectExpr(
        "*",
        f"{running_total} - inserted - changed - unchanged AS not_listed",
        f"{running_total} AS stored_after",
    )


def compare_stored_ranks(reading_df: DataFrame) -> DataFrame:
    """Recompute reading ranks over the full stored cohorts and compare them with the stored ranks.

    Stored ranks are computed per batch, so they become stale when a later export omits students.
    """
    stored_ranks = reading_df.selectExpr(
        "ssid",
        *benchmarks.COHORT,
        "reading_composite_score AS score",
        "reading_composite_class_rank AS stored_rank",
        "reading_composite_quartile AS stored_quartile",
    )
    return with_rank_columns(stored_ranks, "score", benchmarks.COHORT).selectExpr(
        *benchmarks.KEY,
        *("score", "stored_rank", "stored_quartile"),
        "int(class_rank) AS class_rank",
        "pct_rank",
        "int(quartile) AS quartile",
        "NOT (class_rank <=> stored_rank AND quartile <=> stored_quartile) AS is_stale",
    )
