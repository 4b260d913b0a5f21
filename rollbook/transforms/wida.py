"""WIDA English-proficiency levels, pivoted from a row per domain to a row per student and year."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr

from rollbook.assessments import WIDA_DOMAINS, WIDA_TEST
from rollbook.functions.cells import number, cast_columns
from rollbook.functions.school_years import format_year_label
from rollbook.operators.merge import upsert_rows
from rollbook.operators.screening import PASSED, ScreenedRows
from rollbook.warehouse.tables import WIDA


def screen(scores: DataFrame) -> ScreenedRows:
    """Validate that each row is a numeric WIDA level with a known domain, a student id and a year."""
    df = cast_columns(scores, {"local_id": "bigint", "test_year": "int"}).withColumns(
        {"level": number("score"), "school_year": format_year_label(col("test_year"))}
    )
    titles = ", ".join(f"'{title}'" for title in WIDA_DOMAINS.values())
    return ScreenedRows(
        df,
        {
            "other_test": f"NOT short_title <=> '{WIDA_TEST}'",
            "unknown_title": f"title IS NULL OR title NOT IN ({titles})",
            "blank_score": "score IS NULL OR score IN ('', 'NA')",
            "no_score": "level IS NULL",
            "no_id": "local_id IS NULL",
            "no_year": "test_year IS NULL",
        },
    )


def pivot_levels(scores: DataFrame) -> DataFrame:
    """Pivot to one column per domain, holding its first valid level.

    A single aggregation both deduplicates and pivots.
    """
    return screen(scores).passed().groupBy(*WIDA.key).agg(*_first_level_exprs())


def pivot_levels_by_reason(validated: DataFrame) -> DataFrame:
    """Pivot like :func:`pivot_levels` for each ``reason``, adding the source row ``counts``.

    This lets one pass over the source feed both the load and its run log.
    """
    count_exprs = ", ".join(
        f"count_if(title = '{title}')" for title in WIDA_DOMAINS.values()
    )
    return validated.groupBy("reason", *WIDA.key).agg(
        *_first_level_exprs(),
        expr(
            f"if(reason = '{PASSED}', array({count_exprs}), array(count(*))) AS counts"
        ),
    )


def filter_valid_levels(pivoted: DataFrame) -> DataFrame:
    return pivoted.filter(col("reason") == PASSED).drop("reason", "counts")


def explode_domain_counts(pivoted: DataFrame) -> DataFrame:
    return pivoted.selectExpr("reason", "explode(counts) AS count").filter("count > 0")


def updated(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Upsert a :func:`pivot_levels` batch. Domains that are all null in it keep their stored values."""
    non_null_counts = batch.selectExpr(
        *(f"count({domain})" for domain in WIDA_DOMAINS)
    ).first()
    missing_domains = [
        domain for domain, count in zip(WIDA_DOMAINS, non_null_counts) if not count
    ]
    return upsert_rows(stored, batch.drop(*missing_domains), WIDA.key)


def _first_level_exprs() -> list[Column]:
    return [
        expr(f"min_by(level, row_id) FILTER (WHERE title = '{title}') AS {domain}")
        for domain, title in WIDA_DOMAINS.items()
    ]
