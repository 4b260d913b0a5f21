"""Reading and math benchmark assessments. One wide export row feeds both fact tables.

Students are ranked within the batch that they arrive in. Multiple batches are processed in one
pass, with the same result as loading them in order: each key takes its row from the latest batch
that contains it, and is ranked among that batch's students.
"""

from pyspark.sql import DataFrame

from rollbook.functions.cells import cast_columns
from rollbook.functions.text import is_blank
from rollbook.operators.columns import conform_to_schema
from rollbook.operators.dedup import deduplicate
from rollbook.operators.ranking import with_rank_columns
from rollbook.operators.screening import PASSED, ScreenedRows
from rollbook.transforms.school_names import with_canonical_school
from rollbook.warehouse.tables import MATH, READING, Table

KEY = READING.key
COHORT = ("school_year", "benchmark_period", "school_name", "grade")
COMPOSITES = {READING: "reading_composite", MATH: "math_composite"}

_FILE_ORDER = "file_name, row_id"

# Each export is a full snapshot of the year, so it forms its own batch. The history files form a
# single batch, which sorts before every export.
_BATCH_EXPR = "if(startswith(file_name, 'history/'), '', file_name) AS batch"


def screen(files: DataFrame) -> ScreenedRows:
    """Validate that each row has a key and a school. The period is null until a student is tested."""
    return ScreenedRows(
        cast_columns(
            files.selectExpr("*", _BATCH_EXPR), READING.types("ssid", *COHORT)
        ),
        {
            "no_period": "benchmark_period IS NULL",
            "no_id": "ssid IS NULL",
            "no_school": is_blank("school_name"),
            "no_year": "school_year IS NULL",
        },
    )


def clean_benchmarks(files: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return valid rows with canonical school names, the input to both fact tables."""
    return with_canonical_school(screen(files).passed(), aliases)


def firsts(screened: ScreenedRows, single_batch: bool = False) -> DataFrame:
    """Keep the first row per key and batch, flagging the key's latest batch as ``is_current``.

    Set ``single_batch`` when the input is known to be one batch, to avoid a second shuffle.
    """
    df = screened.firsts([*KEY, "batch"], ["file_name", "row_id"])
    latest_batch_expr = f"max(batch) OVER (PARTITION BY reason, {', '.join(KEY)})"
    return df.selectExpr(
        "*", f"batch = {'batch' if single_batch else latest_batch_expr} AS is_current"
    )


def build_fact_from_deduplicated(
    df: DataFrame, aliases: DataFrame, table: Table
) -> DataFrame:
    """Build the same fact as :func:`build_fact` from materialized :func:`firsts` output.

    Intended for loads, which need every column twice.
    """
    peers = with_canonical_school(df.filter(f"reason = '{PASSED}'"), aliases)
    return _rank_on_composite(peers.filter("is_current"), peers, table)


def build_fact(df: DataFrame, table: Table) -> DataFrame:
    """Build the reading or math fact from :func:`clean_benchmarks` rows, ranked by composite score."""
    peers = deduplicate(df, [*KEY, "batch"], _FILE_ORDER)
    return _rank_on_composite(
        deduplicate(df, KEY, f"batch DESC, {_FILE_ORDER}"), peers, table
    )


def _rank_on_composite(current: DataFrame, peers: DataFrame, table: Table) -> DataFrame:
    composite = COMPOSITES[table]
    score_column = f"{composite}_score"
    # Cast only the deduplicated rows, but before the join: the values are twice as large as strings.
    ranked = with_rank_columns(
        cast_columns(current, _get_measure_types(table)),
        score_column,
        ["batch", *COHORT],
        among=cast_columns(peers, table.types(score_column)),
    )
    renamed = ranked.withColumnsRenamed(
        {metric: f"{composite}_{metric}" for metric in ("class_rank", "quartile")}
    )
    return conform_to_schema(renamed, table.columns)


def _get_measure_types(table: Table) -> dict[str, str]:
    return {
        name: sql_type for name, sql_type in table.columns.items() if name not in COHORT
    }
