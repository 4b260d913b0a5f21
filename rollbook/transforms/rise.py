"""RISE, the state test for grades 3-8: four subjects, from files whose headers differ by grade."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, expr, isnull, when

from rollbook.assessments import (
    RISE_GRADES,
    RISE_LEVELS,
    RISE_STRANDS,
    RISE_TITLES,
    WRITING_RUBRIC,
)
from rollbook.functions.cells import (
    split_codegen_methods,
    number,
    text,
    cast_columns,
    parse_integer,
)
from rollbook.operators.columns import conform_to_schema
from rollbook.operators.dedup import deduplicate
from rollbook.operators.ranking import with_rank_columns
from rollbook.operators.screening import ScreenedRows
from rollbook.warehouse.tables import RISE, RISE_WRITING, columns_of_type

KEY = RISE_WRITING.key
COHORT = ("school_year", "school_name", "grade")
FILE_ORDER = ("file_name", "row_id")

# From 2025-26, each student answers one of two prompts, which is scored on two traits.
_PROMPT_SCORES = {
    f"{prompt.lower()}_prompt_{trait.lower()}": f"{prompt}: {trait}"
    for prompt in ("Argument", "Informative")
    for trait in ("Composition", "Conventions")
}


def screen(files: DataFrame) -> ScreenedRows:
    """Validate that each result has the student's state id and grade."""
    df = cast_columns(files, RISE_WRITING.types("ssid", "grade", "school_name"))
    return ScreenedRows(df, {"no_id": "ssid IS NULL", "no_grade": "grade IS NULL"})


def filter_subject_files(files: DataFrame, subject: str) -> DataFrame:
    """Keep rows from the files that the manifest lists for a subject, and add ``school_year``."""
    predicates = (
        f"endswith(file_name, '/{subject}{grade}.csv')"
        for grade in RISE_GRADES[subject]
    )
    return files.filter(" OR ".join(predicates)).selectExpr(
        "*", "substring_index(file_name, '/', 1) AS school_year"
    )


def select_subject_cells(files: DataFrame, subject: str) -> DataFrame:
    """Return a subject's rows, with a column for each cell that its fact table needs.

    The cells are projected before any shuffle, so that the headings are never shuffled.
    """
    df = filter_subject_files(files, subject)
    cells = {
        name: expr(f"get(texts, int(array_position(headings, {heading})) - 1)")
        for name, heading in _get_heading_exprs(subject).items()
    }
    name, last_cell = cells.popitem()
    cells[name] = split_codegen_methods(last_cell)
    return df.selectExpr(
        "*", "cells.heading AS headings", "cells.cell AS texts"
    ).select(
        *KEY,
        "school_name",
        *FILE_ORDER,
        *(cell.alias(name) for name, cell in cells.items()),
    )


def results(files: DataFrame, subject: str) -> DataFrame:
    """Build one subject's fact table, keeping each student's first row per year and grade."""
    valid = screen(select_subject_cells(files, subject)).passed()
    return fact(deduplicate(valid, KEY, ", ".join(FILE_ORDER)), subject)


def fact(firsts: DataFrame, subject: str) -> DataFrame:
    """Build :func:`results` output from each key's first valid :func:`select_subject_cells` row."""
    df = (
        _build_writing_fact(firsts)
        if subject == "writing"
        else _build_scaled_fact(firsts, subject)
    )
    return conform_to_schema(df, RISE[subject].columns)


def _build_scaled_fact(df: DataFrame, subject: str) -> DataFrame:
    """Rank by scale score and parse the overall and per-strand performance levels."""
    ranked = with_rank_columns(
        cast_columns(df, {"scale_score": "double"}), "scale_score", COHORT
    )
    level_columns = (
        name for name in _get_heading_exprs(subject) if name.endswith("performance")
    )
    return ranked.withColumns(
        {name: _parse_performance_level(name) for name in level_columns}
    )


def _build_writing_fact(df: DataFrame) -> DataFrame:
    """Combine both rubrics in one row. Non-numeric flags such as ``Invalidated`` become null."""
    scores = cast_columns(
        df,
        columns_of_type("smallint", WRITING_RUBRIC)
        | columns_of_type("double", _PROMPT_SCORES),
    )
    merged = scores.withColumn(
        "total", coalesce(text("total"), text("scaled_total"))
    ).selectExpr(
        "*",
        *(
            f"coalesce(argument_prompt_{trait}, informative_prompt_{trait}) AS {trait}_score"
            for trait in ("composition", "conventions")
        ),
        """CASE WHEN informative_prompt_composition IS NOT NULL THEN 'informative'
                WHEN argument_prompt_composition IS NOT NULL THEN 'argument'
           END AS writing_prompt_type""",
    )
    fallback_total = when(
        isnull("total"), expr("composition_score + conventions_score")
    )
    return merged.withColumn("writing_score", fallback_total.otherwise(number("total")))


def _get_heading_exprs(subject: str) -> dict[str, str]:
    """Map each column that a subject needs to a SQL expression for its source heading."""
    if subject == "writing":
        overall_metrics = {"total": "Score", "scaled_total": "Scale Score"}
        titles = WRITING_RUBRIC | _PROMPT_SCORES
    else:
        overall_metrics = {"scale_score": "Scale Score", "performance": "Performance"}
        strands = RISE_STRANDS[subject].items()
        titles = {
            f"{strand}_performance": f"{title} Performance" for strand, title in strands
        }
    return {
        **{
            name: _overall_heading_expr(subject, metric)
            for name, metric in overall_metrics.items()
        },
        **{name: _quote_sql_literal(title) for name, title in titles.items()},
    }


def _overall_heading_expr(subject: str, metric: str) -> str:
    """Return SQL for an overall metric's heading, which has the file's grade, not the student's."""
    file_grade = "left(right(file_name, length('3.csv')), 1)"
    return (
        f"concat('Summative: {RISE_TITLES[subject]} Grade ', {file_grade}, ' {metric}')"
    )


def _quote_sql_literal(heading: str) -> str:
    return "'" + heading.replace("'", r"\'") + "'"


def _parse_performance_level(name: str) -> Column:
    """Map a performance label to its numeric level. Some files contain the number instead."""
    cases = " ".join(
        f"WHEN '{label}' THEN {level}S" for label, level in RISE_LEVELS.items()
    )
    return coalesce(expr(f"CASE {name} {cases} END"), parse_integer(name, "smallint"))
