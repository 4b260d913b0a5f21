"""The three reporting views that dashboards read.

Each view is a SQL template with a ``{placeholder}`` per table, so the same definition can be
registered in the catalog or evaluated over arbitrary DataFrames.
"""

from collections.abc import Iterable, Sequence
from functools import partial
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame

from rollbook.assessments import MATH_MEASURES, READING_MEASURES, BenchmarkMeasure
from rollbook.operators.lookup import NUM_SALT_BUCKETS
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.warehouse.store import Warehouse
from rollbook.warehouse.tables import (
    ENROLLMENT,
    MATH,
    MONITORING,
    READING,
    STUDENTS,
    Table,
)

STUDENT_NAME = "concat(display_last, ', ', display_first) AS student_name"

_SUBJECTS = {"reading": (READING, READING_MEASURES), "math": (MATH, MATH_MEASURES)}


class TableReader(Protocol):
    """Interface for reading a warehouse table as a DataFrame."""

    def read(self, table: Table) -> DataFrame: ...


class View(NamedTuple):
    """A named SQL query and its input tables."""

    name: str
    inputs: tuple[Table, ...]
    sql: str

    def over(self, reader: TableReader) -> DataFrame:
        input_dfs = {table.name: reader.read(table) for table in self.inputs}
        return input_dfs[self.inputs[0].name].sparkSession.sql(self.sql, **input_dfs)


def unpivot_measures(measures: Sequence[BenchmarkMeasure]) -> str:
    """Return a SQL expression that unpivots benchmarks to one row per measure in a single scan."""
    stack_args = ", ".join(
        f"'{label}', {date}, {score}" for label, score, date in measures
    )
    return f"stack({len(measures)}, {stack_args}) AS (measure, assessment_date, score)"


def build_series_points_view(*subjects: str) -> View:
    """Build a view of the latest year's dated benchmark scores and progress monitoring probes.

    Rows are identified by subject and state ID. The latest year is computed separately for each
    fact table; for the probes, it is computed across all subjects.
    """

    def filter_latest_year(table: Table) -> str:
        placeholder = f"{{{table.name}}}"
        return f"{placeholder} WHERE school_year = (SELECT max(school_year) FROM {placeholder})"

    benchmark_queries = [
        f"""SELECT '{subject}', 'Benchmark', *
            FROM (SELECT ssid, school_year, {unpivot_measures(measures)} FROM {filter_latest_year(fact)})
            WHERE assessment_date IS NOT NULL"""
        for subject, (fact, measures) in _SUBJECTS.items()
        if subject in subjects
    ]
    monitoring_query = f"""
        SELECT subject, 'Progress Monitoring' AS series,
               ssid, school_year, measure, assessment_date, double(score) AS score
        FROM {filter_latest_year(MONITORING)} AND subject IN ({", ".join(map(repr, subjects))})"""
    facts = (_SUBJECTS[subject][0] for subject in subjects)
    return View(
        "series_points",
        (*facts, MONITORING),
        " UNION ALL ".join([monitoring_query, *benchmark_queries]),
    )


def score_series(subject: str) -> View:
    """Build a view that joins student names onto a subject's :func:`build_series_points_view`.

    Students who share a state ID each get all of its scores. The join is salted to avoid skew on
    those IDs, as in :func:`rollbook.operators.lookup.salted_left_join`.
    """
    points_view = build_series_points_view(subject)
    sql = f"""
        WITH named AS (
            SELECT ssid, pmod(xxhash64(local_id), {NUM_SALT_BUCKETS}) AS slice, {STUDENT_NAME}
            FROM {{dim_students}}
        )
        SELECT ssid, student_name, school_year, assessment_date, measure, series, score
        FROM ({points_view.sql})
        LEFT JOIN (SELECT DISTINCT ssid, slice FROM named) USING (ssid)
        LEFT JOIN named USING (ssid, slice)"""
    return View(f"v_acadience_{subject}", (*points_view.inputs, STUDENTS), sql)


def build_students_accountability_view(
    full_year_days: int = DEFAULT_SETTINGS.full_year_days,
) -> View:
    """Build a view of active students and their subgroups, one row per year at their current school.

    ``enrolled_160_days`` is based on the sum of that year's enrollments at the school. A student
    with no enrollments there gets one row with a null year. Any non-blank program code counts as
    participation. Privacy opt-outs are not filtered out.
    """
    sql = f"""
        SELECT student.local_id, ssid, display_last, display_first, grade, school_id, race,
               coalesce(trim(iep_disability) != '', false) AS has_iep,
               coalesce(trim(ell) != '', false) AS is_ml,
               school_year,
               coalesce(membership >= {full_year_days:d}, false) AS enrolled_160_days
        FROM {{dim_students}} student
        LEFT JOIN (
            SELECT local_id, school_code, school_year, sum(membership) AS membership
            FROM {{fact_enrollment}}
            GROUP BY local_id, school_code, school_year
        ) total ON total.local_id = student.local_id AND school_code = string(school_id)
        WHERE is_active"""
    return View("v_students_accountability", (STUDENTS, ENROLLMENT), sql)


def build_reporting_views(settings: Settings = DEFAULT_SETTINGS) -> list[View]:
    return [
        *map(score_series, _SUBJECTS),
        build_students_accountability_view(settings.full_year_days),
    ]


def publish_views(warehouse: Warehouse, views: Iterable[View]) -> None:
    """Create or replace the views as session temp views and keep them up to date.

    A view is refreshed whenever any job in this application loads one of its input tables. Other
    applications use :mod:`rollbook.warehouse.catalog` or :mod:`rollbook.warehouse.dashboards`.
    """

    def refresh_view(view: View, changed_table: Table | None = None) -> None:
        if changed_table is None or changed_table.name in (
            table.name for table in view.inputs
        ):
            view.over(warehouse).createOrReplaceTempView(view.name)

    for view in views:
        refresh_view(view)
        warehouse.on_change(view.name, partial(refresh_view, view))
