"""Raw extract definitions and the source interface that the loads read them through.

Extracts use the warehouse's column names but hold unmodified source values. Spark does not
preserve row order, so extracts that are deduplicated by keeping the first row carry explicit
ordering columns: ``file_name`` orders files, and ``row_id`` increases with position in the file.
"""

from abc import ABC, abstractmethod
from collections.abc import Collection, Iterable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, field
from typing import Self

from pyspark.sql import DataFrame

from rollbook.assessments import ACT_SECTIONS, RISE_SUBJECTS
from rollbook.operators.columns import union_by_name
from rollbook.warehouse import tables
from rollbook.warehouse.tables import columns_of_type


@dataclass(frozen=True, eq=False)
class Extract:
    """An extract's name, required and optional columns, and the types of non-string columns."""

    name: str
    required: tuple[str, ...]
    optional: tuple[str, ...] = ()
    types: Mapping[str, str] = field(default_factory=dict)

    @property
    def columns(self) -> dict[str, str]:
        types = {"row_id": "bigint", **self.types}
        return {
            name: types.get(name, "string") for name in (*self.required, *self.optional)
        }

    @property
    def schema(self) -> str:
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


def _get_source_columns(names: Iterable[str], derived: str = "") -> tuple[str, ...]:
    """Return the columns supplied by the source, excluding those derived during the load."""
    return tuple(
        name
        for name in names
        if name not in derived.split() and not name.endswith(("class_rank", "quartile"))
    )


STUDENT_COLUMNS = (
    *_get_source_columns(
        tables.STUDENTS.columns, "display_first display_last is_active"
    ),
    "school_name",
)
BENCHMARK_COLUMNS = _get_source_columns(
    {**tables.READING.columns, **tables.MATH.columns}
)
ROSTER_COLUMNS = (
    "act_id",
    "test_date",
    "school_org_number",
    *(f"{section}_score" for section in ACT_SECTIONS),
)
CROSSWALK_COLUMNS = ("id_act", "id_state_assign")
ASPIRE_ID_COLUMNS = ("local_id", "ssid", "grade", "school_number")
ASPIRE_SCORE_COLUMNS = _get_source_columns(
    tables.ASPIRE_PLUS.columns, " ".join(("school_year", *ASPIRE_ID_COLUMNS))
)
SHEET_COLUMNS = _get_source_columns(
    tables.TOSCRF.columns, "school_year assessment_window"
)
SHEET_NAME_COLUMNS = ("last_name", "first_name", "birthday")
# Only the columns that identify or rank a result are required; detail columns are optional.
_SHEET_REQUIRED_COLUMNS = (
    "local_id",
    "school_name",
    "grade",
    "index_score",
    "descriptive_term",
)
SHEET_DETAIL_COLUMNS = tuple(
    name for name in SHEET_COLUMNS if name not in _SHEET_REQUIRED_COLUMNS
)

STUDENT_EXPORTS = Extract(
    "sis_students",
    ("row_id", "exported_at", *STUDENT_COLUMNS),
    types={"exported_at": "timestamp_ntz", "local_id": "bigint"},
)
HOMEROOMS = Extract(
    "homeroom_assignments",
    (
        *_get_source_columns(tables.HOMEROOM.columns, "school_year homeroom_teacher"),
        "teacher_last_name",
        "teacher_first_name",
    ),
    types={"local_id": "bigint"},
)
SPELLS = Extract(
    "enrollment_spells",
    _get_source_columns(tables.ENROLLMENT.columns, "enrolled_160_days"),
    types={
        **tables.ENROLLMENT.columns,
        **columns_of_type("string", "ssid grade"),
        **columns_of_type("timestamp_ntz", "entry_date exit_date"),
    },
)
_MARK_COLUMNS = {
    **columns_of_type("bigint", "suniq trkuniq"),
    "ddate": "timestamp_ntz",
    **columns_of_type("int", "school_year termnum inclass"),
    **columns_of_type("boolean", "excused_absence_flag unexcused_absence_flag istardy"),
}
MARKS = Extract(
    "attendance_periods",
    tuple(_MARK_COLUMNS),
    ("period_no", "entered_at"),
    {**_MARK_COLUMNS, "period_no": "int", "entered_at": "timestamp_ntz"},
)
WIDA_SCORES = Extract(
    "wida_scores",
    ("row_id", "local_id", "test_year", "short_title", "title", "score"),
    types={"local_id": "bigint", "test_year": "int"},
)
BENCHMARK_FILES = Extract(
    "acadience_benchmarks", ("row_id", "file_name", *BENCHMARK_COLUMNS)
)
PROBES = Extract("acadience_monitoring", ("row_id", *tables.MONITORING.columns))
ACT_FILES = Extract(
    "act_files", ("row_id", "file_name", *ROSTER_COLUMNS, *CROSSWALK_COLUMNS)
)
ASPIRE_FILES = Extract(
    "aspire_plus_results",
    ("row_id", "file_name", *ASPIRE_ID_COLUMNS),
    ASPIRE_SCORE_COLUMNS,
)
RISE_FILES = Extract(
    "rise_results",
    ("row_id", "file_name", "ssid", "grade", "school_name", "cells"),
    types={"cells": "array<struct<heading:string,cell:string>>"},
)
FLUENCY_SHEETS = Extract(
    "toscrf_sheets",
    ("row_id", "workbook_year", "tab_name", *_SHEET_REQUIRED_COLUMNS),
    (*SHEET_DETAIL_COLUMNS, *SHEET_NAME_COLUMNS),
)
SCHOOL_ALIASES = Extract("school_aliases", ("alias_name", "canonical_name"))


class Sources(ABC):
    """Interface to the warehouse's eleven sources. Nothing is read until a method is called.

    Exiting a ``with`` block deletes any temporary copies, invalidating DataFrames backed by them.
    """

    def __init__(self) -> None:
        self._working_copies = ExitStack()

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._working_copies.close()

    @abstractmethod
    def whole(self, extract: Extract) -> DataFrame:
        """Return the full extract for quality checks, including unexpected files and all years."""

    @abstractmethod
    def student_exports(self, latest_only: bool = False) -> DataFrame:
        """Return full snapshots of the student list, identified by ``exported_at``."""

    @abstractmethod
    def homerooms(self) -> DataFrame:
        """Return each student's current homeroom."""

    @abstractmethod
    def attendance(self, years: Sequence[int]) -> DataFrame:
        """Return attendance tallies for ``years``; see :mod:`rollbook.transforms.attendance`."""

    @abstractmethod
    def spells(self, years: Sequence[int]) -> DataFrame:
        """Return enrollment spells for ``years``, one per student's period at a school."""

    @abstractmethod
    def wida_scores(self) -> DataFrame:
        """Return WIDA English-proficiency results, one per student, year and title."""

    @abstractmethod
    def benchmark_exports(self, latest_only: bool = False) -> DataFrame:
        """Return full exports of this year's benchmarks (``export/*``); names sort oldest first."""

    @abstractmethod
    def benchmark_history(self) -> DataFrame:
        """Return prior years' benchmarks (``history/*``), or no rows if there are no such files."""

    def benchmark_files(self) -> DataFrame:
        """Return the union of all benchmark exports and the benchmark history."""
        return union_by_name([self.benchmark_exports(), self.benchmark_history()])

    @abstractmethod
    def probes(self) -> DataFrame:
        """Return progress-monitoring scores."""

    @abstractmethod
    def act_roster(self) -> DataFrame:
        """Return the latest ACT roster by file name; rosters are cumulative."""

    @abstractmethod
    def act_crosswalks(self) -> DataFrame:
        """Return all mappings from ACT IDs to state IDs."""

    @abstractmethod
    def aspire_files(self, years: Sequence[str] | None = None) -> DataFrame:
        """Return Aspire Plus (grades 9-10) results from yearly files named like ``24-25.csv``."""

    @abstractmethod
    def rise_files(
        self,
        years: Sequence[str] | None = None,
        subjects: Collection[str] = RISE_SUBJECTS,
    ) -> DataFrame:
        """Return RISE (grades 3-8) results from files named like ``24-25/ela3.csv``.

        The schema varies by grade and year, so the variable columns are packed into ``cells`` as
        header/value pairs. Implementations may skip files that are not for one of ``subjects``.
        """

    @abstractmethod
    def fluency_sheets(self, workbooks: Sequence[str]) -> DataFrame:
        """Return the three assessment-window tabs of the given reading-fluency workbooks."""

    @abstractmethod
    def school_aliases(self) -> DataFrame:
        """Return the mapping from school aliases to canonical names, one row per alias."""
