"""Per-source load pipelines: read, clean, write, report data quality and log the run."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import col, expr

from rollbook.assessments import RISE_SUBJECTS
from rollbook.errors import InvalidBatchError
from rollbook.operators.dedup import find_duplicate_keys
from rollbook.operators.screening import PASSED, ScreenedRows
from rollbook.session import (
    materialize,
    materialized,
    get_observed_metrics,
    run_concurrently,
    create_small_df,
)
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources.exports import split_by_export, get_latest_export
from rollbook.sources.extracts import Sources
from rollbook.transforms import (
    act,
    aspire_plus,
    attendance,
    benchmarks,
    enrollment,
    homeroom,
    monitoring,
    rise,
    students,
    toscrf,
    wida,
)
from rollbook.warehouse import staging, tables
from rollbook.warehouse.migrations import provision_for_writer
from rollbook.warehouse.run_log import LogEntry
from rollbook.warehouse.store import ReplaceResult, Warehouse
from rollbook.warehouse.tables import Table

# Target tables of each source, keyed by the source's name in the run log.
SOURCE_TABLES = {
    "sis": (tables.SCHOOLS, tables.STUDENTS),
    "homeroom": (tables.HOMEROOM,),
    "attendance": (tables.ATTENDANCE,),
    "enrollment": (tables.ENROLLMENT,),
    "wida": (tables.WIDA,),
    "acadience": (tables.READING, tables.MATH),
    "acadience_pm": (tables.MONITORING,),
    "act": (tables.ACT,),
    "aspire_plus": (tables.ASPIRE_PLUS,),
    "rise": tuple(tables.RISE.values()),
    "toscrf": (tables.TOSCRF,),
}

AuxiliaryStep = Callable[[], Mapping[str, int] | None]


@dataclass(frozen=True)
class Loader:
    """Loads sources into a warehouse, writing one run log row per load.

    Loads are idempotent and independent of each other.
    """

    sources: Sources
    warehouse: Warehouse
    settings: Settings = DEFAULT_SETTINGS
    run_id: str | None = None

    def schools(self, latest_only: bool = True) -> None:
        """Upsert only the school dimension; :meth:`students` also does this."""
        with self._load("sis", [tables.SCHOOLS]) as entry:
            exports = self.sources.student_exports(latest_only)
            self._run(
                entry,
                lambda: self.warehouse.upsert(
                    tables.SCHOOLS, students.schools(exports)
                ),
                lambda: self._report_misnamed_schools(exports),
            )

    def students(self, latest_only: bool = True) -> None:
        """Archive the student export and upsert the school and student dimensions.

        With ``latest_only=False``, all exports are processed in one pass. Rows are never
        deleted, so a student missing from later exports keeps their last exported values.
        """
        with self._load("sis") as entry:
            self._store_students(entry, self.sources.student_exports(latest_only))

    def each_student_export(self) -> None:
        """Load each student export as a separate batch, oldest first."""
        for export in split_by_export(self.sources.student_exports(), "exported_at"):
            with self._load("sis") as entry:
                self._store_students(entry, export)

    def homerooms(self) -> None:
        """Upsert the current homeroom assignments for the current school year."""
        with self._load("homeroom") as entry:
            raw_df = self.sources.homerooms()
            year = self.settings.school_year
            self._run(
                entry,
                lambda: self.warehouse.upsert(
                    tables.HOMEROOM, homeroom.homerooms(raw_df, year)
                ),
                lambda: self._quarantine(
                    tables.HOMEROOM, homeroom.get_rejected_assignments(raw_df, year)
                ),
                lambda: homeroom.screen(raw_df, year).counts(["local_id"]),
            )

    def attendance(
        self, years: Sequence[int] | None = None, refuse_clashes: bool = False
    ) -> None:
        """Overwrite ``years`` (default: the current year), since any past day can be corrected.

        A mark with the wrong year can conflict with a student-day stored under another year. Such
        rows are quarantined and counted in the run log or, with ``refuse_clashes``, fail the load.
        """
        with self._load("attendance") as entry:
            years = self._years(years)
            tallies = self.sources.attendance(years)
            if self.settings.strict_attendance:
                incomplete_count = attendance.find_days_with_missing_values(
                    tallies
                ).count()
                if incomplete_count:
                    raise InvalidBatchError(
                        f"{incomplete_count} student-days lack a term, a track or a flag"
                    )
            screened = attendance.screen(attendance.roll_up_tallies(tallies))
            student_days, get_counts = screened.passed_counting(weight="periods")
            store_attendance(self.warehouse, entry, student_days, years, refuse_clashes)
            entry.counts.update(get_counts())

    def enrollment(self, years: Sequence[int] | None = None) -> None:
        """Overwrite ``years`` (default: the current year), since spells have no merge key."""
        with self._load("enrollment") as entry:
            raw_df = self.sources.spells(self._years(years))
            observation = Observation()
            full_year_count = expr("count_if(enrolled_160_days) AS rows")
            spells = enrollment.spells(raw_df, self.settings.full_year_days).observe(
                observation, full_year_count
            )
            _log_replace_counts(
                entry, self.warehouse.replace_years(tables.ENROLLMENT, spells)
            )
            entry.counts["full_year_rows"] = get_observed_metrics(observation).get(
                "rows", 0
            )

    def wida(self) -> None:
        """Upsert English-proficiency levels. Domains missing from the batch keep their values."""
        with self._load("wida") as entry:
            screened = wida.screen(self.sources.wida_scores())
            with materialized(
                wida.pivot_levels_by_reason(screened.with_reason()), "levels"
            ) as pivoted:
                levels = wida.filter_valid_levels(pivoted)
                self._run(
                    entry,
                    lambda: self.warehouse.upsert(
                        tables.WIDA, levels, combine=wida.updated
                    ),
                    lambda: screened.counts_of(wida.explode_domain_counts(pivoted)),
                )

    def benchmarks(self, latest_only: bool = True) -> None:
        """Archive the latest benchmark export and upsert the reading and math fact tables.

        With ``latest_only=False``, all exports are processed in one pass.
        """
        with self._load("acadience") as entry:
            exports = self.sources.benchmark_exports(latest_only)
            latest_export = (
                exports if latest_only else get_latest_export(exports, "file_name")
            )
            self._store_benchmarks(
                entry, exports, archived=latest_export, one_batch=latest_only
            )

    def each_benchmark_export(self) -> None:
        """Load each benchmark export as a separate batch, oldest first."""
        for export in split_by_export(self.sources.benchmark_exports(), "file_name"):
            self.benchmark_export(export)

    def benchmark_export(self, export: DataFrame) -> None:
        """Archive and load a single benchmark export."""
        with self._load("acadience") as entry:
            self._store_benchmarks(entry, export, archived=export, one_batch=True)

    def benchmark_history(self) -> None:
        """Backfill past years' benchmarks. The source files are the archive, so none is written."""
        with self._load("acadience") as entry:
            self._store_benchmarks(
                entry, self.sources.benchmark_history(), one_batch=True
            )

    def monitoring(self) -> None:
        """Upsert the daily median of each student's progress-monitoring probes."""
        with self._load("acadience_pm") as entry, ExitStack() as stack:
            raw_df = self.sources.probes()
            aliases = self.sources.school_aliases()
            probes = materialize(monitoring.validate_probes(raw_df), "probes", stack)
            medians = monitoring.compute_daily_medians(
                monitoring.filter_valid_probes(probes, aliases), stack
            )
            medians = materialize(medians, "medians", stack)
            duplicate_keys = find_duplicate_keys(medians, monitoring.KEY, stack)
            valid_df = monitoring.filter_non_conflicting(medians, duplicate_keys)
            key_counts = probes.groupBy("reason", *monitoring.KEY).count()
            self._run(
                entry,
                lambda: self.warehouse.upsert(tables.MONITORING, valid_df),
                lambda: self._quarantine(
                    tables.MONITORING,
                    monitoring.filter_conflicting(medians, duplicate_keys),
                ),
                lambda: monitoring.screen(raw_df).counts_of(key_counts),
            )

    def act(self) -> None:
        """Upsert the test sittings from the latest ACT roster."""
        with self._load("act") as entry:
            roster = self.sources.act_roster()
            crosswalks = self.sources.act_crosswalks()
            screened = act.screen(roster)

            def log_missing_ssid_count(staged_df: DataFrame) -> None:
                entry.counts["without_ssid"] = staged_df.filter("ssid IS NULL").count()

            with materialized(act.clean_roster(screened), "roster") as cleaned_df:
                sittings = act.build_sittings(cleaned_df, crosswalks)
                rejected_df = cleaned_df.filter("raw IS NOT NULL").select("raw.*")
                self._run(
                    entry,
                    lambda: self.warehouse.upsert(
                        tables.ACT, sittings, inspect=log_missing_ssid_count
                    ),
                    lambda: self._quarantine(tables.ACT, rejected_df),
                    lambda: screened.counts_of(
                        cleaned_df.groupBy("reason", *tables.ACT.key).count()
                    ),
                )

    def aspire_plus(self) -> None:
        """Upsert Aspire Plus results (the state test for grades 9 and 10)."""
        with self._load("aspire_plus") as entry:
            raw_df = self.sources.aspire_files(self.settings.state_test_years)
            entry.row_count, entry.counts = self._upsert_firsts(
                tables.ASPIRE_PLUS, aspire_plus.screen(raw_df), aspire_plus.fact
            )

    def rise(self, subjects: Sequence[str] = RISE_SUBJECTS) -> None:
        """Upsert RISE results (grades 3-8 state test) by subject. An empty subject is a no-op."""
        with self._load(
            "rise", [tables.RISE[subject] for subject in subjects]
        ) as entry:
            raw_df = self.sources.rise_files(self.settings.state_test_years, subjects)

            def upsert_subject(subject: str) -> int:
                subject_df = rise.select_subject_cells(raw_df, subject)
                build_fact = partial(rise.fact, subject=subject)
                row_count, counts = self._upsert_firsts(
                    tables.RISE[subject],
                    rise.screen(subject_df),
                    build_fact,
                    rise.FILE_ORDER,
                    subject_df.columns,
                )
                entry.counts.update(
                    {f"{subject}_{name}": count for name, count in counts.items()}
                )
                return row_count

            upsert_tasks = (partial(upsert_subject, subject) for subject in subjects)
            entry.row_count = sum(run_concurrently(self.warehouse.spark, *upsert_tasks))

    def toscrf(self) -> None:
        """Upsert TOSCRF results from the reading-fluency workbooks."""
        with self._load("toscrf") as entry:
            sheets = self.sources.fluency_sheets(self.settings.fluency_workbooks)
            entry.row_count, entry.counts = self._upsert_firsts(
                tables.TOSCRF, toscrf.screen(sheets), toscrf.fact
            )

    @contextmanager
    def _load(self, source: str, targets: Sequence[Table] = ()) -> Iterator[LogEntry]:
        with self.warehouse.log.record(source, self.run_id) as entry:
            provision_for_writer(self.warehouse, targets or SOURCE_TABLES[source])
            yield entry

    def _run(
        self,
        entry: LogEntry,
        write_batch: Callable[[], int],
        *auxiliary_steps: AuxiliaryStep,
    ) -> None:
        """Write the batch concurrently with the snapshot, quarantine and count steps."""
        entry.row_count, *step_results = run_concurrently(
            self.warehouse.spark, write_batch, *auxiliary_steps
        )
        for counts in filter(None, step_results):
            entry.counts.update(counts)

    def _upsert_firsts(
        self,
        table: Table,
        screened: ScreenedRows,
        build_fact: Callable[[DataFrame], DataFrame],
        order_by: Sequence[str] = ("row_id",),
        columns: Sequence[str] = (),
    ) -> tuple[int, dict[str, int]]:
        """Upsert the fact built from the first row per key; return its row count and log counts.

        The source is scanned and shuffled once. Rows, ranks and counts all come from a materialized
        copy of the ``columns`` that ``build_fact`` needs, which default to the table's columns.
        """
        deduplicated_df = screened.firsts(
            table.key, order_by, only=columns or table.columns
        )
        with materialized(deduplicated_df, table.name) as deduplicated_df:
            batch = build_fact(deduplicated_df.filter(col("reason") == PASSED))
            row_count, counts = run_concurrently(
                self.warehouse.spark,
                partial(self.warehouse.upsert, table, batch),
                partial(screened.counts_of, deduplicated_df),
            )
        return row_count, counts

    def _store_students(self, entry: LogEntry, exports: DataFrame) -> None:
        def upsert_dimensions() -> int:
            self.warehouse.upsert(tables.SCHOOLS, students.schools(exports))
            return self.warehouse.upsert(tables.STUDENTS, students.students(exports))

        self._run(
            entry,
            upsert_dimensions,
            lambda: staging.archive_students(self.warehouse, exports, entry.started_at),
            lambda: students.screen(exports).counts(["exported_at", "local_id"]),
            lambda: self._report_misnamed_schools(exports),
        )

    def _store_benchmarks(
        self,
        entry: LogEntry,
        raw_df: DataFrame,
        archived: DataFrame | None = None,
        one_batch: bool = False,
    ) -> None:
        """Validate and deduplicate the wide files once, then derive both facts and the counts."""
        screened = benchmarks.screen(raw_df)
        aliases = self.sources.school_aliases()

        def upsert_fact(deduplicated_df: DataFrame, table: Table) -> int:
            return self.warehouse.upsert(
                table,
                benchmarks.build_fact_from_deduplicated(
                    deduplicated_df, aliases, table
                ),
            )

        def write_batch() -> int:
            with materialized(
                benchmarks.firsts(screened, one_batch), "screenings"
            ) as deduplicated_df:
                reading_rows, math_rows, counts = run_concurrently(
                    self.warehouse.spark,
                    partial(upsert_fact, deduplicated_df, tables.READING),
                    partial(upsert_fact, deduplicated_df, tables.MATH),
                    partial(screened.counts_of, deduplicated_df),
                )
            entry.counts.update(counts, math_rows=math_rows)
            return reading_rows

        def archive_export() -> None:
            if archived is not None:
                staging.archive_benchmarks(self.warehouse, archived, entry.started_at)

        self._run(entry, write_batch, archive_export)

    def _report_misnamed_schools(self, exports: DataFrame) -> None:
        name_conflicts = students.find_school_name_conflicts(exports)
        self.warehouse.replace(staging.SCHOOL_NAME_CONFLICTS, name_conflicts)

    def _quarantine(self, table: Table, rejected_df: DataFrame) -> None:
        staging.write_quarantine(self.warehouse, table, rejected_df)

    def _years(self, years: Sequence[int] | None) -> Sequence[int]:
        return [self.settings.school_year] if years is None else years


def store_attendance(
    warehouse: Warehouse,
    entry: LogEntry,
    student_days: DataFrame,
    years: Sequence[int],
    refuse_clashes: bool = False,
) -> ReplaceResult:
    """Overwrite the years present in ``student_days`` and the quarantined rows for ``years``."""
    quarantine_table = staging.ATTENDANCE_KEY_CONFLICTS
    loaded_years = create_small_df(
        warehouse.spark, ({"school_year": y} for y in years), "school_year int"
    )

    def quarantine(conflicts_df: DataFrame) -> None:
        entry.counts["clashing_rows"] = warehouse.replace_matching(
            quarantine_table, loaded_years, conflicts_df
        )

    on_conflict = None if refuse_clashes else quarantine
    result = warehouse.replace_years(
        tables.ATTENDANCE, student_days, set_aside=on_conflict
    )
    if (
        "clashing_rows" not in entry.counts
        and warehouse.folder(quarantine_table).current().folders
    ):
        quarantine(warehouse.read(quarantine_table).limit(0))
    _log_replace_counts(entry, result)
    return result


def _log_replace_counts(entry: LogEntry, result: ReplaceResult) -> None:
    entry.row_count = result.rows_inserted
    entry.counts.update(
        rows_deleted=result.rows_deleted, rows_inserted=result.rows_inserted
    )
