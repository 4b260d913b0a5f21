"""Reader for the upstream sources: vendor CSV files and the student information system database.

The export folder has this layout::

    students/2026-05-20.csv          acadience/export/2026-06-01.csv
    act/act_2026-06-30.csv           acadience/history/2023-2024.csv
    act/crosswalk_2026.csv           acadience/monitoring.csv
    aspire_plus/25-26.csv            rise/25-26/ela3.csv
    toscrf/25-26/BOY.csv             school_aliases.csv

Each source is read once and materialized as Parquet in the shared folder, so that every pass of a
load sees the same rows in the same order without querying the source again.
"""

import logging
import re
from collections.abc import Collection, Mapping, Sequence
from contextlib import ExitStack
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, create_map, expr, lit

from rollbook.assessments import RISE_MANIFEST, RISE_SUBJECTS, TOSCRF_WINDOWS
from rollbook.errors import SourceError
from rollbook.filesystem import FileSystem
from rollbook.operators.columns import union_by_name
from rollbook.operators.constraints import check_keys
from rollbook.session import materialize, create_small_df
from rollbook.sources import extracts, headings
from rollbook.sources.csv_files import CsvFile, CsvExportReader, find_csv, read_csv
from rollbook.sources.extracts import Extract, Sources
from rollbook.sources.student_system import StudentSystem

logger = logging.getLogger(__name__)

# Roster files start with two lines of report metadata and a blank line.
ROSTER_PREAMBLE_LINES = 3


def read_latest_roster(
    spark: SparkSession,
    folder: str,
    columns: Mapping[str, str] = headings.ROSTER,
    until: ExitStack | None = None,
) -> DataFrame:
    """Read the latest ACT roster by file name; ``row_order`` numbers its data rows from 1."""
    files = find_csv(
        spark, folder, "act_*.csv", last_only=True, skip_lines=ROSTER_PREAMBLE_LINES
    )
    return read_csv(
        spark, _require_found(files, "roster file", folder), columns, until=until
    )


def read_year_files(
    spark: SparkSession,
    folder: str,
    columns: Mapping[str, str],
    optional: Sequence[str] = (),
    years: Sequence[str] | None = None,
    until: ExitStack | None = None,
) -> DataFrame:
    """Read all ``{year}.csv`` files in ``folder``, or only those that exist for ``years``."""
    file_names = None if years is None else [f"{year}.csv" for year in years]
    files = _require_found(
        find_csv(spark, folder, "*.csv", only=file_names), "yearly file", folder
    )
    return read_csv(spark, files, columns, optional=optional, until=until)


class LiveSources(Sources):
    """Sources backed by the CSV exports under ``folder`` and, optionally, the SIS database.

    If ``chosen_exports`` is set, only student exports with those file names are read.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        student_system: StudentSystem | None = None,
        chosen_exports: Collection[str] | None = None,
    ):
        super().__init__()
        self.spark = spark
        self.folder = folder
        self.student_system = student_system
        self.chosen_exports = chosen_exports

    def whole(self, extract: Extract) -> DataFrame:
        match extract:
            case (
                extracts.HOMEROOMS
                | extracts.MARKS
                | extracts.SPELLS
                | extracts.WIDA_SCORES
            ):
                if self.student_system is None:
                    logger.warning(
                        "%s is left out: there is no database to ask", extract.name
                    )
                    return create_small_df(self.spark, [], extract.schema)
                return self._landed(self.student_system.whole(extract))
            case extracts.RISE_FILES:
                return self._with_cells(self._find("rise", "*/*.csv", "year folder"))
            case extracts.FLUENCY_SHEETS:
                return self._tabs(self._find("toscrf", "*/*.csv", "workbook tab"))
            case extracts.ACT_FILES:
                return union_by_name([self.act_roster(), self.act_crosswalks()])
        readers = {
            extracts.STUDENT_EXPORTS: self.student_exports,
            extracts.BENCHMARK_FILES: self.benchmark_files,
            extracts.PROBES: self.probes,
            extracts.ASPIRE_FILES: self.aspire_files,
            extracts.SCHOOL_ALIASES: self.school_aliases,
        }
        return readers[extract]()

    def student_files(self) -> list[CsvFile]:
        """List the student export files, oldest first."""
        return self._find(
            "students", "*.csv", "student export", only=self.chosen_exports
        )

    def student_exports(self, latest_only: bool = False) -> DataFrame:
        files = self.student_files()[-1 if latest_only else 0 :]
        map_args = (
            arg for file in files for arg in (file.name, parse_export_time(file))
        )
        exported_at = create_map(*map(lit, map_args))[col("file_name")].cast(
            "timestamp_ntz"
        )
        df = self._with_other_columns(files, headings.STUDENTS)
        return df.withColumn("exported_at", exported_at)

    def homerooms(self) -> DataFrame:
        return self._landed(self._database().homerooms())

    def attendance(self, years: Sequence[int]) -> DataFrame:
        return self._landed(self._database().attendance_days(years))

    def spells(self, years: Sequence[int]) -> DataFrame:
        return self._landed(self._database().spells(years))

    def wida_scores(self) -> DataFrame:
        return self._landed(self._database().wida_scores())

    def benchmark_exports(self, latest_only: bool = False) -> DataFrame:
        files = self._find(
            "acadience", "export/*.csv", "benchmark export", last_only=latest_only
        )
        return self._with_other_columns(files, headings.BENCHMARKS)

    def benchmark_history(self) -> DataFrame:
        files = find_csv(self.spark, f"{self.folder}/acadience", "history/*.csv")
        if not files:
            return create_small_df(self.spark, [], extracts.BENCHMARK_FILES.schema)
        return _with_row_id(
            self._open(files).read(headings.BENCHMARKS, optional=_MEASURE_COLUMNS)
        )

    def probes(self) -> DataFrame:
        files = self._find("acadience", "monitoring.csv", "monitoring export")
        return _with_row_id(self._open(files).read(headings.PROBES))

    def act_roster(self) -> DataFrame:
        folder = f"{self.folder}/act"
        return _with_row_id(
            read_latest_roster(self.spark, folder, until=self._working_copies)
        )

    def act_crosswalks(self) -> DataFrame:
        files = self._find("act", "crosswalk_*.csv", "crosswalk file")
        return _with_row_id(self._open(files).read(headings.CROSSWALK))

    def aspire_files(self, years: Sequence[str] | None = None) -> DataFrame:
        folder = f"{self.folder}/aspire_plus"
        optional = extracts.ASPIRE_SCORE_COLUMNS
        columns = headings.ASPIRE_PLUS
        stack = self._working_copies
        return _with_row_id(
            read_year_files(self.spark, folder, columns, optional, years, stack)
        )

    def rise_files(
        self,
        years: Sequence[str] | None = None,
        subjects: Collection[str] = RISE_SUBJECTS,
    ) -> DataFrame:
        folder = f"{self.folder}/rise"
        entries = FileSystem(self.spark, folder).glob(folder, "*")
        year_dirs = [
            e.name
            for e in entries
            if e.is_folder and (years is None or e.name in years)
        ]
        _require_found(year_dirs, "year folder", folder)
        file_names = [
            name for name, (subject, _) in RISE_MANIFEST.items() if subject in subjects
        ]
        manifest = {f"{year}/{name}" for year in year_dirs for name in file_names}
        return self._with_cells(find_csv(self.spark, folder, "*/*.csv", only=manifest))

    def fluency_sheets(self, workbooks: Sequence[str]) -> DataFrame:
        tab_paths = [
            f"{year}/{window}.csv" for year in workbooks for window in TOSCRF_WINDOWS
        ]
        description = "window tab of the chosen workbooks"
        return self._tabs(self._find("toscrf", "*/*.csv", description, only=tab_paths))

    def school_aliases(self) -> DataFrame:
        extract = extracts.SCHOOL_ALIASES
        files = find_csv(self.spark, self.folder, "school_aliases.csv")
        if not files:
            return create_small_df(self.spark, [], extract.schema)
        aliases_df = _with_row_id(
            self._open(files).read({name: name for name in extract.required})
        )
        check_keys(aliases_df, ["alias_name"], ["canonical_name"]).enforce(extract.name)
        return aliases_df

    def _database(self) -> StudentSystem:
        if self.student_system is None:
            raise SourceError("no connection to the student system was given")
        return self.student_system

    def _find(
        self, subfolder: str, pattern: str, description: str, **options
    ) -> list[CsvFile]:
        folder = f"{self.folder}/{subfolder}"
        return _require_found(
            find_csv(self.spark, folder, pattern, **options), description, folder
        )

    def _open(self, files: Sequence[CsvFile]) -> CsvExportReader:
        return CsvExportReader(self.spark, files, until=self._working_copies)

    def _with_other_columns(
        self, files: Sequence[CsvFile], known_columns: Mapping[str, str]
    ) -> DataFrame:
        """Read the known columns, keeping any others as ``other_*`` for the staging snapshot."""
        reader, extra_columns = self._open(files), {}
        for header in sorted(reader.headings - set(known_columns.values())):
            name = "other_" + re.sub(r"\W+", "_", header.lower())
            while name in extra_columns:
                name += "_"
            extra_columns[name] = header
        return _with_row_id(
            reader.read({**known_columns, **extra_columns}, optional=extra_columns)
        )

    def _tabs(self, files: Sequence[CsvFile]) -> DataFrame:
        columns = headings.FLUENCY_SHEETS
        optional = extracts.FLUENCY_SHEETS.optional
        df = self._open(files).read(columns, optional=optional, blanks_as_text=True)
        return _with_row_id(
            df.selectExpr(
                "* EXCEPT (file_name)",
                *(
                    f"string(NULL) AS {name}"
                    for name in optional
                    if name not in df.columns
                ),
                "substring_index(file_name, '/', 1) AS workbook_year",
                "regexp_extract(file_name, '/(.*)[.]csv') AS tab_name",
            )
        )

    def _with_cells(self, files: Sequence[CsvFile]) -> DataFrame:
        """Read RISE files, keeping the three fixed columns and packing the rest into ``cells``."""
        if not files:
            return create_small_df(self.spark, [], extracts.RISE_FILES.schema)
        reader = self._open(files)
        fixed_headers = list(headings.RISE.values())
        reader.require(fixed_headers)
        cell_sql = "nullif(get(cells, {}), '')".format
        pairs_sql = f"transform(header, (heading, at) -> struct(heading, {cell_sql('at')} AS cell))"
        extra_pairs_sql = (
            f"filter({pairs_sql}, (cell, at) -> NOT array_contains(places, at))"
        )
        columns = {
            name: expr(cell_sql(f"places[{i}]")) for i, name in enumerate(headings.RISE)
        }
        columns["cells"] = expr(extra_pairs_sql).cast(
            extracts.RISE_FILES.columns["cells"]
        )
        return _with_row_id(
            reader.land(fixed_headers, lambda df: df.withColumns(columns), columns)
        )

    def _landed(self, df: DataFrame) -> DataFrame:
        return materialize(df, "extract", until=self._working_copies)


# The set of measures changes between years, so any of these may be missing from a history file.
_MEASURE_COLUMNS = set(extracts.BENCHMARK_COLUMNS) - {
    "benchmark_period",
    *extracts.PROBES.required,
}


def _with_row_id(df: DataFrame) -> DataFrame:
    return df.withColumnRenamed("row_order", "row_id")


def _require_found(matches: list, description: str, folder: str) -> list:
    if not matches:
        raise SourceError(f"there is no {description} in {folder}")
    return matches


def parse_export_time(file: CsvFile) -> str:
    """Parse the export timestamp from a student export's file name."""
    try:
        return datetime.fromisoformat(file.name.removesuffix(".csv")).isoformat(" ")
    except ValueError as error:
        raise SourceError(
            f"student export {file.name} is not named by its date"
        ) from error
