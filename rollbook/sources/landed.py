"""Reader for raw extracts landed as Parquet, one ``{name}.parquet`` per extract."""

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, substring_index

from rollbook.assessments import RISE_SUBJECTS, TOSCRF_WINDOWS, WIDA_TEST
from rollbook.errors import SourceError
from rollbook.operators.columns import require_columns
from rollbook.session import rebind_to_session, clone_session_with_small_tasks
from rollbook.settings import validate_years
from rollbook.sources import extracts
from rollbook.sources.exports import get_latest_export
from rollbook.sources.extracts import Extract, Sources
from rollbook.transforms.attendance import to_tallies

# Matches the relative path of a RISE file: a single year folder followed by the file name.
RISE_PATH_PATTERN = r"^([^/]+)/([^/]*)\z"


def filter_window_tabs(sheets_df: DataFrame, workbooks: Sequence[str]) -> DataFrame:
    """Keep the given workbooks' assessment-window tabs, dropping any tabs that teachers added."""
    return sheets_df.filter(
        col("workbook_year").isin(*workbooks) & col("tab_name").isin(*TOSCRF_WINDOWS)
    )


class LandedSources(Sources):
    """Sources backed by the Parquet extracts in ``folder``.

    A load must fail if a source has delivered no files. Read-only jobs pass
    ``allow_missing=True`` to treat such a source as empty.
    """

    def __init__(
        self, spark: SparkSession, folder: str, *, allow_missing: bool = False
    ):
        super().__init__()
        self._spark = spark
        self._folder = folder.rstrip("/")
        self._allow_missing = allow_missing
        self._opened: dict[str, DataFrame] = {}

    def whole(self, extract: Extract) -> DataFrame:
        if extract.name not in self._opened:
            df = self._read(extract)
            require_columns(df.columns, extract.required, extract.name)
            self._opened[extract.name] = df
        return self._opened[extract.name]

    def student_exports(self, latest_only: bool = False) -> DataFrame:
        exports_df = self.whole(extracts.STUDENT_EXPORTS)
        return (
            get_latest_export(exports_df, "exported_at") if latest_only else exports_df
        )

    def homerooms(self) -> DataFrame:
        return self.whole(extracts.HOMEROOMS).selectExpr(*extracts.HOMEROOMS.required)

    def attendance(self, years: Sequence[int]) -> DataFrame:
        return to_tallies(self._of_years(extracts.MARKS, years))

    def spells(self, years: Sequence[int]) -> DataFrame:
        return self._of_years(extracts.SPELLS, years)

    def wida_scores(self) -> DataFrame:
        return self.whole(extracts.WIDA_SCORES).filter(col("short_title") == WIDA_TEST)

    def benchmark_exports(self, latest_only: bool = False) -> DataFrame:
        exports_df = self._files(extracts.BENCHMARK_FILES, "export/")
        return get_latest_export(exports_df, "file_name") if latest_only else exports_df

    def benchmark_history(self) -> DataFrame:
        return self._files(extracts.BENCHMARK_FILES, "history/")

    def benchmark_files(self) -> DataFrame:
        df = self.whole(extracts.BENCHMARK_FILES)
        return df.filter("file_name LIKE 'export/%' OR file_name LIKE 'history/%'")

    def probes(self) -> DataFrame:
        return self.whole(extracts.PROBES)

    def act_roster(self) -> DataFrame:
        rosters_df = self._delivered(
            self._files(extracts.ACT_FILES, "act_", ".csv"), "roster file"
        )
        latest_df = get_latest_export(rosters_df, "file_name")
        return latest_df.selectExpr("file_name", "row_id", *extracts.ROSTER_COLUMNS)

    def act_crosswalks(self) -> DataFrame:
        crosswalks_df = self._files(extracts.ACT_FILES, "crosswalk_", ".csv")
        mappings_df = crosswalks_df.selectExpr(
            "file_name", "row_id", *extracts.CROSSWALK_COLUMNS
        )
        return self._delivered(mappings_df, "crosswalk file")

    def aspire_files(self, years: Sequence[str] | None = None) -> DataFrame:
        df = self._files(extracts.ASPIRE_FILES, suffix=".csv")
        if years is not None:
            df = df.filter(col("file_name").isin([f"{year}.csv" for year in years]))
        return self._delivered(df, "yearly file of the grade 9-10 test")

    def rise_files(
        self,
        years: Sequence[str] | None = None,
        subjects: Collection[str] = RISE_SUBJECTS,
    ) -> DataFrame:
        df = self.whole(extracts.RISE_FILES).filter(
            col("file_name").rlike(RISE_PATH_PATTERN)
        )
        if years is not None:
            df = df.filter(substring_index("file_name", "/", 1).isin(list(years)))
        return self._delivered(df, "year folder of the grade 3-8 test")

    def fluency_sheets(self, workbooks: Sequence[str]) -> DataFrame:
        tabs_df = filter_window_tabs(self.whole(extracts.FLUENCY_SHEETS), workbooks)
        return self._delivered(tabs_df, "window tab in the chosen workbooks")

    def school_aliases(self) -> DataFrame:
        return self.whole(extracts.SCHOOL_ALIASES)

    def _read(self, extract: Extract) -> DataFrame:
        path = f"{self._folder}/{extract.name}.parquet"
        if extract is not extracts.MARKS:
            return self._spark.read.parquet(path)
        # A default-sized split holds tens of millions of marks, too many to aggregate in memory.
        return rebind_to_session(
            self._spark, clone_session_with_small_tasks(self._spark).read.parquet(path)
        )

    def _of_years(self, extract: Extract, years: Sequence[int]) -> DataFrame:
        return self.whole(extract).filter(
            col("school_year").isin(validate_years(years))
        )

    def _files(self, extract: Extract, prefix: str = "", suffix: str = "") -> DataFrame:
        df = self.whole(extract)
        if prefix:
            df = df.filter(col("file_name").startswith(prefix))
        return df.filter(col("file_name").endswith(suffix)) if suffix else df

    def _delivered(self, df: DataFrame, description: str) -> DataFrame:
        if not self._allow_missing and df.isEmpty():
            raise SourceError(f"there is no {description}")
        return df
