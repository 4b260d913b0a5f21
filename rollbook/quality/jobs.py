"""Entry points for the data-quality checks.

``data_dir`` holds the vendors' CSV files or landed extracts. ``location`` may also be a warehouse.
"""

from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from rollbook.operators.columns import union_by_name
from rollbook.plans.preview import open_tables
from rollbook.quality import batches, enrollment, identities, manifest, raw_rows
from rollbook.session import (
    rebind_to_session,
    materialize,
    clone_session_with_small_tasks,
)
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources import extracts
from rollbook.sources.opening import open_sources
from rollbook.transforms import (
    aspire_plus,
    attendance,
    benchmarks,
    monitoring,
    rise,
    students,
    toscrf,
    wida,
)
from rollbook.warehouse import tables

_SCREENS_BY_EXTRACT = {
    extracts.STUDENT_EXPORTS: students.screen,
    extracts.MARKS: lambda marks: attendance.screen(attendance.to_tallies(marks)),
    extracts.BENCHMARK_FILES: benchmarks.screen,
    extracts.PROBES: monitoring.screen,
    extracts.WIDA_SCORES: wida.screen,
    extracts.FLUENCY_SHEETS: toscrf.screen,
    extracts.ASPIRE_FILES: aspire_plus.screen,
    extracts.RISE_FILES: rise.screen,
}

# Key columns that identify a row within a single file.
_FILE_KEYS = {
    extracts.BENCHMARK_FILES: benchmarks.KEY,
    extracts.ASPIRE_FILES: ("local_id",),
    extracts.RISE_FILES: ("ssid", "grade"),
    extracts.FLUENCY_SHEETS: ("local_id",),
}

# Reports label each table with the job that populates it, since that is the job to rerun.
_JOB_NAMES_BY_TABLE = {
    tables.STUDENTS: "load_students",
    tables.HOMEROOM: "load_homeroom",
    tables.ATTENDANCE: "backfill_attendance",
    tables.ENROLLMENT: "backfill_enrollment",
    tables.WIDA: "load_wida",
    tables.MONITORING: "load_acadience_monitoring",
    tables.ACT: "load_act",
    tables.ASPIRE_PLUS: "load_aspire_plus",
    tables.RISE_ELA: "load_rise_ela",
    tables.TOSCRF: "load_toscrf",
}

# The student ID column and the category column of each profiled table.
_PROFILE_COLUMNS = {
    tables.ATTENDANCE: ("local_id", "term"),
    tables.ENROLLMENT: ("local_id", "grade"),
    tables.WIDA: ("local_id", "NULL"),
    tables.MONITORING: ("ssid", "measure"),
    tables.ACT: ("act_id", "NULL"),
    tables.ASPIRE_PLUS: ("local_id", "grade"),
    tables.RISE_ELA: ("ssid", "grade"),
    tables.TOSCRF: ("local_id", "assessment_window"),
}

# Maps each foreign key column to its parent dimension and the child tables that reference it.
_FOREIGN_KEYS = {
    "school_id": (tables.SCHOOLS, (tables.STUDENTS, tables.HOMEROOM)),
    "local_id": (
        tables.STUDENTS,
        (
            tables.HOMEROOM,
            tables.ATTENDANCE,
            tables.ENROLLMENT,
            tables.WIDA,
            tables.ASPIRE_PLUS,
            tables.TOSCRF,
        ),
    ),
    "ssid": (tables.STUDENTS, (tables.MONITORING, tables.ACT, tables.RISE_ELA)),
}


def dq_dropped_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that each validation rule drops from each source."""
    sources = open_sources(spark, data_dir)
    return raw_rows.count_rows_by_reason(
        {
            extract.name: screen(sources.whole(extract))
            for extract, screen in _SCREENS_BY_EXTRACT.items()
        }
    )


def dq_duplicate_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate keys in each assessment file. Loads keep only the first row per key."""
    sources = open_sources(spark, data_dir)

    def count_duplicates(extract: extracts.Extract) -> DataFrame:
        df = _SCREENS_BY_EXTRACT[extract](sources.whole(extract)).rows
        if extract == extracts.FLUENCY_SHEETS:
            df = df.selectExpr("*", "concat(workbook_year, '/', tab_name) AS file_name")
        duplicate_counts = raw_rows.count_duplicates_by_file(df, _FILE_KEYS[extract])
        return duplicate_counts.selectExpr(f"'{extract.name}' AS table_name", "*")

    return union_by_name(map(count_duplicates, _FILE_KEYS))


def dq_unreadable_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count numbers and dates in the benchmark files that lenient casting silently sets to null."""
    column_types = {**tables.READING.columns, **tables.MATH.columns}
    non_string_types = {
        name: column_types[name]
        for name in extracts.BENCHMARK_COLUMNS
        if column_types[name] != "string"
    }
    raw_df = open_sources(spark, data_dir).whole(extracts.BENCHMARK_FILES)
    return raw_rows.profile_cell_parsing(raw_df, non_string_types)


def dq_unknown_school_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find school names missing from the alias table, each of which splits a ranking cohort."""
    sources = open_sources(spark, data_dir)
    return raw_rows.find_unknown_school_names(
        sources.whole(extracts.BENCHMARK_FILES),
        sources.probes(),
        sources.school_aliases(),
    )


def rise_manifest_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each RISE year directory against the manifest of expected files."""
    return manifest.coverage(open_sources(spark, data_dir).whole(extracts.RISE_FILES))


def check_strict_types(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find the student-days that would fail an attendance backfill in strict mode."""
    tallies = open_sources(spark, data_dir).attendance(settings.backfill_years)
    return attendance.find_days_with_missing_values(tallies)


def dq_dual_enrolled_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who appear more than once in an export, and the school that the load keeps."""
    return identities.find_dual_enrolled_students(
        open_sources(spark, data_dir).student_exports()
    )


def dq_silent_leavers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find students who are still marked active but are missing from the latest export."""
    return identities.find_unrecorded_leavers(
        open_sources(spark, data_dir).student_exports()
    )


def read_crosswalk_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine all crosswalk files into one lookup from ACT ID to state ID, reporting conflicts."""
    return identities.build_crosswalk_lookup(
        open_sources(spark, data_dir).act_crosswalks()
    )


def dq_unmatched_act_ids(spark: SparkSession, location: str) -> DataFrame:
    """Count ACT sittings that the crosswalk does not match to a student, by school and year."""
    return identities.count_unmatched_sittings(
        open_tables(spark, location).read(tables.ACT)
    )


def match_sheet_rows_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match fluency scores dropped for an invalid ID to students by name and date of birth."""
    sources = open_sources(spark, data_dir)
    student_dim = students.students(sources.student_exports())
    return identities.match_by_name_and_birthday(
        sources.whole(extracts.FLUENCY_SHEETS), student_dim
    )


def link_student_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group district, state and ACT IDs by student to detect merged and split identities."""
    sources = open_sources(spark, data_dir, allow_missing=True)
    links = identities.build_id_links(
        sources.student_exports(),
        sources.whole(extracts.SPELLS),
        sources.act_crosswalks(),
    )
    return identities.group_linked_ids(links)


def dq_overlapping_spells(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find overlapping full-time enrollment spells, which can double-count membership days."""
    spells = open_tables(spark, location, settings).read(tables.ENROLLMENT)
    return enrollment.find_overlapping_spells(spells)


def dq_attendance_outside_enrollment(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Find student-days that have attendance marks but are not covered by an enrollment spell."""
    read_table = open_tables(spark, location, settings).read
    return enrollment.find_days_outside_enrollment(
        read_table(tables.ATTENDANCE), read_table(tables.ENROLLMENT)
    )


def dq_batch_profile(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Profile each cleaned batch: rows, students, years and categories (period, measure, grade)."""
    read_table = open_tables(
        clone_session_with_small_tasks(spark), location, settings
    ).read
    batches_by_job = {
        _JOB_NAMES_BY_TABLE[table]: read_table(table).selectExpr(
            f"{student_col} AS student",
            "school_year",
            f"{category_col} AS category",
            f"{'enrolled_160_days' if table is tables.ENROLLMENT else 'false'} AS is_full_year",
        )
        for table, (student_col, category_col) in _PROFILE_COLUMNS.items()
    }
    is_enrollment_job = col("job") == _JOB_NAMES_BY_TABLE[tables.ENROLLMENT]
    profiles = rebind_to_session(
        spark, materialize(batches.profile(batches_by_job), "profiles")
    )
    return profiles.withColumn(
        "full_year_rows", when(is_enrollment_job, col("full_year_rows"))
    )


def dq_orphan_rows(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count rows that reference a school or student missing from the dimension tables."""
    read_table = cache(open_tables(spark, location, settings).read)
    return union_by_name(
        batches.count_orphan_rows(
            {_JOB_NAMES_BY_TABLE[child]: read_table(child) for child in children},
            read_table(parent),
            column,
        )
        for column, (parent, children) in _FOREIGN_KEYS.items()
    )


def upsert_change_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the students that each export inserts, updates, leaves unchanged or no longer lists."""
    return batches.count_student_changes(
        open_sources(spark, data_dir).student_exports()
    )


def rerank_stored_cohorts(spark: SparkSession, location: str) -> DataFrame:
    """Recompute ranks and percent ranks for the reading fact table, flagging stale stored ranks."""
    return batches.compare_stored_ranks(
        open_tables(spark, location).read(tables.READING)
    )
