"""Entry points for report jobs.

``location`` is either a persisted warehouse or an input directory from which tables are
computed on the fly. Reports that need raw records take an input directory as ``data_dir``.
"""

from pyspark.sql import DataFrame, SparkSession

from rollbook.plans.preview import open_tables
from rollbook.reports import (
    attendance,
    college,
    enrollment,
    language,
    progress,
    state_tests,
    students,
)
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources import extracts
from rollbook.sources.opening import open_sources
from rollbook.transforms.students import get_students_per_export
from rollbook.warehouse import tables, views
from rollbook.warehouse.staging import STUDENT_SNAPSHOTS
from rollbook.warehouse.store import Warehouse


def chronic_absence_by_track(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count students missing at least 10% of periods per track and year, with yearly totals."""
    attendance_df = open_tables(spark, location, settings).read(tables.ATTENDANCE)
    return attendance.chronic_absence(attendance_df)


def absence_streaks(
    spark: SparkSession,
    location: str,
    min_days: int = 3,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Find streaks of consecutive school days on which a student missed every period."""
    attendance_df = open_tables(spark, location, settings).read(tables.ATTENDANCE)
    return attendance.find_absence_streaks(attendance_df, min_days)


def attendance_trend(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute daily, rolling two-week and year-to-date attendance rates for each track."""
    attendance_df = open_tables(spark, location, settings).read(tables.ATTENDANCE)
    return attendance.compute_attendance_trend(attendance_df)


def approx_distinct_students(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct total and absent students per track, per year and overall."""
    return attendance.estimate_distinct_students(
        open_sources(spark, data_dir).whole(extracts.MARKS)
    )


def membership_totals(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Sum membership days per student, school and year.

    The result shows which students reach a full year only by combining multiple spells.
    """
    enrollment_df = open_tables(spark, location, settings).read(tables.ENROLLMENT)
    return enrollment.summarize_membership(enrollment_df)


def daily_enrollment_headcount(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count the students enrolled at each school on each calendar day."""
    enrollment_df = open_tables(spark, location, settings).read(tables.ENROLLMENT)
    return enrollment.compute_daily_headcount(enrollment_df)


def project_enrollment(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Project next year's enrollment per school and grade from past progression, exits and intake."""
    enrollment_df = open_tables(spark, location, settings).read(tables.ENROLLMENT)
    return enrollment.projection(
        enrollment_df, settings.first_year, settings.school_year
    )


def school_transfer_flows(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Count mid-year transfers between each pair of schools, with the mean gap in days."""
    enrollment_df = open_tables(spark, location, settings).read(tables.ENROLLMENT)
    return enrollment.compute_transfer_flows(enrollment_df)


def student_change_history(spark: SparkSession, location: str) -> DataFrame:
    """Rebuild the change history that the student dimension overwrites, using archived exports."""
    warehouse = Warehouse(spark, location)
    if warehouse.exists():
        exports_df = warehouse.read(STUDENT_SNAPSHOTS)
    else:
        exports_df = open_sources(spark, location).student_exports()
    return students.build_change_history(get_students_per_export(exports_df))


def student_year_profile(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build one row per student and enrolled year, with attendance and assessment results."""
    return students.build_year_profile(open_tables(spark, location, settings))


def homeroom_summary(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Summarize class size, absence rate and latest reading results per homeroom teacher."""
    warehouse = open_tables(spark, location, settings, backfilled=False)
    input_dfs = map(
        warehouse.read, (tables.HOMEROOM, tables.ATTENDANCE, tables.READING)
    )
    return students.summarize_homerooms(*input_dfs, settings.school_year)


def early_warning_roster(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    min_signs: int = 2,
) -> DataFrame:
    """List students with at least ``min_signs`` warning signs, for counselors to prioritize."""
    warehouse = open_tables(spark, location, settings, backfilled=False)
    return students.find_at_risk_students(warehouse, settings.school_year, min_signs)


def proficiency_by_subgroup(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Build the accountability report: RISE proficiency of full-year students by subgroup."""
    warehouse = open_tables(spark, location, settings)
    accountability_df = views.build_students_accountability_view(
        settings.full_year_days
    ).over(warehouse)
    return state_tests.compute_subgroup_proficiency(
        accountability_df, _read_rise_facts(warehouse)
    )


def rise_participation(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Compute RISE participation rates for full-year students in the tested grades."""
    warehouse = open_tables(spark, location, settings)
    return state_tests.compute_participation_rates(
        warehouse.read(tables.ENROLLMENT), _read_rise_facts(warehouse)
    )


def rise_weakest_strands(spark: SparkSession, location: str) -> DataFrame:
    """Find the two weakest curriculum strands per subject, year, school and grade."""
    return state_tests.find_weakest_strands(
        _read_rise_facts(open_tables(spark, location))
    )


def rise_growth_percentiles(spark: SparkSession, location: str) -> DataFrame:
    """Compute each school's RISE growth relative to students with similar prior-year scores."""
    return state_tests.compute_growth_percentiles(
        _read_rise_facts(open_tables(spark, location))
    )


def progress_chart_lines(spark: SparkSession, location: str) -> DataFrame:
    """Build the per-student dashboard chart lines from the reading and math series views."""
    warehouse = open_tables(spark, location)
    points_df = views.build_series_points_view("reading", "math").over(warehouse)
    return progress.build_chart_lines(points_df, warehouse.read(tables.STUDENTS))


def benchmark_quartile_moves(spark: SparkSession, location: str) -> DataFrame:
    """Count transitions between reading quartiles from the beginning to the end of each year."""
    return progress.count_quartile_transitions(
        open_tables(spark, location).read(tables.READING)
    )


def benchmark_status_rates(spark: SparkSession, location: str) -> DataFrame:
    """Build the screening report: students below, at and above benchmark on each measure."""
    read_table = open_tables(spark, location).read
    return progress.compute_status_rates(
        {"reading": read_table(tables.READING), "math": read_table(tables.MATH)}
    )


def monitoring_growth_rates(spark: SparkSession, location: str) -> DataFrame:
    """Compute each monitored student's weekly rate of improvement per measure."""
    return progress.compute_growth_rates(
        open_tables(spark, location).read(tables.MONITORING)
    )


def monitoring_since_benchmark(spark: SparkSession, location: str) -> DataFrame:
    """Compare each reading probe with the student's latest benchmark as of the probe date."""
    read_table = open_tables(spark, location).read
    return progress.compute_gains_since_benchmark(
        read_table(tables.READING), read_table(tables.MONITORING)
    )


def students_missing_monitoring(
    spark: SparkSession, location: str, days: int = 30
) -> DataFrame:
    """Find bottom-quartile readers with no reading probe within ``days`` days after a benchmark."""
    read_table = open_tables(spark, location, backfilled=False).read
    return progress.find_unmonitored_readers(
        read_table(tables.READING), read_table(tables.MONITORING), days
    )


def approx_score_cut_points(spark: SparkSession, location: str) -> DataFrame:
    """Estimate percentile cut points of the reading composite per year, period and grade."""
    return progress.estimate_score_cut_points(
        open_tables(spark, location).read(tables.READING)
    )


def act_best_scores(spark: SparkSession, location: str) -> DataFrame:
    """Compute each student's first, latest and best ACT composite, and their superscore."""
    return college.compute_best_scores(open_tables(spark, location).read(tables.ACT))


def act_prediction_error(spark: SparkSession, location: str) -> DataFrame:
    """Measure how well Aspire Plus predicted ACT composites, per school, year and grade."""
    read_table = open_tables(spark, location).read
    return college.compute_prediction_error(
        read_table(tables.ASPIRE_PLUS), read_table(tables.ACT)
    )


def wida_yearly_growth(spark: SparkSession, location: str) -> DataFrame:
    """Compute each English learner's growth between WIDA tests, with their weakest skill."""
    return language.compute_yearly_growth(
        open_tables(spark, location).read(tables.WIDA)
    )


def _read_rise_facts(warehouse: views.TableReader) -> dict[str, DataFrame]:
    return {
        subject: warehouse.read(table) for subject, table in tables.RISE_SCALED.items()
    }
