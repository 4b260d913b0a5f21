"""Reports that combine student records from multiple tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, expr, lit, max_by, size

from rollbook.assessments import BENCHMARK_PERIODS, TOSCRF_WINDOWS
from rollbook.functions.cells import parse_integer
from rollbook.functions.school_years import format_year_label, format_year_span
from rollbook.operators.columns import filter_not_null, union_by_name
from rollbook.operators.lookup import skew_aware_join
from rollbook.reports.attendance import IS_CHRONIC, sum_attendance
from rollbook.transforms.enrollment import filter_full_time
from rollbook.warehouse import tables
from rollbook.warehouse.tables import Table
from rollbook.warehouse.views import TableReader

TRACKED_COLUMNS = ("school_id", "grade", "is_active", "iep_disability", "ell")


def build_change_history(snapshots_df: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of changes to each student's school, grade or program status.

    Each window partition has at most one row per export. A student missing from an export
    keeps their current version open.
    """
    over_clause = "OVER (PARTITION BY local_id ORDER BY exported_at)"
    tracked_struct = f"struct({', '.join(TRACKED_COLUMNS)})"
    changes_df = snapshots_df.selectExpr(
        "*",
        f"NOT {tracked_struct} <=> lag({tracked_struct}) {over_clause} AS is_change",
    ).filter("is_change")
    return changes_df.selectExpr(
        "local_id",
        f"row_number() {over_clause} AS version_no",
        "exported_at AS valid_from",
        f"lead(exported_at) {over_clause} AS valid_to",
        *TRACKED_COLUMNS,
    )


def build_year_profile(warehouse: TableReader) -> DataFrame:
    """Combine enrollment, attendance and test results into one row per student and enrolled year.

    Each input is aggregated to one row per ID and year before joining to avoid fan-out.
    """

    def get_max_scores(id_col: str, **score_sources: tuple[Table, str]) -> DataFrame:
        scores_df = union_by_name(
            warehouse.read(table).selectExpr(
                id_col, "school_year", f"{score_col} AS {name}"
            )
            for name, (table, score_col) in score_sources.items()
        )
        grouped = scores_df.groupBy(id_col, expr("school_year AS label"))
        return grouped.agg(*(F.max(name).alias(name) for name in score_sources))

    scores_by_local_id_df = get_max_scores(
        "local_id",
        wida_overall=(tables.WIDA, "overall"),
        aspire_composite=(tables.ASPIRE_PLUS, "composite_scale_score"),
    )
    scores_by_ssid_df = get_max_scores(
        "ssid",
        rise_ela_score=(tables.RISE_ELA, "scale_score"),
        rise_math_score=(tables.RISE_MATH, "scale_score"),
        act_composite=(tables.ACT, "composite_score"),
    )
    student_year_keys = ["local_id", "school_year"]
    grouped_enrollment = warehouse.read(tables.ENROLLMENT).groupBy(*student_year_keys)
    attendance_totals_df = sum_attendance(
        warehouse.read(tables.ATTENDANCE), *student_year_keys
    )
    profiles_df = (
        grouped_enrollment.agg(expr("sum(membership) AS membership"))
        .join(attendance_totals_df, student_year_keys, "left")
        .join(warehouse.read(tables.STUDENTS).select("local_id", "ssid"), "local_id")
        .withColumn("label", format_year_label(col("school_year")))
        .join(scores_by_local_id_df, ["local_id", "label"], "left")
    )
    return skew_aware_join(
        profiles_df, scores_by_ssid_df, ["ssid", "label"]
    ).selectExpr(*student_year_keys, "* EXCEPT (local_id, school_year, label)")


def get_latest_benchmarks(reading_df: DataFrame, school_year: int) -> DataFrame:
    """Return the year's latest reading ``composite`` and its ``quartile`` for each state ID."""
    period_order = array_position(lit(list(BENCHMARK_PERIODS)), col("benchmark_period"))
    return (
        filter_not_null(reading_df, "reading_composite_score")
        .filter(
            (col("school_year") == format_year_span(school_year)) & (period_order > 0)
        )
        .groupBy("ssid")
        .agg(
            max_by("reading_composite_score", period_order).alias("composite"),
            max_by("reading_composite_quartile", period_order).alias("quartile"),
        )
    )


def summarize_homerooms(
    homerooms_df: DataFrame,
    attendance_df: DataFrame,
    reading_df: DataFrame,
    school_year: int,
) -> DataFrame:
    """Summarize class size, absence rate and latest reading results per homeroom for one year."""
    year_filter = col("school_year") == school_year
    roster_df = filter_not_null(
        homerooms_df.filter(year_filter), "school_id", "homeroom_teacher"
    ).join(
        sum_attendance(attendance_df.filter(year_filter), "local_id"),
        "local_id",
        "left",
    )
    return (
        skew_aware_join(
            roster_df, get_latest_benchmarks(reading_df, school_year), ["ssid"]
        )
        .groupBy("school_id", "homeroom_teacher")
        .agg(
            expr("count(*) AS students"),
            expr("sum(absences) / sum(periods) AS absence_rate"),
            expr("count(composite) AS assessed"),
            expr("count_if(quartile = 1) AS bottom_quartile"),
            expr("avg(composite) AS mean_composite"),
        )
    )


def find_at_risk_students(
    warehouse: TableReader, school_year: int, min_signs: int = 2
) -> DataFrame:
    """Find active students with at least ``min_signs`` warning signs in the given year.

    The ``signs`` column lists those that apply: chronic absence, a school transfer, and a
    bottom-quartile result on the latest reading benchmark (younger students) or the latest
    fluency test (older students).
    """
    year_filter = col("school_year") == school_year
    attendance_df = warehouse.read(tables.ATTENDANCE).filter(year_filter)
    chronic_absence_df = sum_attendance(attendance_df, "local_id").filter(IS_CHRONIC)
    school_id = parse_integer("school_code")
    transferred_df = (
        filter_full_time(warehouse.read(tables.ENROLLMENT).filter(year_filter))
        .groupBy("local_id")
        .agg((F.min(school_id) != F.max(school_id)).alias("has_moved"))
        .filter("has_moved")
    )
    assessment_order = array_position(
        lit(list(TOSCRF_WINDOWS)), col("assessment_window")
    )
    low_fluency_df = (
        filter_not_null(warehouse.read(tables.TOSCRF), "index_score")
        .filter(col("school_year") == format_year_label(lit(school_year)))
        .groupBy("local_id")
        .agg(max_by("quartile", assessment_order).alias("quartile"))
        .filter("quartile = 1")
    )
    students_by_sign = {
        "chronic_absence": chronic_absence_df,
        "changed_school": transferred_df,
        "low_fluency": low_fluency_df,
    }
    signs_df = (
        union_by_name(
            df.selectExpr("local_id", f"'{sign}' AS sign")
            for sign, df in students_by_sign.items()
        )
        .groupBy("local_id")
        .agg(expr("collect_list(sign) AS signs"))
    )
    active_df = (
        warehouse.read(tables.STUDENTS)
        .filter("is_active")
        .join(signs_df, "local_id", "left")
    )
    benchmarks_df = get_latest_benchmarks(warehouse.read(tables.READING), school_year)
    all_signs_expr = (
        "coalesce(signs, array()) || if(quartile = 1, array('low_benchmark'), array())"
    )
    return (
        skew_aware_join(active_df, benchmarks_df, ["ssid"])
        .selectExpr(
            "local_id", "school_id", "grade", f"sort_array({all_signs_expr}) AS signs"
        )
        .filter(size("signs") >= min_signs)
    )
