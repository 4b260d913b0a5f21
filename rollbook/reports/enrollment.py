"""Enrollment reports. ``enrollment_df`` is the fact table, with one row per enrollment spell."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, greatest, least

from rollbook.functions import school_years
from rollbook.functions.cells import parse_integer
from rollbook.operators.columns import filter_not_null
from rollbook.operators.intervals import compute_overlap_segments, to_disjoint_intervals
from rollbook.operators.sequences import with_previous_value
from rollbook.settings import DEFAULT_SETTINGS
from rollbook.transforms.enrollment import with_interval_bounds, filter_full_time


def summarize_membership(
    enrollment_df: DataFrame, full_year_days: int = DEFAULT_SETTINGS.full_year_days
) -> DataFrame:
    """Sum membership days per student, school and year.

    Separate flags show whether the total, and whether any single spell, reaches ``full_year_days``.
    """

    def build_full_year_expr(days_expr: str) -> str:
        return f"coalesce({days_expr} >= {full_year_days:d}, false)"

    return (
        filter_not_null(enrollment_df, "local_id", "school_code")
        .groupBy("local_id", "school_code", "school_year")
        .agg(
            expr("count(*) AS spell_count"),
            expr("sum(membership) AS membership"),
            expr(f"{build_full_year_expr('sum(membership)')} AS total_reaches_160"),
            expr(f"{build_full_year_expr('max(membership)')} AS one_spell_reaches_160"),
        )
    )


def compute_daily_headcount(enrollment_df: DataFrame) -> DataFrame:
    """Count distinct students per school and calendar day, excluding projected enrollments.

    Entries and exits are aggregated per school before exploding to daily rows, so the cost
    scales with the number of spells rather than spells times days.
    """
    actual_df = filter_not_null(enrollment_df, "school_code").filter(
        "is_projected IS NOT TRUE"
    )
    year_col = col("school_year")
    clipped_df = with_interval_bounds(actual_df).withColumns(
        {
            "first_day": greatest("first_day", school_years.first_day(year_col)),
            "last_day": least("last_day", school_years.last_day(year_col)),
        }
    )
    intervals_df = to_disjoint_intervals(
        clipped_df, ["school_code", "school_year", "local_id"]
    )
    return compute_overlap_segments(
        intervals_df, ["school_code", "school_year"]
    ).selectExpr(
        "school_code",
        "explode(sequence(first_day, last_day)) AS date",
        "depth AS headcount",
    )


def compute_transfer_flows(enrollment_df: DataFrame) -> DataFrame:
    """Aggregate mid-year transfers, defined as consecutive full-time spells at different schools."""
    full_time_df = filter_full_time(enrollment_df).withColumn(
        "school", parse_integer("school_code", "int")
    )
    spells_df = filter_not_null(
        full_time_df, "local_id", "entry_date", "school"
    ).selectExpr(
        "local_id",
        "school_year",
        "entry_date",
        "struct(entry_date, exit_date IS NULL AS is_open, exit_date, school) AS stay",
    )
    with_previous_df = with_previous_value(
        spells_df.distinct(), ["local_id", "school_year"], "entry_date", "stay"
    )
    transfers_df = with_previous_df.filter("previous.school != stay.school").selectExpr(
        "local_id",
        "school_year",
        "previous.school AS from_school",
        "stay.school AS to_school",
        "datediff(stay.entry_date, previous.exit_date) AS gap_days",
    )
    return transfers_df.groupBy("school_year", "from_school", "to_school").agg(
        expr("count(*) AS moves"),
        expr("count(DISTINCT local_id) AS students"),
        expr("avg(gap_days) AS mean_gap_days"),
    )


def projection(enrollment_df: DataFrame, first_year: int, last_year: int) -> DataFrame:
    """Project enrollment per school and grade for the year after ``last_year``.

    Historical transition rates, which account for attrition, are applied to the ``enrolled``
    count of each placement (school and grade); ``continuing`` is the inflow from all placements.
    ``newcomers`` is the yearly mean number of students with no placement in the previous year.
    Only observed transitions are joined, rather than every pair of placements.
    """
    placements_df = _get_yearly_placements(
        enrollment_df.filter(col("school_year").between(first_year, last_year))
    )
    # There is one row per student and year, so window partitions stay small.
    over_clause = "OVER (PARTITION BY local_id ORDER BY school_year)"
    origin_expr = f"if(lag(school_year) {over_clause} = school_year - 1, lag(place) {over_clause}, NULL)"
    transitions_df = (
        placements_df.withColumn("origin", expr(origin_expr))
        .groupBy("origin", "place")
        .agg(
            expr("count(*) AS students"),
            expr(f"count_if(school_year = {last_year:d}) AS enrolled"),
            expr(
                f"count_if(origin IS NULL AND school_year > {first_year:d}) AS arrivals"
            ),
        )
    )
    scale_factors_df = transitions_df.groupBy(col("place").alias("origin")).agg(
        expr("try_divide(sum(enrolled), sum(students - enrolled)) AS now_per_earlier")
    )
    return (
        transitions_df.join(scale_factors_df, "origin", "left")
        .groupBy("place.school_id", "place.grade")
        .agg(
            expr("sum(enrolled) AS enrolled"),
            expr("coalesce(sum(students * now_per_earlier), 0) AS continuing"),
            expr(f"sum(arrivals) / {max(last_year - first_year, 1):d} AS newcomers"),
        )
        .withColumn("projected", expr("continuing + newcomers"))
    )


def _get_yearly_placements(enrollment_df: DataFrame) -> DataFrame:
    """Return the school and grade (``place``) of each student's latest full-time spell per year."""
    actual_df = filter_full_time(enrollment_df).filter("is_projected IS NOT TRUE")
    with_school_id_df = actual_df.withColumn(
        "school_id", parse_integer("school_code", "int")
    )
    latest_first_key = "struct(-unix_date(entry_date), school_id, grade)"
    return (
        filter_not_null(
            with_school_id_df, "local_id", "grade", "entry_date", "school_id"
        )
        .groupBy("local_id", "school_year")
        .agg(expr(f"min_by(struct(school_id, grade), {latest_first_key}) AS place"))
    )
