"""Daily attendance, rolled up from one mark per class period.

This is by far the largest source. Marks are first read as *tallies*: additive counts per student,
day and year. A database source returns one pre-aggregated tally per student-day, and an individual
mark is a tally of one. The roll-up is then a single hash aggregation over fixed-width columns.
A day's marks are clustered in the input, so partial aggregation does most of it before the shuffle.
"""

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql.functions import array_compact, expr

from rollbook.operators.columns import filter_not_null
from rollbook.operators.screening import ScreenedRows
from rollbook.warehouse.tables import ATTENDANCE, ATTENDANCE_COUNTS

FLAG_COUNTS = {
    "excused_absences": "excused_absence_flag",
    "unexcused_absences": "unexcused_absence_flag",
    "tardies": "istardy",
}

TALLY_COLUMNS = {
    **ATTENDANCE.types("local_id", "date", "school_year"),
    "term": "int",
    **ATTENDANCE.types("school_id", *ATTENDANCE_COUNTS),
}


def to_tallies(marks: DataFrame) -> DataFrame:
    """Convert each mark to a tally. A null flag gives a null count.

    ``date`` keeps its time of day until the roll-up, so that filters on it push down to the scan.
    """
    return marks.selectExpr(
        "bigint(suniq) AS local_id",
        "ddate AS date",
        "school_year",
        "termnum AS term",
        "bigint(trkuniq) AS school_id",
        "1 AS periods",
        "int(inclass <=> 0) AS absences",
        *(f"int({flag}) AS {name}" for name, flag in FLAG_COUNTS.items()),
    )


def screen(tallies: DataFrame) -> ScreenedRows:
    """Validate that each tally has a student id and a date, which form the grouping key."""
    return ScreenedRows(
        tallies, {"no_id": "local_id IS NULL", "no_date": "date IS NULL"}
    )


def student_days(tallies: DataFrame, *further: Column) -> DataFrame:
    """Aggregate to one row per student and day, appending any ``further`` aggregate columns.

    If a day's marks conflict on year, school or term, the maximum value is used.
    """
    return roll_up_tallies(filter_not_null(tallies, *ATTENDANCE.key), *further)


def roll_up_tallies(tallies: DataFrame, *further: Column) -> DataFrame:
    """Aggregate like :func:`student_days`, keeping the null keys that :func:`screen` rejects."""
    return _group_by_student_day(tallies).agg(
        expr("max(school_year) AS school_year"),
        expr("max(school_id) AS school_id"),
        expr("try_cast(max(term) AS SMALLINT) AS term"),
        *map(_sum_or_zero, ATTENDANCE_COUNTS),
        *further,
    )


def find_days_with_missing_values(tallies: DataFrame) -> DataFrame:
    """Return student-days where the term, the track or one of the flags is null in every mark.

    A normal load stores null or zero for these. ``null_columns`` lists them for a strict load.
    """
    checked_columns = ("term", "school_id", *FLAG_COUNTS)
    null_checks = ", ".join(
        f"if(count({name}) = 0, '{name}', NULL)" for name in checked_columns
    )
    days = _group_by_student_day(filter_not_null(tallies, *ATTENDANCE.key)).agg(
        expr("max(school_year) AS school_year"),
        _sum_or_zero("periods"),
        expr(f"array({null_checks}) AS null_columns"),
    )
    return days.filter("array_max(null_columns) IS NOT NULL").withColumn(
        "null_columns", array_compact("null_columns")
    )


def _group_by_student_day(tallies: DataFrame) -> GroupedData:
    return tallies.groupBy("local_id", expr("date(date) AS date"))


def _sum_or_zero(name: str) -> Column:
    return expr(f"int(coalesce(sum({name}), 0)) AS {name}")
