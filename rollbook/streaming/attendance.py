"""Streaming jobs over attendance marks, which can be entered weeks after the attendance date."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, size
from pyspark.sql.streaming import DataStreamWriter

from rollbook.operators.columns import filter_not_null, union_by_name
from rollbook.operators.portions import repartition_by_bounded_range
from rollbook.settings import OPEN_ENDED_SETTINGS, Settings
from rollbook.sources.extracts import MARKS
from rollbook.streaming.deliveries import build_foreach_batch_writer
from rollbook.transforms.attendance import to_tallies, student_days
from rollbook.warehouse.migrations import provision_for_writer
from rollbook.warehouse.store import Warehouse
from rollbook.warehouse.tables import ATTENDANCE, STAGING, Table, columns_of_type
from rollbook.warehouse.versions import IdempotencyKey

# Also store the raw term number, so that a value that overflows ``term`` remains the maximum when
# smaller values arrive later.
LIVE_ATTENDANCE = ATTENDANCE.streamed("date", termnum="int")

ABSENCE_ALERTS = Table(
    "absence_alerts",
    {
        "local_id": "bigint",
        "school_year": "int",
        **columns_of_type("date", "first_date alert_date last_date"),
        "unexcused_days": "bigint",
    },
    key=("local_id", "school_year"),
).streamed()

# Distinct unexcused absence dates per student and year; the array is bounded by the days in a year.
UNEXCUSED_DAYS = Table(
    "unexcused_days",
    {**ABSENCE_ALERTS.types(*ABSENCE_ALERTS.key), "days": "array<date>"},
    key=ABSENCE_ALERTS.key,
    namespace=STAGING,
).streamed()

LATE_MARKS = Table(
    "late_attendance_marks",
    {
        "track_id": "bigint",
        "week_start": "date",
        **columns_of_type("bigint", "marks late_marks"),
        "max_delay_days": "int",
    },
    key=("track_id", "week_start"),
).streamed("week_start")

_SEEN_COLUMNS = {**MARKS.columns, "entered_on": "date"}
SEEN_MARKS = Table(
    "seen_marks", {**_SEEN_COLUMNS, "delivery": "string"}, namespace=STAGING
).streamed("entered_on")


def follow_daily_attendance(
    marks: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    settings: Settings = OPEN_ENDED_SETTINGS,
) -> DataStreamWriter:
    """Aggregate each micro-batch of marks into the attendance fact table's student-day rows."""
    provision_for_writer(warehouse, [LIVE_ATTENDANCE])

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        tallies = filter_not_null(to_tallies(batch_df), *ATTENDANCE.key)
        dated_df = tallies.withColumn("date", col("date").cast("date"))
        warehouse.upsert(
            LIVE_ATTENDANCE,
            dated_df,
            total=_aggregate_student_days,
            receipt=idempotency_key,
        )

    filtered_df = marks.filter(col("school_year").isin(*settings.backfill_years))
    return build_foreach_batch_writer(filtered_df, checkpoint, process_batch)


def unexcused_days(marks: DataFrame) -> DataFrame:
    """Collect distinct unexcused absence dates into a sorted ``days`` array per student and year."""
    return (
        filter_not_null(
            marks.filter("unexcused_absence_flag"), "suniq", "ddate", "school_year"
        )
        .groupBy(expr("suniq AS local_id"), "school_year")
        .agg(expr("sort_array(collect_set(date(ddate))) AS days"))
    )


def build_absence_alerts(unexcused_df: DataFrame, days: int = 3) -> DataFrame:
    """Build an alert for each :func:`unexcused_days` row with at least ``days`` dates."""
    return unexcused_df.filter(size("days") >= days).selectExpr(
        "local_id",
        "school_year",
        "array_min(days) AS first_date",
        f"get(days, {days - 1}) AS alert_date",
        "array_max(days) AS last_date",
        "bigint(size(days)) AS unexcused_days",
    )


def follow_absence_alerts(
    marks: DataFrame, warehouse: Warehouse, checkpoint: str, days: int = 3
) -> DataStreamWriter:
    """Upsert an alert in the micro-batch that reaches the threshold, and keep it up to date."""
    if days < 1:
        raise ValueError("an alert needs at least one day of absence")

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        updates_df = unexcused_days(batch_df)
        warehouse.upsert(UNEXCUSED_DAYS, updates_df, combine=_merge_unexcused_days)
        state_df = warehouse.read(UNEXCUSED_DAYS, near=updates_df)
        affected_df = state_df.join(updates_df, list(UNEXCUSED_DAYS.key), "left_semi")
        warehouse.upsert(ABSENCE_ALERTS, build_absence_alerts(affected_df, days))

    return build_foreach_batch_writer(marks, checkpoint, process_batch)


def compute_weekly_delays(marks: DataFrame) -> DataFrame:
    """Compute the mark count, late mark count and maximum delay per track and week of entry."""
    delays_df = marks.selectExpr(
        "trkuniq AS track_id",
        "trunc(date(entered_at), 'week') AS week_start",
        "datediff(date(entered_at), date(ddate)) AS delay",
    )
    return delays_df.groupBy(*LATE_MARKS.key).agg(
        expr("count(*) AS marks"),
        expr("count_if(delay >= 1) AS late_marks"),
        expr("max(delay) AS max_delay_days"),
    )


def follow_late_marks(
    marks: DataFrame, warehouse: Warehouse, checkpoint: str
) -> DataStreamWriter:
    """Incrementally maintain :func:`compute_weekly_delays`, deduplicating redelivered marks.

    Duplicates share the same entry timestamp, so each micro-batch is compared only with previously
    seen marks from the same entry dates.
    """

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        seen_df = warehouse.read(SEEN_MARKS, near=batch_df)
        new_df = (
            repartition_by_bounded_range(
                union_by_name([seen_df, batch_df]),
                "entered_on",
                "suniq",
                "trkuniq",
                "entered_at",
            )
            .groupBy(*_SEEN_COLUMNS)
            .agg(expr("count(delivery) AS times_seen"))
            .filter("times_seen = 0")
        )
        batch_tag = "/".join(idempotency_key)
        tagged_df = new_df.select(*_SEEN_COLUMNS, lit(batch_tag).alias("delivery"))
        warehouse.append(SEEN_MARKS, tagged_df, idempotency_key, in_days=True)
        appended_df = warehouse.read(SEEN_MARKS, near=batch_df).filter(
            col("delivery") == batch_tag
        )
        warehouse.upsert(
            LATE_MARKS,
            compute_weekly_delays(appended_df),
            combine=_merge_weekly_delays,
            receipt=idempotency_key,
        )

    dated_df = filter_not_null(marks, "trkuniq", "ddate", "entered_at").selectExpr(
        *MARKS.columns, "date(entered_at) AS entered_on"
    )
    return build_foreach_batch_writer(dated_df, checkpoint, process_batch)


def _aggregate_student_days(tallies: DataFrame) -> DataFrame:
    """Aggregate stored student-days and new marks in one pass, since both are tally rows."""
    raw_terms_df = tallies.withColumn("term", coalesce("termnum", "term"))
    return student_days(raw_terms_df, F.max("term").alias("termnum"))


def _merge_unexcused_days(stored: DataFrame, later: DataFrame) -> DataFrame:
    merged_days = expr(
        "sort_array(array_distinct(flatten(collect_list(days)))) AS days"
    )
    return stored.unionByName(later).groupBy(*UNEXCUSED_DAYS.key).agg(merged_days)


def _merge_weekly_delays(stored: DataFrame, later: DataFrame) -> DataFrame:
    return (
        stored.unionByName(later)
        .groupBy(*LATE_MARKS.key)
        .agg(
            expr("sum(marks) AS marks"),
            expr("sum(late_marks) AS late_marks"),
            expr("max(max_delay_days) AS max_delay_days"),
        )
    )
