"""Tests for reports and quality checks on small, hand-verifiable examples. All data is synthetic."""

from datetime import date
from decimal import Decimal

from rollbook.quality import enrollment as enrollment_checks
from rollbook.quality import identities
from rollbook.reports import attendance, college, enrollment, progress, state_tests
from tests.support import assert_same_rows, make_df, collect_sorted

SPELLS_SCHEMA = (
    "local_id long, school_code string, track_id long, entry_date date, exit_date date,"
    " school_year int, is_part_time boolean, is_projected boolean"
)
DAILY_ATTENDANCE_SCHEMA = (
    "local_id long, date date, school_id long, absences int,"
    " school_year int, periods int, unexcused_absences int"
)


def june_date(day: int | None) -> date | None:
    return day and date(2026, 6, day)


def spells(spark, *records):
    """Build full-time enrollment spells from (student, school, entry day, exit day) tuples.

    The school ID is also used as the track ID.
    """
    rows = [
        (
            local_id,
            str(school_id),
            school_id,
            june_date(entry_day),
            june_date(exit_day),
            2026,
            None,
            None,
        )
        for local_id, school_id, entry_day, exit_day in records
    ]
    return make_df(spark, SPELLS_SCHEMA, rows)


def days(spark, *records):
    """Build daily attendance from (student, day, track, absences) tuples, with four periods per day."""
    rows = [
        (local_id, june_date(day), *rest, 2026, 4, 0)
        for local_id, day, *rest in records
    ]
    return make_df(spark, DAILY_ATTENDANCE_SCHEMA, rows)


def test_only_attended_day_breaks_absence_streak(spark):
    absences = {1: 4, 2: 4, 3: 3, 4: 4, 5: 4, 22: 4}

    result_df = attendance.find_absence_streaks(
        days(spark, *((1, day, day, n) for day, n in absences.items()))
    )

    assert collect_sorted(result_df) == [
        (1, 2026, june_date(4), june_date(22), 3, 0, True)
    ]


def test_chronic_absence_assesses_transfer_student_per_track_and_overall(spark):
    attendance_df = days(spark, (1, 1, 7, 1), (1, 2, 8, 0), (1, 3, 8, 0))

    result_df = attendance.chronic_absence(attendance_df).select(
        "track_id", "students", "chronic_students"
    )

    assert collect_sorted(result_df) == [(None, 1, 0), (7, 1, 1), (8, 1, 0)]


def test_membership_sums_across_spells_to_reach_full_year(spark):
    schema = (
        "local_id long, school_code string, school_year int, membership decimal(18,6)"
    )
    rows = [(1, "104", 2026, Decimal(membership)) for membership in (90, 70)]

    result_df = enrollment.summarize_membership(
        make_df(spark, schema, [*rows, (2, "104", 2026, None)])
    )

    assert collect_sorted(result_df.drop("school_code", "school_year")) == [
        (1, 2, 160, True, False),
        (2, 1, None, False, False),
    ]


def test_headcount_deduplicates_students_and_stops_at_school_year_end(spark):
    spells_df = spells(
        spark, (1, 7, 27, 29), (1, 7, 28, 28), (2, 7, 29, None), (3, 7, 28, 27)
    )

    headcounts = collect_sorted(
        enrollment.compute_daily_headcount(spells_df), "date", "headcount"
    )

    assert headcounts == [
        (june_date(27), 1),
        (june_date(28), 1),
        (june_date(29), 2),
        (june_date(30), 1),
    ]


def test_transfer_flows_exclude_reenrollment_at_same_school(spark):
    spells_df = spells(
        spark, (1, 7, 1, 2), (1, 7, 3, 5), (1, 8, 9, None), (2, 7, 1, 9), (2, 8, 8, 20)
    )

    assert collect_sorted(enrollment.compute_transfer_flows(spells_df)) == [
        (2026, 7, 8, 2, 2, 1.5)
    ]


def test_counts_overlapping_spells_without_enumerating_pairs(spark):
    spells_df = spells(
        spark, (1, 7, 1, 10), (1, 8, 10, 12), (1, 8, 13, 14), *[(2, 7, 1, 3)] * 3000
    )

    assert collect_sorted(enrollment_checks.find_overlapping_spells(spells_df)) == [
        (1, 2026, 3, 1, 1, june_date(10)),
        (2, 2026, 3000, 3000 * 2999 // 2, 3, june_date(1)),
    ]


def test_finds_attendance_days_outside_enrollment(spark):
    attendance_df = days(
        spark, (1, 5, 7, 0), (1, 4, 8, 0), (1, 3, None, 0), (1, 6, 7, 0)
    )

    result_df = enrollment_checks.find_days_outside_enrollment(
        attendance_df, spells(spark, (1, 7, 1, 5))
    )

    assert collect_sorted(result_df, "date", "reason") == [
        (june_date(4), "other_track"),
        (june_date(6), "not_enrolled"),
    ]


def test_growth_rate_is_weekly_and_requires_three_scored_probes(spark):
    probes = {
        1: {1: 10, 8: 12, 15: 14},
        2: {1: 9, 2: 9, 20: 9},
        3: {1: 5, 2: 6, 3: None},
    }
    rows = [
        (ssid, "y", "PSF", june_date(day), score)
        for ssid in probes
        for day, score in probes[ssid].items()
    ]
    schema = (
        "ssid long, school_year string, measure string, assessment_date date, score int"
    )

    result_df = progress.compute_growth_rates(make_df(spark, schema, rows))

    assert_same_rows(
        collect_sorted(result_df, "ssid", "weekly_gain"), [(1, 2.0), (2, 0.0)]
    )


def test_best_scores_order_attempts_by_date_and_superscore_across_attempts(spark):
    score_fields = ", ".join(
        f"{s}_score short" for s in ("composite", *college.SUPERSCORE_SECTIONS)
    )
    attempts = [
        ("7", 71, "October 2024", 21, 24, 18, 20, 20),
        ("7", 71, "April 2025", 19, 18, 18, None, 16),
        ("7", 71, "July 2025", None, None, None, None, None),
    ]
    attempts_df = make_df(
        spark, f"act_id string, ssid long, test_date string, {score_fields}", attempts
    )

    assert collect_sorted(college.compute_best_scores(attempts_df)) == [
        ("7", 71, 3, 21, 19, 21, 21)
    ]


def test_growth_percentiles_compare_students_with_similar_prior_scores(spark):
    students = {1: ("Mesa", 301, 340), 2: ("Moab", 309, 320), 3: ("Moab", 500, 505)}
    rows = [
        (ssid, year, grade, school, float(score))
        for ssid, (school, *scores) in students.items()
        for year, grade, score in zip(("99-00", "00-01"), (3, 4), scores)
    ]
    schema = "ssid long, school_year string, grade int, school_name string, scale_score double"

    result_df = state_tests.compute_growth_percentiles(
        {"math": make_df(spark, schema, rows)}
    )

    assert collect_sorted(result_df, "school_name", "mean_growth_percentile") == [
        ("Mesa", 75),
        ("Moab", 37.5),
    ]


def test_shared_act_id_links_two_students_into_one_group(spark):
    links = [("local:1", 71), ("local:2", 72), ("act:9", 71), ("act:9", 72)]
    links += [("local:3", 73), ("local:4", None), (None, 75)]

    groups_df = identities.group_linked_ids(
        make_df(spark, "id string, ssid long", links)
    )

    assert collect_sorted(groups_df.drop("id_kind", "id_value").distinct()) == [
        ("act:9", 5, True),
        ("local:3", 2, False),
        ("local:4", 1, False),
        ("ssid:75", 1, False),
    ]
