"""Test reports on small synthetic datasets against hand-calculated expected values."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from rollbook.quality import jobs as quality
from rollbook.reports import jobs
from rollbook.sources import extracts
from rollbook.warehouse import tables
from tests.support import assert_same_rows, make_df, land

SPAN, LABEL = "2025-2026", "25-26"
JANUARY, MARCH, MAY = (datetime(2026, month, 1) for month in (1, 3, 5))


class FakeWarehouse:
    """In-memory warehouse holding only the rows a test inserts. Omitted columns are null."""

    def __init__(self, spark):
        self._spark, self._rows = spark, {}

    def put(self, table, names, *rows, **common_values):
        records = (
            common_values | dict(zip(names.split(), row, strict=True)) for row in rows
        )
        self._rows.setdefault(table, []).extend(records)

    def read(self, table):
        schema = ", ".join(
            f"{name} {sql_type}" for name, sql_type in table.columns.items()
        )
        rows = (map(row.get, table.columns) for row in self._rows.get(table, []))
        return make_df(self._spark, schema, rows)

    def expect(self, report, *rows):
        assert_same_rows(map(tuple, report(self._spark, "anywhere").collect()), rows)


@pytest.fixture
def stored(spark, monkeypatch):
    warehouse = FakeWarehouse(spark)
    monkeypatch.setattr(jobs, "open_tables", lambda *args, **kwargs: warehouse)
    return warehouse


def march_date(day):
    return date(2026, 3, day)


def test_proficiency_by_subgroup(stored):
    students = [
        (1, 70, "SLD", "A"),
        (2, 70, " ", None),
        (3, 71, None, "A"),
        (4, 72, None, "B"),
    ]
    students += [(5, None, None, "B"), (6, 73, None, "B")]
    stored.put(
        tables.STUDENTS,
        "local_id ssid iep_disability race",
        *students,
        school_id=9,
        is_active=True,
    )
    membership_days = [
        (1, 90),
        (1, 70),
        (2, 160),
        (3, 180),
        (4, 159),
        (5, 180),
        (6, 180),
    ]
    enrollments = ((local_id, Decimal(count)) for local_id, count in membership_days)
    stored.put(
        tables.ENROLLMENT,
        "local_id membership",
        *enrollments,
        school_code="9",
        school_year=2026,
    )
    levels = [(70, 2), (70, 3), (71, 2), (72, 4), (73, None)]
    stored.put(tables.RISE_MATH, "ssid performance", *levels, school_year=LABEL)
    stored.put(tables.RISE_MATH, "ssid performance", (71, 4), school_year="24-25")

    stored.expect(
        jobs.proficiency_by_subgroup,
        (9, 2026, "math", "all", 3, 2, 2 / 3),
        (9, 2026, "math", "iep", 1, 1, 1.0),
        (9, 2026, "math", "race:A", 2, 1, 0.5),
    )


def test_project_enrollment(stored):
    columns = "local_id school_year school_code grade"
    promoted = [
        (1, 2025, "9", 3),
        (1, 2026, "09", 4),
        (2, 2025, "9", 3),
        (2, 2026, "8", 4),
    ]
    withdrawn = [(3, 2021, "9", 3)]
    reenrolled = [(4, 2023, "9", 3), (4, 2026, "9", 4)]
    entrants = [
        (5, 2026, "9", 3),
        (5, 2026, "9", 3),
        (6, 2026, "9", 3),
        (6, 2026, "10", 1),
    ]
    stored.put(
        tables.ENROLLMENT,
        columns,
        *promoted,
        *withdrawn,
        *reenrolled,
        *entrants,
        entry_date=march_date(2),
    )
    stored.put(
        tables.ENROLLMENT,
        columns,
        (5, 2026, "7", 3),
        (7, 2026, "x", 3),
        entry_date=march_date(1),
    )
    for flag in ("is_projected", "is_part_time"):
        stored.put(
            tables.ENROLLMENT,
            columns,
            (6, 2026, "7", 3),
            entry_date=march_date(9),
            **{flag: True},
        )

    stored.expect(
        jobs.project_enrollment,
        (8, 4, 1, 0.5, 0.0, 0.5),
        (9, 3, 2, 0.0, 1.0, 1.0),
        (9, 4, 2, 0.5, 0.2, 0.7),
    )


def test_rise_participation(stored):
    enrollments = [
        (1, 70, 3, True),
        (1, 70, 3, True),
        (2, 70, 4, True),
        (3, None, 4, True),
    ]
    enrollments += [(4, 70, 9, True), (5, 70, 4, False), (None, 70, 4, True)]
    columns = "local_id ssid grade enrolled_160_days"
    stored.put(
        tables.ENROLLMENT, columns, *enrollments, school_code="09", school_year=2026
    )
    stored.put(
        tables.RISE_ELA, "ssid scale_score", (70, 400), (70, 410), school_year=LABEL
    )
    stored.put(tables.RISE_MATH, "ssid scale_score", (70, None), school_year=LABEL)
    stored.put(tables.RISE_SCIENCE, "ssid scale_score", (70, 800), school_year=LABEL)

    stored.expect(
        jobs.rise_participation,
        ("09", 2026, "ela", 3, 2, 2 / 3),
        ("09", 2026, "math", 3, 0, 0.0),
        ("09", 2026, "science", 2, 1, 0.5),
    )


def test_rise_weakest_strands(stored):
    columns = "school_name language_performance listening_comprehension_performance"
    results = [
        ("Mesa", 1, 2, 1),
        ("Mesa", 3, 1, None),
        ("Moab", None, 2, None),
        (None, 1, 1, 1),
    ]
    stored.put(
        tables.RISE_ELA,
        f"{columns} reading_literature_performance",
        *results,
        school_year=LABEL,
        grade=5,
    )

    stored.expect(
        jobs.rise_weakest_strands,
        ("ela", LABEL, "Mesa", 5, 1, "reading_literature", 1, 1, 1.0),
        ("ela", LABEL, "Mesa", 5, 2, "language", 2, 1, 0.5),
        ("ela", LABEL, "Moab", 5, 1, "listening_comprehension", 1, 0, 0.0),
    )


def test_student_year_profile(stored):
    stored.put(tables.STUDENTS, "local_id ssid", (1, 70), (2, 70), (3, None), (4, 71))
    enrollments = [
        (1, Decimal(80)),
        (1, Decimal(80)),
        (2, None),
        (3, Decimal(5)),
        (9, Decimal(1)),
    ]
    stored.put(tables.ENROLLMENT, "local_id membership", *enrollments, school_year=2026)
    daily_attendance = [(2026, 4, 1), (2026, 2, 2), (2025, 4, 4)]
    stored.put(
        tables.ATTENDANCE, "school_year periods absences", *daily_attendance, local_id=1
    )
    stored.put(
        tables.WIDA, "local_id school_year overall", (1, LABEL, 3.5), (2, "24-25", 2)
    )
    stored.put(
        tables.ASPIRE_PLUS,
        "local_id composite_scale_score",
        (3, 200),
        school_year=LABEL,
    )
    stored.put(
        tables.RISE_ELA, "ssid scale_score", (70, 400), (70, 410), school_year=LABEL
    )
    stored.put(
        tables.ACT,
        "ssid composite_score",
        (70, 22),
        (70, None),
        (None, 30),
        school_year=LABEL,
    )

    stored.expect(
        jobs.student_year_profile,
        (1, 2026, 70, 160, 6, 3, 3.5, None, 410.0, None, 22),
        (2, 2026, 70, None, None, None, None, None, 410.0, None, 22),
        (3, 2026, None, 5, None, None, None, 200.0, None, None, None),
    )


def test_homeroom_summary(stored):
    homerooms = [
        (1, 70, "Ray"),
        (2, 70, "Ray"),
        (3, 71, "Ray"),
        (4, None, "Oh"),
        (5, 70, None),
    ]
    stored.put(
        tables.HOMEROOM,
        "local_id ssid homeroom_teacher",
        *homerooms,
        school_id=9,
        school_year=2026,
    )
    stored.put(
        tables.ATTENDANCE,
        "local_id periods absences",
        (1, 6, 0),
        (2, 2, 2),
        school_year=2026,
    )
    columns = "ssid benchmark_period reading_composite_score reading_composite_quartile"
    scores = [(70, "Beginning", 50, 4), (70, "Middle", 100, 1), (70, "End", None, None)]
    stored.put(
        tables.READING,
        columns,
        *scores,
        (71, "End", 400, 4),
        (71, "Summer", 9, 1),
        school_year=SPAN,
    )

    stored.expect(
        jobs.homeroom_summary,
        (9, "Oh", 1, None, 0, 0, None),
        (9, "Ray", 3, 0.25, 3, 2, 200.0),
    )


def test_attendance_trend(stored):
    daily_attendance = [
        (5, march_date(1), 4, 4),
        (5, march_date(1), 4, 0),
        (5, march_date(14), 2, 0),
        (5, march_date(15), 2, 1),
    ]
    stored.put(
        tables.ATTENDANCE,
        "school_id date periods absences",
        *daily_attendance,
        (None, march_date(1), 4, 4),
        school_year=2026,
    )

    stored.expect(
        jobs.attendance_trend,
        (5, 2026, march_date(1), 2, 8, 4, 0.5, 0.5, 0.5),
        (5, 2026, march_date(14), 1, 2, 0, 1.0, 0.6, 0.6),
        (5, 2026, march_date(15), 1, 2, 1, 0.5, 0.75, 7 / 12),
    )


def test_act_prediction_error(stored):
    columns = "ssid composite_predicted_act composite_predicted_act_low composite_predicted_act_high"
    predictions = [
        (70, 20, 18, 24),
        (70, 26, None, 28),
        (71, 20, 1, 36),
        (None, 20, 1, 36),
    ]
    stored.put(
        tables.ASPIRE_PLUS,
        columns,
        *predictions,
        school_year="23-24",
        school_number=9,
        grade=10,
    )
    act_scores = [
        (70, "24-25", 24),
        (70, LABEL, 21),
        (70, "23-24", 36),
        (71, "23-24", 20),
        (71, LABEL, None),
    ]
    stored.put(tables.ACT, "ssid school_year composite_score", *act_scores)

    stored.expect(jobs.act_prediction_error, ("23-24", 9, 10, 2, 1.0, 3.0, 1))


def test_wida_yearly_growth(stored):
    levels = [
        ("22-23", 2.0, 3.0, 1.5, 1.5),
        ("23-24", None, 1.0, 1.0, 1.0),
        (LABEL, 3.5, None, None, None),
    ]
    stored.put(
        tables.WIDA,
        "school_year overall listening speaking reading",
        *levels,
        local_id=1,
    )

    stored.expect(
        jobs.wida_yearly_growth,
        (1, "22-23", 1, 2.0, None, None, None, "speaking"),
        (1, LABEL, 2, 3.5, "22-23", 2.0, 1.5, None),
    )


def test_benchmark_quartile_moves(stored):
    columns = "ssid school_name reading_composite_score reading_composite_quartile"
    fall_scores = [
        (70, "Moab", 100, 1),
        (71, "Mesa", 110, 1),
        (72, "Mesa", 90, None),
        (73, "Mesa", 90, 1),
    ]
    spring_scores = [(70, "Mesa", 200, 3), (71, "Mesa", 190, 3), (72, "Mesa", 300, 4)]
    stored.put(
        tables.READING,
        columns,
        *fall_scores,
        school_year=SPAN,
        benchmark_period="Beginning",
    )
    stored.put(
        tables.READING,
        columns,
        *spring_scores,
        school_year=SPAN,
        benchmark_period="End",
    )
    stored.put(
        tables.READING,
        columns,
        (73, "Mesa", 150, 2),
        school_year=SPAN,
        benchmark_period="end",
    )

    stored.expect(jobs.benchmark_quartile_moves, (SPAN, "Mesa", 1, 3, 2, 90.0))


def test_benchmark_status_rates(stored):
    statuses = [
        ("Mesa", "At Benchmark"),
        ("Mesa", "Well Below Benchmark"),
        ("Mesa", None),
    ]
    statuses += [
        ("Moab", "Above Benchmark"),
        ("Moab", "at benchmark"),
        ("Page", "At Benchmark "),
    ]
    stored.put(
        tables.MATH,
        "school_name ca_status",
        *statuses,
        school_year=SPAN,
        benchmark_period="End",
    )

    stored.expect(
        jobs.benchmark_status_rates,
        ("math", "ca", SPAN, "End", None, None, 3, 1, 0, 1, 1, 2 / 3),
        ("math", "ca", SPAN, "End", None, "Mesa", 2, 1, 0, 1, 0, 0.5),
        ("math", "ca", SPAN, "End", None, "Moab", 1, 0, 0, 0, 1, 1.0),
    )


def test_progress_chart_lines(stored):
    students = [(1, "Lee", "Ana"), (2, "Lee", "Ana"), (3, "Ito", None)]
    stored.put(
        tables.STUDENTS, "local_id display_last display_first", *students, ssid=70
    )
    points = [
        (SPAN, march_date(9), None),
        (SPAN, march_date(9), 12),
        (SPAN, march_date(1), 30),
        (SPAN, march_date(1), 30),
    ]
    points += [(SPAN, None, 99), ("2024-2025", march_date(2), 5)]
    stored.put(tables.READING, "school_year fsf_date fsf_score", *points, ssid=70)
    probe = {"school_year": SPAN, "subject": "math", "measure": "NIF"}
    stored.put(
        tables.MONITORING,
        "ssid assessment_date score",
        (71, march_date(3), None),
        **probe,
    )

    expected_line = (
        "FSF",
        "Benchmark",
        [march_date(1), march_date(9), march_date(9)],
        [30.0, 12.0, None],
        12.0,
    )
    stored.expect(
        jobs.progress_chart_lines,
        ("math", 71, None, "NIF", "Progress Monitoring", [march_date(3)], [None], None),
        ("reading", 70, None, *expected_line),
        ("reading", 70, "Lee, Ana", *expected_line),
    )


def test_monitoring_since_benchmark(stored):
    benchmarks = [(march_date(5), 20), (march_date(5), 25), (march_date(8), None)]
    stored.put(
        tables.READING, "psf_date psf_score", *benchmarks, ssid=70, school_year=SPAN
    )
    probes = [
        (march_date(4), "reading", 18),
        (march_date(5), "reading", 22),
        (march_date(9), "reading", None),
    ]
    probes.append((march_date(10), "Reading", 40))
    stored.put(
        tables.MONITORING,
        "assessment_date subject score",
        *probes,
        ssid=70,
        school_year=SPAN,
        measure="PSF",
    )

    stored.expect(
        jobs.monitoring_since_benchmark,
        (70, SPAN, march_date(4), "PSF", 18, None, None, None),
        (70, SPAN, march_date(5), "PSF", 22, march_date(5), 25.0, -3.0),
        (70, SPAN, march_date(9), "PSF", None, march_date(5), 25.0, None),
    )


def test_students_missing_monitoring(stored):
    benchmarks = [
        (70, "Middle", 1),
        (71, "Middle", 1),
        (72, "Middle", 1),
        (73, "Middle", 2),
        (74, "End", 1),
    ]
    common_values = {
        "school_year": SPAN,
        "reading_composite_score": 9,
        "reading_composite_date": march_date(1),
    }
    stored.put(
        tables.READING,
        "ssid benchmark_period reading_composite_quartile",
        *benchmarks,
        **common_values,
    )
    probes = [
        (70, march_date(31), "reading"),
        (71, date(2026, 4, 1), "reading"),
        (72, march_date(1), "reading"),
    ]
    stored.put(
        tables.MONITORING,
        "ssid assessment_date subject",
        *probes,
        (72, march_date(2), "math"),
    )

    stored.expect(
        jobs.students_missing_monitoring,
        (71, SPAN, "Middle", None, None, 9.0, march_date(1), date(2026, 4, 1)),
        (72, SPAN, "Middle", None, None, 9.0, march_date(1), None),
    )


def test_early_warning_roster(stored):
    students = [(1, 70, True), (2, 70, True), (3, None, True), (4, 70, False)]
    stored.put(
        tables.STUDENTS, "local_id ssid is_active", *students, school_id=9, grade=6
    )
    stored.put(
        tables.ATTENDANCE,
        "local_id periods",
        (1, 10),
        (2, 11),
        (4, 1),
        school_year=2026,
        absences=1,
    )
    enrollments = [(2, "9"), (2, "09"), (3, "8"), (3, "9")]
    enrollment_period = {
        "school_year": 2026,
        "entry_date": march_date(1),
        "exit_date": march_date(20),
    }
    stored.put(
        tables.ENROLLMENT, "local_id school_code", *enrollments, **enrollment_period
    )
    fluency = [(2, "BOY", 1), (2, "MOY", 2), (3, "MOY", 1)]
    stored.put(
        tables.TOSCRF,
        "local_id assessment_window quartile",
        *fluency,
        school_year=LABEL,
        index_score=80,
    )
    columns = "ssid benchmark_period reading_composite_score reading_composite_quartile"
    stored.put(tables.READING, columns, (70, "End", 50, 1), school_year=SPAN)

    stored.expect(
        jobs.early_warning_roster,
        (1, 9, 6, ["chronic_absence", "low_benchmark"]),
        (3, 9, 6, ["changed_school", "low_fluency"]),
    )


def test_student_change_history(spark, tmp_path):
    export_rows = [
        (1, JANUARY, "9", None),
        (1, MARCH, "9", None),
        (1, MARCH, "12", "Y"),
        (1, MAY, "9", "Y"),
    ]
    export_rows += [(2, JANUARY, None, "NA"), (2, MAY, None, None)]
    columns = "local_id", "exported_at", "school_id", "ell"
    land(
        tmp_path,
        extracts.STUDENT_EXPORTS,
        (dict(zip(columns, row)) for row in export_rows),
    )

    assert_same_rows(
        map(tuple, jobs.student_change_history(spark, str(tmp_path)).collect()),
        [
            (1, 1, JANUARY, MAY, 9, None, True, None, None),
            (1, 2, MAY, None, 9, None, True, None, "Y"),
            (2, 1, JANUARY, None, None, None, True, None, None),
        ],
    )


def test_silent_leavers(spark, tmp_path):
    export_rows = [
        (1, JANUARY, None),
        (1, MAY, None),
        (2, JANUARY, "W1"),
        (2, MARCH, None),
        (3, MARCH, "W1"),
    ]
    columns = "local_id", "exported_at", "exit_code"
    rows = (
        dict(zip(columns, row), ssid="70")
        for row in [*export_rows, (None, JANUARY, None)]
    )
    land(tmp_path, extracts.STUDENT_EXPORTS, rows)

    actual = quality.dq_silent_leavers(spark, str(tmp_path)).collect()

    assert actual == [(2, 70, None, None, MARCH)]


def test_match_sheet_rows_by_name(spark, tmp_path):
    student_names = [
        (1, "Peña", "Anabel", "Ana"),
        (2, "Ito", "Kai", None),
        (3, "Ito", "Kai", "Kai"),
    ]
    columns, birth_date = (
        "local_id",
        "legal_last",
        "legal_first",
        "preferred_first",
    ), "2012-03-04"
    students = (
        dict(zip(columns, row), exported_at=MAY, date_of_birth=birth_date)
        for row in student_names
    )
    land(tmp_path, extracts.STUDENT_EXPORTS, students)
    entered_names = [
        ("?", " PEÑA\t", "ana"),
        (None, "Peña", "Anabel"),
        ("", "Pena", "Ana"),
        ("", "Ito", "Kai"),
    ]
    common_values = {"birthday": "3/4/2012", "descriptive_term": "Average"}
    columns = "local_id", "last_name", "first_name"
    sheet_rows = [
        common_values | dict(zip(columns, row))
        for row in [*entered_names, ("1", "Peña", "Ana")]
    ]
    land(
        tmp_path,
        extracts.FLUENCY_SHEETS,
        [*sheet_rows, sheet_rows[0] | {"descriptive_term": ""}],
    )

    actual = quality.match_sheet_rows_by_name(spark, str(tmp_path)).collect()

    assert sorted(actual) == [(1, 1, 1), (2, 1, 1), (3, 0, None), (4, 2, None)]
