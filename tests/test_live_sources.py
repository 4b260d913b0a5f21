"""Tests for the nightly refresh using raw vendor files and native SIS column names.

All names and scores are synthetic test data.
"""

import csv
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from rollbook.errors import InvalidBatchError, SourceError
from rollbook.plans.jobs import offer_student_exports
from rollbook.plans.loads import Loader
from rollbook.quality import jobs as quality
from rollbook.settings import Settings
from rollbook.sources import extracts, headings
from rollbook.sources.live import LiveSources
from rollbook.sources.opening import open_sources
from rollbook.warehouse import staging, tables
from tests.support import create_embedded_database, make_df, collect_sorted


def write(path: Path, rows: list[dict], extra_columns=(), preamble: str = "") -> None:
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="") as file:
        file.write(preamble)
        header = dict.fromkeys(
            [*(column for row in rows for column in row), *extra_columns]
        )
        writer = csv.DictWriter(file, header)
        writer.writeheader()
        writer.writerows(rows)


def make_screening_row(**cells) -> dict:
    defaults = {
        "Student State ID": 71,
        "School Year": "2025-2026",
        "Student Grade Level": 3,
    }
    return {**defaults, "School Name": "Mesa Elem", **cells}


def write_exports(export_dir: Path) -> None:
    student = {
        "Student ID": "1.0",
        "SSID": 71,
        "School Name": "Mesa",
        "Locker No.": "12",
    }
    student |= {"Student Legal First Name": " Ana ", "Student Legal Last Name": "Lee"}
    student_rows = [student | {"School Code": code} for code in (704, 104)]
    write(
        export_dir / "students/2026-01-15.csv",
        student_rows[:1],
        headings.STUDENTS.values(),
    )
    write(
        export_dir / "students/2026-05-20.csv", student_rows, headings.STUDENTS.values()
    )
    write(
        export_dir / "school_aliases.csv",
        [{"alias_name": "Mesa Elem", "canonical_name": "Mesa"}],
    )

    scores = {"Benchmark Period": "End", "NWF CLS Score": 40, "NWF Date": "5/4/2026"}
    scores |= {"C&A National Percentile": 55, "Reading Composite Score": 300}
    write(
        export_dir / "acadience/export/1.csv",
        [make_screening_row(**scores)],
        headings.BENCHMARKS.values(),
    )
    probe = {
        "Date": "2026-02-03",
        "Subject": "reading",
        "Score Type": "PSF",
        "Monitor Level": "NA",
    }
    probes = [
        make_screening_row(**probe, Score=10),
        make_screening_row(**probe | {"Monitor Level": 2}, Score=11),
    ]
    write(export_dir / "acadience/monitoring.csv", probes)

    attempt = {"ACT ID": "007", "Test Date": "July 2025", "School Org Number": 9}
    duplicate_row = attempt | {"ACT STEM score": 30}
    unique_row = attempt | {"ACT ID": 8, "ACT STEM score": 20}
    roster = [duplicate_row, duplicate_row, unique_row]
    write(
        export_dir / "act/act_2026.csv",
        roster,
        headings.ROSTER.values(),
        "Roster\nToday\n\n",
    )
    write(export_dir / "act/crosswalk_2026.csv", [{"ID_StateAssign": 72, "ID_ACT": 7}])
    write(
        export_dir / "act/crosswalk_2025.csv",
        [{"ID_ACT": "7.0", "Name": "x", "ID_StateAssign": 71}],
    )

    ids = {"LocalStudentID": 1, "StatewideStudentID": 71}
    ids |= {"ActualGradeOfStudent": 9, "ReportingSchoolNumber": 704}
    write(export_dir / "aspire_plus/22-23.csv", [{"ELAScaleScore": 200, **ids}])
    write(
        export_dir / "aspire_plus/23-24.csv",
        [{**ids, "MathPredictedACTScoreRangeLow": 17}],
    )

    rise_student = {"Student ID": 71, "Grade": 5, "Enrolled School": "Mesa"}
    ela = {
        "Summative: ELA Grade 5 Scale Score": 410,
        "Language Performance": "Above Standard",
    }
    write(export_dir / "rise/25-26/ela5.csv", [rise_student | ela])
    essay = {
        "Argument: Composition": 4,
        "Argument: Conventions": 2,
        "Informative: Composition": 3,
    }
    write(export_dir / "rise/25-26/writing5.csv", [rise_student | essay])
    (export_dir / "rise/25-26/ela5_draft.csv").write_bytes(b"\xff")

    fluency_row = {
        "ID": 1,
        "Index Score": 99,
        "Percentile Rank": "<1",
        "Descriptive Term": "#N/A",
    }
    cohort_columns = (
        headings.FLUENCY_SHEETS[name] for name in ("school_name", "grade")
    )
    write(export_dir / "toscrf/25-26/MOY.csv", [fluency_row, {"ID": 2}], cohort_columns)


def create_session_with_sis_database(spark: SparkSession) -> SparkSession:
    """Return a new session configured to read from a freshly seeded SIS database."""
    database = create_embedded_database(spark)

    def seed_table(extract: extracts.Extract, table: str, *rows: dict) -> None:
        column_map = headings.DATABASE_COLUMNS[extract]
        types = {
            column_map.get(n, n): dtype
            for n, dtype in extract.columns.items()
            if n != "row_id"
        }
        schema = ", ".join(f"{name} {dtype}" for name, dtype in types.items())
        database.append(
            make_df(spark, schema, [map(row.get, types) for row in rows]), table
        )

    teacher = {"TeacherLastName": "Ray", "TeacherFirstName": "Jo"}
    seed_table(
        extracts.HOMEROOMS,
        "homeroom_assignments",
        {"StudentID": 1, "schoolc": "104", **teacher},
    )
    enrollment = {"StudentID": 1, "schoolc": "104", "schyear": 2026}
    enrollments = [enrollment | {"Membership": Decimal(days)} for days in (90, 70)]
    seed_table(extracts.SPELLS, "spells", *enrollments, enrollment | {"schyear": 2025})
    attendance_row = {
        "suniq": 1,
        "ddate": datetime(2026, 2, 3, 23, 30),
        "SchoolYear": 2026,
    }
    attendance_row |= {"termnum": 3, "trkuniq": 55}
    attendance_rows = [attendance_row | {"inclass": status} for status in (0, 1, None)]
    seed_table(
        extracts.MARKS,
        "attendance_periods",
        *attendance_rows,
        attendance_row | {"SchoolYear": 2025},
    )
    wida_row = {
        "StudentID": 1,
        "Year": 2026,
        "Title": "Proficiency Level - Oral",
        "Score": "3.5",
    }
    other_test = {"StudentID": 2, "ShortTitle": "WIDA ACCESS "}
    seed_table(
        extracts.WIDA_SCORES,
        "scores",
        wida_row | {"ShortTitle": "WIDA ACCESS"},
        wida_row | other_test,
    )
    database.execute(
        spark,
        """CREATE VIEW wida_scores AS SELECT "StudentID", "Year", "Title", "Score",
           CAST("ShortTitle" AS VARCHAR(99)) AS "ShortTitle" FROM scores""",
    )
    per_year_subquery = '(SELECT * FROM spells WHERE "schyear" = {year}) one_year'
    session = spark.newSession()
    session.conf.set("spark.rollbook.source.url", database.url)
    session.conf.set("spark.rollbook.relation.enrollment_spells", per_year_subquery)
    return session


def test_raw_row_checks_read_vendor_files(spark, tmp_path):
    write_exports(tmp_path)
    rise_dir = tmp_path / "rise/25-26"
    export_dir = str(tmp_path)
    (rise_dir / "ela5_draft.csv").write_text((rise_dir / "ela5.csv").read_text())

    assert collect_sorted(quality.read_crosswalk_files(spark, export_dir)) == [
        ("7", 71, "crosswalk_2025.csv", 2, 2)
    ]
    assert collect_sorted(
        quality.dq_dropped_rows(create_session_with_sis_database(spark), export_dir)
    ) == [
        ("acadience_benchmarks", "passed", 1),
        ("acadience_monitoring", "passed", 2),
        ("aspire_plus_results", "passed", 2),
        ("attendance_periods", "passed", 4),
        ("rise_results", "passed", 3),
        ("sis_students", "passed", 3),
        ("toscrf_sheets", "no_term", 1),
        ("toscrf_sheets", "passed", 1),
        ("wida_scores", "other_test", 1),
        ("wida_scores", "passed", 1),
    ]


def test_control_totals_match_backfill_extract_counts(spark, tmp_path):
    sis = open_sources(
        create_session_with_sis_database(spark), str(tmp_path)
    ).student_system

    assert collect_sorted(sis.control_totals(Settings(first_year=2026))) == [
        ("attendance", 2026, 3, 1),
        ("enrollment", 2026, 2, 1),
        ("homeroom", 2026, 1, 1),
        ("wida", 2026, 1, 1),
    ]


@pytest.mark.parametrize(
    "load",
    [
        Loader.students,
        Loader.act,
        Loader.aspire_plus,
        Loader.rise,
        Loader.toscrf,
        Loader.wida,
    ],
)
def test_missing_source_data_raises(spark, tmp_path, warehouse, load):
    with pytest.raises(SourceError):
        load(Loader(LiveSources(spark, str(tmp_path)), warehouse))


def test_history_load_succeeds_without_files(spark, tmp_path, warehouse):
    Loader(LiveSources(spark, str(tmp_path)), warehouse).benchmark_history()

    assert collect_sorted(warehouse.log.read(), "status", "row_count") == [
        ("success", 0)
    ]


def test_history_load_allows_different_schemas_and_prefers_first_file_by_name(
    spark, tmp_path, warehouse
):
    row = make_screening_row(**{"Benchmark Period": "End"})
    history_dir = tmp_path / "acadience/history"
    write(history_dir / "b.csv", [row | {"FSF Score": 2}], headings.BENCHMARKS.values())
    write(history_dir / "a.csv", [{"FSF Score": 1} | row])

    Loader(LiveSources(spark, str(tmp_path)), warehouse).benchmark_history()

    assert collect_sorted(warehouse.read(tables.READING), "fsf_score") == [(1,)]
    assert warehouse.read(staging.BENCHMARK_SNAPSHOT).isEmpty()


def test_closing_sources_removes_temp_copies_and_keeps_exports(spark, tmp_path):
    write(tmp_path / "act/crosswalk_2026.csv", [{"ID_ACT": 7, "ID_StateAssign": 71}])

    with open_sources(spark, str(tmp_path)) as sources:
        temp_copy = Path(
            sources.act_crosswalks().inputFiles()[0].removeprefix("file://")
        )
        assert temp_copy.exists()

    assert not temp_copy.exists() and (tmp_path / "act/crosswalk_2026.csv").exists()


def test_duplicate_school_alias_raises(spark, tmp_path):
    aliases = [{"alias_name": "M", "canonical_name": name} for name in ("Mesa", "Moab")]
    write(tmp_path / "school_aliases.csv", aliases)

    with pytest.raises(InvalidBatchError, match="repeated key"):
        LiveSources(spark, str(tmp_path)).school_aliases()


def test_malformed_student_exports_are_rejected_and_valid_exports_load(
    spark, tmp_path, warehouse
):
    trailing_lines = {
        1: "9\n",
        2: "9" + "," * len(headings.STUDENTS) + "\n",
        3: '9,"open\n',
        4: "",
    }
    for month, trailing_line in trailing_lines.items():
        path = tmp_path / f"students/2026-0{month}-01.csv"
        write(path, [{"Student ID": month}], headings.STUDENTS.values())
        path.write_text(path.read_text() + trailing_line)

    ingest_results_df = offer_student_exports(spark, str(tmp_path), warehouse.root)

    assert collect_sorted(ingest_results_df) == [
        (datetime(2026, 1, 1), 2, 1, 0, None, "success", 2, 2),
        (datetime(2026, 2, 1), 2, 0, 1, 2, "failure", 2, 2),
        (datetime(2026, 3, 1), 0, 0, 0, None, "failure", 2, 2),
        (datetime(2026, 4, 1), 1, 0, 0, None, "success", 3, 3),
    ]
    assert collect_sorted(
        warehouse.log.read().filter("status = 'failure'"), "error_message"
    ) == [
        ("SourceError: more cells than its header in row 2 of 2026-02-01.csv",),
        ("SourceError: unclosed quote in 2026-03-01.csv",),
    ]
