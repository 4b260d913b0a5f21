"""Test streaming jobs with a restart per delivery and micro-batch replay. All data is synthetic."""

from datetime import date, datetime
from pathlib import Path

import pytest

from rollbook import cli
from rollbook.operators import portions
from rollbook.plans.jobs import (
    backfill_attendance,
    load_attendance_daily,
    load_students,
)
from rollbook.sources import extracts
from rollbook.streaming import attendance, scores, students
from rollbook.streaming.deliveries import read_extract_stream
from rollbook.warehouse import tables
from tests.support import make_df, land, collect_sorted, written_plans


class StreamHarness:
    """Runs a file-source stream over a directory that the test writes input rows to."""

    def __init__(self, spark, base_dir, extract, build_writer):
        self._inbox = base_dir / "inbox"
        self._checkpoint = base_dir / "checkpoint"
        self._inbox.mkdir()
        self._extract = extract
        writer = build_writer(
            read_extract_stream(spark, str(self._inbox), extract), str(self._checkpoint)
        )
        self._writer = writer.trigger(availableNow=True)
        self._deliveries = 0

    def deliver(self, *rows: dict) -> None:
        delivery_dir = self._inbox / str(self._deliveries)
        delivery_dir.mkdir()
        land(delivery_dir, self._extract, rows)
        self._deliveries += 1
        self._writer.start().awaitTermination()

    def replay_last(self) -> None:
        """Replay the last micro-batch, simulating a crash between write and checkpoint commit."""
        for commit_file in (self._checkpoint / "commits").glob(
            f"*{self._deliveries - 1}*"
        ):
            commit_file.unlink()
        self._writer.start().awaitTermination()


@pytest.fixture
def stream(spark, tmp_path, warehouse):
    def make_harness(extract, stream_job, **options) -> StreamHarness:
        def build_writer(stream_df, checkpoint):
            return stream_job(
                stream_df, warehouse=warehouse, checkpoint=checkpoint, **options
            )

        return StreamHarness(spark, tmp_path, extract, build_writer)

    return make_harness


def make_attendance_mark(day: int, **overrides) -> dict:
    timestamp = datetime(2026, 3, day)
    defaults = {
        "suniq": 1,
        "ddate": timestamp,
        "entered_at": timestamp,
        "school_year": 2026,
        "trkuniq": 5,
    }
    return defaults | overrides


def test_late_marks_update_daily_attendance_across_school_years(stream, warehouse):
    marks_stream = stream(extracts.MARKS, attendance.follow_daily_attendance)
    invalid_marks = (
        make_attendance_mark(2, suniq=None),
        make_attendance_mark(4, school_year=2020),
    )

    marks_stream.deliver(
        make_attendance_mark(2, school_year=2025, termnum=3),
        make_attendance_mark(3, termnum=40_000),
    )
    marks_stream.deliver(
        make_attendance_mark(2, inclass=0),
        make_attendance_mark(2, inclass=0),
        make_attendance_mark(3, termnum=1),
        *invalid_marks,
    )
    marks_stream.replay_last()

    daily_df = warehouse.read(tables.ATTENDANCE)
    actual = collect_sorted(
        daily_df, "date", "school_year", "term", "periods", "absences"
    )
    assert actual == [
        (date(2026, 3, 2), 2026, 3, 3, 2),
        (date(2026, 3, 3), 2026, None, 2, 0),
    ]


def test_micro_batch_reads_and_rewrites_only_its_date_partition(stream, warehouse):
    marks_stream = stream(extracts.MARKS, attendance.follow_daily_attendance)
    marks_stream.deliver(
        make_attendance_mark(2),
        make_attendance_mark(3),
        make_attendance_mark(4, school_year=2025),
    )
    table = warehouse.folder(tables.ATTENDANCE)
    partitions_before = set(table.current().folders)
    other_partitions = {
        partition
        for partition in partitions_before
        if not partition.endswith("=2026-03-02")
    }
    # Corrupt the other partitions' files so that any attempt to read them fails.
    for file in (
        file
        for partition in other_partitions
        for file in Path(table.data, partition).glob("part-*")
    ):
        file.write_text("unreadable")

    marks_stream.deliver(make_attendance_mark(2))

    partitions_after = set(table.current().folders)
    assert (
        len(other_partitions) == 2
        and partitions_before & partitions_after == other_partitions
        and len(partitions_after) == 3
    )
    assert collect_sorted(
        table.scan(table.current(), [*partitions_after - other_partitions]), "periods"
    ) == [(2,)]


def test_marks_merge_into_large_date_partition_in_one_shuffle(
    stream, warehouse, monkeypatch
):
    monkeypatch.setattr(portions, "MOST_ROWS", 10)
    marks_stream = stream(extracts.MARKS, attendance.follow_daily_attendance)
    marks_stream.deliver(*(make_attendance_mark(2, suniq=n) for n in range(30)))

    with written_plans() as plans:
        marks_stream.deliver(
            *(
                make_attendance_mark(2, suniq=n, ddate=datetime(2026, 3, 2, 9))
                for n in range(20, 40)
            )
        )

    assert [plan.count("Exchange") for plan in plans] == [1]
    daily_df = warehouse.read(tables.ATTENDANCE)
    assert collect_sorted(daily_df, "local_id", "periods") == [
        (n, 1 + (20 <= n < 30)) for n in range(40)
    ]
    assert len(daily_df.inputFiles()) > 1


def test_stream_accepts_future_years_and_hides_internal_columns(stream, warehouse):
    stream(extracts.MARKS, attendance.follow_daily_attendance).deliver(
        make_attendance_mark(2, school_year=2027)
    )

    daily_df = warehouse.read(tables.ATTENDANCE)
    assert daily_df.dtypes == list(tables.ATTENDANCE.columns.items())
    assert collect_sorted(daily_df, "school_year") == [(2027,)]


def test_switching_dimension_from_stream_to_batch_rewrites_no_files(
    spark, tmp_path, stream, warehouse
):
    base_row = {"exported_at": datetime(2026, 1, 1), "school_id": "104", "ell": "Y"}
    exports_stream = stream(extracts.STUDENT_EXPORTS, students.follow_students)
    exports_stream.deliver(base_row | {"local_id": 1}, base_row | {"local_id": 2})
    files_before = warehouse.read(tables.STUDENTS).inputFiles()

    assert cli.main(["retire", "students", "--warehouse", warehouse.root]) == 0

    assert warehouse.read(tables.STUDENTS).inputFiles() == files_before
    land(tmp_path, extracts.STUDENT_EXPORTS, [base_row | {"local_id": 2, "ell": None}])
    students_df = load_students(spark, str(tmp_path), warehouse.root)
    assert collect_sorted(students_df, "local_id", "ell") == [(1, "Y"), (2, None)]


def test_alert_fires_on_third_unexcused_day_and_late_marks_backdate_it(
    stream, warehouse
):
    marks_stream = stream(extracts.MARKS, attendance.follow_absence_alerts)

    def deliver_and_collect_alerts(*days):
        marks_stream.deliver(
            *(make_attendance_mark(day, unexcused_absence_flag=True) for day in days),
            make_attendance_mark(1),
        )
        return collect_sorted(
            warehouse.read(attendance.ABSENCE_ALERTS), "alert_date", "unexcused_days"
        )

    assert deliver_and_collect_alerts(9, 9, 20) == []
    assert deliver_and_collect_alerts(10) == [(date(2026, 3, 20), 3)]
    assert deliver_and_collect_alerts(2, 20) == [(date(2026, 3, 10), 4)]


def test_redelivered_marks_are_deduplicated(stream, warehouse):
    marks_stream = stream(extracts.MARKS, attendance.follow_late_marks)
    late_mark = make_attendance_mark(2, entered_at=datetime(2026, 3, 8, 23, 59))

    marks_stream.deliver(late_mark, late_mark, make_attendance_mark(9))
    marks_stream.deliver(
        late_mark, make_attendance_mark(3), make_attendance_mark(3, trkuniq=None)
    )
    marks_stream.replay_last()

    weekly_rows = collect_sorted(warehouse.read(attendance.LATE_MARKS))
    assert weekly_rows == [
        (5, date(2026, 3, 2), 2, 1, 6),
        (5, date(2026, 3, 9), 1, 0, 0),
    ]


def test_marks_are_deduplicated_and_written_in_one_shuffle(
    stream, warehouse, monkeypatch
):
    monkeypatch.setattr(portions, "MOST_ROWS", 10)
    marks_stream = stream(extracts.MARKS, attendance.follow_late_marks)
    marks_stream.deliver(*(make_attendance_mark(2, suniq=n or None) for n in range(30)))

    with written_plans() as plans:
        marks_stream.deliver(
            *(make_attendance_mark(2, suniq=n or None) for n in range(0, 60, 2))
        )

    assert plans[0].count("Exchange") == 1
    assert collect_sorted(warehouse.read(attendance.LATE_MARKS), "marks") == [(45,)]


def test_older_export_does_not_overwrite_newer_export(stream, warehouse):
    exports_stream = stream(extracts.STUDENT_EXPORTS, students.follow_students)
    new_row = {
        "exported_at": datetime(2026, 2, 1),
        "school_id": "704",
        "school_name": "New",
    }
    old_row = new_row | {
        "exported_at": datetime(2026, 1, 1),
        "school_name": "Old",
        "ell": "Y",
    }

    exports_stream.deliver(new_row | {"local_id": 1}, new_row | {"local_id": 2})
    exports_stream.deliver(
        old_row | {"local_id": 1}, new_row | {"local_id": 2, "school_id": "104"}
    )

    actual = collect_sorted(
        warehouse.read(tables.STUDENTS), "local_id", "school_id", "ell"
    )
    assert actual == [(1, 704, None), (2, 104, None)]
    assert collect_sorted(warehouse.read(tables.SCHOOLS), "school_name") == [
        ("New",),
        ("New",),
    ]


def test_median_spans_micro_batches_and_is_retracted_on_conflict(
    spark, stream, warehouse
):
    aliases_df = make_df(
        spark, "alias_name string, canonical_name string", [("Mesa Elem", "Mesa")]
    )
    probes_stream = stream(
        extracts.PROBES, scores.follow_monitoring, aliases=aliases_df
    )

    def make_probe(row_id, ssid, score, **overrides):
        key = {"ssid": ssid, "school_year": "2025-2026", "assessment_date": "3/2/2026"}
        attributes = {
            "measure": "PSF",
            "school_name": "Mesa",
            "monitor_level": str(row_id),
        }
        return key | attributes | {"row_id": row_id, "score": score} | overrides

    probes_stream.deliver(
        make_probe(5, "1", "1"), make_probe(6, "1", "2"), make_probe(7, "2", "9")
    )
    probes_stream.deliver(
        make_probe(3, "1", "90", school_name="Mesa Elem"),
        make_probe(4, "2", "9", grade="K"),
    )
    probes_stream.replay_last()

    monitoring_df = warehouse.read(tables.MONITORING)
    assert collect_sorted(monitoring_df, "ssid", "score", "monitor_level") == [
        (1, 2, 3)
    ]
    conflicts_df = warehouse.read(scores.MONITORING_CONFLICTS)
    assert collect_sorted(conflicts_df, "ssid", "grade") == [(2, None), (2, "K")]


def test_incoming_probe_keys_are_not_broadcast(spark, stream, warehouse):
    aliases_df = make_df(spark, "alias_name string, canonical_name string", [])
    probes_stream = stream(
        extracts.PROBES, scores.follow_monitoring, aliases=aliases_df
    )
    probe = {"ssid": "1", "school_year": "2025-2026", "assessment_date": "3/2/2026"}
    probe |= {"measure": "PSF", "school_name": "Mesa"}
    probes_stream.deliver(probe | {"score": "2"})

    with written_plans() as plans:
        probes_stream.deliver(probe | {"score": "6"})

    stored_scan_plans = [plan for plan in plans if "load#" in plan]
    assert stored_scan_plans and not [
        plan for plan in stored_scan_plans if "Broadcast" in plan
    ]
    assert collect_sorted(warehouse.read(tables.MONITORING), "score") == [(4,)]


def test_cohort_change_recomputes_ranks_in_both_cohorts(stream, warehouse):
    sheets_stream = stream(extracts.FLUENCY_SHEETS, scores.follow_fluency_ranks)

    def make_sheet_row(row_id, local_id, grade, score):
        common_values = {
            "workbook_year": "25-26",
            "tab_name": "BOY",
            "descriptive_term": "Average",
        }
        student = {
            "row_id": row_id,
            "local_id": local_id,
            "school_name": "Mesa",
            "grade": grade,
        }
        return common_values | student | {"index_score": score}

    sheets_stream.deliver(
        make_sheet_row(5, "1", "7", "120"),
        make_sheet_row(6, "2", "7", "100"),
        make_sheet_row(7, "3", "8", "90"),
    )
    sheets_stream.deliver(
        make_sheet_row(1, "1", "8", "110"),
        make_sheet_row(9, "2", "9", "50"),
        make_sheet_row(8, "4", None, "70"),
    )

    ranks = collect_sorted(
        warehouse.read(tables.TOSCRF), "local_id", "grade", "class_rank"
    )
    assert ranks == [(1, "8", 1), (2, "7", 1), (3, "8", 2), (4, None, None)]


def test_cli_resumes_stream_then_compacts_and_expires_files(
    tmp_path, warehouse, capsys
):
    warehouse_args = ["--warehouse", warehouse.root]
    for delivery in ("monday", "tuesday"):
        delivery_dir = tmp_path / "attendance_periods.parquet" / delivery
        delivery_dir.mkdir(parents=True)
        land(delivery_dir, extracts.MARKS, [make_attendance_mark(2)])
        assert (
            cli.main(
                ["follow", "attendance", "--input", str(tmp_path), *warehouse_args]
            )
            == 0
        )

    assert (
        cli.main(
            [
                "tidy",
                *warehouse_args,
                "--keep-hours",
                "0",
                "--compact",
                tables.ATTENDANCE.name,
            ]
        )
        == 0
    )

    daily_df = warehouse.read(tables.ATTENDANCE)
    expired_paths = capsys.readouterr().out.split()
    assert collect_sorted(daily_df, "periods") == [(2,)] and len(expired_paths) == 2
    assert not any(
        Path(expired_path).name in path
        for expired_path in expired_paths
        for path in daily_df.inputFiles()
    )
