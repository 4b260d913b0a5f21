"""Tests for load side effects and rerun behavior. All rows are synthetic."""

from datetime import datetime
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from rollbook.errors import InvalidBatchError, KeyConflictError, SourceError
from rollbook.plans.loads import Loader
from rollbook.settings import Settings
from rollbook.sources import extracts
from rollbook.sources.landed import LandedSources
from rollbook.warehouse import staging, tables
from rollbook.warehouse.views import publish_views, build_students_accountability_view
from tests.support import land, collect_sorted, work_done, written_plans


@pytest.fixture
def loader(spark, tmp_path, warehouse):
    """Return a factory that writes an extract to a new landing directory and builds its Loader."""

    def make_loader(extract, *rows, **settings) -> Loader:
        landing_dir = tmp_path / f"delivery-{len(list(tmp_path.glob('delivery-*')))}"
        landing_dir.mkdir()
        land(landing_dir, extracts.SCHOOL_ALIASES, [])
        land(landing_dir, extract, rows)
        return Loader(
            LandedSources(spark, str(landing_dir)), warehouse, Settings(**settings)
        )

    return make_loader


def get_last_load_counts(warehouse) -> dict[str, int]:
    counts = warehouse.log.read().orderBy("started_at", ascending=False).first().counts
    return {name: count for name, count in counts.items() if count}


def test_student_load_appends_snapshots_and_retains_missing_students(
    spark, loader, warehouse
):
    publish_views(warehouse, [build_students_accountability_view()])
    first = {
        "exported_at": datetime(2026, 1, 1),
        "school_id": "104",
        "school_name": "Mesa",
    }
    second = first | {"exported_at": datetime(2026, 2, 1), "local_id": 1}
    initial_rows = (first | {"local_id": 1, "ell": "Y"}, first | {"local_id": 2})
    loader(extracts.STUDENT_EXPORTS, *initial_rows).students()

    loader(
        extracts.STUDENT_EXPORTS,
        second | {"school_id": "704"},
        second,
        second | {"local_id": None, "school_name": "Mesa Elementary"},
        second | {"local_id": 3, "grade": "-1", "school_id": "900"},
    ).students()

    view_df = spark.table("v_students_accountability")
    assert collect_sorted(view_df, "local_id", "is_ml") == [(1, False), (2, False)]
    snapshots_df = staging.list_snapshots(warehouse)
    assert collect_sorted(snapshots_df, "snapshot_no", "row_count") == [(1, 2), (2, 4)]
    assert collect_sorted(
        warehouse.read(staging.SCHOOL_NAME_CONFLICTS), "school_id", "names"
    ) == [(104, 2)]
    dropped = {"preschool": 1, "no_id": 1}
    dual_enrolled = {"repeated_keys": 1, "surplus_rows": 1}
    assert get_last_load_counts(warehouse) == {"passed": 2, **dropped, **dual_enrolled}


def test_each_student_export_is_archived_once(loader, warehouse):
    first, second = (
        {"exported_at": datetime(2026, month, 1), "local_id": 1} for month in (1, 2)
    )

    def load_and_list_snapshots(*rows):
        loader(extracts.STUDENT_EXPORTS, *rows).students(latest_only=False)
        return collect_sorted(
            staging.list_snapshots(warehouse), "snapshot_no", "row_count"
        )

    assert load_and_list_snapshots(first, first, second) == [(1, 2), (2, 1)]
    assert load_and_list_snapshots(first, first, second | {"ell": "Y"}) == [
        (1, 2),
        (2, 1),
        (3, 1),
    ]


def test_homerooms_with_null_or_duplicate_keys_are_quarantined(loader, warehouse):
    ids = (1, 2, 2, None)
    loader(extracts.HOMEROOMS, {"local_id": 9}, school_year=2025).homerooms()
    loader(
        extracts.HOMEROOMS, *({"local_id": local_id} for local_id in ids)
    ).homerooms()

    assert collect_sorted(warehouse.read(tables.HOMEROOM), *tables.HOMEROOM.key) == [
        (1, 2026),
        (9, 2025),
    ]
    quarantined = collect_sorted(
        warehouse.read(staging.get_quarantine_table(tables.HOMEROOM)),
        "local_id",
        "reason",
    )
    assert quarantined == [(None, "no_id"), (2, "repeated_key"), (2, "repeated_key")]


def test_attendance_overwrites_only_target_year_and_logs_counts(loader, warehouse):
    old = {"suniq": 1, "ddate": datetime(2025, 1, 6), "school_year": 2025}
    new = {"suniq": 1, "ddate": datetime(2026, 1, 6), "school_year": 2026}
    loader(extracts.MARKS, old, new, new | {"suniq": 2}).attendance([2025, 2026])

    loader(extracts.MARKS, old, old, new, new, new | {"ddate": None}).attendance()

    stored = collect_sorted(warehouse.read(tables.ATTENDANCE), "school_year", "periods")
    assert stored == [(2025, 1), (2026, 2)]
    counts = get_last_load_counts(warehouse)
    assert counts == {"rows_deleted": 2, "rows_inserted": 1, "no_date": 1, "passed": 2}


def test_attendance_and_enrollment_counts_use_single_scan(spark, loader, warehouse):
    attendance_row = {"suniq": 1, "ddate": datetime(2026, 1, 6), "school_year": 2026}
    attendance_loader = loader(
        extracts.MARKS, *[attendance_row] * 997, *[attendance_row | {"suniq": None}] * 3
    )
    enrollment_row = {"local_id": 1, "school_year": 2026}
    enrollment_loader = loader(
        extracts.SPELLS,
        *[enrollment_row] * 99,
        enrollment_row | {"membership": Decimal(160)},
    )

    with work_done(spark) as attendance_metrics:
        attendance_loader.attendance()
    assert get_last_load_counts(warehouse) == {
        "passed": 997,
        "no_id": 3,
        "rows_inserted": 1,
    }
    with work_done(spark) as enrollment_metrics:
        enrollment_loader.enrollment()
    assert get_last_load_counts(warehouse) == {
        "full_year_rows": 1,
        "rows_inserted": 100,
    }

    # Each load scans its source once, then scans the staged output once to validate it.
    assert (attendance_metrics["inputRecords"], enrollment_metrics["inputRecords"]) == (
        1000 + 1,
        100 + 100,
    )


@pytest.mark.parametrize(
    "source, extract, id_column, cells",
    [
        ("aspire_plus", extracts.ASPIRE_FILES, "local_id", {"file_name": "24-25.csv"}),
        (
            "rise",
            extracts.RISE_FILES,
            "ssid",
            {"file_name": "24-25/math3.csv", "cells": []},
        ),
        (
            "toscrf",
            extracts.FLUENCY_SHEETS,
            "local_id",
            {
                "workbook_year": "25-26",
                "tab_name": "BOY",
                "descriptive_term": "Average",
            },
        ),
    ],
    ids=["aspire_plus", "rise", "toscrf"],
)
def test_ranks_and_counts_use_single_scan(
    spark, loader, warehouse, source, extract, id_column, cells
):
    row = cells | {"grade": "3", "school_name": "Mesa"}
    source_loader = loader(
        extract, *[row | {id_column: "7"}] * 19_997, *[row | {id_column: "x"}] * 3
    )
    options, prefix = (
        ({"subjects": ["math"]}, "math_") if source == "rise" else ({}, "")
    )

    with work_done(spark) as metrics:
        getattr(source_loader, source)(**options)

    counts = {"passed": 19_997, "no_id": 3, "repeated_keys": 1, "surplus_rows": 19_996}
    assert get_last_load_counts(warehouse) == {
        prefix + name: count for name, count in counts.items()
    }
    # The check for an empty source reads one extra batch of rows.
    assert 20_000 <= metrics["inputRecords"] < 25_000


def test_history_files_are_deduplicated_in_one_shuffle(loader, warehouse):
    row = {
        "ssid": "1",
        "school_year": "2024-2025",
        "benchmark_period": "End",
        "school_name": "M",
    }
    rows = (row | {"file_name": f"history/{n}.csv", "fsf_score": n} for n in "21")

    with written_plans() as plans:
        loader(extracts.BENCHMARK_FILES, *rows).benchmark_history()

    assert [plan.count("Exchange") for plan in plans] == [1]
    assert collect_sorted(warehouse.read(tables.READING), "fsf_score") == [(1,)]


def test_single_export_is_deduplicated_in_one_shuffle(loader, warehouse):
    row = {
        "ssid": "1",
        "school_year": "2025-2026",
        "benchmark_period": "End",
        "school_name": "M",
    }
    rows = (
        row | {"file_name": f"export/{n[0]}.csv", "fsf_score": n}
        for n in ("1", "22", "21")
    )

    with written_plans() as plans:
        loader(extracts.BENCHMARK_FILES, *rows).each_benchmark_export()

    assert sorted(plan.count("Exchange") for plan in plans) == [0, 0, 1, 1]
    assert collect_sorted(warehouse.read(tables.READING), "fsf_score") == [(22,)]


def test_medians_with_duplicate_keys_are_split_out_without_shuffle(
    loader, warehouse, monkeypatch
):
    probe = {
        "school_year": "2025-2026",
        "assessment_date": "3/2/2026",
        "measure": "PSF",
    }
    student_schools = (("1", "Mesa"), ("2", "Mesa"), ("2", "Butte"))
    probes = (
        probe | {"ssid": ssid, "school_name": school}
        for ssid, school in student_schools
    )
    plans, original_upsert = [], warehouse.upsert

    def upsert_spy(table, batch):
        plans.append(batch._jdf.queryExecution().executedPlan().toString())
        return original_upsert(table, batch)

    monkeypatch.setattr(warehouse, "upsert", upsert_spy)
    loader(extracts.PROBES, *probes).monitoring()

    assert ["hashpartitioning" in plan for plan in plans] == [False]
    assert collect_sorted(warehouse.read(tables.MONITORING), "ssid") == [(1,)]
    quarantined_df = warehouse.read(staging.get_quarantine_table(tables.MONITORING))
    assert collect_sorted(quarantined_df, "ssid", "school_name") == [
        (2, "Butte"),
        (2, "Mesa"),
    ]


def test_empty_year_logs_zero_row_count(loader, warehouse):
    loader(extracts.MARKS).attendance()
    loader(extracts.SPELLS, {"school_year": 2020}).enrollment()

    assert (
        collect_sorted(warehouse.log.read(), "status", "row_count")
        == [("success", 0)] * 2
    )


def test_cross_year_attendance_key_conflict_is_rejected_or_quarantined(
    loader, warehouse
):
    old = {"suniq": 1, "ddate": datetime(2025, 1, 6), "school_year": 2025}
    conflicting = old | {"school_year": 2026}
    valid = old | {"suniq": 2, "school_year": 2026}
    attendance_loader = loader(extracts.MARKS, old, conflicting, valid)
    attendance_loader.attendance([2025])

    with pytest.raises(KeyConflictError, match="1 rows"):
        attendance_loader.attendance(refuse_clashes=True)
    assert collect_sorted(warehouse.read(tables.ATTENDANCE), "school_year") == [(2025,)]

    attendance_loader.attendance()
    stored_df = warehouse.read(tables.ATTENDANCE)
    assert collect_sorted(stored_df, "local_id", "school_year") == [
        (1, 2025),
        (2, 2026),
    ]
    assert collect_sorted(
        warehouse.read(staging.ATTENDANCE_KEY_CONFLICTS), "local_id", "stored_year"
    ) == [(1, 2025)]
    assert get_last_load_counts(warehouse) == {
        "passed": 2,
        "clashing_rows": 1,
        "rows_inserted": 1,
    }

    loader(extracts.MARKS, valid).attendance()
    assert warehouse.read(staging.ATTENDANCE_KEY_CONFLICTS).isEmpty()


def test_strict_load_fails_before_writing(loader, warehouse):
    attendance_row = {"suniq": 1, "ddate": datetime(2026, 1, 6), "school_year": 2026}

    with pytest.raises(InvalidBatchError, match="1 student-days"):
        loader(extracts.MARKS, attendance_row, strict_attendance=True).attendance()

    assert warehouse.read(tables.ATTENDANCE).isEmpty()


def test_backfill_requires_at_least_one_year(loader):
    with pytest.raises(ValueError, match="at least one school year"):
        loader(extracts.SPELLS).enrollment([])


def test_wida_upsert_preserves_domains_missing_from_batch(loader, warehouse):
    def make_wida_row(local_id, domain, score):
        base_row = {
            "local_id": local_id,
            "test_year": 2026,
            "short_title": "WIDA ACCESS",
        }
        return base_row | {"title": f"Proficiency Level - {domain}", "score": score}

    loader(
        extracts.WIDA_SCORES,
        make_wida_row(1, "Oral", "2"),
        make_wida_row(1, "Reading", "2"),
    ).wida()
    overall_rows = (make_wida_row(1, "Overall", score) for score in ("NA", "3.5", "4"))
    loader(
        extracts.WIDA_SCORES,
        *overall_rows,
        make_wida_row(2, "Reading", "5"),
        make_wida_row(2, "Oral", "A1"),
    ).wida()

    stored = collect_sorted(
        warehouse.read(tables.WIDA), "local_id", "overall", "reading", "oral"
    )
    assert stored == [(1, 3.5, None, 2.0), (2, None, 5.0, None)]
    dropped = {"blank_score": 1, "no_score": 1}
    duplicates = {"repeated_keys": 1, "surplus_rows": 1}
    assert get_last_load_counts(warehouse) == {"passed": 3, **dropped, **duplicates}


def test_conflicting_probes_are_quarantined(loader, warehouse):
    probe = {"ssid": "1", "school_year": "2025-2026", "assessment_date": "2/3/2026"}
    probe |= {"measure": "PSF", "school_name": "Mesa", "score": "11"}
    other_probe = probe | {"ssid": "2"}

    probes = (probe, probe | {"score": "12"}, other_probe, other_probe | {"grade": "K"})
    loader(extracts.PROBES, *probes, probe | {"ssid": "x"}).monitoring()

    counts = {"passed": 4, "no_id": 1, "repeated_keys": 2, "surplus_rows": 2}
    assert get_last_load_counts(warehouse) == counts
    assert collect_sorted(warehouse.read(tables.MONITORING), "ssid", "score") == [
        (1, 12)
    ]
    quarantined_df = warehouse.read(staging.get_quarantine_table(tables.MONITORING))
    assert collect_sorted(quarantined_df, "ssid", "grade") == [(2, None), (2, "K")]


def test_invalid_act_attempts_are_quarantined(loader, warehouse):
    attempt = {"file_name": "act_1.csv", "act_id": "7", "test_date": "March 2025"}
    crosswalk_row = {
        "file_name": "crosswalk_1.csv",
        "id_act": "7",
        "id_state_assign": "pending",
    }
    invalid_rows = (attempt | {"act_id": "NA"}, attempt | {"test_date": "Spring 2025"})

    loader(extracts.ACT_FILES, attempt, attempt, *invalid_rows, crosswalk_row).act()

    quarantined_df = warehouse.read(staging.get_quarantine_table(tables.ACT))
    assert collect_sorted(quarantined_df, "reason") == [("no_date",), ("no_id",)]
    assert (
        get_last_load_counts(warehouse).items()
        >= {"surplus_rows": 1, "without_ssid": 1}.items()
    )


def test_missing_column_fails_load_and_is_logged(spark, tmp_path, warehouse):
    pq.write_table(
        pa.table({"local_id": [1]}), tmp_path / "homeroom_assignments.parquet"
    )

    with pytest.raises(SourceError, match="teacher_last_name"):
        Loader(LandedSources(spark, str(tmp_path)), warehouse).homerooms()

    assert collect_sorted(warehouse.log.read(), "source", "status") == [
        ("homeroom", "failure")
    ]
