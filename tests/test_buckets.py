"""Bucket count scales with table size. The split size is reduced so 1 MB acts as a large table."""

from dataclasses import replace

import pytest

from rollbook.errors import InvalidBatchError, WriterMismatchError
from rollbook.plans.jobs import view_reading_series
from rollbook.session import materialize
from rollbook.sources import extracts
from rollbook.warehouse.buckets import BUCKETS_CONF, compute_bucket_count
from rollbook.warehouse.migrations import migrate
from rollbook.warehouse.store import Warehouse
from rollbook.warehouse.tables import READING, STREAM_WRITER, Table
from tests.support import (
    create_embedded_database,
    land,
    collect_sorted,
    without_broadcasts,
    work_done,
)

NOTES = Table("notes", {"id": "bigint", "night": "int", "note": "string"}, key=("id",))
SPLIT_BYTES = 64 << 10


@pytest.fixture
def district(spark, tmp_path) -> Warehouse:
    session = without_broadcasts(spark)
    session.conf.set("spark.sql.files.maxPartitionBytes", SPLIT_BYTES)
    session.conf.set("spark.sql.files.openCostInBytes", SPLIT_BYTES // 4)
    return Warehouse(session, str(tmp_path))


@pytest.fixture
def notes(district):
    def make_batch(night: int, *id_range: int):
        df = district.spark.range(*id_range, numPartitions=1)
        return materialize(
            df.selectExpr("id", f"{night} night", "md5(string(id)) note"), "notes"
        )

    return make_batch


def get_bucket_count(warehouse: Warehouse) -> int:
    return warehouse.folder(NOTES).current().buckets


def test_bucket_count_grows_and_later_upsert_does_not_shuffle_table(district, notes):
    district.upsert(NOTES, notes(1, 10))
    assert get_bucket_count(district) == 1

    district.upsert(NOTES, notes(2, 5, 30_000))
    bucket_count = get_bucket_count(district)
    batch = notes(3, 29_990, 30_010)
    with work_done(district.spark) as metrics:
        district.upsert(NOTES, batch)

    assert get_bucket_count(district) == bucket_count >= 30_000 * 16 / SPLIT_BYTES
    assert metrics["shuffleWriteRecords"] < 200
    assert collect_sorted(district.read(NOTES).groupBy("night").count()) == [
        (1, 5),
        (2, 29_985),
        (3, 20),
    ]


def test_bucket_count_grows_across_small_batches(district, notes):
    bucket_counts = []
    for night in range(5):
        district.upsert(NOTES, notes(night, 500 * night, 500 * (night + 1)))
        bucket_counts.append(get_bucket_count(district))

    assert bucket_counts[0] == 1 and len({*bucket_counts}) == 2
    assert district.read(NOTES).count() == 2500


def test_rejected_batch_leaves_rows_unchanged(district, notes):
    district.upsert(NOTES, notes(1, 10))
    large_batch = notes(2, 5000)

    with pytest.raises(WriterMismatchError):
        district.upsert(replace(NOTES, writer=STREAM_WRITER), large_batch)
    assert get_bucket_count(district) == 1
    with pytest.raises(InvalidBatchError):
        district.upsert(NOTES, large_batch.union(large_batch))

    assert collect_sorted(district.read(NOTES)) == collect_sorted(notes(1, 10))


def test_key_migration_sizes_buckets_from_existing_rows(district, notes):
    district.upsert(NOTES, notes(1, 5000))

    migrate(district, replace(NOTES, key=("id", "night")))

    assert get_bucket_count(district) > 2 and district.read(NOTES).count() == 5000


def test_replace_sizes_buckets_from_new_rows(district, notes):
    district.replace(NOTES, notes(1, 30_000))
    assert get_bucket_count(district) >= 30_000 * 16 / SPLIT_BYTES

    with pytest.raises(InvalidBatchError, match="2 rows with a repeated key"):
        district.replace(NOTES, notes(2, 5000).union(notes(2, 1)))
    district.upsert(NOTES, notes(3, 29_990, 30_010))

    assert collect_sorted(district.read(NOTES).groupBy("night").count()) == [
        (1, 29_990),
        (3, 20),
    ]


def test_series_view_fact_table_is_written_by_multiple_tasks(district, tmp_path):
    # Synthetic screening records.
    row = {
        "file_name": "export/1.csv",
        "school_year": "2025-2026",
        "benchmark_period": "End",
    }
    row |= {"school_name": "Mesa", "fsf_date": "5/4/2026"}
    land(
        tmp_path,
        extracts.BENCHMARK_FILES,
        (row | {"ssid": str(n)} for n in range(5000)),
    )
    for extract in (extracts.PROBES, extracts.STUDENT_EXPORTS, extracts.SCHOOL_ALIASES):
        land(tmp_path, extract, [])

    series_df = view_reading_series(district.spark, str(tmp_path))

    assert len([path for path in series_df.inputFiles() if READING.name in path]) > 1
    assert series_df.count() == 5000


def test_configured_bucket_count_does_not_grow(district, notes):
    district.spark.conf.set(BUCKETS_CONF, 2)

    district.upsert(NOTES, notes(1, 30_000))

    assert get_bucket_count(district) == 2


def test_jdbc_source_bucket_count_equals_default_parallelism(spark):
    df = spark.read.jdbc(create_embedded_database(spark).url, "sysibm.sysdummy1")

    assert compute_bucket_count(spark, df) == spark.sparkContext.defaultParallelism
