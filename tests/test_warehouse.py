from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr, lit

from rollbook.errors import InvalidBatchError, WriteConflictError
from rollbook.operators import lookup
from rollbook.warehouse.buckets import BUCKETS_CONF
from rollbook.warehouse.migrations import migrate
from rollbook.warehouse.store import Warehouse
from rollbook.warehouse.tables import SCHOOLS, STUDENTS, Table
from rollbook.warehouse.versions import IdempotencyKey
from tests.support import (
    make_df,
    sort_rows,
    collect_sorted,
    without_broadcasts,
    work_done,
)

COLUMNS = {"id": "int", "school_year": "string", "a": "int", "b": "int"}
SCORES = Table("scores", COLUMNS, key=("id", "school_year"))
SPELLS = Table("spells", {"id": "int", "school_year": "int"})

STORED_ROWS = [(1, "24-25", 1, 2), (1, "25-26", 3, 4), (2, "25-26", 5, 6)]


@pytest.fixture(scope="module", autouse=True)
def several_buckets(spark):
    """Force multiple buckets, since these small tables would otherwise get only one."""
    spark.conf.set(BUCKETS_CONF, 8)
    yield
    spark.conf.unset(BUCKETS_CONF)


@pytest.fixture
def scores(spark):
    return lambda *rows: make_df(
        spark, "id int, school_year string, a int, b int", rows
    )


@pytest.fixture
def spells(spark):
    return lambda *rows: make_df(spark, "id int, school_year int", rows)


@pytest.fixture
def loaded(warehouse, scores):
    warehouse.upsert(SCORES, scores(*STORED_ROWS))
    return warehouse


def list_data_files(warehouse: Warehouse) -> set[Path]:
    return set(Path(warehouse.root).rglob("*.parquet"))


def inject_failure(df, column):
    return df.withColumn(column, expr(f"if(id = 2, raise_error('lost'), {column})"))


def test_unloaded_table_is_empty_with_declared_schema(warehouse):
    assert warehouse.read(SCORES).dtypes == list(COLUMNS.items())
    assert warehouse.read(SCORES).isEmpty()


def test_upsert_overwrites_with_nulls_and_keeps_other_keys(loaded, scores):
    batch_df = scores((1, "25-26", None, 7), (3, "25-26", 8, 9))

    assert [loaded.upsert(SCORES, batch_df), loaded.upsert(SCORES, batch_df)] == [2, 2]
    assert collect_sorted(loaded.read(SCORES)) == sort_rows(
        [STORED_ROWS[0], STORED_ROWS[2], *collect_sorted(batch_df)]
    )


def test_upsert_preserves_columns_missing_from_batch(loaded, scores):
    loaded.upsert(SCORES, scores((1, "25-26", None, 0), (3, "25-26", 8, 0)).drop("b"))

    merged_rows = [(1, "25-26", None, 4), (3, "25-26", 8, None)]
    assert collect_sorted(loaded.read(SCORES)) == sort_rows(
        [STORED_ROWS[0], STORED_ROWS[2], *merged_rows]
    )


def test_other_year_partitions_are_not_rewritten_or_scanned(loaded, scores):
    def list_partition_files(year):
        return {
            path for path in loaded.read(SCORES).inputFiles() if f"={year}/" in path
        }

    files_before = list_partition_files("24-25")
    loaded.upsert(SCORES, scores((1, "25-26", 0, 0)))

    assert files_before and list_partition_files("24-25") == files_before
    plan = (
        loaded.read(SCORES)
        .filter("school_year = '24-25'")
        ._jdf.queryExecution()
        .toString()
    )
    assert "PartitionFilters: [isnotnull(year_folder" in plan


@pytest.mark.parametrize("mode", ["whole rows", "some columns", "combined"])
@pytest.mark.parametrize("buckets", [1, 8])
def test_upsert_does_not_shuffle_stored_rows(spark, tmp_path, mode, buckets):
    session = without_broadcasts(spark)
    session.conf.set(BUCKETS_CONF, buckets)
    warehouse = Warehouse(session, str(tmp_path))

    def rows(start, end, a):
        return session.range(start, end).selectExpr(
            "id", "'25-26' school_year", f"{a} a", "0 b"
        )

    def sum_by_key(stored_df, incoming_df):
        sums = expr("sum(a) AS a"), expr("sum(b) AS b")
        return stored_df.unionByName(incoming_df).groupBy(*SCORES.key).agg(*sums)

    warehouse.upsert(SCORES, rows(0, 50_000, a=1))
    batch_df = rows(49_900, 50_100, a=2).drop("b" if mode == "some columns" else "")
    with work_done(session) as metrics:
        for _ in range(2):
            warehouse.upsert(
                SCORES, batch_df, combine=sum_by_key if mode == "combined" else None
            )

    assert metrics["shuffleWriteRecords"] < 2000
    upserted_counts = [(4, 100), (5, 100)] if mode == "combined" else [(2, 200)]
    assert collect_sorted(warehouse.read(SCORES).groupBy("a").count()) == [
        (1, 49_900),
        *upserted_counts,
    ]
    assert session.sql("SHOW TABLES LIKE 'scores*'").isEmpty()


def test_bucket_count_is_unchanged_until_compaction(spark, loaded, scores):
    session = spark.newSession()
    session.conf.set(BUCKETS_CONF, 3)
    warehouse = Warehouse(session, loaded.root)
    original_buckets = loaded.folder(SCORES).current().buckets

    warehouse.upsert(SCORES, scores((1, "25-26", 0, 0)))
    assert warehouse.folder(SCORES).current().buckets == original_buckets
    warehouse.compact(SCORES)
    loaded.upsert(SCORES, scores(*STORED_ROWS[1:]))

    assert (
        loaded.folder(SCORES).current().buckets == 3
        and collect_sorted(loaded.read(SCORES)) == STORED_ROWS
    )


@pytest.mark.parametrize(
    "few_keys", [lookup.FEW_KEYS, 0], ids=["broadcast", "too many for that"]
)
def test_cross_year_key_check_avoids_shuffle_when_keys_are_broadcast(
    spark, tmp_path, monkeypatch, few_keys
):
    monkeypatch.setattr(lookup, "FEW_KEYS", few_keys)
    session = without_broadcasts(spark)
    columns = {**SPELLS.columns, "day": "date"}
    warehouse = Warehouse(session, str(tmp_path))
    table = Table("days", columns, key=("id", "day"), bucketed=False)
    conflicts = []

    def build_day_rows(id_range, year, day):
        return session.range(*id_range).selectExpr(
            "id", f"{year} school_year", f"DATE '{day}' day"
        )

    stored_df = build_day_rows([20_000], 2024, "2024-01-08").union(
        build_day_rows([20_000], 2025, "2025-01-08")
    )
    warehouse.replace_years(
        table, stored_df.union(build_day_rows([7, 8], 2025, "2026-01-08"))
    )
    batch_df = build_day_rows([300], 2026, "2026-01-08").union(
        build_day_rows([19_999, 20_001], 2026, "2024-01-08")
    )
    with work_done(session) as metrics:
        warehouse.replace_years(
            table,
            batch_df,
            set_aside=lambda df: conflicts.extend(
                collect_sorted(df, "id", "stored_year")
            ),
        )

    assert conflicts == [(7, 2025), (19_999, 2024)]
    assert warehouse.read(table).count() == 40_001 + 300
    assert (metrics["shuffleWriteRecords"] < 1000) == bool(few_keys)


def test_upsert_moves_row_between_partitions_when_key_excludes_year(warehouse, scores):
    table = replace(SCORES, key=("id",))
    warehouse.upsert(table, scores((1, "24-25", 1, 1), (2, "24-25", 2, 2)))

    warehouse.upsert(table, scores((1, "25-26", 3, 3)))

    assert collect_sorted(warehouse.read(table)) == [
        (1, "25-26", 3, 3),
        (2, "24-25", 2, 2),
    ]


def test_arbitrary_year_strings_round_trip(warehouse, scores):
    years = [
        "",
        " 25-26",
        "007",
        "7",
        "a/b=c%",
        "é" * 300,
        "__HIVE_DEFAULT_PARTITION__",
        "25-26",
    ]
    warehouse.upsert(SCORES, scores(*((1, year, 0, 0) for year in years)))

    warehouse.upsert(SCORES, scores((1, "", 9, 9)))

    expected = [(year, 0 if year else 9) for year in sorted(years)]
    assert collect_sorted(warehouse.read(SCORES), "school_year", "a") == expected


@pytest.mark.parametrize(
    "rows, problem",
    [
        ([(3, "25-26", 0, 0), (3, "25-26", 0, 0)], "repeated key"),
        ([(3, "25-26", 0, 0), (None, "25-26", 0, 0)], "null key"),
    ],
)
def test_duplicate_or_null_key_rejects_entire_batch(loaded, scores, rows, problem):
    files_before = list_data_files(loaded)

    with pytest.raises(InvalidBatchError, match=problem), loaded.log.record("scores"):
        loaded.upsert(SCORES, scores(*rows))

    assert list_data_files(loaded) == files_before
    assert collect_sorted(loaded.read(SCORES)) == STORED_ROWS
    assert collect_sorted(loaded.log.read(), "status", "row_count") == [("failure", 2)]


def test_upsert_rejects_unknown_columns_and_missing_key_columns(warehouse, scores):
    with pytest.raises(InvalidBatchError, match="no columns c"):
        warehouse.upsert(SCORES, scores().withColumn("c", lit(1)))
    with pytest.raises(InvalidBatchError, match="needs the columns id"):
        warehouse.upsert(SCORES, scores().drop("id"))


def test_student_school_foreign_key_must_exist_or_be_null(spark, warehouse):
    warehouse.upsert(SCHOOLS, make_df(spark, "school_id int", [(104,)]))
    students_df = make_df(
        spark, "local_id long, school_id int", [(1, 104), (2, None), (3, 999)]
    )

    with pytest.raises(InvalidBatchError, match="school_id 999"):
        warehouse.upsert(STUDENTS, students_df)
    assert warehouse.upsert(STUDENTS, students_df.filter("local_id < 3")) == 2


@pytest.mark.parametrize("mode", [Warehouse.upsert, Warehouse.replace])
def test_failed_write_leaves_table_unchanged(loaded, scores, mode):
    batch_df = inject_failure(
        scores((1, "25-26", 0, 0), (2, "25-26", 0, 0)).repartition(2), "a"
    )

    with pytest.raises(Exception, match="lost"):
        mode(loaded, SCORES, batch_df)

    assert collect_sorted(loaded.read(SCORES)) == STORED_ROWS


def test_uncommitted_files_from_interrupted_load_are_not_read(loaded, scores):
    with pytest.raises(KeyboardInterrupt), loaded.change(SCORES) as transaction:
        transaction.write(scores((9, "25-26", 0, 0)))
        raise KeyboardInterrupt

    assert collect_sorted(loaded.read(SCORES)) == STORED_ROWS
    assert len(loaded.expire(SCORES)) == 1


def test_orphaned_catalog_entries_are_expired_only_by_owning_warehouse(
    spark, loaded, scores
):
    def list_staging_tables() -> set[str]:
        return {
            row.tableName
            for row in spark.sql("SHOW TABLES LIKE 'scores__load_*'").collect()
        }

    tables_before = list_staging_tables()
    with pytest.raises(KeyboardInterrupt), loaded.change(SCORES) as transaction:
        transaction.write(transaction.read(transaction.before.folders))
        raise KeyboardInterrupt
    data_files = list_data_files(loaded)

    loaded.expire(SCORES)
    Warehouse(spark).expire(SCORES, retention=timedelta(0))
    assert len(list_staging_tables() - tables_before) == 2

    loaded.expire(SCORES, retention=timedelta(0))
    assert list_staging_tables() == tables_before
    assert list_data_files(loaded) == data_files


def test_reader_keeps_its_snapshot_after_upsert(loaded, scores):
    snapshot_df = loaded.read(SCORES)

    loaded.upsert(SCORES, scores((1, "25-26", 0, 0)))

    assert collect_sorted(snapshot_df) == STORED_ROWS
    assert loaded.expire(SCORES) == []
    expired_paths = loaded.expire(SCORES, retention=timedelta(0))
    assert [Path(path).name for path in expired_paths] == ["year_folder=25-26"]


def test_stale_concurrent_commit_raises_write_conflict(loaded, scores):
    with pytest.raises(WriteConflictError), loaded.change(SCORES) as stale_transaction:
        staged = stale_transaction.write(scores((8, "25-26", 0, 0)))
        loaded.upsert(SCORES, scores((9, "25-26", 0, 0)))
        stale_transaction.publish(staged)

    assert collect_sorted(loaded.read(SCORES)) == [*STORED_ROWS, (9, "25-26", 0, 0)]


def test_replace_years_overwrites_only_partitions_in_batch(warehouse, spells):
    warehouse.replace_years(SPELLS, spells((1, 2025), (2, 2026), (3, None), (4, -1)))

    result = warehouse.replace_years(SPELLS, spells((5, 2026), (5, 2026), (6, None)))
    noop_result = warehouse.replace_years(SPELLS, spells())

    assert result[:2] == (2, 3) and noop_result[:2] == (0, 0)
    assert collect_sorted(result.deleted) == [(2, 2026), (3, None)]
    assert collect_sorted(warehouse.read(SPELLS)) == [
        (1, 2025),
        (4, -1),
        (5, 2026),
        (5, 2026),
        (6, None),
    ]


def test_failed_replace_years_preserves_existing_partition(warehouse, spells):
    warehouse.replace_years(SPELLS, spells((7, 2026)))

    with pytest.raises(Exception, match="lost"):
        warehouse.replace_years(
            SPELLS, inject_failure(spells((1, 2026), (2, 2026)).repartition(2), "id")
        )

    assert collect_sorted(warehouse.read(SPELLS)) == [(7, 2026)]


def test_replace_years_rejects_string_year_column(warehouse, scores):
    with pytest.raises(ValueError, match="integer year"):
        warehouse.replace_years(SCORES, scores())


def test_replace_matching_can_delete(loaded, scores):
    scope_df = scores(*STORED_ROWS[:2]).select(*SCORES.key)

    loaded.replace_matching(SCORES, scope_df, scores((1, "25-26", 0, 0)))

    assert collect_sorted(loaded.read(SCORES)) == [(1, "25-26", 0, 0), STORED_ROWS[2]]


def test_append_is_idempotent_and_allows_schema_evolution(warehouse, spells):
    for batch_id in ("1", "1", "2"):
        batch_df = spells((1, 2026)).withColumn(f"note_{batch_id}", lit("x"))
        warehouse.append(SPELLS, batch_df, IdempotencyKey("stream", batch_id))
    warehouse.compact(SPELLS)

    assert collect_sorted(warehouse.read(SPELLS)) == [
        (1, 2026, None, "x"),
        (1, 2026, "x", None),
    ]
    assert len(warehouse.read(SPELLS).inputFiles()) == 1


def test_adding_column_does_not_rewrite_data_files(loaded):
    extended_table = SCORES.extended(c="double")
    files_before = list_data_files(loaded)

    assert [migrate(loaded, extended_table), migrate(loaded, extended_table)] == [
        True,
        False,
    ]

    assert list_data_files(loaded) == files_before
    assert collect_sorted(loaded.read(extended_table)) == [
        (*row, None) for row in STORED_ROWS
    ]


def test_retired_column_is_dropped_from_data_files(loaded):
    reduced_table = Table(
        "scores", SCORES.types("id", "school_year", "a"), SCORES.key, retired=("b",)
    )

    assert [migrate(loaded, reduced_table), migrate(loaded, reduced_table)] == [
        True,
        False,
    ]

    assert collect_sorted(loaded.read(reduced_table)) == [
        row[:3] for row in STORED_ROWS
    ]
    for path in loaded.read(reduced_table).inputFiles():
        assert "b" not in pq.read_schema(path.removeprefix("file://")).names


def test_adding_key_column_backfills_default_value(warehouse, spells):
    warehouse.upsert(
        Table("spells", {"id": "int"}, ("id",)), spells((1, 0)).select("id")
    )
    yearly_table = replace(
        SPELLS, key=("id", "school_year"), defaults={"school_year": 2026}
    )

    migrate(warehouse, yearly_table)
    warehouse.upsert(yearly_table, spells((1, 2026), (1, 2027)))

    assert collect_sorted(warehouse.read(yearly_table)) == [(1, 2026), (1, 2027)]


def test_migration_validates_new_key_and_allows_dropping_key(loaded, scores):
    with pytest.raises(InvalidBatchError, match="repeated key"):
        migrate(loaded, replace(SCORES, key=("id",)))
    keyless_table = replace(SCORES, key=())

    migrate(loaded, keyless_table)
    loaded.append(keyless_table, scores(STORED_ROWS[2]))

    assert collect_sorted(loaded.read(keyless_table)) == [*STORED_ROWS, STORED_ROWS[2]]


def test_run_log_records_counts_and_timestamps(warehouse):
    assert warehouse.log.read().isEmpty()
    with warehouse.log.record("wida", "tonight") as entry:
        entry.row_count, entry.counts = 3, {"no_id": 1}
    with pytest.raises(OSError), warehouse.log.record("act", "tonight"):
        raise OSError("no\nroster")

    entries = {row.source: row for row in warehouse.log.read().collect()}

    assert (entries["wida"].row_count, entries["wida"].counts) == (3, {"no_id": 1})
    assert (entries["act"].row_count, entries["act"].error_message) == (
        None,
        "OSError: no\nroster",
    )
    assert (
        entries["wida"].started_at
        <= entries["wida"].finished_at
        <= entries["act"].started_at
    )
    assert warehouse.log.finished_sources("tonight") == {"wida"}


def test_run_log_write_failure_only_logs_warning(warehouse, caplog):
    log_path = Path(warehouse.log.path)
    log_path.parent.mkdir(parents=True)
    log_path.write_text("not a folder")

    with warehouse.log.record("wida"):
        pass

    assert "could not write the run log" in caplog.text
