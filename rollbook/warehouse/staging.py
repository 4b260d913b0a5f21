"""Staging tables for raw audit snapshots and quarantined rows."""

from dataclasses import replace
from datetime import datetime
from itertools import filterfalse

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_position,
    bit_xor,
    col,
    expr,
    lit,
    struct,
    timestamp_add,
    to_json,
    xxhash64,
)

from rollbook.operators.columns import union_by_name
from rollbook.warehouse.store import Warehouse
from rollbook.warehouse.tables import ATTENDANCE, STAGING, Table
from rollbook.warehouse.versions import IdempotencyKey

_SNAPSHOT_COLUMNS = {"snapshot_at": "timestamp", "row_id": "bigint"}

# Snapshot tables inherit their remaining columns from the export's schema.
STUDENT_SNAPSHOTS = Table(
    "sis_students", _SNAPSHOT_COLUMNS, namespace=STAGING, by_year=False
)
BENCHMARK_SNAPSHOT = replace(STUDENT_SNAPSHOTS, name="acadience_benchmarks")

# School ids with conflicting names in the last loaded exports, and the count of distinct names.
SCHOOL_NAME_CONFLICTS = Table(
    "schools_with_several_names",
    {"exported_at": "timestamp_ntz", "school_id": "int", "names": "bigint"},
    namespace=STAGING,
)

# Attendance rows quarantined because their key exists in the fact table under another year.
ATTENDANCE_KEY_CONFLICTS = Table(
    f"quarantine_{ATTENDANCE.name}",
    {**ATTENDANCE.columns, "stored_year": "int"},
    namespace=STAGING,
)


def archive_students(
    warehouse: Warehouse, raw_df: DataFrame, snapshot_at: datetime
) -> None:
    """Archive every student export, since the dimension table keeps no history.

    Each export becomes a separate snapshot, timestamped one microsecond after the previous one.
    Exports that are already archived are skipped unless their content hash has changed.
    """
    content_hash = bit_xor(xxhash64(to_json(struct("*")))).cast("string")
    exports = (
        raw_df.groupBy(col("exported_at").cast("string")).agg(content_hash).collect()
    )
    archive_version = warehouse.folder(STUDENT_SNAPSHOTS).current()
    new_keys = sorted(
        filterfalse(
            archive_version.has_applied, (IdempotencyKey(*export) for export in exports)
        )
    )
    if new_keys:
        export_times = lit([idempotency_key.writer for idempotency_key in new_keys])
        export_position = array_position(
            export_times, col("exported_at").cast("string")
        )
        snapshot_ts = timestamp_add(
            "MICROSECOND", export_position - 1, lit(snapshot_at)
        )
        warehouse.append(
            STUDENT_SNAPSHOTS,
            raw_df.filter(export_position > 0).withColumn("snapshot_at", snapshot_ts),
            *new_keys,
        )


def archive_benchmarks(
    warehouse: Warehouse, raw_df: DataFrame, snapshot_at: datetime
) -> None:
    """Overwrite the benchmark snapshot, since each export contains the full year."""
    warehouse.replace(
        BENCHMARK_SNAPSHOT, raw_df.withColumn("snapshot_at", lit(snapshot_at))
    )


def list_snapshots(warehouse: Warehouse) -> DataFrame:
    """Return each staging snapshot's row count and row id range, numbered oldest first."""
    snapshot_rows_df = union_by_name(
        warehouse.read(table).selectExpr(
            f"'{table.name}' AS staging_table", *_SNAPSHOT_COLUMNS
        )
        for table in (STUDENT_SNAPSHOTS, BENCHMARK_SNAPSHOT)
    )
    summary_df = snapshot_rows_df.groupBy("staging_table", "snapshot_at").agg(
        expr("count(*) AS row_count"),
        expr("min(row_id) AS first_row_id"),
        expr("max(row_id) AS last_row_id"),
    )
    return summary_df.selectExpr(
        "staging_table",
        "row_number() OVER (PARTITION BY staging_table ORDER BY snapshot_at) AS snapshot_no",
        *("row_count", "first_row_id", "last_row_id"),
    )


def get_quarantine_table(table: Table) -> Table:
    """Return the quarantine table for rows rejected from ``table``."""
    return Table(
        f"quarantine_{table.name}",
        {"reason": "string"},
        namespace=STAGING,
        by_year=False,
    )


def write_quarantine(
    warehouse: Warehouse, table: Table, rejected_df: DataFrame
) -> None:
    """Overwrite the quarantine for ``table`` with the latest rejected rows and their ``reason``.

    Every load re-reads its source, so corrected rows drop out of the quarantine.
    """
    warehouse.replace(get_quarantine_table(table), rejected_df)
