"""The warehouse and its write modes: upsert, overwrite by year, append and full overwrite.

Each mode follows write-audit-publish: it materializes the batch once in an uncommitted folder,
validates the table's constraints on those rows, and then commits. A rejected, failed or interrupted
load leaves the table unchanged, and unaffected year partitions are neither read nor rewritten.
"""

import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import replace
from datetime import timedelta
from pathlib import PurePosixPath
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import KeyConflictError, WriterMismatchError
from rollbook.filesystem import FileSystem
from rollbook.operators.columns import conform_to_schema, union_by_name
from rollbook.operators.constraints import check_keys, join_existing_rows
from rollbook.operators.lookup import few, many
from rollbook.operators.merge import upsert_rows
from rollbook.operators.portions import repartition_by_bounded_range
from rollbook.session import new_scratch_path
from rollbook.warehouse import run_log
from rollbook.warehouse.buckets import compute_bucket_count, needs_rebucketing
from rollbook.warehouse.listing import CatalogRegistry
from rollbook.warehouse.rules import enforce_constraints, conform_batch
from rollbook.warehouse.tables import (
    BATCH_WRITER,
    STAGING,
    STAR_SCHEMA,
    STREAM_WRITER,
    WAREHOUSE,
    Table,
)
from rollbook.warehouse.versions import (
    FIRST_VERSION_FILE,
    Change,
    IdempotencyKey,
    TableFolder,
    TableVersion,
)

# How long a superseded table version stays readable for running queries.
RETENTION = timedelta(hours=24)

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]
AggregateFn = Callable[[DataFrame], DataFrame]
Listener = Callable[[Table], None]

# Maps (session, name) to (root, listener). Module-level because each job has its own ``Warehouse``.
_listeners: dict[tuple[SparkSession, str], tuple[str, Listener]] = {}
_listener_lock = threading.RLock()


class ReplaceResult(NamedTuple):
    """The rows deleted and inserted by a year partition overwrite, with their counts."""

    rows_deleted: int
    rows_inserted: int
    deleted: DataFrame
    inserted: DataFrame


class StagedBatch(NamedTuple):
    """A batch that has been written and validated but not yet committed."""

    rows: DataFrame
    folders: list[str]
    row_count: int


class Warehouse:
    """The tables stored under ``root``, which defaults to a new scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or new_scratch_path(spark, "warehouse")).rstrip("/")
        self.files = FileSystem(spark, self.root)
        self._full_root = self.files.in_full(self.root)
        self.listings = CatalogRegistry(spark, self.files, self._full_root)
        self.log = run_log.RunLog(
            spark, self.files, f"{self.root}/{STAGING}/{run_log.TABLE_NAME}"
        )

    def exists(self) -> bool:
        return self.files.exists(f"{self.root}/{WAREHOUSE}")

    def folder(self, table: Table) -> TableFolder:
        return TableFolder(self.spark, self.files, self.root, table)

    def tables(self) -> list[Table]:
        """Return the star schema tables, plus a read handle for every other stored table."""
        tables_by_name = {table.name: table for table in STAR_SCHEMA}
        for entry in self.files.glob(self.root, f"*/*/versions/{FIRST_VERSION_FILE}"):
            namespace, name = entry.path.split("/")[-4:-2]
            tables_by_name.setdefault(name, Table(name, {}, namespace=namespace))
        return list(tables_by_name.values())

    def read(self, table: Table, near: DataFrame | None = None) -> DataFrame:
        """Read a snapshot of the current table version, isolated from later loads.

        If ``near`` is given, read only the year or date partitions that its rows belong to.
        """
        folder = self.folder(table)
        version = folder.current()
        folders = version.folders if near is None else version.folders_for(near)
        return folder.scan(version, folders).drop(
            *{*version.private} - {*table.private}
        )

    def on_change(self, name: str, listener: Listener) -> None:
        """Call ``listener`` with each table that this Spark application commits to this warehouse.

        Replaces the session's existing listener of the same name, even one on another warehouse.
        """
        with _listener_lock:
            _listeners[self.spark, name] = self._full_root, listener

    @contextmanager
    def change(self, table: Table) -> Iterator[Change]:
        """Open an atomic transaction on a single table."""
        with self.folder(table).change() as change:
            yield change
        if change.is_published:
            self.listings.update_table(self.folder(table))
            with _listener_lock:
                for (session, _), (root, listener) in _listeners.items():
                    if (
                        root == self._full_root
                        and session.sparkContext is self.spark.sparkContext
                    ):
                        listener(table)

    def check_writer(self, table: Table, version: TableVersion | None = None) -> None:
        """Reject mixing batch and streaming writers on a table, which would double-count rows."""
        version = version or self.folder(table).current()
        is_unclaimed = version.writer == BATCH_WRITER and not version.folders
        if (version.writer == STREAM_WRITER) != (
            table.writer == STREAM_WRITER
        ) and not is_unclaimed:
            raise WriterMismatchError(
                f"{table.name} is fed by {version.writer}, and takes no other writer"
            )

    def upsert(
        self,
        table: Table,
        batch_df: DataFrame,
        *,
        combine: CombineFn | None = None,
        total: AggregateFn | None = None,
        receipt: IdempotencyKey | None = None,
        inspect: Callable[[DataFrame], None] | None = None,
    ) -> int:
        """Insert new keys, update existing keys and keep other rows; return the staged row count.

        Columns missing from the batch keep their existing values. ``combine(existing, batch)``
        replaces the default overwrite with custom merge logic; it receives the existing rows that
        match the batch's keys. If the idempotency key ``receipt`` was already applied, this is a
        no-op. ``inspect`` receives the staged batch, to collect metrics without recomputing it.

        Additive rows need no join. ``total`` receives the union of the batch, which may then have
        duplicate keys, and the existing rows for its dates, and aggregates it to one row per key.
        That result is staged, validated and counted. The table must be partitioned by a date
        column in its key.
        """
        self._make_room(table, batch_df)
        with self.change(table) as change:
            base_version = change.before
            if base_version.has_applied(receipt):
                return 0
            if not base_version.key:
                raise ValueError(f"{table.name} has no key to upsert by")
            if total:
                self.check_writer(table, base_version)
                affected_folders = base_version.folders_for(batch_df)
                aggregated_df = total(
                    _union_with_stored_rows(change, affected_folders, batch_df)
                )
                staged = self._stage(change, table, aggregated_df, in_days=True)
            else:
                staged = self._stage(change, table, batch_df)
            if inspect:
                inspect(staged.rows)
            if total:
                change.publish(staged.folders, affected_folders, [receipt])
            elif staged.row_count:
                affected_folders = _find_affected_folders(change, staged)
                change.publish(
                    _write_merged_partitions(change, affected_folders, staged, combine),
                    affected_folders,
                    [receipt],
                )
            else:
                change.publish(receipts=[receipt])
        return staged.row_count

    def replace_matching(
        self,
        table: Table,
        scope_df: DataFrame,
        batch_df: DataFrame,
        on: Sequence[str] = (),
    ) -> int:
        """Delete the existing rows that match ``scope_df`` and insert the batch.

        ``on`` lists the join keys and defaults to all columns of ``scope_df``, which must include
        the table's partition column.
        """
        self._make_room(table, batch_df)
        with self.change(table) as change:
            staged = self._stage(change, table, batch_df)
            affected_folders = change.before.folders_for(scope_df)
            retained_df = change.read(affected_folders).join(
                many(scope_df), [*on] or scope_df.columns, "left_anti"
            )
            change.publish(
                _combine_with_retained_rows(
                    change, retained_df if affected_folders else None, staged
                ),
                affected_folders,
            )
        return staged.row_count

    def replace_years(
        self,
        table: Table,
        batch_df: DataFrame,
        *,
        set_aside: Callable[[DataFrame], None] | None = None,
    ) -> ReplaceResult:
        """Overwrite each school year partition present in the batch; null is its own partition.

        The batch is rejected if one of its keys exists in a retained year. If ``set_aside`` is
        given, it receives the conflicting rows with their ``stored_year`` and the rest are loaded.
        """
        if table.partition != "school_year" or table.columns["school_year"] != "int":
            raise ValueError(
                f"{table.name} does not have a folder for each integer year"
            )
        with self.change(table) as change:
            staged_df, added_folders, row_count = self._stage(
                change, table, batch_df, needs=["school_year"]
            )
            base_version = change.before
            key_columns = list(table.key)
            affected_folders = base_version.folders_beside(added_folders)
            retained_folders = sorted({*base_version.folders} - {*affected_folders})
            if key_columns and row_count and retained_folders:
                existing_keys_df = change.read(retained_folders).selectExpr(
                    *key_columns, "school_year AS stored_year"
                )
                conflicts_df = join_existing_rows(
                    staged_df, existing_keys_df, key_columns
                )
                if conflict_count := conflicts_df.count():
                    if not set_aside:
                        violation = f"{conflict_count} rows whose key is stored under another year"
                        raise KeyConflictError(
                            f"{table.name} refuses {violation}", row_count
                        )
                    set_aside(conflicts_df)
                    added_folders = change.write(
                        staged_df.join(
                            few(conflicts_df, conflict_count), key_columns, "left_anti"
                        )
                    )
                    row_count -= conflict_count
            change.publish(added_folders, affected_folders)
        deleted_df, inserted_df = (
            self.folder(table).scan(base_version, folders)
            for folders in (affected_folders, added_folders)
        )
        return ReplaceResult(
            deleted_df.count() if affected_folders else 0,
            row_count,
            deleted_df,
            inserted_df,
        )

    def append(
        self,
        table: Table,
        rows: DataFrame,
        *idempotency_keys: IdempotencyKey,
        in_days: bool = False,
    ) -> None:
        """Append rows to a table that has no key, adding any new columns to its schema.

        No-op if any idempotency key was already applied. See :meth:`Change.write` for ``in_days``.
        """
        with self.change(table) as change:
            self.check_writer(table, change.before)
            if change.before.key:
                raise ValueError(
                    f"{table.name} has a key, so it takes upserts, not appends"
                )
            if not any(map(change.before.has_applied, idempotency_keys)):
                columns = dict(change.before.columns)
                columns |= {
                    name: sql_type
                    for name, sql_type in rows.dtypes
                    if name not in columns
                }
                change.declare(columns=columns)
                added_folders = change.write(
                    conform_to_schema(rows, columns), in_days=in_days
                )
                change.publish(added_folders, receipts=idempotency_keys)

    def replace(self, table: Table, rows: DataFrame) -> None:
        """Overwrite the table's data and schema with ``rows``."""
        with self.change(table) as change:
            change.declare(columns=dict(rows.dtypes))
            if change.before.buckets:
                change.declare(buckets=compute_bucket_count(self.spark, rows))
            added_folders = change.write(rows)
            if key_columns := change.before.key:
                check_keys(change.read_back(added_folders), key_columns).enforce(
                    table.name
                )
            change.publish(added_folders, change.before.folders)

    def compact(self, table: Table, *incoming_dfs: DataFrame) -> None:
        """Compact a table's files, or rebucket it with capacity for ``incoming_dfs``."""
        with self.change(table) as change:
            base_version = change.before
            existing_df = self.folder(table).scan(base_version, base_version.folders)
            if base_version.buckets:
                change.declare(
                    buckets=compute_bucket_count(self.spark, existing_df, *incoming_dfs)
                )
            elif not base_version.is_by_day:
                existing_df = existing_df.hint(
                    "rebalance", *filter(None, [base_version.partition])
                )
            change.publish(
                change.write(existing_df) if base_version.folders else [],
                base_version.folders,
            )

    def expire(self, table: Table, retention: timedelta = RETENTION) -> list[str]:
        """Expire table versions that were superseded more than ``retention`` ago.

        Drops their catalog entries and returns the data folders that no later version references,
        for a retention job to delete. Call this only while no load is running, since uncommitted
        folders would be returned too.
        """
        folder = self.folder(table)
        referenced_folders = {
            name for version in folder.in_use(retention) for name in version.folders
        }
        self.listings.expire(folder, retention)
        referenced_parents = {
            str(parent)
            for name in referenced_folders
            for parent in PurePosixPath(name).parents
        }

        def find_unreferenced_folders(prefix: str) -> Iterator[str]:
            for entry in self.files.glob(f"{folder.data}/{prefix}", "*=*"):
                if (name := f"{prefix}{entry.name}") in referenced_parents:
                    yield from find_unreferenced_folders(f"{name}/")
                elif name not in referenced_folders:
                    yield entry.path

        return list(find_unreferenced_folders(""))

    def _make_room(self, table: Table, batch_df: DataFrame) -> None:
        """Rebucket the table if the batch would outgrow its buckets. Its rows do not change."""
        folder = self.folder(table)
        version = folder.current()
        if version.buckets and needs_rebucketing(
            version.buckets, folder.scan(version, version.folders), batch_df
        ):
            self.check_writer(table, version)
            self.compact(table, batch_df)

    def _stage(
        self,
        change: Change,
        table: Table,
        batch_df: DataFrame,
        needs: Sequence[str] = (),
        in_days: bool = False,
    ) -> StagedBatch:
        """Write a batch without committing it and enforce the table's constraints.

        For a date-partitioned table the batch is staged in a single folder, so each partition is
        written only once, together with its existing rows. An ``in_days`` batch already has them.
        """
        base_version = change.before
        self.check_writer(table, base_version)
        stored_table = replace(
            table, columns=base_version.columns, key=base_version.key
        )
        batch_df = conform_batch(batch_df, stored_table, needs)
        folders = change.write(
            batch_df, flat=base_version.is_by_day and not in_days, in_days=in_days
        )
        staged_df = change.read(folders, dict(batch_df.dtypes))
        return StagedBatch(
            staged_df, folders, enforce_constraints(staged_df, stored_table, self.read)
        )


def _find_affected_folders(change: Change, staged: StagedBatch) -> list[str]:
    """Return the folders of the batch's partitions and of any others that contain its keys."""
    base_version = change.before
    if base_version.is_by_day:
        partition_folders = base_version.folders_for(staged.rows)
    else:
        partition_folders = base_version.folders_beside(staged.folders)
    other_folders = sorted({*base_version.folders} - {*partition_folders})
    if base_version.partition in base_version.key or not other_folders:
        return partition_folders
    return partition_folders + base_version.folders_for(
        change.read(other_folders).join(staged.rows, [*base_version.key], "semi")
    )


def _union_with_stored_rows(
    change: Change, affected_folders: Sequence[str], batch_df: DataFrame
) -> DataFrame:
    """Union the batch with the affected folders' rows, repartitioned for grouping and writing."""
    date_column = change.before.partition
    key_columns = change.before.key
    if not (change.before.is_by_day and date_column in key_columns):
        raise ValueError("totals need a table that goes by a day of its key")
    other_key_columns = (name for name in key_columns if name != date_column)
    return repartition_by_bounded_range(
        union_by_name([batch_df, change.read(affected_folders)]),
        date_column,
        *other_key_columns,
    )


def _write_merged_partitions(
    change: Change,
    affected_folders: Sequence[str],
    staged: StagedBatch,
    combine: CombineFn | None,
) -> list[str]:
    """Merge the batch with the affected folders' rows and return the replacement folders."""
    if not affected_folders:
        return _combine_with_retained_rows(change, None, staged)
    base_version = change.before
    existing_df = change.read(affected_folders)
    batch_df = staged.rows
    key_columns = list(base_version.key)
    # Bucketed join: both sides share the same bucketing, so each task writes the bucket it read.
    batch_keys_df = many(batch_df.select(key_columns))
    retained_df = existing_df.join(batch_keys_df, key_columns, "left_anti")
    if combine:
        merged_df = conform_to_schema(
            combine(
                existing_df.join(batch_keys_df, key_columns, "left_semi"), batch_df
            ),
            base_version.columns,
        )
        if base_version.buckets:
            merged_df = merged_df.repartition(base_version.buckets, *key_columns)
        return change.write(retained_df.unionByName(merged_df), in_buckets=True)
    if len(batch_df.columns) < len(existing_df.columns):
        return change.write(
            upsert_rows(existing_df, batch_df, key_columns), in_buckets=True
        )
    return _combine_with_retained_rows(change, retained_df, staged)


def _combine_with_retained_rows(
    change: Change, retained_df: DataFrame | None, staged: StagedBatch
) -> list[str]:
    """Write any retained rows and return the folders that hold them and the batch."""
    retained_dfs = [] if retained_df is None else [retained_df]
    if change.before.is_by_day:
        return change.write(union_by_name([*retained_dfs, staged.rows]))
    # Commit the staged folders as they are, so the batch is written only once.
    rewritten_folders = (
        name for df in retained_dfs for name in change.write(df, in_buckets=True)
    )
    return [*staged.folders, *rewritten_folders]
