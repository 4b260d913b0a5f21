"""Schema migrations and writer ownership changes for warehouse tables."""

from collections.abc import Collection, Iterable

from pyspark.sql.functions import lit

from rollbook.operators.columns import conform_to_schema
from rollbook.operators.constraints import check_keys
from rollbook.warehouse.store import Warehouse
from rollbook.warehouse.tables import BATCH_AFTER_HANDOVER, STREAM_WRITER, Table
from rollbook.warehouse.versions import Change, TableFolder


def migrate(warehouse: Warehouse, table: Table) -> bool:
    """Create the table if it does not exist, or migrate it to its declared schema and key.

    All rows are preserved. Adding a column without a default is a metadata-only change; a default,
    a retired column, a type change or a new key rewrites the data. The key is validated first,
    and a failed migration leaves the table unchanged. Existing columns that are missing from the
    table definition are kept, and only an empty table can be assigned to a streaming writer.
    Returns whether the table was created or changed.
    """
    with warehouse.change(table) as change:
        base_version = change.before
        columns = dict(table.columns) | {
            name: sql_type
            for name, sql_type in base_version.columns.items()
            if name not in table.columns and name not in table.retired
        }
        same_key = tuple(base_version.key) == table.key
        switches_to_stream = (
            table.writer == STREAM_WRITER and base_version.writer != STREAM_WRITER
        )
        if (
            base_version.number
            and same_key
            and columns == base_version.columns
            and not switches_to_stream
        ):
            return False

        private_columns = sorted({*base_version.private, *table.private})
        change.declare(columns=columns, key=table.key, private=private_columns)
        if switches_to_stream:
            warehouse.check_writer(table, base_version)
            change.declare(writer=STREAM_WRITER)
        if switches_to_stream or not (same_key or base_version.is_by_day):
            _update_table_layout(change, warehouse.folder(table))

        added_folders, replaced_folders = [], []
        if base_version.folders:
            new_columns = {
                name: lit(table.defaults.get(name))
                for name in columns
                if name not in base_version.columns
            }
            migrated_df = conform_to_schema(
                change.read(base_version.folders).withColumns(new_columns), columns
            )
            if table.key and not same_key:
                check_keys(migrated_df, table.key).enforce(table.name)
            is_additive = same_key and base_version.columns.items() <= columns.items()
            if not is_additive or new_columns.keys() & table.defaults.keys():
                added_folders, replaced_folders = (
                    change.write(migrated_df),
                    base_version.folders,
                )
        change.publish(added_folders, replaced_folders)
    return True


def convert_to_batch_table(warehouse: Warehouse, table: Table) -> bool:
    """Convert a streaming table to the batch table defined by ``table``.

    All rows are kept and the stream's private columns are dropped. A date-partitioned table is
    repartitioned by year; other tables keep their files. The conversion is atomic, so a failure
    leaves the table unchanged, and if it races with a micro-batch only the first commit succeeds.
    The stream can never write to the table again. Returns whether it was a streaming table.
    """
    with warehouse.change(table) as change:
        base_version = change.before
        if base_version.writer != STREAM_WRITER:
            return False
        columns = {name: base_version.columns[name] for name in base_version.public}
        change.declare(columns=columns, private=(), writer=BATCH_AFTER_HANDOVER)
        if base_version.is_by_day:
            _update_table_layout(change, warehouse.folder(table))
            change.publish(
                change.write(change.read(base_version.folders, columns)),
                base_version.folders,
            )
        else:
            change.publish()
    return True


def provision(warehouse: Warehouse, tables: Iterable[Table]) -> None:
    """Create or migrate each table. Idempotent, so it is safe to run before every load."""
    for table in tables:
        migrate(warehouse, table)


def provision_for_writer(warehouse: Warehouse, tables: Collection[Table]) -> None:
    """Provision tables for a batch or streaming job, raising if any has the other writer type."""
    for table in tables:
        warehouse.check_writer(table)
    provision(warehouse, tables)


def _update_table_layout(change: Change, folder: TableFolder) -> None:
    """Apply the declared partitioning, with a bucket count sized for the existing data."""
    declared_layout = folder.declared(folder.scan(change.before, change.before.folders))
    change.declare(partition=declared_layout.partition, buckets=declared_layout.buckets)
