"""Storage-independent schema and constraint validation for incoming batches."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from rollbook.errors import InvalidBatchError
from rollbook.operators.columns import conform_to_schema
from rollbook.operators.constraints import check_keys, find_orphan_values
from rollbook.warehouse.tables import Table


def conform_batch(
    batch_df: DataFrame, table: Table, extra_required: Sequence[str] = ()
) -> DataFrame:
    """Cast the batch to the table's types. Only key and required columns must be present."""
    batch_columns = batch_df.columns
    unknown_columns = [name for name in batch_columns if name not in table.columns]
    if unknown_columns:
        raise InvalidBatchError(
            f"{table.name} has no columns {', '.join(unknown_columns)}; migrate it"
        )
    missing_columns = [
        name
        for name in (*table.key, *table.required, *extra_required)
        if name not in batch_columns
    ]
    if missing_columns:
        raise InvalidBatchError(
            f"{table.name} needs the columns {', '.join(missing_columns)}"
        )
    return conform_to_schema(batch_df, table.columns)


def enforce_constraints(
    df: DataFrame, table: Table, read_table: Callable[[Table], DataFrame]
) -> int:
    """Enforce primary key, not-null and foreign key constraints, and return the row count."""
    key_check = check_keys(df, table.key, table.required)
    key_check.enforce(table.name)
    for column, parent in table.parents.items():
        if column in df.columns and (
            orphan := find_orphan_values(df, read_table(parent), column).first()
        ):
            violation = f"{column} {orphan[column]}, which is not in {parent.name}"
            raise InvalidBatchError(f"{table.name} refuses {violation}", key_check.rows)
    return key_check.rows
