"""Upsert a batch into existing rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr


def upsert_rows(
    target_df: DataFrame, batch_df: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return ``target_df`` after upserting a batch that may have only a subset of its columns.

    Columns in the batch overwrite existing values, even with null. Other columns keep their values
    and are null for new keys. Both sides must be unique by ``key_cols``, so the join has no skew.
    """
    update_cols = [name for name in batch_df.columns if name not in key_cols]
    updates_df = batch_df.selectExpr(
        *key_cols,
        "true AS _in_batch",
        *(f"`{name}` AS `_new_{name}`" for name in update_cols),
    )
    merge_exprs = {
        name: expr(f"if(_in_batch, `_new_{name}`, `{name}`)") for name in update_cols
    }
    return (
        target_df.join(updates_df, list(key_cols), "full")
        .withColumns(merge_exprs)
        .select(target_df.columns)
    )
