"""School name normalization. Inconsistent spellings would split a ranking cohort."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce


def with_canonical_school(df: DataFrame, aliases: DataFrame) -> DataFrame:
    """Replace ``school_name`` with its canonical name where it exactly matches a known alias.

    There is no broadcast hint: Spark auto-broadcasts the alias table while its measured size allows.
    """
    alias_lookup = aliases.selectExpr("alias_name AS school_name", "canonical_name")
    return (
        df.join(alias_lookup, "school_name", "left")
        .withColumn("school_name", coalesce("canonical_name", "school_name"))
        .drop("canonical_name")
    )
