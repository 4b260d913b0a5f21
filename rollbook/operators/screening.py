"""Row validation rules that record why a row is rejected.

Each source defines its rules once. The load keeps the valid rows, and the run log and quality
reports count the rejected ones, so the metrics cannot drift from the actual filtering.
"""

from collections.abc import Callable, Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import coalesce, count, expr, lit, min_by, struct, when

from rollbook.session import get_observed_metrics

PASSED = "passed"


class ScreenedRows:
    """A DataFrame with an ordered set of rejection rules.

    Each rule maps a rejection reason to a condition. A condition that is null counts as false.
    """

    def __init__(self, rows: DataFrame, rules: Mapping[str, Column | str]):
        self.rows = rows
        self._rules = {
            reason: expr(rule) if isinstance(rule, str) else rule
            for reason, rule in rules.items()
        }

    def passed(self) -> DataFrame:
        """Return the rows that no rule rejects."""
        valid_df = self.rows
        for condition in self._rules.values():
            valid_df = valid_df.filter(~coalesce(condition, lit(False)))
        return valid_df

    def with_reason(self) -> DataFrame:
        """Return all rows, with ``reason`` set to the first matching rule or ``passed``."""
        reason_exprs = [
            when(condition, reason) for reason, condition in self._rules.items()
        ]
        return self.rows.withColumn("reason", coalesce(*reason_exprs, lit(PASSED)))

    def dropped(self) -> DataFrame:
        """Return the rejected rows with their ``reason``."""
        return self.with_reason().filter(f"reason != '{PASSED}'")

    def passed_counting(
        self, weight: str
    ) -> tuple[DataFrame, Callable[[], dict[str, int]]]:
        """Return the :meth:`passed` rows and a callable that gives :meth:`counts` after they are written.

        The counts are observed during the write, avoiding a second scan. Do not shuffle before the
        write: Spark counts final-stage metrics once, but double-counts a retried earlier stage.
        """
        observation = Observation()
        reasons = (*self._rules, PASSED)
        count_exprs = (
            expr(f"sum(if(reason = '{r}', {weight}, 0)) AS {r}") for r in reasons
        )
        valid_df = (
            self.with_reason()
            .observe(observation, *count_exprs)
            .filter(f"reason = '{PASSED}'")
        )
        return valid_df.drop("reason"), lambda: {
            r: get_observed_metrics(observation).get(r) or 0 for r in reasons
        }

    def firsts(
        self,
        key_cols: Sequence[str],
        order_cols: Sequence[str],
        only: Collection[str] | None = None,
    ) -> DataFrame:
        """Return the first row per ``reason`` and key, with the group's row ``count``.

        This lets one scan of the source serve both the load and :meth:`counts_of`. If ``only`` is
        given, all other source columns are dropped.
        """
        columns = [name for name in self.rows.columns if only is None or name in only]
        # Build the struct before aggregating so each row is copied as one block, not field by field.
        packed = self.with_reason().select(
            "reason",
            *key_cols,
            struct(*columns).alias("_row"),
            struct(*order_cols).alias("_order"),
        )
        per_key = packed.groupBy("reason", *key_cols).agg(
            min_by("_row", "_order").alias("row"), count("*").alias("count")
        )
        return per_key.select("row.*", "reason", "count")

    def counts(self, key_cols: Sequence[str] = (), weight: str = "1") -> dict[str, int]:
        """Count rows per reason, weighted by ``weight``. Given a key, also count duplicates that pass."""
        per_key = (
            self.with_reason()
            .groupBy("reason", *key_cols)
            .agg(expr(f"sum({weight}) AS count"))
        )
        return self.counts_of(per_key, with_repeats=bool(key_cols))

    def counts_of(
        self, per_key: DataFrame, with_repeats: bool = True
    ) -> dict[str, int]:
        """Compute :meth:`counts` from a DataFrame with one ``count`` per ``reason`` and key."""
        per_reason = per_key.groupBy("reason").agg(
            expr("sum(count) AS total"),
            expr("count_if(count > 1) AS repeated_keys"),
            expr("sum(count - 1) AS surplus_rows"),
        )
        duplicate_metrics = ("repeated_keys", "surplus_rows") if with_repeats else ()
        counts = dict.fromkeys((*self._rules, PASSED, *duplicate_metrics), 0)
        for row in per_reason.collect():
            counts[row.reason] = row.total
            if row.reason == PASSED:
                counts.update({name: row[name] for name in duplicate_metrics})
        return counts
