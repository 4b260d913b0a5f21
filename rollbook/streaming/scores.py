"""Streaming jobs for medians and ranks, whose results depend on rows from other micro-batches.

Neither can be updated from the new rows alone, so each micro-batch reads the stored rows for only
the affected keys or cohorts and recomputes those.
"""

from contextlib import ExitStack

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rollbook.operators.columns import conform_to_schema, union_by_name
from rollbook.operators.lookup import skew_aware_join, many
from rollbook.session import materialize, materialized, run_concurrently
from rollbook.settings import OPEN_ENDED_SETTINGS, Settings
from rollbook.sources.landed import filter_window_tabs
from rollbook.streaming.deliveries import build_foreach_batch_writer
from rollbook.transforms import monitoring, toscrf
from rollbook.warehouse.migrations import provision_for_writer
from rollbook.warehouse.staging import get_quarantine_table
from rollbook.warehouse.store import Warehouse
from rollbook.warehouse.tables import MONITORING, STAGING, TOSCRF, Table
from rollbook.warehouse.versions import IdempotencyKey

STAGED_PROBES = Table(
    "single_probes",
    {**MONITORING.columns, "score": "double", "row_id": "bigint"},
    namespace=STAGING,
).streamed("assessment_date")
LIVE_MONITORING = MONITORING.streamed("assessment_date")
MONITORING_CONFLICTS = (
    get_quarantine_table(MONITORING)
    .extended(**MONITORING.columns)
    .streamed("assessment_date")
)

# Store each row's position in the sheet, since deduplication keeps a student's topmost row.
LIVE_FLUENCY = TOSCRF.streamed(row_id="bigint")


def follow_monitoring(
    probes: DataFrame, aliases: DataFrame, warehouse: Warehouse, checkpoint: str
) -> DataStreamWriter:
    """Build a stream writer that maintains exact daily medians as individual scores arrive.

    A key whose probes start to conflict is moved from the fact table to quarantine.
    """
    provision_for_writer(warehouse, [LIVE_MONITORING, MONITORING_CONFLICTS])

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        warehouse.check_writer(LIVE_MONITORING)
        with ExitStack() as stack:
            new_probes = materialize(
                monitoring.clean_probes(batch_df, aliases), "probes", stack
            )
            warehouse.append(STAGED_PROBES, new_probes, idempotency_key)
            new_keys = many(new_probes.select(*MONITORING.key).distinct())
            staged_probes = warehouse.read(STAGED_PROBES, near=new_probes)
            affected_probes = skew_aware_join(
                staged_probes, new_keys, MONITORING.key, "left_semi"
            )
            medians = materialize(
                monitoring.compute_daily_medians(affected_probes, stack),
                "medians",
                stack,
            )
            keys = medians.select(*MONITORING.key)
            valid = monitoring.filter_non_conflicting(medians)
            conflicts = monitoring.filter_conflicting(medians)
            run_concurrently(
                warehouse.spark,
                lambda: warehouse.replace_matching(LIVE_MONITORING, keys, valid),
                lambda: warehouse.replace_matching(
                    MONITORING_CONFLICTS, keys, conflicts
                ),
            )

    return build_foreach_batch_writer(probes, checkpoint, process_batch)


def follow_fluency_ranks(
    sheets: DataFrame,
    warehouse: Warehouse,
    checkpoint: str,
    settings: Settings = OPEN_ENDED_SETTINGS,
) -> DataStreamWriter:
    """Build a stream writer that re-ranks affected cohorts as teachers enter fluency scores."""
    provision_for_writer(warehouse, [LIVE_FLUENCY])

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        warehouse.check_writer(LIVE_FLUENCY)
        new_entries = toscrf.build_entries(batch_df)
        existing = warehouse.read(LIVE_FLUENCY, near=new_entries)
        # A new row can replace a student's stored row, so their previous cohort is affected too.
        matched = existing.join(new_entries, list(TOSCRF.key), "left_semi")
        cohort_expr = f"struct({', '.join(toscrf.COHORT)}) AS cohort"
        changed = union_by_name([matched, new_entries])
        with materialized(
            changed.selectExpr(cohort_expr).distinct(), "touched"
        ) as affected_cohorts:
            cohort_rows = skew_aware_join(
                existing.selectExpr("*", cohort_expr),
                affected_cohorts,
                ["cohort"],
                "left_semi",
            )
            stored = conform_to_schema(cohort_rows, toscrf.ENTRY_COLUMNS)
            with materialized(
                toscrf.deduplicate_entries(stored.unionByName(new_entries)), "cohorts"
            ) as entries:
                ranked = toscrf.rank_entries(entries, LIVE_FLUENCY)
                warehouse.replace_matching(LIVE_FLUENCY, stored, ranked, on=TOSCRF.key)

    return build_foreach_batch_writer(
        filter_window_tabs(sheets, settings.fluency_workbooks),
        checkpoint,
        process_batch,
    )
