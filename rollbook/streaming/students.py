"""Streaming upserts into the student and school dimensions as exports land."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from rollbook.streaming.deliveries import build_foreach_batch_writer
from rollbook.transforms import students
from rollbook.warehouse.migrations import provision_for_writer
from rollbook.warehouse.store import Warehouse
from rollbook.warehouse.tables import SCHOOLS, STUDENTS
from rollbook.warehouse.versions import IdempotencyKey

# Store lineage with each row so that an older export never overwrites a newer one.
_LINEAGE_COLUMNS = {"exported_at": "timestamp_ntz", "row_id": "bigint"}
LIVE_SCHOOLS = SCHOOLS.streamed(**_LINEAGE_COLUMNS)
LIVE_STUDENTS = STUDENTS.streamed(**_LINEAGE_COLUMNS)


def follow_students(
    exports: DataFrame, warehouse: Warehouse, checkpoint: str
) -> DataStreamWriter:
    """Build a stream writer that upserts schools and students, tolerating out-of-order exports."""
    provision_for_writer(warehouse, [LIVE_SCHOOLS, LIVE_STUDENTS])

    def process_batch(batch_df: DataFrame, idempotency_key: IdempotencyKey) -> None:
        warehouse.upsert(
            LIVE_SCHOOLS,
            students.get_latest_schools(students.extract_school_rows(batch_df)),
            combine=lambda stored, updates: students.get_latest_schools(
                stored.unionByName(updates)
            ),
        )
        latest_students = students.get_latest_students(
            students.screen(batch_df).passed()
        )
        warehouse.upsert(
            LIVE_STUDENTS,
            students.to_dimension_rows(latest_students, *_LINEAGE_COLUMNS),
            combine=lambda stored, updates: students.get_latest_students(
                stored.unionByName(updates)
            ),
        )

    return build_foreach_batch_writer(exports, checkpoint, process_batch)
