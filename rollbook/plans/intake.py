"""Ingest student exports one file at a time, so that a malformed file does not block the others."""

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from rollbook.errors import InvalidBatchError, SourceError
from rollbook.operators.columns import union_by_name
from rollbook.plans.loads import Loader
from rollbook.sources.csv_files import CsvExportReader
from rollbook.sources.live import LiveSources, parse_export_time
from rollbook.warehouse.run_log import FAILURE, SUCCESS
from rollbook.warehouse.staging import STUDENT_SNAPSHOTS
from rollbook.warehouse.store import Warehouse
from rollbook.warehouse.tables import STUDENTS

logger = logging.getLogger(__name__)


def ingest_student_exports(warehouse: Warehouse, data_dir: str) -> DataFrame:
    """Run the student load on each CSV student export under ``data_dir``, oldest first.

    A rejected export changes no table and is recorded as a failure in the run log. Returns one row
    per export: ``exported_at``, the :meth:`CsvExportReader.audit` metrics, the load ``status``, and
    the warehouse's ``staged_rows`` and ``stored_students`` counts after that load.
    """
    spark, load_results = warehouse.spark, []
    files = LiveSources(spark, data_dir).student_files()
    for file in files:
        status = SUCCESS
        try:
            with LiveSources(spark, data_dir, chosen_exports=[file.name]) as sources:
                Loader(sources, warehouse).students()
        except (SourceError, InvalidBatchError) as error:
            logger.error("%s is refused: %s", file.name, error)
            status = FAILURE
        stored_df = union_by_name(
            warehouse.read(table).selectExpr(f"{table is STUDENTS} AS is_student")
            for table in (STUDENT_SNAPSHOTS, STUDENTS)
        )
        load_results.append(
            stored_df.select(
                lit(file.name).alias("file_name"),
                lit(parse_export_time(file)).cast("timestamp_ntz").alias("exported_at"),
                lit(status).alias("status"),
                expr("count_if(NOT is_student) AS staged_rows"),
                expr("count_if(is_student) AS stored_students"),
            )
        )
    return (
        CsvExportReader(spark, files)
        .audit()
        .join(union_by_name(load_results), "file_name")
        .select(
            *(
                "exported_at",
                "records",
                "short_records",
                "surplus_records",
                "first_surplus",
            ),
            *("status", "staged_rows", "stored_students"),
        )
    )
