"""Entry points that load sources into a warehouse and return the stored data.

``data_dir`` contains the vendor CSV files, or extracts landed as Parquet. Without a
``warehouse_dir``, a job does a dry run into a new, empty warehouse in the scratch directory.
"""

import logging
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.errors import KeyConflictError, RefreshFailed
from rollbook.operators.columns import union_by_name
from rollbook.plans import intake
from rollbook.plans.loads import Loader
from rollbook.plans.preview import WarehousePreview
from rollbook.plans.refresh import refresh
from rollbook.session import run_concurrently
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources.opening import open_sources
from rollbook.transforms.benchmarks import COHORT, COMPOSITES
from rollbook.warehouse import staging, tables, views
from rollbook.warehouse.catalog import publish_to_catalog
from rollbook.warehouse.store import Warehouse

logger = logging.getLogger(__name__)


def load_students(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update the student dimension from all student exports and return one row per student."""
    with _open_loader(spark, data_dir, warehouse_dir) as loader:
        loader.students(latest_only=False)
    return loader.warehouse.read(tables.STUDENTS)


def offer_student_exports(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load CSV student exports one at a time, rejecting malformed ones; return a per-file report."""
    return intake.ingest_student_exports(Warehouse(spark, warehouse_dir), data_dir)


def load_schools(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update only the school dimension from all student exports and return one row per school."""
    with _open_loader(spark, data_dir, warehouse_dir) as loader:
        loader.schools(latest_only=False)
    return loader.warehouse.read(tables.SCHOOLS)


def load_homeroom(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load each student's homeroom course and teacher for the current year."""
    with _open_loader(spark, data_dir, warehouse_dir, settings) as loader:
        loader.homerooms()
    return loader.warehouse.read(tables.HOMEROOM)


def load_attendance_daily(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Aggregate the current year's period attendance to student-days and overwrite that year."""
    with _open_loader(spark, data_dir, warehouse_dir, settings) as loader:
        loader.attendance()
    attendance_df = loader.warehouse.read(tables.ATTENDANCE)
    return attendance_df.filter(col("school_year") == settings.school_year)


def backfill_attendance(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Atomically rebuild several years of daily attendance."""
    with _open_loader(spark, data_dir, warehouse_dir, settings) as loader:
        loader.attendance(settings.backfill_years)
    return loader.warehouse.read(tables.ATTENDANCE)


def enforce_attendance_key(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load attendance year by year, oldest first, enforcing a unique student-day key.

    A year with keys already stored under another year is rejected, logged, and then reloaded
    without the conflicting rows. Returns the stored and quarantined rows with their ``status``.
    """
    with _open_loader(spark, data_dir, warehouse_dir, settings) as loader:
        for year in settings.backfill_years:
            try:
                loader.attendance([year], refuse_clashes=True)
            except KeyConflictError:
                loader.attendance([year])
    stored_df = loader.warehouse.read(tables.ATTENDANCE).withColumn(
        "stored_year", col("school_year")
    )
    dfs_by_status = {
        "stored": stored_df,
        "quarantined": loader.warehouse.read(staging.ATTENDANCE_KEY_CONFLICTS),
    }
    return union_by_name(
        df.selectExpr(
            *tables.ATTENDANCE.columns, f"'{status}' AS status", "stored_year"
        )
        for status, df in dfs_by_status.items()
    )


def load_enrollment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Overwrite the current year's enrollment spells, flagging those that qualify as a full year."""
    with _open_loader(spark, data_dir, warehouse_dir, settings) as loader:
        loader.enrollment()
    enrollment_df = loader.warehouse.read(tables.ENROLLMENT)
    return enrollment_df.filter(col("school_year") == settings.school_year)


def backfill_enrollment(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Atomically rebuild several years of enrollment spells."""
    with _open_loader(spark, data_dir, warehouse_dir, settings) as loader:
        loader.enrollment(settings.backfill_years)
    return loader.warehouse.read(tables.ENROLLMENT)


def load_wida(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load English proficiency levels as one wide row per student and year."""
    with _open_loader(spark, data_dir, warehouse_dir) as loader:
        loader.wida()
    return loader.warehouse.read(tables.WIDA)


def load_acadience_reading(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update both benchmark fact tables from this year's exports and return the reading table."""
    with _open_loader(spark, data_dir, warehouse_dir) as loader:
        loader.benchmarks(latest_only=False)
    return loader.warehouse.read(tables.READING)


def load_acadience_math(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Update both benchmark fact tables from this year's exports and return the math table."""
    with _open_loader(spark, data_dir, warehouse_dir) as loader:
        loader.benchmarks(latest_only=False)
    return loader.warehouse.read(tables.MATH)


def backfill_acadience_history(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load past years' benchmark files and return the stored composite scores for both subjects."""
    with _open_loader(spark, data_dir, warehouse_dir) as loader:
        loader.benchmark_history()
    return union_by_name(
        loader.warehouse.read(table).selectExpr(
            f"'{composite.removesuffix('_composite')}' AS subject",
            "ssid",
            *COHORT,
            *(
                f"{composite}_{suffix} AS composite_{suffix}"
                for suffix in ("score", "status", "date")
            ),
            *(
                f"{composite}_{suffix} AS {suffix}"
                for suffix in ("class_rank", "quartile")
            ),
        )
        for table, composite in COMPOSITES.items()
    )


def load_acadience_monitoring(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load progress-monitoring probes as one median score per student, day and measure."""
    with _open_loader(spark, data_dir, warehouse_dir) as loader:
        loader.monitoring()
    return loader.warehouse.read(tables.MONITORING)


def load_act(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load the ACT attempts from the latest roster, with state IDs and ranks."""
    with _open_loader(spark, data_dir, warehouse_dir) as loader:
        loader.act()
    return loader.warehouse.read(tables.ACT)


def load_aspire_plus(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load Aspire Plus state test results for grades 9 and 10, ranking each scale score."""
    with _open_loader(spark, data_dir, warehouse_dir, settings) as loader:
        loader.aspire_plus()
    return loader.warehouse.read(tables.ASPIRE_PLUS)


def load_rise_ela(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load state language arts test results for grades 3-8, with strand levels and ranks."""
    return _load_rise(spark, data_dir, warehouse_dir, "ela")


def load_rise_math(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load state math test results for grades 3-8, with strand levels and ranks."""
    return _load_rise(spark, data_dir, warehouse_dir, "math")


def load_rise_science(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load state science test results for grades 4-8, with strand levels and ranks."""
    return _load_rise(spark, data_dir, warehouse_dir, "science")


def load_rise_writing(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load state writing test results for grades 5 and 8, with old and new rubrics in one table."""
    return _load_rise(spark, data_dir, warehouse_dir, "writing")


def load_toscrf(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Load the reading fluency workbooks, ranking scores within school, grade and testing window."""
    with _open_loader(spark, data_dir, warehouse_dir, settings) as loader:
        loader.toscrf()
    return loader.warehouse.read(tables.TOSCRF)


def refresh_warehouse(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    school_year: int = DEFAULT_SETTINGS.school_year,
    skip: str | Iterable[str] = (),
    raise_on_failure: bool = False,
    catalog_prefix: str | None = None,
) -> DataFrame:
    """Run the nightly refresh and return its run log entries, one per source.

    A failed source is reported in ``status``, and also raises if ``raise_on_failure`` is set.
    If ``catalog_prefix`` is given, even as "", both namespaces are registered in the Spark catalog.
    """
    warehouse = Warehouse(spark, warehouse_dir)
    run_id = uuid.uuid4().hex
    settings = replace(DEFAULT_SETTINGS, school_year=school_year)
    if catalog_prefix is not None:
        publish_to_catalog(warehouse, catalog_prefix, settings)
    try:
        with open_sources(spark, data_dir) as sources:
            refresh(sources, warehouse, settings, skip, run_id)
    except RefreshFailed as error:
        if raise_on_failure:
            raise
        logger.error("the refresh is incomplete; %s", error)
    run_log_df = warehouse.log.read().filter(col("run_id") == run_id)
    return run_log_df.select("source", "status", "row_count", "error_message")


def view_reading_series(spark: SparkSession, location: str) -> DataFrame:
    """Publish the latest year's reading scores as benchmark and progress-monitoring series."""
    return _build_view(spark, location, views.score_series("reading"))


def view_math_series(spark: SparkSession, location: str) -> DataFrame:
    """Publish the latest year's math scores as benchmark and progress-monitoring series."""
    return _build_view(spark, location, views.score_series("math"))


def view_students_accountability(
    spark: SparkSession, location: str, settings: Settings = DEFAULT_SETTINGS
) -> DataFrame:
    """Publish active students with their subgroups and full-year status at their school."""
    view = views.build_students_accountability_view(settings.full_year_days)
    return _build_view(spark, location, view, settings)


@contextmanager
def _open_loader(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None,
    settings: Settings = DEFAULT_SETTINGS,
) -> Iterator[Loader]:
    with open_sources(spark, data_dir) as sources:
        yield Loader(sources, Warehouse(spark, warehouse_dir), settings)


def _load_rise(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None, subject: str
) -> DataFrame:
    with _open_loader(spark, data_dir, warehouse_dir) as loader:
        loader.rise([subject])
    return loader.warehouse.read(tables.RISE[subject])


def _build_view(
    spark: SparkSession,
    location: str,
    view: views.View,
    settings: Settings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Publish and return a view over the warehouse at ``location``.

    If ``location`` is an input directory instead, the view's input tables are first materialized in
    a new warehouse, since dashboards query too often to clean the extracts on every read.
    """
    warehouse = Warehouse(spark, location)
    if not warehouse.exists():
        warehouse = Warehouse(spark)
        with open_sources(spark, location) as sources:

            def materialize_table(table: tables.Table) -> None:
                warehouse.replace(
                    table, WarehousePreview(sources, settings).read(table)
                )

            run_concurrently(
                spark, *(partial(materialize_table, table) for table in view.inputs)
            )
    views.publish_views(warehouse, [view])
    return spark.table(view.name)
