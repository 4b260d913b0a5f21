"""Warehouse tables computed on demand from the sources, without being persisted.

Reports and quality checks use the preview to validate extracts before loading. It applies the
same transforms as the loads, and Spark prunes the columns that a report does not read.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from rollbook.operators.columns import conform_to_schema
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.sources.extracts import Sources
from rollbook.sources.opening import open_sources
from rollbook.transforms import (
    act,
    aspire_plus,
    attendance,
    benchmarks,
    enrollment,
    homeroom,
    monitoring,
    rise,
    students,
    toscrf,
    wida,
)
from rollbook.warehouse import tables
from rollbook.warehouse.store import Warehouse
from rollbook.warehouse.tables import Table
from rollbook.warehouse.views import TableReader

_RISE_SUBJECTS = {table: subject for subject, table in tables.RISE.items()}


@dataclass(frozen=True)
class WarehousePreview:
    """Computes the tables that loading every export in order into an empty warehouse would produce.

    With ``backfilled``, past years of attendance, enrollment and benchmarks are included.
    """

    sources: Sources
    settings: Settings = DEFAULT_SETTINGS
    backfilled: bool = True

    def read(self, table: Table) -> DataFrame:
        sources, settings = self.sources, self.settings
        years = settings.backfill_years if self.backfilled else [settings.school_year]
        match table:
            case tables.SCHOOLS:
                return students.schools(sources.student_exports())
            case tables.STUDENTS:
                return students.students(sources.student_exports())
            case tables.HOMEROOM:
                return homeroom.homerooms(sources.homerooms(), settings.school_year)
            case tables.ATTENDANCE:
                return attendance.student_days(sources.attendance(years))
            case tables.ENROLLMENT:
                return enrollment.spells(sources.spells(years), settings.full_year_days)
            case tables.WIDA:
                return wida.pivot_levels(sources.wida_scores())
            case tables.READING | tables.MATH:
                read_files = (
                    sources.benchmark_files
                    if self.backfilled
                    else sources.benchmark_exports
                )
                return benchmarks.build_fact(
                    benchmarks.clean_benchmarks(read_files(), sources.school_aliases()),
                    table,
                )
            case tables.MONITORING:
                probes = monitoring.clean_probes(
                    sources.probes(), sources.school_aliases()
                )
                return monitoring.filter_non_conflicting(
                    monitoring.compute_daily_medians(probes)
                )
            case tables.ACT:
                cleaned_df = act.clean_roster(act.screen(sources.act_roster()))
                return act.build_sittings(cleaned_df, sources.act_crosswalks())
            case tables.ASPIRE_PLUS:
                cleaned_df = aspire_plus.results(
                    sources.aspire_files(settings.state_test_years)
                )
                missing_columns = {
                    name: lit(None)
                    for name in table.columns.keys() - set(cleaned_df.columns)
                }
                return conform_to_schema(
                    cleaned_df.withColumns(missing_columns), table.columns
                )
            case (
                tables.RISE_ELA
                | tables.RISE_MATH
                | tables.RISE_SCIENCE
                | tables.RISE_WRITING
            ):
                subject = _RISE_SUBJECTS[table]
                raw_df = sources.rise_files(settings.state_test_years, [subject])
                return rise.results(raw_df, subject)
            case tables.TOSCRF:
                sheets = sources.fluency_sheets(settings.fluency_workbooks)
                return toscrf.rank_entries(toscrf.build_entries(sheets))
        raise ValueError(f"no source fills {table.name}")


def open_tables(
    spark: SparkSession,
    location: str,
    settings: Settings = DEFAULT_SETTINGS,
    *,
    backfilled: bool = True,
) -> TableReader:
    """Return the warehouse at ``location``, or a preview if ``location`` is an input directory."""
    warehouse = Warehouse(spark, location)
    if warehouse.exists():
        return warehouse
    return WarehousePreview(
        open_sources(spark, location, allow_missing=True), settings, backfilled
    )
