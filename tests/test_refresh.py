"""Tests for the nightly refresh and for queries against the resulting warehouse."""

import pytest
from rollbook.errors import SourceError
from rollbook.plain_sql import load_sql
from rollbook.plans import jobs
from rollbook.reports import jobs as reports
from rollbook.warehouse import tables
from rollbook.warehouse.dashboards import Dashboards
from rollbook.warehouse.store import Warehouse
from rollbook.warehouse.views import publish_views
from tests.support import assert_matches_sql, make_df, land, collect_sorted


@pytest.fixture(scope="module")
def root(tmp_path_factory) -> str:
    return str(tmp_path_factory.mktemp("district"))


@pytest.fixture(scope="module")
def run_log(spark, rough_extracts, root):
    return jobs.refresh_warehouse(spark, rough_extracts, root)


def test_stored_tables_match_declared_schemas(spark, run_log, root):
    warehouse = Warehouse(spark, root)

    for table in tables.STAR_SCHEMA:
        stored_df = spark.read.parquet(warehouse.read(table).inputFiles()[0])
        assert stored_df.dtypes == list(table.columns.items())


def test_dashboards_support_staging_tables_and_query_parameters(spark, run_log, root):
    dashboards = Dashboards(spark, root)

    status_df = dashboards.sql(
        "SELECT status FROM ETL_RUNS WHERE source = :name", name="act"
    )

    assert collect_sorted(status_df) == [("success",)]
    assert (
        dashboards.sql("SELECT DISTINCT snapshot_at FROM acadience_benchmarks").count()
        == 1
    )


@pytest.mark.parametrize(
    "report", [reports.act_best_scores, reports.rise_weakest_strands]
)
def test_reports_on_stored_warehouse_match_reference_sql(
    spark, run_log, root, rough_extracts, report
):
    assert_matches_sql(report(spark, root), load_sql(report.__name__), rough_extracts)


def test_dashboards_reflect_subsequent_loads(spark, warehouse):
    with pytest.raises(SourceError, match="no warehouse"):
        Dashboards(spark, warehouse.root)
    students_df = make_df(
        spark, "local_id long, is_active boolean", [(1, True), (2, True)]
    )
    warehouse.upsert(tables.STUDENTS, students_df.filter("local_id = 1"))
    dashboards = Dashboards(spark, warehouse.root)
    query = "SELECT local_id FROM v_students_accountability"
    assert collect_sorted(dashboards.sql(query)) == [(1,)]

    warehouse.upsert(tables.STUDENTS, students_df)

    assert collect_sorted(dashboards.sql(query)) == [(1,), (2,)]
