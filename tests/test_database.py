"""Tests for JDBC reads and writes against an embedded Derby database."""

import datetime
from decimal import Decimal

import pytest

from rollbook.errors import SourceError
from rollbook.sources.database import Database
from tests.support import create_embedded_database, make_df, collect_sorted


@pytest.fixture(scope="module")
def database(spark) -> Database:
    return create_embedded_database(spark)


@pytest.fixture(scope="module")
def visits(spark, database):
    rows = [(None if n % 7 == 0 else n**2 - 50, 2024 + n % 3) for n in range(60)] * 2
    visits_df = make_df(spark, "Student long, Year int", rows)
    database.append(visits_df, "visits")
    return visits_df


@pytest.fixture
def facts(spark):
    populated_row = (
        1,
        datetime.date(2025, 9, 1),
        Decimal("159.999999"),
        True,
        " é ",
        3,
    )
    schema = "id long, date date, days decimal(18,6), flag boolean, code string, term smallint"
    return make_df(spark, schema, [populated_row, populated_row, (None,) * 6])


def test_partitioned_read_fetches_every_row_once(spark, database, visits):
    df = database.read(spark, "visits", split_by="Student")

    assert df.rdd.getNumPartitions() == database.connections
    assert collect_sorted(df) == collect_sorted(visits)


def test_read_pushes_down_filters_and_prunes_columns(spark, database, visits):
    df = database.read(spark, "visits").filter("Year = 2025").select("Student")

    plan = df._jdf.queryExecution().executedPlan().toString()
    assert (
        "*EqualTo(Year,2025)" in plan and "ReadSchema: struct<Student:bigint>" in plan
    )


def test_read_per_year_reads_each_requested_year_once(spark, database, visits):
    query = '(SELECT * FROM visits WHERE "Year" = {year}) one_year'

    df = database.read_per_year(spark, query, [2026, 2024, 2026, 1999], "Student")

    assert collect_sorted(df) == collect_sorted(visits.filter("Year != 2025"))


@pytest.mark.parametrize("years", [[], ["2026; DROP TABLE visits"], [2025.0], [True]])
def test_years_must_be_integers(spark, database, years):
    with pytest.raises(ValueError):
        database.read_per_year(spark, "visits_{year}", years)


def test_one_failed_year_fails_the_extract(spark, database, visits):
    query = (
        '(SELECT 1 / ("Year" - 2025) AS x FROM visits WHERE "Year" = {year}) one_year'
    )

    with pytest.raises(Exception, match="divide by zero"):
        database.read_per_year(spark, query, [2024, 2025]).collect()


def test_from_conf_reads_session_config_and_repr_hides_password(spark):
    session = spark.newSession()
    with pytest.raises(SourceError, match="spark.shop.url"):
        Database.from_conf(session, "spark.shop")
    # The URL and password are dummy values.
    for key, value in {
        "url": "jdbc:none:x",
        "password": "swordfish",
        "connections": "3",
    }.items():
        session.conf.set(f"spark.shop.{key}", value)

    database = Database.from_conf(session, "spark.shop")

    assert database == Database("jdbc:none:x", {"password": "swordfish"}, 3)
    assert "swordfish" not in repr(database)


def with_duplicate_writes(database: Database, num_writes: int) -> Database:
    """Duplicate the first ``num_writes`` batched appends to simulate task retries after commit."""
    remaining = iter(range(num_writes))

    class DuplicatingDatabase(Database):
        def append(self, rows, table, *batch_rows):
            if batch_rows and next(remaining, None) is not None:
                super().append(rows, table)
            super().append(rows, table, *batch_rows)

    return DuplicatingDatabase(database.url)
