"""Helpers shared by the tests."""

import math
import os
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rollbook.session import start_session
from rollbook.sources.database import Database
from rollbook.sources.extracts import Extract


def create_local_session(scratch_dir: Path) -> SparkSession:
    """Create a local session tuned for small data, where C2 JIT costs more than it saves."""
    spark = start_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(scratch_dir),
            "spark.sql.warehouse.dir": str(scratch_dir / "catalog"),
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC"
                f" -XX:+UseTransparentHugePages -Dderby.stream.error.file={scratch_dir}/derby.log"
            ),
        }
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def run_checks_concurrently(
    request, check: Callable[[str], None]
) -> Iterator[dict[str, Future]]:
    """Submit ``check`` to a thread pool for each selected ``name`` parameter in a test module.

    Small Spark jobs are dominated by planning and scheduling, so concurrency saves a lot of time.
    """
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    names = [
        item.callspec.params["name"]
        for item in module_items
        if "name" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check, name) for name in names}
    pool.shutdown(cancel_futures=True)


@contextmanager
def work_done(spark: SparkSession) -> Iterator[Counter]:
    """Sum metrics such as ``inputRecords`` over the block's jobs. Totals are populated on exit."""
    sc = spark.sparkContext
    job_group = uuid.uuid4().hex
    metrics = Counter()
    sc.setJobGroup(job_group, "measured")
    try:
        yield metrics
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    jobs = list(map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group)))
    metrics["jobs"] = len(jobs)
    for stage in {
        stage for job in jobs for stage in job.stageIds if tracker.getStageInfo(stage)
    }:
        stage_metrics = sc._jsc.sc().statusStore().lastStageAttempt(stage)
        for name in ("inputRecords", "shuffleWriteRecords", "shuffleWriteBytes"):
            metrics[name] += getattr(stage_metrics, name)()


@contextmanager
def written_plans() -> Iterator[list[str]]:
    """Capture the physical plan of every Parquet write inside the block, from any thread."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_and_write(writer: DataFrameWriter, *args, **kwargs) -> None:
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    with patch.object(DataFrameWriter, "parquet", capture_and_write):
        yield plans


def without_broadcasts(spark: SparkSession) -> SparkSession:
    """Return a new session with automatic broadcast joins disabled, to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    return session


def get_sample_extracts_dir(scale_factor: str) -> str:
    """Return the directory of sample extracts for the given scale factor."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def create_embedded_database(spark: SparkSession) -> Database:
    """Create an empty in-memory Derby database in the session's JVM."""
    url = f"jdbc:derby:memory:test{uuid.uuid4().hex}"
    spark._jvm.java.sql.DriverManager.getConnection(f"{url};create=true").close()
    return Database(url, connections=3)


def make_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def land(directory: Path, extract: Extract, rows: Iterable[Mapping]) -> None:
    """Write an extract as Parquet. Omitted columns are null; ``row_id`` defaults to row number."""
    schema = to_arrow_schema(StructType.fromDDL(extract.schema))
    records = [{"row_id": row_id, **row} for row_id, row in enumerate(rows, 1)]
    pq.write_table(
        pa.Table.from_pylist(records, schema), directory / f"{extract.name}.parquet"
    )


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as sorted tuples, nulls first."""
    return sort_rows(map(tuple, (df.select(*columns) if columns else df).collect()))


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(rows, key=_sort_key)


def run_duckdb_sql(query: str, directory: str | Path) -> pa.Table:
    """Run a DuckDB query over the extracts in a directory."""
    with duckdb.connect() as connection:
        for path in Path(directory).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(query))


def assert_matches_sql(df: DataFrame, query: str, directory: str | Path) -> None:
    """Assert that columns and rows match the DuckDB query result, within float tolerance."""
    expected = run_duckdb_sql(query, directory)
    assert df.columns == expected.column_names
    expected_rows = zip(*(column.to_pylist() for column in expected.columns))
    assert_same_rows(map(tuple, df.collect()), expected_rows)


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def _is_close(found, wanted) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(found, (list, tuple)) and isinstance(wanted, (list, tuple)):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    return found == wanted


def _sort_key(value):
    if isinstance(value, (list, tuple)):
        return 1, [_sort_key(item) for item in value]
    if isinstance(value, float):
        return 1, round(value, 7)
    return (0, 0) if value is None else (1, value)
