"""SparkSession setup and the session helpers shared by all jobs."""

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import from_json, inline, lit

from rollbook.errors import RollbookError
from rollbook.filesystem import FileSystem

_MAX_CONCURRENT_STEPS = 16

# Roughly one million attendance marks as shuffle data, or a few million as stored on disk.
_SMALL_TASK_BYTES = 8 << 20
_SMALL_TASK_PARTITIONS = 512

_current_cleanup_stack: ContextVar[ExitStack | None] = ContextVar(
    "working_copies", default=None
)

RECOMMENDED_CONF = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if that introduces an extra shuffle downstream.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The JVM does not JIT-compile larger methods, and casting a wide export would generate one.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The refresh runs more concurrent plans than the default codegen cache can hold.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # By default, listing hundreds of daily partitions or CSV files launches one task per path.
    "spark.sql.sources.parallelPartitionDiscovery.parallelism": "32",
    # Recording the call site of every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def start_session(conf: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended config, overridden by ``conf``."""
    builder = SparkSession.builder.appName("rollbook")
    return builder.config(map={**RECOMMENDED_CONF, **(conf or {})}).getOrCreate()


def clone_session(spark: SparkSession, conf: Mapping[str, str | int]) -> SparkSession:
    """Clone the session and apply ``conf`` to the clone, leaving the original unchanged."""
    cloned = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    for key, value in conf.items():
        cloned.conf.set(key, value)
    return cloned


def clone_session_with_small_tasks(spark: SparkSession) -> SparkSession:
    """Clone the session with smaller partitions, for aggregating highly compressed data.

    Spark sizes tasks by compressed bytes. For rows that are far larger in memory than on disk, it
    would otherwise assign many millions of groups to each task.
    """
    conf = spark._jsparkSession.sessionState().conf()
    aqe_prefix = "spark.sql.adaptive"
    advisory_size = spark.conf.get(f"{aqe_prefix}.advisoryPartitionSizeInBytes")
    advisory_size = (
        spark._jvm.org.apache.spark.network.util.JavaUtils.byteStringAsBytes(
            advisory_size
        )
    )
    num_partitions = max(conf.numShufflePartitions(), _SMALL_TASK_PARTITIONS)
    overrides = {
        "spark.sql.files.maxPartitionBytes": min(
            conf.filesMaxPartitionBytes(), _SMALL_TASK_BYTES
        ),
        f"{aqe_prefix}.advisoryPartitionSizeInBytes": min(
            advisory_size, _SMALL_TASK_BYTES
        ),
        f"{aqe_prefix}.coalescePartitions.initialPartitionNum": num_partitions,
    }
    return clone_session(spark, overrides)


def rebind_to_session(spark: SparkSession, rows: DataFrame) -> DataFrame:
    """Rebind a DataFrame from a cloned session to ``spark``."""
    # A union uses the session of its left side, which is empty here and gets optimized away.
    null_cols = (
        lit(None).cast(field.dataType).alias(field.name) for field in rows.schema
    )
    return spark.range(0).select(*null_cols).limit(0).union(rows)


def get_conf_by_prefix(spark: SparkSession, prefix: str) -> dict[str, str]:
    """Return the session's ``{prefix}.{name}`` config entries, keyed by ``name``."""
    return {
        key.removeprefix(f"{prefix}."): value
        for key, value in spark.conf.getAll.items()
        if key.startswith(f"{prefix}.")
    }


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as set by ``spark.checkpoint.dir``.

    In local mode only, this falls back to a temporary directory if none is configured.
    """
    sc = spark.sparkContext
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RollbookError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        shared_dir = tempfile.mkdtemp(prefix="rollbook-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{purpose}-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint to the shared directory, to truncate a narrow DataFrame's lineage in a loop."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def materialize(
    rows: DataFrame, purpose: str, until: ExitStack | None = None
) -> DataFrame:
    """Compute a DataFrame once, as Parquet in the shared directory, so it survives executor loss.

    The files are deleted when ``until`` is closed, or otherwise when the enclosing
    :func:`working_copies` block exits. Without either, they are not cleaned up.
    """
    spark = rows.sparkSession
    shared_dir = get_shared_dir(spark)
    output_dir = FileSystem(spark, shared_dir).new_folder(f"{shared_dir}/{purpose}-")
    if until := until or _current_cleanup_stack.get():
        until.callback(output_dir.remove)
    rows.write.parquet(output_dir.path)
    return spark.read.schema(rows.schema).parquet(output_dir.path)


@contextmanager
def materialized(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Context manager form of :func:`materialize` that deletes the files on exit."""
    with ExitStack() as stack:
        yield materialize(rows, purpose, until=stack)


@contextmanager
def working_copies() -> Iterator[None]:
    """Delete the data this thread materializes inside the block on exit, even after an error.

    An operator's result reads these temporary files lazily, so write it before leaving the block.
    """
    with ExitStack() as stack:
        stack.callback(_current_cleanup_stack.reset, _current_cleanup_stack.set(stack))
        yield


def get_observed_metrics(observation: Observation) -> dict[str, Any]:
    """Return a finished job's observed metrics, or an empty dict if Spark pruned an empty plan."""
    return observation.get if observation._jo.getRow().length() else {}


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps concurrently and return their results in order.

    All steps run to completion before the first error is raised.
    """
    with ThreadPoolExecutor(_MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]


def create_small_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a DataFrame from a few summary rows that can be read without a Python worker."""
    parsed = from_json(lit(json.dumps(list(rows))), f"array<struct<{schema}>>")
    return spark.range(1, numPartitions=1).select(inline(parsed))
