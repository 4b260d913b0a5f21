"""ETL run log with one row per load, successful or failed."""

import json
import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from rollbook.errors import InvalidBatchError
from rollbook.filesystem import FileSystem, escape_glob
from rollbook.session import create_small_df

logger = logging.getLogger(__name__)

TABLE_NAME = "etl_runs"
SUCCESS = "success"
FAILURE = "failure"

SCHEMA = (
    "id string, run_id string, source string, status string, row_count bigint,"
    " error_message string, started_at timestamp, finished_at timestamp,"
    " counts map<string, bigint>"
)


def _now() -> datetime:
    return datetime.now(timezone.utc)


@dataclass
class LogEntry:
    """Log record for a running load, which sets ``row_count`` and the data-quality ``counts``."""

    source: str
    run_id: str
    id: str = field(default_factory=lambda: uuid.uuid4().hex)
    status: str = SUCCESS
    row_count: int | None = None
    error_message: str | None = None
    started_at: datetime = field(default_factory=_now)
    finished_at: datetime | None = None
    counts: dict[str, int] = field(default_factory=dict)


class RunLog:
    """Run log stored as a directory with one single-line JSON file per load.

    Writing an entry does not run a Spark job, so concurrent loads never contend for the log,
    and failures are recorded even when the cluster itself is down.
    """

    def __init__(self, spark: SparkSession, fs: FileSystem, path: str):
        self._spark = spark
        self._files = fs
        self.path = path

    @contextmanager
    def record(self, source: str, run_id: str | None = None) -> Iterator[LogEntry]:
        """Record the outcome of the enclosed block. Exceptions are logged and re-raised."""
        entry = LogEntry(source, run_id or uuid.uuid4().hex)
        try:
            yield entry
        except Exception as error:
            entry.status = FAILURE
            entry.error_message = f"{type(error).__name__}: {error}"
            entry.row_count = (
                error.rows_attempted if isinstance(error, InvalidBatchError) else None
            )
            self._append(entry)
            raise
        self._append(entry)

    def read(self) -> DataFrame:
        if not self._files.exists(self.path):
            return create_small_df(self._spark, [], SCHEMA)
        return self._spark.read.schema(SCHEMA).json(self.path)

    def as_query(self) -> str:
        """Return the SQL for a view that reads the current log each time it is queried."""
        escaped_path = escape_glob(self._files.make_folder(self.path)).replace(
            "`", "``"
        )
        return f"SELECT inline(array(from_json(value, '{SCHEMA}'))) FROM text.`{escaped_path}`"

    def finished_sources(self, run_id: str) -> set[str]:
        """Return the sources that the given run has loaded successfully."""
        if not self._files.exists(self.path):
            return set()
        succeeded_df = self.read().filter(
            (col("run_id") == run_id) & (col("status") == SUCCESS)
        )
        return {row.source for row in succeeded_df.select("source").collect()}

    def _append(self, entry: LogEntry) -> None:
        entry.finished_at = _now()
        logger.info(
            "%s: %s, %s rows %s",
            entry.source,
            entry.status,
            entry.row_count,
            entry.counts,
        )
        line = json.dumps(asdict(entry), default=datetime.isoformat)
        try:
            self._files.create(f"{self.path}/{entry.id}.json", line + "\n")
        except Exception:
            logger.warning(
                "could not write the run log for %s", entry.source, exc_info=True
            )
