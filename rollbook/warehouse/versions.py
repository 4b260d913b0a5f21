"""Atomic commits for tables of plain Parquet directories, using write-audit-publish.

Overwriting partitions in place can fail partway through, and deletes rows that a merge is still
reading. Instead, Spark writes each load to a new directory, and a small JSON version file then
lists the partitions that make up the table::

    fact_wida/data/load=3f9c.../year_folder=24-25/part-*.parquet
    fact_wida/versions/0000000002.json

Readers use the latest version file. Files orphaned by a failed load are not referenced by any
version and are never read. Each table supports one writer at a time. Partitioning and bucketing
are native Spark features.
"""

import json
import time
import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import asdict, dataclass, field, replace
from datetime import timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from rollbook.errors import WriteConflictError
from rollbook.filesystem import FileSystem, OwnFolder, escape_glob
from rollbook.operators.columns import union_by_name
from rollbook.warehouse.buckets import compute_bucket_count
from rollbook.warehouse.tables import BATCH_WRITER, Table

_VERSION_FILE_FORMAT = "{:010d}.json"
FIRST_VERSION_FILE = _VERSION_FILE_FORMAT.format(1)
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
NO_PARTITION = "none"


class IdempotencyKey(NamedTuple):
    """Identifies one batch from one writer, so that a table can detect replays."""

    writer: str
    delivery: str


@dataclass(frozen=True)
class TableVersion:
    """A committed snapshot of a table. Version 0 means the table has not been created yet."""

    number: int
    columns: Mapping[str, str]
    key: Sequence[str]
    folders: Sequence[str] = ()
    receipts: Mapping[str, str] = field(default_factory=dict)
    partition: str | None = None
    buckets: int = 0
    writer: str = BATCH_WRITER
    private: Sequence[str] = ()
    published_at: float = 0

    @property
    def public(self) -> list[str]:
        return [name for name in self.columns if name not in self.private]

    @property
    def schema(self) -> str:
        return ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in self.columns.items()
        )

    @property
    def is_by_day(self) -> bool:
        return self.partition not in (None, "school_year")

    @property
    def level(self) -> str:
        """The name used for the ``partition`` column in directory paths."""
        return "day_folder" if self.is_by_day else "year_folder"

    @property
    def folder_name(self) -> str:
        """The SQL expression that computes a row's partition value.

        Some sources store the year as free text. Values that are not safe as directory names go
        to Spark's default (null) partition.
        """
        if self.columns.get(self.partition) != "string":
            return self.partition or "NULL"
        return (
            r"CASE WHEN school_year RLIKE r'^\d{2,4}(-\d{2,4})?\z' THEN school_year END"
        )

    def has_applied(self, key: IdempotencyKey | None) -> bool:
        return key is not None and self.receipts.get(key.writer) == key.delivery

    def folders_beside(self, staged_folders: Iterable[str]) -> list[str]:
        """Return the committed folders in the same partitions as ``staged_folders``."""
        partitions = set(map(partition_of, staged_folders))
        return [folder for folder in self.folders if partition_of(folder) in partitions]

    def folders_for(self, rows: DataFrame) -> list[str]:
        """Return the committed folders of the partitions that ``rows`` map to."""
        if not (self.partition and self.folders):
            return list(self.folders)
        partitions_df = rows.selectExpr(f"string({self.folder_name})").distinct()
        partitions = {value for (value,) in partitions_df.collect()}
        return [folder for folder in self.folders if partition_of(folder) in partitions]


def partition_of(folder: str) -> str | None:
    value = folder.partition("/")[2].partition("=")[2]
    return None if value in ("", _NULL_PARTITION) else value


class TableFolder:
    """The storage location of one table's data and version files."""

    def __init__(self, spark: SparkSession, fs: FileSystem, root: str, table: Table):
        self.spark = spark
        self.files = fs
        self.table = table
        self.data = f"{root}/{table.namespace}/{table.name}/data"
        self.versions = f"{root}/{table.namespace}/{table.name}/versions"

    def declared(self, *dfs: DataFrame) -> TableVersion:
        """Build version 0 from the table definition, with a bucket count sized for ``dfs``."""
        table = self.table
        num_buckets = compute_bucket_count(self.spark, *dfs) if table.is_bucketed else 0
        layout = {
            "partition": table.partition,
            "buckets": num_buckets,
            "writer": table.writer,
        }
        return TableVersion(
            0, {**table.columns}, table.key, private=table.private, **layout
        )

    def current(self) -> TableVersion:
        latest_file = self.files.last_match(self.versions, "*.json")
        return self._version(latest_file.path) if latest_file else self.declared()

    def in_use(self, retention: timedelta) -> Iterator[TableVersion]:
        """Yield the versions that a query started within ``retention`` may still be reading."""
        version = self.current()
        cutoff = time.time() - retention.total_seconds()
        yield version
        while version.published_at > cutoff:
            prev_path = (
                f"{self.versions}/{_VERSION_FILE_FORMAT.format(version.number - 1)}"
            )
            yield (
                version := (
                    self._version(prev_path) if version.number > 1 else self.declared()
                )
            )

    def scan(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        """Read the given data folders. Filters on the partition column get partition pruning."""
        if not folders:
            columns = version.columns.items()
            null_exprs = (
                f"CAST(NULL AS {sql_type}) AS `{name}`" for name, sql_type in columns
            )
            return self.spark.range(0).selectExpr(*null_exprs)
        partition_paths = [
            escape_glob(f"{self.data}/{folder}")
            for folder in folders
            if partition_of(folder)
        ]
        other_paths = [
            escape_glob(f"{self.data}/{folder}")
            for folder in folders
            if not partition_of(folder)
        ]
        dfs = (
            [self.spark.read.schema(version.schema).parquet(*other_paths)]
            if other_paths
            else []
        )
        if partition_paths:
            partition_schema = (
                f"load string, {version.level} {version.columns[version.partition]}"
            )
            reader = self.spark.read.schema(f"{version.schema}, {partition_schema}")
            df = reader.option("basePath", self.data).parquet(*partition_paths)
            df = df.withColumn(version.partition, col(version.level))
            dfs.append(df.drop("load", version.level))
        return union_by_name(dfs)

    def register(
        self, name: str, version: TableVersion, folders: Sequence[str]
    ) -> None:
        """Register folders as an external table in the catalog. Dropping it deletes no files."""
        data_dir = self.files.make_folder(self.data)
        key_cols = ", ".join(version.key)
        bucket_spec = (
            f"CLUSTERED BY ({key_cols}) INTO {version.buckets} BUCKETS"
            if version.buckets
            else ""
        )
        self.spark.sql(
            f"CREATE TABLE IF NOT EXISTS {name} ({version.schema}) USING parquet PARTITIONED BY"
            f" ({version.level} string, folder_no int) {bucket_spec} LOCATION {_quote_sql_string(data_dir)}"
        )
        if folders:
            partition_specs = " ".join(
                f"PARTITION ({version.level} = '{partition_of(folder) or NO_PARTITION}',"
                f" folder_no = {index}) LOCATION {_quote_sql_string(f'{data_dir}/{folder}')}"
                for index, folder in enumerate(folders)
            )
            self.spark.sql(f"ALTER TABLE {name} ADD IF NOT EXISTS {partition_specs}")

    def load_prefix(self) -> str:
        """Return the name prefix of a load's temporary tables. Names end with their creation time."""
        location_id = uuid.uuid5(uuid.NAMESPACE_URL, self.files.in_full(self.data))
        return f"{self.table.name}__load_{location_id.hex[:12]}_"

    @contextmanager
    def change(self) -> Iterator["Change"]:
        """Begin a transaction. Data that is staged but not committed is deleted on exit."""
        transaction = Change(self)
        try:
            yield transaction
        except Exception:
            transaction.clean_up()
            raise
        transaction.clean_up()

    def _version(self, path: str) -> TableVersion:
        return TableVersion(**json.loads(self.files.read_bytes(path)))


class Change:
    """A transaction that moves a table from one version, ``before``, to the next, ``after``."""

    def __init__(self, folder: TableFolder):
        self._folder = folder
        self._unpublished: list[OwnFolder] = []
        self._entries = ExitStack()
        self.before = self.after = folder.current()
        self.is_published = False

    def declare(self, **changes: object) -> None:
        """Update the pending version's metadata, such as schema or layout, for subsequent writes."""
        self.after = replace(self.after, **changes)

    def read(
        self, folders: Sequence[str], columns: Mapping[str, str] | None = None
    ) -> DataFrame:
        """Read committed or staged folders. The result is valid until the transaction ends.

        Spark only gets bucketing metadata from the catalog, so bucketed folders are registered
        there temporarily.
        """
        return self._read(
            replace(self.before, columns=columns or self.before.columns), folders
        )

    def read_back(self, folders: Sequence[str]) -> DataFrame:
        """Like :meth:`read`, for folders written with a newly declared schema or bucketing."""
        return self._read(self.after, folders)

    def write(
        self,
        rows: DataFrame,
        *,
        flat: bool = False,
        in_buckets: bool = False,
        in_days: bool = False,
    ) -> list[str]:
        """Stage rows in new folders, which are not visible to readers until committed.

        Args:
            flat: write a single unpartitioned folder.
            in_buckets: the rows come directly from the table's buckets, so skip the repartition.
            in_days: the rows are already clustered by day, so skip the rebalance.
        """
        fs, layout = self._folder.files, self.after
        load_dir = fs.new_folder(f"{fs.in_full(self._folder.data)}/load=")
        self._unpublished.append(load_dir)
        partition_cols = (
            [layout.level] if layout.partition in rows.columns and not flat else []
        )
        if layout.buckets and not in_buckets:
            rows = rows.repartition(layout.buckets, *layout.key)
        if partition_cols:
            rows = rows.withColumn(layout.level, expr(layout.folder_name))
            if layout.is_by_day and not in_days:
                rows = rows.hint("rebalance", layout.level)
        writer = rows.write.partitionBy(partition_cols)
        if layout.buckets:
            writer = writer.bucketBy(layout.buckets, list(layout.key)).sortBy(
                list(layout.key)
            )
            writer.saveAsTable(self._new_entry(), "parquet", path=load_dir.path)
        else:
            writer.parquet(load_dir.path)
        if not partition_cols:
            return [load_dir.name]
        return [
            f"{load_dir.name}/{subdir.name}"
            for subdir in fs.glob(load_dir.path, f"{layout.level}=*")
        ]

    def publish(
        self,
        add: Sequence[str] = (),
        remove: Collection[str] = (),
        receipts: Iterable[IdempotencyKey | None] = (),
    ) -> None:
        """Commit the transaction atomically by creating the next version file."""
        before, remove = self.before, set(remove)
        self.declare(
            number=before.number + 1,
            folders=[
                *(folder for folder in before.folders if folder not in remove),
                *add,
            ],
            receipts={**before.receipts, **dict(filter(None, receipts))},
            published_at=time.time(),
        )
        # Exclude added loads from cleanup first: the version file may exist even if its write fails.
        added_loads = {folder.partition("/")[0] for folder in add}
        self._unpublished = [
            load for load in self._unpublished if load.name not in added_loads
        ]
        path = (
            f"{self._folder.versions}/{_VERSION_FILE_FORMAT.format(self.after.number)}"
        )
        try:
            self._folder.files.create(path, json.dumps(asdict(self.after)))
        except FileExistsError as error:
            raise WriteConflictError(
                f"{self._folder.table.name} changed during the load"
            ) from error
        self.is_published = True

    def clean_up(self) -> None:
        self._entries.close()
        while self._unpublished:
            self._unpublished.pop().remove()

    def _read(self, version: TableVersion, folders: Sequence[str]) -> DataFrame:
        if not (version.buckets and folders):
            return self._folder.scan(version, folders)
        self._folder.register(table_name := self._new_entry(), version, folders)
        return self._folder.spark.table(table_name).drop(version.level, "folder_no")

    def _new_entry(self) -> str:
        table_name = (
            f"{self._folder.load_prefix()}{uuid.uuid4().hex[:8]}_{int(time.time())}"
        )
        self._entries.callback(
            self._folder.spark.sql, f"DROP TABLE IF EXISTS {table_name}"
        )
        return table_name


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
