"""Keep a warehouse's catalog entries in sync with its loads.

Each table is exposed as a view of an external table over its current folders. Replacing that view
is a single metastore operation, so readers see each load atomically. In-flight queries continue to
read the previous external table, which is therefore kept until its retention period expires.

The warehouse records the prefixes it is registered under, so every job keeps them up to date.
"""

import threading
import time
import uuid
from datetime import timedelta

from pyspark.sql import SparkSession

from rollbook.filesystem import FileSystem
from rollbook.warehouse.tables import STAGING, WAREHOUSE
from rollbook.warehouse.versions import NO_PARTITION, TableFolder, TableVersion

_MARKER_FILE = ".listed"
_update_lock = threading.Lock()


class CatalogRegistry:
    """Manages one warehouse's ``{prefix}warehouse`` and ``{prefix}staging`` database pairs."""

    def __init__(self, spark: SparkSession, fs: FileSystem, root: str):
        self._spark = spark
        self._files = fs
        self._root = root
        self._id = uuid.uuid5(uuid.NAMESPACE_URL, root).hex

    def add(self, prefix: str) -> None:
        """Create the databases if they do not exist, and mark them as owned by this warehouse."""
        for namespace in (STAGING, WAREHOUSE):
            self._spark.sql(f"CREATE DATABASE IF NOT EXISTS `{prefix}{namespace}`")
        set_owner_clause = f"SET DBPROPERTIES ('rollbook.warehouse' = '{self._id}')"
        self._spark.sql(f"ALTER DATABASE `{prefix}{WAREHOUSE}` {set_owner_clause}")
        if not self._files.exists(
            marker := f"{self._root}/catalogs/{prefix}{WAREHOUSE}{_MARKER_FILE}"
        ):
            self._files.create(marker, "")

    def update_table(self, folder: TableFolder) -> None:
        """Point the table's catalog view at its current version."""
        for prefix in self._prefixes():
            with _update_lock:
                version, table = folder.current(), folder.table
                external_table = f"`{prefix}{STAGING}`.{self._entry(folder, version)}"
                folder.register(external_table, version, version.folders)
                view_name = f"`{prefix}{table.namespace}`.{table.name}"
                self.replace_view(view_name, _rows(external_table, version))

    def expire(self, folder: TableFolder, retention: timedelta) -> list[str]:
        """Drop the table's catalog entries that are past ``retention``, and return their names.

        These belong to superseded versions, or were orphaned by a killed load.
        """
        cutoff = time.time() - retention.total_seconds()
        load_entries = self._tables(f"LIKE '{folder.load_prefix()}*'")
        expired = [
            entry for entry in load_entries if int(entry.rpartition("_")[2]) <= cutoff
        ]
        for prefix in self._prefixes():
            staging_db = f"`{prefix}{STAGING}`"
            entries = self._tables(f"IN {staging_db} LIKE '{folder.table.name}__v*'")
            retained = {
                self._entry(folder, version) for version in folder.in_use(retention)
            }
            expired += [
                f"{staging_db}.{entry}" for entry in entries if entry not in retained
            ]
        for entry in expired:
            self._spark.sql(f"DROP TABLE IF EXISTS {entry}")
        return expired

    def replace_view(self, name: str, query: str) -> None:
        command = "ALTER" if self._spark.catalog.tableExists(name) else "CREATE"
        self._spark.sql(f"{command} VIEW {name} AS {query}")

    def _tables(self, filter_clause: str) -> list[str]:
        return sorted(
            row.tableName
            for row in self._spark.sql(f"SHOW TABLES {filter_clause}").collect()
        )

    def _entry(self, folder: TableFolder, version: TableVersion) -> str:
        version_uuid = uuid.uuid5(
            uuid.NAMESPACE_URL, f"{self._root}#{version.published_at}"
        )
        return f"{folder.table.name}__v{version.number}_{version_uuid.hex[:8]}"

    def _prefixes(self) -> list[str]:
        """Return the recorded prefixes whose databases this warehouse owns in the session catalog."""
        markers = self._files.glob(self._root, f"catalogs/*{_MARKER_FILE}")
        databases = (marker.name.removesuffix(_MARKER_FILE) for marker in markers)
        return [
            name.removesuffix(WAREHOUSE) for name in databases if self._is_ours(name)
        ]

    def _is_ours(self, database: str) -> bool:
        if not self._spark.catalog.databaseExists(database):
            return False
        metadata = self._spark.sql(f"DESCRIBE DATABASE EXTENDED `{database}`").collect()
        return self._id in dict(metadata)["Properties"]


def _rows(external_table: str, version: TableVersion) -> str:
    """Build the query for a version's rows. Partition filters are pushed down to the metastore."""

    def build_select(operator: str, overrides: dict[str, str]) -> str:
        columns = ", ".join(
            f"{overrides.get(name, '')} `{name}`" for name in version.public
        )
        return f"SELECT {columns} FROM {external_table} WHERE {version.level} {operator} '{NO_PARTITION}'"

    if version.partition not in version.columns:
        return build_select("=", {})
    partition_expr = (
        f"try_cast({version.level} AS {version.columns[version.partition]})"
    )
    return f"{build_select('=', {})} UNION ALL {build_select('!=', {version.partition: partition_expr})}"
