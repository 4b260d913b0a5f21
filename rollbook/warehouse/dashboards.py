"""SQL access to a stored warehouse from a session other than the one that loaded it."""

import re

from pyspark.sql import DataFrame, SparkSession

from rollbook.errors import SourceError
from rollbook.settings import DEFAULT_SETTINGS, Settings
from rollbook.warehouse.store import Warehouse
from rollbook.warehouse.tables import Table
from rollbook.warehouse.views import build_reporting_views


class Dashboards:
    """Query interface to a warehouse's tables, views and run log (``etl_runs``) by name.

    Each instance uses its own Spark session, so several warehouses can be open at once.
    """

    def __init__(
        self, spark: SparkSession, root: str, settings: Settings = DEFAULT_SETTINGS
    ):
        self.spark = spark.newSession()
        self._warehouse = Warehouse(self.spark, root)
        if not self._warehouse.exists():
            raise SourceError(f"there is no warehouse at {root}")
        self._tables = {table.name: table for table in self._warehouse.tables()}
        self._views = {view.name: view for view in build_reporting_views(settings)}
        self._bound: dict[str, list[int]] = {}

    def names(self) -> list[str]:
        return sorted([*self._tables, *self._views, "etl_runs"])

    def sql(self, query: str, **parameters: object) -> DataFrame:
        """Run a query, with ``:name`` markers for its parameters, on the latest loaded data."""
        tokens = set(re.findall(r"\w+", query.lower()))
        self.bind(*tokens.intersection(self.names()))
        return self.spark.sql(query, args=parameters)

    def bind(self, *names: str) -> None:
        """Register temp views over the latest versions. Unchanged ones keep their file listings."""
        for name in names:
            if name == "etl_runs":
                self._warehouse.log.read().createOrReplaceTempView(name)
            elif name in self._views:
                view = self._views[name]
                if self._has_changed(name, *view.inputs):
                    view.over(self._warehouse).createOrReplaceTempView(name)
            elif self._has_changed(name, self._tables[name]):
                self._warehouse.read(self._tables[name]).createOrReplaceTempView(name)

    def _has_changed(self, name: str, *tables: Table) -> bool:
        versions = [self._warehouse.folder(table).current().number for table in tables]
        previous_versions, self._bound[name] = self._bound.get(name), versions
        return versions != previous_versions
