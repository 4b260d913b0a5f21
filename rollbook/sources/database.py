"""JDBC access to a relational database, with reads and writes running on the executors."""

from collections.abc import Callable, Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass, field

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, DataFrameReader, DataFrameWriter, SparkSession

from rollbook.errors import SourceError
from rollbook.operators.columns import union_by_name
from rollbook.session import get_conf_by_prefix
from rollbook.settings import validate_years

BATCH_ROWS = 10_000


@dataclass(frozen=True)
class Database:
    """JDBC connection settings.

    Attributes:
        url: the JDBC URL.
        options: additional options for Spark's JDBC source, such as ``user`` and ``password``.
        connections: maximum number of parallel tasks reading or writing one relation.
    """

    url: str = field(repr=False)
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 8

    @classmethod
    def from_conf(cls, spark: SparkSession, prefix: str) -> "Database":
        """Create an instance from the session config ``{prefix}.url``, ``{prefix}.user``, etc."""
        options = get_conf_by_prefix(spark, prefix)
        if "url" not in options:
            raise SourceError(f"{prefix}.url is not set")
        url = options.pop("url")
        connections = int(options.pop("connections", cls.connections))
        return cls(url, options, connections)

    def read(
        self,
        spark: SparkSession,
        relation: str,
        split_by: str | None = None,
        build_query: Callable[[str], str] | None = None,
    ) -> DataFrame:
        """Read a table, view or table function, with predicate pushdown and column pruning.

        If ``split_by`` names an integer column, the read is range-partitioned on it. The outer
        ranges are unbounded and include nulls, so every row is read exactly once. ``build_query``
        wraps the relation in a query for the database to run instead; it must keep that column.
        """
        dbtable = f"({build_query(relation)}) asked" if build_query else relation
        reader = self._reader(spark).option("dbtable", dbtable)
        if split_by and self.connections > 1:
            column = quote_identifier(split_by)
            bounds_sql = f"SELECT MIN({column}) AS lowest, MAX({column}) AS highest FROM {relation}"
            lower_bound, upper_bound = (
                self._reader(spark).option("query", bounds_sql).load().collect()[0]
            )
            if isinstance(lower_bound, int) and lower_bound < upper_bound:
                reader = reader.options(
                    partitionColumn=split_by,
                    lowerBound=lower_bound,
                    upperBound=upper_bound,
                    numPartitions=self.connections,
                )
        return reader.load()

    def read_per_year(
        self,
        spark: SparkSession,
        relation: str,
        years: Sequence[int],
        split_by: str | None = None,
        build_query: Callable[[str], str] | None = None,
    ) -> DataFrame:
        """Read a relation with a ``{year}`` placeholder, such as a table function, for each year.

        The results are unioned into one DataFrame, so a failure in any year fails the extract.
        """
        return union_by_name(
            self.read(
                spark, relation.replace("{year}", str(year)), split_by, build_query
            )
            for year in validate_years(years)
        )

    def count(self, spark: SparkSession, relation: str) -> int:
        """Return the row count, computed in the database."""
        return self.read(
            spark, f"(SELECT COUNT(*) AS n FROM {relation}) counted"
        ).collect()[0][0]

    def has_table(self, spark: SparkSession, table: str) -> bool:
        with self._connected(spark) as connection:
            try:
                connection.createStatement().executeQuery(
                    f"SELECT 1 FROM {table} WHERE 0 = 1"
                )
            except Py4JJavaError:
                return False
        return True

    def create(
        self, df: DataFrame, table: str, column_types: Mapping[str, str] | None = None
    ) -> None:
        """Create an empty table with the schema of ``df`` and any ``column_types`` overrides."""
        types_ddl = ", ".join(
            f"`{name}` {sql_type}" for name, sql_type in (column_types or {}).items()
        )
        options = {"createTableColumnTypes": types_ddl} if column_types else {}
        self._writer(df.limit(0), table).options(**options).save()

    def append(self, df: DataFrame, table: str, batch_size: int = BATCH_ROWS) -> None:
        """Insert rows in batches, creating the table from the schema of ``df`` if it is missing."""
        self._writer(df, table).mode("append").option("batchsize", batch_size).save()

    def execute(self, spark: SparkSession, *statements: str) -> list[int]:
        """Run statements in one transaction and return the affected row count of each."""
        with self._connected(spark) as connection:
            connection.setAutoCommit(False)
            try:
                row_counts = [
                    connection.createStatement().executeUpdate(sql)
                    for sql in statements
                ]
            except Exception:
                connection.rollback()
                raise
            connection.commit()
        return row_counts

    def _connected(self, spark: SparkSession) -> closing:
        properties = spark._jvm.java.util.Properties()
        properties.update(self.options)
        return closing(
            spark._jvm.java.sql.DriverManager.getConnection(self.url, properties)
        )

    def _writer(self, df: DataFrame, table: str) -> DataFrameWriter:
        writer = df.write.format("jdbc").options(**self.options)
        return writer.options(
            url=self.url, dbtable=table, numPartitions=self.connections
        )

    def _reader(self, spark: SparkSession) -> DataFrameReader:
        defaults = {
            "url": self.url,
            "fetchsize": BATCH_ROWS,
            "preferTimestampNTZ": True,
        }
        return spark.read.format("jdbc").options(**{**defaults, **self.options})


def quote_identifier(identifier: str) -> str:
    """Quote a column name as an ANSI SQL identifier."""
    return '"' + identifier.replace('"', '""') + '"'
