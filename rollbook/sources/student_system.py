"""Reader for the four extracts sourced from the student information system (SIS) database."""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, xxhash64

from rollbook.assessments import WIDA_TEST
from rollbook.operators.columns import conform_to_schema, select_renamed, union_by_name
from rollbook.settings import DEFAULT_SETTINGS, Settings, validate_years
from rollbook.sources.database import Database, quote_identifier
from rollbook.sources.extracts import HOMEROOMS, MARKS, SPELLS, WIDA_SCORES, Extract
from rollbook.sources.headings import DATABASE_COLUMNS
from rollbook.transforms.attendance import FLAG_COUNTS, TALLY_COLUMNS


@dataclass(frozen=True)
class StudentSystem:
    """Reads extracts from a district's SIS database.

    Attributes:
        relations: the table or view to read, keyed by extract name; defaults to the extract name.
            A relation containing ``{year}``, such as a table function, is queried once per year.
        column_names: per extract, the database column names that differ from the extract's.
    """

    spark: SparkSession
    database: Database
    relations: Mapping[str, str] = field(default_factory=dict)
    column_names: Mapping[Extract, Mapping[str, str]] = field(
        default_factory=DATABASE_COLUMNS.copy
    )

    def whole(
        self, extract: Extract, settings: Settings = DEFAULT_SETTINGS
    ) -> DataFrame:
        """Read a full extract, querying the backfill years if its relation requires a year.

        The WIDA scores view may have no ``row_id``. In that case a hash of the score breaks ties
        between conflicting duplicates, which is arbitrary but deterministic across runs.
        """
        needs_year = "{year}" in self._relation(extract)
        df = self._extract(extract, settings.backfill_years if needs_year else ())
        if extract is WIDA_SCORES and "row_id" not in df.columns:
            return df.withColumn("row_id", xxhash64("score"))
        return df

    def homerooms(self) -> DataFrame:
        return self.whole(HOMEROOMS)

    def wida_scores(self) -> DataFrame:
        """Read the scores whose short title is exactly ``WIDA_TEST``."""
        # The database may ignore case and trailing spaces, so the pushed-down predicate is only a
        # prefilter and Spark does the exact binary comparison.
        is_prefix_match = col("short_title").startswith(WIDA_TEST)
        is_exact_match = col("short_title").cast("binary") == lit(WIDA_TEST.encode())
        return self.whole(WIDA_SCORES).filter(is_prefix_match & is_exact_match)

    def spells(self, years: Sequence[int]) -> DataFrame:
        return self._extract(SPELLS, validate_years(years))

    def attendance_days(self, years: Sequence[int]) -> DataFrame:
        """Read one attendance tally per school year, student and day.

        The aggregation is pushed down to the database to avoid transferring individual marks. No
        cleaning is applied: a null student or day is grouped like any other value, and a flag's
        count is null if the flag is null for every mark in the group.
        """
        years = validate_years(years)
        db_cols = {
            name: quote_identifier(db_name)
            for name, db_name in self._names(MARKS).items()
        }
        key_exprs = {
            "date": f"CAST({db_cols['ddate']} AS DATE)",
            "school_year": db_cols["school_year"],
        }
        flag_count_sql = (
            "SUM(CASE WHEN {0} = 'true' THEN 1 WHEN {0} = 'false' THEN 0 END)"
        )
        agg_exprs = {
            "term": f"MAX({db_cols['termnum']})",
            "school_id": f"MAX({db_cols['trkuniq']})",
            "periods": "COUNT(*)",
            "absences": f"SUM(CASE WHEN {db_cols['inclass']} = 0 THEN 1 ELSE 0 END)",
            **{
                name: flag_count_sql.format(db_cols[flag])
                for name, flag in FLAG_COUNTS.items()
            },
        }
        select_list = ", ".join(
            f"{expr} AS {quote_identifier(name)}"
            for name, expr in (key_exprs | agg_exprs).items()
        )

        def build_aggregate_query(relation: str) -> str:
            return (
                f"SELECT {db_cols['suniq']}, {select_list} FROM {relation}"
                f" WHERE {db_cols['school_year']} IN ({', '.join(map(str, years))})"
                f" GROUP BY {db_cols['suniq']}, {', '.join(key_exprs.values())}"
            )

        daily_df = self._read(MARKS, years, build_aggregate_query)
        return conform_to_schema(
            daily_df.toDF("local_id", *key_exprs, *agg_exprs), TALLY_COLUMNS
        )

    def control_totals(self, settings: Settings = DEFAULT_SETTINGS) -> DataFrame:
        """Count rows and distinct students per source and year, for reconciling a backfill."""
        years = settings.backfill_years
        source_specs = {
            "homeroom": (self.homerooms(), settings.school_year, 1),
            "wida": (self.wida_scores(), "test_year", 1),
            "enrollment": (self.spells(years), "school_year", 1),
            "attendance": (self.attendance_days(years), "school_year", "periods"),
        }
        combined_df = union_by_name(
            df.selectExpr(
                f"'{source}' AS source",
                f"int({year_expr}) AS school_year",
                "string(local_id) AS id",
                f"{row_count_expr} AS source_rows",
            )
            for source, (df, year_expr, row_count_expr) in source_specs.items()
        )
        return combined_df.groupBy("source", "school_year").agg(
            F.expr("sum(source_rows) AS row_count"),
            F.expr("count(DISTINCT id) AS student_count"),
        )

    def _extract(self, extract: Extract, years: Sequence[int] = ()) -> DataFrame:
        """Read an extract, selecting only the columns that the loads need."""
        relation = self._relation(extract)
        df = select_renamed(
            self._read(extract, years), self._names(extract), relation, ["row_id"]
        )
        if years and "{year}" not in relation:
            return df.filter(col("school_year").isin(*years))
        return df

    def _read(
        self,
        extract: Extract,
        years: Sequence[int],
        build_query: Callable[[str], str] | None = None,
    ) -> DataFrame:
        """Read an extract's relation, range-partitioned by student ID."""
        relation = self._relation(extract)
        partition_column = self._names(extract)[
            "suniq" if extract is MARKS else "local_id"
        ]
        if "{year}" in relation:
            return self.database.read_per_year(
                self.spark, relation, years, partition_column, build_query
            )
        return self.database.read(self.spark, relation, partition_column, build_query)

    def _relation(self, extract: Extract) -> str:
        return self.relations.get(extract.name, extract.name)

    def _names(self, extract: Extract) -> dict[str, str]:
        overrides = self.column_names.get(extract, {})
        return {name: overrides.get(name, name) for name in extract.required}
