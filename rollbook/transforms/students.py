"""The student and school dimensions, built from full exports of the student list."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, isnull

from rollbook.functions.cells import cast_columns
from rollbook.functions.text import display_name
from rollbook.operators.dedup import deduplicate
from rollbook.operators.screening import ScreenedRows
from rollbook.warehouse.tables import SCHOOLS, STUDENTS

IS_PRESCHOOL = "grade <=> -1"

# An export lists a dual-enrolled student once per school. The lowest school id is the home school.
HOME_SCHOOL_ORDER = "school_id NULLS LAST, row_id"


def screen(exports: DataFrame) -> ScreenedRows:
    """Validate export rows, rejecting preschoolers and rows without an id."""
    df = cast_columns(exports, STUDENTS.types("local_id", "grade", "school_id"))
    return ScreenedRows(df, {"preschool": IS_PRESCHOOL, "no_id": "local_id IS NULL"})


def to_dimension_rows(df: DataFrame, *extra_columns: str) -> DataFrame:
    """Convert validated export rows to the dimension schema, appending ``extra_columns``."""
    derived_columns = {
        "display_first": display_name("preferred_first", "legal_first"),
        "display_last": display_name("preferred_last", "legal_last"),
        # Nearly every student has an exit date (year end); only those who left have an exit code.
        "is_active": isnull("exit_code"),
    }
    return (
        cast_columns(df, STUDENTS.columns)
        .withColumns(derived_columns)
        .selectExpr(*STUDENTS.columns, *extra_columns)
    )


def get_latest_students(df: DataFrame) -> DataFrame:
    """Return each student's home-school row from the latest export that lists them."""
    return deduplicate(df, STUDENTS.key, f"exported_at DESC, {HOME_SCHOOL_ORDER}")


def students(exports: DataFrame) -> DataFrame:
    """Build the student dimension from the latest export that lists each student.

    One pass over any number of exports gives the same result as loading them sequentially.
    """
    return to_dimension_rows(get_latest_students(screen(exports).passed()))


def get_students_per_export(exports: DataFrame) -> DataFrame:
    """Return one dimension row per student and export, including ``exported_at``."""
    deduplicated = deduplicate(
        screen(exports).passed(), ["local_id", "exported_at"], HOME_SCHOOL_ORDER
    )
    return to_dimension_rows(deduplicated, "exported_at")


def extract_school_rows(exports: DataFrame) -> DataFrame:
    """Return school columns from non-preschool rows with a school id, including dual enrollments."""
    df = cast_columns(exports, {**SCHOOLS.columns, **STUDENTS.types("grade")})
    return df.filter(f"school_id IS NOT NULL AND NOT {IS_PRESCHOOL}").selectExpr(
        *SCHOOLS.columns, "exported_at", "row_id"
    )


def get_latest_schools(school_rows: DataFrame) -> DataFrame:
    """Return each school's first row from the latest export that lists it."""
    return deduplicate(school_rows, SCHOOLS.key, "exported_at DESC, row_id")


def schools(exports: DataFrame) -> DataFrame:
    """Build the school dimension, naming each school by its first row in its latest export."""
    return get_latest_schools(extract_school_rows(exports)).selectExpr(*SCHOOLS.columns)


def find_school_name_conflicts(exports: DataFrame) -> DataFrame:
    """Return school ids that have multiple names within one export, with the count in ``names``."""
    distinct_names = extract_school_rows(exports).drop("row_id").distinct()
    name_counts = distinct_names.groupBy("exported_at", "school_id").agg(
        expr("count(*) AS names")
    )
    return name_counts.filter("names > 1")
