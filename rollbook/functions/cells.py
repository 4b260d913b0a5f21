"""Parse raw string columns into doubles, integers and dates.

Unparseable values become null. Spark's casts are too lenient on their own (they accept ``12d``
and ``NaN`` as doubles and ``2025`` as a date), so each cast is guarded by a regex. The parsers
take column names and are written in SQL because exports are wide, and one parsed expression per
column is far cheaper to build than a tree of ``Column`` calls.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, expr, transform

# Strings treated as null in CSV exports; these match pandas' default NA values.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

INTEGER_TYPES = ("smallint", "int", "bigint")

# With more parse expressions than this, the generated method can be too large for the JVM to compile.
_READERS_PER_METHOD = 16

_NUMBER_PATTERN = r"^ *[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)? *\z"
_PLAIN_INTEGER_PATTERN = r"^ *[+-]?\d+(?:\.0*)? *\z"
_ZERO_PATTERN = r"^ *[+-]?(?:0+\.?0*|\.0+)(?:[eE][+-]?\d+)? *\z"
# Scientific notation with an exponent small enough to evaluate as a decimal.
_SMALL_EXPONENT_PATTERN = r"^ *[+-]?(?=\.?\d)(\d*+)\.?(\d*+)[eE]([+-]?0*\d\d?) *\z"
# Groups 1-3 capture an ISO date and groups 4-6 a month-first date; other text leaves all empty.
_DATE_PATTERN = r"(?s)^(?: *(?:(?!0000)(\d{4})-(\d\d)-(\d\d)|(\d\d?)/(\d\d?)/(?!0000)(\d{4}))(?:[ T].*)?|.*)\z"


def text(name: str) -> Column:
    """Replace missing-value tokens with null, leaving other values unchanged."""
    tokens = ", ".join(f"'{token}'" for token in MISSING_TOKENS)
    return expr(f"CASE WHEN `{name}` NOT IN ({tokens}) THEN `{name}` END")


def number(name: str) -> Column:
    """Parse a finite decimal number as a double, allowing a sign, exponent and surrounding spaces."""
    value = f"try_cast(`{name}` AS DOUBLE)"
    return expr(
        f"CASE WHEN `{name}` RLIKE r'{_NUMBER_PATTERN}' AND abs({value}) < double('inf') THEN {value} END"
    )


def parse_integer(name: str, sql_type: str = "bigint") -> Column:
    """Parse an integer that fits ``sql_type``, such as ``12``, ``012``, ``12.0`` or ``1.2e1``.

    Values are never cast through a double, so ids above 2**53 keep full precision.
    """
    # The value is an integer if the exponent shifts the decimal point past the last nonzero digit.
    integer_part, fraction, exponent = (
        f"regexp_extract(`{name}`, r'{_SMALL_EXPONENT_PATTERN}', {group})"
        for group in "123"
    )
    digits = f"trim(TRAILING '0' FROM {integer_part} || {fraction})"
    decimal_position = f"length({integer_part}) + try_cast({exponent} AS INT)"
    return expr(f"""CASE
            WHEN `{name}` RLIKE r'{_PLAIN_INTEGER_PATTERN}'
            THEN try_cast(substring_index(`{name}`, '.', 1) AS {sql_type})
            WHEN `{name}` RLIKE r'{_ZERO_PATTERN}' THEN CAST(0 AS {sql_type})
            WHEN {decimal_position} >= length({digits})
            THEN try_cast(try_cast(`{name}` AS DECIMAL(19, 0)) AS {sql_type})
        END""")


def date(name: str) -> Column:
    """Parse a valid date in ``yyyy-MM-dd`` or ``M/d/yyyy`` format, ignoring any trailing time."""
    return expr(
        f"try_cast(regexp_replace(`{name}`, r'{_DATE_PATTERN}', '$1$6-$2$4-$3$5') AS DATE)"
    )


def parse_cell(name: str, sql_type: str) -> Column:
    """Parse a string column as the given SQL type."""
    if sql_type in INTEGER_TYPES:
        return parse_integer(name, sql_type)
    parsers = {"string": text, "double": number, "date": date}
    return (
        parsers[sql_type](name) if sql_type in parsers else col(name).try_cast(sql_type)
    )


def split_codegen_methods(column: Column) -> Column:
    """Wrap a column in a no-op so that a projection too large for one JVM method still compiles."""
    # A lambda excludes the projection from whole-stage codegen, so Spark splits it into methods.
    return transform(array(column), lambda value: value)[0]


def cast_columns(
    df: DataFrame, column_types: Mapping[str, str], *, csv: bool = True
) -> DataFrame:
    """Cast the listed columns, skipping missing ones and passing unlisted ones through.

    Missing-value tokens only represent null in CSV exports. Pass ``csv=False`` for databases
    and spreadsheets, where ``NA`` is an ordinary string.
    """
    source_types = dict(df.dtypes)
    cast_exprs = {}
    for name, sql_type in column_types.items():
        if source_types.get(name) == "string":
            if csv or sql_type != "string":
                cast_exprs[name] = parse_cell(name, sql_type)
        elif source_types.get(name, sql_type) != sql_type:
            cast_exprs[name] = col(name).try_cast(sql_type)
    if len(cast_exprs) > _READERS_PER_METHOD:
        name, last_expr = cast_exprs.popitem()
        cast_exprs[name] = split_codegen_methods(last_expr)
    return df.withColumns(cast_exprs)
