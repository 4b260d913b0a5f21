import datetime
import math
import random
import re
import sys
from decimal import Decimal

from pyspark.sql.functions import col, lit

from rollbook.functions import cells, school_years, text
from tests.support import make_df


def evaluate(spark, column, values, sql_type="string"):
    """Evaluate an expression over column ``x`` and return a mapping of input to result."""
    df = make_df(spark, f"x {sql_type}", [(value,) for value in values])
    return dict(df.select("x", column).collect())


def test_only_exact_missing_tokens_become_null(spark):
    expected = dict.fromkeys((*cells.MISSING_TOKENS, None)) | {
        x: x for x in ("Null", " NA", " ")
    }
    assert evaluate(spark, cells.text("x"), expected) == expected


def test_number_parsing(spark):
    expected = {" 12 ": 12.0, "-.5": -0.5, "+3.": 3.0, "1e3": 1000.0, "1.5E-1": 0.15}
    expected |= dict.fromkeys(
        ("12d", "1f", "NaN", "Infinity", "1e999", "0x10", "1,204", "<1")
    )
    expected |= dict.fromkeys(("", ".", "1e", "\t1", "1\n", "1 2", "١٢", None))
    assert evaluate(spark, cells.number("x"), expected) == expected


def test_parse_integer_is_exact(spark):
    expected = {
        "12": 12,
        "012": 12,
        " 12.00 ": 12,
        "+12.": 12,
        "1.2e1": 12,
        ".0": 0,
        "-0": 0,
    }
    expected |= {"9007199254740993.0": 2**53 + 1, "-9223372036854775808": -(2**63)}
    expected |= dict.fromkeys(
        ("12.5", "12.0000000000000000000001", "1e-30", "1e-999999999")
    )
    expected |= {"9007199254740993e0": 2**53 + 1, "1200e-2": 12, "0e999": 0}
    expected |= dict.fromkeys(
        ("9007199254740993.5e0", "1.00000000000000000001e0", "120e-2")
    )
    expected |= dict.fromkeys(("9223372036854775808", "1e19", "twelve", "", None))
    assert evaluate(spark, cells.parse_integer("x"), expected) == expected


def test_parse_integer_returns_null_on_overflow(spark):
    expected = {"32767": 32767, "32768": None, "4e4": None}
    assert evaluate(spark, cells.parse_integer("x", "smallint"), expected) == expected


def test_numeric_parsing_matches_python_on_random_input(spark):
    rng = random.Random(7)
    inputs = {
        "".join(rng.choices("0011259..+-eE d", k=rng.randrange(7))) for _ in range(9000)
    }
    valid = [
        t
        for t in inputs
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *", t)
    ]
    numbers = {t: float(t) for t in valid if math.isfinite(float(t))}
    in_range = {t: Decimal(t) for t in numbers if abs(numbers[t]) < 2**31}
    integers = {t: int(value) for t, value in in_range.items() if value == int(value)}

    assert evaluate(spark, cells.number("x"), inputs) == dict.fromkeys(inputs) | numbers
    assert (
        evaluate(spark, cells.parse_integer("x", "int"), inputs)
        == dict.fromkeys(inputs) | integers
    )


def test_date_parsing(spark):
    same_day = (
        "2025-09-04",
        " 9/4/2025 ",
        "09/04/2025 8:00 AM",
        "2025-09-04T23:59\nlate",
    )
    expected = dict.fromkeys(same_day, datetime.date(2025, 9, 4))
    expected["2/29/2024"] = datetime.date(2024, 2, 29)
    expected |= dict.fromkeys(
        ("9/4/25", "2/30/2025", "2/29/1500", "2025-9-4", "2025", "TBD")
    )
    expected |= dict.fromkeys(
        ("2025-09-04x", "2025-09-04\n", "0000-01-01", "13/1/2025", "", None)
    )
    assert evaluate(spark, cells.date("x"), expected) == expected


def test_cast_columns_preserves_unlisted_and_ignores_absent_columns(spark):
    df = make_df(
        spark,
        "id string, name string, note string, n double",
        [("7.0", "NA", "NA", 2.0)],
    )
    types = {"id": "bigint", "name": "string", "n": "int", "absent": "date"}

    assert tuple(cells.cast_columns(df, types).first()) == (7, None, "NA", 2)
    assert tuple(cells.cast_columns(df, types, csv=False).first()) == (7, "NA", "NA", 2)


def test_wide_cast_codegen_stays_within_jit_method_size_limit(spark):
    session = spark.newSession()
    types = {f"score_{n}": "double" for n in range(60)}
    session.conf.set("spark.sql.codegen.hugeMethodLimit", 65535)
    raw_df = session.range(1).selectExpr(
        *(f"string(id + {n}) AS score_{n}" for n in range(60))
    )

    typed_df = cells.cast_columns(raw_df, types)

    debug = getattr(spark._jvm, "org.apache.spark.sql.execution.debug.package")
    stages = debug.codegenStringSeq(typed_df._jdf.queryExecution().executedPlan())
    cast_stages = [
        stages.apply(n) for n in range(stages.size()) if "RLIKE" in stages.apply(n)._1()
    ]
    assert all(0 < stage._3().maxMethodCodeSize() <= 8000 for stage in cast_stages)
    assert typed_df.dtypes == list(types.items()) and tuple(typed_df.first()) == tuple(
        range(60)
    )


def test_whitespace_matches_unicode_definition(spark):
    separators = "\x1c\x1d\x1e\x1f"
    spaces = {
        c
        for c in map(chr, range(sys.maxunicode))
        if c.isspace() and c not in separators
    }
    assert set(text.WHITESPACE) == spaces

    expected = {text.WHITESPACE: True, "": True, None: True, " a": False, "\x1c": False}
    assert evaluate(spark, text.is_blank("x"), expected) == expected
    padded = f"{text.WHITESPACE}Ána B{text.WHITESPACE}"
    assert evaluate(spark, text.normalize_name("x"), [padded, "\t"]) == {
        padded: "ána b",
        "\t": None,
    }


def test_name_formatting(spark):
    display_names = {"\xa0Bo\t": "Bo", "  ": "Ana", None: "Ana"}
    assert (
        evaluate(spark, text.display_name("x", lit(" Ana ")), display_names)
        == display_names
    )
    full_names = {"Bo": "Lee, Bo", "": "Lee, ", None: None}
    assert evaluate(spark, text.full_name(lit("Lee"), "x"), full_names) == full_names


def test_normalize_id_strips_zero_padding_from_numeric_ids(spark):
    expected = {"007.0": "7", "000": "0", "100": "100", "0" + "9" * 30: "9" * 30}
    expected |= {value: value for value in ("R007", "7.00", " 07", "07\n")}
    assert evaluate(spark, text.normalize_id("x"), expected) == expected


def test_year_label_formatting(spark):
    labels = {2024: "23-24", 2000: "99-00", 2010: "09-10", None: None}
    assert (
        evaluate(spark, school_years.format_year_label(col("x")), labels, "int")
        == labels
    )
    assert evaluate(spark, school_years.format_span_label("x"), ["2025-2026"]) == {
        "2025-2026": "25-26"
    }


def test_school_year_starts_in_july(spark):
    expected = {
        "June 2025": 2025,
        "JULY 2025": 2026,
        "january 2000": 2000,
        "December 1999": 2000,
    }
    expected |= dict.fromkeys(
        ("Mar 2025", "Spring 2025", "March  2025", "March 25", "2025-03")
    )
    end_year = school_years.month_to_school_year(school_years.parse_month_index("x"))
    assert evaluate(spark, end_year, expected) == expected
