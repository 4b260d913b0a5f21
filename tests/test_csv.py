"""CSV reader tests. All edge-case values and malformed files are synthetic."""

import csv
import random
from contextlib import contextmanager, nullcontext

import pytest

from rollbook.errors import SourceError
from rollbook.filesystem import FileSystem
from rollbook.functions.cells import MISSING_TOKENS
from rollbook.sources import csv_files, live
from rollbook.sources.csv_files import CsvExportReader, find_csv, read_csv
from rollbook.sources.csv_grammar import DIALECT
from tests.support import (
    make_df,
    sort_rows,
    collect_sorted,
    without_broadcasts,
    work_done,
)

ABC = {name: name.upper() for name in "abc"}
CSV_FRAGMENTS = (
    '"',
    '""',
    ",",
    "\n",
    "\n\n",
    "\r",
    "\r\n",
    "\\",
    '\\"',
    " ",
    "\t",
    "#",
    "x",
    "é読",
    "NA",
)
CSV_FRAGMENTS += tuple(map(chr, (0, 0x1A, 0x85, 0x2028, 0xFEFF, 0x1F600)))


def generate_edge_case_rows(num_rows: int) -> list[tuple[str, ...]]:
    rng = random.Random(num_rows)

    def generate_cell():
        return "".join(
            rng.choices(CSV_FRAGMENTS, k=rng.choice([0, 1, 1, 2, 3, 9, 400]))
        )

    return [
        (generate_cell(), generate_cell(), generate_cell()) for _ in range(num_rows)
    ]


def nullify_missing_tokens(rows):
    return [
        tuple(None if cell in MISSING_TOKENS else cell for cell in row) for row in rows
    ]


def write(path, rows, preamble="", line_end="\n"):
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("w", newline="", encoding="utf-8") as file:
        file.write(preamble)
        csv.writer(file, lineterminator=line_end).writerows(rows)


def collect_in_file_order(rows):
    return [
        tuple(row)
        for row in rows.orderBy("file_name", "row_order").select(*ABC).collect()
    ]


@contextmanager
def small_blocks(spark):
    settings = {
        "spark.sql.files.maxPartitionBytes": 700,
        "spark.sql.files.maxPartitionNum": 12,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 23,
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name in settings:
            spark.conf.unset(name)


parametrize_block_sizes = pytest.mark.parametrize(
    "blocks", [nullcontext, small_blocks], ids=["one", "many"]
)


def round_trip_csv(spark, directory, content: bytes):
    (directory / "export.csv").write_bytes(content)
    return collect_in_file_order(
        read_csv(spark, find_csv(spark, str(directory), "*.csv"), ABC)
    )


@parametrize_block_sizes
@pytest.mark.parametrize(
    "start, line_end", [("", "\n"), ("\N{BYTE ORDER MARK}", "\r\n")]
)
def test_arbitrary_text_round_trips_in_order(spark, tmp_path, blocks, start, line_end):
    rows = generate_edge_case_rows(200)
    write(tmp_path / "export.csv", ["ABC", *rows], start, line_end)

    with blocks(spark):
        actual = collect_in_file_order(
            read_csv(spark, find_csv(spark, str(tmp_path), "*.csv"), ABC)
        )

    assert actual == nullify_missing_tokens(rows)


@parametrize_block_sizes
@pytest.mark.parametrize("header_end", ["\n", "\r\n"])
def test_parses_embedded_quotes_and_mixed_line_endings(
    spark, tmp_path, blocks, header_end
):
    body = '1,5\'10" tall,x\r\n2","two\n""lines""",y\n3,,6" by 9"\n'

    with blocks(spark):
        actual = round_trip_csv(
            spark, tmp_path, f"A,B,C{header_end}{body * 100}".encode()
        )

    expected = [
        ("1", "5'10\" tall", "x"),
        ('2"', 'two\n"lines"', "y"),
        ("3", None, '6" by 9"'),
    ]
    assert actual == expected * 100


def test_reads_part_file_directory_as_single_export(spark, tmp_path):
    rows = generate_edge_case_rows(300)
    source_df = make_df(spark, "A string, B string, C string", rows).repartition(4)
    source_df.write.options(**DIALECT, header=True).csv(str(tmp_path / "a b+[c].csv"))

    df = read_csv(spark, find_csv(spark, str(tmp_path), "*.csv"), ABC)

    expected = sort_rows(("a b+[c].csv", *row) for row in nullify_missing_tokens(rows))
    assert collect_sorted(df, "file_name", *ABC) == expected


def test_part_files_are_ordered_numerically(spark, tmp_path):
    parts = {
        "part-9": ["111"],
        "part-10": ["222", "333", "444"],
        "part-11": ["555", "666"],
    }
    for name, rows in parts.items():
        write(tmp_path / "export.csv" / name, ["ABC", *rows])

    df = read_csv(spark, find_csv(spark, str(tmp_path), "*.csv"), ABC)

    assert [a for a, b, c in collect_in_file_order(df)] == list("123456")


def test_mismatched_part_file_headers_raise(spark, tmp_path):
    write(tmp_path / "export.csv" / "part-0", ["ABC", "123"])
    write(tmp_path / "export.csv" / "part-1", ["CBA", "321"])

    with pytest.raises(Exception, match="header of a part of export.csv differs"):
        read_csv(spark, find_csv(spark, str(tmp_path), "*.csv"), ABC).collect()


def test_columns_are_aligned_by_name(spark, tmp_path):
    write(tmp_path / "22-23.csv", ["ABC", "123"])
    write(tmp_path / "23-24.csv", [["C", "x.`y", "", "A", "C"], "6004" + "7"])
    write(tmp_path / "24-25.csv", ["ABC", "789"])
    column_mapping = {**ABC, "d": "D"}

    def read_years(years):
        return live.read_year_files(
            spark, str(tmp_path), column_mapping, ["b", "d"], years
        )

    assert "d" not in read_years(None).columns
    assert collect_in_file_order(read_years(None)) == [
        ("1", "2", "3"),
        ("4", None, "6"),
        ("7", "8", "9"),
    ]
    assert collect_sorted(read_years(["24-25", "25-26"]), "file_name") == [
        ("24-25.csv",)
    ]
    with pytest.raises(SourceError, match="no yearly file"):
        read_years(["25-26"])
    with pytest.raises(SourceError, match="23-24.csv lacks the required columns B"):
        live.read_year_files(spark, str(tmp_path), ABC)


def test_blanks_as_text_preserves_blanks_and_missing_tokens(spark, tmp_path):
    write(tmp_path / "BOY.csv", ["ABC", ["", "#N/A", " "]])

    df = read_csv(
        spark, find_csv(spark, str(tmp_path), "*.csv"), ABC, blanks_as_text=True
    )

    assert collect_in_file_order(df) == [("", "#N/A", " ")]


def test_blank_lines_are_skipped_and_short_rows_padded(spark, tmp_path):
    actual = round_trip_csv(spark, tmp_path, b"\nA,B,C\n\n1,2\n,,\n\n4,5,6")

    assert actual == [("1", "2", None), (None, None, None), ("4", "5", "6")]


@pytest.mark.parametrize(
    "body, problem",
    [
        (b"1,2,3,4\n", "more cells than its header in row 20001 of export.csv"),
        (b"1,2,3,,lost\n", "more cells than its header in row 20001"),
        (b'1,2,3\n"1,","2\n",3,\n1,2,3,4', "more cells than its header in row 20002"),
        (b'1,2,"' + b"3\n" * 2000 + b'",4', "more cells than its header in row 20001"),
        (b'1,"2,3\n4,5,6\n', "unclosed quote"),
        (b'1,2,"3\n4,"5",6\n', "text after a closing quote in row 20001"),
        ("1,Muñoz,3\n".encode("latin-1"), "not UTF-8 in row 20001"),
    ],
)
def test_malformed_row_late_in_file_raises(spark, tmp_path, body, problem):
    with pytest.raises(SourceError, match=problem), small_blocks(spark):
        round_trip_csv(spark, tmp_path, b"A,B,C\n" + b"1,2,3\n" * 20_000 + body)


@pytest.mark.parametrize("content", [b"", b"\n\n", b"\xff\xfeA\x00"])
def test_empty_or_non_utf8_file_raises(spark, tmp_path, content):
    with pytest.raises(SourceError, match="export.csv is not a UTF-8 CSV file"):
        round_trip_csv(spark, tmp_path, content)


def test_multiline_header_without_data_returns_no_rows(spark, tmp_path):
    assert round_trip_csv(spark, tmp_path, b'A,"a ""long""\n\nheading",B,"C"') == []


def test_audit_reports_errors_per_file(spark, tmp_path):
    (tmp_path / "a.csv").write_text('A,B\n1\n"1,2,3",4\n1,2,\n\n"x\ny",2,3,4\n')
    (tmp_path / "b.csv").write_text("A,B\n1,2\n")
    (tmp_path / "c.csv").write_text('A,B\n1,"2\n3,4\n')
    (tmp_path / "d.csv").write_text("A,B\n")

    assert collect_sorted(
        CsvExportReader(spark, find_csv(spark, str(tmp_path), "*.csv")).audit()
    ) == [
        ("a.csv", 4, 1, 2, 3, "more cells than its header in row 3"),
        ("b.csv", 1, 0, 0, None, None),
        ("c.csv", 0, 0, 0, None, "unclosed quote in c.csv"),
        ("d.csv", 0, 0, 0, None, None),
    ]


@pytest.mark.parametrize(
    "note", ["plain", 'two\n"lines"'], ids=["no quotes", "all multi-line"]
)
def test_read_does_not_shuffle_file_contents(spark, tmp_path, note):
    session = without_broadcasts(spark)
    rng = random.Random(1)
    session.conf.set("spark.sql.files.maxPartitionBytes", "200k")
    rows = [(str(n), note, f"{rng.getrandbits(128):x}") for n in range(40_000)]
    write(tmp_path / "export.csv", ["ABC", *rows])

    with work_done(session) as metrics:
        df = read_csv(session, find_csv(session, str(tmp_path), "*.csv"), ABC)

    assert metrics["shuffleWriteBytes"] < (tmp_path / "export.csv").stat().st_size / 100
    assert collect_sorted(df, "row_order", *ABC) == [
        (n, *row) for n, row in enumerate(rows, 1)
    ]


@pytest.mark.parametrize(
    "cores_later", [3, 20], ids=["executors lost", "executors added"]
)
def test_read_tolerates_cluster_resize_between_passes(spark, tmp_path, cores_later):
    session = spark.newSession()
    rows = generate_edge_case_rows(150)
    session.conf.set("spark.sql.files.openCostInBytes", 1)
    session.conf.set("spark.sql.leafNodeDefaultParallelism", 8)
    write(tmp_path / "export.csv", ["ABC", *rows])
    reader = CsvExportReader(session, find_csv(session, str(tmp_path), "*.csv"))

    session.conf.set("spark.sql.leafNodeDefaultParallelism", cores_later)
    df = reader.read(ABC)

    assert collect_in_file_order(df) == nullify_missing_tokens(rows)
    assert df.sparkSession is session


def test_reads_correctly_when_block_table_exceeds_broadcast_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(csv_files, "_BROADCAST_BYTES", 0)
    session = without_broadcasts(spark)
    rows = generate_edge_case_rows(150)
    write(tmp_path / "export.csv", ["ABC", *rows])

    with small_blocks(session):
        df = read_csv(session, find_csv(session, str(tmp_path), "*.csv"), ABC)

    assert collect_in_file_order(df) == nullify_missing_tokens(rows)


def test_reads_many_files_without_opening_them_on_driver(spark, tmp_path, monkeypatch):
    for n in range(2000):
        write(
            tmp_path / f"{n:04}.csv",
            [row[:: n % 2 or -1] for row in ("ABC", [n, "b", "c"])],
        )
    monkeypatch.delattr(FileSystem, "read_bytes")

    df = read_csv(spark, find_csv(spark, str(tmp_path), "*.csv"), ABC)

    assert collect_in_file_order(df) == [(str(n), "b", "c") for n in range(2000)]


def test_reads_latest_roster_by_file_name_and_skips_preamble(spark, tmp_path):
    rows = generate_edge_case_rows(120)
    preamble = 'A 5" title\nRun on,2026-06-30\n\n'
    write(tmp_path / "act_2026-06-30.csv", ["ABC", *rows], preamble)
    write(tmp_path / "act_2026-06-30.csv.bak", ["ABC", "123"], preamble)
    write(tmp_path / "act_2025-11-14.csv", ["ABC", "123"], preamble)

    with small_blocks(spark):
        roster = collect_sorted(
            live.read_latest_roster(spark, str(tmp_path), ABC), "row_order", *ABC
        )

    assert roster == [
        (position, *row) for position, row in enumerate(nullify_missing_tokens(rows), 1)
    ]


def test_multipart_roster_skips_preamble_in_first_part_only(spark, tmp_path):
    write(tmp_path / "act_1.csv/part-0", ["ABC", "111"], "Roster\nToday\n\n")
    write(tmp_path / "act_1.csv/part-1", ["ABC"])
    write(tmp_path / "act_1.csv/part-2", ["ABC", "222", "333"])

    roster_df = live.read_latest_roster(spark, str(tmp_path), ABC)

    assert collect_sorted(roster_df, "row_order", "a") == [(1, "1"), (2, "2"), (3, "3")]


def test_missing_roster_raises(spark, tmp_path):
    with pytest.raises(SourceError, match="no roster file"):
        live.read_latest_roster(spark, str(tmp_path / "nowhere"))
