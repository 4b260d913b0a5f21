"""Generate a corrupted copy of the sample extracts, far dirtier than real district data.

All dirty values below are synthetic.
"""

import random
from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from rollbook.sources import extracts

DIRTY_STRINGS = (
    *(
        "",
        " ",
        "\t",
        "\xa0",
        "NA",
        "Null",
        "#N/A",
        "n/a",
        "é",
        "a,b",
        'say "hi"',
        "two\nlines",
    ),
    *(
        "7",
        " 7 ",
        "007",
        "7.0",
        "7.5",
        "+7",
        "-1",
        ".5",
        "7.",
        "7e0",
        "1e3",
        "1e999",
        "12d",
        "7\n",
    ),
    *(
        "40000",
        "3000000000",
        "9007199254740993",
        "Infinity",
        "1,204",
        "x/y",
        "back\\slash",
    ),
    *(
        "2025-09-30",
        "9/30/2025 8:00",
        "2/30/2025",
        "9/4/25",
        "march 2025",
        "March  2025",
    ),
)
# Boundary and out-of-range values, keyed by column name.
EDGE_CASE_DATES = (
    datetime(1500, 3, 1),
    datetime(1969, 12, 31, 23, 59),
    datetime(2031, 1, 1, 0, 0, 0, 1),
)
EXTREME_VALUES = {
    **dict.fromkeys(("suniq", "trkuniq", "track_id"), (0, -1, 2**63 - 1, -(2**63))),
    **dict.fromkeys(
        ("ddate", "entered_at", "entry_date", "exit_date"), EDGE_CASE_DATES
    ),
    "exported_at": EDGE_CASE_DATES[:2],
    "termnum": (-1, 40_000),
    "inclass": (-1, 2),
    "test_year": (1924, 2000, 2100),
    "membership": (
        Decimal("-5"),
        Decimal("159.999999"),
        Decimal("999999999999.999999"),
    ),
    "membership_multiplier": (float("nan"), 1e300),
    "tab_name": ("boy", "BOY ", "Notes"),
}
EDGE_CASE_FILE_NAMES = {
    extracts.BENCHMARK_FILES: (
        "export/0.csv",
        "history/é.csv",
        "Export/9.csv",
        "exports.csv",
    ),
    extracts.ACT_FILES: (
        "act_.csv",
        "ACT_9.csv",
        "actx9.csv",
        "crosswalk_.csv",
        "crosswalk_1.txt",
    ),
    extracts.ASPIRE_FILES: (
        "24-25 (1).csv",
        "24-25.CSV",
        "é [old].csv.csv",
        "notes.txt",
    ),
    extracts.RISE_FILES: (
        "ela3.csv",
        "a/b/ela3.csv",
        "old/math4.csv",
        "24-25/science3.csv",
    ),
}
STUDENT_COLUMNS = ("local_id", "suniq", "ssid", "act_id", "id_act")
SCHOOL_COLUMNS = ("school_name", "school_id", "school_code", "school_number", "trkuniq")
NON_NULL_COLUMNS = (
    "row_id",
    "file_name",
    "exported_at",
    "entered_at",
    "workbook_year",
    "tab_name",
)

SOURCE_EXTRACTS = (
    extracts.STUDENT_EXPORTS,
    extracts.HOMEROOMS,
    extracts.SPELLS,
    extracts.MARKS,
    extracts.WIDA_SCORES,
    extracts.BENCHMARK_FILES,
    extracts.PROBES,
    extracts.ACT_FILES,
    extracts.ASPIRE_FILES,
    extracts.RISE_FILES,
    extracts.FLUENCY_SHEETS,
)


def write_dirty_extracts(source: str, target: Path, seed: int = 1) -> None:
    rng = random.Random(seed)
    aliases_file = f"{extracts.SCHOOL_ALIASES.name}.parquet"
    pq.write_table(pq.read_table(f"{source}/{aliases_file}"), target / aliases_file)
    for extract in SOURCE_EXTRACTS:
        table = pq.read_table(f"{source}/{extract.name}.parquet")
        rows = table.to_pylist()
        hot_key_row = rows[len(rows) // 2]
        dirty_rows = [
            _corrupt_row(row, rows, hot_key_row, table.schema, rng) for row in rows
        ]
        dirty_rows += [dict(row) for row in rng.sample(dirty_rows, len(rows) // 10)]
        for name in EDGE_CASE_FILE_NAMES.get(extract, ()) * 2:
            rng.choice(dirty_rows)["file_name"] = name
        rng.shuffle(dirty_rows)
        for row, row_id in zip(
            dirty_rows, rng.sample(range(3 * len(dirty_rows)), len(dirty_rows))
        ):
            row["row_id"] = row_id
        dirty_table = pa.Table.from_pylist(dirty_rows, table.schema)
        pq.write_table(
            dirty_table,
            target / f"{extract.name}.parquet",
            row_group_size=len(rows) // 3,
        )


def _corrupt_row(
    row: dict, rows: list[dict], hot_key_row: dict, schema: pa.Schema, rng
) -> dict:
    row = dict(row)
    for columns, probability in ((STUDENT_COLUMNS, 0.1), (SCHOOL_COLUMNS, 0.3)):
        if rng.random() < probability:
            row.update({name: hot_key_row[name] for name in columns if name in row})
    for field in schema:
        draw, is_string = rng.random(), field.type in (pa.string(), pa.large_string())
        extremes = [
            x
            for x in EXTREME_VALUES.get(field.name, ())
            if isinstance(x, str) == is_string
        ]
        if field.name == "cells":
            row["cells"] = _corrupt_cells(row["cells"], rng)
        elif extremes and draw > 0.98:
            row[field.name] = rng.choice(extremes)
        elif field.name in NON_NULL_COLUMNS:
            continue
        elif draw < 0.02:
            row[field.name] = None
        elif draw < 0.04:
            row[field.name] = rng.choice(rows)[field.name]
        elif draw < 0.08 and is_string:
            row[field.name] = rng.choice(DIRTY_STRINGS)
    return row


def _corrupt_cells(cells: list[dict], rng) -> list[dict | None]:
    if rng.random() < 0.8:
        return cells
    duplicates = [
        {**cell, "cell": rng.choice((None, *DIRTY_STRINGS))} for cell in cells
    ]
    candidates = [*cells, *duplicates, None, {"heading": None, "cell": "3"}]
    return rng.sample(candidates, rng.randrange(len(candidates)))
