"""Reference implementations of the jobs in plain SQL for DuckDB.

The statements live in the ``sql`` directory of each job's package, and the tests compare job output
against them. They share no code with the jobs and use straightforward self-joins and whole-cohort
windows. Two extensions keep them readable: a ``-- uses: a, b`` line includes other statements as
CTEs, and a macro such as ``@number{x}`` expands to one of the expressions below.
"""

import re
from collections.abc import Iterator
from pathlib import Path

_IS_NUMBER_SQL = r"regexp_full_match($, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')"
_DOUBLE_SQL = "TRY_CAST(trim($, ' ') AS DOUBLE)"
_DECIMAL_SQL = "TRY_CAST(trim($, ' ') AS DECIMAL(38, 18))"
_WHOLE_NUMBER_SQL = f"CASE WHEN {_IS_NUMBER_SQL} AND {_DECIMAL_SQL} = floor({_DECIMAL_SQL}) THEN {_DECIMAL_SQL} END"
_WHITESPACE_PATTERN = r"[\t-\r\x85\pZ]"
_RANK_SQL = "rank() OVER (PARTITION BY cohort ORDER BY $ DESC NULLS LAST)"
_AVERAGE_RANK_SQL = f"({_RANK_SQL} + (count(*) OVER (PARTITION BY cohort, $) - 1) / 2)"
_WHEN_RANKABLE_SQL = "CASE WHEN $ IS NOT NULL AND cohort IS NOT NULL THEN"

# "$" is the macro argument. Ranking macros expect a "cohort" column, null for rows without a cohort.
SQL_MACROS = {
    "text": """CASE WHEN $ NOT IN ('', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN',
        '-nan', '1.#IND', '1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan',
        'null') THEN $ END""",
    "number": f"CASE WHEN {_IS_NUMBER_SQL} AND isfinite({_DOUBLE_SQL}) THEN {_DOUBLE_SQL} END",
    "bigint": f"TRY_CAST({_WHOLE_NUMBER_SQL} AS BIGINT)",
    "int": f"TRY_CAST({_WHOLE_NUMBER_SQL} AS INTEGER)",
    "smallint": f"TRY_CAST({_WHOLE_NUMBER_SQL} AS SMALLINT)",
    "date": r"""CAST(coalesce(
        try_strptime(regexp_extract($, '^ *(\d\d\d\d-\d\d-\d\d)([ T]|\z)', 1), '%Y-%m-%d'),
        try_strptime(regexp_extract($, '^ *(\d\d?/\d\d?/\d\d\d\d)([ T]|\z)', 1), '%m/%d/%Y')
    ) AS DATE)""",
    "strip": rf"regexp_replace($, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+\z', '', 'g')",
    "test_id": r"""CASE WHEN regexp_full_match($, '\d+(\.0)?')
        THEN coalesce(nullif(ltrim(split_part($, '.', 1), '0'), ''), '0') ELSE $ END""",
    "label": "printf('%02d-%02d', ($ + 99) % 100, $ % 100)",
    "cell": "list_filter(cells, lambda entry: entry.heading = $)[1].cell",
    "level": f"""CAST(CASE $ WHEN '1 - Below Proficient' THEN 1 WHEN 'Below Standard' THEN 1
        WHEN '2 - Approaching Proficient' THEN 2 WHEN 'At/Near Standard' THEN 2
        WHEN '3 - Proficient' THEN 3 WHEN 'Above Standard' THEN 3
        WHEN '4 - Highly Proficient' THEN 4 ELSE TRY_CAST({_WHOLE_NUMBER_SQL} AS SMALLINT) END AS SMALLINT)""",
    "rank": f"CAST({_WHEN_RANKABLE_SQL} {_RANK_SQL} END AS INTEGER)",
    "pct_rank": f"{_WHEN_RANKABLE_SQL} {_AVERAGE_RANK_SQL} / count($) OVER (PARTITION BY cohort) END",
    "quartile": f"{_WHEN_RANKABLE_SQL} 5 - ceil(4 * {_AVERAGE_RANK_SQL} / count($) OVER (PARTITION BY cohort)) END",
}

_MACRO_PATTERN = re.compile(r"@(\w+)\{([^{}]*)\}")
_USES_PATTERN = re.compile(r"^-- uses: (.*)$", re.MULTILINE)
STATEMENT_PATHS = {
    path.stem: path for path in Path(__file__).parent.glob("*/sql/*.sql")
}


def load_sql(name: str) -> str:
    """Load and expand the named statement, ready to run against views named after the extracts."""
    return expand_sql(STATEMENT_PATHS[name].read_text())


def expand_sql(statement: str) -> str:
    """Prepend the statement's dependencies as CTEs and expand its macros."""
    dependencies = dict.fromkeys(_iter_dependencies(statement))
    ctes = [
        f"{name} AS (\n{STATEMENT_PATHS[name].read_text()})" for name in dependencies
    ]
    if ctes:
        statement = f"WITH {', '.join(ctes)}\nSELECT * FROM (\n{statement}\n)"
    num_replacements = 1
    while num_replacements:
        statement, num_replacements = _MACRO_PATTERN.subn(
            lambda match: f"({SQL_MACROS[match[1]].replace('$', f'({match[2]})')})",
            statement,
        )
    return statement


def _iter_dependencies(statement: str) -> Iterator[str]:
    for line in _USES_PATTERN.findall(statement):
        for name in line.split(", "):
            yield from _iter_dependencies(STATEMENT_PATHS[name].read_text())
            yield name
