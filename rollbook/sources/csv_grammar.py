"""SQL expressions that implement the CSV export grammar, for both headers and data rows.

A quote opens a quoted cell only at the start of the cell, embedded quotes are escaped by doubling,
backslashes are literal, whitespace is preserved, and lines end with LF or CRLF.
"""

# Options that make Spark's CSV writer conform to this grammar.
DIALECT = {
    "quote": '"',
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

_OPEN_QUOTE_PATTERN = '"(?:[^"]++|"")*+'
_ENDS_IN_QUOTES_PATTERN = (
    rf'^(?:(?:{_OPEN_QUOTE_PATTERN}"|(?!"))[^,]*+,)*+{_OPEN_QUOTE_PATTERN}\z'
)
_CELL_PATTERN = f'{_OPEN_QUOTE_PATTERN}"|(?!")[^,]*+'


def line_flag_exprs(line_col: str) -> list[str]:
    """Return SQL expressions for the per-line flags used to detect record boundaries.

    ``opens`` and ``stays_open`` indicate whether the line ends inside a quoted cell, assuming it
    starts outside or inside one, respectively.
    """
    has_quote = f"""contains({line_col}, '"')"""
    return [
        rf"{line_col} IN ('', '\r') AS is_blank",
        f"{has_quote} AND {line_col} RLIKE r'{_ENDS_IN_QUOTES_PATTERN}' AS opens",
        f"""NOT {has_quote} OR '"' || {line_col} RLIKE r'{_ENDS_IN_QUOTES_PATTERN}' AS stays_open""",
    ]


def decode_record_expr(lines_col: str) -> str:
    """Return SQL that decodes a record's bytes to a string and trims trailing carriage returns."""
    return rf"trim(TRAILING '\r' FROM string({lines_col}))"


def split_cells_expr(record_col: str) -> str:
    """Return SQL that splits a record into an array of all its cells, unquoted."""
    unquoted = """replace(substr(cell, 2, length(cell) - 2), '""', '"')"""
    return rf"""if(
        contains({record_col}, '"'),
        transform(
            regexp_extract_all({record_col} || ',', r'\G({_CELL_PATTERN}),'),
            cell -> if(startswith(cell, '"'), {unquoted}, cell)
        ),
        split({record_col}, ',')
    )"""


def parse_error_expr(record_col: str) -> str:
    """Return SQL for a record's parse error message, which is null if the record is valid."""
    return rf"""CASE
        WHEN NOT is_valid_utf8({record_col}) THEN 'text is not UTF-8'
        WHEN contains({record_col}, '"') AND {record_col} NOT RLIKE r'^(?:(?:{_CELL_PATTERN})(?:,|\z))++\z'
        THEN 'text after a closing quote'
    END"""
