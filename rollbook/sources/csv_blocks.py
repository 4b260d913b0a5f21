"""Parallel detection of CSV record boundaries, without shuffling the lines.

Spark's CSV reader assigns a whole file to one task if its cells may contain line breaks. This
module works on lines instead, so any task can read any block. A task cannot know whether its block
starts inside a quoted cell, so the first pass evaluates both cases and emits one summary row per
block. The summaries are then used to resolve each block's initial quote state and record offset. In
the second pass each task joins its own lines into numbered records. Only records that span a block
boundary are emitted as fragments.

This is the only step that carries state from line to line, which in SQL would require a shuffle.
Its input is lines as bytes, with flags from :func:`rollbook.sources.csv_grammar.line_flag_exprs`.
"""

import sys
from collections.abc import Callable, Iterable, Iterator
from itertools import chain, groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

Batches = Iterator[pa.RecordBatch]

NO_HEADER_MESSAGE = "{} is not a UTF-8 CSV file with a header"

_BLOCK_FIELDS = {
    "block": pa.int64(),
    "start": pa.int64(),
    "file_name": pa.string(),
    "header": pa.binary(),
    # Number of preamble and header lines at the start of the block.
    "skipped": pa.int64(),
}
# Each list holds two values: one if the block starts outside quotes, one if it starts inside.
SUMMARY_SCHEMA = pa.schema(
    {
        **_BLOCK_FIELDS,
        "part": pa.int64(),
        "path": pa.string(),
        "ends_quoted": pa.list_(pa.bool_()),
        "records": pa.list_(pa.int64()),
    }
)
# ``header`` and ``problem`` are set only on the first block of each export.
RESOLVED_BLOCK_SCHEMA = pa.schema(
    {
        **_BLOCK_FIELDS,
        "is_first": pa.bool_(),
        "starts_quoted": pa.bool_(),
        "rows_before": pa.int64(),
        "problem": pa.string(),
    }
)
# ``piece`` is null for a complete record, and is the sort key for the fragments of a split one.
RECORD_SCHEMA = pa.schema(
    {
        "file_name": pa.string(),
        "row_order": pa.int64(),
        "piece": pa.int64(),
        "lines": pa.binary(),
    }
)


def compute_quote_states(
    opens: np.ndarray, stays_open: np.ndarray, starts_quoted: bool
) -> np.ndarray:
    """Return whether the parser is inside a quoted cell before each line and after the last one.

    Each line either preserves the state, toggles it, or resets it to a fixed value.
    """
    toggle_parity = np.logical_xor.accumulate(np.append(False, opens & ~stays_open))
    is_reset = np.append(True, opens == stays_open)
    last_reset = np.maximum.accumulate(np.where(is_reset, np.arange(len(is_reset)), 0))
    return (np.append(starts_quoted, opens) ^ toggle_parity)[last_reset] ^ toggle_parity


def summarise_blocks(
    lines: Batches, parse_path: Callable[[str], tuple[str, int]], preamble_lines: int
) -> Batches:
    """Emit one summary row per block (first pass).

    ``parse_path`` maps a path to its export name and part number. Only part 0 has a preamble.
    """
    summaries = []
    for block, batches in _blocks(lines):
        file_name, part = parse_path(block["path"])
        header, skipped = None, 0
        if block["start"] == 0:
            header, skipped, batches = _split_header(
                batches, 0 if part else preamble_lines
            )
        in_quotes, record_counts = [False, True], [0, 0]
        for batch in batches:
            is_blank, *quote_flags = _get_flag_arrays(batch)
            for case in (0, 1):
                states = compute_quote_states(*quote_flags, in_quotes[case])
                record_counts[case] += int(np.count_nonzero(~(states[:-1] | is_blank)))
                in_quotes[case] = bool(states[-1])
        metadata = {
            "file_name": file_name,
            "part": part,
            "header": header,
            "skipped": skipped,
        }
        summaries.append(
            block | metadata | {"ends_quoted": in_quotes, "records": record_counts}
        )
    yield pa.RecordBatch.from_pylist(summaries, SUMMARY_SCHEMA)


def settle(summaries: pa.Table) -> pa.Table:
    """Resolve each block's initial quote state and row offset from one export's summaries."""
    sort_keys = [(name, "ascending") for name in ("part", "path", "start")]
    blocks = summaries.sort_by(sort_keys).to_pylist()
    offset = 0
    errors = []
    header = blocks[0]["header"]
    for _, part_blocks in groupby(blocks, key=lambda block: block["path"]):
        in_quotes = False
        for block in part_blocks:
            if block["start"] == 0 and block["header"] is None:
                errors.append(NO_HEADER_MESSAGE)
            elif block["start"] == 0 and block["header"] != header:
                errors.append("the header of a part of {} differs")
            block.update(
                header=None, is_first=False, starts_quoted=in_quotes, rows_before=offset
            )
            offset = offset + block["records"][in_quotes]
            in_quotes = block["ends_quoted"][in_quotes]
        if in_quotes:
            errors.append("unclosed quote in {}")
    first_error = errors[0].format(blocks[0]["file_name"]) if errors else None
    blocks[0].update(header=header, is_first=True, problem=first_error)
    return pa.Table.from_pylist(blocks, RESOLVED_BLOCK_SCHEMA)


def join_lines(lines: Batches) -> Batches:
    """Join lines into numbered records (second pass). Lines carry their block's resolved state."""
    for block, batches in _blocks(lines):
        if block["file_name"] is None:
            raise RuntimeError("a CSV file has changed since the first pass")
        to_skip = block["skipped"]
        in_quotes = block["starts_quoted"]
        row_num = block["rows_before"] + (not in_quotes)
        is_fragment = in_quotes
        pending = []
        for batch in batches:
            batch, to_skip = batch[to_skip:], max(to_skip - len(batch), 0)
            is_blank, *quote_flags = _get_flag_arrays(batch)
            states = compute_quote_states(*quote_flags, in_quotes)
            in_quotes = states[-1]
            keep_mask = states[:-1] | ~is_blank
            ends = np.flatnonzero(~states[1:][keep_mask]) + 1 + sum(map(len, pending))
            pending.append(batch["line"].filter(keep_mask))
            if len(ends):
                buffered = pa.concat_arrays(pending)
                yield _records(block, row_num, buffered, ends, is_fragment)
                row_num = row_num + len(ends)
                is_fragment = False
                pending = [buffered[ends[-1] :]]
        if in_quotes:
            buffered = pa.concat_arrays(pending)
            yield _records(
                block, row_num, buffered, np.array([len(buffered)]), first_is_cut=True
            )


def _records(
    block: dict, first_row: int, lines: pa.Array, ends: np.ndarray, first_is_cut: bool
) -> pa.RecordBatch:
    indices = np.arange(len(ends))
    columns = [
        pa.repeat(block["file_name"], len(ends)),
        first_row + indices,
        pa.array(np.full(len(ends), block["start"]), mask=indices >= first_is_cut),
        pc.binary_join(pa.ListArray.from_arrays(np.append(0, ends), lines), b"\n"),
    ]
    return pa.record_batch(columns, RECORD_SCHEMA)


def _blocks(lines: Batches) -> Iterator[tuple[dict, Batches]]:
    """Yield the metadata (from the first line) and line batches of each block in a partition."""

    def split_batches() -> Batches:
        for batch in filter(len, lines):
            block_ids = batch["block"].to_numpy()
            bounds = [
                0,
                *(np.flatnonzero(block_ids[1:] != block_ids[:-1]) + 1),
                len(block_ids),
            ]
            yield from (batch[start:end] for start, end in pairwise(bounds))

    for _, batches in groupby(
        split_batches(), key=lambda batch: batch["block"][0].as_py()
    ):
        first_batch = next(batches)
        yield first_batch[:1].drop_columns("line").to_pylist()[0], chain(
            [first_batch], batches
        )


def _split_header(
    batches: Batches, preamble_lines: int
) -> tuple[bytes | None, int, Iterable]:
    """Return the first record after the preamble, the lines consumed and the remaining batches."""
    header_lines, lines_read = [], 0
    for batch in batches:
        is_blank, opens, stays_open = _get_flag_arrays(batch)
        for i in range(len(batch)):
            lines_read += 1
            if lines_read > preamble_lines and (header_lines or not is_blank[i]):
                in_quotes = stays_open[i] if header_lines else opens[i]
                header_lines.append(batch["line"][i].as_py())
                if not in_quotes:
                    remaining = chain([batch[i + 1 :]], batches)
                    return b"\n".join(header_lines).rstrip(b"\r"), lines_read, remaining
    return None, lines_read, ()


def _get_flag_arrays(lines: pa.RecordBatch) -> list[np.ndarray]:
    return [
        np.asarray(lines[name], bool) for name in ("is_blank", "opens", "stays_open")
    ]
