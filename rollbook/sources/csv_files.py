"""Read CSV files by header name.

Spark's reader maps columns by position, and silently misaligns values when the files in one scan
have different headers. Here tasks extract each file's header while detecting record boundaries
(:mod:`rollbook.sources.csv_blocks`), and rows are joined to a lookup table of those layouts.
The driver only lists the files and never opens them.
"""

import re
from collections.abc import Callable, Collection, Iterable, Mapping, Sequence
from contextlib import ExitStack
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_position,
    broadcast,
    col,
    collect_list,
    expr,
    isnull,
    lit,
    monotonically_increasing_id,
    size,
    sort_array,
)
from pyspark.sql.pandas.types import from_arrow_schema

from rollbook.errors import SourceError
from rollbook.filesystem import FileSystem, escape_glob
from rollbook.functions.cells import cast_columns
from rollbook.operators.columns import require_columns, union_by_name
from rollbook.session import materialize, get_observed_metrics, create_small_df
from rollbook.sources import csv_blocks
from rollbook.sources.csv_grammar import (
    decode_record_expr,
    split_cells_expr,
    parse_error_expr,
    line_flag_exprs,
)

_PART_FILE_GLOB = "part-*"
_PARALLELISM_CONF = "spark.sql.leafNodeDefaultParallelism"
_URI_AUTHORITY_PATTERN = re.compile("^[^/]*(//[^/]*)?")
# At about 128 bytes per block row, the broadcast limit covers 256 TB of files in 128 MB blocks.
_BLOCK_ROW_BYTES = 128
_BROADCAST_BYTES = 256 << 20


class CsvFile(NamedTuple):
    """A CSV export: a single file, or a directory of ``part-*`` files that each have the header."""

    name: str
    path: str
    skip_lines: int
    has_parts: bool


def find_csv(
    spark: SparkSession,
    folder: str,
    pattern: str,
    *,
    only: Collection[str] | None = None,
    last_only: bool = False,
    skip_lines: int = 0,
) -> list[CsvFile]:
    """List the exports matching a glob, sorted by name (the path relative to ``folder``).

    Args:
        only: the names to include; other files are never opened.
        last_only: return only the last export by name, regardless of modification time.
        skip_lines: number of physical lines before the header; in a directory, for part 0 only.
    """
    depth = pattern.count("/") + 1
    matches = (
        CsvFile(
            "/".join(entry.path.split("/")[-depth:]),
            entry.path,
            skip_lines,
            entry.is_folder,
        )
        for entry in FileSystem(spark, folder).glob(folder, pattern)
    )
    files = sorted(file for file in matches if only is None or file.name in only)
    return files[-1:] if last_only else files


def read_csv(
    spark: SparkSession,
    files: Sequence[CsvFile],
    headings: Mapping[str, str],
    *,
    until: ExitStack | None = None,
    **options,
) -> DataFrame:
    """Read files with :meth:`CsvExportReader.read`, when the headers need no prior inspection."""
    return CsvExportReader(spark, files, until).read(headings, **options)


class CsvExportReader:
    """Reader for one or more exports listed together. Runs the first pass on construction.

    Results are materialized as Parquet in the shared directory and kept until ``until`` is closed.
    Every record is therefore validated, regardless of which rows and columns the caller later
    selects.
    """

    def __init__(
        self,
        spark: SparkSession,
        files: Sequence[CsvFile],
        until: ExitStack | None = None,
    ):
        self._spark, self._until = spark, until
        self._lines = _read_lines_in_fixed_blocks(spark, files)
        self._blocks = materialize(
            _resolve_block_states(self._lines, files[0]), "csv-blocks", until
        )
        self._layouts = (
            self._blocks.where("is_first")
            .selectExpr(
                "file_name", "problem", f"{decode_record_expr('header')} AS record"
            )
            .selectExpr(
                "file_name",
                f"{split_cells_expr('record')} AS header",
                f"""if({parse_error_expr("record")} IS NULL, problem,
                    format_string('{csv_blocks.NO_HEADER_MESSAGE.format("%s")}', file_name)) AS problem""",
            )
        )
        self._take_stock([file.name for file in files])

    @property
    def headings(self) -> set[str]:
        """The union of the header names across all exports."""
        return {heading for header in self._example_of for heading in header}

    def require(self, headings: Iterable[str]) -> None:
        """Raise an error naming the export if one is unreadable or lacks a required column."""
        if self._problems:
            raise SourceError(self._problems[min(self._problems)])
        headings = list(headings)
        for header, file_name in self._example_of.items():
            require_columns(header, headings, file_name)

    def read(
        self,
        headings: Mapping[str, str],
        *,
        optional: Collection[str] = (),
        blanks_as_text: bool = False,
    ) -> DataFrame:
        """Read columns as strings, adding ``file_name`` and the per-export index ``row_order``.

        Short rows are padded with nulls. Extra cells (even empty ones), malformed quoting and
        invalid UTF-8 raise a :class:`SourceError` that identifies the first bad row.

        Args:
            headings: mapping of output column name to header name. Other columns are dropped.
            optional: columns that are null for files without them, and omitted if no file has them.
            blanks_as_text: use spreadsheet semantics, where a blank cell is an empty string and
                ``NA`` is literal text. Otherwise both are null.
        """
        self.require(
            heading for name, heading in headings.items() if name not in optional
        )
        available = self.headings
        selected = {
            name: heading for name, heading in headings.items() if heading in available
        }
        cell_sql = "get(cells, places[{0}])"
        if blanks_as_text:
            cell_sql = f"if(places[{{0}}] < 0, NULL, coalesce({cell_sql}, ''))"
        column_exprs = {
            name: expr(cell_sql.format(i)) for i, name in enumerate(selected)
        }

        def extract_columns(df: DataFrame) -> DataFrame:
            dtypes = dict.fromkeys(selected, "string")
            return cast_columns(
                df.withColumns(column_exprs), dtypes, csv=not blanks_as_text
            )

        return self.land(list(selected.values()), extract_columns, selected)

    def land(
        self,
        headings: Sequence[str],
        transform: Callable[[DataFrame], DataFrame],
        columns: Collection[str],
        strict: bool = True,
    ) -> DataFrame:
        """Materialize ``file_name``, ``row_order`` and the ``columns`` added by ``transform``.

        ``transform`` can use each row's ``cells`` and ``fault`` (its parse error), the export's
        ``header``, and ``places``, the zero-based header index of each of ``headings`` (-1 if
        missing). If ``strict``, any parse error raises a :class:`SourceError`.
        """
        requested = lit(list(headings)).cast("array<string>")
        indices = F.transform(
            requested, lambda name: array_position("header", name).cast("int") - 1
        )
        layouts_df = self._layouts.select(
            "file_name", "header", indices.alias("places")
        )
        layouts_df, errors = broadcast(layouts_df) if self._is_small else layouts_df, []

        def parse_and_materialize(records: DataFrame) -> DataFrame:
            df = transform(_parse_records(records, layouts_df))
            observation = Observation()
            first_error_sql = (
                "min(if(fault IS NULL, NULL, struct(file_name, row_order, fault)))"
            )
            df = df.observe(observation, expr(f"{first_error_sql} AS first"))
            df = df.select(
                "file_name", "row_order", *(f"`{c}`" for c in columns), "_piece"
            )
            df = materialize(df, "extract", self._until)
            errors.extend(filter(None, get_observed_metrics(observation).values()))
            return df

        dfs = [parse_and_materialize(self._records())]
        if self._has_cut_records:
            dfs.append(
                parse_and_materialize(
                    _reassemble_split_records(dfs[0].where("_piece IS NOT NULL"))
                )
            )
        if strict and errors:
            file_name, row_num, error = min(errors)
            raise SourceError(f"{error} in row {row_num} of {file_name}")
        return union_by_name(dfs).where("_piece IS NULL").drop("_piece")

    def audit(self) -> DataFrame:
        """Report the parsing checks of :meth:`read` per export, without failing on the first error.

        Returns ``file_name``, the counts ``records``, ``short_records`` and ``surplus_records``,
        ``first_surplus`` (the first row with extra cells) and the first ``problem`` of any kind.
        An export with no header or with an unclosed quote reports zero records.
        """
        row_checks_df = self.land(
            [],
            lambda df: df.withColumn("surplus", size("cells") - size("header")),
            ["surplus", "fault"],
            strict=False,
        )
        file_checks = (
            {"file_name": name, "fault": self._problems.get(name)}
            for name in self._names
        )
        checks_df = union_by_name(
            [
                row_checks_df,
                create_small_df(
                    self._spark, file_checks, "file_name string, fault string"
                ),
            ]
        )
        error_sql = (
            "struct(row_order, concat_ws(' in row ', fault, string(row_order)) AS text)"
        )
        return checks_df.groupBy("file_name").agg(
            expr("count(row_order) AS records"),
            expr("count_if(surplus < 0) AS short_records"),
            expr("count_if(surplus > 0) AS surplus_records"),
            expr("min(row_order) FILTER (WHERE surplus > 0) AS first_surplus"),
            expr(
                f"(min({error_sql}) FILTER (WHERE fault IS NOT NULL)).text AS problem"
            ),
        )

    def _take_stock(self, names: Sequence[str]) -> None:
        """Collect the distinct headers and file errors, and estimate the block table's size."""
        blocks_df = self._blocks.where("NOT is_first").select("starts_quoted")
        groups = (
            union_by_name([self._layouts, blocks_df])
            .groupBy("header", "problem")
            .agg(
                expr("sort_array(collect_list(file_name)) AS names"),
                expr("sum(octet_length(concat_ws(',', header))) AS header_bytes"),
                expr("count(*) AS blocks"),
                expr("bool_or(starts_quoted) AS is_cut"),
            )
        )
        groups = sorted(groups.collect(), key=lambda group: group.names)
        scan_errors = {name: group.problem for group in groups for name in group.names}
        errors = {
            name: scan_errors.get(name, csv_blocks.NO_HEADER_MESSAGE.format(name))
            for name in names
        }
        self._names = names
        self._problems = {name: error for name, error in errors.items() if error}
        self._example_of = {
            tuple(group.header): group.names[0] for group in groups if group.header
        }
        self._has_cut_records = any(group.is_cut for group in groups)
        size_bytes = sum(
            group.blocks * _BLOCK_ROW_BYTES + 2 * group.header_bytes for group in groups
        )
        self._is_small = size_bytes <= _BROADCAST_BYTES

    def _records(self) -> DataFrame:
        lines = self._lines.drop("path")
        join_keys = ["block", "start"]
        blocks_df = self._blocks.drop("header", "problem", "is_first")
        if self._is_small:
            lines = lines.join(broadcast(blocks_df), join_keys, "left")
        else:
            lines = lines.withColumn("place", monotonically_increasing_id())
            lines = lines.join(blocks_df, join_keys, "left").repartition("block")
            lines = lines.sortWithinPartitions("block", "place")
        if self._problems:
            lines = lines.where(
                isnull("file_name") | ~col("file_name").isin(*self._problems)
            )
        return lines.mapInArrow(
            csv_blocks.join_lines, from_arrow_schema(csv_blocks.RECORD_SCHEMA)
        )


def _read_lines_in_fixed_blocks(
    spark: SparkSession, files: Sequence[CsvFile]
) -> DataFrame:
    """Read each line with its flags and a block ID that is stable across scans.

    Spark sizes splits by the cores currently available, so adding or losing an executor between
    the two passes would shift the split boundaries. A scan uses the config of the session that
    created it, so the files are read through a cloned session with the parallelism pinned.
    """
    scan_session = SparkSession(spark.sparkContext, spark._jsparkSession.cloneSession())
    scan_session.conf.set(
        _PARALLELISM_CONF,
        spark.conf.get(_PARALLELISM_CONF, None)
        or spark.sparkContext.defaultParallelism,
    )
    paths = [
        escape_glob(file.path) + f"/{_PART_FILE_GLOB}" * file.has_parts
        for file in files
    ]
    lines = scan_session.read.text(paths, lineSep="\n").selectExpr(
        "_metadata.file_path AS path",
        "_metadata.file_block_start AS start",
        "xxhash64(_metadata.file_path, _metadata.file_block_start,"
        " _metadata.file_block_length) AS block",
        "binary(value) AS line",
        *line_flag_exprs("value"),
    )
    # A union uses the session of its left side, which is empty here and gets optimized away.
    return (
        create_small_df(spark, [], ", ".join(map(" ".join, lines.dtypes)))
        .limit(0)
        .union(lines)
    )


def _resolve_block_states(lines: DataFrame, sample_file: CsvFile) -> DataFrame:
    depth = sample_file.name.count("/") + 1
    preamble_lines = sample_file.skip_lines
    base_depth = _URI_AUTHORITY_PATTERN.sub("", sample_file.path).count("/") + 1 - depth

    def parse_path(uri: str) -> tuple[str, int]:
        segments = unquote(_URI_AUTHORITY_PATTERN.sub("", uri)).split("/")[base_depth:]
        part_number = re.match(r"(?:part-(\d+))?", "".join(segments[depth:]))[1]
        return "/".join(segments[:depth]), int(part_number or 0)

    # Only a file's first block can contain the header, so other blocks need just their flags.
    flags_df = lines.withColumn("line", expr("if(start = 0, line, NULL)"))
    summaries_df = flags_df.mapInArrow(
        lambda batches: csv_blocks.summarise_blocks(
            batches, parse_path, preamble_lines
        ),
        from_arrow_schema(csv_blocks.SUMMARY_SCHEMA),
    )
    resolved_schema = from_arrow_schema(csv_blocks.RESOLVED_BLOCK_SCHEMA)
    return summaries_df.groupBy("file_name").applyInArrow(
        csv_blocks.settle, resolved_schema
    )


def _parse_records(records: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Add the layout, ``cells`` and ``fault`` to complete records. Fragments are left unparsed."""
    df = records.selectExpr(
        "file_name",
        "row_order",
        "if(piece IS NULL, NULL, struct(piece, lines)) AS _piece",
        f"if(piece IS NULL, {decode_record_expr('lines')}, NULL) AS record",
    )
    df = df.join(layouts_df, "file_name").withColumn(
        "cells", expr(split_cells_expr("record"))
    )
    extra_cells_sql = (
        "if(size(cells) > size(header), 'more cells than its header', NULL)"
    )
    return df.withColumn(
        "fault", expr(f"coalesce({parse_error_expr('record')}, {extra_cells_sql})")
    )


def _reassemble_split_records(pieces: DataFrame) -> DataFrame:
    """Reassemble the records that span block boundaries from their fragments."""
    fragments = sort_array(collect_list("_piece"))["lines"].cast("array<string>")
    return pieces.groupBy("file_name", "row_order").agg(
        array_join(fragments, "\n").cast("binary").alias("lines"),
        expr("bigint(NULL) AS piece"),
    )
