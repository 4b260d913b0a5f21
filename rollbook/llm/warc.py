"""Read and write WARC archives (ISO 28500) as a DataFrame of chunks.

Each record is split into one or more rows keyed by ``record_id`` and ``chunk_no``, with a slice of
the payload in ``data``. The first and last chunks also carry the record's header ``fields`` and,
for HTTP records, the ``http_head`` that precedes the payload. ``payload_bytes`` and
``payload_sha256`` are cumulative, so the ``is_last`` chunk has the full payload's size and digest.
Reads and writes never buffer a whole record, so a payload may be far larger than task memory.

Archives are streamed through Arrow's file systems: local or mounted paths, HDFS, S3 and GCS.
"""

import base64
import gzip
import hashlib
import io
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator
from itertools import chain, count, islice
from math import inf
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lower

from rollbook.filesystem import FileSystem, escape_glob
from rollbook.llm.arrays import arrow_path
from rollbook.session import materialize

CHUNK_BYTES = 1 << 20
CHUNK_SCHEMA = (
    "record_id string, chunk_no long, is_last boolean,"
    " fields array<struct<name: string, value: string>>, http_head binary, data binary,"
    " payload_bytes long, payload_sha256 string"
)

_ARROW_TYPES = (
    pa.string(),
    pa.int64(),
    pa.bool_(),
    pa.list_(pa.struct([("name", pa.string()), ("value", pa.string())])),
    pa.binary(),
    pa.binary(),
    pa.int64(),
    pa.string(),
)
_BATCH_BYTES = 4 << 20
_BATCH_ROWS = 1024
_MAX_HEAD_BYTES = 64 << 20
_GZIP_WBITS = 31
_CRLF = b"\r\n"
_FIELD_NAME_PATTERN = re.compile(r"[!-9;-~]+")

HeaderFields = list[tuple[str, str]]


class Chunk(NamedTuple):
    """A row of the chunk table."""

    record_id: str | None
    chunk_no: int
    is_last: bool
    fields: HeaderFields | None
    http_head: bytes | None
    data: bytes
    payload_bytes: int
    payload_sha256: str


def to_chunks(records_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split rows with ``record_id``, ``fields``, ``http_head`` and ``payload`` into chunks.

    A null or empty payload yields one empty chunk, and null ``fields`` or ``http_head`` are treated
    as empty. Duplicate rows are kept as separate records. Other columns are ignored, and empty
    input returns an empty DataFrame.
    """

    def split_records(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        for batch in batches:
            header_cols = (
                batch["record_id"].to_pylist(),
                _extract_header_fields(batch),
                batch["http_head"].to_pylist(),
            )
            for *header, payload in zip(*header_cols, batch["payload"]):
                content = payload.as_buffer() or b""
                yield from _iter_chunks(
                    *header, pa.BufferReader(content), len(content), chunk_bytes
                )

    input_df = records_df.select(
        "record_id", "fields", "http_head", col("payload").cast("binary")
    )
    return input_df.mapInArrow(
        lambda batches: _chunks_to_batches(split_records(batches)), CHUNK_SCHEMA
    )


def write_archives(
    chunks_df: DataFrame,
    output_dir: str,
    in_order: bool = False,
    archive_bytes: int = 1 << 30,
) -> DataFrame:
    """Write chunks to ``.warc.gz`` files and return each file's ``path``, ``records``, ``bytes``.

    Chunks are repartitioned and sorted by ``record_id``, which must be unique per record. Set
    ``in_order`` to skip the shuffle when they are already ordered, as in the output of this
    module's other functions. ``WARC-Record-ID`` is set automatically, as is ``Content-Length`` for
    single-chunk records. Multi-chunk records must supply ``Content-Length``, because the header is
    written before the remaining chunks are read. Fields with a null value are omitted. A missing
    chunk or a running digest mismatch raises an error.

    Each record is a separate gzip member, and output rolls over to a new file after the record that
    reaches ``archive_bytes``. A file only becomes visible once complete. A task that fails after
    that may leave orphan files, so use the returned paths rather than listing the directory.
    """
    output_dir = FileSystem(chunks_df.sparkSession, output_dir).make_folder(output_dir)
    run_id = uuid.uuid4().hex[:12]

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, directory = arrow_path(output_dir)
        task_context = TaskContext.get()
        chunks = _batches_to_chunks(batches)
        for file_no, first_chunk in enumerate(chunks):
            filename = f"{run_id}-{task_context.partitionId():05}-{task_context.taskAttemptId()}-{file_no:03}.warc.gz"
            with fs.open_output_stream(
                f"{directory}/.{filename}", None, 1 << 20
            ) as archive:
                for record_count, header_chunk in enumerate(
                    chain([first_chunk], chunks), 1
                ):
                    _write_record(archive, header_chunk, chunks)
                    if (file_size := archive.tell()) >= archive_bytes:
                        break
            fs.move(f"{directory}/.{filename}", f"{directory}/{filename}")
            yield pa.record_batch(
                {
                    "path": [f"{output_dir}/{filename}"],
                    "records": [record_count],
                    "bytes": [file_size],
                }
            )

    chunks_df = chunks_df.select(*Chunk._fields)
    if not in_order:
        chunks_df = chunks_df.repartition("record_id").sortWithinPartitions(
            "record_id", "chunk_no"
        )
    return materialize(
        chunks_df.mapInArrow(write_partition, "path string, records long, bytes long"),
        "archives",
    )


def list_archives(spark: SparkSession, input_dir: str) -> DataFrame:
    """Recursively list the ``path`` of every ``.warc`` and ``.warc.gz`` file in a directory."""
    options = {"pathGlobFilter": "*.{warc,warc.gz}", "recursiveFileLookup": "true"}
    return spark.read.load(escape_glob(input_dir), "binaryFile", **options).select(
        "path"
    )


def read_archives(archives_df: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Read the uncompressed or gzipped archive at each ``path`` into a DataFrame of chunks.

    A truncated or malformed archive raises an error, as does a complete payload that does not match
    the SHA-256 digest in its header. Null paths are skipped and duplicate paths are read once.
    """

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Chunk]:
        for path in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
            fs, fs_path = arrow_path(path)
            with io.BufferedReader(
                fs.open_input_stream(fs_path, None), 1 << 20
            ) as stream:
                is_gzip = stream.peek(2).startswith(b"\x1f\x8b")
                try:
                    yield from _read_records(
                        gzip.open(stream) if is_gzip else stream, chunk_bytes
                    )
                except (ValueError, EOFError, zlib.error, gzip.BadGzipFile) as error:
                    raise ValueError(f"{path} is damaged: {error}") from error

    paths_df = archives_df.select("path").dropna().distinct()
    partitioned_df = paths_df.repartition(max(paths_df.count(), 1))
    return partitioned_df.mapInArrow(
        lambda batches: _chunks_to_batches(read_partition(batches)), CHUNK_SCHEMA
    )


def get_header_field(name: str) -> Column:
    """Return the first value of a header field, matching its name case-insensitively.

    Header fields are only available on a record's first and last chunks.
    """
    return get(
        F.filter("fields", lambda field: lower(field["name"]) == name.lower()), 0
    )["value"]


def _iter_chunks(
    record_id: str,
    fields: HeaderFields,
    http_head: bytes,
    source: BinaryIO,
    length: int,
    chunk_bytes: int,
) -> Iterator[Chunk]:
    digest, bytes_read = hashlib.sha256(), 0
    for chunk_no in count():
        data = source.read(min(chunk_bytes, length - bytes_read))
        if not data and length:
            raise ValueError(f"the payload of {record_id} is cut short")
        digest.update(data)
        bytes_read += len(data)
        headers = (
            (fields, http_head)
            if chunk_no == 0 or bytes_read == length
            else (None, None)
        )
        yield Chunk(
            record_id,
            chunk_no,
            bytes_read == length,
            *headers,
            data,
            bytes_read,
            digest.hexdigest(),
        )
        if bytes_read == length:
            return


def _read_records(stream: BinaryIO, chunk_bytes: int) -> Iterator[Chunk]:
    while line := stream.readline(_MAX_HEAD_BYTES):
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a record cannot start with {line[:20]}")
        fields = _parse_header_fields(_read_head(stream))
        headers = {name.lower(): value for name, value in fields}
        if not headers.get("content-length", "").isdecimal():
            raise ValueError("a record has no Content-Length")
        length = int(headers["content-length"])
        http_head = b""
        if headers.get("content-type", "").lower().startswith("application/http"):
            http_head = _read_head(stream, length)
        record_id = headers.get("warc-record-id")
        length = length - len(http_head)
        for chunk in _iter_chunks(
            record_id, fields, http_head, stream, length, chunk_bytes
        ):
            yield chunk
        _verify_payload_digest(headers, chunk)


def _read_head(stream: BinaryIO, max_bytes: float = inf) -> bytes:
    """Read header lines up to and including the first blank line, or at most ``max_bytes``."""
    header = bytearray()
    while line := stream.readline(min(max_bytes, _MAX_HEAD_BYTES + 1) - len(header)):
        header += line
        if line in (b"\r\n", b"\n"):
            break
    if len(header) > _MAX_HEAD_BYTES:
        raise ValueError(f"a header does not end within {_MAX_HEAD_BYTES} bytes")
    return bytes(header)


def _parse_header_fields(header: bytes) -> HeaderFields:
    unfolded = re.sub(r"\r?\n[ \t]+", " ", header.decode(errors="replace"))
    lines = (line.partition(":") for line in unfolded.split("\n"))
    return [(name, value.strip(" \t\r")) for name, colon, value in lines if colon]


def _verify_payload_digest(headers: dict[str, str], last_chunk: Chunk) -> None:
    algorithm, _, expected_digest = (
        headers.get("warc-payload-digest", "").lower().partition(":")
    )
    is_truncated_or_segmented = (
        "warc-truncated" in headers or "warc-segment-number" in headers
    )
    is_partial = is_truncated_or_segmented or headers.get("warc-type") == "revisit"
    if (
        algorithm == "sha256"
        and not is_partial
        and expected_digest != last_chunk.payload_sha256
    ):
        base32_digest = (
            base64.b32encode(bytes.fromhex(last_chunk.payload_sha256)).decode().lower()
        )
        if expected_digest.rstrip("=") != base32_digest.rstrip("="):
            raise ValueError(
                f"the payload of {last_chunk.record_id} does not match its digest"
            )


def _write_record(
    archive: BinaryIO, first_chunk: Chunk, remaining_chunks: Iterator[Chunk]
) -> None:
    input_fields = [
        (name, value) for name, value in first_chunk.fields or () if value is not None
    ]
    http_head = first_chunk.http_head or b""
    declared_length = {name.lower(): value for name, value in input_fields}.get(
        "content-length", -1
    )
    length = (
        len(http_head) + len(first_chunk.data)
        if first_chunk.is_last
        else int(declared_length)
    )
    fields = [
        ("WARC-Record-ID", first_chunk.record_id or f"<{uuid.uuid4().urn}>"),
        *(
            field
            for field in input_fields
            if field[0].lower() not in ("warc-record-id", "content-length")
        ),
        ("Content-Length", str(length)),
    ]
    if not all(
        _FIELD_NAME_PATTERN.fullmatch(name) and "\n" not in value
        for name, value in fields
    ):
        raise ValueError(f"a field of {first_chunk.record_id} would break its header")
    header = "".join(
        ["WARC/1.1\r\n", *(f"{name}: {value}\r\n" for name, value in fields), "\r\n"]
    )

    compressor = zlib.compressobj(zlib.Z_BEST_SPEED, wbits=_GZIP_WBITS)
    digest = hashlib.sha256()
    archive.write(compressor.compress(header.encode() + http_head))
    for chunk in chain([first_chunk], remaining_chunks):
        digest.update(chunk.data)
        if (
            chunk.record_id != first_chunk.record_id
            or chunk.payload_sha256 != digest.hexdigest()
        ):
            raise ValueError(
                f"a chunk of {first_chunk.record_id} is missing, misplaced or altered"
            )
        archive.write(compressor.compress(chunk.data))
        if chunk.is_last:
            break
    if not chunk.is_last or len(http_head) + chunk.payload_bytes != length:
        raise ValueError(
            f"the chunks of {first_chunk.record_id} do not add up to its Content-Length"
        )
    archive.write(compressor.compress(2 * _CRLF) + compressor.flush())


def _chunks_to_batches(chunks: Iterable[Chunk]) -> Iterator[pa.RecordBatch]:
    chunks = iter(chunks)
    for first_chunk in chunks:
        buffer, buffer_bytes = [], 0
        for chunk in chain([first_chunk], chunks):
            buffer.append(chunk)
            buffer_bytes += len(chunk.data)
            if buffer_bytes >= _BATCH_BYTES or len(buffer) == _BATCH_ROWS:
                break
        yield pa.record_batch(
            list(map(pa.array, zip(*buffer), _ARROW_TYPES)), list(Chunk._fields)
        )


def _batches_to_chunks(batches: Iterable[pa.RecordBatch]) -> Iterator[Chunk]:
    for batch in batches:
        for offset in range(0, batch.num_rows, _BATCH_ROWS):
            batch_slice = batch.slice(offset, _BATCH_ROWS)
            columns = (
                (
                    _extract_header_fields(batch_slice)
                    if name == "fields"
                    else batch_slice[name].to_pylist()
                )
                for name in Chunk._fields
            )
            yield from map(Chunk, *columns)


def _extract_header_fields(batch: pa.RecordBatch) -> list[HeaderFields]:
    """Return each row's header fields as a list of (name, value) pairs."""
    pairs = zip(*(column.to_pylist() for column in batch["fields"].flatten().flatten()))
    return [
        list(islice(pairs, size or 0))
        for size in batch["fields"].value_lengths().to_pylist()
    ]
