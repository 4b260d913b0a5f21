"""Archive crawled pages as WARC, deduplicating payloads with revisit records."""

from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    length,
    lit,
    md5,
    regexp_extract,
    regexp_replace,
    sha2,
    struct,
    substring_index,
    when,
)

from rollbook.llm import warc
from rollbook.llm.groups import with_group_leader

_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)


def archive_pages(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 100,
    captured_at: datetime | None = None,
    chunk_bytes: int = warc.CHUNK_BYTES,
) -> DataFrame:
    """Write one WARC record per ``page_id``, ``url`` and ``html`` row, and return the archives.

    Among identical payloads of at least ``min_revisit_bytes``, the page with the smallest id is
    written as a response record and the rest as revisit records that refer to it. Smaller payloads
    are always written as responses.

    Null HTML is treated as empty. A null URL becomes ``about:blank``, and line breaks in URLs are
    percent-encoded. Null ids sort last. Duplicate rows each get a record, and only one of them is
    the response. Long HTML is written in full, in chunks of ``chunk_bytes``. Other columns are
    ignored, and empty input produces no archives.
    """
    payload = coalesce(col("html").cast("binary"), lit(b""))
    payloads = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("sha")
    )
    payloads = with_group_leader(payloads, ["sha"], "page_id", ties=["url"])

    payload_size = length("payload")
    is_revisit = ~col("is_leader") & (payload_size >= min_revisit_bytes)
    stored_payload = when(is_revisit, lit(b"")).otherwise(col("payload"))
    http_head = concat(lit(_HTTP_HEAD), payload_size, lit("\r\n\r\n")).cast("binary")
    url = regexp_replace(regexp_replace("url", "\r", "%0D"), "\n", "%0A")
    capture_time = (captured_at or datetime.now(UTC)).astimezone(UTC)
    header_fields = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Date": lit(f"{capture_time:%Y-%m-%dT%H:%M:%SZ}"),
        "WARC-Target-URI": coalesce(url, lit("about:blank")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "sha"),
        "WARC-Profile": when(is_revisit, _IDENTICAL_PAYLOAD_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id(col("leader_id"), lit(1))),
        "Page-ID": col("page_id"),
        "Refers-To-Page-ID": when(is_revisit, col("leader_id")),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": length(http_head) + length(stored_payload),
    }
    field_structs = (
        struct(lit(name).alias("name"), value.cast("string").alias("value"))
        for name, value in header_fields.items()
    )
    records = payloads.select(
        _record_id(col("page_id"), col("copy")).alias("record_id"),
        array(*field_structs).alias("fields"),
        http_head.alias("http_head"),
        stored_payload.alias("payload"),
    )
    return warc.write_archives(
        warc.to_chunks(records, chunk_bytes), output_dir, in_order=True
    )


def build_page_index(chunks: DataFrame) -> DataFrame:
    """Build one index row per record from the chunks of archives written by :func:`archive_pages`.

    For a response, ``payload_bytes`` and ``payload_digest`` are computed from the payload. For a
    revisit they are read from the headers and describe the original payload, and ``refers_to`` is
    the id of the page that stores it.
    """
    record_type = warc.get_header_field("WARC-Type")
    declared_bytes = regexp_extract(
        col("http_head").cast("string"), r"Content-Length: (\d+)", 1
    )
    declared_digest = substring_index(
        warc.get_header_field("WARC-Payload-Digest"), ":", -1
    )

    def resolve_payload_field(column: str, declared: Column) -> Column:
        return when(record_type == "revisit", declared).otherwise(col(column))

    return chunks.filter("is_last").select(
        warc.get_header_field("Page-ID").cast("long").alias("page_id"),
        resolve_payload_field("payload_bytes", declared_bytes.cast("long")).alias(
            "payload_bytes"
        ),
        resolve_payload_field("payload_sha256", declared_digest).alias(
            "payload_digest"
        ),
        record_type.alias("record_type"),
        warc.get_header_field("Refers-To-Page-ID").cast("long").alias("refers_to"),
        warc.get_header_field("WARC-Target-URI").alias("url"),
    )


def _record_id(page_id: Column, copy_number: Column) -> Column:
    """Return a deterministic name-based UUID, so a revisit can derive the id of its response."""
    digest = md5(concat_ws(" ", "sha", copy_number, page_id))
    return regexp_replace(
        digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
