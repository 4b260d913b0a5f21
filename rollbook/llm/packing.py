"""Online, bounded-space bin packing of tokenised documents into training sequences.

Each task streams its documents through a fixed number of open windows (bins), assigning each to the
best-fitting one. When no window has enough space, the fullest is emitted to open a new one. At the
end of its partition, a task merges its open windows, leaving one partially filled. Only these
leftover windows are shuffled, to be merged across tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field, replace
from itertools import batched
from operator import attrgetter
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline, lit, substring, transform

from rollbook.llm import documents
from rollbook.llm.arrays import (
    batch_by_size,
    release_memory,
    releasing,
    use_small_batches,
    with_setting,
)
from rollbook.llm.tokens import Encoder
from rollbook.session import materialize

ID_BYTES = 4

_ENCODE_BATCH_BYTES = 32 << 20
_SEQUENCES_PER_BATCH = 256
_TASKS_PER_MERGE = 1024
# Low bits of the sequence id reserved for a counter per task or, with ``order_by``, per position.
_TASK_BITS = 33
_POSITION_BITS = 24
_OPEN_COST_CONF = "spark.sql.files.openCostInBytes"
_PIECE_FIELDS = ("doc_id", "start", "length", "doc_tokens", "offset")
_SEQUENCE_SCHEMA = (
    "sequence_id long, n_tokens long, token_ids binary, merge int,"
    f" pieces array<struct<{', '.join(f'{name}: long' for name in _PIECE_FIELDS)}>>"
)
_BY_FREE_SPACE = attrgetter("room")


@dataclass(frozen=True)
class DocumentPiece:
    """A contiguous slice of a document's token ids, beginning at offset ``start``."""

    doc_id: int | None
    doc_tokens: int
    start: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Self, Self]:
        remainder = replace(self, start=self.start + length, ids=self.ids[length:])
        return replace(self, ids=self.ids[:length]), remainder


@dataclass
class Window:
    """A sequence being packed, with space for ``room`` more tokens."""

    room: int
    pieces: list[DocumentPiece] = field(default_factory=list)

    def fill(self, piece: DocumentPiece) -> DocumentPiece:
        """Append as much of the piece as fits and return the remainder."""
        head, remainder = piece.cut(self.room)
        # Copy the ids, as a view would keep a whole batch of documents in memory.
        self.pieces.append(replace(head, ids=head.ids.copy()))
        self.room -= len(head.ids)
        return remainder


class BestFitPacker:
    """Best-fit bin packer that keeps at most ``open_windows`` windows open."""

    def __init__(self, max_tokens: int, open_windows: int, max_padding: int):
        self._max_tokens = max_tokens
        self._limit = open_windows
        self._max_padding = max_padding
        self.windows: list[Window] = []

    def add(self, piece: DocumentPiece) -> Iterator[Window]:
        """Pack a piece and yield any windows closed as a result."""
        while len(piece.ids):
            best_index = bisect_left(self.windows, len(piece.ids), key=_BY_FREE_SPACE)
            if best_index < len(self.windows):
                window = self.windows.pop(best_index)
            elif len(self.windows) < self._limit or len(piece.ids) >= self._max_tokens:
                window = Window(self._max_tokens)
            elif (window := self.windows.pop(0)).room <= self._max_padding:
                yield window
                continue
            piece = window.fill(piece)
            if window.room:
                insort(self.windows, window, key=_BY_FREE_SPACE)
            else:
                yield window

    def merge(self) -> Iterator[Window]:
        """Repack the emptiest windows into the others, then close and yield all but the last."""
        while len(self.windows) > 1 and self.windows[-2].room > self._max_padding:
            emptiest = self.windows.pop()
            self._limit = len(self.windows)
            for piece in emptiest.pieces:
                yield from self.add(piece)
        while len(self.windows) > 1:
            yield self.windows.pop(0)


@dataclass
class _SequenceIdAssigner:
    """Assigns consecutive sequence ids to windows, starting at ``next``."""

    next: int

    def __call__(self, window: Window) -> tuple[int, Window]:
        self.next += 1
        return self.next - 1, window


def pack_sequences(
    docs: DataFrame,
    tokenizer_file: str | Path,
    end_id: int,
    max_tokens: int = 4096,
    open_windows: int = 64,
    max_padding: int = 16,
    pad_id: int = 0,
    order_by: str | None = None,
) -> DataFrame:
    """Tokenise documents, append ``end_id`` to each and pack them into sequences.

    Returns ``sequence_id`` (unique but not contiguous), ``n_tokens``, ``token_ids`` (little-endian
    uint32, padded to ``max_tokens`` unless ``n_tokens`` is a power of two) and ``pieces``, each
    with its ``doc_id``, ``start``, ``length``, ``doc_tokens`` and ``offset`` within the sequence.

    Every token belongs to exactly one piece. A document is split only if it is longer than a
    sequence, or to fill a window that would otherwise close with more than ``max_padding`` unused
    tokens. At most one sequence per 1024 input partitions may exceed that limit. The tokenizer file
    is read only on the driver.

    ``order_by`` names a column of distinct zero-based positions giving the rows' storage order.
    Sequence ids then follow that order as closely as the open windows allow: each id is derived
    from the position of the document that closed the sequence. Each task's last window is placed at
    the end of its group of 1024 tasks.

    A null or empty text is encoded as just ``end_id``. Rows with null ids and duplicate rows are
    packed normally. Ties between equally good windows go to the one that reached that amount of
    free space first. Other columns are ignored, and empty input produces empty output.
    """
    if max_tokens < 1 or open_windows < 1:
        raise ValueError("max_tokens and open_windows must be positive")
    tokenizer_json = Path(tokenizer_file).read_text(encoding="utf-8")

    @releasing
    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        packer = BestFitPacker(max_tokens, open_windows, max_padding)
        partition_id = TaskContext.get().partitionId()
        assign_id = _SequenceIdAssigner(partition_id << _TASK_BITS)

        def iter_closed_windows() -> Iterator[Window]:
            for position, piece in _tokenise_batches(
                batches, Encoder(tokenizer_json), end_id
            ):
                if order_by:
                    assign_id.next = position << _POSITION_BITS
                yield from packer.add(piece)
            yield from packer.merge()

        yield from _to_record_batches(map(assign_id, iter_closed_windows()), pad_id)
        yield from _to_record_batches(
            map(assign_id, packer.windows), pad_id, partition_id // _TASKS_PER_MERGE
        )

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        packer = BestFitPacker(max_tokens, open_windows, max_padding)
        leftovers = leftovers.sort_by("sequence_id")
        pieces = sorted(_iter_pieces(leftovers), key=lambda piece: -len(piece.ids))
        closed_windows = [window for piece in pieces for window in packer.add(piece)]
        windows = [*closed_windows, *packer.merge(), *packer.windows]
        assign_id = _SequenceIdAssigner(leftovers["sequence_id"][-1].as_py())
        return pa.Table.from_batches(
            _to_record_batches(map(assign_id, windows), pad_id)
        )

    spark = docs.sparkSession
    position = col(order_by) if order_by else lit(0)
    texts_df = docs.select(
        col("doc_id").cast("long"), documents.text(), position.cast("long")
    )
    # With ``order_by``, read one file per task so open windows never span a gap in the ordering.
    open_cost = spark.conf.get(
        "spark.sql.files.maxPartitionBytes" if order_by else _OPEN_COST_CONF
    )
    # Materialize so that both branches of the union see the same packing even if a task is rerun.
    with use_small_batches(spark), with_setting(spark, _OPEN_COST_CONF, open_cost):
        sequences_df = texts_df.toDF("doc_id", "text", "position").mapInArrow(
            pack_partition, _SEQUENCE_SCHEMA
        )
        sequences_df = materialize(sequences_df, "sequences")
    repacked_df = (
        sequences_df.filter("merge >= 0")
        .groupBy("merge")
        .applyInArrow(merge_leftovers, _SEQUENCE_SCHEMA)
    )
    return sequences_df.filter("merge IS NULL").unionByName(repacked_df).drop("merge")


def unpack_sequences(sequences: DataFrame) -> DataFrame:
    """Explode sequences into one row per piece, with its ``sequence_id`` and own ``token_ids``."""

    def with_token_ids(piece):
        start, length = (
            piece[name].cast("int") * ID_BYTES for name in ("offset", "length")
        )
        return piece.withField("token_ids", substring("token_ids", start + 1, length))

    return sequences.select("sequence_id", inline(transform("pieces", with_token_ids)))


def _tokenise_batches(
    batches: Iterable[pa.RecordBatch], encode: Encoder, end_id: int
) -> Iterator[tuple[int, DocumentPiece]]:
    end_token = np.array([end_id], "<u4")
    for batch_group in batch_by_size(
        batches, attrgetter("nbytes"), _ENCODE_BATCH_BYTES
    ):
        docs = pa.Table.from_batches(batch_group)
        keys = docs["position"].to_pylist(), docs["doc_id"].to_pylist()
        for position, doc_id, ids in zip(*keys, encode(docs["text"]), strict=True):
            yield position, DocumentPiece(
                doc_id, len(ids) + 1, 0, np.concatenate([ids, end_token])
            )
        release_memory()


def _iter_pieces(sequences: pa.Table) -> Iterator[DocumentPiece]:
    for token_ids, pieces in zip(
        sequences["token_ids"], sequences["pieces"].to_pylist()
    ):
        ids = np.frombuffer(token_ids.as_buffer(), "<u4")
        for piece in pieces:
            piece_ids = ids[piece["offset"] : piece["offset"] + piece["length"]]
            yield DocumentPiece(
                piece["doc_id"], piece["doc_tokens"], piece["start"], piece_ids
            )


def _to_record_batches(
    windows: Iterable[tuple[int, Window]], pad_id: int, merge_group: int | None = None
) -> Iterator[pa.RecordBatch]:
    """Convert (id, window) pairs to Arrow batches. ``merge_group`` marks leftovers to be merged."""

    def to_row(sequence_id: int, window: Window) -> tuple:
        pieces, n_tokens = [], 0
        for piece in window.pieces:
            pieces.append(
                (piece.doc_id, piece.start, len(piece.ids), piece.doc_tokens, n_tokens)
            )
            n_tokens += len(piece.ids)
        padding = np.full(
            0 if n_tokens.bit_count() == 1 else window.room, pad_id, "<u4"
        )
        ids = np.concatenate(
            [*(piece.ids for piece in window.pieces), padding], dtype="<u4"
        )
        return sequence_id, n_tokens, ids.tobytes(), merge_group, pieces

    column_types = {
        "sequence_id": pa.int64(),
        "n_tokens": pa.int64(),
        "token_ids": pa.binary(),
        "merge": pa.int32(),
        "pieces": pa.list_(pa.struct([(name, pa.int64()) for name in _PIECE_FIELDS])),
    }
    for batch in batched(windows, _SEQUENCES_PER_BATCH):
        columns = zip(*(to_row(*id_and_window) for id_and_window in batch))
        yield pa.record_batch(
            list(map(pa.array, columns, column_types.values())), list(column_types)
        )
