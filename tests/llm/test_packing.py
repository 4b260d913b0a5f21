import os
import random
import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rollbook.llm import jobs
from rollbook.llm.packing import (
    BestFitPacker,
    DocumentPiece,
    pack_sequences,
    unpack_sequences,
)
from rollbook.llm.tokens import Encoder
from tests.llm.corpora import make_corpus_df, generate_text, read_sample_table
from tests.support import collect_sorted, get_sample_extracts_dir


def get_tokenizer_path(name=jobs.TOKENIZER):
    return Path(os.environ["TOKENIZER_DIR"]) / name


def reference_token_ids(texts, name=jobs.TOKENIZER):
    tokenizer = Tokenizer.from_file(str(get_tokenizer_path(name)))
    return [
        tokenizer.encode(text or "", add_special_tokens=False).ids for text in texts
    ]


def feed_packer(packer, lengths):
    pieces = (
        DocumentPiece(n, length, 0, np.arange(length))
        for n, length in enumerate(lengths)
    )
    return [window for piece in pieces for window in packer.add(piece)]


def get_piece_lengths(windows):
    return [[len(piece.ids) for piece in window.pieces] for window in windows]


@pytest.mark.parametrize("name", [jobs.TOKENIZER, "byte_bpe_50k.json"])
def test_encoder_matches_reference_tokenizer(name):
    rng = random.Random(4)
    fragments = [
        *" \t\n\x0b\x1c\x85  '.,!1aJtsΣİßÉ̌́😀\0",
        "<|endoftext|>",
        "'re",
        "The",
    ]
    texts = [
        "".join(rng.choices(fragments, k=rng.randrange(14))) for _ in range(20_000)
    ]
    texts.append("<|ENDOFTEXT|> <|endoftext|>. It's, IT'S.")
    column = pa.chunked_array([["skipped", *texts[:99]], [], texts[99:]], pa.string())[
        1:
    ]

    encoded = Encoder(get_tokenizer_path(name).read_text())(column)

    assert [ids.tolist() for ids in encoded] == reference_token_ids(texts, name)


def test_empty_texts_encode_to_no_tokens():
    encoded = Encoder(get_tokenizer_path().read_text())(pa.chunked_array([["", ""]]))

    assert [len(ids) for ids in encoded] == [0, 0]


def test_packer_uses_best_fit_and_evicts_fullest_window():
    packer = BestFitPacker(max_tokens=10, open_windows=2, max_padding=10)

    closed = feed_packer(packer, [5, 7, 2, 6])

    assert get_piece_lengths(closed) == [[7, 2]]
    assert get_piece_lengths(packer.windows) == [[6], [5]]


def reference_pack(lengths, max_tokens, open_windows, max_padding):
    """Return the closed and open windows from best-fit packing, using a linear scan per piece."""
    closed, still_open = [], []
    for remaining in lengths:
        while remaining:
            if candidates := [
                window for window in still_open if sum(window) + remaining <= max_tokens
            ]:
                still_open.remove(window := max(candidates, key=sum))
            elif len(still_open) < open_windows or remaining >= max_tokens:
                window = []
            else:
                still_open.remove(window := max(still_open, key=sum))
                if max_tokens - sum(window) <= max_padding:
                    closed.append(window)
                    continue
            window.append(min(remaining, max_tokens - sum(window)))
            remaining -= window[-1]
            (closed if sum(window) == max_tokens else still_open).append(window)
    return closed, sorted(still_open, key=sum, reverse=True)


@given(st.lists(st.integers(1, 70)), st.integers(1, 5), st.integers(0, 30))
@settings(deadline=None)
def test_packer_matches_reference_implementation(lengths, open_windows, max_padding):
    packer = BestFitPacker(30, open_windows, max_padding)

    actual = get_piece_lengths(feed_packer(packer, lengths)), get_piece_lengths(
        packer.windows
    )

    assert actual == reference_pack(lengths, 30, open_windows, max_padding)


@given(st.lists(st.integers(1, 70)), st.integers(1, 5), st.integers(0, 30))
@settings(deadline=None)
def test_packer_bounds_open_windows_and_padding_without_losing_tokens(
    lengths, open_windows, max_padding
):
    packer = BestFitPacker(30, open_windows, max_padding)

    windows = feed_packer(packer, lengths)
    assert len(packer.windows) <= open_windows
    windows += [*packer.merge(), *packer.windows]

    packed_tokens = sorted(
        (p.doc_id, int(i)) for window in windows for p in window.pieces for i in p.ids
    )
    assert packed_tokens == [
        (n, i) for n, length in enumerate(lengths) for i in range(length)
    ]
    assert all(
        sum(sizes) + w.room == 30 and w.room >= 0
        for w, sizes in zip(windows, get_piece_lengths(windows))
    )
    assert sum(window.room > max_padding for window in windows) <= 1


def test_edge_case_documents_round_trip_through_padded_sequences(spark):
    rows = [
        (1, None),
        (2, ""),
        (None, "no id"),
        (3, "twice"),
        (3, "twice"),
        (4, generate_text(4, 30_000)),
    ]
    rows += [(n, generate_text(n, n % 17)) for n in range(10, 200)]

    sequences = pack_sequences(
        make_corpus_df(spark, rows, 5),
        get_tokenizer_path(),
        2,
        100,
        4,
        max_padding=3,
        pad_id=7,
    )

    pieces = collect_sorted(unpack_sequences(sequences), "doc_id", "start", "token_ids")
    actual = Counter(
        (doc_id, *pair)
        for doc_id, start, ids in pieces
        for pair in enumerate(np.frombuffer(ids, "<u4").tolist(), start)
    )
    expected = zip(rows, reference_token_ids(text for _, text in rows))
    assert actual == Counter(
        (row[0], *pair) for row, ids in expected for pair in enumerate([*ids, 2])
    )
    sequence_rows = collect_sorted(sequences, "sequence_id", "n_tokens", "token_ids")
    assert len({sequence_id for sequence_id, *_ in sequence_rows}) == len(sequence_rows)
    assert sum(n_tokens < 97 for _, n_tokens, _ in sequence_rows) <= 1
    for _, n_tokens, ids in sequence_rows:
        padding = 0 if n_tokens.bit_count() == 1 else 100 - n_tokens
        assert np.frombuffer(ids, "<u4")[n_tokens:].tolist() == [7] * padding


def test_empty_input_returns_no_rows(spark):
    assert (
        pack_sequences(make_corpus_df(spark, []), get_tokenizer_path(), 2).count() == 0
    )


def test_job_packs_every_sample_document_without_gaps(spark):
    doc_ids, texts = zip(*read_sample_table("documents", "doc_id", "text"))
    ids_by_doc = {
        doc_id: np.array([*ids, 2], "<u4")
        for doc_id, ids in zip(doc_ids, reference_token_ids(texts))
    }

    pieces = jobs.packed_pieces(spark, get_sample_extracts_dir("sf0.001")).collect()

    doc_lengths = defaultdict(int)
    sequence_lengths = defaultdict(int)
    for piece in sorted(pieces, key=lambda piece: piece.start):
        assert (piece.start, piece.doc_tokens) == (
            doc_lengths[piece.doc_id],
            len(ids_by_doc[piece.doc_id]),
        )
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id][piece.start :][: piece.length]
        )
        doc_lengths[piece.doc_id] += piece.length
    for piece in sorted(pieces, key=lambda piece: piece.offset):
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert doc_lengths == {doc_id: len(ids) for doc_id, ids in ids_by_doc.items()}
    assert max(sequence_lengths.values()) <= 4096
    assert len(sequence_lengths) <= sum(doc_lengths.values()) / 4080 + 1
