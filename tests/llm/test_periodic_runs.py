"""Tests for periodic run detection. The test texts are synthetic and most are deliberately repetitive."""

import hashlib
import random
import re
import tracemalloc

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import jobs, periodic_runs, suffix_index
from rollbook.llm.periodic_runs import collapse_runs, find_runs
from rollbook.llm.suffix_index import NOT_FOUND, BitVector, SuffixIndex, WaveletTree
from tests.llm.corpora import make_corpus_df, generate_text, read_sample_table
from tests.support import sort_rows, collect_sorted, get_sample_extracts_dir


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(words, min_length):
    """Find periodic runs by comparing the word sequence with itself at every shift."""
    symbols = np.unique(np.array(words, object), return_inverse=True)[1]
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        matches = np.pad(symbols[period:] == symbols[:-period], 1)
        starts, ends = np.flatnonzero(np.diff(matches)).reshape(-1, 2).T
        is_run = ends - starts + period >= max(min_length, 2 * period)
        for start, end in zip(starts[is_run].tolist(), ends[is_run].tolist()):
            runs.setdefault((start, end - start + period), period)
    return sorted(
        ((*run, period) for run, period in runs.items()), key=lambda run: run[::2]
    )


def brute_force_report(doc_id, words):
    runs = brute_force_runs(words, 12)
    dropped = {
        pos
        for start, length, period in runs
        for pos in range(start + period, start + length)
    }
    longest = max(runs, key=lambda run: run[1], default=None)
    texts = (
        "".join(f"{start},{length},{period}\n" for start, length, period in runs),
        " ".join(word for pos, word in enumerate(words) if pos not in dropped),
    )
    return (
        *(doc_id, len(runs)),
        *((*longest, 1000 * longest[1] // longest[2]) if runs else [None] * 4),
        *(hashlib.sha256(text.encode()).hexdigest() for text in texts),
        *(len(words), len(dropped)),
    )


def find_runs_as_tuples(symbols, min_length):
    return list(zip(*find_runs(np.array(symbols, np.int64), min_length).tolist()))


def fibonacci_word(steps):
    return (
        [0, 1][: steps + 1]
        if steps < 2
        else fibonacci_word(steps - 1) + fibonacci_word(steps - 2)
    )


nested_repeats = st.recursive(
    st.lists(st.integers(0, 2), max_size=5),
    lambda parts: st.lists(st.tuples(parts, st.integers(1, 9)), max_size=4).map(
        lambda repeats: [symbol for part, count in repeats for symbol in part * count][
            :400
        ]
    ),
)


@pytest.mark.parametrize("length", [0, 1, 57, 63, 64, 65, 128, 1000])
def test_bit_vector_rank_matches_cumulative_sum(length):
    flags = np.random.default_rng(length).random(length) < 0.7

    counts = BitVector(flags).count_before(np.arange(length + 1))

    assert counts.tolist() == [0, *np.cumsum(flags)]


@given(st.lists(st.integers(0, 70), max_size=40), st.integers(0, 80))
@settings(deadline=None)
def test_wavelet_tree_finds_successor_in_every_range(values, lower_bound):
    low, high = np.triu_indices(len(values) + 1)

    successors = WaveletTree(np.array(values, int)).successor(
        low, high, np.full(len(low), lower_bound)
    )

    candidates_per_range = (
        [value for value in values[a:b] if value >= lower_bound]
        for a, b in zip(low, high)
    )
    assert successors.tolist() == [
        min(candidates, default=NOT_FOUND) for candidates in candidates_per_range
    ]


@given(nested_repeats | st.lists(st.integers(0, 1), max_size=120), st.integers(2, 40))
@settings(deadline=None, max_examples=400)
def test_runs_match_brute_force(symbols, min_length):
    assert find_runs_as_tuples(symbols, min_length) == brute_force_runs(
        symbols, min_length
    )


@pytest.mark.parametrize(
    "symbols",
    [
        fibonacci_word(14),
        [n.bit_count() % 2 for n in range(1024)],
        ([0, 1] * 90 + [0]) * 3,
        [symbol for n in range(1, 40) for symbol in [0] * n + [1]] * 2,
        random.Random(1).choices((0, 1), (9, 1), k=3000),
    ],
    ids=["fibonacci", "thue-morse", "pyramid", "stairs", "lopsided"],
)
@pytest.mark.parametrize("min_length", [2, 12, 13])
def test_runs_match_brute_force_on_highly_repetitive_input(symbols, min_length):
    assert find_runs_as_tuples(symbols, min_length) == brute_force_runs(
        symbols, min_length
    )


def test_finds_tandem_repeat_at_every_period_and_offset():
    for period in range(6, 35):
        for offset in range(17):
            symbols = [*range(100, 100 + offset), *range(period), *range(period)]
            assert find_runs_as_tuples(symbols, 12) == [(offset, 2 * period, period)]
            assert find_runs_as_tuples(symbols[:-1], 12) == []


@pytest.mark.parametrize("unit", [[0], [0] * 999 + [1], [0, 1] * 500 + [0]])
def test_candidate_count_is_linear_on_highly_repetitive_input(unit):
    symbols = np.resize(unit, 50_000)

    candidates = periodic_runs._generate_candidates(SuffixIndex(symbols), first_level=1)

    assert sum(len(periods) for _, periods in candidates) < 6 * len(symbols)


def test_run_spanning_multiple_block_batches_is_reported_once(monkeypatch):
    monkeypatch.setattr(suffix_index, "_BLOCKS_AT_ONCE", 7)
    symbols = fibonacci_word(11) + [0, 1] * 40

    assert find_runs_as_tuples(symbols, 4) == brute_force_runs(symbols, 4)


@pytest.mark.parametrize("period", [1, 100_000])
def test_peak_memory_is_bounded_for_long_run(period):
    symbols = np.arange(300_000) % period

    tracemalloc.start()
    try:
        runs, (_, peak) = find_runs(symbols, 12), tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()

    assert runs.T.tolist() == [[0, len(symbols), period]]
    assert peak < 160 * len(symbols)


def test_collapse_keeps_one_period_and_surrounding_whitespace(spark):
    text = " Título\n\n" + "ja  nein\t" * 7 + "ja\nEnde\N{NO-BREAK SPACE}gut \n"

    (row,) = collapse_runs(make_corpus_df(spark, [(1, text)])).collect()

    assert row == (
        1,
        17,
        13,
        [(1, 15, 2)],
        " Título\n\nja  nein\nEnde\N{NO-BREAK SPACE}gut \n",
    )


def test_reports_edge_case_rows_and_runs_do_not_span_documents(spark):
    half_run = "a b c a b c a"
    long_text = generate_text(1, 70_000)
    texts = [
        (1, half_run),
        (1, half_run),
        (None, "x " * 12),
        (2, None),
        (3, ""),
        (4, " \n"),
        (5, "x" * 99),
    ]
    docs = make_corpus_df(
        spark, [*texts, (6, f"{long_text} {long_text} {long_text}")], partitions=1
    )

    *short_reports, long_report = collect_sorted(jobs.build_periodic_run_report(docs))

    assert short_reports == sort_rows(
        brute_force_report(n, split_words(text)) for n, text in texts
    )
    assert long_report[:6] == (6, 1, 0, 210_000, 70_000, 3000)
    assert long_report[7] == hashlib.sha256(long_text.encode()).hexdigest()


@pytest.mark.parametrize("rows", [[], [(1, None)]], ids=["no rows", "no words"])
def test_collapse_handles_empty_input_and_null_text(spark, rows):
    assert collect_sorted(collapse_runs(make_corpus_df(spark, rows))) == [
        (1, 0, 0, [], "")
    ] * len(rows)


def test_job_matches_brute_force_on_sample(spark):
    docs = read_sample_table("documents", "doc_id", "text")

    report = collect_sorted(
        jobs.periodic_runs(spark, get_sample_extracts_dir("sf0.001"))
    )

    assert report == sorted(
        brute_force_report(n, split_words(text)) for n, text in docs
    )
    assert any(n_runs for _, n_runs, *_ in report)
