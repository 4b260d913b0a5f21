import hashlib
import random
import re
from collections import Counter
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import jobs
from rollbook.llm.suffix_dedup import remove_duplicate_substrings
from rollbook.llm.suffix_runs import RUN_DTYPE, SuffixRuns
from rollbook.llm.suffix_sort import sort_suffixes
from tests.llm.corpora import make_corpus_df, generate_text, read_sample_table
from tests.support import sort_rows, collect_sorted, get_sample_extracts_dir, work_done

REPETITIVE_BYTES = st.lists(
    st.sampled_from([b"\0", b"a", b"\xff", b"abab", b"aaaaaaa"])
).map(b"".join)


def brute_force_dedup(rows, length):
    def window_starts(data):
        return range(len(data) - length + 1)

    texts = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    window_counts = Counter(
        data[pos : pos + length] for _, data in texts for pos in window_starts(data)
    )
    for doc_id, data in texts:
        duplicate_mask = bytearray(len(data))
        for pos in window_starts(data):
            if window_counts[data[pos : pos + length]] > 1:
                duplicate_mask[pos : pos + length] = b"x" * length
        kept_bytes = bytes(
            byte for byte, is_duplicate in zip(data, duplicate_mask) if not is_duplicate
        )
        yield doc_id, len(data), [
            run.span() for run in re.finditer(b"x+", duplicate_mask)
        ], kept_bytes


def make_overlapping_rows():
    rng = random.Random(1)
    passage = generate_text(0, 60)
    rows = [
        (
            n,
            generate_text(n, rng.randrange(40))
            + passage[rng.randrange(99) :]
            + generate_text(-n, 20),
        )
        for n in range(1, 40)
    ]
    return rows + [
        (50, None),
        (51, ""),
        (52, "a" * 3000),
        (53, "añb\0" * 300),
        (54, generate_text(54, 80)),
        (54, generate_text(54, 80)),
        (54, generate_text(55, 80)),
        (None, passage),
        (None, generate_text(56, 90)),
        (0, generate_text(57, 50) + " between " + generate_text(57, 50)),
    ]


@given(REPETITIVE_BYTES, st.integers(1, 30))
@settings(deadline=None)
def test_sort_suffixes_returns_sorted_order_and_lcp_array(data, depth):
    order, lcp = sort_suffixes(
        np.frombuffer(data, np.uint8), np.arange(len(data)), depth
    )

    prefixes = [data[pos : pos + depth].ljust(depth, b"\0") for pos in order]
    assert sorted(order) == list(range(len(data)))
    assert prefixes == sorted(prefixes)
    assert list(lcp) == [
        len(commonprefix(pair)) for pair in zip([b"", *prefixes], prefixes)
    ]


@given(REPETITIVE_BYTES, st.integers(8, 40))
@settings(deadline=None)
def test_bucket_finds_exactly_the_repeated_windows(data, length):
    bounds = np.array([0, len(data)])
    runs = SuffixRuns.of_texts(
        length, np.frombuffer(data, np.uint8), bounds, np.zeros(1, RUN_DTYPE)
    )

    actual = [run["start"] + n for run in runs.repeated() for n in range(run["count"])]

    windows = [data[pos : pos + length] for pos in range(len(data) - length + 1)]
    assert sorted(actual) == [
        pos for pos, window in enumerate(windows) if windows.count(window) > 1
    ]


@pytest.mark.parametrize(
    "length, sizes",
    [
        (200, {}),
        (200, {"bucket_suffixes": 400}),
        (13, {"bucket_suffixes": 32}),
        (50, {"bucket_suffixes": 256, "max_sample": 1500}),
    ],
    ids=["one bucket", "many buckets", "copies span buckets", "several key ranges"],
)
def test_result_matches_brute_force_regardless_of_suffix_bucketing(
    spark, length, sizes
):
    cleaned = remove_duplicate_substrings(
        make_corpus_df(spark, make_overlapping_rows(), partitions=8), length, **sizes
    )

    assert collect_sorted(cleaned) == sort_rows(
        brute_force_dedup(make_overlapping_rows(), length)
    )


def test_spark_job_count_is_independent_of_key_range_count(spark):
    def count_spark_jobs(max_sample):
        with work_done(spark) as metrics:
            cleaned = collect_sorted(
                remove_duplicate_substrings(
                    make_corpus_df(spark, make_overlapping_rows()), 50, 256, max_sample
                )
            )
        assert cleaned == sort_rows(brute_force_dedup(make_overlapping_rows(), 50))
        return metrics["jobs"]

    assert count_spark_jobs(max_sample=20) == count_spark_jobs(max_sample=600)


def test_duplicate_must_reach_min_length_within_one_document(spark):
    long_enough = generate_text(1, 60)[:200]
    too_short = generate_text(2, 60)[:199]
    rows = [
        (1, f"<{long_enough}>"),
        (2, long_enough),
        (3, f"({too_short})"),
        (4, too_short),
        (5, ")"),
    ]

    removed = collect_sorted(
        remove_duplicate_substrings(make_corpus_df(spark, rows, partitions=1)),
        "doc_id",
        "removed",
    )

    assert removed == [(1, [(1, 201)]), (2, [(0, 200)]), (3, []), (4, []), (5, [])]


def test_finds_duplicate_across_block_boundary_in_long_text(spark):
    text = generate_text(1, 400_000, vocabulary=10**6)
    boundary = 1 << 21
    docs = make_corpus_df(
        spark, [(1, text), (2, text[boundary - 150 : boundary + 150])], partitions=1
    )

    removed = collect_sorted(
        remove_duplicate_substrings(docs.sortWithinPartitions("doc_id")),
        "doc_id",
        "removed",
    )

    assert removed == [(1, [(boundary - 150, boundary + 150)]), (2, [(0, 300)])]


def test_empty_input_returns_no_rows(spark):
    assert remove_duplicate_substrings(make_corpus_df(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample(spark):
    expected = brute_force_dedup(read_sample_table("documents", "doc_id", "text"), 200)

    assert collect_sorted(
        jobs.repeated_passages(spark, get_sample_extracts_dir("sf0.001"))
    ) == sort_rows(
        (
            doc_id,
            size,
            size - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for doc_id, size, spans, kept_bytes in expected
    )
