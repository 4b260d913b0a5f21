import random
from itertools import combinations

import numpy as np
import pytest
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import jobs
from rollbook.llm.hamming_trie import HammingTrie
from rollbook.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    compute_fingerprints,
    near_duplicates,
)
from tests.llm.corpora import make_corpus_df, generate_text, read_sample_table
from tests.support import make_df, sort_rows, collect_sorted, get_sample_extracts_dir

SPARSE_FINGERPRINTS = st.sets(st.sampled_from([0, 1, 2, 30, 31, 61, 62, 63])).map(
    lambda bits: sum(1 << b for b in bits)
)


def reference_simhash(text, width=3):
    words = (text or "").encode().lower().split()
    shingles = [
        words[pos : pos + width]
        for pos in range(max(len(words) - width + 1, bool(words)))
    ]
    hashes = [xxhash.xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def close(values, max_distance):
    return {
        (a, b)
        for a, b in combinations(sorted(values), 2)
        if (a ^ b).bit_count() <= max_distance
    }


@given(st.sets(SPARSE_FINGERPRINTS, max_size=60), st.integers(0, 4))
@settings(deadline=None)
def test_trie_finds_each_close_pair_once(values, max_distance):
    leaves = np.array(sorted(values), np.uint64)

    actual = [
        tuple(sorted(pair))
        for batch in HammingTrie(leaves).pairs(max_distance)
        for pair in leaves[batch.T]
    ]

    assert sorted(actual) == sorted(close(values, max_distance))


@pytest.mark.parametrize("shard_size", [40, 10_000])
def test_close_pairs_are_independent_of_shard_size_on_skewed_data(spark, shard_size):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(100)] + [2**63 - 1] * 80
    values = {
        c ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(56, 64) for c in centres * 3
    }
    signed_rows = [(value - (value >> 63 << 64),) for value in values]

    pairs = find_close_pairs(
        make_df(spark, "fingerprint long", signed_rows * 2), 2, shard_size
    ).collect()

    assert sorted(tuple(sorted(v % 2**64 for v in pair)) for pair in pairs) == sorted(
        close(values, 2)
    )


def test_fingerprints_match_reference_on_edge_case_texts(spark):
    texts = [
        None,
        "",
        " \t\n",
        "One",
        "TWO  words",
        "É é x\x1cy z",
        "a b c a b c",
        generate_text(1, 140_000),
    ]

    fingerprints = collect_sorted(
        compute_fingerprints(make_corpus_df(spark, enumerate(texts))),
        "doc_id",
        "fingerprint",
    )

    assert [value % 2**64 for _, value in fingerprints] == [
        reference_simhash(text) for text in texts
    ]


def test_keeps_one_row_per_component_and_preserves_schema(spark):
    long_text = generate_text(1, 3000)
    rows = [
        (3, long_text),
        (3, long_text),
        (None, long_text),
        (9, long_text + " more"),
        (4, None),
        (5, " "),
        (6, "alone"),
    ]
    docs = make_corpus_df(spark, rows)

    components = collect_sorted(
        near_duplicates(docs), "doc_id", "component_id", "component_size", "kept"
    )
    deduplicated_df = drop_near_duplicates(docs)

    assert components == [
        (None, 3, 4, False),
        (3, 3, 4, False),
        (3, 3, 4, True),
        (4, 4, 2, True),
        (5, 4, 2, False),
        (6, 6, 1, True),
        (9, 3, 4, False),
    ]
    assert deduplicated_df.dtypes == docs.dtypes
    assert collect_sorted(deduplicated_df, "doc_id", "text", "kept") == [
        (3, long_text, "kept"),
        (4, None, "kept"),
        (6, "alone", "kept"),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(make_corpus_df(spark, [])).count() == 0


def test_job_matches_brute_force_on_sample(spark):
    docs = read_sample_table("documents", "doc_id", "text", size="sf0.01")
    fingerprints = {doc_id: reference_simhash(text) for doc_id, text in docs}
    components = {doc_id: {doc_id} for doc_id in fingerprints}
    for a, b in combinations(fingerprints, 2):
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 2:
            components.update(
                dict.fromkeys(
                    components[a] | components[b], components[a] | components[b]
                )
            )

    actual_df = jobs.simhash_components(spark, get_sample_extracts_dir("sf0.01"))

    assert collect_sorted(
        actual_df, "doc_id", "fingerprint", "component_id"
    ) == sort_rows(
        (doc_id, f"{value:016x}", min(components[doc_id]))
        for doc_id, value in fingerprints.items()
    )
