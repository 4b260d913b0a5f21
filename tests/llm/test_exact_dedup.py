import hashlib
import random
import re

import pytest

from rollbook.llm import jobs
from rollbook.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from rollbook.plain_sql import load_sql
from tests.llm.corpora import make_corpus_df, generate_text
from tests.support import assert_matches_sql, collect_sorted, get_sample_extracts_dir

LONG_TEXT = generate_text(1, 200_000)
ROWS = [
    (1, None),
    (2, ""),
    (3, " "),
    (4, "\t\r\n"),
    (5, "a b"),
    (5, "a b"),
    (None, "a \x0b\x0c b"),
    (6, "a b "),
    (7, "a b"),
    (7, "A b"),
    (8, LONG_TEXT + "x"),
    (9, LONG_TEXT + "y"),
    (10, LONG_TEXT + "x"),
]


def test_duplicate_groups_match_brute_force(spark):
    rng = random.Random(7)
    texts = [
        "".join(rng.choices("aé \t\n\x0b\x1c", k=rng.randrange(5))) for _ in range(600)
    ]
    normalised_texts = [re.sub("[ \t-\r]+", " ", text) for text in texts]

    result_df = exact_duplicates(
        make_corpus_df(spark, enumerate(texts)), hash_bytes=1
    ).drop("row_key")

    expected = []
    for doc_id, normalised in enumerate(normalised_texts):
        keep_id = normalised_texts.index(normalised)
        digest = hashlib.sha256(normalised.encode()).hexdigest()
        expected.append(
            (
                doc_id,
                keep_id,
                normalised_texts.count(normalised),
                keep_id == doc_id,
                digest,
            )
        )
    assert collect_sorted(result_df) == expected


@pytest.mark.parametrize("hash_bytes", [16, 0], ids=["full hash", "all hashes collide"])
def test_groups_by_exact_normalised_text(spark, hash_bytes):
    result_df = exact_duplicates(make_corpus_df(spark, ROWS), hash_bytes)

    assert collect_sorted(result_df, "doc_id", "keep_id", "group_size", "kept") == [
        (None, 5, 3, False),
        (1, 1, 2, True),
        (2, 1, 2, False),
        (3, 3, 2, True),
        (4, 3, 2, False),
        (5, 5, 3, False),
        (5, 5, 3, True),
        (6, 6, 1, True),
        (7, 7, 1, True),
        (7, 7, 1, True),
        (8, 8, 2, True),
        (9, 9, 1, True),
        (10, 8, 2, False),
    ]


def test_deduplication_preserves_schema_and_values(spark):
    docs_df = make_corpus_df(spark, ROWS[:8])

    deduped_df = drop_exact_duplicates(docs_df)

    assert deduped_df.dtypes == docs_df.dtypes
    assert collect_sorted(deduped_df, "doc_id", "text") == [
        (1, None),
        (3, " "),
        (5, "a b"),
        (6, "a b "),
    ]


def test_group_split_across_partitions_keeps_one_row(spark):
    result_df = exact_duplicates(
        make_corpus_df(spark, [(n, "the same") for n in range(5, 5005)])
    )

    assert collect_sorted(
        result_df.groupBy("keep_id", "group_size", "kept").count()
    ) == [
        (5, 5000, False, 4999),
        (5, 5000, True, 1),
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_corpus_df(spark, [])).count() == 0


def test_job_matches_reference_sql(spark):
    extracts_dir = get_sample_extracts_dir("sf0.01")
    assert_matches_sql(
        jobs.exact_copies(spark, extracts_dir), load_sql("exact_copies"), extracts_dir
    )
