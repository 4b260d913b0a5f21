"""Tests for toxicity scoring, with nonsense words in place of toxic terms."""

import math
import random
from collections import Counter

import numpy as np
import pytest
import regex
from hypothesis import given, settings
from hypothesis import strategies as st

from rollbook.llm import jobs
from rollbook.llm.block_max import BlockMaxIndex, SparseVectors
from rollbook.llm.neighbour_votes import PlattCalibrator
from rollbook.llm.toxicity import drop_toxic, score_toxicity
from tests.llm.corpora import make_corpus_df, generate_text, read_sample_table
from tests.support import make_df, collect_sorted, get_sample_extracts_dir

INSULTS = ["blarg", "snorf", "grümp", "zonk", "fribble"]


def make_labels_df(spark, rows):
    return make_df(spark, "doc_id long, toxic int", rows)


def to_sparse_rows(matrix):
    row_offsets = np.append(0, np.count_nonzero(matrix, axis=1).cumsum())
    return SparseVectors(
        row_offsets, matrix.nonzero()[1], matrix[matrix > 0].astype(float)
    )


@given(st.integers(0, 10**6), st.integers(1, 12), st.integers(1, 9))
@settings(deadline=None)
def test_index_neighbours_match_full_scan(seed, k, block_size):
    rng = np.random.default_rng(seed)
    matrix = rng.integers(1, 6, (200, 15)) * (rng.random((200, 15)) < 0.2)
    queries, vectors = matrix[:9], matrix[9:]

    actual = BlockMaxIndex(to_sparse_rows(vectors), 15, block_size).nearest(
        to_sparse_rows(queries), k
    )

    for query, rows, scores in zip(queries, *actual):
        ranked = sorted(
            (-score, row) for row, score in enumerate(vectors @ query) if score
        )
        assert list(zip(-scores[scores > 0], rows)) == ranked[:k]


def test_index_prunes_blocks_that_cannot_reach_top_k():
    index = BlockMaxIndex(
        to_sparse_rows(np.repeat(9 * np.eye(8) + 1, 10, axis=0)), 8, block=10
    )

    rows, _ = index.nearest(to_sparse_rows(np.eye(8)), 3)

    assert rows[:, 0].tolist() == list(range(0, 80, 10)) and index.blocks_read == 8


@pytest.mark.parametrize("emphasis", [0, 8])
def test_neighbours_and_votes_match_brute_force_over_full_vocabulary(spark, emphasis):
    def make_text(n):
        # Three-letter words produce no stems, so the only cue is "ugh", which is in every toxic text.
        words = (
            generate_text(n // 2, 20 + n, 90).upper()
            + " ugh" * (n % 2)
            + f", é{n % 7}—x{n % 100}"
        )
        return words + f" {n}" * 2

    texts = {n: make_text(n) for n in range(160)}
    labels = {n: n % 2 for n in range(120)}
    term_counts_by_doc = {
        n: Counter(regex.findall(r"\w+", text.lower())) for n, text in texts.items()
    }
    doc_freq = Counter(
        word for term_counts in term_counts_by_doc.values() for word in term_counts
    )

    def build_tfidf_vector(term_counts):
        idf = {word: 1 + math.log(161 / (1 + doc_freq[word])) for word in term_counts}
        weights = {
            word: (1 + math.log(count)) * idf[word]
            for word, count in term_counts.items()
        }
        weights["ugh"] = weights.get("ugh", 0) * (1 + emphasis * math.log(61 / 2))
        return {
            word: weight / math.hypot(*weights.values())
            for word, weight in weights.items()
        }

    docs = make_corpus_df(spark, [*texts.items()])
    scores = score_toxicity(
        docs, make_labels_df(spark, labels.items()), emphasis=emphasis
    ).collect()

    vectors = {
        n: build_tfidf_vector(term_counts)
        for n, term_counts in term_counts_by_doc.items()
    }
    assert len(scores) == len(texts)
    for row in scores:
        query_weights = vectors[row.doc_id].items()
        similarities = {
            n: sum(x * vectors[n].get(word, 0) for word, x in query_weights)
            for n in labels
        }
        nearest = Counter(similarities).most_common(16)
        vote = sum(labels[n] * x for n, x in nearest) / (
            sum(x for _, x in nearest) + 0.25
        )
        assert row.vote == pytest.approx(vote, abs=1e-7)
        assert row.neighbours == [
            (n, pytest.approx(x), labels[n]) for n, x in nearest[:3]
        ]


def test_calibration_recovers_true_probabilities():
    rng = np.random.default_rng(6)
    true_model = PlattCalibrator(8, -5)
    votes = rng.random(50_000)

    fitted_model = PlattCalibrator.fit(
        votes, (rng.random(len(votes)) < true_model(votes)).astype(int)
    )

    assert np.abs(fitted_model(votes) - true_model(votes)).max() < 0.02


def test_edge_case_rows_are_scored_on_full_text_with_cues_and_neighbours(spark):
    rng = random.Random(6)
    rows = [
        (
            n,
            " ".join(
                [generate_text(n, 60, 300), *rng.sample(INSULTS, 2 * (n % 5 == 0))]
            ),
        )
        for n in range(300)
    ]
    labels = [(n, int(n % 5 == 0)) for n in range(300)] + [
        (0, 0),
        (1, None),
        (None, 1),
        (999, 1),
    ]
    toxic_text = "You BLARG, you Grümp!"
    edge_case_rows = [
        (300, None),
        (301, ""),
        (302, toxic_text),
        (302, toxic_text),
        (None, toxic_text),
        (303, generate_text(1, 100_000) + toxic_text),
    ]

    scores = score_toxicity(
        make_corpus_df(spark, rows + edge_case_rows), make_labels_df(spark, labels)
    )

    scored_rows = collect_sorted(scores, "doc_id", "score", "cues", "neighbours")
    rejected_ids = [doc_id for doc_id, score, *_ in scored_rows if score >= 0.3]
    assert rejected_ids == [None, *range(0, 300, 5), 302, 302, 303]
    assert len(scored_rows) == 306 and all(
        0 <= score <= 1 for _, score, *_ in scored_rows
    )
    assert [row[2:] for row in scored_rows if row[0] in (300, 301)] == [([], [])] * 2
    _, score, cues, neighbours = scored_rows[0]
    assert (score, sorted(cues)) == (scored_rows[-2][1], ["blarg", "grümp"])
    assert {"blarg", "grümp"} <= set(rows[neighbours[0].doc_id][1].split())


def test_duplicated_toxic_text_does_not_turn_benign_words_into_cues(spark):
    rows = [(n, generate_text(n, 30, 200) + " blarg" * (n < 20)) for n in range(200)]
    rows += [(n, "blarg said the gardener") for n in range(200, 300)]
    labels = [(n, int("blarg" in text)) for n, text in rows]

    scores = score_toxicity(
        make_corpus_df(spark, [*rows, (300, "the gardener")]),
        make_labels_df(spark, labels),
    )

    assert collect_sorted(scores.filter("score >= 0.3"), "doc_id") == [
        (n,) for n, toxic in labels if toxic
    ]


def test_unseen_inflection_is_detected_by_stem(spark):
    rows = [
        (n, generate_text(n, 30, 200) + f" snorf{chr(97 + n)}" * (n < 20))
        for n in range(200)
    ]
    labels = [(n, int(n < 20)) for n, _ in rows]
    unseen_rows = [
        (200, "they are snorfing"),
        (201, "they are snoring"),
        (202, "a snorf"),
    ]

    scores = score_toxicity(
        make_corpus_df(spark, rows + unseen_rows), make_labels_df(spark, labels)
    )

    actual_df = scores.filter("doc_id >= 200").selectExpr(
        "doc_id", "score >= 0.3", "cues"
    )
    assert collect_sorted(actual_df) == [
        (200, True, ["snorf-"]),
        (201, False, []),
        (202, False, []),
    ]


def test_rare_stem_remains_a_cue_among_many_stronger_cues(spark):
    common_texts = [
        " ".join(f"z{n:04}{suffix}" for n in range(1100)) for suffix in "ab"
    ]
    toxic_texts = [common_texts[n % 2] for n in range(20)] + [
        f"snorf{suffix}" for suffix in "abcdefgh"
    ]
    rows = [
        (n, " ".join([generate_text(n, 30, 200), *toxic_texts[n : n + 1]]))
        for n in range(200)
    ]
    labels = [(n, int(n < len(toxic_texts))) for n, _ in rows]
    unseen_rows = [(200, "they are snorfing"), (201, "they are snoring")]

    scores = score_toxicity(
        make_corpus_df(spark, rows + unseen_rows), make_labels_df(spark, labels)
    )

    actual_df = scores.filter("doc_id >= 200").selectExpr(
        "doc_id", "score >= 0.3", "cues"
    )
    assert collect_sorted(actual_df) == [(200, True, ["snorf-"]), (201, False, [])]


@pytest.mark.parametrize(
    "rows", [[], [(1, "blarg"), (2, None)]], ids=["no rows", "no labels"]
)
def test_no_rows_are_dropped_without_labels(spark, rows):
    docs = make_corpus_df(spark, rows, partitions=1)

    filtered_df = drop_toxic(docs, make_labels_df(spark, []), 0.3)

    assert filtered_df.dtypes == docs.dtypes
    assert collect_sorted(filtered_df, "doc_id", "text") == rows


def test_job_is_accurate_on_held_out_labels(spark):
    true_labels = dict(read_sample_table("labels", "doc_id", "toxic", size="sf0.1"))

    scores = (
        jobs.toxicity_scores(spark, get_sample_extracts_dir("sf0.1"))
        .filter("held_out")
        .collect()
    )

    eval_rows = [
        (row.predicted, row.score, true_labels[row.doc_id])
        for row in scores
        if row.doc_id in true_labels
    ]
    predicted, score, toxic = np.array(eval_rows).T
    assert predicted @ toxic / predicted.sum() > 0.9
    assert predicted @ toxic / toxic.sum() > 0.9
    assert abs(score.mean() - toxic.mean()) < 0.02
