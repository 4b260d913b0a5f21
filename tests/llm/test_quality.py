"""Tests for quality filtering. The low-quality texts are synthetic."""

import math
import re
from collections import Counter
from itertools import pairwise

import pytest

from rollbook.llm import jobs
from rollbook.llm.quality import (
    QualityRules,
    drop_low_quality,
    fit_log_ratios,
    evaluate_quality,
    select_trusted_documents,
)
from rollbook.session import materialize
from tests.llm.corpora import (
    assert_no_python_operators,
    make_corpus_df,
    generate_text,
    read_sample_table,
)
from tests.support import (
    assert_same_rows,
    make_df,
    collect_sorted,
    get_sample_extracts_dir,
)

NUM_BUCKETS = 512
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\n \n",
    "one",
    "a a",
    "a a a a",
    "a b c x a b c y b c x",
    "ab c d a bc d",
    "x\n\nx\n x\nx\r\n \n \nx\nx\r",
    "😀#é\N{NO-BREAK SPACE}<b>&|\x0b$%*\x0c\x1c\x85",
    generate_text(2, 49),
    generate_text(2, 50),
    f"{generate_text(3, 15)} {generate_text(4, 30)} {generate_text(3, 15)}",
    f"{generate_text(3, 15)} {generate_text(4, 29)} {generate_text(3, 15)}",
    generate_text(5, 150_000, 110),
]


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def get_feature_buckets(text, hashes):
    unigram_hashes = [hashes[word] for word in split_words(text)]
    bigram_hashes = [first >> 12 ^ second for first, second in pairwise(unigram_hashes)]
    return [value % NUM_BUCKETS for value in unigram_hashes + bigram_hashes]


def reference_log_ratios(hashes, *corpora, prior=30):
    raw, trusted = (
        Counter(b for text in corpus for b in get_feature_buckets(text, hashes))
        for corpus in corpora
    )

    def smoothed_probability(counts, bucket):
        pseudocount = prior * counts.total() / raw.total()
        return (counts[bucket] + pseudocount) / (
            counts.total() + NUM_BUCKETS * pseudocount
        )

    ratios = (
        smoothed_probability(trusted, b) / smoothed_probability(raw, b)
        for b in range(NUM_BUCKETS)
    )
    return [round(10_000 * math.log(ratio)) for ratio in ratios]


def reference_quality_result(doc_id, text, hashes, log_ratios):
    words = split_words(text)
    ngrams = get_feature_buckets(text, hashes)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        pos + n
        for pos, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    failed = len(words) < 50 or 2 * len(repeated) > len(words)
    score = sum(log_ratios[bucket] for bucket in ngrams) / max(len(ngrams), 1) / 10_000
    symbol_count = sum(map((text or "").count, "#*$%&|<>"))
    counts = (
        len(words),
        len("".join(words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated),
    )
    return doc_id, *counts, failed, not failed and score >= -0.1, score


def test_model_and_results_match_reference_on_sample_and_edge_case_rows(spark):
    sample = read_sample_table("documents", "doc_id", "text")
    rows = [*sample, sample[0], *((None, text) for text in EDGE_CASE_TEXTS)]
    docs = make_corpus_df(spark, rows)

    log_ratios = fit_log_ratios(docs, make_corpus_df(spark, rows[::3]), NUM_BUCKETS)
    results_df = evaluate_quality(docs, log_ratios)

    texts = [text for _, text in rows]
    vocabulary = make_df(
        spark, "word string", zip({w for text in texts for w in split_words(text)})
    )
    hashes = dict(vocabulary.selectExpr("word", "hash(word)").collect())
    assert log_ratios == reference_log_ratios(hashes, texts, texts[::3])
    assert_same_rows(
        collect_sorted(results_df),
        (reference_quality_result(*row, hashes, log_ratios) for row in rows),
    )
    assert_no_python_operators(results_df)


def test_spam_passing_all_rules_is_dropped_by_score_without_shuffle(spark):
    clean = [(n, generate_text(n, 80, 300)) for n in range(200)]
    spam = [
        (n, generate_text(n, 80, 30).replace("w", "BUY!!")) for n in range(200, 220)
    ]
    docs = materialize(make_corpus_df(spark, clean + spam), "docs")
    log_ratios = fit_log_ratios(docs, docs.filter("doc_id < 60"))

    filtered_df = drop_low_quality(docs, log_ratios)

    assert (
        filtered_df.dtypes == docs.dtypes
        and collect_sorted(filtered_df, "doc_id", "text") == clean
    )
    assert "Exchange" not in filtered_df._jdf.queryExecution().executedPlan().toString()
    assert (
        drop_low_quality(docs, log_ratios, QualityRules(min_score=-99)).count() == 220
    )


def test_score_is_length_normalized_and_threshold_is_inclusive(spark):
    docs = make_corpus_df(
        spark, [(1, generate_text(1, 60)), (2, generate_text(2, 6000))]
    )

    assert (
        collect_sorted(evaluate_quality(docs, [-1000]), "score", "kept")
        == [(-0.1, True)] * 2
    )
    assert collect_sorted(evaluate_quality(docs, [-1001]), "kept") == [(False,)] * 2


def test_trusted_ids_are_deduplicated_and_sampled_independently_of_partitioning(spark):
    docs = make_corpus_df(spark, [(n, "text") for n in (None, *range(9))])
    ids = make_df(spark, "doc_id long", zip([None, 99, 1, 1, 2, 3, 4, 5]))

    def select_ids(ids, *limit):
        return collect_sorted(select_trusted_documents(docs, ids, *limit), "doc_id")

    assert select_ids(ids) == [(1,), (2,), (3,), (4,), (5,)]
    assert select_ids(ids, 3) == select_ids(ids.repartition(5), 3) and len(
        select_ids(ids, 3)
    ) in (2, 3)


def test_log_ratios_are_zero_when_either_corpus_is_empty(spark):
    docs = make_corpus_df(spark, [(1, generate_text(1, 60))])
    empty_df = make_corpus_df(spark, [])

    assert (
        fit_log_ratios(docs, empty_df, 4)
        == fit_log_ratios(empty_df, docs, 4)
        == [0] * 4
    )
    assert evaluate_quality(empty_df, [0]).count() == 0


@pytest.mark.parametrize(
    "options", [{"buckets": 6}, {"buckets": 1 << 21}, {"prior": 0}]
)
def test_rejects_invalid_model_options(spark, options):
    with pytest.raises(ValueError, match="buckets"):
        fit_log_ratios(make_corpus_df(spark, []), make_corpus_df(spark, []), **options)


def test_job_is_accurate_on_held_out_labels(spark):
    true_labels = dict(read_sample_table("labels", "doc_id", "quality", size="sf0.1"))

    results_df = jobs.quality_verdicts(spark, get_sample_extracts_dir("sf0.1"))

    rows_passing_rules = (
        results_df.filter(jobs.is_held_out()).filter("NOT base_failed").collect()
    )
    confusion_matrix = Counter(
        (true_labels.get(row.doc_id), row.kept) for row in rows_passing_rules
    )
    assert confusion_matrix[1, True] > 99 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 9 * confusion_matrix[0, True]
