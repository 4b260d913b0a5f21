import random
import re

import pytest

from rollbook.llm import jobs
from rollbook.llm.license_notices import (
    PASSAGE,
    PASSAGE_NOTICES,
    PHRASE,
    STANDARD_NOTICES,
    NoticeTemplate,
)
from rollbook.llm.licenses import scan_licenses
from tests.llm.corpora import (
    assert_no_python_operators,
    make_corpus_df,
    generate_text,
    read_sample_table,
)
from tests.support import sort_rows, collect_sorted, get_sample_extracts_dir


def split_words(text):
    return re.findall(rb"[0-9a-z\x80-\xff]+", (text or "").encode().lower())


def brute_force_license_match(text):
    """Reference implementation that compares every template with every block of words."""
    words, matches = split_words(text), set()
    vocabulary = set(words)
    for label, template_text, threshold, kind in STANDARD_NOTICES:
        template_words = split_words(template_text)
        is_phrase = kind != PASSAGE
        if not {*template_words} & vocabulary:
            continue
        for offset in range(0, len(words), 1 if is_phrase else 32):
            if is_phrase:
                score = float(
                    words[offset : offset + len(template_words)] == template_words
                )
            else:
                score = len({*template_words} & {*words[offset : offset + 64]}) / len(
                    {*template_words}
                )
            if score >= threshold:
                matches.add((offset, label, score, kind))
    return len(words), sorted(matches)


def test_prefilters_drop_no_matches_on_corrupted_notices(spark):
    rng, rows = random.Random(9), []
    for doc_id in range(400):
        words = generate_text(doc_id, rng.randrange(150)).split()
        for notice in rng.choices(STANDARD_NOTICES, k=2):
            offset = rng.randrange(len(words) + 1)
            words[offset:offset] = [
                word for word in notice.wording.split() if rng.random() < 0.85
            ]
        rows.append((doc_id, " ".join(words)))

    result_df = scan_licenses(make_corpus_df(spark, rows))

    assert collect_sorted(result_df) == [
        (doc_id, *brute_force_license_match(text)) for doc_id, text in rows
    ]
    assert_no_python_operators(result_df)


def test_returns_one_result_per_edge_case_row(spark):
    rows = [
        (1, None),
        (2, ""),
        (3, "CC-BY, cc_by; by cc"),
        (3, "CC-BY, cc_by; by cc"),
        (None, "All\nRIGHTS reserved"),
        (4, "all rights reservedé, ALL RİGHTS RESERVED, cc by"),
        (5, "cc by " * 20_000),
        (6, generate_text(1, 100_000) + " General Public License"),
    ]

    actual = collect_sorted(scan_licenses(make_corpus_df(spark, rows)))

    assert actual == sort_rows(
        (doc_id, *brute_force_license_match(text)) for doc_id, text in rows
    )
    assert [len(matches) for *_, matches in actual] == [1, 0, 0, 2, 2, 0, 20_000, 1]


def test_matches_reworded_passage_with_containment_score(spark):
    text = "Permission is granted, free of charge, to anyone obtaining a copy of this software"
    docs_df = make_corpus_df(
        spark, [(1, f"{text} and associated documentation files"), (2, text)]
    )

    assert collect_sorted(
        scan_licenses(docs_df, PASSAGE_NOTICES), "doc_id", "matches"
    ) == [
        (1, [(0, "mit", 16 / 19, PASSAGE)]),
        (2, []),
    ]


def test_license_name_matches_only_as_contiguous_phrase(spark):
    expected = {
        "The MIT professor released a study of drivers under 21 who lost their license.": [],
        "An Apache pilot lost his license after the team won 2-0.": [],
        "This software is free, and was released into the public domain of general use.": [],
        "The gnu lost its license, said the BSD user on the public radio.": [],
        "This photo is CC BY-SA 4.0": ["cc-by", "cc-by-sa"],
        "This photo is CC BY-ND 4.0": ["cc-by", "cc-by-nd"],
        "SPDX-License-Identifier: GPL-3.0-or-later": ["gpl"],
        "Available under an MIT license.": ["mit"],
    }

    actual = collect_sorted(
        scan_licenses(make_corpus_df(spark, enumerate(expected))),
        "doc_id",
        "matches.label",
    )

    assert [labels for _, labels in actual] == list(expected.values())


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(make_corpus_df(spark, [])).count() == 0


@pytest.mark.parametrize(
    "notices", [[], [NoticeTemplate("x", "...")], [NoticeTemplate("x", "word", 0)]]
)
def test_rejects_invalid_templates(spark, notices):
    with pytest.raises(ValueError):
        scan_licenses(make_corpus_df(spark, []), notices)


def test_job_matches_brute_force_on_sample_data(spark):
    def format_labels(matches):
        return ",".join(sorted({label for _, label, *_ in matches}))

    expected = []
    for doc_id, text in read_sample_table("documents", "doc_id", "text", size="sf0.01"):
        n_words, matches = brute_force_license_match(text)
        phrases = [match for match in matches if match[3] == PHRASE]
        offset_range = (phrases[0][0], phrases[-1][0]) if phrases else (None, None)
        max_score = max((match[2] for match in matches), default=0.0)
        expected.append(
            (
                doc_id,
                n_words,
                len(phrases),
                *offset_range,
                format_labels(phrases),
                format_labels(matches),
                max_score,
            )
        )

    assert collect_sorted(
        jobs.license_labels(spark, get_sample_extracts_dir("sf0.01"))
    ) == sort_rows(expected)
    assert {"mit", "apache-2.0", "cc-by,cc-by-nc"} <= {row[6] for row in expected}
