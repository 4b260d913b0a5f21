"""Tests for chat formatting. All chat turns are synthetic."""

import hashlib
import random
from itertools import groupby

import pytest
from pyspark.sql.functions import col

from rollbook.llm import jobs
from rollbook.llm.chat import ChatTemplate, expand_replies, read_back
from tests.llm.corpora import (
    assert_no_python_operators,
    generate_text,
    read_sample_table,
    with_colliding_columns,
)
from tests.support import make_df, collect_sorted, get_sample_extracts_dir


def make_turns_df(spark, rows):
    return with_colliding_columns(
        make_df(spark, "conv_id long, turn long, role string, text string", rows)
    )


def sha256(text):
    return hashlib.sha256(text.encode()).hexdigest()


def test_creates_one_example_per_reply_with_preceding_turns(spark):
    rows = [
        (1, 3, "assistant", "B😀"),
        (1, 0, "user", "é"),
        (1, 1, "assistant", "A"),
        (1, 4, "user", "?"),
    ]

    examples_df = expand_replies(make_turns_df(spark, rows))

    first_example = "### user: é</turn>\n### assistant: A</turn>\n"
    assert collect_sorted(
        examples_df, "n_turns", "formatted", "loss_start", "loss_end"
    ) == [
        (2, first_example, 34, 35),
        (3, first_example + "### assistant: B😀</turn>\n", 58, 60),
    ]
    assert_no_python_operators(examples_df)


@pytest.mark.parametrize(
    "template", [ChatTemplate(), ChatTemplate("<|start|>", "<|end|>")]
)
def test_escaping_prevents_turn_injection_and_round_trips(spark, template):
    rng = random.Random(3)
    fragments = [
        template.opening,
        template.closing,
        *"\\#0123: \n<>",
        "assistant",
        "\\1",
        "</tur",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(9))) for _ in range(1200)]
    turns = list(zip(texts[::2], texts[1::2]))
    rows = [(n // 4, n, role, text) for n, (role, text) in enumerate(turns)]

    complete_df = expand_replies(
        make_turns_df(spark, rows), template, keep_unanswered=True
    ).filter("is_whole")

    actual = collect_sorted(
        complete_df.select("conv_id", template.parse(col("formatted")), "formatted")
    )
    assert [turn for _, parsed, _ in actual for turn in parsed] == turns
    assert {
        (text.count(template.opening), text.count(template.closing))
        for *_, text in actual
    } == {(4, 4)}


def test_orders_nulls_ties_and_duplicates_deterministically(spark):
    rows = [
        (None, None, "assistant", "last"),
        (None, 1, "user", "b"),
        (None, 1, "user", "a"),
        (None, 1, "user", "a"),
        (None, 0, None, None),
    ]

    [(formatted,)] = collect_sorted(
        expand_replies(make_turns_df(spark, rows)), "formatted"
    )

    assert formatted.split("</turn>\n") == [
        *(
            "### : ",
            "### user: a",
            "### user: a",
            "### user: b",
            "### assistant: last",
            "",
        )
    ]


@pytest.mark.parametrize(
    "spoken",
    [
        [("user", "nobody answers")],
        [
            ("assistant", ""),
            ("user", generate_text(1, 100_000)),
            ("assistant", "\\### x</turn>"),
            ("user", ""),
        ],
        [(("user", "assistant")[n % 2], f"turn {n}") for n in range(201)],
        [("user", f"turn {n}") for n in range(100)],
    ],
    ids=["no reply", "long text", "many replies", "many turns without a reply"],
)
def test_preserves_all_turns_and_trains_on_each_reply_once(spark, spoken):
    rows = [(7, n, role, text) for n, (role, text) in enumerate(spoken)]
    replies = [text for role, text in spoken if role == "assistant"]

    result_df = read_back(
        expand_replies(make_turns_df(spark, rows), keep_unanswered=True)
    )

    assert collect_sorted(result_df.drop("conv_id", "formatted_chars")) == [
        (
            len(spoken),
            sha256("".join(f"{role}\n{text}\n" for role, text in spoken)),
            len("".join(replies)),
            sha256("".join(replies)),
            len(replies) + (spoken[-1][0] != "assistant"),
        )
    ]


def test_empty_input_returns_no_rows(spark):
    assert read_back(expand_replies(make_turns_df(spark, []))).count() == 0


def test_rejects_delimiters_that_conflict_with_escape_sequences():
    with pytest.raises(ValueError, match="marks"):
        ChatTemplate("<1>", "</turn>")


def test_job_round_trips_every_conversation(spark):
    extra_rows = [(-1, 0, "user", "</turn>"), (-1, 1, "assistant", "\\### Assistant:")]
    sample_rows = read_sample_table("conversations", "conv_id", "turn", "role", "text")
    expected = []
    for conv_id, turns in groupby(sorted(extra_rows + sample_rows), lambda row: row[0]):
        turns = [row[2:] for row in turns]
        transcript = "".join(f"{role}\n{text}\n" for role, text in turns)
        replies = "".join(text for role, text in turns if role == "assistant")
        expected.append(
            (conv_id, len(turns), sha256(transcript), len(replies), sha256(replies))
        )
    extra_df = make_df(
        spark, "conv_id long, turn long, role string, text string", extra_rows
    )

    result_df = jobs.formatted_conversations(
        spark, get_sample_extracts_dir("sf0.001"), extra_df
    )

    assert collect_sorted(result_df.drop("formatted_chars", "n_examples")) == expected
