from collections import Counter, defaultdict
from fractions import Fraction
from math import ceil, floor

import numpy as np
import pytest

from rollbook.llm import jobs
from rollbook.llm.mixing import mix, build_schedule, compute_temperature_weights
from tests.llm.corpora import (
    assert_no_python_operators,
    generate_text,
    with_colliding_columns,
)
from tests.support import make_df, collect_sorted, get_sample_extracts_dir


def make_multi_source_corpus(spark, sizes, extra_rows=()):
    sources = [source for source, size in sizes.items() for _ in range(size)]
    rows = [(n, f"text {n}", source) for n, source in enumerate(sources)]
    return with_colliding_columns(
        make_df(spark, "doc_id long, text string, source string", [*rows, *extra_rows])
    )


def reference_schedule(weights, block_counts):
    """Return the earliest-deadline-first source order, stopping when the next source is exhausted."""
    shares = {
        source: Fraction(w, sum(weights.values()))
        for source, w in sorted(weights.items())
    }
    order = []
    while True:
        counts = Counter(order)
        released = [s for s in shares if floor(counts[s] / shares[s]) <= len(order)]
        source = min(released, key=lambda s: ceil((counts[s] + 1) / shares[s]))
        if counts[source] == block_counts[source]:
            return order
        order.append(source)


@pytest.mark.parametrize(
    "weights, block_rows",
    [({"a": 7, "b": 3, "c": 1}, 1), ({"big": 20, **dict.fromkeys("abcdefghij", 2)}, 3)],
)
def test_every_prefix_is_within_one_block_of_target_shares(spark, weights, block_rows):
    sizes = {source: 25 * weight + len(source) for source, weight in weights.items()}

    schedule_df = build_schedule(
        make_multi_source_corpus(spark, sizes), weights, block_rows
    )

    mixed_rows = collect_sorted(
        schedule_df.filter("in_mix"),
        "position",
        "source",
        "release",
        "slot",
        "deadline",
    )
    order = reference_schedule(
        weights, {source: size // block_rows for source, size in sizes.items()}
    )
    assert [row[:2] for row in mixed_rows] == list(
        enumerate(s for s in order for _ in range(block_rows))
    )
    assert all(release <= slot < deadline for *_, release, slot, deadline in mixed_rows)
    for slots in range(len(order) + 1):
        counts = Counter(order[:slots])
        assert all(
            abs(counts[s] - Fraction(slots * w, sum(weights.values()))) < 1
            for s, w in weights.items()
        )
    assert schedule_df.count() == sum(sizes.values())
    assert_no_python_operators(schedule_df)


def test_mix_is_ordered_and_depends_on_seed_but_not_partitioning(spark):
    docs = make_multi_source_corpus(spark, {"a": 90, "b": 10})
    weights = {"a": 2, "b": 1}

    def collect_mix(df, seed=0):
        return mix(df, weights, seed=seed).collect()

    mixed_rows = collect_mix(docs)
    assert [row.source for row in mixed_rows] == ["a", "a", "b"] * 10 + ["a", "a"]
    assert list(mixed_rows[0].asDict()) == docs.columns
    assert mixed_rows == collect_mix(docs.repartition(7)) != collect_mix(docs, seed=1)


def test_schedules_edge_case_rows_and_excludes_unweighted_sources(spark):
    edge_case_rows = [
        (None, None, None),
        (None, None, None),
        (1, "", "other"),
        (2, generate_text(1, 100_000), None),
    ]
    docs = make_multi_source_corpus(spark, {"a": 4, "muted": 2}, edge_case_rows)

    schedule_df = build_schedule(docs, {"a": 1, "muted": 0, None: 1})

    assert collect_sorted(schedule_df, "position", "in_mix") == [(None, False)] * 2 + [
        (n, True) for n in range(8)
    ]


def test_mix_stops_at_empty_weighted_source(spark):
    assert (
        mix(make_multi_source_corpus(spark, {"a": 9}), {"a": 3, "gone": 1}).count() == 3
    )


def test_temperature_weights_have_expected_ratios(spark):
    docs = make_multi_source_corpus(spark, {"big": 900, "small": 100, None: 1})

    weights = dict(compute_temperature_weights(docs).collect())

    assert weights == {
        "big": 3 * weights["small"],
        "small": 10 * weights[None],
        None: 1_000_000,
    }
    assert (
        len(
            {
                *dict(
                    compute_temperature_weights(docs, 1, {"small": 9}).collect()
                ).values()
            }
        )
        == 2
    )


@pytest.mark.parametrize("hosts", [1, 300], ids=["one tiny source", "long tail"])
def test_every_prefix_of_skewed_corpus_matches_square_root_shares(spark, hosts):
    sizes = {"hot": 12_000, "warm": 2503, "mild": 1201, None: 1}
    sizes |= {f"host{n}": 1 + n % 13 for n in range(hosts)}
    docs = make_multi_source_corpus(spark, sizes)
    slots = sum(sizes.values())
    weights = compute_temperature_weights(docs)

    schedule = collect_sorted(
        build_schedule(docs, weights, slots=slots),
        "position",
        "source",
        "doc_id",
        "epoch",
    )

    mixed_rows = [row for row in schedule if row[0] is not None]
    assert [position for position, *_ in mixed_rows] == list(range(slots))
    assert (
        len({row[2:] for row in schedule}) == len(schedule)
        and len({r[2] for r in schedule}) == slots
    )
    order = np.array([row[1] for row in mixed_rows])
    sqrt_sum = sum(n**0.5 for n in sizes.values())
    for source, size in sizes.items():
        target_counts = np.arange(1, slots + 1) * size**0.5 / sqrt_sum
        assert np.abs(np.cumsum(order == source) - target_counts).max() < 1.001
    epochs = [epoch for _, source, _, epoch in mixed_rows if source == "mild"]
    assert epochs == [i // 1201 for i in range(len(epochs))]

    weights = dict(weights.collect())
    released = defaultdict(list)
    ready_queue = []
    for source, weight in weights.items():
        period = Fraction(sum(weights.values()), weight)
        for block in range(ceil(slots / period)):
            released[floor(block * period)].append(
                (ceil((block + 1) * period), source or "")
            )
    for slot, source, *_ in mixed_rows:
        ready_queue = sorted(ready_queue + released[slot])
        assert ready_queue.pop(0)[1] == (source or "")


def test_fixed_length_mix_repeats_rows_and_distinguishes_duplicate_ids(spark):
    rows = [*((1, "same", "a", lang) for lang in "xxy"), (2, None, "b", "z")]
    docs = make_df(spark, "doc_id long, text string, source string, lang string", rows)

    mixed_df = mix(docs, {"a": 3, "b": 1}, block_rows=2, slots=4)

    assert Counter(row.lang for row in mixed_df.collect()) == {"x": 4, "y": 2, "z": 2}


def test_empty_input_returns_no_rows(spark):
    docs = make_multi_source_corpus(spark, {})
    assert mix(docs, compute_temperature_weights(docs)).count() == 0


@pytest.mark.parametrize(
    "weights", [{"a": 0.5}, {"a": -1}, {str(n): 1 for n in range(10_001)}]
)
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        build_schedule(make_multi_source_corpus(spark, {}), weights)


@pytest.mark.parametrize("weight", [0.5, -1.0, None])
def test_rejects_invalid_weights_in_dataframe(spark, weight):
    with pytest.raises(ValueError, match="weights"):
        build_schedule(
            make_multi_source_corpus(spark, {}),
            make_df(spark, "source string, weight double", [("a", weight)]),
        )


def test_job_schedules_every_sample_document(spark):
    schedule_df = jobs.mixture_schedule(spark, get_sample_extracts_dir("sf0.001"))

    assert collect_sorted(schedule_df.filter("in_mix"), "position") == [
        (n,) for n in range(200)
    ]
    assert schedule_df.select("doc_id").distinct().count() == 200
    shares = (
        schedule_df.groupBy("source", "target_share")
        .agg({"position": "count"})
        .collect()
    )
    assert all(abs(count - 200 * share) < 1 for _, share, count in shares)
    assert len({share for _, share, _ in shares}) > 1
