import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby, pairwise

import pytest

from rollbook.errors import InvalidBatchError, SourceError
from rollbook.operators import asof, dedup, intervals
from rollbook.operators.columns import conform_to_schema, select_renamed, union_by_name
from rollbook.operators.components import connected_components
from rollbook.operators.constraints import (
    KeyCheckResult,
    check_keys,
    find_orphan_values,
)
from rollbook.operators.merge import upsert_rows
from rollbook.operators.screening import ScreenedRows
from rollbook.operators.sequences import with_previous_value
from tests.support import make_df, sort_rows, collect_sorted


def day_at_offset(offset: int) -> date:
    return date(2025, 9, 1) + timedelta(offset)


def date_range(start: date, end: date) -> list[date]:
    return [start + timedelta(offset) for offset in range((end - start).days + 1)]


@pytest.fixture
def listed(spark):
    rows = [(1, "b", 2), (1, None, 1), (2, "c", 3), (None, "d", 5), (None, "e", 4)]
    return make_df(spark, "id int, name string, place int", rows)


def test_deduplicate_keeps_entire_first_row(listed):
    deduped_df = dedup.deduplicate(listed.repartition(3), ["id"], "place")

    assert collect_sorted(deduped_df) == [(None, "e", 4), (1, None, 1), (2, "c", 3)]


def test_deduplicate_applies_window_group_limit_before_shuffle(listed):
    plan = (
        dedup.deduplicate(listed, ["id"], "place")
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )

    assert "WindowGroupLimit" in plan.partition("Exchange")[2]


def test_unique_and_duplicate_key_filters(listed):
    assert collect_sorted(dedup.filter_unique_key_rows(listed, ["id"])) == [(2, "c", 3)]
    assert collect_sorted(dedup.filter_duplicate_key_rows(listed, ["id"])) == [
        (1, None, 1),
        (1, "b", 2),
    ]


def test_dropped_row_is_counted_under_first_matching_rule(listed):
    screened = ScreenedRows(
        listed, {"late": "place > 4", "no_id": "id IS NULL", "x": "name = 'x'"}
    )

    assert collect_sorted(screened.passed(), "place") == [(1,), (2,), (3,)]
    assert collect_sorted(screened.dropped(), "place", "reason") == [
        (4, "no_id"),
        (5, "late"),
    ]
    assert screened.counts(["id"]) == {
        **{"late": 1, "no_id": 1, "x": 0, "passed": 3},
        **{"repeated_keys": 1, "surplus_rows": 1},
    }


def test_check_keys_reports_violations(listed):
    result = check_keys(listed, ["id"], required=["name"])

    assert result == KeyCheckResult(
        rows=5, null_key_rows=2, repeated_key_rows=2, incomplete_rows=1
    )
    with pytest.raises(InvalidBatchError, match="2 rows with a repeated key"):
        result.enforce("listed")
    assert check_keys(listed, []) == KeyCheckResult(5, 0, 0, 0)
    assert check_keys(listed.limit(0), ["id"]) == KeyCheckResult(0, 0, 0, 0)


def test_find_orphan_values_ignores_nulls(spark, listed):
    parent_df = make_df(spark, "id int", [(2,), (2,), (None,)])

    assert collect_sorted(find_orphan_values(listed, parent_df, "id")) == [(1, 2)]


def test_select_renamed_allows_only_optional_columns_to_be_missing(listed):
    column_map = {"student": "id", "grade": "Grade Level"}

    assert select_renamed(listed, column_map, "list", optional=["grade"]).columns == [
        "student"
    ]
    with pytest.raises(SourceError, match="list lacks .* Grade Level"):
        select_renamed(listed, column_map, "list")


def test_conform_to_schema_and_union_by_name(listed):
    conformed_df = conform_to_schema(
        listed, {"place": "bigint", "absent": "date", "id": "int"}
    )

    assert conformed_df.dtypes == [("place", "bigint"), ("id", "int")]
    union_df = union_by_name([conformed_df.filter("id = 2"), listed.filter("id = 2")])
    assert collect_sorted(union_df) == [(3, 2, None), (3, 2, "c")]


def test_upsert_distinguishes_missing_columns_from_nulls(spark):
    target_df = make_df(spark, "k int, a int, b int", [(1, 1, 2), (2, 3, 4)])
    batch_df = make_df(spark, "k int, a int", [(1, None), (3, 5)])

    assert collect_sorted(upsert_rows(target_df, batch_df, ["k"])) == [
        (1, None, 2),
        (2, 3, 4),
        (3, 5, None),
    ]


@pytest.mark.parametrize(
    "join, extreme, applies",
    [
        (asof.greatest_so_far, max, lambda event_day, row_day: event_day <= row_day),
        (asof.least_after, min, lambda event_day, row_day: event_day > row_day),
        (asof.greatest_after, max, lambda event_day, row_day: event_day > row_day),
    ],
)
def test_as_of_joins_match_brute_force(spark, join, extreme, applies):
    rng = random.Random(5)
    keys = [None, 1, 1, 1, 2, 3]
    days = [None, *range(25)]
    values = [None, *range(99)]
    rows = [(rng.choice([*keys, 4]), rng.choice(days)) for _ in range(150)]
    events = [tuple(map(rng.choice, (keys, days, values))) for _ in range(60)]

    left_df = make_df(spark, "k int, d int", rows)
    right_df = make_df(spark, "k int, d int, v int", events)
    joined_df = join(left_df, right_df, ["k"], "d", "v")

    def get_expected_value(key, day):
        valid_events = (event for event in events if None not in (*event, day))
        return extreme(
            (v for k, d, v in valid_events if k == key and applies(d, day)),
            default=None,
        )

    assert collect_sorted(joined_df) == sort_rows(
        (*row, get_expected_value(*row)) for row in rows
    )


@pytest.fixture
def spans():
    """Return overlapping, adjacent, duplicate, single-day and inverted date intervals."""
    rng = random.Random(11)
    starts = [(rng.choice("aaabcdef"), rng.randrange(60)) for _ in range(70)]
    spans = [
        (key, day_at_offset(start), day_at_offset(start + rng.randrange(-3, 9)))
        for key, start in starts
    ]
    return spans + spans[:9]


def test_overlap_segments_match_daily_counts(spark, spans):
    df = make_df(spark, "k string, first_day date, last_day date", spans)

    segments = intervals.compute_overlap_segments(df, ["k"]).collect()

    depths = [
        ((s.k, d), s.depth)
        for s in segments
        for d in date_range(s.first_day, s.last_day)
    ]
    expected_depths = Counter(
        (key, d) for key, start, end in spans for d in date_range(start, end)
    )
    assert sorted(depths) == sorted(expected_depths.items())
    expected_starts = Counter((key, start) for key, start, end in spans if start <= end)
    assert {
        (s.k, s.first_day): s.opened for s in segments if s.opened
    } == expected_starts


def test_disjoint_intervals_cover_each_day_once(spark, spans):
    df = make_df(spark, "k string, first_day date, last_day date", spans)

    disjoint_intervals = collect_sorted(intervals.to_disjoint_intervals(df, ["k"]))

    def expand_to_days(rows):
        return [(key, d) for key, start, end in rows for d in date_range(start, end)]

    assert expand_to_days(disjoint_intervals) == sorted(set(expand_to_days(spans)))


def test_previous_value_carries_across_blocks(spark):
    rng = random.Random(13)
    rows = sorted({tuple(map(rng.randrange, (3, 6, 9))) for _ in range(50)})

    lagged_df = with_previous_value(
        make_df(spark, "k int, block int, v int", rows), ["k"], "block", "v"
    )

    assert collect_sorted(lagged_df, "k", "previous", "v") == sort_rows(
        (key, previous[2], current[2])
        for key, group in groupby(rows, lambda row: row[0])
        for previous, current in pairwise(group)
    )


def test_connected_components_on_chain_star_and_cycle(spark):
    chain = random.Random(17).sample(range(300), 300)
    star = [(1000, leaf) for leaf in range(1001, 1200)]
    cycle = [(2000, 2001), (2001, 2002), (2002, 2000), (2001, 2000)]
    edges = [*pairwise(chain), *star, *cycle, (3000, 3000), (3001, None)]

    components_df = connected_components(make_df(spark, "a long, b long", edges))
    labels = collect_sorted(components_df, "component", "node")

    groups = {
        label: [node for _, node in rows]
        for label, rows in groupby(labels, lambda r: r[0])
    }
    assert sorted(groups.values()) == [
        sorted(chain),
        [*range(1000, 1200)],
        [2000, 2001, 2002],
    ]
    assert all(label in nodes for label, nodes in groups.items())


def test_connected_components_is_empty_without_edges(spark):
    assert connected_components(make_df(spark, "a long, b long", [])).isEmpty()
