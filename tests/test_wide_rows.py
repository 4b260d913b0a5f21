"""Test how wide export rows are represented in shuffles. All data is synthetic."""

from datetime import date

from rollbook.operators.screening import ScreenedRows
from rollbook.sources import extracts
from rollbook.sources.landed import LandedSources
from rollbook.transforms import benchmarks
from rollbook.warehouse.tables import READING
from tests.support import make_df, land, collect_sorted, without_broadcasts


def find_shuffles(plan):
    if plan.nodeName() == "Exchange":
        yield plan
    for index in range(plan.children().size()):
        yield from find_shuffles(plan.children().apply(index))


def test_benchmark_columns_are_cast_before_rank_join(spark, tmp_path):
    session = without_broadcasts(spark)
    session.conf.set("spark.sql.adaptive.enabled", "false")
    cohort = dict(zip(benchmarks.COHORT, ("2025-2026", "End", "Oak", "3")))
    common_values = {**cohort, "file_name": "export/a.csv", "orf_date": "5/4/2026"}
    scores = {"1": "90", "2": "70.0", "3": "NA"}
    rows = (
        {**common_values, "ssid": ssid, "reading_composite_score": s}
        for ssid, s in scores.items()
    )
    land(tmp_path, extracts.BENCHMARK_FILES, rows)
    exports = LandedSources(session, str(tmp_path)).benchmark_exports()
    aliases_df = make_df(session, "alias_name string, canonical_name string", [])

    fact_df = benchmarks.build_fact(
        benchmarks.clean_benchmarks(exports, aliases_df), READING
    )

    join_shuffle = next(find_shuffles(fact_df._jdf.queryExecution().executedPlan()))
    assert join_shuffle.schema().apply("orf_date").dataType().simpleString() == "date"
    ranks = collect_sorted(fact_df, "ssid", "reading_composite_class_rank", "orf_date")
    assert ranks == [
        (ssid, rank, date(2026, 5, 4)) for ssid, rank in ((1, 1), (2, 2), (3, None))
    ]


def test_deduplication_packs_rows_into_struct_before_min_by(spark):
    rows = [(2, 7, "later"), (1, 7, None), (3, None, "no id"), (4, 8, "alone")]
    rows = make_df(spark, "row_id bigint, id int, note string", rows)

    deduplicated_df = ScreenedRows(rows, {"no_id": "id IS NULL"}).firsts(
        ["id"], ["row_id"]
    )

    plan = deduplicated_df._jdf.queryExecution().executedPlan().toString()
    assert "min_by(" in plan and "min_by(struct(" not in plan
    assert deduplicated_df.columns == ["row_id", "id", "note", "reason", "count"]
    assert collect_sorted(deduplicated_df) == [
        (1, 7, None, "passed", 2),
        (3, None, "no id", "no_id", 1),
        (4, 8, "alone", "passed", 1),
    ]
