import pytest

from rollbook.llm.documents import filter_by_verdicts, row_key
from rollbook.operators import lookup
from rollbook.session import materialize
from tests.llm.corpora import make_corpus_df, generate_text
from tests.support import collect_sorted, without_broadcasts, work_done


@pytest.mark.parametrize(
    "few_keys", [lookup.FEW_KEYS, 0], ids=["broadcast", "too many for that"]
)
def test_avoids_shuffling_text_when_few_rows_are_dropped(spark, monkeypatch, few_keys):
    monkeypatch.setattr(lookup, "FEW_KEYS", few_keys)
    session = without_broadcasts(spark)
    rows = [(n or None, generate_text(n, 2000)) for n in range(200)]
    docs_df = materialize(
        make_corpus_df(session, rows + rows[:2] + rows[-1:]), "documents"
    )
    is_first_expr = "row_number() OVER (PARTITION BY doc_id ORDER BY doc_id) = 1"
    verdicts_df = docs_df.select("doc_id", row_key()).selectExpr(
        "row_key", f"{is_first_expr} AND coalesce(doc_id, 0) < 190 AS kept"
    )

    with work_done(session) as metrics:
        actual = collect_sorted(
            filter_by_verdicts(docs_df, verdicts_df), "doc_id", "text"
        )

    assert actual == rows[:190]
    is_small_shuffle = (
        metrics["shuffleWriteBytes"] < sum(len(text) for _, text in rows) / 10
    )
    assert is_small_shuffle == bool(few_keys)
