"""End-to-end pipeline tests on a synthetic corpus, with nonsense words in place of toxic terms."""

from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from rollbook.llm.packing import unpack_sequences
from rollbook.session import materialize, get_shared_dir
from tests.llm.corpora import generate_text, with_colliding_columns
from tests.support import make_df, collect_sorted


def test_each_stage_processes_output_of_previous_stage(spark, tmp_path, monkeypatch):
    clean = {n: generate_text(n, 40, 200) for n in range(100)} | {
        0: generate_text(0, 3000)
    }
    toxic = {n: f"{generate_text(n, 40, 200)} blarg snorf" for n in range(100, 120)}
    duplicates = {120: clean[1].replace(" ", "\t "), 121: clean[0] + " more"}
    texts = clean | toxic | duplicates
    sources = ["small" if n < 10 else "large" for n in texts]
    docs = pa.table(
        {"doc_id": list(texts), "text": list(texts.values()), "source": sources}
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    labels = pa.table(
        {"doc_id": list(texts), "toxic": [int(n in toxic) for n in texts]}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    stage_inputs = []

    def spy_on(stage):
        def wrapper(spark, df, sf_dir):
            assert df.columns == docs.column_names
            stage_inputs.append(
                Counter(doc_id for (doc_id,) in collect_sorted(df, "doc_id"))
            )
            return stage(spark, df, sf_dir)

        return wrapper

    stages = [(name, spy_on(stage)) for name, stage in corpus_pipeline.STAGES]
    monkeypatch.setattr(corpus_pipeline, "STAGES", stages)
    shared_dir = Path(get_shared_dir(spark))
    existing_paths = {*shared_dir.iterdir()}

    sequences = corpus_pipeline.run(spark, str(tmp_path))

    *filtered, mixed = stage_inputs
    assert list(map(set, filtered)) == [
        {*texts},
        {*clean, *duplicates},
        {*clean, 121},
        {*clean},
    ]
    # Sources with 10 and 90 documents get mixing weights in a 1:3 ratio.
    assert sorted(mixed[n] for n in range(10)) == [2] * 5 + [3] * 5
    assert sorted(mixed[n] for n in range(10, 100)) == [0] * 15 + [1] * 75
    packed = collect_sorted(unpack_sequences(sequences).filter("start = 0"), "doc_id")
    assert Counter(doc_id for (doc_id,) in packed) == mixed
    assert [
        path.name.split("-")[0] for path in {*shared_dir.iterdir()} - existing_paths
    ] == ["packing"]


def test_sequences_preserve_stored_order_across_files(spark, tmp_path):
    # Make later files larger, because Spark reads the largest files first.
    for file_index in range(12):
        ids = range(file_index * 1000, file_index * 1000 + 300 + 10 * file_index)
        docs = pa.table(
            {"doc_id": list(ids), "text": [generate_text(n, 100) for n in ids]}
        )
        pq.write_table(docs, tmp_path / f"part-{file_index:05}.parquet")

    sequences = corpus_pipeline.pack_sequences(
        spark, spark.read.parquet(str(tmp_path)), ""
    )

    file_indices = [
        np.array(ids) // 1000
        for _, ids in collect_sorted(sequences, "sequence_id", "pieces.doc_id")
    ]
    indices_without_tail = np.concatenate(file_indices[:-12])
    assert (np.diff(indices_without_tail) >= 0).all() and len(
        {*indices_without_tail}
    ) == 12


EDGE_CASE_ROWS = [
    (None, generate_text(1, 30), None),
    (2, None, "a"),
    (3, "", None),
    (4, generate_text(4, 30), "a"),
    (4, generate_text(4, 30), "a"),
    (5, generate_text(5, 150_000), None),
]


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd rows", "no rows"])
def test_every_stage_handles_edge_case_rows_and_colliding_columns(
    spark, tmp_path, rows
):
    labels = pa.table({"doc_id": [2, 4, None], "toxic": [0, None, 1]})
    pq.write_table(labels, tmp_path / "labels.parquet")
    docs = input_df = with_colliding_columns(
        make_df(spark, "doc_id long, text string, source string", rows)
    )
    *filters, (_, pack) = corpus_pipeline.STAGES
    ids_per_stage = []

    for name, stage in filters:
        docs = materialize(stage(spark, docs, str(tmp_path)), name)
        assert docs.dtypes == input_df.dtypes
        ids_per_stage.append([doc_id for (doc_id,) in collect_sorted(docs, "doc_id")])
    pieces = unpack_sequences(pack(spark, docs, str(tmp_path))).filter("start = 0")
    ids_per_stage.append([doc_id for (doc_id,) in collect_sorted(pieces, "doc_id")])

    assert ids_per_stage == [
        [row[0] for row in rows],
        *[[None, 2, 4, 5] if rows else []] * 4,
    ]
