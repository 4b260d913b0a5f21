"""Python workers use bounded memory during a task and release it afterwards. Data is synthetic."""

import mmap
import tracemalloc
from pathlib import Path

import numpy as np
from pyspark import TaskContext

from rollbook.llm import arrays
from rollbook.llm.block_max import BlockMaxIndex, SparseVectors
from rollbook.llm.toxicity import score_toxicity
from tests.support import make_df


def test_search_peak_memory_does_not_grow_with_query_count():
    terms = np.random.default_rng(1).random((512, 4000)).argsort()[:, :128].ravel()
    vectors = SparseVectors(np.arange(513) * 128, terms, np.ones(len(terms)))
    index = BlockMaxIndex(vectors, 4000)

    def measure_peak_memory(repeats):
        query_ids = np.tile(np.arange(512), repeats)
        queries = vectors.take(query_ids)
        tracemalloc.start()
        try:
            neighbor_ids, _ = index.nearest(queries, 2)
            assert neighbor_ids[:, 0].tolist() == query_ids.tolist()
            return tracemalloc.get_traced_memory()[1]
        finally:
            tracemalloc.stop()

    assert measure_peak_memory(6) < 1.5 * measure_peak_memory(1)


def test_releasing_returns_freed_memory_to_os():
    def get_rss_bytes():
        return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE

    def fragment_heap(batches):
        # The retained arrays prevent the allocator from trimming the heap on its own.
        yield [np.ones(4096) for _ in range(4000)][99::100]

    arrays.release_memory()
    rss_before = get_rss_bytes()

    [retained] = arrays.releasing(fragment_heap)(iter([]))

    assert len(retained) == 40 and get_rss_bytes() - rss_before < 32 << 20


def test_toxicity_scoring_releases_memory_in_every_python_stage(
    spark, tmp_path, monkeypatch
):
    def record_stage_id():
        (tmp_path / str(TaskContext.get().stageId())).touch()

    monkeypatch.setattr(arrays, "release_memory", record_stage_id)
    docs = make_df(
        spark, "doc_id long, text string", [(1, "blarg you"), (2, "thank you")]
    )

    score_toxicity(docs, make_df(spark, "doc_id long, toxic int", [(1, 1), (2, 0)]))

    assert len([*tmp_path.iterdir()]) == 3
