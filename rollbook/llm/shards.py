"""Sharded top-k vector search that avoids shuffling the cross join of vectors and queries.

Vectors are hash-partitioned into shards and shuffled once. Each task indexes its shard and streams
blocks of queries from shared storage. Shards are searched in waves of geometrically increasing
size. Every wave is a random sample, so its k-th best hit sets a threshold that few vectors in the
next wave exceed. The number of hits per query therefore grows with the logarithm of the table size
rather than with the number of shards, and the indexes can prune from the start.
"""

from collections.abc import Callable, Iterator, Sequence
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    create_map,
    desc,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from rollbook.llm.arrays import arrow_path, batch_by_size, concat_ranges
from rollbook.llm.groups import get_salt_bucket_count
from rollbook.llm.vectors import NO_SCORE, to_matrix
from rollbook.session import materialize, create_small_df

QUERY_KEY = ["query_id", "query_hash"]

_WAVE_GROWTH = 16
# Maximum number of elements in a shard or query block matrix, unless a single vector exceeds it.
_MAX_MATRIX_CELLS = 1 << 23
_MIN_MATRIX_WIDTH = 256
_HITS_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in (*QUERY_KEY, "vec_id", "score")]
)
_HITS_DDL = ", ".join(f"{name} long" for name in _HITS_SCHEMA.names)


class TopKHits:
    """Running top ``k`` hits for a block of queries, ranked by descending score, then ascending id.

    A hit is accepted only if its score exceeds the query's threshold (``bar``), or ties it with an
    id below ``bar_id``.
    """

    def __init__(self, k: int, threshold: np.ndarray, threshold_id: np.ndarray):
        self.k = k
        self.bar = threshold.copy()
        self.bar_id = threshold_id.copy()
        self.query = self.vec_id = self.score = np.empty(0, np.int64)

    def to_beat(self, min_id: int) -> np.ndarray:
        """Return the per-query score that vectors with ids of at least ``min_id`` must exceed."""
        return self.bar - (min_id < self.bar_id)

    def add(self, query: np.ndarray, vec_id: np.ndarray, score: np.ndarray) -> None:
        is_accepted = score > self.bar[query] - (vec_id < self.bar_id[query])
        query = np.append(self.query, query[is_accepted])
        vec_id = np.append(self.vec_id, vec_id[is_accepted])
        score = np.append(self.score, score[is_accepted])
        order = np.lexsort((vec_id, -score, query))
        rank = concat_ranges(0, np.bincount(query))
        top_k = order[rank < self.k]
        kth = order[rank == self.k - 1]
        self.query, self.vec_id, self.score = query[top_k], vec_id[top_k], score[top_k]
        self.bar[query[kth]], self.bar_id[query[kth]] = score[kth], vec_id[kth]


# Takes a query block and its matrix, and adds the matches to the block's TopKHits.
Search = Callable[[pa.Table, np.ndarray, TopKHits], None]
# Takes a shard sorted by id and its matrix, and returns a search function for that shard.
Indexer = Callable[[pa.Table, np.ndarray], Search]


def prepare_queries(df: DataFrame) -> DataFrame:
    """Deduplicate rows, rename ``vec_id`` to ``query_id`` and add a hash to disambiguate equal ids."""
    keyed = df.distinct().withColumn("query_hash", xxhash64(*df.columns))
    return keyed.withColumnRenamed("vec_id", "query_id")


def search_shards(
    vectors: DataFrame,
    queries: DataFrame,
    k: int,
    indexer: Indexer,
    shard_rows: int,
    block_rows: int,
) -> DataFrame:
    """Return each query's key with the ``rank``, ``vec_id`` and ``score`` of its top ``k`` hits.

    Both tables must have a ``vector`` column and may have extra columns for the indexer. Only
    vectors of similar length share a shard, so a very long vector does not force padding on others.
    """
    spark = vectors.sparkSession
    width_expr = (
        f"shiftleft(1L, int(ceil(log2(greatest(size(vector), {_MIN_MATRIX_WIDTH})))))"
    )
    vectors = vectors.withColumn("width", expr(width_expr))
    shard_counts = {
        width: -(-n_rows // _limit_matrix_rows(shard_rows, width))
        for width, n_rows in vectors.groupBy("width").count().collect()
    }
    n_files = min(-(-queries.count() // block_rows), get_salt_bucket_count(queries))
    top_hits = _select_top_k(create_small_df(spark, [], _HITS_DDL), k)
    if not shard_counts or not n_files or k < 1:
        return top_hits
    shard_count_map = create_map(
        *(lit(value) for pair in shard_counts.items() for value in pair)
    )
    shard = pmod(xxhash64("vec_id", "vector"), shard_count_map[col("width")])
    sharded = vectors.withColumn("shard", shard)

    wave_start = 0
    while wave_start < max(shard_counts.values()):
        wave_end = max(wave_start, 1) * _WAVE_GROWTH
        n_wave_shards = sum(
            max(min(count, wave_end) - wave_start, 0) for count in shard_counts.values()
        )
        # If a wave has fewer shards than cores, replicate the shards and split the queries.
        n_replicas = min(
            n_files, max(1, spark.sparkContext.defaultParallelism // n_wave_shards)
        )
        wave = sharded.filter(col("shard").between(wave_start, wave_end - 1))
        wave = wave.withColumn("copy", expr(f"explode(sequence(0, {n_replicas - 1}))"))

        thresholds = top_hits.filter(col("rank") == k).selectExpr(
            *QUERY_KEY, "score bar", "vec_id bar_id"
        )
        wave_queries = queries.join(thresholds, QUERY_KEY, "left").repartition(n_files)
        paths = sorted(map(unquote, materialize(wave_queries, "queries").inputFiles()))
        replica_paths = [paths[replica::n_replicas] for replica in range(n_replicas)]
        partition_cols = ["width", "shard", "copy"]
        hits = (
            wave.repartition(4 * n_wave_shards * n_replicas, *partition_cols)
            .groupBy(*partition_cols)
            .applyInArrow(
                _make_shard_searcher(indexer, replica_paths, k, block_rows), _HITS_DDL
            )
        )
        top_hits, wave_start = (
            materialize(
                _select_top_k(hits.unionByName(top_hits.drop("rank")), k), "hits"
            ),
            wave_end,
        )
    return top_hits


def _select_top_k(hits: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy(*QUERY_KEY).orderBy(desc("score"), "vec_id")
    rank = row_number().over(rank_window).alias("rank")
    return hits.select(*QUERY_KEY, rank, "vec_id", "score").filter(col("rank") <= k)


def _limit_matrix_rows(max_rows: int, width: int) -> int:
    return max(1, min(max_rows, _MAX_MATRIX_CELLS // width))


def _make_shard_searcher(
    indexer: Indexer, replica_paths: Sequence[Sequence[str]], k: int, block_rows: int
) -> Callable:
    def search_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = pa.Table.from_batches(batches).sort_by("vec_id")
        matrix = to_matrix(shard["vector"])
        search = indexer(shard, matrix)
        width = matrix.shape[1]
        for block in _blocks(
            replica_paths[shard["copy"][0].as_py()],
            _limit_matrix_rows(block_rows, width),
        ):
            threshold = block["bar"].fill_null(NO_SCORE)
            threshold_id = block["bar_id"].fill_null(0)
            top_hits = TopKHits(k, threshold.to_numpy(), threshold_id.to_numpy())
            search(block, to_matrix(block["vector"], width), top_hits)
            keys = (block[name].to_numpy()[top_hits.query] for name in QUERY_KEY)
            yield pa.record_batch(
                [*keys, top_hits.vec_id, top_hits.score], _HITS_SCHEMA
            )

    return search_shard


def _blocks(paths: Sequence[str], block_rows: int) -> Iterator[pa.Table]:
    def read_batches() -> Iterator[pa.RecordBatch]:
        for filesystem, path in map(arrow_path, paths):
            with pq.ParquetFile(path, filesystem=filesystem) as file:
                yield from file.iter_batches(block_rows, use_threads=False)

    return map(pa.Table.from_batches, batch_by_size(read_batches(), len, block_rows))
