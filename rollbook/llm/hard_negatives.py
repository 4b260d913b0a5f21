"""Mine (anchor, positive, hard negative) triplets for training embedding models.

The most informative negatives score almost as high as a positive. Those that score as high or
higher are often mislabelled positives, so negatives are drawn from a window below each positive's
score. Both searches are exact: each shard is indexed with a cover tree, and the per-shard hits are
merged.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from rollbook.llm.cover_tree import CoverTree, RangeQueries
from rollbook.llm.shards import (
    QUERY_KEY,
    TopKHits,
    Search,
    prepare_queries,
    search_shards,
)
from rollbook.llm.vectors import NO_SCORE, select_valid_vectors
from rollbook.session import materialize


def mine_hard_negatives(
    corpus: DataFrame,
    anchors: DataFrame,
    positives: int = 5,
    negatives: int = 3,
    window_percent: tuple[int, int] = (50, 95),
    shard_rows: int = 1 << 13,
    block_rows: int = 1 << 9,
) -> DataFrame:
    """Find the top negatives within the score window for each anchor and each of its top positives.

    Both inputs have an integer ``vec_id``, a ``label`` and an integer ``vector``. A row's score is
    its inner product with the anchor; rows are ranked by descending score, then by ascending id.
    Positives have the anchor's label and a different id. Negatives have a different label and a
    score within ``window_percent`` of the positive's (inclusive), so a positive that scores below
    zero has no negatives. Returns ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``. If there are fewer matches than
    requested, all are returned. Each task holds about ``shard_rows`` vectors and ``block_rows``
    queries.

    Rows with a null id, label, vector or vector component are skipped. Short or empty vectors are
    zero-padded, and very long ones are sharded separately. Duplicate corpus rows can each be
    returned, while duplicate anchors are deduplicated. Other columns are ignored, and empty input
    produces empty output. Raises an error if scores could exceed 2**61.
    """
    label = col("label").cast("string")
    corpus = select_valid_vectors(corpus, label)
    anchors = materialize(
        prepare_queries(select_valid_vectors(anchors, label)), "anchors"
    )

    def find_top_k(queries: DataFrame, k: int) -> DataFrame:
        return search_shards(corpus, queries, k, _build_index, shard_rows, block_rows)

    unbounded_range = f"{NO_SCORE} AS lowest", f"{-NO_SCORE} AS highest"
    positive_hits = find_top_k(
        anchors.selectExpr("*", "true AS same_label", *unbounded_range), positives
    )
    low_percent, high_percent = window_percent
    pairs = anchors.join(positive_hits, QUERY_KEY).selectExpr(
        *("query_id", "xxhash64(query_hash, rank) AS query_hash", "label", "vector"),
        *("vec_id AS positive_id", "score AS positive_score", "false AS same_label"),
        f"bigint(ceil(CAST(score AS decimal(20)) * {low_percent:d} / 100)) AS lowest",
        f"bigint(floor(CAST(score AS decimal(20)) * {high_percent:d} / 100)) AS highest",
    )
    pairs = materialize(pairs.filter("lowest <= highest"), "positives")
    return pairs.join(find_top_k(pairs, negatives), QUERY_KEY).selectExpr(
        *("query_id AS anchor_id", "positive_id", "rank", "vec_id AS negative_id"),
        *("positive_score", "score AS negative_score"),
    )


def _build_index(shard: pa.Table, matrix: np.ndarray) -> Search:
    encoded_labels = shard["label"].combine_chunks().dictionary_encode()
    ids = shard["vec_id"].to_numpy()
    label_codes = encoded_labels.indices.to_numpy()
    tree = CoverTree(ids, matrix)

    def search(block: pa.Table, query_vectors: np.ndarray, top_k: TopKHits) -> None:
        query_label_codes = (
            pc.index_in(block["label"], encoded_labels.dictionary)
            .fill_null(-1)
            .to_numpy()
        )
        query_ids, same_label, lowest, highest = (
            block[name].to_numpy()
            for name in ("query_id", "same_label", "lowest", "highest")
        )
        # With many labels, most shards have no positives for a given anchor, so skip the search.
        highest = np.where(same_label & (query_label_codes < 0), lowest - 1, highest)

        def is_eligible(query: np.ndarray, row: np.ndarray) -> np.ndarray:
            labels_match = query_label_codes[query] == label_codes[row]
            return np.where(
                same_label[query],
                labels_match & (query_ids[query] != ids[row]),
                ~labels_match,
            )

        tree.search(RangeQueries(query_vectors, lowest, highest, is_eligible), top_k)

    return search
