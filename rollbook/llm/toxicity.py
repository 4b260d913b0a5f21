"""Score toxicity with a k-nearest-neighbours classifier over labelled examples.

Each text is represented as a TF-IDF vector of its words and matched to the examples by exact cosine
similarity. The nearest neighbours cast similarity-weighted votes, and Platt scaling fitted on
cross-validated votes converts the result to a probability.

Toxicity depends on a few words among hundreds, so plain TF-IDF retrieves texts on the same topic
instead. *Cues*, the terms significantly associated with the label, are therefore upweighted. A cue
may be a stem such as ``insult-``, which matches inflections that appear in no example.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    lit,
    make_valid_utf8,
    pmod,
    struct,
)

from rollbook.llm import documents
from rollbook.llm.arrays import (
    slice_by_bytes,
    release_memory,
    releasing,
    use_small_batches,
)
from rollbook.llm.neighbour_votes import (
    NUM_FOLDS,
    PlattCalibrator,
    LabelledExamples,
    NeighbourIndex,
    compute_cue_log_odds,
)
from rollbook.llm.vocabulary import Vocabulary, count_words, iter_stems
from rollbook.session import materialize

_BATCH_BYTES = 2 << 20
_NUM_REPORTED_NEIGHBOURS = 3
_SCORES_SCHEMA = (
    "doc_id long, row_key struct<id: long, hash: long>, score double, vote double,"
    " cues array<string>, neighbours array<struct<doc_id: long, cosine: double, label: int>>"
)


def score_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    k: int = 16,
    emphasis: float = 16.0,
    max_labelled: int = 100_000,
    max_examples: int = 4096,
    max_example_bytes: int = 16 << 20,
) -> DataFrame:
    """Score every row of ``docs``, training on ``labels`` (``doc_id``, and ``toxic`` as 0 or 1).

    Returns ``doc_id``, ``row_key``, a ``score`` from 0 to 1, the uncalibrated ``vote`` and, as
    evidence, the text's ``cues`` and its three nearest ``neighbours``. A row's score depends only
    on its text. A word's weight is ``1 + ln(count)`` times its IDF over all rows. A cue, whether
    word or stem, adds that weight times ``emphasis`` times its log odds, so ``emphasis=0`` gives
    plain TF-IDF. Out-of-vocabulary words contribute only to the vector norm, with a document
    frequency of 1.

    The model is fitted on random samples of the deduplicated labelled texts. Cues are learnt from
    up to ``max_labelled`` texts. Up to ``max_examples`` of those, totalling at most
    ``max_example_bytes``, are indexed as examples; each label gets half of both limits.

    A text that shares no word with any example, such as a null or empty one, has no neighbours and
    a vote of 0. Long texts are not truncated. Null labels and labels with no matching document are
    ignored, and conflicting labels resolve to toxic. If there are no toxic examples, all scores are
    0. Ties between examples are broken deterministically. Null ids and duplicate rows are scored
    normally. Extra columns are ignored, and empty input gives empty output.
    """
    spark = docs.sparkSession
    text_col = make_valid_utf8(documents.text()).alias("text")
    texts = docs.select(col("doc_id").cast("long"), documents.row_key(), text_col)
    sample = materialize(_sample_labels(labels, texts, max_labelled), "labelled-sample")
    example_keys = _select_examples(sample, max_examples // 2, max_example_bytes // 2)
    example_table = (
        texts.join(broadcast(example_keys), "row_key")
        .dropDuplicates(["row_key"])
        .toArrow()
    )
    example_table = example_table.sort_by(
        [("draw", "ascending"), ("toxic", "ascending")]
    )

    vocabulary = _build_vocabulary(example_table)
    row_counts, doc_freqs = _count_document_frequencies(texts, sample, vocabulary)
    idf = 1 + np.log((1 + row_counts.sum()) / (1 + np.append(doc_freqs.sum(axis=1), 1)))
    cues_by_fold = compute_cue_log_odds(vocabulary, doc_freqs[:, :-1], row_counts[:-1])
    columns = (example_table[name].to_numpy() for name in ("doc_id", "toxic", "fold"))
    examples = LabelledExamples(
        *columns, vocabulary.bags(example_table["text"].combine_chunks())
    )

    def build_index(held_out_fold: int) -> NeighbourIndex:
        cues, log_odds = cues_by_fold[held_out_fold]
        weights = idf.copy()
        weights[len(vocabulary.words) : -1] = 0
        weights[cues] += emphasis * log_odds * idf[cues]
        return NeighbourIndex(
            examples.take(np.flatnonzero(examples.folds != held_out_fold)), weights, k
        )

    @releasing
    def cross_validate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for fold in (fold for batch in batches for fold in batch["id"].to_pylist()):
            held_out = np.flatnonzero(examples.folds == fold)
            votes, _ = build_index(fold).vote(examples.bags.take(held_out), shown=0)
            yield pa.record_batch({"example": held_out, "vote": votes})

    cv_results = spark.range(NUM_FOLDS, numPartitions=NUM_FOLDS)
    cv_results = cv_results.mapInArrow(
        cross_validate, "example long, vote double"
    ).toArrow()
    votes = cv_results.sort_by("example")["vote"].to_numpy()
    calibrator = PlattCalibrator.fit(
        votes, examples.labels, example_table["stands_for"].to_numpy()
    )

    @releasing
    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        full_index = build_index(NUM_FOLDS)
        term_names = vocabulary.spelled()
        release_memory()
        for batch in _split_batches(batches):
            bags = vocabulary.bags(batch["text"])
            votes, neighbours = full_index.vote(bags, _NUM_REPORTED_NEIGHBOURS)
            cue_idx = np.flatnonzero(
                np.isin(bags.counts.terms, cues_by_fold[NUM_FOLDS][0])
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "row_key": batch["row_key"],
                    "score": calibrator(votes) if calibrator else votes,
                    "vote": votes,
                    "cues": pa.ListArray.from_arrays(
                        np.searchsorted(cue_idx, bags.counts.starts),
                        term_names.take(bags.counts.terms[cue_idx]),
                    ),
                    "neighbours": neighbours,
                }
            )

    with use_small_batches(spark):
        return materialize(texts.mapInArrow(score_batches, _SCORES_SCHEMA), "toxicity")


def drop_toxic(docs: DataFrame, labels: DataFrame, threshold: float) -> DataFrame:
    """Return the rows that :func:`score_toxicity` scores below the threshold, with all columns."""
    rejected = (
        score_toxicity(docs, labels).filter(col("score") >= threshold).select("row_key")
    )
    rows = docs.select(documents.row_key(), struct("*").alias("row"))
    return rows.join(materialize(rejected, "rejected"), "row_key", "left_anti").select(
        "row.*"
    )


def _sample_labels(labels: DataFrame, texts: DataFrame, size: int) -> DataFrame:
    typed = labels.select(
        col("doc_id").cast("long"), col("toxic").cast("boolean").cast("int")
    )
    resolved = typed.dropna().groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    hashed = texts.selectExpr(
        "doc_id", "row_key", "xxhash64(text) draw", "octet_length(text) bytes"
    )
    grouped = hashed.join(resolved, "doc_id").groupBy("draw", "toxic", "bytes")
    sample = (
        grouped.agg(F.min("row_key").alias("row_key"))
        .orderBy("draw", "toxic")
        .limit(size)
    )
    return sample.withColumn("fold", pmod("draw", lit(NUM_FOLDS)))


def _select_examples(sample: DataFrame, max_rows: int, max_bytes: int) -> DataFrame:
    """Select each label's first rows within the limits, with a sample weight in ``stands_for``."""
    label_counts = dict(sample.groupBy("toxic").count().collect())

    def select_for_label(label: int) -> DataFrame:
        eligible = sample.filter((col("toxic") == label) & (col("bytes") <= max_bytes))
        limited = eligible.orderBy("draw").limit(max_rows)
        cumulative = limited.withColumn(
            "bytes", expr("sum(bytes) OVER (ORDER BY draw)")
        )
        sample_weight = label_counts.get(label, 0) / expr("count(*) OVER ()")
        return cumulative.filter(col("bytes") <= max_bytes).withColumn(
            "stands_for", sample_weight
        )

    return select_for_label(0).union(select_for_label(1))


def _build_vocabulary(examples: pa.Table) -> Vocabulary:
    """Build a vocabulary of all words in the examples, plus stems associated with toxic ones."""
    words, text_idx, word_idx, _ = count_words(examples["text"].combine_chunks())
    labels = examples["toxic"].to_numpy()
    sample_weights = examples["stands_for"].to_numpy()
    stats = (labels, labels * sample_weights, sample_weights)
    word_stats = [np.bincount(word_idx, stat[text_idx], len(words)) for stat in stats]
    stems = []
    for word_stems in iter_stems(words):
        has_stem, encoded = (
            np.asarray(word_stems.is_valid()),
            word_stems.drop_null().dictionary_encode(),
        )
        toxic_count, toxic_weight, total_weight = (
            np.bincount(encoded.indices, sums[has_stem]) for sums in word_stats
        )
        stems.append(
            encoded.dictionary.filter(
                (toxic_count >= 2) & (3 * toxic_weight >= total_weight)
            )
        )
    return Vocabulary(words, pa.concat_arrays(stems))


def _count_document_frequencies(
    texts: DataFrame, sample: DataFrame, vocabulary: Vocabulary
) -> tuple[np.ndarray, np.ndarray]:
    """Return row counts and document frequencies by fold and label, with unsampled rows last."""
    spark = texts.sparkSession
    num_groups = 2 * NUM_FOLDS + 1
    num_cells = (vocabulary.size + 1) * num_groups

    @releasing
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(num_cells, np.int64)
        for batch in _split_batches(batches):
            vectors = vocabulary.bags(batch["text"]).counts
            group = batch["kind"].to_numpy()
            np.add.at(
                counts,
                np.append(
                    group, (vectors.terms + 1) * num_groups + group[vectors.owners()]
                ),
                1,
            )
        yield pa.record_batch(
            {"cell": np.flatnonzero(counts), "rows": counts[counts > 0]}
        )

    labelled = broadcast(sample.selectExpr("row_key", "2 * fold + toxic AS kind"))
    tagged = (
        texts.join(labelled, "row_key", "left")
        .select("text", "kind")
        .fillna(num_groups - 1)
    )
    with use_small_batches(spark):
        totals = (
            tagged.mapInArrow(count_partition, "cell long, rows long")
            .groupBy("cell")
            .sum("rows")
        )
        cell_idx, row_counts = (
            column.to_numpy() for column in totals.toArrow().columns
        )
    count_matrix = np.bincount(cell_idx, row_counts, num_cells).reshape(-1, num_groups)
    return count_matrix[0], count_matrix[1:]


def _split_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from (
            batch[batch_slice]
            for batch_slice in slice_by_bytes(batch["text"], _BATCH_BYTES)
        )
