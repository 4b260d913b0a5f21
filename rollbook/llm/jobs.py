"""Job entry points of the form ``job(spark, location)``, over a directory of Parquet tables.

The tables are ``documents``, ``labels``, ``pages``, ``conversations`` and ``embeddings``. Each job
applies one operator with its production settings to a whole table and reports on every row.
"""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    regexp_replace,
    sha2,
    size,
    sort_array,
    trim,
)

from rollbook.llm import chat, crawl, maxscore, mixing, packing, quality, warc
from rollbook.llm.exact_dedup import IRREGULAR_WHITESPACE_PATTERN, exact_duplicates
from rollbook.llm.hard_negatives import mine_hard_negatives
from rollbook.llm.license_notices import PHRASE
from rollbook.llm.licenses import scan_licenses
from rollbook.llm.periodic_runs import collapse_runs
from rollbook.llm.simhash import near_duplicates
from rollbook.llm.suffix_dedup import remove_duplicate_substrings
from rollbook.llm.toxicity import score_toxicity
from rollbook.llm.vectors import quantise
from rollbook.session import new_scratch_path

TOKENIZER = "word_bpe_49k.json"
END_OF_DOCUMENT = 2
TOXICITY_THRESHOLD = 0.3
# Multipliers that upsample or downsample a source relative to its size-based mixture weight.
SOURCE_FACTORS = {"src1": 2.0, "src2": 1.5, "src3": 0.5}


def read_table(spark: SparkSession, location: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{location}/{name}.parquet")


def repeated_passages(spark: SparkSession, location: str) -> DataFrame:
    """Report per-document statistics for removing duplicate substrings of at least 200 bytes."""
    cleaned = remove_duplicate_substrings(
        read_table(spark, location, "documents"), min_length=200
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (col("n_bytes") - length("kept")).alias("n_removed"),
        size("removed").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def simhash_components(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's SimHash of 3-word shingles and its cluster at Hamming distance 2."""
    docs = read_table(spark, location, "documents")
    clusters = near_duplicates(docs, shingle_words=3, max_distance=2)
    hex_fingerprint = lpad(lower(F.hex("fingerprint")), 16, "0")
    return clusters.withColumn("fingerprint", hex_fingerprint).drop("row_key")


def build_training_sequences(
    docs: DataFrame, tokenizer_dir: str | None = None, order_by: str | None = None
) -> DataFrame:
    """Pack documents into 4096-token sequences. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_file = Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / TOKENIZER
    return packing.pack_sequences(
        docs, tokenizer_file, END_OF_DOCUMENT, max_tokens=4096, order_by=order_by
    )


def packed_pieces(spark: SparkSession, location: str) -> DataFrame:
    """Return the position and checksum of each document segment in the training sequences."""
    segments = packing.unpack_sequences(
        build_training_sequences(read_table(spark, location, "documents"))
    )
    checksum = crc32("token_ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def formatted_conversations(
    spark: SparkSession, location: str, added: DataFrame | None = None
) -> DataFrame:
    """Format all conversations, plus any ``added`` turns, and summarise the resulting examples."""
    turns = read_table(spark, location, "conversations")
    if added is not None:
        turns = turns.select(*added.columns).unionByName(added)
    return chat.read_back(chat.expand_replies(turns, keep_unanswered=True))


def compute_target_weights(docs: DataFrame) -> DataFrame:
    """Weight each source by the square root of its size, times its multiplier if it has one."""
    return mixing.compute_temperature_weights(
        docs, exponent=0.5, factors=SOURCE_FACTORS
    )


def mixture_schedule(spark: SparkSession, location: str) -> DataFrame:
    """Assign documents to slots in a corpus-sized mixture, using :func:`compute_target_weights`."""
    docs = read_table(spark, location, "documents")
    return mixing.build_schedule(docs, compute_target_weights(docs), slots=docs.count())


def is_held_out() -> Column:
    """Return true for the 25% of ids whose labels are held out for evaluation."""
    return crc32(col("doc_id").cast("string")) % 4 == 2


def read_training_labels(spark: SparkSession, location: str) -> DataFrame:
    return read_table(spark, location, "labels").filter(~is_held_out())


def toxicity_scores(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's toxicity score and evidence, excluding held-out labels from training."""
    docs = read_table(spark, location, "documents")
    return score_toxicity(docs, read_training_labels(spark, location)).select(
        "doc_id",
        is_held_out().alias("held_out"),
        "score",
        (col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted"),
        "cues",
        "neighbours",
    )


def exact_copies(spark: SparkSession, location: str) -> DataFrame:
    """Group exact duplicates after normalising whitespace, and flag the document to keep."""
    return exact_duplicates(read_table(spark, location, "documents")).drop("row_key")


def archived_pages(spark: SparkSession, location: str) -> DataFrame:
    """Archive all pages to the shared scratch directory, then read back and index the records."""
    pages = read_table(spark, location, "pages")
    archives = crawl.archive_pages(pages, new_scratch_path(spark, "warc"))
    return crawl.build_page_index(warc.read_archives(archives))


def license_labels(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's license labels, phrase match positions and top containment score."""

    def format_labels(matches_column: str) -> Column:
        return array_join(sort_array(array_distinct(col(matches_column)["label"])), ",")

    scanned = scan_licenses(read_table(spark, location, "documents"))
    phrases = F.filter("matches", lambda match: match.kind == PHRASE)
    return scanned.withColumn("phrases", phrases).select(
        "doc_id",
        "n_words",
        size("phrases").cast("long").alias("n_base"),
        array_min("phrases.word").alias("first_word"),
        array_max("phrases.word").alias("last_word"),
        format_labels("phrases").alias("base_labels"),
        format_labels("matches").alias("labels"),
        coalesce(array_max("matches.containment"), lit(0.0)).alias("score"),
    )


def nearest_vectors(spark: SparkSession, location: str) -> DataFrame:
    """Find the top 20 other vectors by quantised inner product for every 20th embedding."""
    vector = quantise(col("embedding"), 64).alias("vector")
    vectors = read_table(spark, location, "embeddings").select("vec_id", vector)
    return maxscore.search_top_k(
        vectors, vectors.filter("vec_id % 20 = 0"), k=20, skip_own=True
    )


def hard_negatives(spark: SparkSession, location: str) -> DataFrame:
    """Mine training triplets from the labelled embeddings; see :func:`mine_triplets`."""
    return mine_triplets(read_table(spark, location, "embeddings"))


def mine_triplets(embeddings: DataFrame) -> DataFrame:
    """For every 50th embedding, mine 3 negatives at 50-95% of each top-5 positive's score."""
    corpus = embeddings.select(
        "vec_id", "label", quantise(col("embedding"), 256).alias("vector")
    )
    anchors = corpus.filter("vec_id % 50 = 0")
    return mine_hard_negatives(
        corpus, anchors, positives=5, negatives=3, window_percent=(50, 95)
    )


def quality_verdicts(spark: SparkSession, location: str) -> DataFrame:
    """Return each document's quality metrics and verdict, trusting positive training labels."""
    docs = read_table(spark, location, "documents")
    positive_labels = read_training_labels(spark, location).filter("quality = 1")
    log_ratios = quality.fit_log_ratios(
        docs, quality.select_trusted_documents(docs, positive_labels)
    )
    return quality.evaluate_quality(docs, log_ratios)


def periodic_runs(spark: SparkSession, location: str) -> DataFrame:
    """Report the periodic runs in each document; see :func:`build_periodic_run_report`."""
    return build_periodic_run_report(read_table(spark, location, "documents"))


def build_periodic_run_report(docs: DataFrame) -> DataFrame:
    """Summarise each document's periodic runs of at least 12 words.

    Includes the longest run, a digest of all runs and a digest of the collapsed text.
    """
    longest_run_sql = "get(runs, int(array_position(runs.length, array_max(runs.length))) - 1) AS longest"
    run_lines_sql = "transform(runs, run -> concat_ws(',', run.start, run.length, run.period) || '\\n')"
    normalised_text = trim(regexp_replace("text", IRREGULAR_WHITESPACE_PATTERN, " "))
    return (
        collapse_runs(docs, min_words=12)
        .selectExpr("*", longest_run_sql)
        .select(
            "doc_id",
            size("runs").cast("long").alias("n_runs"),
            "longest.*",
            expr("1000 * longest.length div longest.period AS exponent_milli"),
            sha2(array_join(expr(run_lines_sql), ""), 256).alias("runs_sha256"),
            sha2(normalised_text, 256).alias("collapsed_sha256"),
            "n_words",
            "n_dropped",
        )
    )
