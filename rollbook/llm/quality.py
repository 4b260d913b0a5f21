"""Quality filtering for training text, using heuristic rules and a likelihood ratio.

Word unigrams and bigrams are hashed into buckets. Bucket counts over the trusted texts and the raw
corpus give two multinomials (Xie, Santurkar, Ma and Liang, NeurIPS 2023). A text's score is its
mean log-likelihood ratio per n-gram: about 0 or above if it resembles the trusted texts, and well
below 0 if its n-grams occur only in the raw corpus.

Only built-in SQL functions are used. Counting shuffles one row per bucket per task, and scoring is
row-local, so the text itself is never shuffled.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    broadcast,
    coalesce,
    col,
    concat_ws,
    explode,
    flatten,
    from_json,
    get,
    greatest,
    inline,
    least,
    length,
    lit,
    log,
    regexp_count,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from rollbook.llm import documents

# The model has one weight per bucket and is embedded in the query plan, so its size is capped.
_BUCKET_BITS = 20
MAX_BUCKETS = 1 << _BUCKET_BITS

_SYMBOL_PATTERN = "[#*$%&|<>]"
_POSITION_BITS = 31
# Weights are fixed-point integers with this many units per nat, so their sums are exact.
_LOG_RATIO_SCALE = 10_000


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the quality filter.

    Attributes:
        min_words: minimum word count.
        max_repeat_percent: maximum percentage of words covered by repeated trigrams.
        min_score: minimum log-likelihood ratio per n-gram, in nats. A corpus of the same quality as
            the trusted texts scores around 0, so the default is slightly lower.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_score: float = -0.1


def select_trusted_documents(
    docs: DataFrame, ids: DataFrame, max_trusted: int = 1_000_000
) -> DataFrame:
    """Return the rows whose ``doc_id`` is in ``ids``, for a corpus with labelled trusted texts.

    If there are more than ``max_trusted`` ids, a deterministic sample is used. The ids are
    broadcast to avoid shuffling the texts. Null and unmatched ids are ignored.
    """
    distinct_ids = ids.select("doc_id").dropna().distinct()
    sampled_ids = distinct_ids.orderBy(xxhash64("doc_id"), "doc_id").limit(max_trusted)
    return docs.join(broadcast(sampled_ids), "doc_id", "left_semi")


def fit_log_ratios(
    raw: DataFrame, trusted: DataFrame, buckets: int = 1 << 16, prior: float = 30.0
) -> list[int]:
    """Fit each bucket's log ratio of trusted to raw probability, in units of 1/10,000 nat.

    All n-grams in the ``text`` column of both tables are counted. Additive smoothing adds ``prior``
    pseudocounts to each raw bucket and a number proportional to corpus size to each trusted bucket,
    so rare buckets get small weights. If either table has no words, all weights are 0.
    """
    if not 1 <= buckets <= MAX_BUCKETS or buckets.bit_count() > 1 or prior <= 0:
        raise ValueError(
            f"buckets must be a power of two up to {MAX_BUCKETS}, the prior positive"
        )

    def count_ngrams(texts: DataFrame, count_col: str) -> DataFrame:
        hashed = texts.select(_hash_words(_words()).alias("hashes"))
        word_pairs_expr = (
            "inline(arrays_zip(hashes, slice(hashes, 2, size(hashes)))) AS (word, next)"
        )
        ngram = explode(array("word", _hash_bigram(col("word"), col("next")))).alias(
            "ngram"
        )
        ngrams = (
            hashed.selectExpr(word_pairs_expr).select(ngram).filter("ngram IS NOT NULL")
        )
        by_bucket = ngrams.groupBy(_ngram_bucket(col("ngram"), buckets).alias("bucket"))
        return by_bucket.agg(F.count("*").alias(count_col))

    def log_frequency(count_col: str) -> Column:
        """Return the log smoothed count, scaled to the raw corpus so both share a denominator."""
        size_ratio = try_divide(
            F.sum(count_col).over(global_window), F.sum("raw").over(global_window)
        )
        return log(try_divide(count_col, size_ratio) + prior)

    global_window = Window.partitionBy()
    counts = (
        count_ngrams(raw, "raw")
        .join(count_ngrams(trusted, "trusted"), "bucket", "full")
        .fillna(0)
    )
    log_ratio = F.round(
        (log_frequency("trusted") - log_frequency("raw")) * _LOG_RATIO_SCALE
    )
    weights = dict(counts.select("bucket", log_ratio.cast("int")).collect())
    return [weights.get(bucket) or 0 for bucket in range(buckets)]


def evaluate_quality(
    docs: DataFrame, log_ratios: Sequence[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute each row's quality metrics and verdict using a model from :func:`fit_log_ratios`.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (non-blank lines that duplicate an earlier line), ``n_repeat_words`` (words
    covered by trigrams that occur at least twice), ``base_failed`` (too short or too repetitive),
    ``kept`` (passes the base rules and meets the minimum score) and ``score``.

    Words are split on ASCII whitespace. Null text is treated as empty, so it scores 0 and is too
    short. Long texts are processed in full, in ``O(n log n)`` time. Thresholds are inclusive. Rows
    with null ids and duplicate rows each produce an output row. Other columns are ignored, and
    empty input produces empty output.
    """
    return docs.select("doc_id", inline(array(_build_verdict(log_ratios, rules))))


def drop_low_quality(
    docs: DataFrame, log_ratios: Sequence[int], rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all columns unchanged."""
    return docs.filter(_build_verdict(log_ratios, rules)["kept"])


def _build_verdict(log_ratios: Sequence[int], rules: QualityRules) -> Column:
    def compute_metrics(words: Column, hashes: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": regexp_count(documents.text(), lit(_SYMBOL_PATTERN)),
            "n_dup_lines": _count_repeated_lines(),
            "n_repeat_words": _count_repeated_words(words, hashes),
        }
        counts_struct = struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )
        return struct(
            counts_struct.alias("counts"),
            _mean_log_ratio(hashes, log_ratios).alias("score"),
        )

    def apply_rules(metrics: Column) -> Column:
        counts = metrics["counts"]
        score = metrics["score"]
        is_repetitive = (
            100 * counts.n_repeat_words > rules.max_repeat_percent * counts.n_words
        )
        failed = (counts.n_words < rules.min_words) | is_repetitive
        return (
            counts.withField("base_failed", failed)
            .withField("kept", ~failed & (score >= rules.min_score))
            .withField("score", score)
        )

    return _let(
        _let(
            _words(),
            lambda words: _let(_hash_words(words), partial(compute_metrics, words)),
        ),
        apply_rules,
    )


def _mean_log_ratio(hashes: Column, log_ratios: Sequence[int]) -> Column:
    weights = from_json(lit(str(list(log_ratios))), "array<long>")

    def score_word(word: Column, next_word: Column) -> Column:
        ngrams = word, _hash_bigram(word, next_word)
        unigram_weight, bigram_weight = (
            weights[_ngram_bucket(ngram, len(log_ratios))] for ngram in ngrams
        )
        return unigram_weight + coalesce(bigram_weight, lit(0))

    n_ngrams = greatest(2 * size(hashes) - 1, lit(1))
    return (
        _array_sum(zip_with(hashes, _slice_from(hashes, 2), score_word))
        / n_ngrams
        / _LOG_RATIO_SCALE
    )


def _count_repeated_lines() -> Column:
    non_blank_lines = F.filter(
        split(documents.text(), "\n"), lambda line: line.rlike(r"\S")
    )
    return _let(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def _count_repeated_words(words: Column, hashes: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are sorted by hash to find candidates, which are then sorted by their text to rule out
    collisions. The first sort packs hash and position into one long, which sorts much faster.
    """

    def pack_key(third_hash: Column, pos: Column) -> Column:
        trigram_hash = _hash_bigram(
            _hash_bigram(hashes[pos], hashes[pos + 1]), third_hash
        )
        return shiftleft(trigram_hash.cast("long"), _POSITION_BITS) + pos

    def lookup_trigram(key: Column) -> Column:
        pos = key.bitwiseAND((1 << _POSITION_BITS) - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, pos + 1, 3)).alias("words"), pos.alias("at")
        )

    def count_newly_covered(starts: Column) -> Column:
        return transform(starts, lambda pos, i: least(pos - get(starts, i - 1), lit(3)))

    keys = transform(_slice_from(hashes, 3), pack_key)
    candidates = array_distinct(
        _filter_duplicate_keys(keys, lambda key: shiftright(key, _POSITION_BITS))
    )
    repeated = _filter_duplicate_keys(
        transform(candidates, lookup_trigram), lambda trigram: trigram["words"]
    )
    return _array_sum(_let(sort_array(repeated["at"]), count_newly_covered))


def _filter_duplicate_keys(items: Column, key_fn: Callable[[Column], Column]) -> Column:
    """Return the items that share a key with another item. Each appears once or twice.

    ``key_fn`` must extract the leading part of an item's sort order, so equal keys are adjacent.
    """

    def pair_if_duplicate(item: Column, next_item: Column) -> Column:
        return when(
            key_fn(item) == key_fn(next_item), array(item, next_item)
        ).otherwise(array())

    pairs = _let(
        sort_array(items),
        lambda ordered: zip_with(ordered, _slice_from(ordered, 2), pair_if_duplicate),
    )
    return flatten(pairs)


def _words() -> Column:
    return array_remove(split(documents.text(), r"\s"), "")


def _hash_words(words: Column) -> Column:
    return transform(words, lambda word: F.hash(word))


def _hash_bigram(first: Column, second: Column) -> Column:
    """Combine two adjacent hashes, using different bits of each so the result is order-sensitive."""
    return shiftright(first, 32 - _BUCKET_BITS).bitwiseXOR(second)


def _ngram_bucket(ngram: Column, buckets: int) -> Column:
    return ngram.bitwiseAND(buckets - 1)


def _slice_from(items: Column, start: int) -> Column:
    return F.slice(items, start, size(items))


def _array_sum(numbers: Column) -> Column:
    return aggregate(numbers, lit(0).cast("long"), lambda acc, x: acc + x)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would recompute it inside a lambda."""
    return transform(array(value), lambda bound_value: body(bound_value))[0]
