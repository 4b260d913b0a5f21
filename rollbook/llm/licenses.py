"""License notice detection using an exact set-similarity join of text blocks and templates.

Each text is split into blocks with 50% overlap, so any notice is fully contained in one block. The
words of blocks and templates are sorted by ascending corpus frequency. A pair that requires ``n``
common words must then share one before the last ``n - 1`` of either side (prefix filter), the block
must have at least ``n`` words (length filter), and both sides must have ``n`` words left from their
first common word onward (positional filter). Remaining candidates are verified, and the filters
produce no false negatives. See Xiao, Wang, Lin and Yu (WWW 2008). The implementation uses only
built-in SQL functions and never shuffles the text.
"""

import re
import string
from collections.abc import Sequence
from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_intersect,
    array_position,
    arrays_overlap,
    broadcast,
    col,
    collect_set,
    explode_outer,
    flatten,
    get,
    greatest,
    inline_outer,
    least,
    lit,
    posexplode,
    posexplode_outer,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    transform,
    translate,
    when,
)

from rollbook.llm import documents
from rollbook.llm.license_notices import PASSAGE, STANDARD_NOTICES, NoticeTemplate
from rollbook.session import create_small_df

# Limits the size of the template index, which is broadcast.
MAX_TEMPLATE_WORDS = 20_000

_MIN_STRIDE = 32
_WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def scan_licenses(
    docs: DataFrame, notices: Sequence[NoticeTemplate] = STANDARD_NOTICES
) -> DataFrame:
    """Find the license notices in each document, returning one row per input row.

    Words are runs of ASCII letters, digits and non-ASCII characters, with A-Z lowercased. The block
    size is 64 words or twice the longest template, whichever is larger. Returns ``doc_id``,
    ``n_words`` and a sorted ``matches`` array of ``word`` (the zero-based offset of the phrase or
    name, or of the block for a passage), ``label``, ``containment`` (the fraction of the template's
    words found in the block) and ``kind``.

    Null or empty texts have no words and no matches, and long texts are scanned in full. Tied
    templates are all reported. Rows with null ids and duplicate rows each get their own result.
    Other columns are ignored, and empty input produces empty output.
    """
    template_words = [
        re.findall(_WORD_PATTERN, notice.wording.translate(_LOWER_CASE))
        for notice in notices
    ]
    if (
        not all(template_words)
        or not 0 < sum(map(len, template_words)) <= MAX_TEMPLATE_WORDS
    ):
        raise ValueError(
            f"each template needs a word, and all at most {MAX_TEMPLATE_WORDS}"
        )
    if not all(0 < notice.threshold <= 1 for notice in notices):
        raise ValueError("a threshold must be above 0 and at most 1")
    stride = max(_MIN_STRIDE, *map(len, template_words))

    lowercase_text = translate(
        documents.text(), string.ascii_uppercase, string.ascii_lowercase
    )
    words_df = docs.select(
        "doc_id",
        documents.row_key(),
        documents.duplicate_row_id().alias("twin"),
        regexp_extract_all(lowercase_text, lit(_WORD_PATTERN), 0).alias("words"),
    )
    word_order = _sort_words_by_frequency(
        words_df, {word for words in template_words for word in words}
    )
    templates = [
        _compile_template(*pair, word_order) for pair in zip(notices, template_words)
    ]
    prefix_words = {
        word_order[token] for template in templates for token in template["prefix"]
    }
    index_df = create_small_df(
        docs.sparkSession,
        templates,
        "label string, kind string, phrase array<string>,"
        " wanted array<int>, needed int, prefix array<int>",
    ).select("*", posexplode("prefix").alias("wanted_at", "signature"))

    blocks_df = _blocks(words_df, stride, word_order, prefix_words)
    min_overlap = min(template["needed"] for template in templates)
    prefix = F.slice("tokens", 1, greatest(size("tokens") - min_overlap + 1, lit(0)))
    probes_df = blocks_df.select(
        "*", posexplode_outer(prefix).alias("token_at", "token")
    )
    joined_df = probes_df.join(broadcast(index_df.drop("prefix")), _is_match(), "left")

    matches_df = joined_df.select(
        "doc_id",
        "row_key",
        "twin",
        "n_words",
        explode_outer(_matches(stride)).alias("match"),
    ).repartition("row_key")
    per_row_df = matches_df.groupBy("row_key", "twin", "doc_id", "n_words").agg(
        sort_array(collect_set("match")).alias("matches")
    )
    return per_row_df.select("doc_id", "n_words", "matches")


def _sort_words_by_frequency(words_df: DataFrame, vocabulary: set[str]) -> list[str]:
    """Sort template words by ascending corpus frequency. Other words never affect the overlap."""
    exploded_df = words_df.select(explode_outer("words").alias("word"))
    counts = dict(
        exploded_df.filter(col("word").isin(*vocabulary))
        .groupBy("word")
        .count()
        .collect()
    )
    return sorted(vocabulary, key=lambda word: (counts.get(word, 0), word))


def _compile_template(
    notice: NoticeTemplate, words: list[str], word_order: list[str]
) -> dict:
    tokens = sorted(map(word_order.index, set(words)))
    min_overlap = ceil(Fraction(str(notice.threshold)) * len(tokens))
    return {
        "label": notice.label,
        "kind": notice.kind,
        "phrase": None if notice.kind == PASSAGE else words,
        "wanted": tokens,
        "needed": min_overlap,
        "prefix": tokens[: len(tokens) - min_overlap + 1],
    }


def _blocks(
    words_df: DataFrame, stride: int, word_order: list[str], prefix_words: set[str]
) -> DataFrame:
    """Return the blocks that contain a template prefix word, or a null block for a text with none.

    A block's ``tokens`` are the indices of its words in ``word_order``, sorted ascending.
    """

    def get_stride_start(word: Column, pos: Column) -> Column:
        return when(word.isin(*prefix_words), pos - pos % stride)

    def build_block(start: Column) -> Column:
        # Avoid ``slice``: inside a lambda it would copy the text's full word array for each block.
        positions = sequence(start, least(start + 2 * stride, size("words")) - 1)
        words = transform(positions, lambda pos: get("words", pos))
        return struct(start.alias("start"), words.alias("block"))

    stride_starts = array_distinct(array_compact(transform("words", get_stride_start)))
    block_starts = transform(
        stride_starts, lambda start: array(greatest(start - stride, lit(0)), start)
    )
    blocks_df = words_df.select(
        "doc_id",
        "row_key",
        "twin",
        size("words").cast("long").alias("n_words"),
        transform(array_distinct(flatten(block_starts)), build_block).alias("blocks"),
    ).select("doc_id", "row_key", "twin", "n_words", inline_outer("blocks"))
    known_words = array_distinct(F.filter("block", lambda word: word.isin(*word_order)))
    tokens = transform(
        known_words,
        lambda word: (array_position(lit(word_order), word) - 1).cast("int"),
    )
    return blocks_df.withColumn("tokens", sort_array(tokens))


def _is_match() -> Column:
    min_overlap = col("needed")
    block_pos = col("token_at")
    template_pos = col("wanted_at")
    prefix_filter = col("token") == col("signature")
    length_filter = size("tokens") >= min_overlap
    positional_filter = (
        least(size("tokens") - block_pos, size("wanted") - template_pos) >= min_overlap
    )
    is_first_common = ~arrays_overlap(
        F.slice("tokens", 1, block_pos), F.slice("wanted", 1, template_pos)
    )
    return (
        prefix_filter
        & length_filter
        & positional_filter
        & is_first_common
        & (_overlap_size() >= min_overlap)
    )


def _overlap_size() -> Column:
    return size(array_intersect("tokens", "wanted"))


def _matches(stride: int) -> Column:
    """Build the matches for a verified pair. Only matches starting in a block's first half count."""
    is_phrase = col("phrase").isNotNull()
    phrase_offsets = F.filter(
        sequence(lit(0), lit(stride - 1)),
        lambda offset: F.slice("block", offset + 1, size("phrase")) == col("phrase"),
    )

    def build_match(offset: Column) -> Column:
        return struct(
            (col("start") + offset).cast("long").alias("word"),
            "label",
            (_overlap_size() / size("wanted")).alias("containment"),
            "kind",
        )

    matches = transform(
        when(is_phrase, phrase_offsets).otherwise(array(lit(0))), build_match
    )
    return when(col("wanted").isNotNull(), matches)
