"""Count the words of texts against a vocabulary, vectorised over a batch of texts."""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rollbook.llm.arrays import strings_to_buffers, concat_ranges, split_words
from rollbook.llm.block_max import SparseVectors

_STEM_LENGTHS = range(3, 9)
_NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"
_IS_WORD_BYTE = np.array([byte > 127 or chr(byte).isalnum() for byte in range(256)])


class BagsOfWords(NamedTuple):
    """Per-text term ``counts``, and the squared norm of the out-of-vocabulary (``unknown``) words."""

    counts: SparseVectors
    unknown: np.ndarray

    def take(self, indexes: np.ndarray) -> Self:
        return self._make((self.counts.take(indexes), self.unknown[indexes]))


class Vocabulary(NamedTuple):
    """Terms indexed from 0: whole words first, then stems, which match longer words by prefix."""

    words: pa.Array
    stems: pa.Array

    @property
    def size(self) -> int:
        return len(self.words) + len(self.stems)

    def spelled(self) -> pa.Array:
        """Return the display form of every term; stems get a trailing hyphen."""
        return pa.concat_arrays(
            [self.words, pc.binary_join_element_wise(self.stems, "-", "")]
        )

    def bags(self, texts: pa.Array) -> BagsOfWords:
        distinct_words, text_idx, word_idx, word_counts = count_words(texts)
        word_terms = _lookup_indexes(distinct_words, self.words)
        is_oov = word_terms[word_idx] < 0
        oov_sq_norms = np.bincount(
            text_idx[is_oov], sublinear_tf(word_counts[is_oov]) ** 2, len(texts)
        )

        # Look up the terms once per distinct word, then expand them to each text containing it.
        term_matrix = np.column_stack([word_terms, *self._stem_terms(distinct_words)])
        sizes = (term_matrix >= 0).sum(axis=1)
        terms = term_matrix[term_matrix >= 0][
            concat_ranges((np.cumsum(sizes) - sizes)[word_idx], sizes[word_idx])
        ]
        keys, inverse = np.unique(
            text_idx.repeat(sizes[word_idx]) << 32 | terms, return_inverse=True
        )
        starts = np.searchsorted(keys, np.arange(len(texts) + 1) << 32)
        term_counts = np.bincount(inverse, word_counts.repeat(sizes[word_idx]))
        return BagsOfWords(
            SparseVectors(starts, keys & 0xFFFFFFFF, term_counts), oov_sq_norms
        )

    def coverings(self) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For each stem length, yield parallel arrays of stem ids and the term ids they match."""
        for stem_ids in self._stem_terms(pa.concat_arrays([self.words, self.stems])):
            yield stem_ids[stem_ids >= 0], np.flatnonzero(stem_ids >= 0)

    def _stem_terms(self, words: pa.Array) -> np.ndarray:
        """For each stem length, return the term id of each word's stem, or -1 if there is none."""
        indexes = _lookup_indexes(pa.concat_arrays(list(iter_stems(words))), self.stems)
        return np.where(indexes < 0, -1, indexes + len(self.words)).reshape(
            len(_STEM_LENGTHS), -1
        )


def sublinear_tf(counts: np.ndarray) -> np.ndarray:
    return 1 + np.log(counts)


def count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct lower-cased words and parallel arrays of text index, word index and count."""
    data, offsets = strings_to_buffers(
        pc.replace_substring_regex(texts, _NON_ASCII_PUNCTUATION_PATTERN, " ")
    )
    words, ends = split_words(data, offsets, _IS_WORD_BYTE[data])
    lowered = pc.utf8_lower(words.dictionary.cast(pa.string())).dictionary_encode()
    text_idx = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(ends, offsets, "right"))
    )
    word_idx = lowered.indices.to_numpy()[words.indices.to_numpy()]
    keys, counts = np.unique(text_idx << 32 | word_idx, return_counts=True)
    return lowered.dictionary, keys >> 32, keys & 0xFFFFFFFF, counts


def iter_stems(words: pa.Array) -> Iterator[pa.Array]:
    """For each stem length, yield each word's prefix, or null unless the word is longer than it."""
    lengths = pc.utf8_length(words)
    for stem_length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(words, 0, stem_length)
        yield pc.if_else(pc.greater(lengths, stem_length), stems, None)


def _lookup_indexes(values: pa.Array, value_set: pa.Array) -> np.ndarray:
    return pc.index_in(values, value_set).fill_null(-1).to_numpy()
