"""Encode texts as token ids within a task, using a tokenizer from the ``tokenizers`` library."""

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from rollbook.llm.arrays import slice_by_bytes

_WORDS_PER_CALL = 512
_BATCH_BYTES = 4 << 20
_PLAIN_WORD_PATTERN = r"^(?P<stem>[A-Za-zÀ-ÖØ-öø-ÿ]+)(?P<mark>[.,]?)\z"
_LETTERS = "abcdefghijklmnopqrstuvwxyzßàáâãäåæçèéêëìíîïðñòóôõöøùúûüýþÿ"

# A probe text, and the words that the per-word fast path would split it into.
_PROBE_TEXT = " Two  WÖRDS,\tthen.\r\nIt's 12 \x0b\x0cend "
_PROBE_WORDS = ("two", "wörds", ",", "then", ".", "It's", "12", "end")


class Encoder:
    """Encodes text columns without special tokens, truncation or padding.

    For an uncased tokenizer that splits on whitespace and punctuation, the ids of a text are the
    concatenated ids of its words. If it also has an end-of-word suffix, a fast path encodes each
    distinct word of a column only once, which saves most of the work. Other tokenizers fall back
    to encoding whole texts.
    """

    def __init__(self, tokenizer_json: str):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        self._goes_by_word = bool(suffix) and _goes_by_word(self._tokenizer)
        if self._goes_by_word:
            self._for_stems = Tokenizer(self._tokenizer.model)
            self._for_stems.pre_tokenizer = self._tokenizer.pre_tokenizer
            vocabulary = self._tokenizer.get_vocab().items()
            self._word_ends = [
                token_id for token, token_id in vocabulary if token.endswith(suffix)
            ]

    def __call__(self, texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in order. Texts must be non-null."""
        return self._by_word(texts) if self._goes_by_word else self._by_text(texts)

    def _by_text(self, texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
        for text in texts:
            encoding = self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            yield np.array(encoding.ids, np.uint32)

    def _by_word(self, texts: pa.ChunkedArray) -> Iterator[np.ndarray]:
        # All batches share one dictionary, but only one at a time is expanded into words or ids.
        word_lists = (
            pc.ascii_split_whitespace(chunk[batch_slice])
            for chunk in texts.chunks
            for batch_slice in slice_by_bytes(chunk, _BATCH_BYTES)
        )
        batches = [
            (words.offsets, words.values.dictionary_encode()) for words in word_lists
        ]
        unified = pa.chunked_array(
            [words.dictionary for _, words in batches]
        ).dictionary_encode()
        ids_by_word = self._spellings(unified.chunks[-1].dictionary)
        for (offsets, words), batch_vocab in zip(batches, unified.chunks, strict=True):
            ids = _concat_lists(
                ids_by_word.take(batch_vocab.indices.take(words.indices)), offsets
            )
            yield from np.split(ids.values.to_numpy(), ids.offsets.to_numpy()[1:-1])

    def _spellings(self, words: pa.Array) -> pa.ListArray:
        """Encode distinct words. The stem shared by ``The``, ``the`` and ``the,`` is encoded once."""
        stems, punctuation = pc.extract_regex(words, _PLAIN_WORD_PATTERN).flatten()
        stems = pc.utf8_lower(stems).dictionary_encode()
        remainders = pc.coalesce(punctuation, words).dictionary_encode()
        part_ids = pa.concat_arrays(
            [
                self._stems(stems.dictionary).take(stems.indices),
                self._words(remainders.dictionary).take(remainders.indices),
            ]
        )
        interleaved = part_ids.take(np.arange(len(part_ids)).reshape(2, -1).T.ravel())
        return _concat_lists(interleaved, np.arange(0, len(part_ids) + 1, 2))

    def _stems(self, stems: pa.Array) -> pa.ListArray:
        """Encode already normalised stems in bulk, splitting the ids at end-of-word tokens."""
        ids = [np.empty(0, np.uint32)]
        for start in range(0, len(stems), _WORDS_PER_CALL):
            line = " ".join(stems[start : start + _WORDS_PER_CALL].to_pylist())
            [encoding] = self._for_stems.encode_batch_fast(
                [line], add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
        ids = np.concatenate(ids)
        ends = np.flatnonzero(np.isin(ids, self._word_ends)) + 1
        if len(ends) != len(stems):
            return self._words(stems)
        return pa.ListArray.from_arrays(np.append(0, ends), ids)

    def _words(self, words: pa.Array) -> pa.ListArray:
        ids, counts = [], [np.zeros(1, np.int64)]
        for start in range(0, len(words), _WORDS_PER_CALL):
            batch = words[start : start + _WORDS_PER_CALL].to_pylist()
            encoding = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.append(np.array(encoding.ids, np.uint32))
            counts.append(
                np.bincount(np.array(encoding.word_ids, np.int64), minlength=len(batch))
            )
        offsets = np.cumsum(np.concatenate(counts), dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, np.concatenate(ids))


def _concat_lists(
    lists: pa.ListArray, group_offsets: pa.Array | np.ndarray
) -> pa.ListArray:
    """Concatenate the lists between each pair of consecutive ``group_offsets``."""
    return pa.ListArray.from_arrays(lists.offsets.take(group_offsets), lists.values)


def _goes_by_word(tokenizer: Tokenizer) -> bool:
    def pre_tokenize(*texts: str) -> list[str]:
        splits = (
            tokenizer.pre_tokenizer.pre_tokenize_str(normalise(text)) for text in texts
        )
        return [token for split in splits for token, _ in split]

    if tokenizer.normalizer is None or tokenizer.pre_tokenizer is None:
        return False
    normalise = tokenizer.normalizer.normalize_str
    added_tokens = (
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    may_split_added = any(re.search(r"\s|^[\w.,]+$", token) for token in added_tokens)
    preserves_stems = normalise(_LETTERS) == _LETTERS
    return (
        preserves_stems
        and not may_split_added
        and pre_tokenize(_PROBE_TEXT) == pre_tokenize(*_PROBE_WORDS)
    )
