"""Tokenize Arrow string arrays using a vocabulary file from the `tokenizers` library.

The library spends most of its time re-encoding words it has already seen. To avoid this, texts are split at its
own pre-tokenization boundaries, each distinct word is encoded once, and each worker keeps an LRU cache of words.
"""

import os
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property, lru_cache
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from tokenizers import AddedToken, Tokenizer

from blotter.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    split_batches,
    flatten_utf8,
    chunk_texts,
)
from blotter.llm.frames import Batches

MAX_CACHED_WORDS = 1_500_000
CHUNK_BYTES = 8 * 2**20

_BYTES_PER_CALL = 4096
_SEPARATOR = "\0"
_PROBE_TEXT = "It's  two\n\nlines, \tdon't-stop... 12345 ΟΔΟΣ.\u00a0 e\u0301 \u0301x \n 東京!\nEnd. \r\nOK,\n"

# Bytes that always start a non-whitespace character: visible ASCII, and all UTF-8 lead bytes except those
# used by Unicode spaces.
_IS_VISIBLE_BYTE = np.zeros(256, bool)
_IS_VISIBLE_BYTE[0x21:0x7F] = _IS_VISIBLE_BYTE[0xC3:0xE1] = _IS_VISIBLE_BYTE[0xE4:] = (
    True
)


@dataclass(frozen=True)
class Vocabulary:
    """A tokenizer definition. It is serialized with the tasks, so only the submitting machine needs the file."""

    compressed: bytes
    specials_as_text: bool = False

    @classmethod
    def load(
        cls, file: str, folder: str | None = None, specials_as_text: bool = False
    ) -> "Vocabulary":
        """Load `file`, resolving a relative path against `folder`, which defaults to $TOKENIZER_DIR.

        With `specials_as_text`, special token strings inside a text are encoded as ordinary text.
        """
        path = (
            Path(file)
            if Path(file).is_absolute()
            else Path(folder or os.environ["TOKENIZER_DIR"], file)
        )
        return cls(zstandard.compress(path.read_bytes()), specials_as_text)

    def tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_buffer(zstandard.decompress(self.compressed))
        tokenizer.encode_special_tokens = self.specials_as_text
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    def encode(
        self, texts: pa.Array, end_id: int | None = None
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids and per-text offsets, appending `end_id` to each text if given.

        The ids are uint16 if the vocabulary fits, otherwise uint32. `texts` must not contain nulls.
        """
        ids, offsets = _get_encoder(self).encode(texts)
        if end_id is None:
            return ids, offsets
        ids = ids.astype(
            np.promote_types(ids.dtype, np.min_scalar_type(end_id)), copy=False
        )
        return np.insert(ids, offsets[1:], end_id), offsets + np.arange(len(offsets))

    def encode_batches(
        self, batches: Batches, end_id: int | None = None
    ) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
        """Yield chunks of rows, each with the token ids and offsets of its `text` column."""
        for batch in split_batches(batches, CHUNK_BYTES):
            yield batch, *self.encode(batch["text"], end_id)


class WordEncoder:
    """An encoder with a per-word cache that produces the same ids as the underlying tokenizer.

    Falls back to encoding whole texts if a probe shows that the tokenizer's rules cross the word boundaries.
    """

    def __init__(self, vocabulary: Vocabulary, capacity: int = MAX_CACHED_WORDS):
        self.vocabulary = vocabulary
        self.capacity = capacity
        # Registering the separator as its own token lets a single call encode many words independently.
        self.separating = vocabulary.tokenizer()
        self.dtype = np.dtype(
            "<u2" if self.separating.get_vocab_size() <= 2**16 else "<u4"
        )
        self.separating.add_tokens([AddedToken(_SEPARATOR, normalized=False)])
        self.separator_id = self.separating.token_to_id(_SEPARATOR)
        # Whitespace before a special token is encoded like trailing whitespace, so it must not be split.
        self.starts_word = _IS_VISIBLE_BYTE.copy()
        for token in self.separating.get_added_tokens_decoder().values():
            self.starts_word[token.content.encode()[0]] = False

        self.words = pa.array([], pa.large_string())
        self.ids = np.zeros(0, self.dtype)
        self.offsets = lengths_to_offsets([])
        self.last_used = np.zeros(0, np.int32)
        self.clock = 0
        expected_ids = self.separating.encode(_PROBE_TEXT, add_special_tokens=False).ids
        self.cuts_hold = (
            self._by_words(pa.array([_PROBE_TEXT]))[0].tolist() == expected_ids
        )

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        if self.cuts_hold:
            return self._by_words(texts)
        ids, lengths = self._one_by_one(texts.to_pylist())
        return ids, lengths_to_offsets(lengths)

    def _by_words(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words, word_offsets = _split_into_words(texts, self.starts_word)
        dict_encoded = words.dictionary_encode()
        slots = self._slots(dict_encoded.dictionary)
        word_indices = dict_encoded.indices.to_numpy()
        starts = self.offsets[slots]
        lengths = (self.offsets[slots + 1] - starts)[word_indices]
        return (
            self.ids[concat_ranges(starts[word_indices], lengths)],
            lengths_to_offsets(lengths)[word_offsets],
        )

    def _slots(self, distinct_words: pa.Array) -> np.ndarray:
        """Return each word's cache slot, encoding and caching any misses."""
        if len(self.words) > self.capacity:
            self._keep(
                np.sort(
                    np.argsort(-self.last_used, kind="stable")[: self.capacity * 2 // 3]
                )
            )
        input_indices = (
            pc.index_in(self.words, value_set=distinct_words).fill_null(-1).to_numpy()
        )
        hit_slots = np.flatnonzero(input_indices >= 0)
        slots = np.full(len(distinct_words), -1)
        slots[input_indices[hit_slots]] = hit_slots
        misses = np.flatnonzero(slots < 0)
        if len(misses):
            slots[misses] = len(self.words) + np.arange(len(misses))
            self._learn(distinct_words.take(misses))
        self.clock += 1
        self.last_used[slots] = self.clock
        return slots

    def _keep(self, slots: np.ndarray) -> None:
        lengths = np.diff(self.offsets)[slots]
        self.ids, self.offsets = self.ids[
            concat_ranges(self.offsets[slots], lengths)
        ], lengths_to_offsets(lengths)
        self.words, self.last_used = self.words.take(slots), self.last_used[slots]

    def _learn(self, words: pa.Array) -> None:
        ids, lengths = zip(
            *[
                self._together(words[chunk].to_pylist())
                for chunk in chunk_texts(words, _BYTES_PER_CALL)
            ]
        )
        self.offsets = np.concatenate(
            [
                self.offsets[:-1],
                len(self.ids) + lengths_to_offsets(np.concatenate(lengths)),
            ]
        )
        self.ids = np.concatenate([self.ids, *ids])
        self.words = pa.concat_arrays([self.words, words])
        self.last_used = np.concatenate(
            [self.last_used, np.zeros(len(words), np.int32)]
        )

    def _together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        joined = _SEPARATOR.join(words) + _SEPARATOR
        ids = np.array(
            self.separating.encode_batch_fast([joined], add_special_tokens=False)[0].ids
        )
        separators = np.flatnonzero(ids == self.separator_id)
        if len(separators) != len(words):
            return self._one_by_one(words)
        return (
            np.delete(ids, separators).astype(self.dtype),
            np.diff(separators, prepend=-1) - 1,
        )

    def _one_by_one(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids_per_text = [
            self._plain.encode(text, add_special_tokens=False).ids for text in texts
        ]
        return np.fromiter(chain.from_iterable(ids_per_text), self.dtype), np.fromiter(
            map(len, ids_per_text), np.int64
        )

    @cached_property
    def _plain(self) -> Tokenizer:
        return self.vocabulary.tokenizer()


@lru_cache(maxsize=1)
def _get_encoder(vocabulary: Vocabulary) -> WordEncoder:
    # Avoid oversubscription: Spark already runs one task per core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return WordEncoder(vocabulary)


def _split_into_words(
    texts: pa.Array, starts_word: np.ndarray
) -> tuple[pa.Array, np.ndarray]:
    """Split texts losslessly into words, and return the flattened words with each text's offset into them.

    A word starts at a space or newline before a byte flagged in `starts_word`, or at a comma or period after a
    lowercase ASCII letter.
    """
    data, offsets = flatten_utf8(texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[offsets] = True
    whitespace_positions = np.flatnonzero(
        (data[:-1] == ord(" ")) | (data[:-1] == ord("\n"))
    )
    is_text_end = is_boundary[whitespace_positions + 1]
    is_boundary[
        whitespace_positions[starts_word[data[whitespace_positions + 1]] & ~is_text_end]
    ] = True
    before_punctuation = np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord(".")))
    prev_bytes = data[before_punctuation]
    is_boundary[
        before_punctuation[(prev_bytes >= ord("a")) & (prev_bytes <= ord("z"))] + 1
    ] = True
    boundaries = np.flatnonzero(is_boundary)
    words = pa.LargeStringArray.from_buffers(
        len(boundaries) - 1, pa.py_buffer(boundaries), pa.py_buffer(data)
    )
    return words, np.searchsorted(boundaries, offsets)
