"""Tokenize texts with a ``tokenizers`` vocabulary, caching the token ids of repeated words."""

from __future__ import annotations

from array import array
from collections.abc import Callable
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from backtrail.llm.words import Words, expand_counts

# The concatenated token ids of several UTF-8 texts, and the end offset of each text's ids.
Ids = tuple[np.ndarray, np.ndarray]

_SLOTS = 1 << 21
_WORDS_PER_CALL = 250
_MARK = b" ~ "
_SIGNS = ".,;:!?#$%&*"
_IS_SIGN = bytes(chr(value) in _SIGNS for value in range(256))
_PROBE = "It's Here, not\tthere.  Très bien,,\n\nSo we'll pay 12.50 (or so)... Then e.g. Stop. ?"


class TextEncoder:
    """Encode texts to the same ids as the underlying tokenizer, without adding special tokens.

    Some tokenizers ignore case and whitespace and start a new token at punctuation. These are
    detected with probe texts. For them, a text's ids are the concatenated ids of its words, so a
    bounded word cache saves most of the work.
    """

    def __init__(self, definition: str) -> None:
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memory = _WordCache()
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probes = [_PROBE, " ".join(f"as{punct} is{punct}{punct}" for punct in _SIGNS)]
        probes += [f"a {token} {token.capitalize()} b" for token in added_tokens]
        texts = [probe.encode() for probe in probes]
        self.works_by_word = all(
            map(np.array_equal, self._by_text(texts), self._by_word(texts))
        )

    def encode(self, texts: list[bytes]) -> Ids:
        return self._by_word(texts) if self.works_by_word else self._by_text(texts)

    def _ids_of(self, text: bytes) -> list[int]:
        return self._tokenizer.encode_batch_fast(
            [text.decode()], add_special_tokens=False
        )[0].ids

    def _by_text(self, texts: list[bytes]) -> Ids:
        ids = list(map(self._ids_of, texts))
        return np.fromiter(chain.from_iterable(ids), np.uint32), np.cumsum(
            list(map(len, ids))
        )

    def _by_word(self, texts: list[bytes]) -> Ids:
        words = pc.ascii_split_whitespace(_pretokenize(texts))
        dict_encoded = words.values.dictionary_encode()
        distinct_words = dict_encoded.dictionary.cast(pa.large_binary())
        chunks = (
            distinct_words[i : i + _SLOTS // 8]
            for i in range(0, len(distinct_words), _SLOTS // 8)
        )
        ids_per_word = pa.concat_arrays(
            [self._memory.ids_of(chunk, self._encode_words) for chunk in chunks]
        )
        data, offsets = _get_data_and_offsets(ids_per_word.take(dict_encoded.indices))
        return data.view(np.uint32), offsets[words.offsets.to_numpy()[1:]] // 4

    def _encode_words(self, words: list[bytes]) -> list[list[int]]:
        """Encode words. Those of only a-z need no preprocessing and go directly to the model."""
        tokenize = self._tokenizer.model.tokenize
        is_normalized = [word.isalpha() and word.islower() for word in words]
        raw_words = [
            word for word, normalized in zip(words, is_normalized) if not normalized
        ]
        batches = (
            raw_words[i : i + _WORDS_PER_CALL]
            for i in range(0, len(raw_words), _WORDS_PER_CALL)
        )
        raw_word_ids = chain.from_iterable(map(self._as_one_text, batches))
        return [
            (
                [token.id for token in tokenize(word.decode())]
                if normalized
                else next(raw_word_ids)
            )
            for word, normalized in zip(words, is_normalized)
        ]

    def _as_one_text(self, words: list[bytes]) -> list[list[int]]:
        """Encode words as one delimited text, at half the cost of encoding them separately."""
        ids = self._ids_of(_MARK.join([*words, b""]))
        delimiters = np.flatnonzero(np.equal(ids, ids[-1:])).tolist()
        if len(delimiters) != len(words):
            return list(map(self._ids_of, words))
        return [
            ids[left + 1 : right] for left, right in zip([-1, *delimiters], delimiters)
        ]


class _WordCache:
    """Array-backed hash table from words to token ids, cleared when it fills up.

    Words are identified by a 128-bit hash. An entry uses a third of the memory it would in a dict.
    """

    def __init__(self) -> None:
        self._clear()

    def _clear(self) -> None:
        self._keys, self._checks = np.zeros((2, _SLOTS), np.uint64)
        self._starts, self._sizes = np.zeros((2, _SLOTS), np.int32)
        self._ids, self._words = array("I"), 0

    def ids_of(
        self, words: pa.Array, encode: Callable[[list[bytes]], list[list[int]]]
    ) -> pa.Array:
        """Return each word's token ids as one binary value, encoding only the cache misses."""
        if self._words > _SLOTS * 3 // 4 or len(self._ids) > _SLOTS * 8:
            self._clear()
        data, offsets = _get_data_and_offsets(words)
        spans = Words(data.tobytes() + bytes(8), offsets[:-1], offsets[1:], np.zeros(1))
        slots = self._claim(spans.hashes() | np.uint64(1))
        checksums = spans.hashes(salt=1)
        starts = self._starts[slots]
        sizes = self._sizes[slots]

        misses = np.flatnonzero(self._checks[slots] != checksums)
        encoded = encode(words.take(misses).to_numpy(zero_copy_only=False).tolist())
        sizes[misses] = list(map(len, encoded))
        starts[misses] = len(self._ids) + np.cumsum(sizes[misses]) - sizes[misses]
        self._ids.extend(chain.from_iterable(encoded))
        self._words += len(misses)
        for table, values in (
            (self._checks, checksums),
            (self._starts, starts),
            (self._sizes, sizes),
        ):
            table[slots[misses]] = values[misses]

        word_idx, token_idx = expand_counts(sizes)
        return as_binary_values(
            np.frombuffer(self._ids, np.uint32)[starts[word_idx] + token_idx], sizes
        )

    def _claim(self, keys: np.ndarray) -> np.ndarray:
        """Find or allocate a slot for each key by linear probing. Keys must be nonzero."""
        slots = (keys >> 1).view(np.int64) % _SLOTS
        pending = np.arange(len(keys))
        while len(pending):
            insertable = pending[self._keys[slots[pending]] == 0]
            self._keys[slots[insertable]] = keys[insertable]
            pending = pending[self._keys[slots[pending]] != keys[pending]]
            slots[pending] = (slots[pending] + 1) % _SLOTS
        return slots


def as_binary_values(ids: np.ndarray, sizes: np.ndarray) -> pa.Array:
    """Wrap 32-bit ids in a zero-copy binary array whose value ``i`` holds ``sizes[i]`` ids."""
    offsets = 4 * np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(ids)]
    return pa.Array.from_buffers(pa.large_binary(), len(sizes), buffers)


def _get_data_and_offsets(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and zero-based value offsets of a large binary array."""
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


@lru_cache(maxsize=1)
def shared_encoder(definition: str) -> TextEncoder:
    """Return one encoder per Python worker, so that its tasks share the word cache."""
    return TextEncoder(definition)


def _pretokenize(texts: list[bytes]) -> pa.Array:
    """Normalize ``Word,`` to ``word ,``, which greatly reduces the number of distinct words."""
    joined = bytearray(b" ").join([b"", *texts, b""])
    data = np.frombuffer(joined, np.uint8)

    def is_letter(values: np.ndarray, alphabet_start: str) -> np.ndarray:
        return values - np.uint8(ord(alphabet_start)) < 26

    upper_idx = np.flatnonzero(is_letter(data, "A"))
    data[
        upper_idx[
            (data[upper_idx - 1] <= ord(" ")) & is_letter(data[upper_idx + 1], "a")
        ]
    ] += 32
    punct_idx = np.flatnonzero(np.frombuffer(joined.translate(_IS_SIGN), bool))
    punct_idx = punct_idx[is_letter(data[punct_idx - 1], "a")]
    offsets = np.cumsum([0, *(len(text) + 1 for text in texts)])
    offsets += np.searchsorted(punct_idx, offsets)
    buffers = [
        None,
        pa.py_buffer(offsets),
        pa.py_buffer(np.insert(data, punct_idx, ord(" "))),
    ]
    return pa.Array.from_buffers(pa.large_string(), len(texts), buffers)
