"""Vectorized word splitting and hashing for batches of texts, without a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

# Lookup tables for bytes.translate that map word bytes to 1 and separators to 0.
NON_SPACE_MASK = bytes(not bytes([value]).isspace() for value in range(256))
ALNUM_OR_NON_ASCII_MASK = bytes(
    value > 127 or bytes([value]).isalnum() for value in range(256)
)

# Odd multipliers: the 64-bit golden ratio constant and the two SplitMix64 mixing constants.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))
_BYTE_PREFIX_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Words:
    """The words of a batch of texts, stored as offsets into a shared buffer.

    Word ``i`` is ``data[starts[i]:ends[i]]``. The words of text ``t`` start at index ``first[t]``.
    """

    data: bytes
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray

    def text_of(self, positions: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each word position."""
        return np.searchsorted(self.first, positions, side="right") - 1

    def between(self, start: int, stop: int) -> list[bytes]:
        bounds = zip(self.starts[start:stop].tolist(), self.ends[start:stop].tolist())
        return [self.data[begin:end] for begin, end in bounds]

    def hashes(self, salt: int = 0) -> np.ndarray:
        """Compute a 64-bit hash of each whole word, reading it in 8-byte chunks."""
        uint64_view = np.ndarray(len(self.data) - 7, "<u8", self.data, strides=1)

        def hash_chunks(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
            remaining_bytes = ends - starts
            chunks = (
                uint64_view[starts] & _BYTE_PREFIX_MASKS[np.minimum(remaining_bytes, 8)]
            )
            return mix64(
                chunks
                + (remaining_bytes + (salt << 32)).view(np.uint64) * _GOLDEN_GAMMA
            )

        hashes = hash_chunks(self.starts, self.ends)
        long_words = np.flatnonzero(self.ends - self.starts > 8)
        group_idx, chunk_idx = expand_counts(
            (self.ends[long_words] - self.starts[long_words] - 1) // 8
        )
        word_idx = long_words[group_idx]
        np.add.at(
            hashes,
            word_idx,
            hash_chunks(
                self.starts[word_idx] + 8 * (chunk_idx + 1), self.ends[word_idx]
            ),
        )
        return hashes


def split_words(texts: list[bytes], word_mask: bytes = NON_SPACE_MASK) -> Words:
    data = b" ".join([b"", *texts, b" " * 8])
    in_word = np.frombuffer(data.translate(word_mask), bool)
    starts, ends = (
        (np.flatnonzero(in_word[1:] != in_word[:-1]) + 1).reshape(-1, 2).T.copy()
    )
    text_starts = np.cumsum([1, *(len(text) + 1 for text in texts)])
    return Words(data, starts, ends, np.searchsorted(starts, text_starts))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash the ``size``-word n-gram at each position. The caller must handle text boundaries."""
    padded = np.concatenate([hashes, np.zeros(size, np.uint64)])
    combined = hashes.copy()
    for offset in range(1, size):
        combined *= _GOLDEN_GAMMA
        combined += padded[offset : offset + len(hashes)]
    return mix64(combined)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a uint64 bijection where each bit depends on all others."""
    values = (values ^ (values >> 30)) * _MIX_MULTIPLIERS[0]
    values ^= values >> 27
    values *= _MIX_MULTIPLIERS[1]
    return values ^ (values >> 31)


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index ``i`` repeated ``counts[i]`` times, and 0-based offsets in each group."""
    group_idx = np.repeat(np.arange(len(counts)), counts)
    return (
        group_idx,
        np.arange(len(group_idx)) - (np.cumsum(counts) - counts)[group_idx],
    )
