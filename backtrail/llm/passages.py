"""Split texts into bags of passages and extract hashed word and style features per passage."""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np

from backtrail.llm.words import expand_counts, ngram_hashes, mix64, split_words

WORD_BUCKETS = 1 << 14

# Byte classes. Unlisted bytes, such as non-ASCII ones, fall into an extra final class.
_BYTE_CLASSES = (
    "aeiouy",
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    ".",
    ",;:",
    "!?",
    "\"'()-",
    string.punctuation,
    "\n",
    string.whitespace,
)
_BYTE_TO_CLASS = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(value) in chars
        ),
        len(_BYTE_CLASSES),
    )
    for value in range(256)
)
_WORD_LENGTHS = 14


@dataclass(frozen=True)
class Bags:
    """Flattened passage features for a batch of texts.

    ``passages`` holds the passage count per text, ``shapes`` the style features per passage,
    ``words`` the word count per passage, and ``buckets`` the hash bucket per word.
    """

    passages: np.ndarray
    shapes: np.ndarray
    words: np.ndarray
    buckets: np.ndarray

    @staticmethod
    def join(parts: list[Bags]) -> Bags:
        return Bags(
            *(
                np.concatenate(arrays)
                for arrays in zip(*(vars(p).values() for p in parts))
            )
        )

    def split(self) -> list[Bags]:
        """Split the batch into one bag per text."""
        passage_offsets = np.cumsum(self.passages)[:-1]
        word_offsets = np.cumsum(self.words)[passage_offsets - 1]
        shapes = np.split(self.shapes, passage_offsets)
        words = np.split(self.words, passage_offsets)
        buckets = np.split(self.buckets, word_offsets)
        return list(map(Bags, self.passages[:, None], shapes, words, buckets))


def to_bags(texts: list[bytes], passage_words: int) -> Bags:
    """Featurize each text as evenly sized passages of at most ``passage_words`` words.

    An empty text produces one empty passage.
    """
    words = split_words(texts)
    text_lengths = np.diff(words.first)
    passage_counts = np.maximum(-(-text_lengths // passage_words), 1)
    text_idx, passage_idx = expand_counts(passage_counts)
    first_word = (
        words.first[text_idx]
        + passage_idx * text_lengths[text_idx] // passage_counts[text_idx]
    )
    passage_lengths = np.diff(first_word, append=words.first[-1])

    def normalized_histogram(
        bin_ids: np.ndarray, num_bins: int, group_sizes: np.ndarray
    ) -> np.ndarray:
        flat_indices = (
            np.repeat(np.arange(len(passage_lengths)) * num_bins, group_sizes) + bin_ids
        )
        counts = np.bincount(
            flat_indices, minlength=len(passage_lengths) * num_bins
        ).reshape(-1, num_bins)
        return counts / np.maximum(group_sizes, 1)[:, None]

    # A passage's byte range ends at the next passage. A text's first passage starts at its first byte.
    first_byte = np.append(words.starts, 0)[first_word]
    text_bounds = np.cumsum([1, *(len(text) + 1 for text in texts)])
    first_byte[passage_idx == 0] = text_bounds[:-1]
    byte_classes = np.frombuffer(words.data.translate(_BYTE_TO_CLASS), np.uint8)[
        1 : text_bounds[-1]
    ]
    hashes = words.hashes()
    is_duplicate_trigram = _is_duplicate_in_group(ngram_hashes(hashes, 3), text_lengths)
    # Exclude the last two trigrams of each text, which cross into the next text.
    is_duplicate_trigram &= np.arange(len(hashes)) + 3 <= np.repeat(
        words.first[1:], text_lengths
    )
    style_features = [
        normalized_histogram(
            byte_classes,
            len(_BYTE_CLASSES) + 1,
            np.diff(first_byte, append=text_bounds[-1]),
        ),
        normalized_histogram(
            np.minimum(words.ends - words.starts, _WORD_LENGTHS) - 1,
            _WORD_LENGTHS,
            passage_lengths,
        ),
        normalized_histogram(
            _is_duplicate_in_group(hashes, passage_lengths), 2, passage_lengths
        ),
        normalized_histogram(is_duplicate_trigram, 2, passage_lengths),
        passage_lengths[:, None] / passage_words,
    ]
    buckets = (hashes & np.uint64(WORD_BUCKETS - 1)).astype(np.uint16)
    return Bags(
        passage_counts, np.sqrt(np.hstack(style_features)), passage_lengths, buckets
    )


def _is_duplicate_in_group(hashes: np.ndarray, group_sizes: np.ndarray) -> np.ndarray:
    """Return a mask of the hashes that already occurred earlier in the same group."""
    index_bits = np.uint64(len(hashes).bit_length())
    group_salts = np.repeat(
        mix64(np.arange(len(group_sizes), dtype=np.uint64)), group_sizes
    )
    packed_keys = np.sort(
        (hashes + group_salts) << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    duplicate_keys = packed_keys[1:][
        (packed_keys[1:] ^ packed_keys[:-1]) >> index_bits == 0
    ]
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[duplicate_keys & (np.uint64(1) << index_bits) - np.uint64(1)] = True
    return is_duplicate
