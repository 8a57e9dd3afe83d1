"""Detect benchmark items in documents, tolerating case, punctuation and minor edits.

An item-length sliding window moves over each document, and its words are fingerprinted with
SimHash. Lookup uses multi-index hashing: when split into ``blocks`` blocks, two fingerprints within
Hamming distance ``radius`` are within ``radius // blocks`` in at least one block, so no such pair
is missed (Norouzi, Punjani and Fleet, 2012). Candidates are then verified using exact weighted
shingle similarity.

A window's similarity to any item is at most the fraction of its shingles found in the benchmark.
Windows whose upper bound is below the threshold are pruned before fingerprinting; this never
changes the result.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_distinct,
    lit,
    ln,
    md5,
    octet_length,
    pmod,
    posexplode,
    regexp_extract_all,
    sort_array,
    struct,
    xxhash64,
)

from backtrail.llm.batches import (
    Batches,
    map_batches,
    chunk_text_batches,
    text_udf,
    utf8_bytes,
)
from backtrail.llm.documents import join_results, sanitized_text, keyed_texts
from backtrail.llm.words import (
    ALNUM_OR_NON_ASCII_MASK,
    Words,
    expand_counts,
    ngram_hashes,
    split_words,
)
from backtrail.operators.skew import LookupTable
from backtrail.session import broadcast_bytes, materialize
from backtrail.sources.tables import require_columns

_MATCHES_SCHEMA = """
    key struct<doc_id long, text_hash long>, item_id long, start_word long, n_words long,
    bit_distance int, similarity double
"""
_SLOTS_PER_SHINGLE = 32
_INDEX_BYTES_PER_WORD = _SLOTS_PER_SHINGLE + 24
_INDEX_BYTES_PER_PROBE = 12
_WINDOW_BATCH_SIZE = 1 << 13
_ROUNDING_TOLERANCE = 1e-6


@dataclass(frozen=True)
class DecontaminationSettings:
    """Matching parameters. The default radius has over 90% recall at the similarity threshold."""

    shingle_words: int = 5
    min_similarity: float = 0.8
    radius: int = 14
    blocks: int = 5

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_similarity <= 1:
            raise ValueError(
                f"shingles need a word, and the similarity lies in (0, 1]: {self}"
            )
        if not 1 <= self.blocks <= 64 or not 0 <= self.radius < 4 * self.blocks:
            raise ValueError(
                f"use 1 to 64 blocks, and a radius below four bits a block: {self}"
            )


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Return one row per document row and matching ``benchmark`` item (``item_id, text``).

    The columns ``doc_id, item_id, start_word, n_words, bit_distance, similarity`` describe the most
    similar window. Ties are broken by smallest Hamming distance, then by earliest window.

    Words are lowercased alphanumeric runs. Similarity is the weighted Jaccard index of shingle
    counts. An item's shingle has weight ``1 / (1 + ln n)`` if it occurs in ``n`` distinct items,
    which down-weights shared templates; all other shingles have weight 1.

    Null items and items shorter than a shingle never match, and duplicate items count once. A
    document shorter than an item is treated as a single window. Null ids are preserved.
    """
    matches = _find_matches(docs, _broadcast_item_indexes(benchmark, settings))
    return matches.select("key.doc_id", *matches.columns[1:])


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    settings: DecontaminationSettings = DecontaminationSettings(),
) -> DataFrame:
    """Drop the rows in which :func:`find_contamination` finds a benchmark item.

    If the benchmark fits in a single broadcast, this runs as a filter with one scan and no join.
    """
    require_columns(docs, ("doc_id", "text"))
    indexes = _broadcast_item_indexes(benchmark, settings)
    if len(indexes) > 1:
        return join_results(
            docs, _find_matches(docs, indexes).select("key").distinct(), "left_anti"
        )
    is_contaminated = text_udf(
        docs.sparkSession,
        partial(_contains_benchmark_item, index=indexes[0]),
        "boolean",
    )
    return docs.filter(~is_contaminated(sanitized_text()))


def _find_matches(docs: DataFrame, indexes: list[Broadcast]) -> DataFrame:
    """Scan the documents once per index, without a shuffle, so each task holds only one index."""
    texts = keyed_texts(docs)
    scans = (
        map_batches(texts, partial(_search_batches, index=index), _MATCHES_SCHEMA)
        for index in indexes
    )
    return reduce(DataFrame.union, scans)


def _broadcast_item_indexes(
    benchmark: DataFrame, settings: DecontaminationSettings
) -> list[Broadcast]:
    """Shard the items to fit the broadcast limit and broadcast an :class:`ItemIndex` per shard."""
    spark = benchmark.sparkSession
    items = materialize(_weighted_items(benchmark, settings.shingle_words))
    item_bytes = (
        octet_length("text")
        + F.size("weights").cast("long") * _INDEX_BYTES_PER_WORD
        + len(_build_probes(settings)[0]) * _INDEX_BYTES_PER_PROBE
    )
    n_shards = math.ceil(
        (items.agg(F.sum(item_bytes)).first()[0] or 1) / broadcast_bytes(spark)
    )

    def broadcast_shard(shard_id: int) -> Broadcast:
        shard_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(n_shards)) == shard_id
        )
        return spark.sparkContext.broadcast(ItemIndex(shard_items.toArrow(), settings))

    return [broadcast_shard(shard_id) for shard_id in range(n_shards)]


def _weighted_items(benchmark: DataFrame, shingle_words: int) -> DataFrame:
    """Return each item's ``item_id``, normalized ``text`` and shingle ``weights``."""
    require_columns(benchmark, ("item_id", "text"))
    normalized_text = text_udf(benchmark.sparkSession, _normalize_texts, "string")(
        sanitized_text()
    )
    items = materialize(
        benchmark.select(
            col("item_id").cast("long"), normalized_text.alias("text")
        ).distinct()
    )
    shingle_pattern = rf"(?<!\S)(?=(\S+(?: \S+){{{shingle_words - 1}}}))"
    exploded = posexplode(regexp_extract_all("text", lit(shingle_pattern), 1))
    shingles = items.select("text").distinct()
    shingles = shingles.select(
        md5("text").alias("digest"), exploded.alias("place", "shingle")
    )
    item_counts = shingles.groupBy("shingle").agg(
        count_distinct("digest").alias("items")
    )
    weight = 1 / (1 + ln(coalesce("items", lit(1))))
    ordered_weights = sort_array(collect_list(struct("place", weight.alias("weight"))))
    weights = (
        LookupTable(materialize(item_counts.filter(col("items") > 1)), ["shingle"])
        .join_to(shingles, "left")
        .groupBy("digest")
        .agg(ordered_weights["weight"].alias("weights"))
    )
    return items.join(weights, md5("text") == col("digest")).drop("digest")


def _split_normalized_words(texts: pa.Array) -> Words:
    cleaned_texts = pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pM\pN]", " ")
    return split_words(
        utf8_bytes(pc.utf8_lower(cleaned_texts)), ALNUM_OR_NON_ASCII_MASK
    )


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    words = _split_normalized_words(texts)
    return [
        b" ".join(words.between(*bounds))
        for bounds in zip(words.first, words.first[1:])
    ]


def _contains_benchmark_item(texts: pa.Array, index: Broadcast) -> np.ndarray:
    matched_rows = [
        text_idx
        for text_idx, _ in index.value.best_windows(_split_normalized_words(texts))
    ]
    return np.isin(np.arange(len(texts)), matched_rows)


def _search_batches(batches: Batches, index: Broadcast) -> Iterator[dict]:
    items: ItemIndex = index.value
    for chunk in chunk_text_batches(batches):
        words = _split_normalized_words(chunk["text"])
        if best_matches := items.best_windows(words):
            row_idx, item_idx = np.array(list(best_matches)).T
            neg_similarity, distance, start, stop = map(
                np.array, zip(*best_matches.values())
            )
            yield {
                "key": chunk["key"].take(row_idx),
                "item_id": items.ids.take(item_idx),
                "start_word": start - words.first[row_idx],
                "n_words": stop - start,
                "bit_distance": distance.astype(np.int32),
                "similarity": -neg_similarity,
            }


class WindowFingerprints:
    """SimHash fingerprints for windows of up to ``longest`` words. ``starts`` must be ascending."""

    def __init__(self, hashes: np.ndarray, starts: np.ndarray, longest: int) -> None:
        window_idx, offsets = expand_counts(
            np.minimum(np.diff(starts, append=len(hashes)), longest)
        )
        self._covered = starts[window_idx] + offsets
        bits = np.unpackbits(hashes[self._covered].view(np.uint8)).reshape(-1, 64)
        self._votes = np.zeros((len(bits) + 1, 64), np.int32)
        np.cumsum(bits, axis=0, out=self._votes[1:])

    def between(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        offsets = np.searchsorted(self._covered, starts)
        sizes = stops - starts
        bit_counts = self._votes[offsets + sizes] - self._votes[offsets]
        return np.packbits(bit_counts > sizes[:, None] // 2).view(np.uint64)


def _build_probes(settings: DecontaminationSettings) -> tuple[np.ndarray, np.ndarray]:
    """Pair each block's mask with every bit-flip pattern within the per-block radius."""
    probes = [
        (sum(bits), sum(flipped))
        for block in range(settings.blocks)
        for bits in [[1 << bit for bit in range(block, 64, settings.blocks)]]
        for n_flips in range(settings.radius // settings.blocks + 1)
        for flipped in combinations(bits, n_flips)
    ]
    masks, flips = np.array(probes, np.uint64).T
    return masks, flips


class HammingIndex:
    """Multi-index that stores each fingerprint under all block values within the probe radius."""

    def __init__(
        self, fingerprints: np.ndarray, settings: DecontaminationSettings
    ) -> None:
        masks, flips = _build_probes(settings)
        block_values = ((fingerprints[:, None] ^ flips) & masks).ravel()
        order = np.argsort(block_values)
        self._values = block_values[order]
        self._owners = (order // len(masks)).astype(np.int32)
        self._masks = np.unique(masks)
        self._fingerprints = fingerprints
        self._radius = settings.radius

    def within_radius(self, queries: np.ndarray) -> np.ndarray:
        """Return sorted ``(distance, query index, fingerprint index)`` rows within the radius."""
        block_values = (queries[:, None] & self._masks).ravel()
        starts = np.searchsorted(self._values, block_values)
        probe_idx, offsets = expand_counts(
            np.searchsorted(self._values, block_values, side="right") - starts
        )
        query_idx = probe_idx // len(self._masks)
        fingerprint_idx = self._owners[starts[probe_idx] + offsets]
        distance = np.bitwise_count(
            queries[query_idx] ^ self._fingerprints[fingerprint_idx]
        )
        neighbors = np.column_stack([distance, query_idx, fingerprint_idx])[
            distance <= self._radius
        ]
        return np.unique(neighbors, axis=0) if len(neighbors) else neighbors


class ItemIndex:
    """Search index over benchmark items, with one Hamming index per item length."""

    def __init__(self, items: pa.Table, settings: DecontaminationSettings) -> None:
        self._settings = settings
        self._words = split_words(utf8_bytes(items["text"]))
        self._weights = items["weights"].combine_chunks()
        self.ids = items["item_id"].combine_chunks()
        hashes = self._words.hashes()
        sizes = np.diff(self._words.first)
        self._has_shingle = np.zeros(_SLOTS_PER_SHINGLE * len(hashes) + 1, bool)
        self._has_shingle[self._slots(hashes)] = True
        self._by_size = {}
        for size in np.unique(sizes).tolist():
            bucket_items = np.flatnonzero(sizes == size)
            starts = self._words.first[bucket_items]
            fingerprints = WindowFingerprints(hashes, starts, size).between(
                starts, starts + size
            )
            self._by_size[size] = bucket_items, HammingIndex(fingerprints, settings)

    def _slots(self, hashes: np.ndarray) -> np.ndarray:
        shingles = ngram_hashes(hashes, self._settings.shingle_words)
        return ((shingles >> 32) * np.uint64(len(self._has_shingle)) >> 32).view(
            np.int64
        )

    def best_windows(
        self, words: Words
    ) -> dict[tuple[int, int], tuple[float, int, int, int]]:
        """Map each matching ``(text, item)`` index pair to its best window.

        The best window is the minimum ``(-similarity, distance, start, stop)`` tuple.
        """
        best_matches = {}
        for text_idx, item_idx, distance, *window in self._candidates(words):
            current_best = best_matches.get((text_idx, item_idx), (0.0,))
            if current_best < (-1.0, distance, *window):
                continue
            similarity = self._similarity(words.between(*window), item_idx)
            if similarity >= self._settings.min_similarity:
                best_matches[text_idx, item_idx] = min(
                    current_best, (-similarity, distance, *window)
                )
        return best_matches

    def _candidates(self, words: Words) -> Iterator[list[int]]:
        """Yield ``[text, item, distance, start, stop]`` for windows within an item's radius."""
        if not self._by_size:
            return
        hashes = words.hashes()
        overlap = self._settings.shingle_words - 1
        min_shingles = min(self._by_size) - overlap
        cumulative_hits = np.cumsum(
            np.pad(self._has_shingle[self._slots(hashes)], (1, min_shingles))
        )
        # A window has enough shingle hits if this prefix score has no net decrease across it.
        prefix_score = cumulative_hits - self._settings.min_similarity * np.arange(
            len(cumulative_hits)
        )
        suffix_max = np.maximum.accumulate(prefix_score[::-1])[::-1][min_shingles:]
        candidate_starts = np.flatnonzero(
            suffix_max >= prefix_score[: len(suffix_max)] - _ROUNDING_TOLERANCE
        )

        for offset in range(0, len(candidate_starts), _WINDOW_BATCH_SIZE):
            starts = candidate_starts[offset : offset + _WINDOW_BATCH_SIZE]
            text_idx = words.text_of(starts)
            fingerprints = WindowFingerprints(hashes, starts, max(self._by_size))
            for size, (bucket_items, index) in self._by_size.items():
                stops = np.minimum(starts + size, words.first[text_idx + 1])
                is_valid_window = (stops == starts + size) | (
                    starts == words.first[text_idx]
                )
                hits = (
                    cumulative_hits[np.maximum(stops - overlap, starts)]
                    - cumulative_hits[starts]
                )
                min_hits = (
                    self._settings.min_similarity * (size - overlap)
                    - _ROUNDING_TOLERANCE
                )
                if len(rows := np.flatnonzero(is_valid_window & (hits >= min_hits))):
                    neighbors = index.within_radius(
                        fingerprints.between(starts[rows], stops[rows])
                    )
                    distance = neighbors[:, 0]
                    rows = rows[neighbors[:, 1]]
                    item_idx = bucket_items[neighbors[:, 2]]
                    columns = [
                        text_idx[rows],
                        item_idx,
                        distance,
                        starts[rows],
                        stops[rows],
                    ]
                    yield from np.column_stack(columns).tolist()

    def _similarity(self, window: list[bytes], item_idx: int) -> float:
        def build_shingles(words: list[bytes]) -> list[tuple]:
            return list(
                zip(*(words[offset:] for offset in range(self._settings.shingle_words)))
            )

        item_shingles = build_shingles(
            self._words.between(*self._words.first[item_idx : item_idx + 2])
        )
        weights = dict(
            zip(item_shingles, self._weights[item_idx].values.to_numpy().tolist())
        )

        def sum_weights(counts: Counter) -> float:
            return math.fsum(
                weights.get(shingle, 1.0) * n for shingle, n in counts.items()
            )

        item_counts = Counter(item_shingles)
        window_counts = Counter(build_shingles(window))
        return sum_weights(item_counts & window_counts) / sum_weights(
            item_counts | window_counts
        )
