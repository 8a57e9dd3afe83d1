"""Cross-document substring deduplication using relative Lempel-Ziv parsing.

Documents are split into blocks, and every block is indexed as a reference for later documents.

1. The *seed* of a window is its minimizer: the minimum hash of its shorter word n-grams. Equal
   windows have equal seeds, and adjacent windows usually share one, so the index needs one entry
   per *seed run* of about four windows. It maps each seed to its first run in the corpus.
2. Each block is parsed greedily, word by word, against the references its seeds point to. Factors
   (matches) at least one window long are duplicate spans.
3. At factor boundaries, a window can share a seed with the reference without matching it. These
   few unmatched windows are compared with each other across the corpus.

No duplicate is missed: its first occurrence is either in its seed's first run, where step 2 finds
it, or in a later run where it matches no reference and is passed on to step 3.

To handle skew, very common passages are aggregated map-side, and every join on them shuffles both
sides so that adaptive query execution can split the large partitions.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    count_distinct,
    flatten,
    inline,
    sort_array,
    split,
    struct,
    transform,
    when,
)
from xxhash import xxh3_128_digest

from backtrail.functions.time import floor_divide
from backtrail.llm.batches import (
    Batches,
    map_batches,
    chunk_text_batches,
    text_udf,
    utf8_bytes,
)
from backtrail.llm.documents import join_results, sanitized_text, keyed_texts
from backtrail.llm.words import expand_counts, ngram_hashes, split_words
from backtrail.operators.sieve import bloom_filter
from backtrail.session import materialize

# Each run is packed into one integer to keep the index small: start * _SEED_RUN_BASE + length.
_SEED_RUN_BASE = 1 << 16
# No word matches this separator, so a factor cannot span two passages.
_PASSAGE_SEPARATOR = " \n "
_SPANS_TYPE = "array<struct<start int, stop int>>"
_PARSED_SCHEMA = f"""
    key struct<doc_id long, text_hash long>,
    factors {_SPANS_TYPE},
    unexplained array<struct<digest binary, start int>>
"""
_REWRITTEN_TYPE = (
    f"struct<text string, n_words long, n_removed long, removed_spans {_SPANS_TYPE}>"
)


@dataclass(frozen=True)
class SubstringSettings:
    """Deduplication settings. ``block_words``, the parsing block size, never affects results."""

    window_words: int = 13
    block_words: int = 128

    def __post_init__(self) -> None:
        if self.window_words < 1 or not 0 < self.block_words < _SEED_RUN_BASE:
            raise ValueError(
                f"sizes must be positive, and blocks below {_SEED_RUN_BASE}: {self}"
            )

    @property
    def seed_words(self) -> int:
        return (self.window_words + 1) // 2


def remove_duplicate_passages(
    docs: DataFrame, settings: SubstringSettings = SubstringSettings()
) -> DataFrame:
    """Remove every word window that also occurs in a document with a smaller id.

    Words are split on whitespace and compared exactly, always against the original input.
    ``text`` is rewritten, preserving whitespace outside the removed spans. Adds ``n_words``,
    ``n_removed`` and ``removed_spans`` (half-open ranges of word indices).

    Duplicates within a document, or among rows with the same id, are kept. Rows with a null id are
    neither deduplicated nor used as references. A null text stays null and has zero words.
    """
    texts = (
        keyed_texts(docs).filter(col("key.doc_id").isNotNull()).select("key.*", "text")
    )
    parsed = materialize(
        _parse_blocks(texts, _find_references(texts, settings), settings)
    )
    spans = parsed.select("key", inline("factors")).union(
        _find_boundary_spans(parsed, settings)
    )
    removals = spans.groupBy("key").agg(
        collect_list(struct("start", "stop")).alias("removed_spans")
    )
    rewritten = text_udf(docs.sparkSession, _remove_spans, _REWRITTEN_TYPE)(
        sanitized_text(), "removed_spans"
    )
    return join_results(docs, removals).withColumns(
        {
            "text": when(col("text").isNotNull(), rewritten["text"]),
            **{
                name: rewritten[name]
                for name in ("n_words", "n_removed", "removed_spans")
            },
        }
    )


def _find_references(texts: DataFrame, settings: SubstringSettings) -> DataFrame:
    """Return the candidate windows and reference word range per (block, reference block) pair."""
    seed_runs = map_batches(
        texts.select("doc_id", "text"),
        partial(_find_seed_runs, settings=settings),
        "seed long, doc_id long, stretch long",
    )
    location = struct("doc_id", "stretch")
    seed_index = materialize(
        seed_runs.groupBy("seed")
        .agg(F.min(location).alias("first"), F.max("doc_id").alias("last_id"))
        .filter(col("first.doc_id") < col("last_id"))
        .select("seed", "first")
    )
    # Rehashing the texts is cheaper than materializing every seed run.
    shared_runs = bloom_filter(
        seed_runs, ["seed"], seed_index.select("seed"), seed_index.count()
    )

    def locate_runs(run_col: str) -> tuple[Column, Column, Column]:
        """Return a run's block index and min/max aggregates of the window offsets in that block."""
        start = floor_divide(col(run_col), _SEED_RUN_BASE)
        offset = start % settings.block_words
        bounds = F.min(offset), F.max(offset + col(run_col) % _SEED_RUN_BASE)
        return floor_divide(start, settings.block_words), *(
            bound.cast("int") for bound in bounds
        )

    (block, *candidate_range), (reference_block, start, stop) = locate_runs(
        "stretch"
    ), locate_runs("first.stretch")
    return materialize(
        shared_runs.join(seed_index.hint("merge"), "seed")
        .filter(location != col("first"))
        .groupBy(
            "doc_id",
            block.alias("block"),
            col("first.doc_id").alias("reference_id"),
            reference_block.alias("reference_block"),
        )
        .agg(
            array(*candidate_range).alias("suspects"),
            start.alias("start"),
            (stop + settings.window_words - 1).alias("stop"),
        )
    )


def _find_seed_runs(batches: Batches, settings: SubstringSettings) -> Iterator[dict]:
    """Yield runs of consecutive windows that share a seed and start in the same block."""
    for chunk in chunk_text_batches(batches):
        words = split_words(utf8_bytes(chunk["text"]))
        hashes = ngram_hashes(words.hashes(), settings.seed_words).view(np.int64)
        seeds = hashes.copy()
        for shift in range(1, settings.window_words - settings.seed_words + 1):
            np.minimum(seeds[:-shift], hashes[shift:], out=seeds[:-shift])

        word_counts = np.diff(words.first)
        word_idx = np.arange(len(seeds)) - np.repeat(words.first[:-1], word_counts)
        is_window = word_idx + settings.window_words <= np.repeat(
            word_counts, word_counts
        )
        positions = np.flatnonzero(is_window)
        word_idx = word_idx[is_window]
        seeds = seeds[is_window]
        is_run_start = word_idx % settings.block_words == 0
        is_run_start[1:] |= seeds[1:] != seeds[:-1]
        run_starts = np.flatnonzero(is_run_start)
        yield {
            "seed": seeds[run_starts],
            "doc_id": chunk["doc_id"].to_numpy()[words.text_of(positions[run_starts])],
            "stretch": word_idx[run_starts] * _SEED_RUN_BASE
            + np.diff(run_starts, append=len(seeds)),
        }


def _parse_blocks(
    texts: DataFrame, references: DataFrame, settings: SubstringSettings
) -> DataFrame:
    """Join each candidate block to its reference passages from earlier documents and parse it."""
    passage_keys = ["reference_id", "reference_block", "start", "stop"]
    is_earlier = col("reference_id") < col("doc_id")
    passage_ranges = references.filter(is_earlier).select(*passage_keys).distinct()
    block_keys = references.select("doc_id", "block").union(
        passage_ranges.select(*passage_keys[:2])
    )
    blocks = _fetch_blocks(texts, block_keys, settings)

    def extract_passage(version: Column) -> Column:
        words = split(version["words"], " ")
        return array_join(
            F.slice(words, col("start") + 1, col("stop") - col("start")), " "
        )

    passages = passage_ranges.join(
        blocks.toDF(*passage_keys[:2], "versions").hint("merge"), passage_keys[:2]
    ).select(
        *passage_keys,
        concat_ws(_PASSAGE_SEPARATOR, transform("versions", extract_passage)).alias(
            "words"
        ),
    )
    earlier_words = collect_list(when(is_earlier, col("words")))
    targets = (
        references.join(passages, passage_keys, "left")
        .groupBy("doc_id", "block")
        .agg(
            flatten(sort_array(collect_list("suspects"))).alias("suspects"),
            concat_ws(_PASSAGE_SEPARATOR, earlier_words).alias("sources"),
        )
        .join(blocks.hint("merge"), ["doc_id", "block"])
        .select("doc_id", "block", "suspects", "sources", inline("versions"))
    )
    return map_batches(
        targets, partial(_parse_batches, settings=settings), _PARSED_SCHEMA
    )


def _fetch_blocks(
    texts: DataFrame, block_keys: DataFrame, settings: SubstringSettings
) -> DataFrame:
    """Return the words of the requested blocks, with one version per distinct text of an id.

    Blocks are split and Bloom-filtered map-side, so a few extra ones may be returned. The result is
    not materialized, which lets both downstream joins reuse the same shuffle.
    """
    block_keys = materialize(block_keys.distinct())
    n_documents, n_blocks = block_keys.agg(count_distinct("doc_id"), count("*")).first()
    blocks = map_batches(
        bloom_filter(texts, ["doc_id"], block_keys.select("doc_id"), n_documents),
        partial(_split_into_blocks, settings=settings),
        "doc_id long, text_hash long, block long, words string",
    )
    versions = collect_set(struct("text_hash", "words")).alias("versions")
    return (
        bloom_filter(blocks, block_keys.columns, block_keys, n_blocks)
        .groupBy("doc_id", "block")
        .agg(versions)
    )


def _split_into_blocks(batches: Batches, settings: SubstringSettings) -> Iterator[dict]:
    """Split texts into overlapping blocks, each covering every window that starts in it."""
    step = settings.block_words
    length = settings.block_words + settings.window_words - 1
    for chunk in chunk_text_batches(batches):
        block_texts, block_counts = [], []
        for text in utf8_bytes(chunk["text"]):
            words = text.split()
            starts = range(0, len(words) - settings.window_words + 1, step)
            block_texts += [
                b" ".join(words[start : start + length]) for start in starts
            ]
            block_counts.append(len(starts))
        row_idx, block_idx = expand_counts(np.array(block_counts, np.int64))
        yield {
            "doc_id": chunk["doc_id"].take(row_idx),
            "text_hash": chunk["text_hash"].take(row_idx),
            "block": block_idx,
            "words": block_texts,
        }


def _parse_batches(batches: Batches, settings: SubstringSettings) -> Iterator[dict]:
    """Yield each block's factors and the digests of candidate windows that no factor covers."""
    for batch in batches:
        block_offsets = (batch["block"].to_numpy() * settings.block_words).tolist()
        candidate_ranges = batch["suspects"].to_numpy(zero_copy_only=False)
        texts = map(utf8_bytes, (batch["words"], batch["sources"]))
        spans, digests = [], []
        for offset, ranges, words, reference in zip(
            block_offsets, candidate_ranges, *texts
        ):
            ranges = ranges.reshape(-1, 2).tolist()
            factors, unmatched = factorize(
                words, reference, ranges, settings.window_words
            )
            spans.append([(offset + start, offset + stop) for start, stop in factors])
            digests.append(
                [(xxh3_128_digest(text), offset + pos) for pos, text in unmatched]
            )
        key = batch.select(["doc_id", "text_hash"]).to_struct_array()
        yield {"key": key, "factors": spans, "unexplained": digests}


def factorize(
    words: bytes,
    reference: bytes,
    candidate_ranges: Iterable[tuple[int, int]],
    window: int,
) -> tuple[list[tuple[int, int]], list[tuple[int, bytes]]]:
    """Greedily parse space-separated words into ``(start, stop)`` factors and unmatched windows.

    A factor is the longest match in the reference, at least ``window`` words long, from a start in
    the sorted ``candidate_ranges``. Standard LZ parsing resumes after a factor and would miss a
    match that crosses its end, so this parser resumes at the first window that crosses it.
    """
    text = b" %b " % words
    reference = b" %b " % reference
    spaces = np.flatnonzero(np.frombuffer(text, np.uint8) == ord(" ")).tolist()
    factors, unmatched, start = [], [], 0
    for range_start, range_stop in candidate_ranges:
        start = max(start, range_start)
        while start < min(range_stop, len(spaces) - window):
            window_text = text[spaces[start] : spaces[start + window] + 1]
            if window_text in reference:
                end = spaces[start] + _longest_match(
                    text[spaces[start] :], reference, len(window_text)
                )
                factors.append((start, bisect_left(spaces, end) - 1))
                start = factors[-1][1] - window
            else:
                unmatched.append((start, window_text))
            start += 1
    return factors, unmatched


def _longest_match(text: bytes, reference: bytes, length: int) -> int:
    """Extend a known match ``length`` to that of the longest ``text`` prefix in ``reference``."""
    while length < len(text) and (pos := reference.find(text[: length + 1])) >= 0:
        candidate = reference[pos : pos + len(text)]
        diff_bits = int.from_bytes(candidate, "big") ^ int.from_bytes(
            text[: len(candidate)], "big"
        )
        length = len(candidate) - (diff_bits.bit_length() + 7) // 8
    return length


def _find_boundary_spans(parsed: DataFrame, settings: SubstringSettings) -> DataFrame:
    """Find unmatched windows that share a 128-bit digest with one from an earlier document."""
    windows = parsed.select("key", inline("unexplained"))
    duplicate_digests = (
        windows.groupBy("digest")
        .agg(
            F.min("key.doc_id").alias("first_id"), F.max("key.doc_id").alias("last_id")
        )
        .filter(col("first_id") < col("last_id"))
        .drop("last_id")
    )
    return (
        windows.join(materialize(duplicate_digests).hint("merge"), "digest")
        .filter(col("first_id") < col("key.doc_id"))
        .select("key", "start", (col("start") + settings.window_words).alias("stop"))
    )


def _remove_spans(texts: pa.Array, found: pa.Array) -> list[tuple]:
    results = []
    for text, spans in zip(utf8_bytes(texts), found.to_pylist()):
        if not spans:
            results.append((text, len(text.split()), 0, []))
            continue
        offsets = np.append(split_words([text]).starts - 1, len(text))
        merged = _merge_spans(sorted((span["start"], span["stop"]) for span in spans))
        bounds = [0, *offsets[np.ravel(merged)], len(text)]
        deduped_text = b"".join(
            text[begin:end] for begin, end in zip(bounds[::2], bounds[1::2])
        )
        n_removed = sum(stop - start for start, stop in merged)
        results.append((deduped_text, len(offsets) - 1, n_removed, merged))
    return results


def _merge_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    merged = spans[:1]
    for start, stop in spans[1:]:
        if start > merged[-1][1]:
            merged.append((start, stop))
        elif stop > merged[-1][1]:
            merged[-1] = (merged[-1][0], stop)
    return merged
