from __future__ import annotations

import math
import random
import re
from collections import Counter
from itertools import product

import numpy as np
import pytest

from backtrail.llm.decontamination import (
    DecontaminationSettings,
    HammingIndex,
    drop_contaminated,
    find_contamination,
)
from backtrail.llm.queries import benchmark_contamination
from backtrail.llm.words import split_words
from backtrail.session import BROADCAST_BYTES, changed_settings
from tests.compare import assert_same_rows, rows_of
from tests.llm import corpus


def make_benchmark(spark, items: list[tuple]):
    return spark.createDataFrame(items, "item_id long, text string")


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\W_]+", (text or "").lower())


def shingles(words: list[str]) -> Counter:
    return Counter(zip(*(words[offset:] for offset in range(5))))


def fingerprint(words: list[str]) -> int:
    hashes = split_words([" ".join(words).encode()]).hashes().tolist()
    return sum(
        1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)
    )


def brute_force_matches(
    rows: list[tuple], items: list[tuple], radius: int
) -> list[tuple]:
    """Return the best match per document and benchmark item by checking every sliding window."""
    item_frequency = Counter(
        s for text in {tuple(tokenize(t)) for _, t in items} for s in shingles(text)
    )
    matches = []
    for item_id, item_words in (
        (item_id, tokenize(text)) for item_id, text in set(items)
    ):
        item_shingles = shingles(item_words)
        weights = {
            shingle: 1 / (1 + math.log(item_frequency[shingle]))
            for shingle in item_shingles
        }
        for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in rows):
            candidates = []
            for start in range(
                max(len(words) - len(item_words) + 1, 1) if item_shingles else 0
            ):
                window = words[start : start + len(item_words)]
                intersection, union = (
                    math.fsum(
                        weights.get(shingle, 1) * n for shingle, n in counts.items()
                    )
                    for counts in (
                        item_shingles & shingles(window),
                        item_shingles | shingles(window),
                    )
                )
                if intersection / union >= 0.8:
                    distance = (
                        fingerprint(window) ^ fingerprint(item_words)
                    ).bit_count()
                    candidates += [(-intersection / union, distance, start)] * (
                        distance <= radius
                    )
            for neg_similarity, distance, start in sorted(candidates)[:1]:
                matches.append(
                    (
                        doc_id,
                        item_id,
                        start,
                        min(len(item_words), len(words)),
                        distance,
                        -neg_similarity,
                    )
                )
    return matches


@pytest.fixture(scope="module")
def edited_copies() -> tuple[list[tuple], list[tuple]]:
    """Build benchmark items, some sharing a template, and documents containing randomly edited copies."""
    rng = random.Random(0)
    template = corpus.random_text(99, 12)
    items = [
        (n, template * (n % 2) + " " + corpus.random_text(n, 14 + 9 * n))
        for n in range(10)
    ]
    rows = []
    for doc_id in range(120):
        words = items[doc_id % 10][1].split()
        for _ in range(rng.randrange(3)):
            position = rng.choice([0, 1, len(words) - 1, rng.randrange(len(words))])
            words[position : position + rng.randrange(2)] = ["edit"] * rng.randrange(2)
        padding = corpus.random_text(1000 + doc_id, 12).split()
        rows.append(
            (
                doc_id,
                " ".join(padding[: doc_id % 7] + words + padding[7 : 7 + doc_id % 3]),
            )
        )
    return rows, items


@pytest.mark.parametrize("radius, blocks", [(14, 5), (3, 4)])
def test_edited_copies_match_brute_force(spark, edited_copies, radius, blocks):
    rows, items = edited_copies
    settings = DecontaminationSettings(radius=radius, blocks=blocks)
    # Lower the broadcast limit so the benchmark items are split into multiple shards.
    with changed_settings(spark, {BROADCAST_BYTES: "20000"}):
        matches = find_contamination(
            corpus.make_documents(spark, rows), make_benchmark(spark, items), settings
        )
    assert_same_rows(matches, brute_force_matches(rows, items, radius))


@pytest.mark.parametrize("limit", [20_000, 10**8])
def test_drop_contaminated_is_independent_of_shard_count(spark, edited_copies, limit):
    rows, items = edited_copies
    with changed_settings(spark, {BROADCAST_BYTES: str(limit)}):
        result = drop_contaminated(
            corpus.make_documents(spark, rows), make_benchmark(spark, items)
        )
    contaminated_ids = {match[0] for match in brute_force_matches(rows, items, 14)}
    assert_same_rows(result, [row for row in rows if row[0] not in contaminated_ids])


def test_default_radius_has_high_recall(edited_copies):
    retrieved, all_matches = (
        brute_force_matches(*edited_copies, radius) for radius in (14, 64)
    )
    assert sum(row[5] < 1 for row in all_matches) > 20 and len(retrieved) >= 0.98 * len(
        all_matches
    )


def test_sample_exact_matches_equal_injected_items(spark, sample_dir):
    def read_normalized_rows(table_name: str, id_column: str) -> list[tuple]:
        rows = corpus.read_stored_rows(sample_dir, table_name, id_column, "text")
        return [(row_id, f" {' '.join(tokenize(text))} ") for row_id, text in rows]

    pairs = product(
        read_normalized_rows("documents", "doc_id"),
        read_normalized_rows("benchmark", "item_id"),
    )
    expected = {
        (doc_id, item_id) for (doc_id, text), (item_id, item) in pairs if item in text
    }
    matches = rows_of(benchmark_contamination(spark, sample_dir))
    assert (
        len(expected) > 20 and {row[:2] for row in matches if row[5] == 1} == expected
    )


@pytest.mark.parametrize("radius, blocks", [(14, 5), (3, 4), (0, 1), (11, 3)])
def test_index_finds_all_fingerprints_within_radius(radius, blocks):
    rng = random.Random(radius)
    fingerprints = [rng.getrandbits(64) for _ in range(30)]
    queries = [
        value ^ sum(1 << bit for bit in rng.sample(range(64), radius + extra_bits))
        for value in fingerprints * 20
        for extra_bits in (0, 1)
    ]
    settings = DecontaminationSettings(radius=radius, blocks=blocks)
    index = HammingIndex(np.array(fingerprints, np.uint64), settings)
    assert index.within_radius(np.array(queries, np.uint64)).tolist() == sorted(
        [(query ^ value).bit_count(), query_idx, value_idx]
        for query_idx, query in enumerate(queries)
        for value_idx, value in enumerate(fingerprints)
        if (query ^ value).bit_count() <= radius
    )


def test_edge_case_documents_and_items(spark):
    leaked_text = " ".join(corpus.words(corpus.edge_case_rows()[0][1])[20:45])
    question = "Où est “la clé”, s’il vous plaît?"
    items = [
        (1, leaked_text),
        (1, leaked_text),
        (None, question),
        (2, None),
        (3, ""),
        (4, "two words"),
    ]
    rows = [
        *corpus.edge_case_rows(),
        (30, "… OÙ EST\nLA CLÉ -- s'il vous plaît"),
        (31, leaked_text[:60]),
    ]
    docs = corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    result = drop_contaminated(docs, make_benchmark(spark, items)).toArrow().to_pylist()
    clean_rows = [
        row
        for row in rows
        if leaked_text not in " ".join(tokenize(row[1])) and row[0] != 30
    ]
    assert len(rows) - len(clean_rows) == 6
    assert_same_rows([(row["doc_id"], row["text"]) for row in result], clean_rows)
    corpus.assert_keeps_clashing_columns(result)


def test_short_document_uses_single_truncated_window(spark):
    words = corpus.random_text(0, 40).split()
    rows = [(1, " ".join(words[:39])), (2, words[39]), (3, " ".join(words[6:]))]
    items = make_benchmark(spark, [(9, " ".join(words))])
    matches = find_contamination(
        corpus.make_documents(spark, rows).coalesce(1), items
    ).drop("bit_distance")
    assert_same_rows(matches, [(1, 9, 0, 39, 35 / 36), (3, 9, 0, 34, 30 / 36)])


def test_empty_tables(spark):
    rows = [(1, corpus.random_text(0, 20))]
    assert (
        drop_contaminated(
            corpus.make_documents(spark, rows), make_benchmark(spark, [])
        ).count()
        == 1
    )
    assert (
        find_contamination(
            corpus.make_documents(spark, []), make_benchmark(spark, rows)
        ).count()
        == 0
    )
