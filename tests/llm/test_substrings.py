from __future__ import annotations

import random

import pytest

from backtrail.llm.queries import REPEATED_PASSAGES_SQL, repeated_passages
from backtrail.llm.substrings import (
    SubstringSettings,
    factorize,
    remove_duplicate_passages,
)
from tests.compare import assert_same_rows, rows_of
from tests.llm import corpus


def brute_force_dedup(rows: list[tuple], window_size: int) -> list[tuple]:
    def iter_windows(words):
        return enumerate(zip(*(words[offset:] for offset in range(window_size))))

    min_id_by_window = {}
    for doc_id, text in sorted(
        (row for row in rows if row[0] is not None), key=lambda r: r[0]
    ):
        for _, window in iter_windows(corpus.words(text)):
            min_id_by_window.setdefault(window, doc_id)
    results = []
    for doc_id, text in rows:
        words, removed_positions = corpus.words(text), set()
        for start, window in iter_windows(words):
            if doc_id is not None and min_id_by_window[window] < doc_id:
                removed_positions.update(range(start, start + window_size))
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        results.append(
            (doc_id, len(words), len(removed_positions), remaining_words, text is None)
        )
    return results


def normalize_result(result: list[dict]) -> list[tuple]:
    return [
        (
            r["doc_id"],
            r["n_words"],
            r["n_removed"],
            corpus.words(r["text"]),
            r["text"] is None,
        )
        for r in result
    ]


def test_sample_matches_sql(spark, sample_dir):
    rows = corpus.read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = corpus.run_sql(REPEATED_PASSAGES_SQL, rows)
    assert sum(expected["n_removed"].to_pylist()) > 10_000
    assert_same_rows(repeated_passages(spark, sample_dir), expected)


@pytest.mark.parametrize(
    "window, block, vocabulary", [(13, 128, 2), (5, 7, 6), (1, 3, 3000)]
)
def test_random_texts_with_frequent_overlaps_match_brute_force(
    spark, window, block, vocabulary
):
    rng = random.Random(window)
    texts = (
        corpus.random_text(n, rng.randrange(1, 300), vocabulary) for n in range(40)
    )
    rows = list(zip([0, 0, 2, 2, 4, 4, 6, 6, *range(8, 40)], texts))
    settings = SubstringSettings(window, block)
    result = remove_duplicate_passages(corpus.make_documents(spark, rows), settings)
    expected = brute_force_dedup(rows, window)
    assert 0 < sum(row[2] for row in expected) < sum(row[1] for row in expected)
    assert_same_rows(normalize_result(result.toArrow().to_pylist()), expected)


def test_edge_cases_and_skewed_passage_match_brute_force(spark, as_if_huge):
    hot_passage = corpus.random_text(6, 60)
    rows = corpus.edge_case_rows() + [
        (n, f"{corpus.random_text(n, 9)} {hot_passage} end{n}") for n in range(100, 400)
    ]
    rows += [(500, "la " * 500), (501, "la " * 12), (502, "la " * 13)]
    docs = corpus.with_clashing_columns(corpus.make_documents(spark, rows))
    result = remove_duplicate_passages(docs).toArrow().to_pylist()
    assert_same_rows(normalize_result(result), brute_force_dedup(rows, 13))
    corpus.assert_keeps_clashing_columns(result)


def test_merges_overlapping_spans_and_preserves_remaining_whitespace(spark):
    rows = [(1, "a b c"), (2, "b c d"), (3, " x\ny  a b\tc d\n\nz a b")]
    result = remove_duplicate_passages(
        corpus.make_documents(spark, rows), SubstringSettings(3)
    )
    assert rows_of(result.filter("doc_id = 3").select("text", "removed_spans")) == [
        (" x\ny  z a b", [{"start": 2, "stop": 6}])
    ]


def test_invalid_utf8_is_decoded_as_replacement_characters(spark):
    # The text is deliberately malformed: the byte 0xFF is never valid in UTF-8.
    docs = spark.sql(
        "SELECT id AS doc_id, CAST(X'6120FF' AS string) AS text FROM range(2)"
    )
    result = remove_duplicate_passages(docs, SubstringSettings(2))
    assert_same_rows(result.select("doc_id", "text"), [(0, "a \ufffd"), (1, "")])


def test_finds_match_spanning_factor_boundary():
    reference = b"a b c \n a b c d ee \n c d e \n xx a b"
    factors, unmatched = factorize(
        b"x a b c d e y", reference, [(0, 2), (1, 9)], window=3
    )
    assert factors == [(1, 5), (3, 6)] and unmatched == [
        (0, b" x a b "),
        (4, b" d e y "),
    ]


def test_empty_table(spark):
    assert remove_duplicate_passages(corpus.make_documents(spark, [])).count() == 0
