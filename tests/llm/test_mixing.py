from __future__ import annotations

from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import lit

from backtrail.llm.mixing import MixingRecipe, allocate_leaf_budgets, mix_sources
from backtrail.llm.queries import TRAINING_MIX, training_mix
from tests.compare import assert_same_rows, rows_of
from tests.llm import corpus

HIERARCHY_SCHEMA = "domain string, lang string, source string"
SUPPLY = [
    ("web", "en", "a", 10),
    ("web", "en", "b", 1000),
    ("web", "de", "c", 50),
    ("books", "en", "d", 150),
    ("books", None, "e", 0),
    ("junk", "en", "f", 500),
]


@pytest.mark.parametrize(
    "total, expected",
    [
        (40, {"a": 5, "b": 5, "c": 10, "d": 20}),
        # Source a's shortfall is reallocated to its sibling b, preserving language and domain shares.
        (200, {"a": 10, "b": 40, "c": 50, "d": 100}),
        # German is exhausted, so its shortfall goes to English in the same domain, not to books.
        (280, {"a": 10, "b": 80, "c": 50, "d": 140}),
        (1000, {"a": 10, "b": 790, "c": 50, "d": 150}),
        (9999, {"a": 10, "b": 1000, "c": 50, "d": 150}),
    ],
)
def test_shortfall_is_reallocated_to_siblings_first(spark, total, expected):
    supply = spark.createDataFrame(SUPPLY, f"{HIERARCHY_SCHEMA}, n_tokens long")
    recipe = MixingRecipe({"domain": {"junk": 0}}, total_tokens=total, max_epochs=1)
    assert (
        dict(rows_of(allocate_leaf_budgets(supply, recipe).select("source", "budget")))
        == expected
    )


def test_each_leaf_samples_shortest_prefix_meeting_its_budget(spark, as_if_huge):
    sources = {0: "rare", 1: "rare", 2: None}
    rows = [
        (n, "w " * (n % 9), "web", "en", sources.get(n % 20, "hot")) for n in range(600)
    ]
    docs = corpus.make_documents(spark, rows, HIERARCHY_SCHEMA)
    recipe = MixingRecipe(
        {"source": {"hot": 3, "rare": 2}}, total_tokens=1500, max_epochs=3, seed=7
    )
    columns = ("source", "epoch", "draw", "doc_id", "n_tokens")
    candidates = rows_of(
        mix_sources(docs, replace(recipe, total_tokens=10**9)).select(*columns)
    )
    assert Counter(row[3] for row in candidates) == {n: 3 for n in range(600) if n % 9}

    expected, remaining_budget = [], {"hot": 750, "rare": 500, None: 250}
    for row in sorted(candidates, key=lambda row: row[1:3]):
        expected += [row] * (remaining_budget[row[0]] > 0)
        remaining_budget[row[0]] -= row[4]
    assert {row[1] for row in expected} == {0, 1, 2}
    assert_same_rows(
        mix_sources(docs.repartition(3), recipe).select(*columns), expected
    )


def test_different_seeds_sample_different_documents(spark):
    docs = corpus.make_documents(
        spark, [(n, None, "web", "en", "a") for n in range(100)], HIERARCHY_SCHEMA
    )
    mixes = (
        mix_sources(docs, MixingRecipe(corpus_share=0.3, seed=seed), lit(5))
        for seed in (1, 2)
    )
    first_ids, second_ids = (set(rows_of(mix.select("doc_id"))) for mix in mixes)
    assert len(first_ids) == len(second_ids) == 30 and first_ids != second_ids


def test_sample_mix_matches_domain_weights(spark, large_sample_dir):
    tokens_by_domain = dict(
        rows_of(training_mix(spark, large_sample_dir).groupBy("domain").sum("n_tokens"))
    )
    texts = corpus.read_stored_rows(large_sample_dir, "documents", "text")
    budget = TRAINING_MIX.corpus_share * sum(
        len(corpus.words(text)) for (text,) in texts
    )
    for domain, percent in TRAINING_MIX.weights["domain"].items():
        assert tokens_by_domain[domain] == pytest.approx(
            budget * percent / 100, rel=0.03
        )


def test_full_epoch_returns_all_non_blank_edge_case_rows(spark):
    docs = corpus.make_documents(
        spark,
        [(*row, None, None, None) for row in corpus.edge_case_rows()],
        HIERARCHY_SCHEMA,
    )
    docs = corpus.with_clashing_columns(docs).withColumns(
        {"EPOCH": lit("x"), "draw": lit("x")}
    )
    result = mix_sources(docs, MixingRecipe(max_epochs=1)).toArrow().to_pylist()
    non_blank_rows = [row for row in corpus.edge_case_rows() if corpus.words(row[1])]
    assert_same_rows([(row["doc_id"], row["text"]) for row in result], non_blank_rows)
    assert {row["epoch"] for row in result} == {0}
    corpus.assert_keeps_clashing_columns(result)


def test_empty_table(spark):
    assert (
        mix_sources(
            corpus.make_documents(spark, [], HIERARCHY_SCHEMA), MixingRecipe()
        ).count()
        == 0
    )


@pytest.mark.parametrize(
    "settings",
    [{"weights": {"site": {}}}, {"weights": {"lang": {"en": -1}}}, {"max_epochs": 0}],
)
def test_rejects_invalid_recipes(settings):
    with pytest.raises(ValueError):
        MixingRecipe(**settings)
