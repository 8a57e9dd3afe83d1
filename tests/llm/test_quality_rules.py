from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest
from pyspark.sql.functions import avg, col, lit

from backtrail.llm.quality_rules import (
    QualityRules,
    QualitySettings,
    Rule,
    binomial_cdf,
)
from backtrail.llm.queries import quality_verdicts
from tests.compare import assert_same_rows, rows_of
from tests.llm import corpus

BASE_METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def make_labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def compute_base_metrics(text: str | None) -> tuple:
    words = corpus.words(text)
    lines = [line for line in (text or "").split("\n") if corpus.words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + k
            for i, trigram in enumerate(trigrams)
            if counts[trigram] > 1
            for k in range(3)
        }
    )
    n_symbols = len(re.findall(r"[#*$%&|<>]", text or ""))
    failed = len(words) < 50 or 100 * n_repeat_words > 50 * len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def exact_cdf(successes: int, trials: int) -> float:
    """Compute the binomial CDF for p = 0.05, using integer arithmetic until the final division."""
    return (
        sum(math.comb(trials, k) * 19 ** (trials - k) for k in range(successes + 1))
        / 20**trials
    )


def test_sample_metrics_match_python_reference(spark, sample_dir):
    rows = corpus.read_stored_rows(sample_dir, "documents", "doc_id", "text")
    expected = [(doc_id, *compute_base_metrics(text)) for doc_id, text in rows]
    assert_same_rows(
        quality_verdicts(spark, sample_dir).select("doc_id", *BASE_METRIC_COLUMNS),
        expected,
    )


def test_edge_cases_use_only_base_rules_without_usable_labels(spark, as_if_huge):
    rows = corpus.edge_case_rows() + [
        (n, corpus.random_text(n, n - 19, n // 15, 2)) for n in range(20, 120)
    ]
    docs = corpus.make_documents(spark, rows).withColumn(
        "lang", lit(None).cast("string")
    )
    edge_case_labels = make_labels(
        spark, [(1, 1), (1, 0), (None, 1), (7, None), (9, 5), (999, 1)]
    )
    rules = QualityRules(corpus.with_clashing_columns(docs), edge_case_labels)
    expected = [(doc_id, *compute_base_metrics(text)) for doc_id, text in rows]
    assert_same_rows(rules.verdicts().select("doc_id", *BASE_METRIC_COLUMNS), expected)
    result = rules.kept().toArrow().to_pylist()
    passing_rows = [row for row in rows if not compute_base_metrics(row[1])[-1]]
    assert_same_rows([(row["doc_id"], row["text"]) for row in result], passing_rows)
    assert rules.cutoffs().count() == 0
    corpus.assert_keeps_clashing_columns(result)


def test_cutoffs_generalize_to_held_out_labels(spark, large_sample_dir):
    docs = spark.read.parquet(f"{large_sample_dir}/documents.parquet")
    labels = spark.read.parquet(f"{large_sample_dir}/labels.parquet")
    verdicts = (
        QualityRules(docs, labels.filter("doc_id % 3 > 0"))
        .verdicts()
        .filter("not base_failed")
    )
    held_out = verdicts.join(labels.filter("doc_id % 3 = 0"), "doc_id").join(
        docs, "doc_id"
    )
    pass_rates = rows_of(
        held_out.groupBy("lang", "quality").agg(avg(col("kept").cast("int")))
    )
    assert len(pass_rates) == 8
    assert all(
        rate > 0.97 if quality else rate < 0.05 for _, quality, rate in pass_rates
    )


def test_each_stratum_gets_strictest_cutoff_within_false_rejection_bound(spark):
    """Bad documents far outnumber and overlap the good, so only the false rejection bound limits the cutoff."""
    rng = random.Random(0)
    rows = []
    labels = []
    good_ratios = {"prose": [], None: []}
    for doc_id in range(6000):
        lang = [None, "prose"][doc_id % 2]
        is_good = doc_id < 600
        n_symbols = int(rng.expovariate(1 / (3 if lang else 12)))
        rows.append(
            (doc_id, corpus.random_text(doc_id % 7, 100) + "#" * n_symbols, lang)
        )
        labels.append((doc_id, int(is_good)))
        good_ratios[lang] += [n_symbols / 100] * is_good
    settings = QualitySettings(
        rules=(Rule("symbols", "n_symbols", "n_words", 2.003, 0.0101),)
    )
    docs = corpus.make_documents(spark, rows, "lang string")
    selected_cutoffs = (
        QualityRules(docs, make_labels(spark, labels), settings).cutoffs().collect()
    )
    assert len(selected_cutoffs) == 2
    for row in selected_cutoffs:
        ratios = good_ratios[row.stratum.lang]
        cutoff_grid = [2.003 * (0.0101 / 2.003) ** (level / 40) for level in range(41)]
        rejected_counts = [
            sum(ratio > cutoff for ratio in ratios) for cutoff in cutoff_grid
        ]
        max_rejected = max(
            count for count in rejected_counts if exact_cdf(count, 300) <= 0.05 / 2
        )
        assert (
            row.good_rejected
            == sum(ratio > row.symbols for ratio in ratios)
            == max_rejected
            > 0
        )


def test_labeled_and_unlabeled_rows_use_their_own_stratum_cutoffs(spark):
    noisy_text = corpus.random_text(0, 80).replace(" ", "### ")
    rows = [(n, corpus.random_text(n, 60), "en") for n in range(2, 200)]
    cross_strata_rows = [
        (n, noisy_text, lang) for n in (0, 1) for lang in ("en", "uncalibrated")
    ]
    docs = corpus.make_documents(spark, rows + cross_strata_rows, "lang string")
    rules = QualityRules(
        docs, make_labels(spark, [(0, 0), *((n, 1) for n in range(2, 150))])
    )
    expected = rows + cross_strata_rows[1::2]
    assert_same_rows(rules.kept(), expected)
    assert_same_rows(
        rules.verdicts().filter("kept").select("doc_id"), [row[:1] for row in expected]
    )


def test_binomial_cdf_matches_exact_values(spark):
    cases = [(0, 0), (0, 90), (3, 300), (20, 20), (400, 20_000), (950, 20_000)]
    df = spark.createDataFrame(cases, "successes long, trials long")
    cdf_rows = rows_of(df.select(binomial_cdf(col("successes"), col("trials"), 0.05)))
    expected = [exact_cdf(*case) for case in cases]
    assert [cdf for (cdf,) in cdf_rows] == pytest.approx(expected, rel=1e-9, abs=0)


def test_binomial_cdf_handles_billions_of_trials(spark):
    """By symmetry, P(X <= k) is exactly 0.5 for 2k + 1 trials with p = 0.5."""
    k = 10**9
    df = spark.createDataFrame([(0,), (k,)], "successes long")
    cdf_rows = rows_of(df.select(binomial_cdf(col("successes"), lit(2 * k + 1), 0.5)))
    assert [cdf for (cdf,) in cdf_rows] == pytest.approx([0, 0.5], rel=1e-7)


def test_empty_tables(spark):
    rules = QualityRules(
        corpus.make_documents(spark, [], "lang string"), make_labels(spark, [])
    )
    assert rules.verdicts().count() == rules.kept().count() == 0
