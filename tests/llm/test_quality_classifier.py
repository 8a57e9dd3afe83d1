from __future__ import annotations

import random
import zlib

import numpy as np
import pytest
from pyspark.sql.functions import lit

from backtrail.llm import attention
from backtrail.llm.passages import Bags, to_bags
from backtrail.llm.quality_classifier import (
    QualityModel,
    TrainingSettings,
    train_quality_model,
)
from backtrail.llm.queries import quality_scores
from tests.compare import assert_same_rows, rows_of
from tests.llm import corpus

FAST_TRAINING_SETTINGS = TrainingSettings(steps=15)


def make_labels(spark, rows: list[tuple]):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_per_class_recall_on_held_out_documents(spark, large_sample_dir):
    true_labels = dict(
        corpus.read_stored_rows(large_sample_dir, "labels", "doc_id", "quality")
    )
    scored = rows_of(quality_scores(spark, large_sample_dir))
    for doc_id, held_out, score, predicted in scored:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    for label, min_recall in ((0, 0.93), (1, 0.99)):
        predictions = [
            row[3] for row in scored if row[1] and true_labels.get(row[0]) == label
        ]
        assert predictions.count(label) >= min_recall * len(predictions) > 50


def test_attention_identifies_low_quality_passage():
    """The synthetic low-quality passage differs only in its words; its shape features match the rest."""
    rng, texts, bad_indices = random.Random(0), [], []
    for doc_id in range(500):
        passages = [
            corpus.random_text(10 * doc_id + i, 16, vocabulary=300) for i in range(8)
        ]
        bad_indices.append(rng.randrange(8) if doc_id % 2 else None)
        if doc_id % 2:
            passages[bad_indices[-1]] = "tonsa delia rolta " + corpus.random_text(
                doc_id, 13, vocabulary=300
            )
        texts.append(" ".join(passages).encode())
    bags = to_bags(texts, 16).split()
    targets = np.array([idx is None for idx in bad_indices], float)
    np_rng = np.random.default_rng(0)
    initial_weights = attention.init_weights(bags[0].shapes.shape[1], np_rng)
    weights = attention.fit(initial_weights, bags[:400], targets[:400], 300, np_rng)
    output = attention.forward(weights, Bags.join(bags[400:]))
    assert ((output.scores > 0.5) == targets[400:]).mean() > 0.97
    assert (
        output.attention.reshape(-1, 8).argmax(axis=1)[1::2] == bad_indices[401::2]
    ).mean() > 0.95


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    targets = np.array([1.0, 0.0, 0.5])
    bags = to_bags([corpus.random_text(1, 30).encode(), b"", b"A B!! " * 9], 8)
    weights = attention.init_weights(bags.shapes.shape[1], rng)
    weights = {
        name: rng.normal(0, 0.5, values.shape) for name, values in weights.items()
    }

    def compute_loss(overrides):
        scores = attention.forward({**weights, **overrides}, bags).scores
        return -np.mean(targets * np.log(scores) + (1 - targets) * np.log(1 - scores))

    for name, gradient in attention.compute_gradients(weights, bags, targets).items():
        step = rng.normal(0, 1e-6, gradient.shape)
        loss_delta = compute_loss({name: weights[name] + step}) - compute_loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4)


def test_score_depends_only_on_document_text(spark, out):
    docs = corpus.with_clashing_columns(
        corpus.make_documents(spark, corpus.edge_case_rows())
    )
    edge_case_labels = make_labels(
        spark, [(1, 1), (1, 0), (2, 0), (None, 1), (7, 1), (8, None), (99, 0)]
    )
    train_quality_model(docs, edge_case_labels, FAST_TRAINING_SETTINGS).save(spark, out)
    model = QualityModel.load(spark, out)
    scored = (
        model.score(docs.coalesce(1).withColumn("score", lit("x")))
        .toArrow()
        .to_pylist()
    )
    per_doc_bags = (
        to_bags([(text or "").encode()], 64) for _, text in corpus.edge_case_rows()
    )
    expected = [
        attention.forward(model.weights, bags).scores[0] for bags in per_doc_bags
    ]
    assert [row["score"] for row in scored] == pytest.approx(expected)
    assert len(set(expected)) > 5
    corpus.assert_keeps_clashing_columns(scored)


def test_bounded_training_sample_is_independent_of_partitioning(spark):
    docs = corpus.make_documents(
        spark, [(n, corpus.random_text(n, 20)) for n in range(60)]
    )
    labels = make_labels(spark, [(n, n % 2) for n in range(60)])
    baseline, repartitioned, larger_sample = (
        train_quality_model(df, labels, TrainingSettings(30, limit, steps=5)).weights[
            "output"
        ]
        for df, limit in ((docs, 1000), (docs.repartition(3), 1000), (docs, 2000))
    )
    assert np.array_equal(baseline, repartitioned) and not np.array_equal(
        baseline, larger_sample
    )


def test_scores_default_to_one_half_without_labels(spark):
    docs = corpus.make_documents(spark, [(1, "some text"), (2, None)])
    model = train_quality_model(docs, make_labels(spark, []), FAST_TRAINING_SETTINGS)
    assert_same_rows(model.score(docs).select("score"), [(0.5,), (0.5,)])
    assert rows_of(model.score(corpus.make_documents(spark, []))) == []
