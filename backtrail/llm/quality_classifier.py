"""Document quality classifier that uses attention pooling over all passages.

Labels are only available per document, but a single bad passage can make a document low quality.
The network in :mod:`backtrail.llm.attention` learns passage weights from document-level labels.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, lit, octet_length, xxhash64

from backtrail.llm import attention
from backtrail.llm.batches import chunk_text_batches, text_udf, utf8_bytes
from backtrail.llm.documents import sanitized_text
from backtrail.llm.passages import to_bags
from backtrail.session import materialize
from backtrail.sinks.files import read_json, write_json
from backtrail.sources.tables import require_columns


@dataclass(frozen=True)
class TrainingSettings:
    """Settings for single-process training on a seeded sample of whole labelled documents.

    The sample is capped at ``max_documents`` documents and ``max_bytes`` of text in total.
    """

    max_documents: int = 10_000
    max_bytes: int = 64 << 20
    passage_words: int = 64
    steps: int = 600
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.max_documents, self.max_bytes, self.passage_words, self.steps) < 1:
            raise ValueError(f"all sizes must be positive: {self}")


@dataclass(frozen=True)
class QualityModel:
    passage_words: int
    weights: attention.Weights

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column: the probability of label 1, based only on the full text.

        Null and empty texts are scored as a single empty passage.
        """
        require_columns(docs, ("text",))
        spark = docs.sparkSession
        score_batch = partial(_score_texts, model=spark.sparkContext.broadcast(self))
        return docs.withColumn(
            "score", text_udf(spark, score_batch, "double")(sanitized_text())
        )

    def save(self, spark: SparkSession, path: str) -> None:
        weights = {name: values.tolist() for name, values in self.weights.items()}
        write_json(
            spark, path, {"passage_words": self.passage_words, "weights": weights}
        )

    @staticmethod
    def load(spark: SparkSession, path: str) -> QualityModel:
        saved = read_json(spark, path)
        weights = {name: np.array(values) for name, values in saved["weights"].items()}
        return QualityModel(saved["passage_words"], weights)


def _score_texts(texts: pa.Array, model: Broadcast) -> np.ndarray:
    bags = to_bags(utf8_bytes(texts), model.value.passage_words)
    return attention.forward(model.value.weights, bags).scores


def train_quality_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> QualityModel:
    """Train a model to predict ``labels`` (``doc_id, quality``) from document text.

    Labels other than 0 and 1, and labels with a null id or no matching document, are ignored.
    Multiple labels for an id are averaged. If an id has multiple texts, the first in sort order is
    used. With no labels, the model scores every text 0.5.
    """
    sample = _sample_training_data(docs, labels, settings)
    rng = np.random.default_rng(settings.seed)
    weights = attention.init_weights(to_bags([b""], 1).shapes.shape[1], rng)
    if len(sample):
        bags = [
            bag
            for batch in chunk_text_batches(sample.to_batches())
            for bag in to_bags(
                utf8_bytes(batch["text"]), settings.passage_words
            ).split()
        ]
        weights = attention.fit(
            weights, bags, sample["target"].to_numpy(), settings.steps, rng
        )
    return QualityModel(settings.passage_words, weights)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings
) -> pa.Table:
    """Collect ``text, target`` for a deterministic sample of the labelled documents.

    Documents are taken in order of a seeded id hash (``ticket``), up to the count and byte limits.
    """
    require_columns(docs, ("doc_id", "text"))
    require_columns(labels, ("doc_id", "quality"))
    sampled_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("target"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .withColumn("ticket", xxhash64(lit(settings.seed), "doc_id"))
        .sort("ticket")
        .limit(settings.max_documents)
    )
    sample = materialize(
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .filter(octet_length("text") <= settings.max_bytes)
        .groupBy("ticket", "target")
        .agg(F.min("text").alias("text"))
    )
    hashes, byte_sizes = (
        sample.select("ticket", octet_length("text")).toArrow().sort_by("ticket")
    )
    selected_hashes = hashes.to_numpy()[
        np.cumsum(byte_sizes.to_numpy()) <= settings.max_bytes
    ]
    max_hash = int(selected_hashes[-1]) if len(selected_hashes) else None
    return sample.filter(col("ticket") <= max_hash).toArrow().sort_by("ticket")
