"""A logistic regression churn model that is saved together with its feature settings."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.types import ArrayType

from backtrail.sinks.files import exists, read_json, require_absent, write_json

DEFAULT_PENALTY = 0.02
# Each iteration is a full pass over the data, and a tighter tolerance barely changes predictions.
FIT_TOLERANCE = 1e-4


def with_vectors(df: DataFrame) -> DataFrame:
    """Add an MLlib ``vector`` column from ``features``, which may be an array or a vector."""
    features = col("features")
    is_array = isinstance(df.schema["features"].dataType, ArrayType)
    return df.withColumn("vector", array_to_vector(features) if is_array else features)


@dataclass(frozen=True)
class ChurnScorer:
    """Predicts a churn ``score`` between 0 and 1 from ``features``.

    Attributes:
        settings: JSON-serialisable settings needed to reproduce the features.
        model: ``None`` if the training data lacked either class; every score is then 0.5.
    """

    settings: dict
    model: LogisticRegressionModel | None

    @classmethod
    def fit(
        cls,
        examples: DataFrame,
        settings: dict,
        penalty: float = DEFAULT_PENALTY,
        **options: object,
    ) -> ChurnScorer:
        """Fit a ridge logistic regression of ``label`` on ``features`` with MLlib ``options``."""
        has_both_labels = examples.agg(F.min("label") < F.max("label")).first()[0]
        if not has_both_labels:
            return cls(settings, None)
        options = {
            "featuresCol": "vector",
            "regParam": penalty,
            "tol": FIT_TOLERANCE,
            **options,
        }
        return cls(settings, LogisticRegression(**options).fit(with_vectors(examples)))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ChurnScorer:
        settings = read_json(spark, f"{path}/settings.json")
        has_model = exists(spark, f"{path}/model")
        return cls(
            settings,
            LogisticRegressionModel.load(f"{path}/model") if has_model else None,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the scorer, writing the settings last so that a partial save cannot be loaded."""
        require_absent(spark, path)
        if self.model is not None:
            self.model.save(f"{path}/model")
        write_json(spark, f"{path}/settings.json", self.settings)

    def score(self, df: DataFrame) -> DataFrame:
        if self.model is None:
            return df.withColumn("score", lit(0.5))
        scored = self.model.transform(with_vectors(df))
        return scored.select(
            *df.columns, vector_to_array(col("probability"))[1].alias("score")
        )
