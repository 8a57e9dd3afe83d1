"""Predict a user's next event from their own event counts and global transition probabilities."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    desc,
    greatest,
    lit,
    struct,
    when,
)

from backtrail.models.evaluation import publish_report
from backtrail.operators.cohorts import share_of_group
from backtrail.operators.ordering import SlicedHistories, lead
from backtrail.operators.skew import LookupTable
from backtrail.session import materialize
from backtrail.sinks.files import require_absent, write_table


def predict_next(
    events: DataFrame, output_dir: str, prior_rows: float = 5.0
) -> DataFrame:
    """Predict the first event at each user's latest timestamp, training on all earlier events.

    A type's score is the user's count of that type plus ``prior_rows`` times the global probability
    that it follows the user's last type. Writes and returns ``predictions``. The ``report``
    compares their accuracy with a baseline that always predicts the most frequent type.
    """
    require_absent(events.sparkSession, output_dir)
    counts = materialize(_training_counts(events))
    transitions = counts.filter("user_id IS NULL")
    user_counts = counts.filter("user_id IS NOT NULL")
    priors = materialize(
        transitions.filter(col("next_type").isNotNull()).select(
            col("event_type").alias("last_type"),
            col("next_type").alias("candidate"),
            (prior_rows * share_of_group("cnt", "event_type")).alias("prior"),
        )
    )
    predictions = write_table(
        _select_best_candidates(user_counts, priors), f"{output_dir}/predictions"
    )

    type_counts = transitions.groupBy("event_type").agg(F.sum("cnt").alias("cnt"))
    most_frequent = type_counts.sort(desc("cnt"), "event_type").first()
    baseline_type = lit(most_frequent and most_frequent.event_type).cast("string")
    actual = col("actual_type")
    metrics = predictions.agg(
        count("*").alias("users"),
        avg((actual == col("predicted_type")).cast("double")).alias("accuracy"),
        avg((actual == baseline_type).cast("double")).alias("constant_accuracy"),
        baseline_type.alias("constant_guess"),
    )
    publish_report(metrics, output_dir)
    return predictions


def _training_counts(events: DataFrame) -> DataFrame:
    """Count training rows by type and ``next_type`` (with null ``user_id``), and by type and user.

    Each user's last training row is counted separately, keyed by the held-out ``actual_type`` that
    follows it.
    """
    end_times = materialize(
        events.groupBy("user_id").agg(F.max("time_ms").alias("end_ms"))
    )
    is_last = col("next_ms") == col("end_ms")
    next_type = col("next_type")
    transition_keys = ["event_type", "next_type"]
    user_keys = ["event_type", "user_id", "actual_type"]
    return (
        SlicedHistories.of(events)
        .join(LookupTable(end_times))
        .scan(next_type=lead(col("event_type")), next_ms=lead(col("time_ms")))
        .filter(col("time_ms") < col("end_ms"))
        .withColumns(
            {
                "next_type": when(~is_last, next_type),
                "actual_type": when(is_last, next_type),
            }
        )
        .groupingSets([transition_keys, user_keys], *user_keys, "next_type")
        .agg(count("*").alias("cnt"))
    )


def _select_best_candidates(user_counts: DataFrame, priors: DataFrame) -> DataFrame:
    user_window = Window.partitionBy("user_id")
    last_type = when(col("actual_type").isNotNull(), col("event_type"))
    user_candidates = (
        user_counts.withColumns(
            {
                "last_type": F.max(last_type).over(user_window),
                "actual_type": F.max("actual_type").over(user_window),
            }
        )
        .groupBy(
            "user_id", "last_type", "actual_type", col("event_type").alias("candidate")
        )
        .agg(F.sum("cnt").alias("own_rows"))
    )
    score = (col("own_rows") + coalesce("prior", lit(0.0))).alias("score")
    top_user_candidates = (
        LookupTable(priors, on=["last_type", "candidate"])
        .join_to(user_candidates, "left")
        .groupBy("user_id", "last_type", "actual_type")
        .agg(F.max(struct(score, "candidate")).alias("own"))
    )
    # Among types absent from a user's history, only the one with the highest prior can rank first.
    top_priors = priors.groupBy("last_type").agg(
        F.max(struct(col("prior").alias("score"), "candidate")).alias("likeliest")
    )
    return (
        LookupTable(top_priors, on=["last_type"])
        .join_to(top_user_candidates, "left")
        .withColumn("predicted_type", greatest("own", "likeliest")["candidate"])
        .select("user_id", "actual_type", "predicted_type")
    )
