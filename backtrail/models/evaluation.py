"""Evaluation metrics computed from histograms to avoid a global sort or pairwise comparisons."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    floor,
    greatest,
    lit,
    try_divide,
    when,
)

from backtrail.sinks.files import write_table

_MIN_PROBABILITY = 1e-15

log = logging.getLogger(__name__)


def evaluate_scores(
    df: DataFrame, by: Sequence[str] = (), num_bins: int = 1_000_000
) -> DataFrame:
    """Compute ``users``, ``churn_users``, ``auc`` and ``log_loss`` from ``score`` and ``label``.

    ``auc`` is null unless both classes are present. It is computed over ``num_bins`` equal-width
    bins, with scores in the same bin treated as ties.
    """
    is_churn = col("label") == 1
    true_class_prob = when(is_churn, col("score")).otherwise(1 - col("score"))
    histogram = df.groupBy(*by, floor(col("score") * num_bins).alias("step")).agg(
        count_if(is_churn).alias("churn"),
        count_if(~is_churn).alias("other"),
        F.sum(-F.log(greatest(true_class_prob, lit(_MIN_PROBABILITY)))).alias("loss"),
    )
    negatives_below = (
        F.sum("other").over(Window.partitionBy(*by).orderBy("step")) - col("other") / 2
    )
    churn_users, other_users = (
        coalesce(F.sum(name), lit(0)) for name in ("churn", "other")
    )
    return (
        histogram.withColumn("wins", col("churn") * negatives_below)
        .groupBy(*by)
        .agg(
            (churn_users + other_users).alias("users"),
            churn_users.alias("churn_users"),
            try_divide(F.sum("wins"), 1.0 * churn_users * other_users).alias("auc"),
            try_divide(F.sum("loss"), churn_users + other_users).alias("log_loss"),
        )
    )


def publish_report(metrics: DataFrame, output_dir: str) -> dict:
    """Write a single row of metrics to ``<output_dir>/report``, log it and return it as a dict."""
    report = write_table(metrics, f"{output_dir}/report").first().asDict()
    log.info("%s: %s", output_dir, report)
    return report
