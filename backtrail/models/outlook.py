"""Predict near-term churn risk and time to churn for active users.

Both models train on point-in-time features at historical cutoffs, labelled with the outcomes
observed after each cutoff.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.ml import Pipeline
from pyspark.ml.feature import StandardScaler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, exp, lit, log, pmod, xxhash64

from backtrail.functions.time import DAY_MS, floor_divide
from backtrail.models.evaluation import publish_report, evaluate_scores
from backtrail.models.features import MAX_AGE_DAYS, build_features_at_cutoffs
from backtrail.models.scorer import FIT_TOLERANCE, ChurnScorer, with_vectors
from backtrail.session import materialize
from backtrail.sinks.files import require_absent, write_table

DAYS_LEFT_QUANTILES = {"days_left_low": 0.1, "days_left": 0.5, "days_left_high": 0.9}

_HOLDOUT_MODULUS = 5


def predict_churn_risk(
    events: DataFrame,
    cutoff: dt.datetime,
    output_dir: str,
    within_days: int = 30,
    training_periods: int = 3,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Write each active user's ``risk`` of churning within ``within_days`` of ``cutoff``.

    Training periods end by the cutoff, so later events cannot leak into the scores. They only
    populate ``churned``, which the ``report`` uses to backtest the scores.
    """
    if cutoff.tzinfo is None:
        raise ValueError("cutoff must have a time zone")
    require_absent(events.sparkSession, output_dir)
    cutoff_ms = round(cutoff.timestamp() * 1000)
    period_ms = within_days * DAY_MS
    churned = coalesce(col("next_churn_ms") < col("cutoff_ms") + period_ms, lit(False))
    examples = _materialize_cutoff_features(
        events, cutoff_ms, period_ms, training_periods, max_age_days
    ).withColumns({"churned": churned, "label": churned.cast("double")})
    scorer = ChurnScorer.fit(examples.filter(col("cutoff_ms") < cutoff_ms), settings={})
    scored = scorer.score(examples.filter(col("cutoff_ms") == cutoff_ms))
    risks = scored.select("user_id", col("score").alias("risk"), "churned")
    output_df = write_table(risks, f"{output_dir}/risk")
    publish_report(evaluate_scores(scored), output_dir)
    return output_df


def predict_days_until_churn(
    events: DataFrame,
    now_ms: int,
    output_dir: str,
    period_days: int = 30,
    training_periods: int = 4,
    prior_churns: float = 4.0,
    max_age_days: int = MAX_AGE_DAYS,
) -> DataFrame:
    """Write each active user's median ``days_left``, with an 80% prediction interval.

    A survival model learns each user's daily hazard from the time between each historical cutoff
    and the next churn. Users who have not churned by ``now_ms`` are right-censored. An L2 penalty
    of ``prior_churns`` divided by the observed churn count shrinks estimates towards the baseline
    hazard, so the same model works for small and large samples. 20% of users are held out, and the
    ``report`` evaluates their predictions for the first period after each cutoff.
    """
    require_absent(events.sparkSession, output_dir)
    history = events.filter(col("time_ms") < now_ms)
    period_ms = period_days * DAY_MS
    end_ms = coalesce("next_churn_ms", lit(now_ms))
    examples = _materialize_cutoff_features(
        history, now_ms, period_ms, training_periods, max_age_days
    ).withColumns(
        {
            # Use the midpoint of the final day so that no duration is zero.
            "days": floor_divide(end_ms - col("cutoff_ms"), DAY_MS) + 0.5,
            "observed": col("next_churn_ms").isNotNull().cast("double"),
        }
    )
    is_past = col("cutoff_ms") < now_ms
    is_held_out = pmod(xxhash64("user_id"), lit(_HOLDOUT_MODULUS)) == 0
    predictions = _with_hazards(
        examples, examples.filter(is_past & ~is_held_out), prior_churns
    )

    hazard = col("hazard")
    quantiles = [
        (-math.log1p(-prob) / hazard).alias(name)
        for name, prob in DAYS_LEFT_QUANTILES.items()
    ]
    forecast = predictions.filter(~is_past).select("user_id", *quantiles)
    output_df = write_table(forecast, f"{output_dir}/days_left")
    holdout_scores = predictions.filter(
        is_past & is_held_out & hazard.isNotNull()
    ).select(
        (col("observed") * (col("days") <= period_days).cast("int")).alias("label"),
        (1 - exp(-hazard * period_days)).alias("score"),
    )
    publish_report(evaluate_scores(holdout_scores), output_dir)
    return output_df


def _materialize_cutoff_features(
    events: DataFrame,
    cutoff_ms: int,
    period_ms: int,
    num_periods: int,
    max_age_days: int,
) -> DataFrame:
    cutoffs_ms = [cutoff_ms - offset * period_ms for offset in range(num_periods + 1)]
    return materialize(build_features_at_cutoffs(events, cutoffs_ms, max_age_days))


def _with_hazards(df: DataFrame, train_df: DataFrame, prior_churns: float) -> DataFrame:
    """Add a daily ``hazard`` column, fitted by Poisson regression with days at risk as exposure.

    With no observed churns the features carry no signal, so every row gets a rate of 0.5 churns
    over the total exposure. With no training data the hazard is null.
    """
    num_churns, total_days = train_df.agg(F.sum("observed"), F.sum("days")).first()
    if not num_churns:
        return df.withColumn(
            "hazard", lit(total_days and 0.5 / total_days).cast("double")
        )
    regression = GeneralizedLinearRegression(
        family="poisson",
        featuresCol="scaled",
        labelCol="observed",
        offsetCol="log_days",
        predictionCol="hazard",
        regParam=prior_churns / num_churns,
        tol=FIT_TOLERANCE,
    )
    pipeline = Pipeline(
        stages=[StandardScaler(inputCol="vector", outputCol="scaled"), regression]
    )
    model = pipeline.fit(with_vectors(train_df).withColumn("log_days", log("days")))
    return model.transform(with_vectors(df).withColumn("log_days", lit(0.0)))
