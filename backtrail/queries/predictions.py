"""Predicting and explaining churn from past activity."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import unix_millis

from backtrail.models import (
    classifier,
    clusters,
    lookalikes,
    markov,
    next_event,
    outlook,
    tuning,
)
from backtrail.operators.mixes import mix_types
from backtrail.queries.inputs import (
    load_stored_events,
    load_stored_lookback,
    load_stored_mixes,
)
from backtrail.session import scratch_path
from backtrail.sources.tables import read_table, usable_events

RISK_CUTOFF = dt.datetime(2025, 3, 1, tzinfo=dt.timezone.utc)


def churn_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save a churn model, excluding holdout users, then score each user's decision."""
    output_dir = scratch_path(spark, "classifier")
    return classifier.train_and_score(load_stored_lookback(spark, data_dir), output_dir)


def churn_driver_coefficients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each event type's churn coefficient, controlling for the other types."""
    mixes = load_stored_mixes(spark, data_dir)
    return classifier.fit_type_coefficients(
        load_stored_lookback(spark, data_dir), mixes
    )


def churn_model_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Tune bucket width, horizon, aging unit and penalty by cross-validated AUC; save the best."""
    return tuning.tune(
        load_stored_lookback(spark, data_dir), scratch_path(spark, "tuning")
    )


def active_user_churn_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active user's 30-day churn risk as of 1 March 2025, with the actual outcome."""
    events = load_stored_events(spark, data_dir)
    return outlook.predict_churn_risk(events, RISK_CUTOFF, scratch_path(spark, "risk"))


def time_to_churn_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict days until churn for each active user, as of the latest ``received_at``."""
    raw_events = read_table(spark, data_dir, "user_events")
    latest_ms = raw_events.agg(unix_millis(F.max("received_at"))).first()[0] or 0
    output_dir = scratch_path(spark, "days-left")
    return outlook.predict_days_until_churn(
        usable_events(raw_events), latest_ms + 1, output_dir
    )


def next_event_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each user's last action from their preceding actions."""
    output_dir = scratch_path(spark, "next-event")
    return next_event.predict_next(load_stored_events(spark, data_dir), output_dir)


def churn_absorption(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Markov chain probability of churn before renewal from each event type."""
    return markov.compute_absorption_probabilities(load_stored_events(spark, data_dir))


def behaviour_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five clusters by activity mix and write the cluster profiles to a table."""
    event_types = mix_types(load_stored_mixes(spark, data_dir))
    profile_path = scratch_path(spark, "cluster-profiles")
    return clusters.cluster_users(
        load_stored_lookback(spark, data_dir), event_types, profile_path
    )


def churn_lookalikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each renewed user to the churned user with the most similar past activity."""
    event_types = mix_types(load_stored_mixes(spark, data_dir))
    return lookalikes.find_lookalikes(
        load_stored_lookback(spark, data_dir), event_types
    )
