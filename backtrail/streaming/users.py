"""Streaming per-user anchors, lookback results and scores that accept arbitrarily late data."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from backtrail.operators.lookback import anchor_struct, has_event_type
from backtrail.params import DEFAULT_PARAMS, LookbackParams
from backtrail.plans.incremental import LiveLookback
from backtrail.sinks.files import pin_settings
from backtrail.sources.tables import usable_events
from backtrail.streaming.job import StreamJob, build_foreach_batch_job, build_upsert_job


def track_anchors(
    feed: DataFrame, output_dir: str, params: LookbackParams = DEFAULT_PARAMS
) -> StreamJob:
    """Track each user's latest inflection event. State is one small row per user with an anchor."""
    pin_settings(
        feed.sparkSession, output_dir, {"inflection_types": params.inflection_types}
    )
    anchors = (
        usable_events(feed)
        .filter(has_event_type(params.inflection_types))
        .groupBy("user_id")
        .agg(
            F.max(anchor_struct()).alias("anchor"), count("*").alias("inflection_rows")
        )
        .select("user_id", "anchor.*", "inflection_rows")
        .select("user_id", "anchor_event_id", "cohort", "anchor_ms", "inflection_rows")
    )
    return build_upsert_job(anchors, output_dir, key=["user_id"])


def track_lookback(
    feed: DataFrame, output_dir: str, params: LookbackParams = DEFAULT_PARAMS
) -> StreamJob:
    """Update counts, weights and timelines as new inflection events and late events arrive.

    Any past event may be needed again, so history is stored in a table instead of streaming state.
    """
    lookback = LiveLookback(feed.sparkSession, f"{output_dir}/table", params)
    return build_foreach_batch_job(
        usable_events(feed), output_dir, lookback.apply, lookback.read
    )


def score_churn(feed: DataFrame, output_dir: str, evidence: DataFrame) -> StreamJob:
    """Sum each user's churn evidence, using a stored table from ``fit_log_likelihood_ratios``."""
    scores = (
        usable_events(feed)
        .join(evidence.select("event_type", "evidence"), "event_type")
        .groupBy("user_id")
        .agg(
            count("*").alias("scored_rows"),
            F.max("time_ms").alias("last_ms"),
            F.sum("evidence").alias("churn_evidence"),
        )
    )
    return build_upsert_job(scores, output_dir, key=["user_id"])
