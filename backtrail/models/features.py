"""Build per-user features from lookback rows or as of a cutoff time."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    count_if,
    flatten,
    least,
    lit,
    log1p,
    posexplode,
    sequence,
    struct,
    transform,
    when,
)

from backtrail.functions.series import collect_entries
from backtrail.functions.time import DAY_MS
from backtrail.functions.vectors import sparse_vector
from backtrail.operators.lookback import Lookback, anchor_struct, has_event_type
from backtrail.operators.skew import LookupTable
from backtrail.params import CHURN, DECISION_TYPES, RENEW, TROUBLE_TYPES

MAX_AGE_DAYS = 365

_RECENT_DAYS = (7, 30)
# Pseudocount of non-trouble events, used to smooth each user's trouble shares towards zero.
_SHARE_SMOOTHING = 5


def build_vocabulary(events: DataFrame) -> list[str]:
    """Return the sorted distinct event types.

    Each type has its own weights, so the vocabulary is part of the model.
    """
    return sorted(
        events.select("event_type").distinct().toArrow()["event_type"].to_pylist()
    )


def labelled_type_values(
    lookback: Lookback,
    events: DataFrame,
    vocabulary: Sequence[str],
    agg_exprs: Sequence[Column],
) -> DataFrame:
    """Return ``cohort``, ``label`` (1 for churn) and ``entries`` for each anchored user.

    There is one entry per ``vocabulary`` type in the user's ``events``: ``index`` is its vocabulary
    position and ``value`` holds the results of ``agg_exprs``. Entries are sparse, so row size
    depends on the user's own activity rather than the vocabulary size.
    """
    type_indices = pa.table(
        [
            pa.array(vocabulary, pa.string()),
            pa.array(range(len(vocabulary)), pa.int32()),
        ],
        names=["event_type", "type_no"],
    )
    user_entries = (
        LookupTable(
            events.sparkSession.createDataFrame(type_indices), on=["event_type"]
        )
        .join_to(
            events.groupBy("user_id", "event_type").agg(
                array(*agg_exprs).alias("values")
            )
        )
        .groupBy("user_id")
        .agg(collect_entries(col("type_no"), col("values")).alias("entries"))
    )
    return lookback.anchors.join(user_entries, "user_id", "left").select(
        "user_id",
        "cohort",
        (col("cohort") == CHURN).cast("double").alias("label"),
        coalesce("entries", array()).alias("entries"),
    )


def entries_as_vector(entries: Column, num_blocks: int, width: int) -> Column:
    """Convert ``entries`` to a sparse vector of ``num_blocks`` blocks of ``width`` values.

    Each entry's values fill the block at its ``index``.
    """
    indices = transform(
        entries["index"], lambda index: sequence(index * width, (index + 1) * width - 1)
    )
    return sparse_vector(
        max(num_blocks * width, 1), flatten(indices), flatten(entries["value"])
    )


def build_features_at_cutoffs(
    events: DataFrame, cutoffs_ms: Sequence[int], max_age_days: int = MAX_AGE_DAYS
) -> DataFrame:
    """Build point-in-time features for the users active at each cutoff.

    A user is active if they have earlier events and their latest earlier decision, if any, is not
    a churn. ``features`` uses only events before ``cutoff_ms``: volume, trouble share, recency and
    prior decisions. ``next_churn_ms`` is the user's first churn at or after the cutoff, if any.
    Ages are capped at ``max_age_days`` so timestamps that are decades off do not dominate the fit.
    """
    time_ms = col("time_ms")

    def log_age(cutoff_ms: int, since_ms: Column) -> Column:
        return log1p(least((cutoff_ms - since_ms) / DAY_MS, lit(max_age_days)))

    def aggregate_activity(cutoff_ms: int) -> Column:
        is_past = time_ms < cutoff_ms
        windows = [
            is_past,
            *(is_past & (time_ms >= cutoff_ms - n * DAY_MS) for n in _RECENT_DAYS),
        ]
        log_counts = [log1p(count_if(window)) for window in windows]
        trouble_shares = [
            count_if(window & col("is_trouble")) / (count_if(window) + _SHARE_SMOOTHING)
            for window in windows
        ]
        ages = [
            log_age(cutoff_ms, agg_fn(when(is_past, time_ms)))
            for agg_fn in (F.min, F.max)
        ]
        return when(count_if(is_past) > 0, array(*log_counts, *trouble_shares, *ages))

    def aggregate_decisions(cutoff_ms: int) -> Column:
        is_past = time_ms < cutoff_ms
        latest = F.max(when(is_past, anchor_struct()))
        counts = [
            log1p(count_if(is_past & has_event_type([name]))) for name in (RENEW, CHURN)
        ]
        return struct(
            array(*counts, log_age(cutoff_ms, latest["anchor_ms"])).alias("features"),
            latest["cohort"].alias("outcome"),
            F.min(when(~is_past & has_event_type([CHURN]), time_ms)).alias(
                "next_churn_ms"
            ),
        )

    activity = (
        events.withColumn("is_trouble", has_event_type(TROUBLE_TYPES))
        .groupBy("user_id")
        .agg(array(*map(aggregate_activity, cutoffs_ms)).alias("activity"))
    )
    decisions = (
        events.filter(has_event_type(DECISION_TYPES))
        .groupBy("user_id")
        .agg(array(*map(aggregate_decisions, cutoffs_ms)).alias("decisions"))
    )
    defaults = array(lit(0.0), lit(0.0), log1p(lit(max_age_days)))
    decision_info = col("decisions")[col("cutoff_no")]
    return (
        activity.join(decisions, "user_id", "left")
        .select(
            "user_id",
            "decisions",
            posexplode("activity").alias("cutoff_no", "activity"),
        )
        .filter(
            col("activity").isNotNull() & ~decision_info["outcome"].eqNullSafe(CHURN)
        )
        .select(
            "user_id",
            lit(list(cutoffs_ms))[col("cutoff_no")].cast("long").alias("cutoff_ms"),
            concat("activity", coalesce(decision_info["features"], defaults)).alias(
                "features"
            ),
            decision_info["next_churn_ms"].alias("next_churn_ms"),
        )
    )
