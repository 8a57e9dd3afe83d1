"""Data quality checks and deduplicated results for the event feed."""

from __future__ import annotations

import string
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    lit,
    translate,
    trim,
    unix_micros,
    unix_millis,
)

from backtrail.functions.time import DAY_MS, utc_date
from backtrail.functions.weights import age_weight
from backtrail.operators.lookback import (
    anchor_struct,
    has_event_type,
    join_with_anchors,
)
from backtrail.operators.skew import LookupTable
from backtrail.params import DECISION_TYPES, DEFAULT_PARAMS, LookbackParams
from backtrail.session import materialize
from backtrail.sources.tables import is_usable, usable_events

MAX_DELAY_MS = DAY_MS


def is_late(max_delay_ms: int = MAX_DELAY_MS) -> Column:
    """Check whether a feed row was received more than ``max_delay_ms`` after its event time."""
    return unix_micros("received_at") - unix_micros("ts") > max_delay_ms * 1000


def is_early() -> Column:
    """Check whether a feed row's event time is later than its arrival time."""
    return col("ts") > col("received_at")


def daily_quality_report(
    feed: DataFrame,
    decision_types: Sequence[str] = DECISION_TYPES,
    max_delay_ms: int = MAX_DELAY_MS,
) -> DataFrame:
    """Count unusable, duplicate, late, early and misspelt rows per UTC arrival date."""
    received_day = utc_date(unix_millis("received_at"))
    lowercase_map = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
    normalized_type = translate(
        trim("event_type"), string.ascii_uppercase, string.ascii_lowercase
    )
    matches_decision = normalized_type.isin(
        [name.translate(lowercase_map) for name in decision_types]
    )
    quality_counts = feed.groupBy(received_day.alias("received_day")).agg(
        count("*").alias("total_rows"),
        count_if(~is_usable()).alias("unusable_rows"),
        count_if(is_late(max_delay_ms)).alias("late_rows"),
        count_if(is_early()).alias("early_rows"),
        count_if(matches_decision & ~has_event_type(decision_types)).alias(
            "misspelt_decisions"
        ),
    )
    new_id_counts = (
        feed.groupBy("event_id")
        .agg(F.min(received_day).alias("received_day"))
        .groupBy("received_day")
        .agg(count("*").alias("new_ids"))
    )
    return quality_counts.join(new_id_counts, "received_day", "left").select(
        "received_day",
        "total_rows",
        "unusable_rows",
        (col("total_rows") - coalesce("new_ids", lit(0))).alias("repeat_rows"),
        "late_rows",
        "early_rows",
        "misspelt_decisions",
    )


def deduplicated_counts(
    feed: DataFrame, params: LookbackParams = DEFAULT_PARAMS
) -> DataFrame:
    """Compute counts and weights, deduplicating rows that differ only in id and arrival time.

    Duplicates share an event time, so they are all inside or all outside the horizon. Only the
    decisions and the rows within a horizon are therefore deduplicated, not the whole feed.
    """
    dedup_cols = ["time_us", "extra"]
    events = usable_events(feed, keep=[unix_micros("ts").alias("time_us"), "extra"])
    anchors = (
        events.filter(has_event_type(params.inflection_types))
        .groupBy("user_id", "time_ms", "event_type", *dedup_cols)
        .agg(F.min("event_id").alias("event_id"))
        .groupBy("user_id")
        .agg(F.max(anchor_struct(*dedup_cols)).alias("anchor"))
        .select("user_id", "anchor.*")
        .withColumnsRenamed({name: f"anchor_{name}" for name in dedup_cols})
    )
    is_anchor = (
        (col("time_us") == col("anchor_time_us"))
        & (col("event_type") == col("cohort"))
        & col("extra").eqNullSafe(col("anchor_extra"))
    )
    return (
        join_with_anchors(events, LookupTable(materialize(anchors)), params.horizon_ms)
        .filter(~is_anchor)
        .groupBy("user_id", "event_type", "gap_ms", *dedup_cols)
        .count()
        .groupBy("user_id", "event_type")
        .agg(
            count("*").alias("cnt"),
            F.sum(age_weight(params.aging_unit_ms)(col("gap_ms"))).alias("weight"),
            F.sum("count").alias("raw_rows"),
        )
    )
