"""Analyses of each user's full decision history.

Decisions are deduplicated by user and millisecond, keeping the last one in event order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_distinct,
    count_if,
    date_sub,
    desc,
    lit,
    product,
    struct,
    weekday,
    when,
)

from backtrail.functions.time import DAY_MS, utc_date, floor_divide
from backtrail.operators.lookback import Lookback, has_event_type
from backtrail.operators.ordering import (
    SlicedHistories,
    lead,
    last_non_null,
    place,
    lag,
)
from backtrail.params import CHURN, DECISION_TYPES, RENEW
from backtrail.session import materialize


def distinct_decisions(
    events: DataFrame, types: Sequence[str] = DECISION_TYPES
) -> DataFrame:
    """Return the ``user_id``, ``time_ms`` and ``outcome`` of each deduplicated decision."""
    return (
        events.filter(has_event_type(types))
        .groupBy("user_id", "time_ms")
        .agg(F.max(struct("event_id", "event_type"))["event_type"].alias("outcome"))
    )


def validity_periods(
    events: DataFrame, types: Sequence[str] = DECISION_TYPES
) -> DataFrame:
    """Convert each decision to a validity period that ends at the user's next decision."""
    decisions = materialize(distinct_decisions(events, types))
    ordered = SlicedHistories.of(decisions, ["time_ms"]).scan(
        decision_no=place(),
        previous_outcome=lag(col("outcome")),
        valid_to_ms=lead(col("time_ms")),
    )
    return ordered.select(
        "user_id",
        "decision_no",
        "outcome",
        "previous_outcome",
        col("time_ms").alias("valid_from_ms"),
        "valid_to_ms",
    )


def with_next_decision(
    events: DataFrame, types: Sequence[str] = DECISION_TYPES
) -> DataFrame:
    """Match each non-decision event to the user's first decision at or after it.

    Adds that decision's ``outcome`` and the ``gap_ms`` to it. This as-of join unions both sides and
    scans them newest first, so the cost does not grow with the number of decisions per user.
    """
    activity = events.filter(~has_event_type(types)).withColumn(
        "is_decision", lit(False)
    )
    decisions = distinct_decisions(events, types).withColumn("is_decision", lit(True))
    combined = activity.unionByName(decisions, allowMissingColumns=True)
    scanned = SlicedHistories.of(
        combined, ["time_ms", "is_decision"], spread_like=events
    ).scan(
        newest_first=True,
        next_outcome=last_non_null(col("outcome")),
        decision_ms=last_non_null(when(col("is_decision"), col("time_ms"))),
    )
    return scanned.filter(~col("is_decision")).select(
        "user_id",
        "event_id",
        "event_type",
        "time_ms",
        col("next_outcome").alias("outcome"),
        (col("decision_ms") - col("time_ms")).alias("gap_ms"),
    )


def weekly_rates(events: DataFrame) -> DataFrame:
    """Compute churns, renewals, win-backs and churn rate per UTC week (Monday to Sunday)."""
    day = utc_date(col("valid_from_ms"))
    is_renewal = col("outcome") == RENEW
    return (
        validity_periods(events)
        .groupBy(date_sub(day, weekday(day)).alias("week_start"))
        .agg(
            count_if(~is_renewal).alias("churns"),
            count_if(is_renewal).alias("renewals"),
            count_if(is_renewal & (col("previous_outcome") == CHURN)).alias(
                "win_backs"
            ),
            count_distinct("user_id").alias("users"),
        )
        .withColumn("churn_rate", col("churns") / (col("churns") + col("renewals")))
    )


def survival_curve(lookback: Lookback) -> DataFrame:
    """Estimate the Kaplan-Meier curve for days from a user's first event to their final churn.

    Users who have not churned are censored at their last event.
    """
    is_churned = col("cohort").eqNullSafe(CHURN)
    end_ms = when(is_churned, col("anchor_ms")).otherwise(col("last_ms"))
    tenure_days = floor_divide(end_ms - col("first_ms"), DAY_MS).alias("tenure_days")
    daily_counts = lookback.users.groupBy(tenure_days).agg(
        count_if(is_churned).alias("churned"), count_if(~is_churned).alias("censored")
    )
    # These unpartitioned windows process one row per tenure day, regardless of the user count.
    tenure_desc = Window.orderBy(desc("tenure_days"))
    tenure_asc = Window.orderBy("tenure_days")
    at_risk = F.sum(col("churned") + col("censored")).over(tenure_desc)
    survival = product(1 - col("churned") / col("at_risk")).over(tenure_asc)
    return daily_counts.withColumn("at_risk", at_risk).select(
        "tenure_days", "at_risk", "churned", "censored", survival.alias("survival")
    )
