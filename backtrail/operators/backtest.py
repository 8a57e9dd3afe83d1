"""Backtest churn warning thresholds against historical events."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from backtrail.functions.time import DAY_MS
from backtrail.operators.decisions import distinct_decisions
from backtrail.operators.lookback import has_event_type
from backtrail.operators.ordering import SlicedHistories, last_non_null, running_sum
from backtrail.params import CHURN, DEFAULT_PARAMS, TROUBLE_TYPES
from backtrail.session import materialize


def backtest_warnings(
    events: DataFrame,
    trouble_types: Sequence[str] = TROUBLE_TYPES,
    horizon_ms: int = DEFAULT_PARAMS.horizon_ms,
    follow_up_ms: int = 30 * DAY_MS,
) -> DataFrame:
    """Compute backtest metrics for the warnings at or above each ``threshold``.

    A warning is raised for each millisecond in which a user has a trouble event. Its level is the
    user's trouble event count over the trailing ``horizon_ms``. It is a true positive if the user's
    next strictly later decision is a churn within ``follow_up_ms``. A churn's lead time is measured
    from its earliest warning.

    To avoid joining warnings to thresholds, this computes the metric deltas from lowering the
    threshold to each level, then accumulates them with a running sum over the levels.
    """
    if horizon_ms < 1 or follow_up_ms < 1:
        raise ValueError("horizon_ms and follow_up_ms must be above 0")
    decisions = materialize(distinct_decisions(events))
    warnings = _build_warnings(
        events.filter(has_event_type(trouble_types)), decisions, horizon_ms
    )
    is_true_positive = col("churns_next") & (col("lead_ms") < follow_up_ms)
    per_level = materialize(
        warnings.groupBy(
            "user_id",
            when(is_true_positive, col("decision_ms")).alias("churn_ms"),
            "threshold",
        ).agg(count("*").alias("warnings"), F.max("lead_ms").alias("lead_ms"))
    )

    highest_first = Window.orderBy(desc("threshold"))
    higher_levels = highest_first.partitionBy("user_id", "churn_ms").rowsBetween(
        Window.unboundedPreceding, -1
    )
    prior_lead = F.max("lead_ms").over(higher_levels)
    churn_deltas = per_level.filter(col("churn_ms").isNotNull()).select(
        "threshold",
        col("warnings").alias("true_warnings"),
        prior_lead.isNull().cast("long").alias("foreseen_churns"),
        (greatest("lead_ms", prior_lead) - coalesce(prior_lead, lit(0))).alias(
            "leads_ms"
        ),
    )
    user_deltas = per_level.groupBy("user_id").agg(
        F.max("threshold").alias("threshold"), lit(1).alias("warned_users")
    )
    deltas = per_level.select("threshold", "warnings")
    for df in (user_deltas.drop("user_id"), churn_deltas):
        deltas = deltas.unionByName(df, allowMissingColumns=True)

    def cumulative_sum(name: str) -> Column:
        return coalesce(F.sum(F.sum(name)).over(highest_first), lit(0)).alias(name)

    num_churns = decisions.filter(col("outcome") == CHURN).count()
    num_predicted = col("foreseen_churns")
    return (
        deltas.groupBy("threshold")
        .agg(*map(cumulative_sum, deltas.columns[1:]))
        .withColumn("missed_churns", num_churns - num_predicted)
        .withColumn("mean_lead_ms", try_divide("leads_ms", num_predicted))
        .drop("leads_ms")
    )


def _build_warnings(
    trouble_events: DataFrame, decisions: DataFrame, horizon_ms: int
) -> DataFrame:
    """Compute each warning's level (``threshold``) and next decision in a single reverse scan.

    In reverse time order, a trouble event is added to the count at the end of its horizon and
    removed just before its own timestamp. Decisions are shifted 1 ms earlier so that a warning
    only matches a strictly later decision.
    """
    time_ms = col("time_ms")

    def delta(tick: Column, change: int) -> Column:
        return struct(tick.alias("tick"), lit(change).alias("change"))

    deltas = array(
        delta(time_ms + horizon_ms - 1, 1), delta(time_ms, 0), delta(time_ms - 1, -1)
    )
    decision_ticks = decisions.select(
        "user_id",
        (time_ms - 1).alias("tick"),
        (col("outcome") == CHURN).alias("is_churn"),
    )
    ticks = materialize(
        trouble_events.select("user_id", inline(deltas))
        .unionByName(decision_ticks, allowMissingColumns=True)
        .groupBy("user_id", "tick")
        .agg(
            coalesce(F.sum("change"), lit(0)).alias("change"),
            bool_or(col("change") == 0).alias("warns"),
            F.max("is_churn").alias("is_churn"),
        )
    )
    scanned = SlicedHistories.of(ticks, ["tick"]).scan(
        newest_first=True,
        threshold=running_sum(col("change")),
        churns_next=last_non_null(col("is_churn")),
        decision_ms=last_non_null(when(col("is_churn").isNotNull(), col("tick") + 1)),
    )
    return scanned.filter("warns").withColumn(
        "lead_ms", col("decision_ms") - col("tick")
    )
