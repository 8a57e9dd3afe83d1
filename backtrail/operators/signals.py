"""Churn association metrics per event type, and the top users behind them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    count,
    count_if,
    desc,
    explode,
    inline,
    lit,
    row_number,
    struct,
    try_divide,
)

from backtrail.functions.time import MINUTE_MS
from backtrail.operators.lookback import Lookback
from backtrail.operators.mixes import build_event_type_table
from backtrail.operators.ordering import EVENT_ORDER
from backtrail.params import CHURN, RENEW

HORIZON_MINUTES = (10, 102, 1440, 10080, 43200)


def top_users(lookback: Lookback, places: int = 10) -> DataFrame:
    """Return the top ``places`` users by event count for each cohort and event type.

    Filtering on ``row_number`` lets Spark limit each group to ``places`` rows before the shuffle.
    """
    rank_window = Window.partitionBy("cohort", "event_type").orderBy(
        desc("cnt"), "user_id"
    )
    return (
        lookback.tally(weight=lookback.weight)
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= places)
        .select(
            "cohort",
            "event_type",
            col("place").cast("long"),
            "user_id",
            "cnt",
            "weight",
        )
    )


def type_lift(lookback: Lookback) -> DataFrame:
    """Compute lift, smoothed odds ratio and chi-square between each event type and churn."""
    user_counts = (
        lookback.tally()
        .groupBy("event_type")
        .agg(
            count_if(col("cohort") == CHURN).alias("churn_users"),
            count_if(col("cohort") == RENEW).alias("renew_users"),
        )
    )
    n_churn, n_renew = (
        float(lookback.cohort_users.get(name, 0)) for name in (CHURN, RENEW)
    )
    n_users = n_churn + n_renew
    churn_with = col("churn_users") * 1.0
    renew_with = col("renew_users") * 1.0
    churn_without = n_churn - churn_with
    renew_without = n_renew - renew_with
    n_with_type = churn_with + renew_with
    determinant = churn_with * renew_without - renew_with * churn_without
    odds_with = (churn_with + 0.5) / (renew_with + 0.5)
    odds_without = (churn_without + 0.5) / (renew_without + 0.5)
    return user_counts.withColumns(
        {
            "lift": try_divide(churn_with * n_users, n_with_type * n_churn),
            "odds_ratio": odds_with / odds_without,
            "chi_square": try_divide(
                n_users * determinant**2,
                n_with_type * (n_users - n_with_type) * n_churn * n_renew,
            ),
        }
    )


def auc_by_horizon(
    lookback: Lookback,
    event_types: Sequence[str],
    horizon_minutes: Sequence[int] = HORIZON_MINUTES,
) -> DataFrame:
    """Compute the churn AUC per event type and horizon, using the event count as the score.

    The exact AUC is derived from a histogram of the counts, which avoids pairwise user comparisons.
    Users with a zero count are inferred by subtracting the histogram totals from the cohort sizes.
    """
    horizons = lit(list(horizon_minutes)).cast("array<bigint>").alias("horizon_minutes")
    scores = array(*[count_if(col("gap_ms") < m * MINUTE_MS) for m in horizon_minutes])
    histogram = (
        lookback.rows_of(event_types, max(horizon_minutes) * MINUTE_MS)
        .groupBy("user_id", "cohort", "event_type")
        .agg(scores.alias("score"))
        .select("cohort", "event_type", inline(arrays_zip(horizons, "score")))
        .filter(col("score") > 0)
        .groupBy("event_type", "horizon_minutes", "score")
        .agg(
            count_if(col("cohort") == CHURN).alias("churn"),
            count_if(col("cohort") == RENEW).alias("renew"),
        )
    )
    type_horizon_grid = (
        build_event_type_table(histogram.sparkSession, event_types)
        .withColumn("horizon_minutes", explode(horizons))
        .withColumns(dict.fromkeys(("score", "churn", "renew"), lit(0)))
    )

    n_churn, n_renew = (
        float(lookback.cohort_users.get(name, 0)) for name in (CHURN, RENEW)
    )
    score_window = Window.partitionBy("event_type", "horizon_minutes").orderBy(
        desc("score")
    )
    renewers_outranked = n_renew - F.sum("renew").over(score_window) + col("renew") / 2
    concordant_pairs = F.sum(col("churn") * col("renewers_beaten"))
    zero_ties = (n_churn - F.sum("churn")) * (n_renew - F.sum("renew"))
    return (
        histogram.unionByName(type_horizon_grid)
        .withColumn("renewers_beaten", renewers_outranked)
        .groupBy("event_type", "horizon_minutes")
        .agg(
            (F.sum("churn") + F.sum("renew")).alias("users_with_type"),
            try_divide(concordant_pairs + zero_ties / 2, lit(n_churn * n_renew)).alias(
                "auc"
            ),
        )
    )


def attribution(lookback: Lookback) -> DataFrame:
    """Compute first-touch, last-touch, linear and weighted attribution per cohort and event type.

    Each model distributes one credit per user across that user's counted events.
    """
    order_key = struct(*EVENT_ORDER)
    user_type_stats = (
        lookback.rows(lookback.params.horizon_ms)
        .groupBy("user_id", "cohort", "event_type")
        .agg(
            F.min(order_key).alias("first"),
            F.max(order_key).alias("last"),
            count("*").alias("cnt"),
            F.sum(lookback.weight(col("gap_ms"))).alias("weight"),
        )
    )
    # Each window partition has one row per event type, regardless of the user's event count.
    user_window = Window.partitionBy("user_id")
    linear_credit = col("cnt") / F.sum("cnt").over(user_window)
    credits = {
        "first_touch": (col("first") == F.min("first").over(user_window)).cast("long"),
        "last_touch": (col("last") == F.max("last").over(user_window)).cast("long"),
        "linear_credit": linear_credit,
        "weighted_credit": coalesce(
            try_divide("weight", F.sum("weight").over(user_window)), linear_credit
        ),
    }
    return (
        user_type_stats.withColumns(credits)
        .groupBy("cohort", "event_type")
        .agg(*[F.sum(name).alias(name) for name in credits])
    )
