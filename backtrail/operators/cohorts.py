"""Cohort profiles that compare user activity leading up to the latest churn or renewal."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    desc,
    explode,
    least,
    lit,
    row_number,
    when,
)

from backtrail.functions.time import floor_divide
from backtrail.operators.lookback import Lookback, bucket_index
from backtrail.operators.ordering import EVENT_ORDER, place, lag, total
from backtrail.params import CHURN, RENEW

UNDECIDED = "Undecided"
LAST_NEAR_POSITION = 50


def share_of_group(value_col: str, *group_cols: str) -> Column:
    """Return each row's share of its group total. Intended for pre-aggregated rows."""
    return col(value_col) / F.sum(value_col).over(Window.partitionBy(*group_cols))


def compute_cohort_sizes(lookback: Lookback) -> DataFrame:
    """Count users and events per cohort. Users without a decision form a separate cohort."""
    return (
        lookback.users.groupBy(coalesce("cohort", lit(UNDECIDED)).alias("cohort"))
        .agg(count("*").alias("users"), F.sum("event_rows").alias("event_rows"))
        .select(
            "cohort", "users", share_of_group("users").alias("user_share"), "event_rows"
        )
    )


def assign_positions(
    lookback: Lookback, last_near: int = LAST_NEAR_POSITION
) -> DataFrame:
    """Number each user's lookback rows from the anchor backwards, starting at ``pos`` 0.

    Positions up to and including ``last_near`` are in the ``near`` phase. Across the ``far`` phase,
    ``ramp`` increases linearly from 0 towards 1.
    """
    ranked = lookback.histories().scan(
        newest_first=True, place=place(), user_rows=total(lit(1))
    )
    pos = col("place") - 1
    is_far = pos > last_near
    ramp = (pos - last_near) / (col("user_rows") - last_near)
    return ranked.select(
        "user_id",
        pos.alias("pos"),
        "event_id",
        "event_type",
        "cohort",
        when(is_far, "far").otherwise("near").alias("phase"),
        when(is_far, ramp).otherwise(0.0).alias("ramp"),
    )


def phase_shares(lookback: Lookback, last_near: int = LAST_NEAR_POSITION) -> DataFrame:
    """Compute the event type distribution per cohort for the ``near`` and ``far`` phases.

    Far counts are the totals minus the near counts, which avoids ranking full histories: with a
    filter on ``row_number``, Spark keeps only each user's nearest rows before the shuffle.
    """
    rows = lookback.rows()
    newest_first = Window.partitionBy("user_id").orderBy(*map(desc, EVENT_ORDER))
    ranked = rows.withColumn("place", row_number().over(newest_first))
    near_rows = ranked.filter(col("place") <= last_near + 1)
    near_cnt = count("place")
    phase_counts = create_map(
        lit("near"), near_cnt, lit("far"), count("*") - 2 * near_cnt
    )
    return (
        rows.unionByName(near_rows, allowMissingColumns=True)
        .groupBy("cohort", "event_type")
        .agg(phase_counts.alias("phases"))
        .select("cohort", "event_type", explode("phases").alias("phase", "cnt"))
        .filter(col("cnt") > 0)
        .select("cohort", "phase", "event_type", "cnt")
        .withColumn("share", share_of_group("cnt", "cohort", "phase"))
    )


def compute_divergence(lookback: Lookback, band_width: int = 10) -> DataFrame:
    """Compute the total variation distance between churn and renew event type distributions.

    Each band of ``band_width`` positions is compared separately.
    """
    type_counts = (
        assign_positions(lookback)
        .groupBy(floor_divide(col("pos"), band_width).alias("band"), "event_type")
        .agg(
            count_if(col("cohort") == CHURN).alias("churn"),
            count_if(col("cohort") == RENEW).alias("renew"),
        )
    )
    window = Window.partitionBy("band")
    share_diff = col("churn") / col("churn_rows") - col("renew") / col("renew_rows")
    return (
        type_counts.withColumns(
            {
                "churn_rows": F.sum("churn").over(window),
                "renew_rows": F.sum("renew").over(window),
            }
        )
        .filter((col("churn_rows") > 0) & (col("renew_rows") > 0))
        .groupBy("band", "churn_rows", "renew_rows")
        .agg(least(F.sum(F.abs(share_diff)) / 2, lit(1.0)).alias("distance"))
    )


def compute_inter_event_stats(lookback: Lookback) -> DataFrame:
    """Compute the count, maximum and mean of the lookback rows' inter-event times per cohort."""
    lagged = lookback.histories().scan(place=place(), previous_ms=lag(col("time_ms")))
    inter_event_ms = col("time_ms") - col("previous_ms")
    return (
        lagged.filter(col("place") > 1)
        .groupBy("cohort")
        .agg(
            count_if(col("place") == 2).alias("users"),
            count("*").alias("pauses"),
            F.max(inter_event_ms).alias("max_ms"),
            avg(inter_event_ms).alias("mean_ms"),
        )
    )


def average_timeline(lookback: Lookback) -> DataFrame:
    """Count events by anchor-aligned bucket and type, in total and averaged over cohort users."""
    return (
        lookback.tally(bucket_index(lookback.params.interval_ms))
        .groupBy("cohort", "event_type", "bucket_no")
        .agg(F.sum("cnt").alias("cnt"), count("*").alias("users"))
        .withColumn("per_user", col("cnt") / lookback.cohort_size())
    )
