"""Approximate aggregations based on mergeable, bounded-size sketches."""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from backtrail.functions.time import WEEK_MS, utc_date, floor_divide
from backtrail.operators.lookback import Lookback

GAP_QUANTILES = {"p10_ms": 0.1, "p50_ms": 0.5, "p90_ms": 0.9}
ACTIVE_WINDOW_DAYS = {"day_users": 1, "week_users": 7, "month_users": 30}

# 2**13 HyperLogLog registers give a standard error of 1.2%.
_REGISTER_BITS = 13
# The quantile rank error is at most a group's row count divided by this value.
_QUANTILE_ACCURACY = 1000
# A frequent-items sketch with n entries has a count error below this factor * total rows / n.
_FREQUENCY_ERROR_FACTOR = 3
_SKETCHES_PER_MERGE = 1000


def _user_sketch() -> Column:
    """Aggregate user IDs into a HyperLogLog sketch.

    IDs are hashed first because the sketch ignores empty strings and supports few data types.
    """
    return hll_sketch_agg(xxhash64("user_id"), _REGISTER_BITS)


def weekly_reach(lookback: Lookback) -> DataFrame:
    """Count rows and estimate distinct users per cohort, event type and week before the anchor."""
    return (
        lookback.rows()
        .groupBy(
            "cohort",
            "event_type",
            floor_divide(col("gap_ms"), WEEK_MS).alias("weeks_back"),
        )
        .agg(
            count("*").alias("cnt"),
            hll_sketch_estimate(_user_sketch()).alias("approx_users"),
        )
    )


def gap_quantiles(
    lookback: Lookback, quantiles: Mapping[str, float] = GAP_QUANTILES
) -> DataFrame:
    """Compute approximate quantiles of the gap to the anchor, per cohort and event type."""
    percentiles = percentile_approx(
        "gap_ms", list(quantiles.values()), _QUANTILE_ACCURACY
    )
    return (
        lookback.rows()
        .groupBy("cohort", "event_type")
        .agg(
            count("*").alias("cnt"),
            *[percentiles[i].alias(name) for i, name in enumerate(quantiles)],
        )
    )


def active_users(
    events: DataFrame, window_days: Mapping[str, int] = ACTIVE_WINDOW_DAYS
) -> DataFrame:
    """Estimate distinct users over trailing windows ending on each day that has events.

    Events are scanned once to build daily sketches, which are then merged for each window.
    """
    age = col("age")
    estimates = [
        hll_sketch_estimate(hll_union_agg(when(age < days, col("users")))).alias(name)
        for name, days in window_days.items()
    ]
    return (
        events.groupBy(utc_date(col("time_ms")).alias("day"))
        .agg(_user_sketch().alias("users"))
        .withColumn(
            "age", explode(sequence(lit(0), lit(max(window_days.values()) - 1)))
        )
        .groupBy(date_add("day", "age").alias("event_day"))
        .agg(F.min(age).alias("newest"), *estimates)
        .filter(col("newest") == 0)
        .drop("newest")
    )


def heavy_users(
    table: DataFrame, share: float = 0.001, error: float = 0.0004
) -> DataFrame:
    """Find heavy hitters: all users with at least ``share`` of rows, none below ``share - error``.

    ``approx_rows`` overestimates by at most ``error`` times the total row count. Each task builds
    one frequent-items sketch, so the long tail is never shuffled. Sketches merge in two stages.
    """
    if not 0 < error < share <= 1:
        raise ValueError(
            f"need 0 < error < share <= 1, got error={error}, share={share}"
        )
    top_k = math.ceil(1 / (share - error))
    sketch_size = max(math.ceil(_FREQUENCY_ERROR_FACTOR / error), top_k)
    return (
        table.filter(col("user_id").isNotNull())
        .select(
            "user_id",
            floor_divide(spark_partition_id(), _SKETCHES_PER_MERGE).alias("merge"),
        )
        .groupBy("merge")
        .agg(
            expr(f"approx_top_k_accumulate(user_id, {sketch_size})").alias("sketch"),
            count("*").alias("total_rows"),
        )
        # Group by a constant: a global aggregate fails when a partition has no sketches to combine.
        .groupBy(lit("all"))
        .agg(
            expr(f"approx_top_k_combine(sketch, {sketch_size})").alias("sketch"),
            F.sum("total_rows").alias("total_rows"),
        )
        .select(inline(expr(f"approx_top_k_estimate(sketch, {top_k})")), "total_rows")
        .toDF("user_id", "approx_rows", "total_rows")
        .filter(col("approx_rows") / col("total_rows") >= share)
    )
