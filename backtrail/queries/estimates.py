"""Low-cost approximate aggregations with known error bounds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backtrail.operators import sketches
from backtrail.queries.inputs import load_stored_events, load_stored_lookback
from backtrail.sources.tables import read_table


def approx_cohort_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct users per cohort, event type and week before the decision."""
    return sketches.weekly_reach(load_stored_lookback(spark, data_dir))


def approx_gap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate time-to-decision quantiles per event type, to help size the buckets and horizon."""
    return sketches.gap_quantiles(load_stored_lookback(spark, data_dir))


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters with at least 0.1% of all rows, e.g. shared accounts or placeholder ids."""
    return sketches.heavy_users(read_table(spark, data_dir, "user_events"))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate active users for each day over trailing 1-, 7- and 30-day windows."""
    return sketches.active_users(load_stored_events(spark, data_dir))
