"""Input loaders shared by the named queries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backtrail.operators.lookback import Lookback
from backtrail.sources.mixes import TypeMix, load_mixes
from backtrail.sources.tables import read_table, usable_events


def load_stored_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_events(read_table(spark, data_dir, "user_events"))


def load_stored_lookback(spark: SparkSession, data_dir: str) -> Lookback:
    """Load the stored events, anchored on each user's latest ``Churn`` or ``Renew``."""
    return Lookback(load_stored_events(spark, data_dir))


def load_stored_mixes(spark: SparkSession, data_dir: str) -> list[TypeMix]:
    return load_mixes(read_table(spark, data_dir, "type_mixes"))
