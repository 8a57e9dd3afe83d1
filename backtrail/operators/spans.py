"""Sessionisation using mergeable spans of activity.

A span is a row of ``user_id, start_ms, end_ms`` and additive counts, with no inactivity gap longer
than the session timeout. Events in the same timeout-sized time bucket always share a session, so
they are pre-aggregated into a span. The window that merges spans into sessions then processes at
most one row per user and bucket, regardless of the user's event count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from backtrail.functions.time import MINUTE_MS, period_index

SESSION_GAP_MS = 30 * MINUTE_MS

_SPAN_COLUMNS = ("user_id", "start_ms", "end_ms")


def to_spans(events: DataFrame, max_pause_ms: int, **conditions: Column) -> DataFrame:
    """Aggregate events into spans, with a count of matching rows for each named condition."""
    if max_pause_ms <= 0:
        raise ValueError(f"max_pause_ms must be above 0, got {max_pause_ms}")
    return (
        events.groupBy("user_id", period_index(col("time_ms"), max_pause_ms))
        .agg(
            F.min("time_ms").alias("start_ms"),
            F.max("time_ms").alias("end_ms"),
            *[
                count_if(condition).alias(name)
                for name, condition in conditions.items()
            ],
        )
        .select(*_SPAN_COLUMNS, *conditions)
    )


def merge_spans(spans: DataFrame, max_pause_ms: int) -> DataFrame:
    """Merge spans that overlap or are at most ``max_pause_ms`` apart, summing their counts."""
    count_columns = [name for name in spans.columns if name not in _SPAN_COLUMNS]
    user_window = Window.partitionBy("user_id").orderBy("start_ms")
    prev_max_end_ms = F.max("end_ms").over(
        user_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.withColumn(
            "after_pause", col("start_ms") - prev_max_end_ms > max_pause_ms
        )
        .withColumn("session", count_if("after_pause").over(user_window))
        .groupBy("user_id", "session")
        .agg(
            F.min("start_ms").alias("start_ms"),
            F.max("end_ms").alias("end_ms"),
            *[F.sum(name).alias(name) for name in count_columns],
        )
        .drop("session")
    )
