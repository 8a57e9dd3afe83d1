"""Streaming sessionization and inactivity detection.

Spark's ``session_window`` emits a session only after the watermark passes it, and shuffles all of
a user's rows to one task. Here each batch is pre-aggregated into spans and merged with nearby
stored spans, so open sessions are visible and the result does not depend on arrival order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lead, lit

from backtrail.functions.time import DAY_MS, WEEK_MS, period_index
from backtrail.operators.lookback import has_event_type
from backtrail.operators.spans import SESSION_GAP_MS, merge_spans, to_spans
from backtrail.params import CHURN, TROUBLE_TYPES
from backtrail.session import materialize
from backtrail.sinks.files import pin_settings
from backtrail.sinks.parts import UpsertTable
from backtrail.streaming.feeds import on_time_events
from backtrail.streaming.job import StreamJob, build_foreach_batch_job

INACTIVITY_TIMEOUT_MS = 14 * DAY_MS


def track_sessions(
    feed: DataFrame,
    output_dir: str,
    max_pause_ms: int = SESSION_GAP_MS,
    trouble_types: Sequence[str] = TROUBLE_TYPES,
) -> StreamJob:
    """Sessionize on-time rows, including open sessions. A delayed row can merge two sessions."""
    counts = {
        "cnt": lit(True),
        "trouble_cnt": has_event_type(trouble_types),
        "churn_cnt": has_event_type([CHURN]),
    }
    store = _SpanStore(feed.sparkSession, output_dir, max_pause_ms, **counts)

    def read_sessions() -> DataFrame:
        return (
            store.table.read()
            .withColumn("churned", col("churn_cnt") > 0)
            .drop("churn_cnt")
        )

    return build_foreach_batch_job(
        on_time_events(feed), output_dir, store.merge, read_sessions
    )


def track_silences(
    feed: DataFrame, output_dir: str, silence_ms: int = INACTIVITY_TIMEOUT_MS
) -> StreamJob:
    """Report inactivity gaps longer than ``silence_ms`` as of the feed's latest event time.

    The table stores each user's activity spans, plus the latest event time as one metadata value.
    Advancing time therefore rewrites no rows, and a batch updates only the users it contains.
    """
    store = _SpanStore(feed.sparkSession, output_dir, silence_ms)

    def read_gaps() -> DataFrame:
        timed_out = lit(store.table.notes().get("end_ms")) - col("end_ms") > silence_ms
        next_start = lead("start_ms").over(
            Window.partitionBy("user_id").orderBy("start_ms")
        )
        gaps = store.table.read().withColumn("resumed_ms", next_start).filter(timed_out)
        return gaps.select(
            "user_id", col("end_ms").alias("silent_from_ms"), "resumed_ms"
        )

    return build_foreach_batch_job(
        on_time_events(feed), output_dir, store.merge, read_gaps
    )


class _SpanStore:
    """Activity spans partitioned by end week. A merge skips weeks too old to be affected."""

    def __init__(
        self, spark: SparkSession, output_dir: str, max_pause_ms: int, **counts: Column
    ) -> None:
        pin_settings(spark, output_dir, {"max_pause_ms": max_pause_ms})
        self._max_pause_ms = max_pause_ms
        self._counts = counts
        week = period_index(col("end_ms"), WEEK_MS)
        key = ["end_ms", "user_id"]
        self.table = UpsertTable(
            spark, f"{output_dir}/table", key, segment=week, order=key
        )

    def merge(self, events: DataFrame, batch_id: int) -> None:
        spans = materialize(to_spans(events, self._max_pause_ms, **self._counts))
        reopened = None
        max_event_time = greatest(
            F.max("end_ms"), lit(self.table.notes().get("end_ms"))
        )
        start_ms, end_ms = spans.agg(F.min("start_ms"), max_event_time).first()
        if start_ms is not None and self.table.last_batch() is not None:
            since_ms = start_ms - self._max_pause_ms
            recent = self.table.read(lambda week: week >= since_ms // WEEK_MS)
            candidates = recent.filter(col("end_ms") >= since_ms)
            reopened = materialize(candidates.join(spans, "user_id", "left_semi"))
            spans = reopened.unionByName(spans)
        merged = merge_spans(spans, self._max_pause_ms)
        self.table.upsert(merged, batch_id, cleared=reopened, end_ms=end_ms)
