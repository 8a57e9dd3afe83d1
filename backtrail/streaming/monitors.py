"""Streaming monitors over the on-time rows of a feed.

Windowed counts are upserted rather than appended: append mode would emit a window only after the
watermark passes it, which is a day too late for an alert. The watermark bounds the state size.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, lit

from backtrail.functions.time import WEEK_MS, period_index
from backtrail.operators.lookback import has_event_type
from backtrail.operators.skew import LookupTable
from backtrail.params import CHURN, DEFAULT_PARAMS, TROUBLE_TYPES
from backtrail.session import materialize
from backtrail.sinks.files import pin_settings
from backtrail.sinks.parts import UpsertTable
from backtrail.streaming.feeds import on_time_events, window_start_ms, with_stream_time
from backtrail.streaming.job import StreamJob, build_foreach_batch_job, build_upsert_job


def count_types_hourly(feed: DataFrame, output_dir: str) -> StreamJob:
    """Count events per UTC hour and event type."""
    counts = (
        with_stream_time(on_time_events(feed), col("time_ms"))
        .groupBy(F.window("stream_time", "1 hour"), "event_type")
        .agg(count("*").alias("cnt"))
        .select(window_start_ms().alias("hour_ms"), "event_type", "cnt")
    )
    week = period_index(col("hour_ms"), WEEK_MS)
    return build_upsert_job(
        counts, output_dir, key=["hour_ms", "event_type"], segment=week
    )


def alert_on_trouble(
    feed: DataFrame,
    output_dir: str,
    min_rows: int = 3,
    window: str = "60 minutes",
    slide: str = "15 minutes",
    trouble_types: Sequence[str] = TROUBLE_TYPES,
) -> StreamJob:
    """Emit one alert per user and sliding window with at least ``min_rows`` trouble events.

    The alert is emitted as soon as the threshold is reached. Further events update the same alert.
    """
    alerts = (
        with_stream_time(
            on_time_events(feed.filter(has_event_type(trouble_types))), col("time_ms")
        )
        .groupBy("user_id", F.window("stream_time", window, slide))
        .agg(count("*").alias("trouble_cnt"), F.max("time_ms").alias("last_trouble_ms"))
        .filter(col("trouble_cnt") >= min_rows)
        .withColumn("window_start_ms", window_start_ms())
        .select("user_id", "window_start_ms", "trouble_cnt", "last_trouble_ms")
    )
    week = period_index(col("window_start_ms"), WEEK_MS)
    return build_upsert_job(
        alerts, output_dir, key=["user_id", "window_start_ms"], segment=week
    )


def pair_churns_with_trouble(
    feed: DataFrame,
    output_dir: str,
    horizon_ms: int = DEFAULT_PARAMS.horizon_ms,
    trouble_types: Sequence[str] = TROUBLE_TYPES,
) -> StreamJob:
    """Join each churn to the user's trouble events in its lookback horizon and append the pairs.

    A stream-stream join would permanently fix how each user is partitioned across tasks. Instead,
    churn and trouble events are stored in a table partitioned by week, and each batch is joined to
    the relevant time range. Only currently skewed users are salted, and the result does not depend
    on arrival order.
    """
    spark = feed.sparkSession
    pin_settings(
        spark, output_dir, {"horizon_ms": horizon_ms, "trouble_types": trouble_types}
    )
    pairs = UpsertTable(spark, f"{output_dir}/table")
    week = period_index(col("time_ms"), WEEK_MS)
    history = UpsertTable(spark, f"{output_dir}/seen", segment=week, order=["time_ms"])

    def join_batch(events: DataFrame, batch_id: int) -> None:
        events = materialize(events)
        candidates = events.withColumn("is_new", lit(True))
        first_ms, last_ms = events.agg(F.min("time_ms"), F.max("time_ms")).first()
        if first_ms is not None and history.last_batch() is not None:
            low = first_ms - horizon_ms
            high = last_ms + horizon_ms
            in_range = history.read(
                lambda seg: low // WEEK_MS <= seg <= high // WEEK_MS
            )
            in_range = in_range.filter(col("time_ms").between(low, high))
            candidates = candidates.unionByName(
                in_range.withColumn("is_new", lit(False))
            )
        pairs.upsert(_new_pairs(candidates, horizon_ms, trouble_types), batch_id)
        history.upsert(events, batch_id)

    relevant = on_time_events(feed.filter(has_event_type([CHURN, *trouble_types])))
    return build_foreach_batch_job(relevant, output_dir, join_batch, pairs.read)


def _new_pairs(
    df: DataFrame, horizon_ms: int, trouble_types: Sequence[str]
) -> DataFrame:
    """Return the churn-trouble pairs in which at least one event ``is_new``.

    The range join uses horizon-wide bins, so a churn joins to its own bin and the previous one.
    """
    period = period_index(col("time_ms"), horizon_ms)
    gap_ms = col("gap_ms")
    churns = df.filter(has_event_type([CHURN])).select(
        "user_id",
        explode(array(period, period - 1)).alias("period"),
        col("event_id").alias("churn_event_id"),
        col("time_ms").alias("churn_ms"),
        col("is_new").alias("churn_is_new"),
    )
    return (
        LookupTable(materialize(churns), on=["user_id", "period"])
        .join_to(
            df.filter(has_event_type(trouble_types)).withColumn("period", period),
            few_match=True,
        )
        .withColumn("gap_ms", col("churn_ms") - col("time_ms"))
        .filter(
            gap_ms.between(0, horizon_ms - 1) & (col("is_new") | col("churn_is_new"))
        )
        .select(
            "user_id", "churn_event_id", "churn_ms", "event_id", "event_type", "gap_ms"
        )
    )
