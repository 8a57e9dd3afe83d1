"""Streaming sources that read a landing directory recursively, with late-data handling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import timestamp_millis, unix_millis
from pyspark.sql.types import StructType

from backtrail.functions.time import HOUR_MS, WEEK_MS
from backtrail.operators.quality import MAX_DELAY_MS, is_early, is_late
from backtrail.sources.lines import with_source_file
from backtrail.sources.tables import usable_events

FEED_SCHEMA = (
    "event_id bigint, user_id string, ts timestamp, event_type string, extra string,"
    " received_at timestamp"
)
MAX_BATCH_BYTES = 256 * 1024**3

# An on-time row is at most MAX_DELAY_MS behind any row received before it. The extra hour lets
# files land slightly out of order.
_WATERMARK_DELAY = f"{MAX_DELAY_MS + HOUR_MS} milliseconds"
# Spark's watermark starts at 1970 and drops older rows, so shift stream time ~2,100 years ahead.
_STREAM_TIME_OFFSET_MS = 110_000 * WEEK_MS


def read_feed(
    spark: SparkSession,
    landing_dir: str,
    schema: StructType | str = FEED_SCHEMA,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Stream the Parquet files in ``landing_dir``, oldest first."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, recursiveFileLookup=True
    )
    return reader.schema(schema).parquet(landing_dir)


def read_line_feed(
    spark: SparkSession, landing_dir: str, max_batch_bytes: int = MAX_BATCH_BYTES
) -> DataFrame:
    """Stream the text files in ``landing_dir`` as ``file_name`` and ``line`` columns."""
    reader = spark.readStream.options(
        maxBytesPerTrigger=max_batch_bytes, recursiveFileLookup=True
    )
    return with_source_file(reader.text(landing_dir))


def is_on_time() -> Column:
    return ~is_late() & ~is_early()


def with_stream_time(df: DataFrame, time_ms: Column) -> DataFrame:
    """Add the watermarked ``stream_time`` column, used for windowing and state eviction.

    On-time rows stay ahead of the watermark if files land in order of receipt, to within an hour.
    """
    shifted = df.withColumn(
        "stream_time", timestamp_millis(time_ms + _STREAM_TIME_OFFSET_MS)
    )
    return shifted.withWatermark("stream_time", _WATERMARK_DELAY)


def window_start_ms() -> Column:
    """Return the start of a ``window`` over ``stream_time`` in unshifted epoch milliseconds."""
    return unix_millis("window.start") - _STREAM_TIME_OFFSET_MS


def on_time_events(feed: DataFrame) -> DataFrame:
    """Return the feed's usable, on-time rows as events.

    Lateness is computed from each row's own timestamps rather than a watermark, so it does not
    depend on micro-batch boundaries.
    """
    return usable_events(feed.filter(is_on_time()))
