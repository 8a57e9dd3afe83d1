"""Helpers for building small test inputs."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, raise_error

from backtrail.session import BROADCAST_BYTES, SLICE_ROWS

# Force small inputs through the large-scale code paths: prefilters and salted joins instead of
# broadcast joins, and event histories split into slices.
LARGE_SCALE_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    BROADCAST_BYTES: "400",
    SLICE_ROWS: "24",
}

TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
EVENT_SCHEMA = pa.schema(
    {
        "user_id": "string",
        "time_ms": "int64",
        "event_id": "int64",
        "event_type": "string",
    }
)
FEED_SCHEMA = pa.schema(
    {
        "event_id": "int64",
        "user_id": "string",
        "ts": TIMESTAMP_TYPE,
        "event_type": "string",
        "extra": "string",
        "received_at": TIMESTAMP_TYPE,
    }
)


def utc(*parts: int) -> dt.datetime:
    return dt.datetime(*parts, tzinfo=dt.timezone.utc)


def epoch_ms(timestamp: dt.datetime) -> int:
    return (timestamp - utc(1970, 1, 1)) // dt.timedelta(milliseconds=1)


def arrow_table(rows: Iterable[tuple], schema: pa.Schema) -> pa.Table:
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_events(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build events from ``(user, time_ms, type)`` tuples, with sequential IDs in input order."""
    events = [
        (user, time_ms, i, event_type)
        for i, (user, time_ms, event_type) in enumerate(rows)
    ]
    return spark.createDataFrame(arrow_table(events, EVENT_SCHEMA))


def make_feed(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Build a feed DataFrame from ``(event_id, user, ts, type, extra, received_at)`` tuples."""
    return spark.createDataFrame(arrow_table(rows, FEED_SCHEMA))


def fail_on_read(df: DataFrame) -> DataFrame:
    """Wrap ``df`` so that any Spark job that reads it fails."""
    return df.filter(raise_error(lit("stopped on purpose")).isNull())
