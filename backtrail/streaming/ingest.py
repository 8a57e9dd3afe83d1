"""Streaming ingestion: parse incoming text files and deduplicate resent events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, octet_length, sha2, unix_millis, when

from backtrail.operators.skew import deduplicate_within_batches
from backtrail.sinks.parts import UpsertTable
from backtrail.sources.lines import (
    EVENT_FIELDS,
    valid_lines,
    parse_lines,
    rejected_lines,
)
from backtrail.sources.tables import is_usable
from backtrail.streaming.feeds import is_on_time, with_stream_time
from backtrail.streaming.job import StreamJob, build_append_job, build_foreach_batch_job


def ingest_lines(
    lines: DataFrame, output_dir: str, time_zone: str = "UTC"
) -> StreamJob:
    """Append valid lines to ``<output_dir>/table`` and the rest to ``<output_dir>/quarantine``."""
    events = UpsertTable(lines.sparkSession, f"{output_dir}/table")
    quarantine = UpsertTable(lines.sparkSession, f"{output_dir}/quarantine")

    def write_batch(parsed: DataFrame, batch_id: int) -> None:
        parsed.persist()
        try:
            events.upsert(valid_lines(parsed).select(*EVENT_FIELDS), batch_id)
            quarantine.upsert(rejected_lines(parsed), batch_id)
        finally:
            parsed.unpersist()

    return build_foreach_batch_job(
        parse_lines(lines, time_zone), output_dir, write_batch, events.read
    )


def drop_resends(feed: DataFrame, output_dir: str) -> StreamJob:
    """Deduplicate on-time events, ignoring their IDs; route late and early rows to ``off_time``.

    An event stays in state until no on-time duplicate can arrive. Bursts of duplicates are reduced
    before the shuffle so that they do not skew the task holding the event's state.
    """
    usable = feed.filter(is_usable())
    on_time = deduplicate_within_batches(
        usable.filter(is_on_time()).select(*EVENT_FIELDS)
    )
    deduplicated = (
        with_stream_time(on_time, unix_millis("ts"))
        .withColumn("payload", _payload_or_digest())
        .dropDuplicates(["user_id", "ts", "event_type", "payload", "stream_time"])
        .select(*EVENT_FIELDS)
    )
    return build_append_job(
        deduplicated, output_dir, off_time=usable.filter(~is_on_time())
    )


def _payload_or_digest() -> Column:
    """Return ``extra`` if shorter than its SHA-256 digest, else the digest, to limit state size."""
    digest_length = 64
    is_short = octet_length("extra") < digest_length
    return when(is_short, col("extra")).otherwise(sha2("extra", 256))
