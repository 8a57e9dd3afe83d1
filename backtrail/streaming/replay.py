"""Replay historical data through a streaming job to see what it would have reported."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession

from backtrail.session import run_concurrently, scratch_path
from backtrail.sinks.files import publish_in_order, working_folder
from backtrail.sources.deliveries import DEFAULT_DELIVERIES, split_deliveries
from backtrail.streaming.feeds import MAX_BATCH_BYTES, read_feed, read_line_feed
from backtrail.streaming.job import StreamJob

JobBuilder = Callable[[DataFrame, str], StreamJob]

# Small row groups let several tasks read one landed file in parallel.
_ROW_GROUP_BYTES = 2 * 1024**2


def replay_feed(
    df: DataFrame,
    build_job: JobBuilder,
    num_deliveries: int = DEFAULT_DELIVERIES,
    max_batch_bytes: int = MAX_BATCH_BYTES,
) -> DataFrame:
    """Replay a stored feed in order of receipt and return the job's final table.

    The job stops after each delivery and resumes from its checkpoint, as it would on a schedule.
    Files within a delivery are also ordered, because a large delivery spans several micro-batches.
    """
    writers = [
        delivery.repartitionByRange("received_at", "event_id")
        .write.format("parquet")
        .options(maxRecordsPerFile=0, **{"parquet.block.size": _ROW_GROUP_BYTES})
        for delivery in split_deliveries(df, "received_at", num_deliveries)
    ]
    read_stream = partial(read_feed, schema=df.schema, max_batch_bytes=max_batch_bytes)
    return _replay(df.sparkSession, writers, read_stream, build_job)


def replay_lines(
    archive: DataFrame, build_job: JobBuilder, num_deliveries: int = DEFAULT_DELIVERIES
) -> DataFrame:
    """Replay an archive of ``line_id`` and ``line`` as text files; see :func:`replay_feed`."""
    writers = [
        delivery.select("line").write.format("text")
        for delivery in split_deliveries(archive, "line_id", num_deliveries)
    ]
    return _replay(archive.sparkSession, writers, read_line_feed, build_job)


def _replay(
    spark: SparkSession,
    writers: Sequence[DataFrameWriter],
    read_stream: Callable[[SparkSession, str], DataFrame],
    build_job: JobBuilder,
) -> DataFrame:
    with working_folder(spark, "landing") as work_dir:
        staging = {f"{work_dir}/drafts/{i}": writer for i, writer in enumerate(writers)}
        run_concurrently(
            spark, [partial(writer.save, path) for path, writer in staging.items()]
        )
        job = None
        for i, path in enumerate(staging):
            publish_in_order(spark, path, f"{work_dir}/landed/{i}")
            job = job or build_job(
                read_stream(spark, f"{work_dir}/landed"), scratch_path(spark, "replay")
            )
            job.catch_up()
    return job.read()
