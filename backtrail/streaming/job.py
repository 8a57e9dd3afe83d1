"""Build, run and resume streaming jobs.

A job stores its tables and checkpoints under one output directory. Rebuilding the job with the same
directory resumes it; all sinks are idempotent and skip batches that are already committed.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from contextlib import ExitStack
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from backtrail.session import changed_settings
from backtrail.sinks.files import is_local_filesystem
from backtrail.sinks.parts import UpsertTable

# No job here emits rows when the watermark advances. A no-data micro-batch would only evict old
# state, which the next batch with data does anyway.
_QUERY_SETTINGS = {"spark.sql.streaming.noDataMicroBatches.enabled": "false"}

# On local disk, Spark's default manager spawns several shell processes per checkpoint file.
_FILE_MANAGER = "spark.sql.streaming.checkpointFileManagerClass"
_LOCAL_FILE_MANAGER = "org.apache.spark.sql.execution.streaming.checkpointing.FileSystemBasedCheckpointFileManager"


class RowsDroppedError(ValueError):
    """Raised when files land so far out of order that the watermark drops on-time rows."""


@dataclass(frozen=True)
class StreamJob:
    """Streaming queries that are ready to start, plus a reader for their main output table.

    A run raises :class:`RowsDroppedError` after any batch in which the watermark dropped rows.
    """

    spark: SparkSession
    output_dir: str
    writers: Sequence[DataStreamWriter]
    read: Callable[[], DataFrame]

    def catch_up(self) -> None:
        """Process all available data, then stop."""
        self._run(availableNow=True)

    def run_forever(self, trigger_interval: str = "1 minute") -> None:
        """Poll for new files every ``trigger_interval`` until a query fails or all are stopped."""
        self._run(processingTime=trigger_interval)

    def _run(self, **trigger) -> None:
        settings = dict(_QUERY_SETTINGS)
        if is_local_filesystem(self.spark, self.output_dir):
            settings[_FILE_MANAGER] = self.spark.conf.get(
                _FILE_MANAGER, _LOCAL_FILE_MANAGER
            )
        with ExitStack() as cleanup:
            running = []
            with changed_settings(self.spark, settings):
                for writer in self.writers:
                    running.append(writer.trigger(**trigger).start())
                    cleanup.callback(running[-1].stop)
            last_checked = dict.fromkeys(running)
            while running:
                running = [
                    query for query in running if not query.awaitTermination(timeout=1)
                ]
                for query, last_timestamp in last_checked.items():
                    if (
                        progress := query.lastProgress
                    ) and progress.timestamp != last_timestamp:
                        _raise_on_dropped_rows(query)
                        last_checked[query] = progress.timestamp


def _raise_on_dropped_rows(query: StreamingQuery) -> None:
    for progress in query.recentProgress:
        if dropped := sum(
            state.numRowsDroppedByWatermark for state in progress.stateOperators
        ):
            raise RowsDroppedError(
                f"the watermark dropped {dropped} on-time rows or partial counts in batch"
                f" {progress.batchId}; land files in order of receipt and rebuild the job's folder"
            )


def build_foreach_batch_job(
    stream: DataFrame,
    output_dir: str,
    process_batch: Callable[[DataFrame, int], None],
    read_output: Callable[[], DataFrame],
) -> StreamJob:
    """Build an update-mode ``foreachBatch`` job. ``process_batch`` must be idempotent."""
    writer = (
        stream.writeStream.outputMode("update")
        .option("checkpointLocation", f"{output_dir}/checkpoint")
        .foreachBatch(process_batch)
    )
    return StreamJob(stream.sparkSession, output_dir, [writer], read_output)


def build_upsert_job(
    stream: DataFrame,
    output_dir: str,
    key: Sequence[str],
    segment: Column | None = None,
) -> StreamJob:
    """Build a job that upserts a streaming aggregate into ``<output_dir>/table`` on every batch."""
    table = UpsertTable(stream.sparkSession, f"{output_dir}/table", key, segment)

    def upsert_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not table.upsert(batch_df, batch_id):
            # Spark commits a batch's state only once the batch has been fully consumed.
            batch_df.write.format("noop").mode("append").save()

    return build_foreach_batch_job(stream, output_dir, upsert_batch, table.read)


def build_append_job(
    stream: DataFrame, output_dir: str, **side_outputs: DataFrame
) -> StreamJob:
    """Build an exactly-once append job for ``<output_dir>/table`` and each named side output."""
    spark = stream.sparkSession
    writers = [
        df.writeStream.format("parquet").options(
            path=f"{output_dir}/{name}",
            checkpointLocation=f"{output_dir}/checkpoint/{name}",
        )
        for name, df in {"table": stream, **side_outputs}.items()
    ]
    reader = spark.read.schema(stream.schema)
    return StreamJob(
        spark, output_dir, writers, lambda: reader.parquet(f"{output_dir}/table")
    )
