"""End-to-end look-back analysis jobs for text files and typed tables."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, split

from backtrail.functions import line_format
from backtrail.operators import results
from backtrail.operators.lookback import Lookback
from backtrail.params import DEFAULT_PARAMS, LookbackParams
from backtrail.plans.ingest import staged
from backtrail.session import materialize, run_concurrently
from backtrail.sinks.files import check_file_count, drafts_for, write_lines, write_table
from backtrail.sources.lines import (
    LineSource,
    parse_lines,
    raise_on_rejected,
    read_lines,
    rejected_lines,
)
from backtrail.sources.tables import DEFAULT_COLUMNS, EventColumns, usable_events

# Subdirectories that a run writes under its output directory.
COUNTS_FOLDER = "EventCountsAndWeights"
TIMELINE_FOLDER = "TimeLine"
QUARANTINE_FOLDER = "Quarantine"

log = logging.getLogger(__name__)


class RunReport(NamedTuple):
    """Run metrics. ``ignored_rows`` counts malformed lines or rows missing a user, time or type."""

    ignored_rows: int
    event_rows: int
    users: int
    counted_rows: int
    timeline_rows: int
    weight_rows: int


def analyze_text(
    spark: SparkSession,
    source: LineSource,
    output_dir: str,
    partitions: int | None = None,
    params: LookbackParams = DEFAULT_PARAMS,
    *,
    on_malformed: Literal["quarantine", "fail"] = "quarantine",
    time_zone: str = "UTC",
) -> RunReport:
    """Analyse event lines and write two text outputs: counts with weights, and timelines.

    Lines have no event ID, so ties between decisions in the same second are broken by event type:
    the one that sorts last becomes the anchor.

    Args:
        source: a path to text files, a DataFrame with a ``line`` column, or the lines themselves.
        output_dir: must not contain output from another run. A failed run leaves no output.
        partitions: maximum number of files per output; by default Spark decides from the data size.
        on_malformed: quarantine malformed lines, or fail before any output is written.
        time_zone: the time zone of the lines' local timestamps.
    """
    if on_malformed not in ("quarantine", "fail"):
        raise ValueError(
            f"on_malformed must be 'quarantine' or 'fail', got {on_malformed!r}"
        )
    check_file_count(partitions)
    lines = parse_lines(read_lines(spark, source), time_zone).drop("extra", "clock")
    with (
        drafts_for(
            spark, output_dir, COUNTS_FOLDER, TIMELINE_FOLDER, QUARANTINE_FOLDER
        ) as paths,
        staged(lines) as parsed,
    ):
        counts_path, timeline_path, quarantine_path = paths
        if on_malformed == "fail":
            raise_on_rejected(rejected_lines(parsed))
        lookback = Lookback(
            usable_events(parsed.withColumn("event_id", lit(0))), params
        )
        result = _materialize_results(lookback, partitions)
        writers = [
            partial(write_lines, result, line_format.format_counts_line(), counts_path),
            partial(write_lines, result, line_format.timeline_line(), timeline_path),
        ]
        if on_malformed == "quarantine":
            writers.append(
                partial(write_table, rejected_lines(parsed), quarantine_path)
            )
        return _write_and_report(
            results.summarize_run(parsed, lookback, result), *writers
        )


def analyze_table(
    table: DataFrame,
    output_dir: str,
    partitions: int | None = None,
    params: LookbackParams = DEFAULT_PARAMS,
    *,
    columns: EventColumns = DEFAULT_COLUMNS,
) -> RunReport:
    """Analyse an event table and write two Parquet tables: counts with weights, and timelines."""
    check_file_count(partitions)
    lookback = Lookback(usable_events(table, columns), params)
    with drafts_for(
        table.sparkSession, output_dir, COUNTS_FOLDER, TIMELINE_FOLDER
    ) as paths:
        counts_path, timeline_path = paths
        result = _materialize_results(lookback, partitions)
        key_columns = ["user_id", "event_type"]
        return _write_and_report(
            results.summarize_run(table, lookback, result),
            partial(
                write_table, result.select(*key_columns, "cnt", "weight"), counts_path
            ),
            partial(write_table, result.select(*key_columns, "counts"), timeline_path),
        )


def read_text_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read :func:`analyze_text` output: count, weight and timeline line per user and event type."""

    def read_folder(folder: str) -> DataFrame:
        lines = spark.read.text(f"{output_dir}/{folder}").withColumn(
            "f", split("value", ",", 4)
        )
        return lines.withColumns({"user_id": col("f")[0], "event_type": col("f")[1]})

    join_keys = ["user_id", "event_type"]
    counts = read_folder(COUNTS_FOLDER).select(
        *join_keys,
        col("f")[2].cast("long").alias("cnt"),
        col("f")[3].cast("double").alias("weight"),
    )
    timelines = read_folder(TIMELINE_FOLDER).select(
        *join_keys, col("value").alias("timeline_line")
    )
    return counts.join(timelines, join_keys)


def read_table_output(spark: SparkSession, output_dir: str) -> DataFrame:
    """Read :func:`analyze_table` output: count, weight and timeline per user and event type."""
    counts = spark.read.parquet(f"{output_dir}/{COUNTS_FOLDER}")
    timelines = spark.read.parquet(f"{output_dir}/{TIMELINE_FOLDER}")
    return counts.join(timelines, ["user_id", "event_type"])


def _materialize_results(lookback: Lookback, partitions: int | None) -> DataFrame:
    sparse = results.sparse_results(lookback.users, lookback.events, lookback.params)
    if partitions is not None:
        sparse = sparse.repartition(partitions, "user_id")
    return results.densify_timelines(materialize(sparse))


def _write_and_report(summary: DataFrame, *writers: Callable[[], object]) -> RunReport:
    totals, *_ = run_concurrently(summary.sparkSession, [summary.first, *writers])
    report = RunReport(**totals.asDict())
    log.info("analysis finished: %s", report)
    return report
