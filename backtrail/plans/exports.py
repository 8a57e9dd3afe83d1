"""Export the event history for downstream consumers, clustered by user or as text lines."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from backtrail.functions import line_format
from backtrail.operators.activity import rank_events_newest_first
from backtrail.sinks.files import (
    check_file_count,
    require_absent,
    write_lines,
    write_table,
)
from backtrail.sources.lines import EVENT_FIELDS, read_lines
from backtrail.sources.tables import require_columns


class ExportedLines(NamedTuple):
    lines: DataFrame
    unfit: DataFrame


def export_history(
    events: DataFrame, path: str, files: int, *, whole_users: bool = True
) -> DataFrame:
    """Write events clustered by user, newest first, to at most ``files`` files.

    With ``whole_users``, each user's history is written to a single file by a single task,
    regardless of its size. Otherwise a long history can span consecutive, evenly sized files.
    """
    check_file_count(files)
    require_absent(events.sparkSession, path)
    if whole_users:
        # The single shuffle and sort used for ranking also produce the required file layout.
        by_user = events.repartition(files, "user_id")
        return write_table(rank_events_newest_first(by_user, sliced=False), path)
    range_partitioned = rank_events_newest_first(events).repartitionByRange(
        files, "user_id", "seq"
    )
    return write_table(range_partitioned.sortWithinPartitions("user_id", "seq"), path)


def export_lines(table: DataFrame, output_dir: str) -> ExportedLines:
    """Write events as text under ``lines``, for consumers that only support the line format.

    Timestamps are written as whole seconds in UTC. Rows that would not otherwise round-trip, such
    as those with a comma in a field, are written unchanged to the ``unfit`` table.
    """
    require_columns(table, EVENT_FIELDS)
    lines_path = f"{output_dir}/lines"
    rejected_path = f"{output_dir}/unfit"
    require_absent(table.sparkSession, lines_path, rejected_path)
    write_lines(
        table.filter(line_format.is_serializable_as_line()),
        line_format.format_event_line(),
        lines_path,
    )
    rejected = write_table(
        table.filter(~line_format.is_serializable_as_line()), rejected_path
    )
    return ExportedLines(
        read_lines(table.sparkSession, lines_path).select("line"), rejected
    )
