"""Read and parse event text files with one ``user,time,eventType,extra`` record per line."""

from __future__ import annotations

import os
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_millis, unix_millis, when

from backtrail.functions import line_format
from backtrail.functions.time import resolve_wall_time
from backtrail.sources.tables import require_columns

EVENT_FIELDS = ("user_id", "ts", "event_type", "extra")

LineSource = str | os.PathLike | DataFrame | Iterable[str]


class MalformedLineError(ValueError):
    """Raised in strict mode when a line cannot be parsed as an event."""


def read_lines(spark: SparkSession, source: LineSource) -> DataFrame:
    """Read lines from a file or directory, a DataFrame with a ``line`` column, or strings."""
    if isinstance(source, DataFrame):
        require_columns(source, ["line"])
        return source
    if isinstance(source, (str, os.PathLike)):
        return with_source_file(spark.read.text(os.fspath(source)))
    return spark.createDataFrame([(line,) for line in source], "line string")


def with_source_file(text_df: DataFrame) -> DataFrame:
    """Select ``file_name`` (the full path) and ``line`` from a batch or streaming text scan."""
    return text_df.select("_metadata.file_path", "value").toDF("file_name", "line")


def parse_lines(lines: DataFrame, time_zone: str = "UTC") -> DataFrame:
    """Add the parsed event fields and a rejection ``reason``, which is null for valid lines.

    Times are wall-clock times in ``time_zone``; ``clock`` flags those skipped or repeated by a
    clock change such as DST. Malformed lines get a null ``ts`` instead of raising an error.
    """
    line = col("line")
    parsed = lines.withColumns(
        {
            "user_id": line_format.get_field(line, 1),
            "ts": line_format.get_field(line, 2),
            "event_type": line_format.get_field(line, 3),
            "extra": line_format.get_field(line, 4),
            "clock": lit("normal"),
            "reason": line_format.get_parse_error(line),
        }
    ).withColumn("ts", when(col("reason").isNull(), line_format.parse_time(col("ts"))))
    if time_zone == "UTC":
        return parsed
    resolved = resolve_wall_time(unix_millis("ts"), time_zone)
    return parsed.withColumns(
        {"ts": timestamp_millis(resolved.time_ms), "clock": resolved.clock}
    )


def valid_lines(parsed: DataFrame) -> DataFrame:
    """Return the successfully parsed events."""
    return parsed.filter(col("reason").isNull()).drop("line", "reason")


def rejected_lines(parsed: DataFrame) -> DataFrame:
    """Return the raw malformed lines with their source and rejection reason."""
    return parsed.filter(col("reason").isNotNull()).drop(*EVENT_FIELDS, "clock")


def recover_lines(rejected: DataFrame) -> DataFrame:
    """Repair and reparse rejected UTC lines, returning the recovered events with their source.

    Only formatting is repaired. Missing fields and invalid dates are never imputed.
    """
    repaired = rejected.drop("reason").withColumn(
        "line", line_format.repair_line(col("line"))
    )
    return valid_lines(parse_lines(repaired)).drop("clock")


def raise_on_rejected(rejected: DataFrame) -> None:
    """Raise :class:`MalformedLineError` if any line was rejected."""
    example = rejected.first()
    if example is not None:
        raise MalformedLineError(f"malformed event line: {example.asDict()}")
