"""Typed event tables.

Every operator works on *events*: rows of ``user_id, time_ms, event_id, event_type`` with non-null
user, time and type. :func:`usable_events` normalizes any table with such columns to this schema.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, unix_millis
from pyspark.sql.types import TimestampNTZType, TimestampType

from backtrail.functions.time import timestamp_ntz_to_ms


@dataclass(frozen=True)
class EventColumns:
    """Names of a table's user, time, type and ID columns. The ID breaks timestamp ties."""

    user: str = "user_id"
    time: str = "ts"
    type: str = "event_type"
    id: str = "event_id"


DEFAULT_COLUMNS = EventColumns()


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def require_columns(df: DataFrame, names: Sequence[str]) -> None:
    missing = [name for name in names if name not in df.columns]
    if missing:
        raise ValueError(f"the input lacks the columns {missing}; it has {df.columns}")


def is_usable(columns: EventColumns = DEFAULT_COLUMNS) -> Column:
    """Return a predicate for rows whose user, time and event type are all non-null."""
    return (
        col(columns.user).isNotNull()
        & col(columns.time).isNotNull()
        & col(columns.type).isNotNull()
    )


def usable_events(
    df: DataFrame,
    columns: EventColumns = DEFAULT_COLUMNS,
    keep: Sequence[Column | str] = (),
) -> DataFrame:
    """Normalize the usable rows to the event schema, passing through the columns in ``keep``.

    Timestamps are floored to milliseconds; those without a time zone are interpreted as UTC.
    """
    require_columns(df, astuple(columns))
    time_type = df.schema[columns.time].dataType
    if isinstance(time_type, TimestampType):
        time_ms = unix_millis(columns.time)
    elif isinstance(time_type, TimestampNTZType):
        time_ms = timestamp_ntz_to_ms(col(columns.time))
    else:
        raise ValueError(
            f"{columns.time} must be a timestamp, not {time_type.simpleString()}"
        )
    return df.filter(is_usable(columns)).select(
        col(columns.user).alias("user_id"),
        time_ms.alias("time_ms"),
        col(columns.id).alias("event_id"),
        col(columns.type).cast("string").alias("event_type"),
        *keep,
    )
