"""Arithmetic on epoch milliseconds, independent of the session time zone."""

from __future__ import annotations

from typing import NamedTuple
from zoneinfo import ZoneInfo, ZoneInfoNotFoundError

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    date_from_unix_date,
    expr,
    floor,
    from_utc_timestamp,
    greatest,
    lit,
    pmod,
    timestamp_millis,
    unix_millis,
    when,
)

MINUTE_MS = 60 * 1000
HOUR_MS = 60 * MINUTE_MS
DAY_MS = 24 * HOUR_MS
WEEK_MS = 7 * DAY_MS


def floor_divide(duration: Column, unit: Column | int) -> Column:
    """Divide a non-negative ``duration`` by ``unit`` using exact 64-bit integer division."""
    return call_function("div", duration, lit(unit))


def period_index(time_ms: Column, width_ms: int) -> Column:
    """Return the index of the fixed-width period containing ``time_ms``; negative before 1970."""
    return floor_divide(time_ms - pmod(time_ms, lit(width_ms)), width_ms)


def utc_date(time_ms: Column) -> Column:
    return date_from_unix_date(period_index(time_ms, DAY_MS).cast("int"))


def timestamp_ntz_to_ms(timestamp_ntz: Column) -> Column:
    """Convert a TIMESTAMP_NTZ to epoch milliseconds, interpreting it as UTC."""
    since_epoch = timestamp_ntz - expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return floor(since_epoch.cast("decimal(18,6)") * 1000).cast("long")


class ResolvedTime(NamedTuple):
    time_ms: Column
    clock: Column


def check_time_zone(zone: str) -> None:
    try:
        ZoneInfo(zone)
    except (ZoneInfoNotFoundError, ValueError, OSError, TypeError) as error:
        raise ValueError(f"unknown time zone: {zone!r}") from error


def resolve_wall_time(wall_ms: Column, zone: str) -> ResolvedTime:
    """Convert a wall-clock time in ``zone``, encoded as if it were UTC, to an instant.

    The UTC offsets from a day earlier and a day later are both tried. ``clock`` is ``repeated``
    if both are valid (DST overlap) and ``skipped`` if neither is (DST gap). Both cases resolve to
    standard time, which has the smaller offset and so gives the later instant.
    """
    check_time_zone(zone)

    def to_wall_ms(instant_ms: Column) -> Column:
        return unix_millis(from_utc_timestamp(timestamp_millis(instant_ms), zone))

    def apply_offset_at(instant_ms: Column) -> Column:
        return wall_ms - (to_wall_ms(instant_ms) - instant_ms)

    before = apply_offset_at(wall_ms - DAY_MS)
    after = apply_offset_at(wall_ms + DAY_MS)
    before_valid = to_wall_ms(before) == wall_ms
    after_valid = to_wall_ms(after) == wall_ms
    same_offset = before == after
    return ResolvedTime(
        time_ms=when(same_offset, before)
        .when(before_valid == after_valid, greatest(before, after))
        .when(before_valid, before)
        .otherwise(after),
        clock=when(same_offset | (before_valid != after_valid), "normal")
        .when(before_valid, "repeated")
        .otherwise("skipped"),
    )
