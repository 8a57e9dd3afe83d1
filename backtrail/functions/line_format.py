"""Parse and format comma-separated event lines, and format the two result files.

Fields are split on commas, with no quoting or whitespace trimming.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    day,
    lit,
    lpad,
    month,
    octet_length,
    pmod,
    regexp_replace,
    substring_index,
    translate,
    try_to_timestamp,
    unix_millis,
    when,
)

from backtrail.functions.time import DAY_MS, utc_date, floor_divide

TOO_FEW_FIELDS = "too_few_fields"
BAD_TIME = "bad_time"

# Supported event timestamp formats. Leading zeros are optional for month, day and hour, and a
# two-digit year means 20yy.
_LONG_YEAR_TIME = "M/d/yyyy H:mm:ss"
_SHORT_YEAR_TIME = "M/d/yy H:mm:ss"

# The regex encodes the calendar rules, so a single match validates a line and the date parser
# never throws. In verbose mode "\x20" is the space between date and time.
_REAL_TIME = r"""(?x:
    (?: (?: (?:0?[1-9]|1[0-2]) / (?:1\d|2[0-8]|0?[1-9])    # days that every month has
          | (?:0?[13-9]|1[0-2]) / (?:29|30)                # all months but February
          | (?:0?[13578]|1[02]) / 31
        ) / (?!0000) (?:\d{4}|\d\d)
      | 0?2/29/ (?:\d\d)? (?:0[48]|[2468][048]|[13579][26])    # every fourth year
      | 0?2/29/ (?:0[48]|[2468][048]|[13579][26])? 00          # every fourth century
    )
    \x20 (?:[01]?\d|2[0-3]) : [0-5]\d : [0-5]\d
)"""
_FIELD = "[^,]*+"
_COMPLETE_LINE = rf"\A{_FIELD},{_FIELD},{_FIELD},++[^,]"
_GOOD_LINE = rf"\A{_FIELD},{_REAL_TIME},{_FIELD},++[^,]"

_SEMICOLON_LINE = r"\A(?:[^,;]*+;){3}"
# Other export formatting errors with an unambiguous fix: (pattern, replacement), applied in order.
_REPAIRS = {
    "quoted fields": (r'^"([^",]*)","([^",]*)","([^",]*)","([^",]*)"\z', "$1,$2,$3,$4"),
    "spaces around the time": (r"^([^,]*), *+([^, ]+(?: [^, ]+){0,2}) *,", "$1,$2,"),
    "ISO date": (r"^([^,]*),(\d{4})-(\d\d)-(\d\d)[T ]", "$1,$3/$4/$2 "),
    "fraction or UTC mark": (r"^([^,]*,[^,]*:\d\d)(?:\.\d+)?(?:Z| UTC)?,", "$1,"),
}


def get_field(text: Column, place: int, separator: str = ",") -> Column:
    """Return the field at 1-based position ``place``, which must exist, ignoring later fields."""
    return substring_index(substring_index(text, separator, place), separator, -1)


def get_parse_error(line: Column) -> Column:
    """Return the error code for a malformed line, or null for a valid one.

    A valid line has a valid timestamp and a non-empty field after the event type.
    """
    return (
        when(line.rlike(_GOOD_LINE), None)
        .when(line.rlike(_COMPLETE_LINE), BAD_TIME)
        .otherwise(TOO_FEW_FIELDS)
    )


def parse_time(text: Column) -> Column:
    """Parse a timestamp field as UTC. Its line must have passed :func:`get_parse_error`."""
    utc_text = concat(text, lit("Z"))
    has_long_year = octet_length(get_field(get_field(text, 1, " "), 3, "/")) == 4
    return when(
        has_long_year, try_to_timestamp(utc_text, lit(f"{_LONG_YEAR_TIME}X"))
    ).otherwise(try_to_timestamp(utc_text, lit(f"{_SHORT_YEAR_TIME}X")))


def repair_line(line: Column) -> Column:
    """Fix known formatting errors. The line may still be malformed; see :func:`get_parse_error`."""
    line = when(line.rlike(_SEMICOLON_LINE), translate(line, ";", ",")).otherwise(line)
    for pattern, replacement in _REPAIRS.values():
        line = regexp_replace(line, pattern, replacement)
    return line


def is_serializable_as_line() -> Column:
    """Return whether a row's fields round-trip through :func:`format_event_line` and parsing."""
    text_fields = concat("user_id", "event_type", "extra")
    year = F.year(utc_date(unix_millis("ts")))
    has_separator = (
        text_fields.contains(",")
        | text_fields.contains("\r")
        | text_fields.contains("\n")
    )
    is_serializable = ~has_separator & (col("extra") != "") & year.between(1, 9999)
    return coalesce(is_serializable, lit(False))


def format_event_line() -> Column:
    """Format as ``user,MM/dd/yyyy HH:mm:ss,type,extra`` in UTC, ignoring the session time zone."""

    def zero_pad(number: Column, width: int = 2) -> Column:
        return lpad(number.cast("string"), width, "0")

    time_ms = unix_millis("ts")
    date = utc_date(time_ms)
    second_of_day = floor_divide(pmod(time_ms, lit(DAY_MS)), 1000)
    date_str = concat_ws(
        "/", zero_pad(month(date)), zero_pad(day(date)), zero_pad(F.year(date), 4)
    )
    time_str = concat_ws(
        ":",
        *[zero_pad(floor_divide(second_of_day, unit) % 60) for unit in (3600, 60, 1)],
    )
    return concat_ws(
        ",", "user_id", concat_ws(" ", date_str, time_str), "event_type", "extra"
    )


def format_counts_line() -> Column:
    """Format as ``user,type,count,weight``."""
    return concat_ws(",", "user_id", "event_type", "cnt", "weight")


def timeline_line() -> Column:
    """Format as ``user,type,0,c0,c1,...,``, including the trailing comma."""
    counts = col("counts").cast("array<string>")
    return concat_ws(",", "user_id", "event_type", counts, lit(""))
