"""Tests for parsing, recovering and exporting event lines. All malformed lines are synthetic."""

from __future__ import annotations

import datetime as dt
from itertools import product
from zoneinfo import ZoneInfo

import pytest
from pyspark.sql.functions import col, unix_millis

from backtrail.plans.exports import export_lines
from backtrail.sources.lines import (
    EVENT_FIELDS,
    valid_lines,
    parse_lines,
    read_lines,
    recover_lines,
    rejected_lines,
)
from tests.build import epoch_ms, make_feed, utc
from tests.compare import assert_same_rows, rows_of

EVENT_TIME = utc(2025, 1, 2, 9, 5, 7)
VALID_LINES = {
    "u,01/02/2025 09:05:07,Voice,3": ("u", EVENT_TIME, "Voice", "3"),
    "u,1/2/25 9:05:07,Voice,3,4": ("u", EVENT_TIME, "Voice", "3"),
    ",1/2/25 9:05:07,,,,x": ("", EVENT_TIME, "", ""),
    'null,1/2/25 9:05:07, "Voice", ': ("null", EVENT_TIME, ' "Voice"', " "),
    "📶,1/2/25 9:05:07,é,ß": ("📶", EVENT_TIME, "é", "ß"),
}
TOO_FEW_FIELDS = [
    "",
    ",,,,",
    "u,1/2/25 9:05:07,Voice",
    "u,1/2/25 9:05:07,Voice,,,",
    "u,nonsense",
]
BAD_TIMES = [
    "",
    " 1/2/25 9:05:07",
    "1/2/25 9:05:07 ",
    "1/2/25  9:05:07",
    "1/2/025 9:05:07",
    "1/2/20250 9:05:07",
    "001/2/25 9:05:07",
    "1/2/25 24:00:00",
    "1/2/25 9:60:07",
    "1/2/25 9:05:60",
    "1/2/25 9:5:07",
    "１/2/25 9:05:07",
    "2025-01-02 09:05:07",
]


def test_parses_fields_verbatim_and_reports_rejection_reasons(spark):
    reasons = dict.fromkeys([*TOO_FEW_FIELDS, None], "too_few_fields")
    reasons |= {f"u,{time},Voice,3": "bad_time" for time in BAD_TIMES}
    parsed = parse_lines(read_lines(spark, [*VALID_LINES, *reasons]))
    assert_same_rows(
        valid_lines(parsed).select(*EVENT_FIELDS), list(VALID_LINES.values())
    )
    assert dict(rows_of(rejected_lines(parsed))) == reasons


def test_accepts_valid_dates_and_rejects_invalid_dates(spark):
    years = [f"{year:04}" for year in range(10_000)] + [
        f"{year:02}" for year in range(100)
    ]
    dates = [*product(range(14), range(33), ["2023", "24", "0000", "1582"])]
    dates += [(2, 29, year) for year in years]

    def to_midnight_ms(month, day, year):
        try:
            return epoch_ms(utc(int(year) + 2000 * (len(year) == 2), month, day))
        except ValueError:
            return None

    expected = {
        "u,{}/{}/{} 0:00:00,Voice,3".format(*date): to_midnight_ms(*date)
        for date in dates
    }
    parsed = parse_lines(read_lines(spark, expected))
    assert dict(rows_of(parsed.select("line", unix_millis("ts")))) == expected
    assert parsed.filter(col("reason").isNull() == col("ts").isNull()).isEmpty()


@pytest.mark.parametrize(
    "zone", ["America/New_York", "Europe/Berlin", "Australia/Lord_Howe"]
)
def test_local_times_match_zoneinfo_for_a_full_year(spark, zone):
    def resolve_local_time(ts):
        first, second = (
            epoch_ms(ts.replace(tzinfo=ZoneInfo(zone), fold=f)) for f in (0, 1)
        )
        clock = (
            "normal" if first == second else "repeated" if first < second else "skipped"
        )
        return max(first, second), clock

    local_times = [
        dt.datetime(2024, 1, 1) + dt.timedelta(minutes=30 * i) for i in range(366 * 48)
    ]
    expected = [
        (f"u,{ts:%m/%d/%Y %H:%M:%S},Voice,3", *resolve_local_time(ts))
        for ts in local_times
    ]
    parsed = parse_lines(read_lines(spark, [row[0] for row in expected]), zone)
    assert {row[2] for row in expected} == {"normal", "repeated", "skipped"}
    assert_same_rows(parsed.select("line", unix_millis("ts"), "clock"), expected)


@pytest.mark.parametrize("zone", ["Mars/Olympus", "", "America"])
def test_rejects_unknown_time_zone(spark, zone):
    with pytest.raises(ValueError, match="unknown time zone"):
        parse_lines(read_lines(spark, []), zone)


def test_recovery_repairs_only_formatting_errors(spark):
    recoverable = [
        "u;01/02/2025 09:05:07;Voice;3",
        "u;01/02/2025 09:05:07;Voice;3;more",
        '"u","01/02/2025 09:05:07","Voice","3"',
        "u,  01/02/25 09:05:07 UTC ,Voice,3",
        "u,2025-01-02T09:05:07.250Z,Voice,3",
    ]
    unrecoverable = [
        "u,27/11/2024 09:05:07,Voice,3",
        "u,01/02/2025,Voice,3",
        *TOO_FEW_FIELDS,
    ]
    unrecoverable += ["u;1/1/25 0:00:00;Voice;", "u;1/1/25 0:00:00;Voice;;"]
    rejected = rejected_lines(
        parse_lines(read_lines(spark, [*recoverable, *unrecoverable]))
    )
    assert rows_of(recover_lines(rejected)) == [("u", EVENT_TIME, "Voice", "3")] * len(
        recoverable
    )


def test_exported_lines_round_trip_without_losing_rows(spark, out):
    ts_in_session_dst_gap = utc(2024, 9, 29, 3)
    exportable = [
        ("u", EVENT_TIME, "Voice", '"3"'),
        ("", utc(1969, 12, 31, 23, 59, 59), "", " "),
        ("📶", utc(14, 12, 1), "Churn ", "x"),
        ("u", ts_in_session_dst_gap, "Voice", "3"),
    ]
    rejected = [
        ("a,b", EVENT_TIME, "Voice", "3"),
        ("u", EVENT_TIME, "Voice", "two\nlines"),
        ("u", EVENT_TIME, "Voice", ""),
        ("u", EVENT_TIME, "Voice", None),
        ("u", None, "Voice", "3"),
    ]
    result = export_lines(
        make_feed(spark, [(1, *row, EVENT_TIME) for row in exportable + rejected]), out
    )
    assert_same_rows(parse_lines(result.lines).select(*EVENT_FIELDS), exportable)
    assert_same_rows(result.unfit.select(*EVENT_FIELDS), rejected)
