"""Small synthetic test tables with a high density of edge cases.

Timestamps use offsets that fall exactly on, just before and just after bucket, horizon, session
and lateness boundaries. Duplicate IDs, timestamps and whole rows are common.
"""

from __future__ import annotations

import datetime as dt
import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.build import FEED_SCHEMA, arrow_table, epoch_ms, utc

MS = 1000
MINUTE = 60_000 * MS
HOUR = 60 * MINUTE
DAY = 24 * HOUR

HEAVY_USER = "777"
EDGE_CASE_USERS = ["", "null", "07", "7", "7 ", "é5", "é5", "０", "📶0"]
COMMON_TYPES = ["Voice", "Data", "Dropout", "SlowLink", "Complaint"]
EDGE_CASE_TYPES = ["", "churn", "Churn ", " Renew", "RENEW", "Ｖoice", "📶", "Text"]
EVENT_GAPS = [
    0,
    0,
    1,
    999,
    MS,
    3999 * MS,
    4000 * MS,
    MINUTE - MS,
    MINUTE,
    5 * MINUTE,
    10 * MINUTE,
]
LONG_EVENT_GAPS = [
    boundary + offset
    for boundary in (30 * MINUTE, HOUR, 102 * MINUTE, DAY, 7 * DAY, 14 * DAY)
    for offset in (-MS, 0, MS)
]
DELAYS = [0, MS, MINUTE, MINUTE, HOUR, 23 * HOUR, DAY, DAY + 1, -1, 40 * DAY]
END_TIMES = [
    utc(2025, 3, 9, 3),
    utc(2025, 3, 1),
    utc(2025, 3, 30, 12),
    utc(2024, 11, 3, 2),
]

MIXES = [
    (4, "Complaint", 2.0, 8.5),
    (0, "Voice", 40.0, 20.0),
    (1, "Data", 30.0, 30.0),
    (2, "Dropout", 0.0, 20.0),
    (7, "SlowLink", 10.0, 21.5),
    (9, "NeverSeen", 5.0, 1.0),
]
RUNS = [
    (1, 60, 100, "Churn,Renew", 4),
    (2, 2_147_483_647, 2_147_483_647, "Renew,Renew,", 2_147_483_647),
    (3, 600, -1, "Complaint, Renew", 1),
    (4, 600, -2, "Churn", 1),
    (5, 600, 3, ",", 1),
    (6, 0, 3, "Churn", -1),
    (7, 60, None, "Churn", 1),
    (8, 60, 3, None, 1),
    (9, 60, 100, "Churn,Renew", 4),
]
MALFORMED_LINES = [
    "",
    "user,time,type,extra",
    "1,01/02/2025 10:00:00,Voice",
    "1,01/02/2025 10:00:00,Voice,,,",
    "1;01/02/2025 10:00:00;Voice;3",
    '"1","01/02/2025 10:00:00","Voice","3"',
    "1,02/29/2025 10:00:00,Voice,3",
    "1,01/02/2025 24:00:00,Voice,3",
    "1, 01/02/2025 10:00:00,Voice,3",
    "1,2025-01-02T10:00:00.250Z,Voice,3",
    "1,2025-02-30T10:00:00,Voice,3",
]


def _history(
    rng: random.Random, user: str, num_rows: int, end: dt.datetime
) -> list[tuple]:
    allow_inflections = rng.random() < 0.85
    time_us, history = epoch_ms(end) * MS, []
    for i in range(num_rows):
        if allow_inflections and rng.random() < (0.6 if i < 2 else 0.06):
            event_type = rng.choice(["Churn", "Renew"])
        else:
            event_type = rng.choice(
                EDGE_CASE_TYPES if rng.random() < 0.1 else COMMON_TYPES
            )
        event_id = rng.choice(
            [rng.randrange(-20, 3000), 2**63 - 1 - rng.randrange(3000)]
        )
        extra = rng.choice([None, "", "1", "a,b"])
        history.append(
            (event_id, user, time_us, event_type, extra, time_us + rng.choice(DELAYS))
        )
        time_us -= rng.choice(LONG_EVENT_GAPS if rng.random() < 0.12 else EVENT_GAPS)
    return history


def _inject_duplicates_and_nulls(rng: random.Random, rows: list[tuple]) -> list[tuple]:
    """Add exact duplicates, redeliveries, duplicates with a new ID and rows with a null field."""
    dirty_rows = rows + rng.sample(rows, len(rows) // 10)
    dirty_rows += [
        row for row in rows if row[3] in ("Churn", "Renew") and rng.random() < 0.3
    ]
    for event_id, *fields, received_us in rng.sample(rows, len(rows) // 10):
        if rng.random() < 0.5:
            fields[rng.randrange(len(fields))] = None
        new_id = rng.choice([event_id, rng.randrange(3000)])
        dirty_rows.append((new_id, *fields, received_us + rng.choice([0, HOUR])))
    rng.shuffle(dirty_rows)
    return dirty_rows


def _generate_feed(rng: random.Random) -> list[tuple]:
    rows = _history(rng, HEAVY_USER, 400, END_TIMES[0])
    last_us = rows[0][2]
    rows += [(2**63 - 1, HEAVY_USER, last_us, "Renew", "1", last_us)] * 80 + [
        rows[30]
    ] * 90
    rows += _history(rng, "1970", 12, utc(1970, 1, 1, 0, 5))
    for user in [*EDGE_CASE_USERS, *map(str, range(100, 135))]:
        rows += _history(
            rng, user, rng.choice([1, 2, 4, 15, 30, 90]), rng.choice(END_TIMES)
        )
    min_received_us = epoch_ms(utc(2024, 11, 1)) * MS
    return _inject_duplicates_and_nulls(
        rng, [(*row[:5], max(row[5], min_received_us)) for row in rows]
    )


def _generate_lines(rng: random.Random, feed: list[tuple]) -> list[tuple]:
    lines = [(f"site{i % 2}.txt", line) for i, line in enumerate(MALFORMED_LINES)]
    for _, user, time_us, event_type, _, _ in feed:
        if None not in (user, time_us, event_type):
            ts = utc(1970, 1, 1) + dt.timedelta(microseconds=time_us)
            short_ts = f"{ts.month}/{ts.day}/{ts:%y} {ts.hour}:{ts:%M:%S}"
            time = (
                short_ts
                if ts.year > 2000 and rng.random() < 0.3
                else f"{ts:%m/%d/%Y %H:%M:%S}"
            )
            line = f"{user},{time},{event_type},{rng.choice(['1', ',x', ' ', 'a,b,,'])}"
            lines.append((f"site{rng.randrange(4)}.txt", line))
    rng.shuffle(lines)
    return [(line_id, *line) for line_id, line in enumerate(lines)]


def write_edge_case_tables(
    output_dir: Path, seed: int = 1, empty: bool = False
) -> None:
    rng = random.Random(seed)
    feed = _generate_feed(rng)
    split_index = len(feed) * 4 // 5
    shop_types = {"Churn": "purchase", "Renew": "signup"}
    numeric_ids = {
        user: i for i, user in enumerate(sorted({row[1] for row in feed} - {None}))
    }
    shop_events = [
        (
            event_id,
            time_us,
            numeric_ids.get(user),
            shop_types.get(event_type, event_type),
        )
        for event_id, user, time_us, event_type, _, _ in feed
    ]

    def make_table(rows: list[tuple], **types: str) -> pa.Table:
        return arrow_table(rows, pa.schema(types))

    tables = {
        "user_events": arrow_table(feed[:split_index], FEED_SCHEMA),
        "incoming_events": arrow_table(feed[split_index:], FEED_SCHEMA),
        "event_lines": make_table(
            _generate_lines(rng, feed),
            line_id="int64",
            file_name="string",
            line="string",
        ),
        "events": make_table(
            shop_events,
            event_id="int64",
            ts="timestamp[us]",
            user_id="int64",
            event_type="string",
        ),
        "type_mixes": make_table(
            MIXES,
            group_id="int64",
            event_type="string",
            renew_pct="double",
            churn_pct="double",
        ),
        "analysis_runs": make_table(
            RUNS,
            run_id="int64",
            interval_seconds="int32",
            interval_count="int32",
            inflection_types="string",
            aging_unit_seconds="int32",
        ),
    }
    for name, table in tables.items():
        pq.write_table(
            table.slice(0, 0) if empty else table, output_dir / f"{name}.parquet"
        )
