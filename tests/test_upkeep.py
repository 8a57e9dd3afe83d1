"""Tests that table maintenance jobs are idempotent and resume correctly after a failure."""

from __future__ import annotations

import datetime as dt
from contextlib import contextmanager
from itertools import count
from pathlib import Path

import pytest

from backtrail import Lookback, LookbackParams, usable_events
from backtrail.operators.results import full_results
from backtrail.plans.archive import TieredHistory
from backtrail.plans.backfill import MonthlySnapshots
from backtrail.plans.event_store import EventStore, get_latest_records
from backtrail.plans.incremental import LiveLookback
from backtrail.sinks.parts import UpsertTable
from tests.build import make_events, make_feed, utc
from tests.compare import assert_same_rows, count_shuffled_rows, rows_of

DAY_MS = 86_400_000
JANUARY, FEBRUARY, MARCH = (dt.date(2025, month, 1) for month in (1, 2, 3))

DELIVERIES = [
    [
        ("moves on", 0, "Voice"),
        ("moves on", 1000, "Renew"),
        ("gets a straggler", 9 * DAY_MS - 1, "Voice"),
        ("gets a straggler", 9 * DAY_MS, "Churn"),
        ("decides late", -40 * DAY_MS - 5, "Data"),
        ("untouched", 0, "Data"),
        ("untouched", 5, "Renew"),
    ],
    [
        ("moves on", 30 * DAY_MS, "Churn"),
        ("gets a straggler", 0, "Text"),
        ("decides late", -40 * DAY_MS, "Churn"),
        ("untouched", 6, "Data"),
    ],
]


class SimulatedFailure(Exception):
    pass


@contextmanager
def stopped_at_write(write_no):
    """Inject and expect a failure just before the ``write_no``-th table upsert (1-based)."""
    original_upsert = UpsertTable.upsert
    write_counter = count(1)

    def upsert_or_fail(*args, **kwargs):
        if next(write_counter) == write_no:
            raise SimulatedFailure
        return original_upsert(*args, **kwargs)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(SimulatedFailure):
        patch.setattr(UpsertTable, "upsert", upsert_or_fail)
        yield


def get_file_mtimes(directory):
    return {
        path: path.stat().st_mtime_ns for path in Path(directory).rglob("*.parquet")
    }


def test_merge_keeps_latest_records_and_is_idempotent(spark, out):
    early, late = utc(2025, 1, 1), utc(2025, 1, 2)
    stored = [(1, "u", early, "Voice", "x", early), (2, "u", early, "Voice", "x", late)]
    incoming = [
        (1, None, None, "Voice", None, late),
        (2, "u", early, "Outdated", "x", early),
        (3, "u", None, "Voice", "x", late),
        (3, "u", early, "Voice", "x", late),
    ]
    EventStore(spark, out).merge(make_feed(spark, stored * 2))
    with stopped_at_write(1):
        EventStore(spark, out).merge(make_feed(spark, incoming))
    assert_same_rows(EventStore(spark, out).read(), stored)

    EventStore(spark, out).merge(make_feed(spark, incoming))
    mtimes_before = get_file_mtimes(out)
    EventStore(spark, out).merge(make_feed(spark, incoming + stored))
    assert get_file_mtimes(out) == mtimes_before
    assert_same_rows(
        EventStore(spark, out).read(), [incoming[0], stored[1], incoming[3]]
    )


def make_corrected_feed(spark, corrected_ids):
    """Return a feed of 5,000 IDs plus a null ID, some corrected, and its expected latest rows."""
    early, late = utc(2025, 1, 1), utc(2025, 1, 2)
    originals = {
        event_id: (event_id, "u", early, "Voice", "x", early)
        for event_id in [None, *range(5000)]
    }
    corrections = {
        event_id: (event_id, "u", None, "Data", None, late)
        for event_id in corrected_ids
    }
    return make_feed(spark, [*corrections.values(), *originals.values()]), list(
        (originals | corrections).values()
    )


def test_get_latest_records_avoids_shuffling_most_rows_with_unique_ids(spark):
    feed_df, expected = make_corrected_feed(spark, [None, *range(0, 5000, 100)])
    latest_df = get_latest_records(feed_df)
    assert_same_rows(latest_df, expected)
    assert 0 < count_shuffled_rows(latest_df) < len(expected) / 10


def test_get_latest_records_is_correct_when_duplicate_ids_overflow_prefilter(
    spark, as_if_huge
):
    feed_df, expected = make_corrected_feed(spark, [None, *range(4000)])
    assert_same_rows(get_latest_records(feed_df), expected)


def test_initial_load_does_not_checkpoint_full_feed(spark, out, monkeypatch):
    feed_df, expected = make_corrected_feed(spark, range(0, 5000, 100))
    checkpoint_row_counts = []
    original_checkpoint = type(feed_df).checkpoint
    monkeypatch.setattr(
        type(feed_df),
        "checkpoint",
        lambda df: checkpoint_row_counts.append(df.count()) or original_checkpoint(df),
    )
    store = EventStore(spark, out, range_rows=2000)
    store.merge(feed_df)
    assert_same_rows(store.read(), expected)
    assert len({path.parent.name for path in get_file_mtimes(out)}) == 3
    assert sum(checkpoint_row_counts) < len(expected) / 10


def test_merge_reads_and_writes_only_affected_id_ranges(spark, out, scans):
    early, late = utc(2025, 1, 1), utc(2025, 1, 2)
    rows_by_id = {
        event_id: (event_id, "u", early, "Voice", "x", early)
        for event_id in range(0, 400, 10)
    }
    store = EventStore(spark, out, range_rows=10)
    store.merge(make_feed(spark, rows_by_id.values()))
    mtimes_before = get_file_mtimes(out)
    for ids in ([120, 125], range(1000, 1015), [125, 1014]):
        updates = {
            event_id: (event_id, "u", early, "Voice", f"fix {len(rows_by_id)}", late)
            for event_id in ids
        }
        store.merge(make_feed(spark, updates.values()))
        if 120 in ids:
            assert {Path(path).name for path in scans} == {"segment=1"}
            assert {
                path.parent.name for path in get_file_mtimes(out).keys() - mtimes_before
            } == {"segment=1"}
        rows_by_id |= updates
    assert mtimes_before.items() < get_file_mtimes(out).items()
    assert len({path.parent.name for path in get_file_mtimes(out)}) == 6
    assert_same_rows(store.read(), list(rows_by_id.values()))


def test_history_is_scanned_only_for_lookback_days_of_changed_anchors(
    spark, out, scans
):
    rows = [("u", day * DAY_MS + 10**7, "Voice") for day in range(5)] + [
        ("u", 10**7 + 5, "Renew")
    ]
    late_rows = [
        ("u", 10**7, "Voice"),
        ("u", 10**7 - 10**5, "Renew"),
        ("u", DAY_MS, "Data"),
    ]
    live_lookback = LiveLookback(spark, out)
    live_lookback.apply(make_events(spark, rows), 0)
    for delivery_no, delivery, expected_days in (
        (1, late_rows, []),
        (2, [("u", 3 * DAY_MS + 10**7, "Churn")], [3]),
    ):
        scans.clear()
        live_lookback.apply(make_events(spark, delivery), delivery_no)
        scanned_partitions = [Path(path).name for path in scans if "/history/" in path]
        assert scanned_partitions == [f"segment={day}" for day in expected_days]
        rows += delivery
        assert_same_rows(
            live_lookback.read(), full_results(Lookback(make_events(spark, rows)))
        )


def test_archives_unneeded_rows_exactly_once_and_preserves_results(spark, out):
    def make_row(event_id, minute, event_type, user="u"):
        return (
            event_id,
            user,
            utc(2025, 1, 1) + dt.timedelta(minutes=minute),
            event_type,
            "x",
            None,
        )

    def read_tiers():
        return rows_of(TieredHistory(spark, out).read().select("event_id", "tier"))

    first_batch = [
        make_row(1, 0, "Voice"),
        make_row(2, 98, "Data"),
        make_row(3, 99, "Text"),
        make_row(4, 200, "Renew"),
    ]
    first_batch += [
        make_row(2, 98, "Data"),
        make_row(5, 0, None),
        make_row(6, 0, "Voice", user="undecided"),
    ]
    second_batch = [
        make_row(7, 201, "Churn"),
        make_row(8, 50, "Voice"),
        make_row(9, 99, "Voice"),
    ]
    TieredHistory(spark, out).apply(make_feed(spark, first_batch), 0)
    for write_no in (1, 2):
        with stopped_at_write(write_no):
            TieredHistory(spark, out).apply(make_feed(spark, second_batch), 1)
    assert_same_rows(
        read_tiers(),
        [
            (event_id, "archive" if event_id in (1, 5) else "live")
            for event_id, *_ in first_batch
        ],
    )

    history = TieredHistory(spark, out)
    for _ in range(2):
        history.apply(make_feed(spark, second_batch), 1)
    live_ids = (3, 4, 6, 7, 9)
    rows = first_batch + second_batch
    assert_same_rows(
        read_tiers(),
        [
            (event_id, "live" if event_id in live_ids else "archive")
            for event_id, *_ in rows
        ],
    )
    feeds = (history.live(), make_feed(spark, rows))
    assert_same_rows(
        *(full_results(Lookback(usable_events(feed_df))) for feed_df in feeds)
    )


def test_incremental_result_matches_full_recompute_after_failure_at_each_write(
    spark, out
):
    first_df, second_df = (make_events(spark, rows).coalesce(1) for rows in DELIVERIES)
    LiveLookback(spark, out).apply(first_df, 0)
    for write_no, visible_df in (
        (1, first_df),
        (2, first_df.union(second_df)),
        (2, first_df.union(second_df)),
    ):
        with stopped_at_write(write_no):
            LiveLookback(spark, out).apply(second_df, 1)
        assert_same_rows(
            LiveLookback(spark, out).read(), full_results(Lookback(visible_df))
        )

    live_lookback = LiveLookback(spark, out)
    live_lookback.apply(first_df, 0)
    live_lookback.apply(second_df, 1)
    mtimes_before = get_file_mtimes(out)
    live_lookback.apply(second_df, 1)
    assert get_file_mtimes(out) == mtimes_before
    assert_same_rows(
        live_lookback.read(), full_results(Lookback(first_df.union(second_df)))
    )


def test_unfinished_delivery_cannot_be_skipped(spark, out):
    events_df = make_events(spark, DELIVERIES[0]).coalesce(1)
    with stopped_at_write(2):
        LiveLookback(spark, out).apply(events_df, 0)
    with pytest.raises(ValueError, match="delivery 0 is unfinished"):
        LiveLookback(spark, out).apply(events_df, 1)


def test_incremental_tables_reject_mismatched_params(spark, out):
    mismatched_params = LookbackParams(interval_seconds=5)
    with stopped_at_write(2):
        LiveLookback(spark, out).apply(make_events(spark, DELIVERIES[0]), 0)
    with pytest.raises(ValueError, match="other settings"):
        LiveLookback(spark, out, mismatched_params).apply(
            make_events(spark, DELIVERIES[0]), 0
        )


def test_backfill_adds_missing_months_and_rebuild_overwrites_only_requested_month(
    spark, out
):
    event_time = utc(2025, 1, 5)
    end_of_january = utc(2025, 1, 31, 23, 59, 59, 999_999)
    rows = [
        (1, "u", event_time, "Churn", "", event_time),
        (2, "u", event_time, "Voice", "", end_of_january),
        (3, "u", event_time, "Voice", "", utc(2025, 2, 1)),
        (4, None, event_time, "Voice", "", utc(2025, 3, 1)),
    ]
    with stopped_at_write(2):
        MonthlySnapshots(spark, out).backfill(make_feed(spark, rows))
    january_mtimes = get_file_mtimes(out)

    snapshots = MonthlySnapshots(spark, out)
    assert snapshots.backfill(make_feed(spark, rows), months_per_pass=1) == [
        FEBRUARY,
        MARCH,
    ]
    assert january_mtimes.items() < get_file_mtimes(out).items()
    count_columns = ["snapshot_month", "cnt"]
    assert_same_rows(
        snapshots.read().select(*count_columns),
        [(JANUARY, 1), (FEBRUARY, 2), (MARCH, 2)],
    )

    snapshots.rebuild(make_feed(spark, rows + rows[1:2]), [FEBRUARY])
    assert_same_rows(
        snapshots.read().select(*count_columns),
        [(JANUARY, 1), (FEBRUARY, 3), (MARCH, 2)],
    )
    with pytest.raises(ValueError, match="other settings"):
        mismatched_snapshots = MonthlySnapshots(
            spark, out, LookbackParams(interval_seconds=5)
        )
        mismatched_snapshots.rebuild(make_feed(spark, rows), [MARCH])


def test_backfill_rebuilds_incomplete_month_until_feed_advances_past_it(spark, out):
    event_time = utc(2025, 1, 5)
    arrival_days = [(1, 5), (1, 6), (2, 10), (2, 20), (3, 1)]
    event_types = ["Churn"] + ["Voice"] * 4
    rows = [
        (1, "u", event_time, event_type, "", utc(2025, *day))
        for event_type, day in zip(event_types, arrival_days)
    ]
    snapshots = MonthlySnapshots(spark, out)
    assert snapshots.backfill(make_feed(spark, rows[:3])) == [JANUARY, FEBRUARY]
    assert snapshots.backfill(make_feed(spark, rows)) == [FEBRUARY, MARCH]
    counts_df = snapshots.read().select("snapshot_month", "cnt")
    assert_same_rows(counts_df, [(JANUARY, 1), (FEBRUARY, 3), (MARCH, 4)])
    assert [path.parent.name for path in get_file_mtimes(out)].count(
        "segment=202501"
    ) == 1
