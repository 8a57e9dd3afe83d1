"""Tests for streaming job output after each delivery and for recovery after a restart."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from backtrail.queries import streams
from backtrail.session import changed_settings, run_concurrently
from backtrail.sinks.parts import UpsertTable
from backtrail.sources.tables import read_table
from backtrail.streaming import ingest, monitors, sessions, users
from backtrail.streaming.feeds import MAX_BATCH_BYTES, read_feed, read_line_feed
from backtrail.streaming.job import (
    RowsDroppedError,
    build_append_job,
    build_foreach_batch_job,
)
from backtrail.streaming.replay import replay_feed
from tests.build import FEED_SCHEMA, arrow_table, epoch_ms, utc
from tests.compare import assert_same_rows, rows_of, run_sql

START = utc(2025, 1, 1)
DAY_MINUTES = 24 * 60
THREE_FILES_PER_DELIVERY = {
    "spark.sql.shuffle.partitions": "3",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def timestamp_at(minute):
    return START + dt.timedelta(minutes=minute)


def epoch_ms_at(minute):
    return epoch_ms(timestamp_at(minute))


def make_event(minute, event_type, user="u", delay=0, event_id=1, extra="x"):
    return (
        event_id,
        user,
        timestamp_at(minute),
        event_type,
        extra,
        timestamp_at(minute + delay),
    )


class LandingZone:
    """A landing directory that rebuilds its job for each delivery to simulate a process restart."""

    def __init__(self, spark, base_dir, build, read_stream=read_feed):
        self.files = base_dir / "landing"
        self.output = base_dir / "output"
        self.files.mkdir()
        self._job = lambda: build(read_stream(spark, str(self.files)), str(self.output))

    def deliver(self, *rows):
        filename = f"{len(list(self.files.iterdir()))}.parquet"
        pq.write_table(arrow_table(rows, FEED_SCHEMA), self.files / filename)
        return self.run()

    def run(self):
        job = self._job()
        job.catch_up()
        return sorted(rows_of(job.read()), key=str)

    def forget_last_commit(self):
        """Delete the latest checkpoint commit to simulate a crash between write and commit."""
        for commits_dir in self.output.glob("checkpoint/**/commits"):
            last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
            Path(commits_dir, str(last_batch_id)).unlink()
            Path(commits_dir, f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def landing(spark, tmp_path):
    return partial(LandingZone, spark, tmp_path)


def test_ingests_lines_exactly_once_and_quarantines_malformed_lines(spark, landing):
    zone = landing(ingest.ingest_lines, read_line_feed)
    # The second line is intentionally malformed.
    (zone.files / "a.txt").write_text("u,1/1/25 0:00:00,Voice,x\nu;oops\n")
    zone.run()
    zone.forget_last_commit()
    (zone.files / "b.txt").write_text("u,1/1/25 0:00:00,Voice,x\n")
    assert zone.run() == [("u", START, "Voice", "x")] * 2
    quarantine_df = UpsertTable(spark, f"{zone.output}/quarantine").read()
    assert rows_of(quarantine_df) == [
        (f"file:{zone.files}/a.txt", "u;oops", "too_few_fields")
    ]


def test_late_decision_is_counted_once_and_does_not_replace_newer_anchor(landing):
    zone = landing(users.track_anchors)
    assert zone.deliver(make_event(10, "Renew")) == [
        ("u", 1, "Renew", epoch_ms_at(10), 1)
    ]
    zone.forget_last_commit()
    assert zone.deliver(make_event(5, "Churn", delay=90 * DAY_MINUTES)) == [
        ("u", 1, "Renew", epoch_ms_at(10), 2)
    ]


def test_new_decision_removes_previous_lookback_rows(landing):
    zone = landing(users.track_lookback)
    assert [
        row[1] for row in zone.deliver(make_event(0, "Voice"), make_event(1, "Renew"))
    ] == ["Voice"]
    zone.forget_last_commit()
    updated_rows = zone.deliver(
        make_event(DAY_MINUTES, "Churn"), make_event(DAY_MINUTES, "Data")
    )
    assert updated_rows == [
        ("u", "Data", "Churn", epoch_ms_at(DAY_MINUTES), 1, 0.0, [0, 1] + [0] * 101)
    ]


def test_deduplicates_resent_events_after_restart(spark, landing):
    zone = landing(ingest.drop_resends)
    zone.deliver(make_event(0, "Voice", extra=None), make_event(DAY_MINUTES, "Data"))
    zone.forget_last_commit()
    off_time_rows = [
        make_event(0, "Text", delay=DAY_MINUTES + 1),
        make_event(2 * DAY_MINUTES, "Text", delay=-DAY_MINUTES),
    ]
    deduplicated_rows = zone.deliver(
        make_event(0, "Voice", extra=None, event_id=2, delay=DAY_MINUTES),
        make_event(0, "Voice", extra="", delay=DAY_MINUTES),
        *off_time_rows,
    )
    assert [row[2:] for row in deduplicated_rows] == [
        ("Voice", ""),
        ("Voice", None),
        ("Data", "x"),
    ]
    assert_same_rows(spark.read.parquet(f"{zone.output}/off_time"), off_time_rows)


def test_alert_is_emitted_immediately_and_updated_in_place(landing):
    zone = landing(monitors.alert_on_trouble)
    assert zone.deliver(make_event(0, "Dropout"), make_event(1, "SlowLink")) == []
    assert zone.deliver(make_event(59, "Complaint")) == [
        ("u", epoch_ms_at(0), 3, epoch_ms_at(59))
    ]
    zone.forget_last_commit()
    assert zone.deliver(make_event(50, "Dropout", delay=DAY_MINUTES)) == [
        ("u", epoch_ms_at(0), 4, epoch_ms_at(59))
    ]


def test_late_trouble_event_joins_previously_received_churn(landing):
    zone = landing(monitors.pair_churns_with_trouble)
    assert zone.deliver(make_event(102, "Churn", event_id=9)) == []
    zone.forget_last_commit()
    pairs = zone.deliver(
        make_event(0, "Dropout", delay=DAY_MINUTES),
        make_event(1, "Dropout", delay=DAY_MINUTES),
    )
    assert pairs == [("u", 9, epoch_ms_at(102), 1, "Dropout", 101 * 60_000)]


def test_late_event_merges_two_sessions(landing):
    zone = landing(sessions.track_sessions)
    assert len(zone.deliver(make_event(0, "Dropout"), make_event(60, "Churn"))) == 2
    zone.forget_last_commit()
    assert zone.deliver(make_event(30, "Voice", delay=60)) == [
        ("u", epoch_ms_at(0), epoch_ms_at(60), 3, 1, True)
    ]


def test_inactivity_gap_is_reported_while_open_and_closed_by_next_event(landing):
    zone = landing(sessions.track_silences)
    assert (
        zone.deliver(
            make_event(0, "Voice"), make_event(14 * DAY_MINUTES, "Voice", user="other")
        )
        == []
    )
    assert zone.deliver(make_event(14 * DAY_MINUTES + 1, "Voice", user="other")) == [
        ("u", epoch_ms_at(0), None)
    ]
    zone.forget_last_commit()
    assert zone.deliver(make_event(15 * DAY_MINUTES, "Voice")) == [
        ("u", epoch_ms_at(0), epoch_ms_at(15 * DAY_MINUTES))
    ]


def test_churn_scores_accumulate_across_restart(spark, landing):
    evidence_df = spark.createDataFrame(
        [("Dropout", 0.5)], "event_type string, evidence double"
    )
    zone = landing(partial(users.score_churn, evidence=evidence_df))
    zone.deliver(make_event(9, "Dropout"), make_event(10, "Voice"))
    zone.forget_last_commit()
    assert zone.deliver(make_event(0, "Dropout", delay=90 * DAY_MINUTES)) == [
        ("u", 2, epoch_ms_at(9), 1.0)
    ]


def test_running_job_picks_up_new_files_and_stops_all_queries_when_one_fails(
    spark, tmp_path, out
):
    landing_dir, seen_lines = tmp_path / "landing", []
    landing_dir.mkdir()
    (landing_dir / "a.txt").write_text("first")

    def add_file_then_fail(batch_df, batch_id):
        seen_lines.append(batch_df.first().line)
        if batch_id == 1:
            raise RuntimeError("stopped on purpose")
        (tmp_path / "b.txt").write_text("second")
        (tmp_path / "b.txt").rename(landing_dir / "b.txt")

    lines_df = read_line_feed(spark, str(landing_dir))
    healthy_job = build_append_job(lines_df, out)
    failing_job = build_foreach_batch_job(
        lines_df, f"{out}/faulty", add_file_then_fail, healthy_job.read
    )
    job = replace(healthy_job, writers=[*healthy_job.writers, *failing_job.writers])
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        job.run_forever("100 milliseconds")
    assert seen_lines == ["first", "second"] and spark.streams.active == []


def assert_watermarked_jobs_match_sql(
    spark, data_dir, deliveries, batch_bytes=MAX_BATCH_BYTES
):
    sql_by_job = {
        monitors.count_types_hourly: streams.STREAM_TYPE_COUNTS_SQL,
        monitors.alert_on_trouble: streams.STREAM_TROUBLE_ALERTS_SQL,
        monitors.pair_churns_with_trouble: streams.STREAM_CHURN_PRECURSORS_SQL,
        ingest.drop_resends: streams.STREAM_DEDUP_EVENTS_SQL,
    }

    def replay(build):
        session = spark.newSession()
        with changed_settings(session, THREE_FILES_PER_DELIVERY):
            feed_df = read_table(session, data_dir, "user_events").repartition(
                "user_id"
            )
            return replay_feed(feed_df, build, deliveries, batch_bytes)

    results = run_concurrently(spark, [partial(replay, build) for build in sql_by_job])
    for result, sql in zip(results, sql_by_job.values()):
        assert_same_rows(result, run_sql(sql, data_dir))


def test_watermarks_keep_on_time_rows_across_many_deliveries(spark, odd_dir):
    assert_watermarked_jobs_match_sql(spark, odd_dir, deliveries=9)


def test_watermarks_keep_on_time_rows_with_one_file_per_batch(spark, sample_dir):
    assert_watermarked_jobs_match_sql(spark, sample_dir, deliveries=2, batch_bytes=1)


@pytest.mark.parametrize("build", [monitors.count_types_hourly, ingest.drop_resends])
def test_raises_when_watermark_drops_rows_from_out_of_order_file(landing, build):
    zone = landing(build)
    for day in (10, 11):
        zone.deliver(make_event(day * DAY_MINUTES, "Voice"))
    with pytest.raises(RowsDroppedError, match="dropped 1 "):
        zone.deliver(make_event(0, "Voice"))


@pytest.mark.parametrize(
    "build",
    [
        sessions.track_sessions,
        sessions.track_silences,
        monitors.pair_churns_with_trouble,
    ],
)
def test_batch_prunes_weekly_partitions_outside_its_time_range(
    spark, landing, scans, build
):
    zone = landing(build)
    zone.deliver(make_event(0, "Dropout"), make_event(1, "Churn"))
    pq.write_table(
        arrow_table([make_event(30 * DAY_MINUTES, "Churn")], FEED_SCHEMA),
        zone.files / "1.parquet",
    )
    scans.clear()
    build(read_feed(spark, str(zone.files)), str(zone.output)).catch_up()
    assert scans == []


def test_watermarks_keep_on_time_rows_before_unix_epoch(spark, tmp_path):
    epoch_minute = -epoch_ms_at(0) // 60_000
    rows = [
        make_event(epoch_minute + minute, "Dropout")
        for minute in (-80, -80, -70, -65, 0, 5)
    ]
    feed_table = arrow_table(
        [*rows, make_event(epoch_minute - 1, "Churn")], FEED_SCHEMA
    )
    pq.write_table(feed_table, tmp_path / "user_events.parquet")
    assert_watermarked_jobs_match_sql(spark, tmp_path, deliveries=2)


@pytest.mark.parametrize(
    "build",
    [monitors.count_types_hourly, monitors.alert_on_trouble, ingest.drop_resends],
)
def test_state_store_evicts_rows_older_than_watermark(spark, landing, build):
    zone, state_row_counts = landing(build), []
    for day in (0, 10, 20):
        zone.deliver(
            make_event(day * DAY_MINUTES, "Dropout"),
            make_event(day * DAY_MINUTES, "Churn"),
        )
        (state_dir,) = zone.output.glob("checkpoint/**/state")
        state_row_counts.append(
            spark.read.format("statestore").load(str(state_dir.parent)).count()
        )
    assert 0 < state_row_counts[0] and state_row_counts[2] == state_row_counts[1]
