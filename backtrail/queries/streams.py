"""Streaming queries. Each replays a stored table and returns the final result."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, unix_millis

from backtrail.functions.time import utc_date
from backtrail.operators.mixes import fit_log_likelihood_ratios
from backtrail.queries.inputs import load_stored_lookback, load_stored_mixes
from backtrail.queries.sql_rules import (
    IS_DECISION,
    IS_TROUBLE,
    LOOKBACK,
    PARSED_LINES,
    floor_div_sql,
    usable_sql,
)
from backtrail.session import scratch_path
from backtrail.sinks.files import write_table
from backtrail.sources.tables import read_table
from backtrail.streaming import ingest, monitors, sessions, users
from backtrail.streaming.replay import JobBuilder, replay_feed, replay_lines

_ON_TIME = usable_sql(
    "(FROM user_events WHERE received_at BETWEEN ts AND ts + INTERVAL 24 HOURS)"
)


def _replay(
    spark: SparkSession, data_dir: str, build: JobBuilder, table: str = "user_events"
) -> DataFrame:
    """Replay a table through a streaming job that does not need the ``extra`` payload column."""
    return replay_feed(read_table(spark, data_dir, table).drop("extra"), build)


def stream_ingest_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest text files as they arrive, then aggregate the stored events by day and type."""
    events = replay_lines(
        read_table(spark, data_dir, "event_lines"), ingest.ingest_lines
    )
    return events.groupBy(
        utc_date(unix_millis("ts")).alias("event_day"), "event_type"
    ).agg(count("*").alias("cnt"), count_distinct("user_id").alias("users"))


STREAM_INGEST_LINES_SQL = f"""WITH {PARSED_LINES}
SELECT wall_time::DATE AS event_day, event_type, count(*) AS cnt, count(DISTINCT user_id) AS users
FROM good GROUP BY ALL"""


def stream_dedup_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the event stream."""
    return replay_feed(read_table(spark, data_dir, "user_events"), ingest.drop_resends)


STREAM_DEDUP_EVENTS_SQL = f"""WITH {_ON_TIME}
SELECT DISTINCT user_id, ts, event_type, extra FROM usable"""


def stream_user_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each user's latest decision."""
    return _replay(spark, data_dir, users.track_anchors)


STREAM_USER_ANCHORS_SQL = f"""WITH {LOOKBACK}
SELECT user_id, anchor_event_id, cohort, anchor_ms, count(*) AS inflection_rows
FROM usable JOIN anchors USING (user_id) WHERE {IS_DECISION} GROUP BY ALL"""


def stream_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Update lookback counts, weights and timelines as new decisions and late events arrive."""
    results = _replay(spark, data_dir, users.track_lookback)
    return results.drop("cohort", "anchor_ms")


STREAM_LOOKBACK_SQL = f"""WITH {LOOKBACK}
SELECT user_id, event_type, cnt, weight, counts FROM results"""


def stream_churn_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit churn/renew log-likelihood ratios on historical events, then score the incoming stream."""
    log_ratios = fit_log_likelihood_ratios(
        load_stored_lookback(spark, data_dir), load_stored_mixes(spark, data_dir)
    )
    stored_ratios = write_table(log_ratios, scratch_path(spark, "learned-mixes"))
    build_scoring_job = partial(users.score_churn, evidence=stored_ratios)
    return _replay(spark, data_dir, build_scoring_job, table="incoming_events")


STREAM_CHURN_SCORING_SQL = f"""WITH {LOOKBACK},
smoothed AS (
    SELECT event_type, 1 + count(*) FILTER (cohort = 'Churn') AS churn,
           1 + count(*) FILTER (cohort = 'Renew') AS renew
    FROM type_mixes LEFT JOIN counted USING (event_type) GROUP BY event_type),
learned AS (
    SELECT event_type, ln((churn / sum(churn) OVER ()) / (renew / sum(renew) OVER ())) AS evidence
    FROM smoothed)
SELECT user_id, count(*) AS scored_rows, max(time_ms) AS last_ms, sum(evidence) AS churn_evidence
FROM (WITH {usable_sql("incoming_events")} FROM usable) JOIN learned USING (event_type)
GROUP BY user_id"""


def stream_type_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per hour and event type."""
    return _replay(spark, data_dir, monitors.count_types_hourly)


STREAM_TYPE_COUNTS_SQL = f"""WITH {_ON_TIME}
SELECT {floor_div_sql("time_ms", 3_600_000)} * 3600000 AS hour_ms, event_type, count(*) AS cnt
FROM usable GROUP BY ALL"""


def stream_trouble_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Alert on users with three or more trouble events in a one-hour sliding window."""
    return _replay(spark, data_dir, monitors.alert_on_trouble)


STREAM_TROUBLE_ALERTS_SQL = f"""WITH {_ON_TIME},
windows AS (
    SELECT *, ({floor_div_sql("time_ms", 900_000)} - unnest(range(4))) * 900000 AS window_start_ms
    FROM usable WHERE {IS_TROUBLE})
SELECT user_id, window_start_ms, count(*) AS trouble_cnt, max(time_ms) AS last_trouble_ms
FROM windows GROUP BY ALL HAVING count(*) >= 3"""


def stream_churn_precursors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each churn event to the user's preceding trouble events within the horizon."""
    return _replay(spark, data_dir, monitors.pair_churns_with_trouble)


STREAM_CHURN_PRECURSORS_SQL = f"""WITH {_ON_TIME},
churns AS (
    SELECT user_id, event_id AS churn_event_id, time_ms AS churn_ms
    FROM usable WHERE event_type = 'Churn')
SELECT user_id, churn_event_id, churn_ms, event_id, event_type, churn_ms - time_ms AS gap_ms
FROM churns JOIN usable USING (user_id) WHERE {IS_TROUBLE} AND gap_ms BETWEEN 0 AND 6119999"""


def stream_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize events per user and flag sessions that contain a churn event."""
    return _replay(spark, data_dir, sessions.track_sessions)


STREAM_SESSIONS_SQL = f"""WITH {_ON_TIME},
breaks AS (
    SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY user_id ORDER BY time_ms) AS pause_ms
    FROM usable),
members AS (
    SELECT *, count(*) FILTER (pause_ms > 1800000) OVER (PARTITION BY user_id ORDER BY time_ms)
                  AS session_no
    FROM breaks)
SELECT user_id, min(time_ms) AS start_ms, max(time_ms) AS end_ms, count(*) AS cnt,
       count(*) FILTER ({IS_TROUBLE}) AS trouble_cnt, bool_or(event_type = 'Churn') AS churned
FROM members GROUP BY user_id, session_no"""


def stream_silent_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect users inactive for over two weeks (implicit churn) and when they resume activity."""
    return _replay(spark, data_dir, sessions.track_silences)


STREAM_SILENT_USERS_SQL = f"""WITH {_ON_TIME}
SELECT user_id, time_ms AS silent_from_ms,
       lead(time_ms) OVER (PARTITION BY user_id ORDER BY time_ms) AS resumed_ms
FROM (SELECT DISTINCT user_id, time_ms FROM usable)
QUALIFY coalesce(resumed_ms, max(time_ms) OVER ()) - time_ms > 14 * 86400000"""
