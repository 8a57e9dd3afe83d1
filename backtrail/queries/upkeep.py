"""Maintenance queries: incremental upserts, archival, backfills and data quality checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backtrail.operators import quality, versions
from backtrail.plans.archive import TieredHistory
from backtrail.plans.backfill import MonthlySnapshots
from backtrail.plans.event_store import EventStore
from backtrail.plans.incremental import LiveLookback
from backtrail.queries.inputs import load_stored_events
from backtrail.queries.sql_rules import (
    IS_DECISION,
    IS_USABLE,
    LOOKBACK,
    USABLE,
    floor_div_sql,
    lookback_sql,
    weight_sql,
)
from backtrail.session import scratch_path
from backtrail.sources.deliveries import split_deliveries
from backtrail.sources.tables import read_table, usable_events

_BOTH_TABLES = "(FROM user_events UNION ALL FROM incoming_events)"


def event_store_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert incoming events into the event store and return the latest row per event ID."""
    store = EventStore(spark, scratch_path(spark, "event-store"))
    store.merge(read_table(spark, data_dir, "user_events"))
    store.merge(read_table(spark, data_dir, "incoming_events"))
    return store.read()


EVENT_STORE_MERGE_SQL = f"""
SELECT * FROM {_BOTH_TABLES}
QUALIFY 1 = row_number() OVER (
    PARTITION BY event_id
    ORDER BY received_at DESC, ts DESC NULLS LAST, user_id DESC NULLS LAST,
             event_type DESC NULLS LAST, extra DESC NULLS LAST)"""


def incremental_lookback_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and weights from stored events, then update them for each incoming batch."""
    lookback = LiveLookback(spark, scratch_path(spark, "live-lookback"))
    lookback.apply(load_stored_events(spark, data_dir), delivery_no=0)
    batches = split_deliveries(read_table(spark, data_dir, "incoming_events"))
    for batch_id, batch in enumerate(batches, start=1):
        lookback.apply(usable_events(batch), batch_id)
    return lookback.read().drop("counts")


INCREMENTAL_LOOKBACK_UPSERT_SQL = (
    f"WITH {lookback_sql(_BOTH_TABLES)} SELECT * FROM totals"
)


def event_history_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive rows no future lookback needs and return all stored and incoming rows with their tier."""
    history = TieredHistory(spark, scratch_path(spark, "tiered-history"))
    for batch_id, table_name in enumerate(("user_events", "incoming_events")):
        history.apply(read_table(spark, data_dir, table_name), batch_id)
    return history.read()


EVENT_HISTORY_ARCHIVE_SQL = f"""
WITH timed AS (
    SELECT *, CASE WHEN {IS_USABLE} THEN {floor_div_sql("epoch_us(ts)", 1000)} END AS time_ms
    FROM {_BOTH_TABLES}),
aged AS (
    SELECT *, max(time_ms) FILTER ({IS_DECISION}) OVER (PARTITION BY user_id) - time_ms AS gap_ms
    FROM timed)
SELECT event_id, user_id, ts, event_type, extra, received_at,
       if(time_ms IS NULL
          OR time_ms < max(time_ms) FILTER (gap_ms > 6119999) OVER (PARTITION BY user_id),
          'archive', 'live') AS tier
FROM aged"""


def lookback_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lookback results that the incoming events insert, update or delete."""
    incoming_events = usable_events(read_table(spark, data_dir, "incoming_events"))
    return versions.changed_results(
        load_stored_events(spark, data_dir), incoming_events
    )


LOOKBACK_CHANGES_SQL = f"""
SELECT user_id, event_type,
       CASE WHEN earlier.cnt IS NULL THEN 'insert' WHEN later.cnt IS NULL THEN 'delete'
            ELSE 'update' END AS change_type,
       earlier.cnt AS old_cnt, later.cnt AS new_cnt,
       earlier.anchor_ms AS old_anchor_ms, later.anchor_ms AS new_anchor_ms
FROM (WITH {LOOKBACK} FROM totals) AS earlier
FULL JOIN ({INCREMENTAL_LOOKBACK_UPSERT_SQL}) AS later USING (user_id, event_type)
WHERE old_cnt IS DISTINCT FROM new_cnt OR old_anchor_ms IS DISTINCT FROM new_anchor_ms"""


def monthly_snapshot_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill point-in-time snapshots of counts and weights as of each month end."""
    snapshots = MonthlySnapshots(spark, scratch_path(spark, "snapshots"))
    snapshots.backfill(read_table(spark, data_dir, "user_events"))
    return snapshots.read()


MONTHLY_SNAPSHOT_BACKFILL_SQL = f"""WITH {LOOKBACK},
months AS (
    SELECT DISTINCT date_trunc('month', timezone('UTC', received_at))::DATE AS snapshot_month
    FROM user_events),
seen AS (
    SELECT *, max(row_no) FILTER ({IS_DECISION}) OVER one_user AS anchor_no,
           max(time_ms) FILTER ({IS_DECISION}) OVER one_user - time_ms AS gap_ms,
           arg_max(event_type, row_no) FILTER ({IS_DECISION}) OVER one_user AS cohort
    FROM months JOIN numbered ON timezone('UTC', received_at) < snapshot_month + INTERVAL 1 MONTH
    WINDOW one_user AS (PARTITION BY snapshot_month, user_id))
SELECT snapshot_month, user_id, event_type, cohort, count(*) AS cnt, sum({weight_sql()}) AS weight
FROM seen WHERE row_no <> anchor_no AND gap_ms BETWEEN 0 AND 6119999 GROUP BY ALL"""


def deduplicated_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and weights over deduplicated events, alongside the raw row count."""
    return quality.deduplicated_counts(read_table(spark, data_dir, "user_events"))


DEDUPLICATED_LOOKBACK_SQL = f"""WITH {USABLE},
once AS (
    SELECT user_id, time_ms, event_type, count(*) AS raw_rows,
           row_number() OVER (PARTITION BY user_id ORDER BY time_ms, min(event_id), event_type, ts,
                                                            extra NULLS FIRST) AS row_no
    FROM usable GROUP BY user_id, ts, time_ms, event_type, extra),
seen AS (
    SELECT *, max(row_no) FILTER ({IS_DECISION}) OVER (PARTITION BY user_id) AS anchor_no,
           max(time_ms) FILTER ({IS_DECISION}) OVER (PARTITION BY user_id) - time_ms AS gap_ms
    FROM once)
SELECT user_id, event_type, count(*) AS cnt, sum({weight_sql()}) AS weight,
       sum(raw_rows)::BIGINT AS raw_rows
FROM seen WHERE row_no <> anchor_no AND gap_ms BETWEEN 0 AND 6119999 GROUP BY ALL"""


def feed_quality_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count data quality issues that would silently distort the analysis, by received date."""
    return quality.daily_quality_report(read_table(spark, data_dir, "user_events"))


FEED_QUALITY_BY_DAY_SQL = f"""
WITH deliveries AS (
    SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY received_at) AS delivery_no
    FROM user_events)
SELECT timezone('UTC', received_at)::DATE AS received_day, count(*) AS total_rows,
       count(*) FILTER (NOT ({IS_USABLE})) AS unusable_rows,
       count(*) FILTER (delivery_no > 1) AS repeat_rows,
       count(*) FILTER (received_at > ts + INTERVAL 24 HOURS) AS late_rows,
       count(*) FILTER (ts > received_at) AS early_rows,
       count(*) FILTER (lower(trim(event_type, ' ')) IN ('churn', 'renew') AND NOT {IS_DECISION})
           AS misspelt_decisions
FROM deliveries GROUP BY received_day"""
