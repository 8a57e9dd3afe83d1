"""Lookback results from typed tables: each user's activity before their latest decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backtrail.functions.time import MINUTE_MS
from backtrail.functions.weights import exponential_decay, hyperbolic_decay
from backtrail.operators import results
from backtrail.operators.lookback import Lookback
from backtrail.params import LookbackParams
from backtrail.plans.analysis import analyze_table, read_table_output
from backtrail.plans.sweep import run_sweep
from backtrail.queries.inputs import load_stored_events, load_stored_lookback
from backtrail.queries.sql_rules import IS_DECISION, LOOKBACK, lookback_sql, weight_sql
from backtrail.session import scratch_path
from backtrail.sinks.files import write_table
from backtrail.sources.tables import read_table, usable_events

PURCHASE_PARAMS = LookbackParams(
    interval_seconds=6 * 3600,
    interval_count=20,
    inflection_types=("purchase", "signup"),
    aging_unit_seconds=24 * 3600,
)


def event_counts_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the count and age weight of each event type before each user's latest decision."""
    counts = results.counts_and_weights(load_stored_lookback(spark, data_dir))
    return write_table(counts, scratch_path(spark, "counts"))


EVENT_COUNTS_WEIGHTS_SQL = (
    f"WITH {LOOKBACK} SELECT user_id, event_type, cnt, weight FROM totals"
)


def event_timelines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a zero-filled timeline of each event type before each user's latest decision."""
    timelines = results.timelines(load_stored_lookback(spark, data_dir))
    return write_table(timelines, scratch_path(spark, "timelines"))


EVENT_TIMELINES_SQL = f"WITH {LOOKBACK} SELECT user_id, event_type, counts FROM results"


def timeline_bucket_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sparse timelines with one row per non-empty bucket."""
    return results.bucket_counts(load_stored_lookback(spark, data_dir))


TIMELINE_BUCKET_COUNTS_SQL = f"""WITH {LOOKBACK}
SELECT user_id, event_type, bucket_no, count(*) AS cnt FROM counted GROUP BY ALL"""


def timeline_dense(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dense timelines with one row per slot, including empty slots, for charting tools."""
    return results.dense_timelines(load_stored_lookback(spark, data_dir))


TIMELINE_DENSE_SQL = f"WITH {LOOKBACK} SELECT * FROM slot_counts"


def user_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full result as one nested record per user."""
    return results.nested_results(load_stored_lookback(spark, data_dir))


USER_WINDOWS_SQL = f"""WITH {LOOKBACK},
total_maps AS (
    SELECT user_id, map_from_entries(list((event_type, {{'cnt': cnt, 'weight': weight}}))) AS types
    FROM totals GROUP BY user_id),
slot_maps AS (
    SELECT user_id, slot, histogram(event_type)::MAP(VARCHAR, BIGINT) AS types
    FROM (SELECT *, bucket_no + 1 AS slot FROM counted) GROUP BY ALL),
timelines AS (
    SELECT user_id, list(coalesce(types, MAP {{}}) ORDER BY slot) AS timeline
    FROM (SELECT user_id, 0 AS slot FROM usable UNION SELECT * FROM user_slots)
    LEFT JOIN slot_maps USING (user_id, slot) GROUP BY user_id)
SELECT user_id, coalesce(types, MAP {{}}) AS counts_and_weights, timeline
FROM timelines LEFT JOIN total_maps USING (user_id)"""


def user_window_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic preview of counts and weights for the first 100 user ids."""
    return results.preview(load_stored_lookback(spark, data_dir))


USER_WINDOW_PREVIEW_SQL = f"""WITH {LOOKBACK}
SELECT user_id, event_type, cnt, weight FROM totals
WHERE user_id IN (SELECT DISTINCT user_id FROM usable ORDER BY user_id LIMIT 100)"""


def user_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's sorted, distinct event types within the horizon."""
    return results.counted_types(load_stored_lookback(spark, data_dir))


USER_EVENT_TYPES_SQL = f"""WITH {LOOKBACK}
SELECT user_id, list(event_type ORDER BY event_type) AS event_types, count(*) AS type_count
FROM totals GROUP BY user_id"""


def user_anchors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's latest decision, total decision count and number of subsequent events."""
    return results.anchor_report(load_stored_lookback(spark, data_dir))


USER_ANCHORS_SQL = f"""WITH {LOOKBACK}
SELECT user_id, anchor_event_id, cohort, anchor_ms,
       count(*) FILTER ({IS_DECISION}) AS inflection_rows,
       count(*) FILTER (time_ms > anchor_ms) AS later_rows
FROM usable JOIN anchors USING (user_id) GROUP BY ALL"""


def lookback_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every event before a user's latest decision with its gap, bucket and weight."""
    return results.annotated_rows(load_stored_lookback(spark, data_dir))


LOOKBACK_EVENTS_SQL = f"""WITH {LOOKBACK}
SELECT user_id, event_id, event_type, cohort, gap_ms, bucket_no, bucket_no <= 101 AS in_horizon,
       weight
FROM lookback"""


def users_without_output(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the input users missing from both outputs, with the reason for each."""
    return results.unreported_users(load_stored_lookback(spark, data_dir))


USERS_WITHOUT_OUTPUT_SQL = f"""WITH {LOOKBACK}
SELECT user_id,
       CASE WHEN cohort IS NULL THEN 'no_anchor' WHEN nearest_gap_ms IS NULL THEN 'no_history'
            ELSE 'beyond_horizon' END AS reason,
       event_rows, nearest_gap_ms
FROM (SELECT user_id, count(*) AS event_rows FROM usable GROUP BY ALL)
LEFT JOIN anchors USING (user_id)
LEFT JOIN (SELECT user_id, min(gap_ms) AS nearest_gap_ms FROM lookback GROUP BY ALL) USING (user_id)
WHERE user_id NOT IN (SELECT user_id FROM counted)"""


def run_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return run totals: ignored rows, events, users and the row counts of both outputs."""
    raw_events = read_table(spark, data_dir, "user_events")
    lookback = Lookback(usable_events(raw_events))
    return results.summarize_run(raw_events, lookback, lookback.tally())


RUN_SUMMARY_SQL = f"""WITH {LOOKBACK}
SELECT (SELECT count(*) FROM user_events) - count(*) AS ignored_rows, count(*) AS event_rows,
       count(DISTINCT user_id) AS users, (SELECT count(*) FROM counted) AS counted_rows,
       (SELECT count(*) FROM results) AS timeline_rows, (SELECT count(*) FROM totals) AS weight_rows
FROM usable"""


def decayed_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts with hyperbolic and exponential (30-minute half-life) decay weights."""
    lookback = load_stored_lookback(spark, data_dir)
    return results.counts_and_weights(
        lookback,
        hyperbolic_weight=hyperbolic_decay(lookback.params.aging_unit_ms),
        exponential_weight=exponential_decay(half_life_ms=30 * MINUTE_MS),
    )


DECAYED_WEIGHTS_SQL = f"""WITH {LOOKBACK}
SELECT user_id, event_type, count(*) AS cnt,
       sum(1 / (1 + 0.65::DOUBLE * (gap_ms // 4000))) AS hyperbolic_weight,
       sum(pow(0.5, gap_ms / 1800000)) AS exponential_weight
FROM counted GROUP BY ALL"""


def purchase_lookback_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full analysis on the shop's ``events`` table, anchored on purchases and signups."""
    output_dir = scratch_path(spark, "purchases")
    analyze_table(
        read_table(spark, data_dir, "events"), output_dir, params=PURCHASE_PARAMS
    )
    return read_table_output(spark, output_dir)


PURCHASE_LOOKBACK_JOB_SQL = f"""
WITH {lookback_sql("events", "event_type IN ('purchase', 'signup')", 21_600_000, 21, 86_400_000)}
SELECT user_id, event_type, cnt, weight, counts FROM results"""


def lookback_parameter_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the analysis for each valid row of ``analysis_runs``; report invalid rows separately."""
    runs = read_table(spark, data_dir, "analysis_runs")
    return run_sweep(
        load_stored_events(spark, data_dir), runs, scratch_path(spark, "sweep")
    ).results


LOOKBACK_PARAMETER_SWEEP_SQL = f"""WITH {LOOKBACK},
runs AS (
    SELECT run_id, interval_seconds::BIGINT * 1000 AS interval_ms,
           interval_count::BIGINT + 1 AS last_bucket, string_split(inflection_types, ',') AS types,
           aging_unit_seconds::BIGINT * 1000 AS unit_ms
    FROM analysis_runs WHERE interval_seconds > 0 AND aging_unit_seconds > 0),
run_anchors AS (
    SELECT run_id, user_id, max(row_no) AS anchor_no, max(time_ms) AS anchor_ms
    FROM runs JOIN numbered ON list_contains(types, event_type) AND event_type <> '' GROUP BY ALL),
run_rows AS (
    SELECT *, anchor_ms - time_ms AS gap_ms, gap_ms // interval_ms AS bucket_no,
           least(last_bucket, max(bucket_no) OVER (PARTITION BY run_id, user_id)) + 2 AS slots
    FROM runs JOIN run_anchors USING (run_id) JOIN numbered USING (user_id)
    WHERE time_ms <= anchor_ms AND row_no <> anchor_no)
SELECT run_id, user_id, event_type, count(*) AS cnt, sum({weight_sql("unit_ms")}) AS weight, slots
FROM run_rows WHERE bucket_no <= last_bucket GROUP BY ALL"""
