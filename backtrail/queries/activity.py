"""Per-user views of past activity, for drill-down analysis and model features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backtrail.operators import activity, mixes
from backtrail.plans.exports import export_history
from backtrail.queries.inputs import (
    load_stored_events,
    load_stored_lookback,
    load_stored_mixes,
)
from backtrail.queries.sql_rules import (
    IS_TROUBLE,
    LOOKBACK,
    NEWEST_FIRST,
    POSITIONS,
    USABLE,
)
from backtrail.session import scratch_path, shuffle_partitions


def newest_first_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the event history by user, newest first, keeping each user's events in one file."""
    path = scratch_path(spark, "history")
    return export_history(
        load_stored_events(spark, data_dir), path, files=shuffle_partitions(spark)
    )


NEWEST_FIRST_HISTORY_SQL = f"""WITH {USABLE}
SELECT user_id, row_number() OVER ({NEWEST_FIRST}) AS seq, event_id, event_type, time_ms
FROM usable"""


def rolling_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute trailing-window counts at each event time, to monitor users before any decision."""
    return activity.trailing_counts(load_stored_events(spark, data_dir))


ROLLING_LOOKBACK_SQL = f"""WITH {USABLE}
SELECT DISTINCT user_id, time_ms, count(*) OVER horizon AS cnt,
       count(*) FILTER ({IS_TROUBLE}) OVER horizon AS trouble_cnt,
       time_ms - max(time_ms) FILTER ({IS_TROUBLE}) OVER so_far AS since_trouble_ms
FROM usable
WINDOW so_far AS (PARTITION BY user_id ORDER BY time_ms),
       horizon AS (PARTITION BY user_id ORDER BY time_ms RANGE 6119999 PRECEDING)"""


def multi_horizon_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute recency and frequency per event type over the last hour, day, week and 30 days."""
    return activity.horizon_counts(load_stored_lookback(spark, data_dir))


MULTI_HORIZON_COUNTS_SQL = f"""WITH {LOOKBACK}
SELECT user_id, event_type, cohort, min(gap_ms) AS nearest_gap_ms,
       count(*) FILTER (gap_ms // 3600000 < 1) AS cnt_hour,
       count(*) FILTER (gap_ms // 3600000 < 24) AS cnt_day,
       count(*) FILTER (gap_ms // 3600000 < 168) AS cnt_week,
       count(*) FILTER (gap_ms // 3600000 < 720) AS cnt_30_days, count(*) AS cnt_all
FROM lookback GROUP BY ALL"""


def user_count_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build count and weight vectors per user, with a fixed index for each planned event type."""
    return mixes.count_matrix(
        load_stored_lookback(spark, data_dir), load_stored_mixes(spark, data_dir)
    )


USER_COUNT_MATRIX_SQL = f"""WITH {LOOKBACK},
places AS (SELECT group_id FROM type_mixes UNION ALL SELECT NULL),
cells AS (
    SELECT user_id, group_id, sum(cnt)::BIGINT AS cnt, sum(weight) AS weight
    FROM (SELECT user_id, group_id, cnt, weight FROM totals LEFT JOIN type_mixes USING (event_type)
          UNION ALL SELECT user_id, group_id, 0, 0 FROM anchors, places)
    GROUP BY ALL)
SELECT user_id, cohort, list(cnt ORDER BY group_id NULLS LAST) AS counts,
       list(weight ORDER BY group_id NULLS LAST) AS weights
FROM anchors JOIN cells USING (user_id) GROUP BY ALL"""


def lookback_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's history, numbering sessions backwards from the decision."""
    return activity.sessionize(load_stored_lookback(spark, data_dir))


LOOKBACK_SESSIONS_SQL = f"""WITH {LOOKBACK},
breaks AS (
    SELECT *, gap_ms - lag(gap_ms) OVER (PARTITION BY user_id ORDER BY gap_ms) > 1800000 AS is_break
    FROM lookback),
members AS (
    SELECT *, count(*) FILTER (is_break) OVER (PARTITION BY user_id ORDER BY gap_ms) AS session_no
    FROM breaks)
SELECT user_id, session_no, cohort, min(gap_ms) AS near_gap_ms, max(gap_ms) AS far_gap_ms,
       count(*) AS cnt, count(*) FILTER ({IS_TROUBLE}) AS trouble_cnt
FROM members GROUP BY ALL"""


def activity_vs_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the last week's activity per event type with the preceding three-week baseline."""
    return activity.trend_against_baseline(load_stored_lookback(spark, data_dir))


ACTIVITY_VS_BASELINE_SQL = f"""WITH {LOOKBACK}
SELECT user_id, event_type, cohort, count(*) FILTER (days_back < 7) AS recent_cnt,
       count(*) FILTER (days_back >= 7) AS baseline_cnt,
       3 * recent_cnt / nullif(baseline_cnt, 0) AS ratio,
       sum(13.5::DOUBLE - days_back) / 1827 AS slope
FROM (SELECT *, gap_ms // 86400000 AS days_back FROM lookback)
WHERE days_back < 28 GROUP BY user_id, event_type, cohort"""


def user_change_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the change point in each user's trouble event rate, in events before the decision."""
    return activity.detect_change_points(load_stored_lookback(spark, data_dir))


USER_CHANGE_POINTS_SQL = f"""WITH {LOOKBACK}, {POSITIONS},
splits AS (
    SELECT *, pos + 1 AS split_pos,
           count(*) FILTER ({IS_TROUBLE}) OVER (PARTITION BY user_id ORDER BY pos) AS near_trouble,
           count(*) FILTER ({IS_TROUBLE}) OVER (PARTITION BY user_id) AS all_trouble
    FROM positions)
SELECT user_id, cohort, split_pos, gap_ms AS split_gap_ms, near_trouble / split_pos AS near_rate,
       (all_trouble - near_trouble) / (user_rows - split_pos) AS far_rate
FROM splits WHERE all_trouble BETWEEN 1 AND user_rows - 1 AND split_pos < user_rows
QUALIFY 1 = row_number() OVER (
    PARTITION BY user_id
    ORDER BY abs(user_rows * near_trouble - split_pos * all_trouble) DESC, split_pos)"""
