"""Comparisons of the churn and renew cohorts, defined by each user's latest decision."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backtrail.operators import cohorts, mixes
from backtrail.queries.inputs import load_stored_lookback, load_stored_mixes
from backtrail.queries.sql_rules import COHORTS, LOOKBACK, POSITIONS
from backtrail.sources.tables import read_table

_DRAW = "((event_id::HUGEINT * 7919 % 100 + 100) % 100)::BIGINT"
_BOUNDS = """bounds AS (
    SELECT group_id, event_type, sum(renew_pct) OVER (ORDER BY group_id) AS renew_bound,
           sum(churn_pct) OVER (ORDER BY group_id) AS churn_bound
    FROM type_mixes)"""


def cohort_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users in the churn, renew and undecided cohorts."""
    return cohorts.compute_cohort_sizes(load_stored_lookback(spark, data_dir))


COHORT_SIZES_SQL = f"""WITH {LOOKBACK}
SELECT coalesce(cohort, 'Undecided') AS cohort, count(DISTINCT user_id) AS users,
       users / (SELECT count(DISTINCT user_id) FROM usable) AS user_share, count(*) AS event_rows
FROM usable LEFT JOIN anchors USING (user_id) GROUP BY 1"""


def lookback_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number events backwards from the decision, adding a near/far phase and a far-phase ramp."""
    return cohorts.assign_positions(load_stored_lookback(spark, data_dir))


LOOKBACK_POSITIONS_SQL = f"""WITH {LOOKBACK}, {POSITIONS}
SELECT user_id, pos, event_id, event_type, cohort, phase, ramp FROM positions"""


def inter_event_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the time between consecutive events for each cohort."""
    return cohorts.compute_inter_event_stats(load_stored_lookback(spark, data_dir))


INTER_EVENT_GAPS_SQL = f"""WITH {LOOKBACK},
neighbours AS (
    SELECT *, time_ms - lag(time_ms) OVER (PARTITION BY user_id ORDER BY row_no) AS pause_ms
    FROM lookback)
SELECT cohort, count(DISTINCT user_id) AS users, count(*) AS pauses, max(pause_ms) AS max_ms,
       avg(pause_ms) AS mean_ms
FROM neighbours WHERE pause_ms IS NOT NULL GROUP BY cohort"""


def cohort_event_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's event type distribution in the near and far phases."""
    return cohorts.phase_shares(load_stored_lookback(spark, data_dir))


COHORT_EVENT_SHARE_SQL = f"""WITH {LOOKBACK}, {POSITIONS}
SELECT cohort, phase, event_type, count(*) AS cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY cohort, phase) AS share
FROM positions GROUP BY cohort, phase, event_type"""


def cohort_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort's average timeline, aligned on the decision."""
    return cohorts.average_timeline(load_stored_lookback(spark, data_dir))


COHORT_TIMELINE_SQL = f"""WITH {LOOKBACK}, {COHORTS}
SELECT cohort, event_type, bucket_no, count(*) AS cnt, count(DISTINCT user_id) AS users,
       count(*) / any_value(cohort_users) AS per_user
FROM counted JOIN cohorts USING (cohort) GROUP BY ALL"""


def cohort_divergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the total variation distance between the churn and renew mixes per ten-event band."""
    return cohorts.compute_divergence(load_stored_lookback(spark, data_dir))


COHORT_DIVERGENCE_SQL = f"""WITH {LOOKBACK}, {POSITIONS},
per_type AS (
    SELECT pos // 10 AS band, event_type, count(*) FILTER (cohort = 'Churn') AS churn,
           count(*) FILTER (cohort = 'Renew') AS renew
    FROM positions GROUP BY ALL),
bands AS (
    SELECT band, sum(churn)::BIGINT AS churn_rows, sum(renew)::BIGINT AS renew_rows
    FROM per_type GROUP BY band HAVING churn_rows > 0 AND renew_rows > 0)
SELECT band, churn_rows, renew_rows,
       sum(abs(churn / churn_rows - renew / renew_rows)) / 2 AS distance
FROM per_type JOIN bands USING (band) GROUP BY ALL"""


def expected_vs_observed_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare observed event type shares with the planned mixes, interpolated along the ramp."""
    lookback = load_stored_lookback(spark, data_dir)
    return mixes.expected_and_observed(lookback, load_stored_mixes(spark, data_dir))


EXPECTED_VS_OBSERVED_SHARE_SQL = f"""WITH {LOOKBACK}, {POSITIONS},
kept AS (
    SELECT cohort, phase, event_type AS seen_type, if(cohort = 'Churn', ramp, 0) AS blend
    FROM positions SEMI JOIN type_mixes USING (event_type))
SELECT cohort, phase, event_type, count(*) FILTER (seen_type = event_type) AS cnt,
       cnt / count(*) AS observed_share,
       avg((renew_pct * (1 - blend) + churn_pct * blend) / 100) AS expected_share
FROM kept, type_mixes GROUP BY cohort, phase, event_type"""


def weighted_type_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign each event id a group under both the renew and churn mixes."""
    raw_events = read_table(spark, data_dir, "user_events")
    return mixes.assign_groups(raw_events, load_stored_mixes(spark, data_dir))


WEIGHTED_TYPE_ASSIGNMENT_SQL = f"""WITH {_BOUNDS},
draws AS (SELECT DISTINCT event_id, {_DRAW} AS draw FROM user_events)
SELECT event_id, draw,
       coalesce((SELECT min(group_id) FROM bounds WHERE renew_bound >= draw),
                (SELECT min(group_id) FROM bounds)) AS renew_group,
       coalesce((SELECT min(group_id) FROM bounds WHERE churn_bound >= draw),
                (SELECT min(group_id) FROM bounds)) AS churn_group
FROM draws"""


def blended_type_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each lookback event the type it would have if users followed the planned mixes."""
    lookback = load_stored_lookback(spark, data_dir)
    return mixes.assign_blended_types(lookback, load_stored_mixes(spark, data_dir))


BLENDED_TYPE_ASSIGNMENT_SQL = f"""WITH {LOOKBACK}, {POSITIONS}, {_BOUNDS},
draws AS (
    SELECT user_id, pos, event_id, cohort, if(cohort = 'Churn', ramp, 0) AS blend, {_DRAW} AS draw
    FROM positions)
SELECT *, coalesce((SELECT arg_min(event_type, group_id) FROM bounds
                    WHERE renew_bound + (churn_bound - renew_bound) * blend >= draw),
                   (SELECT arg_min(event_type, group_id) FROM bounds)) AS planned_type
FROM draws"""


def user_blend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how far each user's activity has shifted from the renew mix to the churn mix."""
    return mixes.fit_blends(
        load_stored_lookback(spark, data_dir), load_stored_mixes(spark, data_dir)
    )
