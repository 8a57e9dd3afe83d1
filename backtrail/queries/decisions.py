"""Decision history queries: validity periods, lookbacks, weekly rates, survival and backtests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backtrail.operators import backtest, decisions, horizons
from backtrail.queries.inputs import load_stored_events, load_stored_lookback
from backtrail.queries.sql_rules import IS_DECISION, IS_TROUBLE, LOOKBACK, weight_sql

_DECISIONS = f"""decisions AS (
    SELECT user_id, time_ms AS decision_ms, max(row_no) AS decision_row,
           arg_max(event_type, row_no) AS outcome
    FROM numbered WHERE {IS_DECISION} GROUP BY ALL)"""


def decision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's decisions as validity periods for point-in-time cohort lookups."""
    return decisions.validity_periods(load_stored_events(spark, data_dir))


DECISION_HISTORY_SQL = f"""WITH {LOOKBACK}, {_DECISIONS}
SELECT user_id, row_number() OVER in_order AS decision_no, outcome,
       lag(outcome) OVER in_order AS previous_outcome, decision_ms AS valid_from_ms,
       lead(decision_ms) OVER in_order AS valid_to_ms
FROM decisions WINDOW in_order AS (PARTITION BY user_id ORDER BY decision_ms)"""


def every_decision_lookback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute counts and weights before every decision, not only the latest."""
    return horizons.compute_lookback_per_decision(load_stored_events(spark, data_dir))


EVERY_DECISION_LOOKBACK_SQL = f"""WITH {LOOKBACK}, {_DECISIONS},
pairs AS (
    SELECT *, decision_ms - time_ms AS gap_ms FROM decisions JOIN numbered USING (user_id)
    WHERE row_no <> decision_row AND gap_ms BETWEEN 0 AND 6119999)
SELECT user_id, decision_ms, event_type, outcome, count(*) AS cnt, sum({weight_sql()}) AS weight
FROM pairs GROUP BY ALL"""


def next_decision_per_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each non-decision event to the user's next decision (forward as-of join)."""
    return decisions.with_next_decision(load_stored_events(spark, data_dir))


NEXT_DECISION_PER_EVENT_SQL = f"""WITH {LOOKBACK}, {_DECISIONS}
SELECT usable.user_id, event_id, event_type, time_ms, outcome, decision_ms - time_ms AS gap_ms
FROM usable
ASOF LEFT JOIN decisions ON usable.user_id = decisions.user_id AND time_ms <= decision_ms
WHERE NOT {IS_DECISION}"""


def weekly_churn_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate churns, renewals and win-backs by calendar week."""
    return decisions.weekly_rates(load_stored_events(spark, data_dir))


WEEKLY_CHURN_RATE_SQL = f"""
SELECT date_trunc('week', make_timestamp(valid_from_ms * 1000))::DATE AS week_start,
       count(*) FILTER (outcome = 'Churn') AS churns,
       count(*) FILTER (outcome = 'Renew') AS renewals,
       count(*) FILTER (outcome = 'Renew' AND previous_outcome = 'Churn') AS win_backs,
       count(DISTINCT user_id) AS users, churns / count(*) AS churn_rate
FROM ({DECISION_HISTORY_SQL}) GROUP BY week_start"""


def churn_survival_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kaplan-Meier survival curve, right-censoring users who have not churned."""
    return decisions.survival_curve(load_stored_lookback(spark, data_dir))


CHURN_SURVIVAL_CURVE_SQL = f"""WITH {LOOKBACK},
tenures AS (
    SELECT coalesce(cohort = 'Churn', false) AS has_left,
           (if(cohort = 'Churn', anchor_ms, max(time_ms)) - min(time_ms)) // 86400000 AS tenure_days
    FROM usable LEFT JOIN anchors USING (user_id) GROUP BY user_id, cohort, anchor_ms),
per_day AS (
    SELECT tenure_days, sum(count(*)) OVER (ORDER BY tenure_days DESC)::BIGINT AS at_risk,
           count(*) FILTER (has_left) AS churned, count(*) FILTER (NOT has_left) AS censored
    FROM tenures GROUP BY tenure_days)
SELECT *, product(1 - churned / at_risk) OVER (ORDER BY tenure_days) AS survival FROM per_day"""


def churn_warning_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest warnings per trouble threshold: true positives, detected churns and lead time."""
    return backtest.backtest_warnings(load_stored_events(spark, data_dir))


CHURN_WARNING_BACKTEST_SQL = f"""WITH {LOOKBACK}, {_DECISIONS},
levels AS (
    SELECT DISTINCT user_id, time_ms,
           count(*) OVER (PARTITION BY user_id ORDER BY time_ms RANGE 6119999 PRECEDING) AS level
    FROM usable WHERE {IS_TROUBLE}),
judged AS (
    SELECT levels.*,
           CASE WHEN outcome = 'Churn' AND decision_ms - time_ms < 2592000000 THEN decision_ms END
               AS churn_ms
    FROM levels
    ASOF LEFT JOIN decisions ON levels.user_id = decisions.user_id AND time_ms < decision_ms),
per_churn AS (
    SELECT threshold, user_id, churn_ms, count(*) AS cnt, churn_ms - min(time_ms) AS lead_ms
    FROM judged JOIN (SELECT DISTINCT level AS threshold FROM levels) ON level >= threshold
    GROUP BY threshold, user_id, churn_ms)
SELECT threshold, sum(cnt)::BIGINT AS warnings, count(DISTINCT user_id) AS warned_users,
       sum(if(churn_ms IS NULL, 0, cnt))::BIGINT AS true_warnings,
       count(churn_ms) AS foreseen_churns,
       (SELECT count(*) FROM decisions WHERE outcome = 'Churn') - count(churn_ms) AS missed_churns,
       avg(lead_ms) AS mean_lead_ms
FROM per_churn GROUP BY threshold"""
