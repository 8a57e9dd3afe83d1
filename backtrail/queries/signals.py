"""Churn signal queries: event type metrics, paths, funnels and frequent patterns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from backtrail.operators import paths, patterns, signals
from backtrail.operators.mixes import mix_types
from backtrail.queries.inputs import load_stored_lookback, load_stored_mixes
from backtrail.queries.sql_rules import COHORTS, IS_DECISION, LOOKBACK


def top_users_per_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten users per cohort and event type by event count within the horizon."""
    return signals.top_users(load_stored_lookback(spark, data_dir))


TOP_USERS_PER_TYPE_SQL = f"""WITH {LOOKBACK}
SELECT cohort, event_type,
       row_number() OVER (PARTITION BY cohort, event_type ORDER BY cnt DESC, user_id) AS place,
       user_id, cnt, weight
FROM totals QUALIFY place <= 10"""


def churn_type_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute churn lift, odds ratio and chi-square for each event type within the horizon."""
    return signals.type_lift(load_stored_lookback(spark, data_dir))


CHURN_TYPE_LIFT_SQL = f"""WITH {LOOKBACK},
cells AS (
    SELECT event_type, (count(*) FILTER (cohort = 'Churn'))::DOUBLE AS a,
           (count(*) FILTER (cohort = 'Renew'))::DOUBLE AS b,
           (SELECT count(*) FROM anchors WHERE cohort = 'Churn') - a AS c,
           (SELECT count(*) FROM anchors WHERE cohort = 'Renew') - b AS d
    FROM totals GROUP BY event_type)
SELECT event_type, a::BIGINT AS churn_users, b::BIGINT AS renew_users,
       a * (a + b + c + d) / nullif((a + b) * (a + c), 0) AS lift,
       (a + 0.5) * (d + 0.5) / ((b + 0.5) * (c + 0.5)) AS odds_ratio,
       (a + b + c + d) * pow(a * d - b * c, 2) / nullif((a + b) * (c + d) * (a + c) * (b + d), 0)
           AS chi_square
FROM cells"""


def signal_strength_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the AUC of each event type's count as a churn predictor at five horizons."""
    event_types = mix_types(load_stored_mixes(spark, data_dir))
    return signals.auc_by_horizon(load_stored_lookback(spark, data_dir), event_types)


SIGNAL_STRENGTH_BY_HORIZON_SQL = f"""WITH {LOOKBACK},
cases AS (
    SELECT event_type, unnest([10, 102, 1440, 10080, 43200])::BIGINT AS horizon_minutes
    FROM type_mixes),
scores AS (
    SELECT event_type, horizon_minutes, user_id, anchors.cohort,
           count(*) FILTER (gap_ms < horizon_minutes * 60000) AS score
    FROM cases LEFT JOIN anchors ON true LEFT JOIN lookback USING (user_id, event_type)
    GROUP BY ALL),
ranked AS (
    SELECT *, (rank() OVER by_score + count(*) OVER by_score) / 2 AS mid_rank FROM scores
    WINDOW by_score AS (PARTITION BY event_type, horizon_minutes ORDER BY score)),
rank_sums AS (
    SELECT event_type, horizon_minutes, count(*) FILTER (score > 0) AS users_with_type,
           count(*) FILTER (cohort = 'Churn') AS churners,
           count(*) FILTER (cohort = 'Renew') AS renewers,
           sum(mid_rank) FILTER (cohort = 'Churn') AS churn_ranks
    FROM ranked GROUP BY ALL)
SELECT event_type, horizon_minutes, users_with_type,
       (churn_ranks - churners * (churners + 1) / 2) / nullif(churners * renewers, 0) AS auc
FROM rank_sums"""


def decision_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute first-touch, last-touch, linear and age-weighted attribution per event type."""
    return signals.attribution(load_stored_lookback(spark, data_dir))


DECISION_ATTRIBUTION_SQL = f"""WITH {LOOKBACK},
credits AS (
    SELECT cohort, event_type, row_no = min(row_no) OVER one_user AS is_first,
           row_no = max(row_no) OVER one_user AS is_last, 1 / count(*) OVER one_user AS equal_part,
           weight / nullif(sum(weight) OVER one_user, 0) AS weighted_part
    FROM counted WINDOW one_user AS (PARTITION BY user_id))
SELECT cohort, event_type, count(*) FILTER (is_first) AS first_touch,
       count(*) FILTER (is_last) AS last_touch, sum(equal_part) AS linear_credit,
       sum(coalesce(weighted_part, equal_part)) AS weighted_credit
FROM credits GROUP BY ALL"""


def last_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the churn rate for each path of the last three events before a decision."""
    return paths.final_paths(load_stored_lookback(spark, data_dir))


LAST_PATHS_SQL = f"""WITH {LOOKBACK},
walks AS (
    SELECT cohort, list(event_type ORDER BY row_no) AS steps
    FROM lookback WHERE NOT {IS_DECISION} GROUP BY user_id, cohort HAVING count(*) >= 3)
SELECT steps[-3] AS step_1, steps[-2] AS step_2, steps[-1] AS step_3, count(*) AS users,
       count(*) FILTER (cohort = 'Churn') AS churn_users, churn_users / users AS churn_rate
FROM walks GROUP BY step_1, step_2, step_3"""


def type_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute transition probabilities between event types for each cohort."""
    return paths.compute_transitions(load_stored_lookback(spark, data_dir))


TYPE_TRANSITIONS_SQL = f"""WITH {LOOKBACK},
steps AS (
    SELECT cohort, event_type AS from_type, lead(event_type) OVER in_order AS to_type,
           lead(time_ms) OVER in_order - time_ms AS wait_ms
    FROM lookback WINDOW in_order AS (PARTITION BY user_id ORDER BY row_no))
SELECT cohort, from_type, to_type, count(*) AS cnt,
       count(*) / sum(count(*)) OVER (PARTITION BY cohort, from_type) AS probability,
       avg(wait_ms) AS mean_wait_ms
FROM steps WHERE to_type IS NOT NULL GROUP BY cohort, from_type, to_type"""


def trouble_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count users at each stage of the pre-decision SlowLink -> Dropout -> Complaint funnel."""
    return paths.compute_funnel(load_stored_lookback(spark, data_dir))


TROUBLE_FUNNEL_SQL = f"""WITH {LOOKBACK},
letters AS (
    SELECT user_id, string_agg(event_type[1], '' ORDER BY row_no) AS chain
    FROM counted WHERE event_type IN ('SlowLink', 'Dropout', 'Complaint') GROUP BY user_id),
stages(stage, shape) AS (VALUES (0, '%'), (1, '%S%'), (2, '%S%D%'), (3, '%S%D%C%'))
SELECT cohort, stage::BIGINT AS stage, count(*) FILTER (coalesce(chain, '') LIKE shape) AS users,
       users / count(*) AS share
FROM anchors LEFT JOIN letters USING (user_id), stages GROUP BY cohort, stage"""


def frequent_precursor_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent itemsets of event types preceding a decision, per cohort."""
    return patterns.mine_frequent_itemsets(load_stored_lookback(spark, data_dir))


FREQUENT_PRECURSOR_SETS_SQL = f"""WITH RECURSIVE {LOOKBACK}, {COHORTS},
items AS MATERIALIZED (SELECT user_id, event_type FROM totals WHERE NOT {IS_DECISION}),
held AS (
    SELECT user_id, cohort, cohort_users, []::VARCHAR[] AS event_types
    FROM anchors JOIN cohorts USING (cohort)
    UNION ALL
    SELECT user_id, cohort, cohort_users, list_append(event_types, event_type)
    FROM held JOIN items USING (user_id) WHERE len(event_types) = 0 OR event_type > event_types[-1]
    QUALIFY count(*) OVER (PARTITION BY cohort, event_types, event_type)
            >= greatest(3, cohort_users / 50))
SELECT cohort, event_types, count(*) AS users, count(*) / cohort_users AS support
FROM held WHERE len(event_types) > 0 GROUP BY cohort, cohort_users, event_types"""


def frequent_precursor_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mine frequent sequences of two to four events preceding a decision, per cohort."""
    return patterns.mine_frequent_sequences(load_stored_lookback(spark, data_dir))


FREQUENT_PRECURSOR_SEQUENCES_SQL = f"""WITH RECURSIVE {LOOKBACK}, {COHORTS},
steps AS MATERIALIZED (SELECT user_id, event_type, row_no FROM counted WHERE NOT {IS_DECISION}),
held AS (
    SELECT user_id, cohort, []::VARCHAR[] AS pattern, 0::BIGINT AS end_no FROM anchors
    UNION ALL
    SELECT user_id, cohort, list_append(pattern, event_type), min(row_no)
    FROM held JOIN steps USING (user_id) WHERE len(pattern) < 4 AND row_no > end_no GROUP BY ALL)
SELECT cohort, pattern, count(*) AS users, count(*) / cohort_users AS support
FROM held JOIN cohorts USING (cohort) WHERE len(pattern) >= 2
GROUP BY cohort, cohort_users, pattern HAVING users >= 3 AND users * 20 >= cohort_users"""
