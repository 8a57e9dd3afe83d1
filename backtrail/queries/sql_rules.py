"""Shared SQL fragments that define the analysis rules for the named queries.

Each ``*_SQL`` constant is a query's reference implementation in DuckDB SQL, written for clarity
rather than scale. The tests compare the Spark jobs against these statements.
"""

from __future__ import annotations

IS_DECISION = "event_type IN ('Churn', 'Renew')"
IS_TROUBLE = "event_type IN ('Dropout', 'SlowLink', 'Complaint')"
IS_USABLE = "user_id IS NOT NULL AND ts IS NOT NULL AND event_type IS NOT NULL"
OLDEST_FIRST = "PARTITION BY user_id ORDER BY time_ms, event_id, event_type"
NEWEST_FIRST = (
    "PARTITION BY user_id ORDER BY time_ms DESC, event_id DESC, event_type DESC"
)


def floor_div_sql(value: str, divisor: int) -> str:
    return f"(({value} - ({value} % {divisor} + {divisor}) % {divisor}) // {divisor})"


def weight_sql(unit_ms: int | str = 4000) -> str:
    return f"gap_ms / (1 + 0.65::DOUBLE * (gap_ms // {unit_ms}))"


def usable_sql(source: str = "user_events") -> str:
    """Build the ``usable`` CTE: rows with non-null user, timestamp and type, plus ``time_ms``."""
    return f"""usable AS (
    SELECT *, {floor_div_sql("epoch_us(ts)", 1000)} AS time_ms FROM {source} WHERE {IS_USABLE})"""


def lookback_sql(
    source: str = "user_events",
    decision_predicate: str = IS_DECISION,
    interval_ms: int = 60_000,
    last_bucket: int = 101,
    unit_ms: int = 4000,
) -> str:
    """Build the lookback CTEs.

    Defines ``usable``, ``anchors``, ``lookback``, ``counted``, ``totals`` and ``results``.
    """
    return f"""{usable_sql(source)},
numbered AS MATERIALIZED (SELECT *, row_number() OVER ({OLDEST_FIRST}) AS row_no FROM usable),
anchors AS (
    SELECT user_id, row_no AS anchor_no, time_ms AS anchor_ms, event_id AS anchor_event_id,
           event_type AS cohort
    FROM numbered WHERE {decision_predicate} QUALIFY row_no = max(row_no) OVER (PARTITION BY user_id)),
lookback AS (
    SELECT *, anchor_ms - time_ms AS gap_ms, gap_ms // {interval_ms} AS bucket_no,
           {weight_sql(unit_ms)} AS weight
    FROM numbered JOIN anchors USING (user_id) WHERE time_ms <= anchor_ms AND row_no <> anchor_no),
counted AS (SELECT * FROM lookback WHERE bucket_no <= {last_bucket}),
totals AS (
    SELECT user_id, event_type, cohort, anchor_ms, count(*) AS cnt, sum(weight) AS weight
    FROM counted GROUP BY ALL),
user_slots AS (
    SELECT user_id, unnest(range(least(max(bucket_no), {last_bucket}) + 2)) AS slot
    FROM lookback GROUP BY user_id),
slot_counts AS (
    SELECT user_id, event_type, slot, count(row_no) AS cnt
    FROM totals JOIN user_slots USING (user_id)
    LEFT JOIN (SELECT user_id, event_type, bucket_no + 1 AS slot, row_no FROM counted)
         USING (user_id, event_type, slot)
    GROUP BY ALL),
results AS (
    SELECT * FROM totals
    JOIN (SELECT user_id, event_type, list(cnt ORDER BY slot) AS counts
          FROM slot_counts GROUP BY ALL) USING (user_id, event_type))"""


USABLE = usable_sql()
LOOKBACK = lookback_sql()

POSITIONS = """positions AS (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY row_no DESC) - 1 AS pos,
           count(*) OVER (PARTITION BY user_id) AS user_rows,
           CASE WHEN pos <= 50 THEN 'near' ELSE 'far' END AS phase,
           CASE WHEN pos <= 50 THEN 0 ELSE (pos - 50) / (user_rows - 50) END AS ramp
    FROM lookback)"""

COHORTS = (
    "cohorts AS (SELECT cohort, count(*) AS cohort_users FROM anchors GROUP BY cohort)"
)


def parsed_lines_sql(source: str = "event_lines") -> str:
    """Build the CTEs ``parsed`` (all lines, with fields and ``reason``) and ``good`` (valid lines)."""
    return rf"""split AS (
    SELECT *, string_split(line, ',') AS fields,
           regexp_full_match(fields[2], '\d\d?/\d\d?/\d\d(\d\d)? \d\d?:\d\d:\d\d') AS shaped,
           regexp_replace(fields[2], '/(\d\d) ', '/20\1 ') AS long_time
    FROM {source}),
parsed AS (
    SELECT line_id, file_name, line, fields[1] AS user_id, fields[3] AS event_type,
           fields[4] AS extra,
           CASE WHEN shaped AND NOT contains(long_time, '/0000 ')
                THEN try_strptime(long_time, '%m/%d/%Y %H:%M:%S') END AS wall_time,
           timezone('UTC', wall_time) AS ts,
           CASE WHEN coalesce(array_to_string(fields[4:], ''), '') = '' THEN 'too_few_fields'
                WHEN wall_time IS NULL THEN 'bad_time' END AS reason
    FROM split),
good AS (SELECT *, 0 AS event_id FROM parsed WHERE reason IS NULL)"""


PARSED_LINES = parsed_lines_sql()
