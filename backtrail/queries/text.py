"""Queries over the raw event text archived in ``event_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

from backtrail.plans import ingest
from backtrail.plans.analysis import analyze_text, read_text_output
from backtrail.plans.exports import export_lines
from backtrail.queries.sql_rules import PARSED_LINES, lookback_sql, parsed_lines_sql
from backtrail.session import scratch_path
from backtrail.sinks.files import working_folder, write_lines
from backtrail.sources.lines import valid_lines, parse_lines, read_lines, recover_lines
from backtrail.sources.tables import read_table

SITE_TIME_ZONE = "America/New_York"


def lookback_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the end-to-end analysis on event lines and read back both text outputs."""
    output_dir = scratch_path(spark, "text-analysis")
    analyze_text(spark, read_table(spark, data_dir, "event_lines"), output_dir)
    return read_text_output(spark, output_dir)


LOOKBACK_TEXT_JOB_SQL = f"""WITH {PARSED_LINES}, {lookback_sql("good")}
SELECT user_id, event_type, cnt, weight,
       concat(user_id, ',', event_type, ',', array_to_string(counts, ','), ',') AS timeline_line
FROM results"""


def parse_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write archived lines to text files, then load them into typed event and quarantine tables."""
    with working_folder(spark, "files") as text_dir:
        write_lines(read_table(spark, data_dir, "event_lines"), "line", text_dir)
        return ingest.load_lines(
            read_lines(spark, text_dir), scratch_path(spark, "load")
        ).events


PARSE_EVENT_LINES_SQL = (
    f"WITH {PARSED_LINES} SELECT user_id, ts, event_type, extra FROM good"
)


def rejected_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine malformed lines with their source and rejection reason for later repair."""
    lines = read_table(spark, data_dir, "event_lines")
    return ingest.quarantine_lines(lines, scratch_path(spark, "quarantine"))


REJECTED_EVENT_LINES_SQL = f"""WITH {PARSED_LINES}
SELECT line_id, file_name, line, reason FROM parsed WHERE reason IS NOT NULL"""


def recovered_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recover events from quarantined lines by fixing common formatting errors."""
    return recover_lines(rejected_event_lines(spark, data_dir))


RECOVERED_EVENT_LINES_SQL = rf"""WITH mended AS (
    SELECT line_id, file_name,
        (if(regexp_matches(line, '^[^,;]*;[^,;]*;[^,;]*;'), replace(line, ';', ','), line))
        .regexp_replace('^"([^",]*)","([^",]*)","([^",]*)","([^",]*)"$', '\1,\2,\3,\4')
        .regexp_replace('^([^,]*), *([^,]*?) *,', '\1,\2,')
        .regexp_replace('^([^,]*),(\d\d\d\d)-(\d\d)-(\d\d)[T ]', '\1,\3/\4/\2 ')
        .regexp_replace('^([^,]*,[^,]*:\d\d)(\.\d+)?(Z| UTC)?,', '\1,') AS line
    FROM ({REJECTED_EVENT_LINES_SQL})),
{parsed_lines_sql("mended")}
SELECT line_id, file_name, user_id, ts, event_type, extra FROM good"""


def failfast_file_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only fully valid files and report the first malformed line of each rejected file."""
    lines = read_table(spark, data_dir, "event_lines")
    return ingest.load_valid_files(lines, scratch_path(spark, "accepted-events"))


FAILFAST_FILE_CHECK_SQL = f"""WITH {PARSED_LINES}
SELECT file_name, count(*) AS total_lines, count(reason) AS bad_lines,
       min(line_id) FILTER (reason IS NOT NULL) AS first_bad_line_id, bad_lines = 0 AS accepted,
       CASE WHEN accepted THEN total_lines ELSE 0 END AS loaded_rows
FROM parsed GROUP BY file_name"""


def parse_local_time_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse timestamps as New York local time, flagging those in a DST gap or overlap."""
    parsed = parse_lines(read_table(spark, data_dir, "event_lines"), SITE_TIME_ZONE)
    return valid_lines(parsed).select(
        "line_id", "user_id", "event_type", unix_millis("ts").alias("time_ms"), "clock"
    )


PARSE_LOCAL_TIME_LINES_SQL = f"""WITH {PARSED_LINES},
offsets AS (
    SELECT *, timezone('{SITE_TIME_ZONE}', ts + INTERVAL 5 HOURS) = wall_time AS is_standard,
           timezone('{SITE_TIME_ZONE}', ts + INTERVAL 4 HOURS) = wall_time AS is_daylight
    FROM good)
SELECT line_id, user_id, event_type,
       epoch_ms(ts) + 3600000 * CASE WHEN is_daylight AND NOT is_standard THEN 4 ELSE 5 END
           AS time_ms,
       CASE WHEN is_standard <> is_daylight THEN 'normal' WHEN is_standard THEN 'repeated'
            ELSE 'skipped' END AS clock
FROM offsets"""


def exported_event_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export typed events as text lines, writing rows the format cannot represent to a table."""
    events = read_table(spark, data_dir, "user_events")
    return export_lines(events, scratch_path(spark, "export")).lines


EXPORTED_EVENT_LINES_SQL = r"""
SELECT concat_ws(',', user_id, strftime(timezone('UTC', ts), '%m/%d/%Y %H:%M:%S'), event_type,
                 extra) AS line
FROM user_events
WHERE NOT regexp_matches(user_id || event_type || extra, '[,\r\n]') AND extra <> ''
      AND year(timezone('UTC', ts)) BETWEEN 1 AND 9999"""
