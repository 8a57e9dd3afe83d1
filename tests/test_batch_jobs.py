"""Tests for batch job output, reporting and validation. The malformed lines are synthetic."""

from __future__ import annotations

from itertools import groupby
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, raise_error

from backtrail import (
    EventColumns,
    LookbackParams,
    RunReport,
    analyze_table,
    analyze_text,
)
from backtrail.functions import line_format
from backtrail.plans.analysis import read_table_output
from backtrail.plans.exports import export_history
from backtrail.plans.ingest import load_lines, load_valid_files
from backtrail.plans.sweep import run_sweep
from backtrail.session import get_shared_dir
from backtrail.sources.lines import MalformedLineError, read_lines
from backtrail.sources.tables import read_table
from tests.compare import assert_same_rows, rows_of

LINES = [
    "ann,3/9/25 1:59:00,Voice,1",
    "ann,3/9/25 2:59:58,Voice,1",
    "ann,3/9/25 2:59:59,Voice,1",
    "ann,3/9/25 3:00:00,Churn,1",
    "bo,3/9/25 3:00:00,Renew,1",
    "bo,3/9/25 3:00:00,Churn,1",
    "cy,3/9/25 3:00:00,Voice,1",
]
MALFORMED_LINE = "ann,3/9/25,Voice,1"
THREE_BUCKETS = LookbackParams(interval_count=1)


def read_output_lines(output_dir):
    parts = Path(output_dir).glob("part-*")
    return sorted(line for part in parts for line in part.read_text().splitlines())


def test_text_job_writes_weights_timeline_and_quarantine(spark, tmp_path, out):
    (tmp_path / "in").mkdir()
    (tmp_path / "in" / "a.txt").write_text("\n".join(LINES[:3]))
    (tmp_path / "in" / "b.txt").write_text("\r\n".join([*LINES[3:], MALFORMED_LINE]))
    report = analyze_text(spark, tmp_path / "in", out, 1, THREE_BUCKETS)

    assert report == RunReport(
        ignored_rows=1,
        event_rows=7,
        users=3,
        counted_rows=3,
        timeline_rows=2,
        weight_rows=2,
    )
    assert read_output_lines(f"{out}/EventCountsAndWeights") == [
        "ann,Voice,2,3000.0",
        "bo,Churn,1,0.0",
    ]
    assert read_output_lines(f"{out}/TimeLine") == [
        "ann,Voice,0,2,0,0,",
        "bo,Churn,0,1,",
    ]
    assert len(list(Path(out, "TimeLine").glob("part-*"))) == 1
    quarantined = rows_of(spark.read.parquet(f"{out}/Quarantine"))
    assert quarantined == [(f"file:{tmp_path}/in/b.txt", MALFORMED_LINE, "bad_time")]


def test_failed_text_job_cleans_up_and_can_be_rerun(spark, out):
    shared_dir = Path(get_shared_dir(spark).removeprefix("file:"), "backtrail")
    existing_tables = set(shared_dir.glob("*"))
    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="on purpose"
    ):
        failing_expr = raise_error(lit("stopped on purpose")).cast("string")
        patch.setattr(line_format, "timeline_line", lambda: failing_expr)
        analyze_text(spark, [*LINES, MALFORMED_LINE], out)
    assert analyze_text(spark, [*LINES, MALFORMED_LINE], out).weight_rows == 2
    names = sorted(path.name for path in Path(out).iterdir())
    assert names == ["EventCountsAndWeights", "Quarantine", "TimeLine"]
    assert set(shared_dir.glob("*")) == existing_tables


def test_gaps_are_correct_across_dst_transition(spark, out):
    lines_one_minute_apart = [LINES[0], LINES[3]]
    analyze_text(
        spark,
        lines_one_minute_apart,
        out,
        on_malformed="fail",
        time_zone="America/New_York",
    )
    assert read_output_lines(f"{out}/TimeLine") == ["ann,Voice,0,0,1,"]


def test_strict_run_fails_before_writing_output(spark, out):
    with pytest.raises(MalformedLineError, match=MALFORMED_LINE):
        analyze_text(spark, [*LINES, MALFORMED_LINE], out, on_malformed="fail")
    assert not Path(out).exists()


def test_existing_output_raises_and_is_not_overwritten(spark, odd_dir, out):
    existing_file = Path(out, "TimeLine", "part-0")
    existing_file.parent.mkdir(parents=True)
    existing_file.write_text("earlier run")
    with pytest.raises(FileExistsError):
        analyze_text(spark, LINES, out)
    with pytest.raises(FileExistsError):
        analyze_table(read_table(spark, odd_dir, "user_events"), out)
    assert set(Path(out).rglob("*")) == {existing_file.parent, existing_file}
    assert existing_file.read_text() == "earlier run"


@pytest.mark.parametrize("arguments", [{"partitions": 0}, {"on_malformed": "ignore"}])
def test_rejects_invalid_arguments(spark, out, arguments):
    with pytest.raises(ValueError):
        analyze_text(spark, LINES, out, **arguments)


def test_table_job_validates_schema_and_supports_custom_columns(spark, out):
    df = spark.sql(
        """VALUES (1, 5, TIMESTAMP_NTZ '1969-12-31 23:59:59.9995', 'view'),
                  (2, 5, TIMESTAMP_NTZ '1970-01-01 00:00:00.0005', 'buy') AS t(no, who, at, what)"""
    )
    with pytest.raises(ValueError, match="lacks the columns"):
        analyze_table(df, out)
    with pytest.raises(ValueError, match="must be a timestamp"):
        analyze_table(df, out, columns=EventColumns("who", "no", "what", "no"))

    columns = EventColumns("who", "at", "what", "no")
    analyze_table(
        df, out, params=LookbackParams(inflection_types="buy"), columns=columns
    )
    assert rows_of(read_table_output(spark, out)) == [(5, "view", 1, 1.0, [0, 1])]


def test_lenient_loading_quarantines_malformed_lines_unchanged(spark, out):
    loaded = load_lines(read_lines(spark, [*LINES, MALFORMED_LINE, ""]), out)
    assert loaded.events.count() == len(LINES)
    assert_same_rows(
        loaded.quarantine, [(MALFORMED_LINE, "bad_time"), ("", "too_few_fields")]
    )


def test_strict_loading_skips_files_with_malformed_lines(spark, out):
    rows = [
        (1, "a", LINES[0]),
        (2, "b", LINES[1]),
        (3, "b", MALFORMED_LINE),
        (4, "b", ""),
    ]
    lines = spark.createDataFrame(rows, "line_id bigint, file_name string, line string")
    file_report = load_valid_files(lines, out)
    assert_same_rows(
        file_report, [("a", 1, 0, None, True, 1), ("b", 3, 2, 3, False, 0)]
    )
    assert rows_of(spark.read.parquet(out).select("file_name", "user_id")) == [
        ("a", "ann")
    ]


def test_strict_loading_distinguishes_files_with_same_basename(spark, tmp_path, out):
    for site, lines in {
        "north": LINES[:2],
        "south": [LINES[2], MALFORMED_LINE],
    }.items():
        (tmp_path / site).mkdir()
        (tmp_path / site / "week.txt").write_text("\n".join(lines))
    assert_same_rows(
        load_valid_files(read_lines(spark, tmp_path / "*" / "*.txt"), out),
        [
            (f"file:{tmp_path}/north/week.txt", 2, 0, None, True, 2),
            (f"file:{tmp_path}/south/week.txt", 2, 1, MALFORMED_LINE, False, 0),
        ],
    )


def test_sweep_reports_invalid_runs_and_partitions_by_run_id(
    spark, odd_lookback, odd_dir, out
):
    sweep = run_sweep(
        odd_lookback.events, read_table(spark, odd_dir, "analysis_runs"), out
    )
    assert dict(rows_of(sweep.invalid_runs.select("run_id", "reason"))) == {
        6: "interval_seconds must be above 0; aging_unit_seconds must be above 0",
        7: "interval_count is missing",
        8: "inflection_types is missing",
    }
    partition_dirs = {path.name for path in Path(out, "results").glob("run_id=*")}
    assert partition_dirs == {"run_id=1", "run_id=2", "run_id=3", "run_id=9"}


def read_rows_per_file(output_dir):
    parts = sorted(Path(output_dir).glob("part-*"))
    return [rows_of(pq.read_table(part, columns=["user_id", "seq"])) for part in parts]


def test_history_export_keeps_user_rows_contiguous_in_one_file(
    odd_lookback, as_if_huge, out
):
    export_history(odd_lookback.events, out, files=3)
    files = read_rows_per_file(out)
    groups = [
        list(rows)
        for file in files
        for _, rows in groupby(file, key=lambda row: row[0])
    ]
    assert len(files) <= 3
    assert len(groups) == len({group[0][0] for group in groups})
    assert all(
        [seq for _, seq in group] == list(range(1, len(group) + 1)) for group in groups
    )


def test_history_export_can_split_users_across_balanced_files(odd_lookback, out):
    export_history(odd_lookback.events, out, files=8, whole_users=False)
    files = read_rows_per_file(out)
    rows = [row for file in files for row in file]
    assert rows == sorted(rows) and len(rows) == odd_lookback.events.count()
    assert max(map(len, files)) < len(rows) / 5
