from __future__ import annotations

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from backtrail import cli
from backtrail.queries import named_queries
from tests.build import FEED_SCHEMA, arrow_table, utc
from tests.compare import rows_of


@pytest.fixture
def run(spark, monkeypatch, capsys):
    """Run a CLI command on the test session and return its exit code and captured output."""
    monkeypatch.setattr(cli, "build_session", lambda: spark)

    def run_command(*args):
        return cli.main(list(map(str, args))), "".join(capsys.readouterr())

    return run_command


@pytest.fixture
def feed(tmp_path):
    ts = utc(2025, 1, 1)
    rows = [(1, "u", ts, "Voice", "", ts), (2, "u", ts, "Churn", "", ts)]
    (tmp_path / "feed").mkdir()
    pq.write_table(arrow_table(rows, FEED_SCHEMA), tmp_path / "feed" / "0.parquet")
    return tmp_path / "feed"


def test_text_command_accepts_all_options_and_prints_totals(run, tmp_path, out):
    (tmp_path / "in.txt").write_text(
        "u,1/1/25 0:00:00,Voice,x\nu,1/1/25 0:00:10,Quit,x\n"
    )
    options = (
        "--partitions 2 --interval-seconds 5 --interval-count 1 --aging-unit-seconds 11"
    )
    command = [
        "text",
        tmp_path / "in.txt",
        out,
        *options.split(),
        "--inflection-types",
        "Quit",
    ]
    exit_code, output = run(*command)
    assert exit_code == 0 and "event_rows: 2\nusers: 1\n" in output
    contents = "".join(
        part.read_text() for part in sorted(Path(out).glob("*/part-*.txt"))
    )
    assert contents == "u,Voice,1,10000.0\nu,Voice,0,0,0,1,\n"

    exit_code, output = run(*command)
    assert exit_code == 1 and "output already exists" in output


@pytest.mark.parametrize(
    ("command", "types"),
    [
        (["merge"], {"Voice", "Churn"}),
        (["update", "--delivery-no", "1"], {"Voice"}),
        (["archive", "--delivery-no", "1"], {"Voice", "Churn"}),
        (["backfill"], {"Voice"}),
        (["backfill", "--redo", "2025-01"], {"Voice"}),
        (["stream", "--job", "type-counts"], {"Voice", "Churn"}),
    ],
)
def test_maintenance_commands_export_their_table(spark, run, feed, out, command, types):
    assert run(*command, feed, f"{out}/job", "--export", f"{out}/rows")[0] == 0
    assert {
        row.event_type for row in spark.read.parquet(f"{out}/rows").collect()
    } == types


def test_table_and_sweep_commands(spark, run, feed, odd_dir, out):
    assert run("table", feed, out)[0] == 0
    assert rows_of(spark.read.parquet(f"{out}/TimeLine")) == [("u", "Voice", [0, 1])]
    exit_code, output = run("sweep", feed, f"{odd_dir}/analysis_runs.parquet", out)
    assert exit_code == 0 and "interval_count is missing" in output


def test_queries_are_listed_and_run_by_name(run, odd_dir):
    descriptions = dict(line.split(": ", 1) for line in run("list")[1].splitlines())
    assert (
        descriptions.keys() == named_queries().keys()
        and "None" not in descriptions.values()
    )
    assert "Undecided" in run("query", "cohort_sizes", odd_dir)[1]


@pytest.mark.parametrize(
    ("command", "message"),
    [
        (["query", "nonsense"], "no query named"),
        (["table", "--interval-seconds", "0", "input"], "must be above 0"),
        (
            ["stream", "--job", "dedup", "--interval-count", "1", "input"],
            "takes no look-back",
        ),
        (["table", "no-such-input"], "does not exist"),
    ],
)
def test_invalid_arguments_print_error_and_exit_nonzero(run, out, command, message):
    exit_code, output = run(*command, out)
    assert exit_code == 1 and message in output
