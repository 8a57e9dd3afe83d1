"""Helpers for comparing Spark results against expected rows and DuckDB queries."""

from __future__ import annotations

import math
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from backtrail.session import changed_settings

TABLES = (
    "user_events",
    "incoming_events",
    "event_lines",
    "analysis_runs",
    "type_mixes",
    "events",
)

Rows = DataFrame | pa.Table | list


def run_sql(sql: str, data_dir: str | Path) -> pa.Table:
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            path = Path(data_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(str(path)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def rows_of(result: Rows) -> list[tuple]:
    if isinstance(result, list):
        return [tuple(row) for row in result]
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [tuple(row.values()) for row in table.to_pylist(maps_as_pydicts="strict")]


def count_shuffled_rows(df: DataFrame) -> int:
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node) -> int:
        metric = node.metrics().get("shuffleRecordsWritten")
        children = node.children()
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    with changed_settings(df.sparkSession, {"spark.sql.adaptive.enabled": "false"}):
        executed_df = df.select("*")
        executed_df.collect()
        return sum_shuffle_records(executed_df._jdf.queryExecution().executedPlan())


def _values_match(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, (int, float)):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _values_match(left[key], right[key]) for key in left
        )
    return left == right


def _stable_sort_key(row: tuple) -> list[tuple]:
    """Build a sort key that skips floats and dicts, so rounding errors do not affect row order."""
    return [
        (value is None, str(value))
        for value in row
        if not isinstance(value, (float, dict))
    ]


def assert_same_rows(actual: Rows, expected: Rows) -> None:
    """Assert that the rows match in any order, with a relative tolerance of 1e-9 for doubles."""
    actual_rows, expected_rows = (
        sorted(rows_of(rows), key=_stable_sort_key) for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str | Path) -> None:
    expected = run_sql(sql, data_dir)
    assert actual.columns == expected.column_names
    assert_same_rows(actual, expected)
