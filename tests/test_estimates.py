"""Check that approximate results are within their error bounds of the exact results."""

from __future__ import annotations

from bisect import bisect_left, bisect_right
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from backtrail.operators import sketches
from backtrail.queries import estimates
from backtrail.queries.sql_rules import LOOKBACK, USABLE
from backtrail.session import changed_settings
from tests.compare import rows_of, run_sql


@pytest.fixture(params=["odd_dir", "large_sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_close_counts(pairs):
    """Assert 95% of (estimate, exact) pairs are within max(5%, 2) and all within max(15%, 4)."""
    errors = [(abs(estimate - exact), exact) for estimate, exact in pairs]
    assert all(error <= max(0.15 * exact, 4) for error, exact in errors)
    assert (
        sum(error <= max(0.05 * exact, 2) for error, exact in errors)
        >= 0.95 * len(errors)
        > 0
    )


def index_by_key(rows, key_width):
    return {row[:key_width]: row[key_width:] for row in rows_of(rows)}


def test_weekly_reach(spark, data_dir):
    sql = f"""WITH {LOOKBACK}
        SELECT cohort, event_type, gap_ms // 604800000, count(*), count(DISTINCT user_id)
        FROM lookback GROUP BY ALL"""
    exact = index_by_key(run_sql(sql, data_dir), 3)
    estimated = index_by_key(estimates.approx_cohort_reach(spark, data_dir), 3)
    assert estimated.keys() == exact.keys()
    assert all(estimated[key][0] == exact[key][0] for key in exact)
    assert_close_counts((estimated[key][1], exact[key][1]) for key in exact)


def test_gap_quantiles(spark, data_dir):
    sql = f"""WITH {LOOKBACK}
        SELECT cohort, event_type, list(gap_ms ORDER BY gap_ms) FROM lookback GROUP BY ALL"""
    exact = index_by_key(run_sql(sql, data_dir), 2)
    estimated = index_by_key(estimates.approx_gap_quantiles(spark, data_dir), 2)
    assert estimated.keys() == exact.keys()
    for key, (count, *quantiles) in estimated.items():
        (gaps,) = exact[key]
        assert count == len(gaps) and quantiles == sorted(quantiles)
        for probability, quantile in zip((0.1, 0.5, 0.9), quantiles):
            ranks = range(
                bisect_left(gaps, quantile) + 1, bisect_right(gaps, quantile) + 1
            )
            assert any(
                abs(rank - probability * count) <= 0.005 * count + 1 for rank in ranks
            )


def test_active_users(spark, data_dir):
    sql = f"""WITH {USABLE}, seen AS (SELECT DISTINCT ts::DATE AS seen_on, user_id FROM usable)
        SELECT today, count(DISTINCT user_id) FILTER (seen_on = today),
               count(DISTINCT user_id) FILTER (seen_on > today - 7), count(DISTINCT user_id)
        FROM (SELECT DISTINCT seen_on AS today FROM seen)
        JOIN seen ON seen_on BETWEEN today - 29 AND today GROUP BY today"""
    exact = index_by_key(run_sql(sql, data_dir), 1)
    estimated = index_by_key(estimates.approx_active_users(spark, data_dir), 1)
    assert estimated.keys() == exact.keys()
    assert_close_counts(
        pair for day in exact for pair in zip(estimated[day], exact[day])
    )


def assert_heavy_users(reported, users):
    counts = Counter(user for (user,) in rows_of(users) if user is not None)
    total = counts.total()
    reported = index_by_key(reported, 1)
    assert reported.keys() >= {
        (user,) for user in counts if counts[user] >= 0.001 * total
    }
    for (user,), (approx_rows, total_rows) in reported.items():
        assert total_rows == total and counts[user] >= 0.0005 * total
        assert abs(approx_rows - counts[user]) <= 0.0005 * total + 1


def test_heavy_users(spark, data_dir):
    users = run_sql("SELECT user_id FROM user_events", data_dir)
    assert_heavy_users(estimates.approx_heavy_users(spark, data_dir), users)


def test_detects_heavy_user_at_threshold_when_rare_in_most_partitions(
    spark, monkeypatch
):
    monkeypatch.setattr(sketches, "_SKETCHES_PER_MERGE", 2)
    row_id = col("id")
    user = when((row_id % 25_000 == 0) | (row_id <= 960), "").when(
        row_id % 2500 == 1, "light"
    )
    users = spark.range(1_000_000, numPartitions=8).select(
        user.otherwise(row_id.cast("string")).alias("user_id")
    )
    reported = rows_of(sketches.heavy_users(users))
    assert [row[0] for row in reported] == [""]
    assert_heavy_users(reported, users)


@pytest.mark.parametrize("adaptive", ["true", "false"])
@pytest.mark.parametrize("ids", [[None], [None, "u", "u"]])
def test_heavy_users_with_mostly_empty_partitions(spark, adaptive, ids):
    users = spark.createDataFrame(zip(ids), "user_id string")
    with changed_settings(spark, {"spark.sql.adaptive.enabled": adaptive}):
        assert_heavy_users(sketches.heavy_users(users), users)
