"""Test that queries reading the type_mixes table handle unusual and empty event type lists."""

from __future__ import annotations

import shutil
from functools import partial

import pyarrow.parquet as pq
import pytest

from backtrail.queries import activity, cohorts, signals, streams
from backtrail.session import run_concurrently
from tests.build import arrow_table
from tests.compare import assert_matches_sql

QUERIES = {
    activity.user_count_matrix: activity.USER_COUNT_MATRIX_SQL,
    cohorts.expected_vs_observed_share: cohorts.EXPECTED_VS_OBSERVED_SHARE_SQL,
    cohorts.weighted_type_assignment: cohorts.WEIGHTED_TYPE_ASSIGNMENT_SQL,
    cohorts.blended_type_assignment: cohorts.BLENDED_TYPE_ASSIGNMENT_SQL,
    signals.signal_strength_by_horizon: signals.SIGNAL_STRENGTH_BY_HORIZON_SQL,
    streams.stream_churn_scoring: streams.STREAM_CHURN_SCORING_SQL,
}
MIXES = {
    "no types": [],
    "decisions among the types": [
        (3, "Renew", 10.0, 0.0),
        (-1, "", 0.0, 50.0),
        (5, "📶", 1.0, 1.0),
    ],
}


@pytest.mark.parametrize("mixes", MIXES)
def test_queries_match_sql_on_edge_case_mixes(spark, odd_dir, out, mixes):
    path = f"{shutil.copytree(odd_dir, out)}/type_mixes.parquet"
    pq.write_table(arrow_table(MIXES[mixes], pq.read_schema(path)), path)

    def check_query(query):
        assert_matches_sql(query(spark, out), QUERIES[query], out)

    run_concurrently(spark, [partial(check_query, query) for query in QUERIES])
