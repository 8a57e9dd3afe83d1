"""Check the scans, shuffles and broadcasts in physical plans, which determine cost at scale."""

from __future__ import annotations

import re

import pytest
from pyspark.sql.functions import col, lit

from backtrail import Lookback, counts_and_weights, timelines
from backtrail.operators import activity, cohorts, paths, signals
from backtrail.operators.lookback import find_anchors
from backtrail.operators.skew import LookupTable, estimate_table_size
from backtrail.plans.sweep import validate_runs, results_per_run
from backtrail.queries.results import run_summary
from backtrail.session import BROADCAST_BYTES, changed_settings
from backtrail.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def shuffle_keys(plan):
    keys = re.findall(r"Arguments: hashpartitioning\((.*), \d+\)", plan)
    return [re.sub(r"#\d+L?", "", key) for key in keys]


def test_find_anchors_pushes_down_event_type_filter(odd_lookback, plan_of):
    plan = plan_of(find_anchors(odd_lookback.events, ["Churn", "Renew"]))
    assert re.search(r"PushedFilters: .*In\(event_type, \[Churn,Renew\]\)", plan)


@pytest.mark.parametrize("result", [counts_and_weights, timelines])
def test_main_results_prune_columns_and_shuffle_only_aggregates(
    odd_lookback, plan_of, result
):
    plan = plan_of(result(odd_lookback))
    assert re.findall(r"ReadSchema: (.*)", plan) == [
        "struct<user_id:string,ts:timestamp,event_type:string>"
    ]
    assert shuffle_keys(plan) and all("event_type" in key for key in shuffle_keys(plan))
    assert "Window" not in plan and "Python" not in plan


def test_lookup_table_is_broadcast_only_below_threshold(spark, plan_of):
    lookup_df = spark.range(1000).select(
        col("id").alias("user_id"), lit("x" * 100).alias("note")
    )
    df, (_, size_bytes) = spark.range(10).toDF("user_id"), estimate_table_size(
        lookup_df
    )
    assert size_bytes > 1000 * 100
    for threshold, expected_join in [
        (size_bytes + 1, "BroadcastHashJoin Inner"),
        (size_bytes, "ShuffledHashJoin Inner"),
        (size_bytes // 100, "SortMergeJoin Inner"),
    ]:
        with changed_settings(spark, {BROADCAST_BYTES: str(threshold)}):
            assert expected_join in plan_of(LookupTable(lookup_df).join_to(df))


def test_windows_reuse_anchor_join_partitioning(spark, odd_lookback, plan_of):
    with changed_settings(spark, {BROADCAST_BYTES: "0"}):
        plan = plan_of(cohorts.assign_positions(Lookback(odd_lookback.events)))
    window_to_join = plan[plan.index("Window") : plan.index("SortMergeJoin")]
    assert "Exchange" not in window_to_join


@pytest.mark.parametrize(
    "ranking", [signals.top_users, paths.final_paths, cohorts.phase_shares]
)
def test_rankings_apply_window_group_limit_before_shuffle(
    odd_lookback, plan_of, ranking
):
    assert re.search(r"row_number\(\), \d+, Partial", plan_of(ranking(odd_lookback)))


def test_per_user_ranking_uses_one_scan_one_shuffle_and_one_sort(odd_lookback, plan_of):
    partitioned_df = odd_lookback.events.repartition(3, "user_id")
    plan = plan_of(activity.rank_events_newest_first(partitioned_df, sliced=False))
    assert shuffle_keys(plan) == ["user_id"]
    assert plan.count("ReadSchema") == len(re.findall(r"\) Sort\n", plan)) == 1


def test_sweep_filters_events_before_joining_to_runs(
    spark, odd_lookback, odd_dir, plan_of
):
    runs_df = validate_runs(read_table(spark, odd_dir, "analysis_runs")).filter(
        "reason IS NULL"
    )
    plan = plan_of(results_per_run(odd_lookback.events, runs_df))
    anchor_join_condition, run_join_condition = re.findall(
        r"Join condition: (.*)", plan
    )
    assert "reach_ms" in anchor_join_condition and "last_bucket" in run_join_condition
    assert plan.count("ReadSchema") == len(shuffle_keys(plan)) == 1


def test_summary_does_not_build_timelines(spark, odd_dir, plan_of):
    assert shuffle_keys(plan_of(run_summary(spark, odd_dir))) == [
        "user_id, cohort, event_type"
    ]
