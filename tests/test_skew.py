"""Test that skew from one user, timestamp or duplicated row preserves results and task balance."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when

from backtrail import Lookback, LookbackParams
from backtrail.operators import ordering, patterns, skew
from backtrail.operators.horizons import compute_lookback_per_decision
from backtrail.operators.ordering import EVENT_ORDER, SlicedHistories
from backtrail.operators.sieve import bloom_filter
from backtrail.operators.skew import LookupTable
from backtrail.queries.decisions import EVERY_DECISION_LOOKBACK_SQL
from backtrail.queries.inputs import load_stored_events
from backtrail.queries.signals import FREQUENT_PRECURSOR_SEQUENCES_SQL
from backtrail.session import BROADCAST_BYTES, changed_settings, slice_rows
from tests.build import LARGE_SCALE_CONF, EVENT_SCHEMA, arrow_table, make_events
from tests.compare import assert_matches_sql, assert_same_rows

SKEWED_ROW_GENERATORS = {
    "spread over time": lambda rng: (
        rng.randrange(-500, 500),
        rng.randrange(3),
        rng.choice("ab"),
    ),
    "in one millisecond": lambda rng: (7, rng.randrange(1000), rng.choice("ab")),
    "all identical": lambda rng: (7, 7, "a"),
}


def reference_scan(rows, newest_first):
    expected = []
    for user in {row[0] for row in rows}:
        history = sorted((row for row in rows if row[0] == user), reverse=newest_first)
        event_types = [None, *(row[3] for row in history), None]
        sums = list(accumulate(row[2] for row in history))
        last_rare_ms = None
        for i, row in enumerate(history):
            last_rare_ms = row[1] if row[3] == "rare" else last_rare_ms
            expected.append(
                (
                    *row,
                    i + 1,
                    sums[i],
                    sums[-1],
                    last_rare_ms,
                    event_types[i],
                    event_types[i + 2],
                )
            )
    return expected


@pytest.mark.parametrize("newest_first", [False, True])
@pytest.mark.parametrize("shape", SKEWED_ROW_GENERATORS)
def test_sliced_windows_match_unsliced_reference(
    spark, as_if_huge, shape, newest_first
):
    rng = random.Random(1)
    rows = [("heavy", *SKEWED_ROW_GENERATORS[shape](rng)) for _ in range(600)]
    rows += [
        ("heavy", -300, 1, "rare"),
        ("heavy", 300, 1, "rare"),
        ("alone", 0, 0, "a"),
    ]
    rows += [
        (f"u{i % 9}", rng.randrange(9), i, rng.choice(["a", "rare"])) for i in range(60)
    ]
    histories = SlicedHistories.of(
        spark.createDataFrame(arrow_table(rows, EVENT_SCHEMA))
    )
    event_type = col("event_type")
    windowed_df = histories.scan(
        newest_first=newest_first,
        place=ordering.place(),
        so_far=ordering.running_sum(col("event_id")),
        in_all=ordering.total(col("event_id")),
        rare_ms=ordering.last_non_null(when(event_type == "rare", col("time_ms"))),
        before=ordering.lag(event_type),
        after=ordering.lead(event_type),
    )
    assert windowed_df.columns[:4] == ["user_id", *EVENT_ORDER]
    assert_same_rows(windowed_df, reference_scan(rows, newest_first))
    max_slice_size = (
        histories.rows.groupBy("user_id", "slice_no")
        .count()
        .agg(F.max("count"))
        .first()[0]
    )
    assert max_slice_size <= 2 * slice_rows(spark)


def test_event_burst_materializes_only_the_skewed_user(spark, as_if_huge, monkeypatch):
    materialized_dfs = []
    monkeypatch.setattr(
        ordering, "materialize", lambda df: materialized_dfs.append(df) or df
    )
    rows = [("storm", 7, "a")] * 300 + [("calm", i, "a") for i in range(99)]
    SlicedHistories.of(make_events(spark, rows))
    assert_same_rows(materialized_dfs[0].groupBy("user_id").count(), [("storm", 300)])


@pytest.mark.parametrize("few_match", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, as_if_huge, how, few_match):
    users = (
        ["heavy"] * 300
        + ["heavy without match"] * 300
        + [None] * 100
        + ["light", "other"]
    )
    df = spark.createDataFrame(list(enumerate(users)), "no int, user_id string")
    lookup_df = spark.createDataFrame(
        [("heavy", 1), ("heavy", 2), ("light", 3), ("absent", 4)],
        "user_id string, value int",
    )
    joined_df = LookupTable(lookup_df).join_to(df, how, few_match=few_match)
    assert_same_rows(
        joined_df, df.join(lookup_df, "user_id", how).select(*joined_df.columns)
    )


@pytest.mark.parametrize("how", ["left", "left_anti"])
def test_unmatched_rows_bypass_shuffle(spark, as_if_huge, monkeypatch, how):
    df = spark.range(1000).toDF("user_id")
    lookup = LookupTable(
        spark.range(0, 1000, 50).toDF("user_id").withColumn("value", lit(1))
    )
    join_args = []
    original_join = lookup.join_to_slices
    monkeypatch.setattr(
        lookup,
        "join_to_slices",
        lambda *args: join_args.extend(args) or original_join(*args),
    )
    joined_df = lookup.join_to(df, how, few_match=True)
    assert_same_rows(joined_df, df.join(lookup.table, "user_id", how))
    assert 20 <= join_args[0].count() < 60


def test_salted_join_spreads_identical_rows_across_partitions(spark, as_if_huge):
    duplicates_df = spark.range(4000, numPartitions=40).select(
        lit("heavy").alias("user_id")
    )
    lookup_df = spark.createDataFrame([("heavy", 1)], "user_id string, value int")
    with changed_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        partition_sizes = (
            LookupTable(lookup_df)
            .join_to(duplicates_df)
            .groupBy(spark_partition_id())
            .count()
            .collect()
        )
    assert (
        sum(size for _, size in partition_sizes) == 4000
        and max(size for _, size in partition_sizes) <= 1000
    )


def test_deduplicate_within_batches_keeps_all_distinct_rows(spark):
    note = when(col("id") % 3 == 0, "").when(col("id") == 7, "once")
    deduplicated_df = skew.deduplicate_within_batches(
        spark.range(3000, numPartitions=1).select(note.alias("note"))
    )
    assert_same_rows(deduplicated_df, [("",), (None,), ("once",)])


@pytest.mark.parametrize(
    ("limit", "most_strangers"), [(10**6, 0.03), (5000, 0.2), (2000, 1)]
)
def test_bloom_filter_keeps_all_matches_and_bounds_false_positive_rate(
    spark, limit, most_strangers
):
    keys_df = spark.range(-50_000, 50_000, 10)
    df = spark.range(-50_000, 50_000)
    with changed_settings(spark, {BROADCAST_BYTES: str(limit)}):
        filtered_df = bloom_filter(df, ["id"], keys_df, 10_000)
    assert filtered_df.join(keys_df, "id").count() == 10_000
    assert filtered_df.count() - 10_000 <= most_strangers * 90_000


def test_bloom_filter_matches_keys_of_different_types(spark):
    keys_df = spark.range(100).select(col("id").cast("int"))
    assert bloom_filter(spark.range(100), ["id"], keys_df, 100).count() == 100


def test_slicing_sample_size_is_bounded(spark, as_if_huge, monkeypatch):
    monkeypatch.setattr(skew, "MAX_SLICES", 5)
    assert (
        skew.sample_for_slicing(spark.range(100_000)).count()
        == 5 * skew.SAMPLES_PER_SLICE
    )


def test_repeat_rows_produces_exact_counts(spark, as_if_huge):
    counts_df = spark.createDataFrame(
        [(0,), (1,), (24,), (25,), (100,)], "times bigint"
    )
    repeated_df = skew.repeat_rows(counts_df, col("times")).groupBy("times").count()
    assert_same_rows(repeated_df, [(1, 1), (24, 24), (25, 25), (100, 100)])


@pytest.mark.parametrize(
    ("crowded_above", "settings"), [(0, {}), (2, {}), (2, LARGE_SCALE_CONF)]
)
def test_running_totals_match_pairwise_sums(spark, odd_dir, crowded_above, settings):
    with changed_settings(spark, settings):
        result_df = compute_lookback_per_decision(
            load_stored_events(spark, odd_dir), crowded_above=crowded_above
        )
        assert_matches_sql(result_df, EVERY_DECISION_LOOKBACK_SQL, odd_dir)


def test_running_totals_handle_horizon_not_divisible_by_aging_unit(spark):
    rng = random.Random(2)
    event_types = ["Churn", "Renew", "Voice", "Voice"]
    events = make_events(
        spark,
        [
            ("u", rng.randrange(-80, 80) * 250, rng.choice(event_types))
            for _ in range(500)
        ],
    )
    params = LookbackParams(interval_seconds=1, interval_count=8, aging_unit_seconds=3)
    assert_same_rows(
        compute_lookback_per_decision(events, params, crowded_above=0, block_ms=3700),
        compute_lookback_per_decision(events, params, crowded_above=500),
    )


def test_shortened_sequences_preserve_all_patterns(odd_lookback, odd_dir):
    patterns_df = patterns.mine_frequent_sequences(odd_lookback, piece_rows=2)
    assert_matches_sql(patterns_df, FREQUENT_PRECURSOR_SEQUENCES_SQL, odd_dir)


def test_only_long_histories_are_shortened(spark, monkeypatch):
    rows = [("long", i, "a") for i in range(30)] + [("short", i, "a") for i in range(3)]
    lookback = Lookback(
        make_events(spark, [*rows, ("long", 99, "Churn"), ("short", 99, "Churn")])
    )
    input_dfs, shorten = [], patterns.short_sequences
    monkeypatch.setattr(
        patterns,
        "short_sequences",
        lambda *args: input_dfs.append(args[0]) or shorten(*args),
    )
    patterns_df = patterns.mine_frequent_sequences(lookback, min_users=2, piece_rows=10)
    assert_same_rows(patterns_df.select("pattern"), [(["a"] * 2,), (["a"] * 3,)])
    assert_same_rows(input_dfs[0].select("user_id").distinct(), [("long",)])


def test_long_history_is_reduced_to_short_sequence(spark):
    event_types = ["a", "b"] * 2500 + ["c", "a"]
    events = make_events(
        spark, [("u", i, event_type) for i, event_type in enumerate(event_types)]
    )
    shortened_df = patterns.short_sequences(
        events.withColumn("cohort", lit("Churn")),
        max_length=3,
        piece_rows=50,
        longest=len(event_types),
    )
    assert shortened_df.first().types == list("abababca")
