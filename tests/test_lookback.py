"""Test the lookback analysis against hand-computed cases and a Python reference implementation."""

from __future__ import annotations

import pytest
from hypothesis import Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from backtrail import Lookback, LookbackParams, counts_and_weights
from backtrail.operators import results
from tests.build import EVENT_SCHEMA, arrow_table, make_events
from tests.compare import assert_same_rows, rows_of

FOUR_BUCKETS = LookbackParams(
    interval_seconds=60, interval_count=2, aging_unit_seconds=4
)

# One user per case: input (second, type) events and expected (type, cnt, weight, counts) rows.
CASES = {
    "the anchor is not counted": ([(600, "Churn")], []),
    "no anchor": ([(100, "Voice"), (200, "Voice")], []),
    "types match exactly": ([(0, "Voice"), (1, "churn"), (2, "Renew ")], []),
    "later events are ignored": ([(600, "Churn"), (700, "Voice")], []),
    "all beyond the horizon": ([(600, "Churn"), (360, "Voice")], []),
    "an older decision is an event": (
        [(0, "Renew"), (30, "Voice"), (60, "Churn")],
        [
            ("Voice", 1, 30_000 / 5.55, [0, 1, 0]),
            ("Renew", 1, 60_000 / 10.75, [0, 0, 1]),
        ],
    ),
    "bucket edges": (
        [
            (600, "Renew"),
            (541, "Voice"),
            (540, "Voice"),
            (361, "Voice"),
            (360, "Voice"),
        ],
        [
            (
                "Voice",
                3,
                59_000 / 10.1 + 60_000 / 10.75 + 239_000 / 39.35,
                [0, 1, 1, 0, 1],
            )
        ],
    ),
    "an uncounted event lengthens the timeline": (
        [(600, "Renew"), (599, "Voice"), (0, "Text")],
        [("Voice", 1, 1000.0, [0, 1, 0, 0, 0])],
    ),
    "the weight steps down at each unit": (
        [(600, "Churn"), (598, "Voice"), (596, "Voice"), (592, "Voice")],
        [("Voice", 3, 2000 + 4000 / 1.65 + 8000 / 2.3, [0, 3])],
    ),
    "the id breaks a tie and tied events count": (
        [(600, "Renew"), (600, "Churn"), (600, "Voice")],
        [("Renew", 1, 0.0, [0, 1]), ("Voice", 1, 0.0, [0, 1])],
    ),
    "before 1970": (
        [(-61, "Voice"), (-1, "Churn")],
        [("Voice", 1, 60_000 / 10.75, [0, 0, 1])],
    ),
}


def analyse(events, params):
    return results.full_results(Lookback(events, params)).drop("cohort", "anchor_ms")


def reference_analysis(rows, params):
    expected = []
    for user in {row[0] for row in rows}:
        history = sorted(row[1:] for row in rows if row[0] == user)
        decisions = [event for event in history if event[2] in params.inflection_types]
        if not decisions:
            continue
        history.remove(decisions[-1])
        prior_events = [
            (decisions[-1][0] - ms, event_type)
            for ms, _, event_type in history
            if ms <= decisions[-1][0]
        ]
        for event_type in {
            event_type for gap, event_type in prior_events if gap < params.horizon_ms
        }:
            gaps = [
                gap
                for gap, prior_type in prior_events
                if prior_type == event_type and gap < params.horizon_ms
            ]
            buckets = [gap // params.interval_ms for gap in gaps]
            last_bucket = min(
                max(prior_events)[0] // params.interval_ms, params.last_bucket
            )
            weight = sum(
                gap / (1 + 0.65 * (gap // params.aging_unit_ms)) for gap in gaps
            )
            counts = [0, *map(buckets.count, range(last_bucket + 1))]
            expected.append((user, event_type, len(gaps), weight, counts))
    return expected


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        (user, second * 1000, event_type)
        for user, (history, _) in CASES.items()
        for second, event_type in history
    ]
    return make_events(spark, rows)


@pytest.fixture(scope="module")
def worked(events):
    return rows_of(analyse(events, FOUR_BUCKETS))


@pytest.mark.parametrize("user", CASES)
def test_matches_hand_computed_results(worked, user):
    assert_same_rows([row[1:] for row in worked if row[0] == user], CASES[user][1])


def test_results_are_invariant_to_time_shift_and_row_order(events, worked):
    shifted_df = events.withColumn(
        "time_ms", col("time_ms") - 61_696_652_400_007
    ).repartition(5)
    assert_same_rows(analyse(shifted_df, FOUR_BUCKETS), worked)


def test_excludes_anchor_but_counts_its_duplicates(spark):
    duplicates_df = spark.createDataFrame(
        arrow_table([("u", 5, 1, "Churn")] * 3, EVENT_SCHEMA)
    )
    lookback = Lookback(duplicates_df)
    unit_weights_df = counts_and_weights(lookback, ones=lambda gap_ms: lit(1.0))
    assert rows_of(unit_weights_df) == [("u", "Churn", 2, 2.0)]
    assert lookback.rows().count() == lookback.rows_of(["Churn"]).count() == 2


def test_every_unreported_user_has_a_reason(events, worked):
    unreported_df = results.unreported_users(Lookback(events, FOUR_BUCKETS))
    reasons = dict(rows_of(unreported_df.select("user_id", "reason")))
    assert reasons.keys() == CASES.keys() - {row[0] for row in worked}
    assert reasons["types match exactly"] == "no_anchor"
    assert reasons["later events are ignored"] == "no_history"
    assert reasons["all beyond the horizon"] == "beyond_horizon"


@settings(
    max_examples=8,
    deadline=None,
    derandomize=True,
    database=None,
    phases=[Phase.generate],
)
@given(
    rows=st.lists(
        st.tuples(
            st.sampled_from(["", "null", "7", "07"]),
            st.integers(-12, 12).map(lambda step: step * 500),
            st.integers(0, 2),
            st.sampled_from(["Churn", "Renew", "Voice", "Voice", "", "📶"]),
        ),
        min_size=60,
        max_size=120,
    ),
    params=st.builds(
        LookbackParams,
        interval_seconds=st.integers(1, 3),
        interval_count=st.integers(-2, 6),
        inflection_types=st.sampled_from(["Churn,Renew", "Churn", "📶,Never"]),
        aging_unit_seconds=st.integers(1, 3),
    ),
)
def test_generated_inputs_match_reference_implementation(spark, rows, params):
    events = spark.createDataFrame(arrow_table(rows, EVENT_SCHEMA))
    assert_same_rows(analyse(events, params), reference_analysis(rows, params))
