"""Small test cases with expected results computed by hand, independently of any SQL."""

from __future__ import annotations

from backtrail import Lookback
from backtrail.operators import decisions, mixes, paths, signals
from backtrail.operators.backtest import backtest_warnings
from backtrail.sources.mixes import TypeMix
from tests.build import make_events
from tests.compare import assert_same_rows

DAY_MS = 86_400_000


def make_lookback(spark, *histories):
    """Build a Lookback with one user per history and events spaced one second apart."""
    rows = [
        (str(user_id), 1000 * second, event_type)
        for user_id, history in enumerate(histories)
        for second, event_type in enumerate(history.split())
    ]
    return Lookback(make_events(spark, rows))


def test_funnel_requires_stages_in_order(spark):
    lookback = make_lookback(
        spark,
        "SlowLink Voice Dropout Complaint Churn",
        "Complaint SlowLink Dropout Churn",
        "Dropout SlowLink Complaint Churn",
        "Dropout Complaint Churn SlowLink",
    )
    expected = [("Churn", stage, 4 - stage, 1 - stage / 4) for stage in range(4)]
    assert_same_rows(paths.compute_funnel(lookback), expected)


def test_attribution_credit_sums_to_one_per_user(spark):
    # The first user's events are weighted by their time to the anchor: 3000, 2000 and 1000 ms.
    lookback = make_lookback(spark, "Voice Voice Data Churn", "Data Churn")
    assert_same_rows(
        signals.attribution(lookback),
        [("Churn", "Voice", 1, 0, 2 / 3, 5 / 6), ("Churn", "Data", 1, 2, 4 / 3, 7 / 6)],
    )


def test_survival_counts_censored_users_as_at_risk_until_last_seen(spark):
    last_events = {
        "a": (1, "Churn"),
        "b": (2, "Renew"),
        "c": (3, "Churn"),
        "d": (3, "Voice"),
    }
    rows = [(user_id, 0, "Voice") for user_id in last_events]
    rows += [
        (user_id, day * DAY_MS, event_type)
        for user_id, (day, event_type) in last_events.items()
    ]
    assert_same_rows(
        decisions.survival_curve(Lookback(make_events(spark, rows))),
        [(1, 4, 1, 0, 3 / 4), (2, 3, 0, 1, 3 / 4), (3, 2, 1, 1, 3 / 8)],
    )


def test_type_blend_ramps_up_only_for_churned_users(spark):
    # IDs 0-3 draw 0, 19, 38 and 57; IDs 5-8 draw 95, 14, 33 and 52. The upper bound for Calm is
    # 60 at blend 0, and falls to 45, 30 and 15 as the churned user's blend increases.
    lookback = make_lookback(spark, "x x x x Churn", "x x x x Renew")
    type_mixes = [TypeMix(0, "Calm", 60, 0), TypeMix(1, "Upset", 40, 100)]
    assigned_df = mixes.assign_blended_types(lookback, type_mixes, last_near=0)
    draws_df = assigned_df.select("draw", "blend", "planned_type")
    assert_same_rows(
        draws_df,
        [(57, 0.0, "Calm"), (38, 0.25, "Calm"), (19, 0.5, "Calm"), (0, 0.75, "Calm")]
        + [(52, 0.0, "Calm"), (33, 0.0, "Calm"), (14, 0.0, "Calm"), (95, 0.0, "Upset")],
    )
    upset_heavy_mixes = [TypeMix(0, "Calm", 36, 0), TypeMix(1, "Upset", 64, 100)]
    upset_df = mixes.assign_blended_types(lookback, upset_heavy_mixes, 0).filter(
        "planned_type = 'Upset'"
    )
    assert_same_rows(upset_df.select("draw"), [(57,), (38,), (19,), (52,), (95,)])


def test_backtest_evaluates_warnings_against_first_strictly_later_decision(spark):
    rows = [
        ("a", 0, "x"),
        ("a", 9, "x"),
        ("a", 10, "x"),
        ("a", 10, "x"),
        ("a", 50, "Churn"),
    ]
    rows += [
        ("a", 50, "x"),
        ("late", 0, "x"),
        ("late", 100, "Churn"),
        ("quiet", 0, "Churn"),
    ]
    rows += [("stays", 0, "x"), ("stays", 1, "Renew"), ("stays", 2, "Churn")]
    rows += [("b", 0, "x"), ("b", 30, "Churn")]
    assert_same_rows(
        backtest_warnings(
            make_events(spark, rows), ["x"], horizon_ms=10, follow_up_ms=100
        ),
        [(1, 7, 4, 4, 2, 3, 40.0), (2, 2, 1, 2, 1, 4, 41.0), (3, 1, 1, 1, 1, 4, 40.0)],
    )
