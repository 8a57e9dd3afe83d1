"""Evaluate the models on held-out data and check for target leakage."""

from __future__ import annotations

import random

import numpy as np
import pytest

from backtrail import Lookback, LookbackParams
from backtrail.models import classifier, next_event, outlook, tuning
from backtrail.queries import predictions
from backtrail.queries.inputs import load_stored_events
from backtrail.queries.sql_rules import USABLE
from tests.build import epoch_ms, make_events, utc
from tests.compare import assert_same_rows, rows_of, run_sql

HOUR_MS = 3_600_000
DAY_MS = 24 * HOUR_MS
CUTOFF = utc(2025, 3, 1)
CUTOFF_MS = epoch_ms(CUTOFF)
OPPOSITE_DECISION = {"Churn": "Renew", "Renew": "Churn"}


def auc(score_label_pairs):
    scores, labels = map(np.array, zip(*score_label_pairs))
    return (np.sign(scores[labels, None] - scores[~labels]).mean() + 1) / 2


def read_report(spark, model_dir):
    return spark.read.parquet(f"{model_dir}/report").first()


@pytest.fixture(scope="module")
def deciders():
    """Generate events for users with one decision each, plus one user with none.

    Churners have a higher dropout rate, but only 3 to 20 hours before the decision.
    """
    rng = random.Random(1)
    rows = [("", 0, "Churn"), ("undecided", 0, "Voice")]
    for user in map(str, range(300)):
        churned = rng.random() < 0.4
        rows.append((user, 0, "Churn" if churned else "Renew"))
        for hours in range(1, 21):
            is_dropout = rng.random() < (0.5 if churned and hours >= 3 else 0.1)
            rows.append((user, -hours * HOUR_MS, "Dropout" if is_dropout else "Voice"))
    return rows


@pytest.fixture(scope="module")
def subscribers():
    """Generate an event per user every five days until churn. Dropout users churn much sooner."""
    rng = random.Random(1)
    rows = [("wrong clock", -5, "Voice")]
    for i in range(500):
        event_type, hazard = ("Dropout", 0.15) if i % 2 else ("Voice", 0.01)
        for day in range(rng.randrange(-150, 0), 40, 5):
            churned = rng.random() < hazard
            rows.append(
                (
                    f"{event_type} {i}",
                    CUTOFF_MS + day * DAY_MS,
                    "Churn" if churned else event_type,
                )
            )
            if churned:
                break
    return rows


def test_classifier_saves_model_and_report_without_label_leakage(spark, deciders, out):
    lookback = Lookback(make_events(spark, deciders))
    scored_rows = classifier.train_and_score(lookback, f"{out}/first").collect()
    scores = {row.user_id: row.churn_score for row in scored_rows}
    held_out = [
        (row.churn_score, row.cohort == "Churn") for row in scored_rows if row.held_out
    ]
    assert len(scored_rows) == 301 and len(held_out) == 60 and auc(held_out) > 0.9
    assert read_report(spark, f"{out}/first").auc == pytest.approx(
        auc(held_out), abs=1e-3
    )
    rescored_df = classifier.score_decisions(lookback, f"{out}/first").drop("cohort")
    assert dict(rows_of(rescored_df)) == pytest.approx(scores)

    flipped_rows = [
        (
            user,
            time_ms,
            (
                OPPOSITE_DECISION.get(event_type, event_type)
                if user.endswith(("0", "5"))
                else event_type
            ),
        )
        for user, time_ms, event_type in deciders
    ]
    retrained_df = classifier.train_and_score(
        Lookback(make_events(spark, flipped_rows)), f"{out}/second"
    )
    assert dict(
        rows_of(retrained_df.select("user_id", "churn_score"))
    ) == pytest.approx(scores)


def test_classifier_returns_neutral_score_for_single_class_training_data(spark, out):
    events = make_events(
        spark, [("1", 0, "Voice"), ("1", 1, "Renew"), ("5", 1, "Churn")]
    )
    scored_df = classifier.train_and_score(Lookback(events), out)
    assert_same_rows(scored_df, [("1", "Renew", False, 0.5), ("5", "Churn", True, 0.5)])


def test_classifier_learns_rare_predictive_event_types(spark, out):
    rng, rows = random.Random(1), []
    for i in range(600):
        signal = {0: "Omen", 1: "Comfort"}.get(i % 7)
        churned = signal == "Omen" if signal else rng.random() < 0.5
        event_types = [f"Common {type_id}" for type_id in rng.sample(range(30), 15)] + [
            signal
        ] * bool(signal)
        rows += [(str(i), 0, event_type) for event_type in event_types]
        rows.append((str(i), 1, "Churn" if churned else "Renew"))
    scored_rows = classifier.train_and_score(
        Lookback(make_events(spark, rows)), out
    ).collect()
    signal_rows = [
        row for row in scored_rows if row.held_out and int(row.user_id) % 7 < 2
    ]
    assert auc((row.churn_score, row.cohort == "Churn") for row in signal_rows) > 0.99


def test_classifier_auc_on_sample_data(spark, large_sample_dir):
    scored_rows = (
        predictions.churn_classifier(spark, large_sample_dir)
        .filter("held_out")
        .collect()
    )
    assert auc((row.churn_score, row.cohort == "Churn") for row in scored_rows) >= 0.7


def test_tuning_selects_and_saves_best_horizon(spark, deciders, out):
    events = make_events(spark, deciders)
    grid = [LookbackParams(60, 100), LookbackParams(3600, 22)]
    trials = (
        tuning.tune(Lookback(events), out, grid, penalties=[0.01, 1])
        .sort("place")
        .collect()
    )
    assert [trial.interval_seconds for trial in trials] == [3600, 3600, 60, 60]
    assert [trial.is_best for trial in trials] == [True, False, False, False]
    assert (
        trials[0].mean_auc > 0.9
        and trials[2].mean_auc < 0.65
        and trials[0].users == 301
    )
    scored_rows = tuning.score_with_best_model(events, out).collect()
    assert auc((row.churn_score, row.cohort == "Churn") for row in scored_rows) > 0.9


def test_churn_risk_is_backtested_without_temporal_leakage(spark, subscribers, out):
    risks = outlook.predict_churn_risk(
        make_events(spark, subscribers), CUTOFF, f"{out}/all"
    ).collect()
    pre_cutoff_rows = [row for row in subscribers if row[1] < CUTOFF_MS]
    churn_ms = {
        user: time_ms
        for user, time_ms, event_type in subscribers
        if event_type == "Churn"
    }
    days_to_churn = {
        row[0]: (churn_ms.get(row[0], np.inf) - CUTOFF_MS) / DAY_MS
        for row in pre_cutoff_rows
    }
    assert {row.user_id: row.churned for row in risks} == {
        user: days < 30 for user, days in days_to_churn.items() if days >= 0
    }
    measured_auc = auc((row.risk, row.churned) for row in risks)
    assert measured_auc > 0.75
    assert read_report(spark, f"{out}/all").auc == pytest.approx(measured_auc, abs=1e-3)

    pre_cutoff_risks_df = outlook.predict_churn_risk(
        make_events(spark, pre_cutoff_rows), CUTOFF, f"{out}/past"
    )
    assert_same_rows(pre_cutoff_risks_df.drop("churned"), [row[:2] for row in risks])


def test_churn_risk_is_constant_when_training_data_has_no_churn(spark, out):
    rows = [("a", 0, "Voice"), ("b", CUTOFF_MS - 1, "Renew"), ("b", CUTOFF_MS, "Churn")]
    risks_df = outlook.predict_churn_risk(make_events(spark, rows), CUTOFF, out)
    assert_same_rows(risks_df, [("a", 0.5, False), ("b", 0.5, True)])


def test_churn_risk_auc_on_sample_data(spark, large_sample_dir):
    risks = predictions.active_user_churn_risk(spark, large_sample_dir).collect()
    assert auc((row.risk, row.churned) for row in risks) >= 0.58


def test_time_to_churn_reflects_true_hazard_rates(spark, subscribers, out):
    estimates = outlook.predict_days_until_churn(
        make_events(spark, subscribers), CUTOFF_MS, out
    ).collect()
    dropout_median, voice_median = (
        np.median(
            [row.days_left for row in estimates if row.user_id.startswith(event_type)]
        )
        for event_type in ("Dropout", "Voice")
    )
    # The synthetic users' hazard rates imply medians of about 21 and 345 days.
    assert 14 < dropout_median < 32 and 200 < voice_median < 600
    assert all(
        0 < row.days_left_low < row.days_left < row.days_left_high for row in estimates
    )
    assert read_report(spark, out).auc > 0.75


def test_time_to_churn_held_out_auc_on_sample_data(spark, large_sample_dir, out):
    outlook.predict_days_until_churn(
        load_stored_events(spark, large_sample_dir), epoch_ms(utc(2025, 4, 1)), out
    )
    report = read_report(spark, out)
    assert report.churn_users > 100 and report.auc >= 0.6


def test_time_to_churn_reflects_activity_with_few_churn_events(spark, subscribers, out):
    subset = [row for row in subscribers[1:] if int(row[0].split()[1]) < 40]
    estimates = outlook.predict_days_until_churn(
        make_events(spark, subset), CUTOFF_MS, out
    ).collect()
    assert sum(event_type == "Churn" for _, _, event_type in subset) < 25
    assert (
        auc((row.days_left, row.user_id.startswith("Voice")) for row in estimates) > 0.9
    )


def test_time_to_churn_is_positive_and_finite_on_edge_case_data(spark, odd_dir):
    estimates = predictions.time_to_churn_model(spark, odd_dir).collect()
    assert estimates and all(0 < row.days_left < np.inf for row in estimates)


def test_next_event_uses_frequencies_and_transitions_without_label_leakage(spark, out):
    histories = {
        "habit": "a a a a a a a a x",
        "newcomer": "x",
        "teacher": "x y x y x y",
        "one": "",
    }

    def predict(held_out_type):
        rows = [
            (user, i, event_type)
            for user, history in histories.items()
            for i, event_type in enumerate([*history.split(), held_out_type])
        ]
        result_df = next_event.predict_next(
            make_events(spark, rows), f"{out}/{held_out_type}"
        )
        return dict(rows_of(result_df.drop("actual_type")))

    assert (
        predict("a") == predict("z") == {"habit": "a", "newcomer": "y", "teacher": "x"}
    )


def test_next_event_holds_out_latest_timestamp_per_user(spark, odd_dir, as_if_huge):
    sql = f"""WITH {USABLE}
        SELECT user_id, first(event_type ORDER BY time_ms DESC, event_id, event_type)
        FROM usable GROUP BY user_id HAVING min(time_ms) < max(time_ms)"""
    predicted_rows = rows_of(predictions.next_event_prediction(spark, odd_dir))
    assert_same_rows([row[:2] for row in predicted_rows], run_sql(sql, odd_dir))
    assert None not in {row[2] for row in predicted_rows}


def test_next_event_beats_constant_baseline_on_sample_data(
    spark, large_sample_dir, out
):
    predicted_rows = next_event.predict_next(
        load_stored_events(spark, large_sample_dir), out
    ).collect()
    report = read_report(spark, out)
    accuracy = np.mean(
        [row.actual_type == row.predicted_type for row in predicted_rows]
    )
    assert report.accuracy == pytest.approx(accuracy)
    assert report.accuracy >= report.constant_accuracy + 0.08
