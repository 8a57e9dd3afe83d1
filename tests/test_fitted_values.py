"""Check results with a unique solution but no SQL equivalent against brute force in NumPy."""

from __future__ import annotations

from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from pyspark.ml.classification import LogisticRegression

from backtrail import Lookback
from backtrail.models import classifier, clusters, lookalikes, markov
from backtrail.models.evaluation import evaluate_scores
from backtrail.models.newton import fit_regression
from backtrail.models.scorer import with_vectors
from backtrail.queries import cohorts, predictions
from backtrail.queries.sql_rules import LOOKBACK
from backtrail.sources.mixes import TypeMix
from tests.build import make_events
from tests.compare import assert_same_rows, rows_of, run_sql


@pytest.fixture(params=["odd_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def read_mixes(data_dir):
    return [
        TypeMix(*row)
        for row in rows_of(run_sql("FROM type_mixes ORDER BY 1", data_dir))
    ]


def type_counts(data_dir, mixes, rows="lookback"):
    """Return each anchored user's cohort and event counts per mix type in the ``rows`` CTE."""
    sql = f"""WITH {LOOKBACK} SELECT user_id, anchors.cohort, list(event_type)
        FROM anchors LEFT JOIN {rows} USING (user_id) GROUP BY ALL"""
    return {
        user: (cohort, np.array([types.count(mix.event_type) for mix in mixes]))
        for user, cohort, types in rows_of(run_sql(sql, data_dir))
    }


def test_blend_maximizes_likelihood(spark, data_dir):
    mixes = [
        mix for mix in read_mixes(data_dir) if 0 < mix.renew_pct != mix.churn_pct > 0
    ]
    renew, churn = np.array([mix[2:] for mix in mixes]).T / 100
    users = {
        user: stats
        for user, stats in type_counts(data_dir, mixes).items()
        if stats[1].any()
    }
    fitted = rows_of(cohorts.user_blend_fit(spark, data_dir))
    assert sorted(row[0] for row in fitted) == sorted(users)
    for user, cohort, used_rows, blend, log_likelihood in fitted:
        assert (cohort, used_rows) == (users[user][0], users[user][1].sum())
        grid = np.array(
            [blend, blend - 1e-6, blend + 1e-6, *np.linspace(0, 1, 101)]
        ).clip(0, 1)
        probs = renew + grid[:, None] * (churn - renew)
        likelihoods, gradients = (
            np.array([np.log(probs), (churn - renew) / probs]) @ users[user][1]
        )
        assert log_likelihood == pytest.approx(likelihoods.max(), rel=1e-9)
        assert (gradients[1] >= 0 or blend < 1e-6) and (
            gradients[2] <= 0 or blend > 1 - 1e-6
        )


def test_regularized_loss_gradient_is_zero_at_fitted_coefficients(spark, data_dir):
    mixes = read_mixes(data_dir)
    users = type_counts(data_dir, mixes, rows="counted").values()
    fitted = predictions.churn_driver_coefficients(spark, data_dir).collect()
    coefficients = {row.event_type: row.coefficient for row in fitted}
    ((intercept, user_count),) = {(row.intercept, row.users) for row in fitted}

    weights = np.array([coefficients[mix.event_type] for mix in mixes])
    features = np.log1p([counts for _, counts in users])
    churned = np.array([cohort == "Churn" for cohort, _ in users])
    errors = 1 / (1 + np.exp(-intercept - features @ weights)) - churned
    assert (len(fitted), user_count) == (len(mixes), len(users))
    assert errors.mean() == pytest.approx(0, abs=1e-11)
    assert errors @ features / len(users) + 0.01 * weights == pytest.approx(
        0, abs=1e-11
    )


def test_no_coefficients_without_both_cohorts(spark):
    lookback = Lookback(make_events(spark, [("u", 0, "Voice"), ("u", 1, "Churn")]))
    assert classifier.fit_type_coefficients(
        lookback, [TypeMix(0, "Voice", 1, 2)]
    ).isEmpty()


def test_logistic_regression_matches_mllib(spark):
    rng = np.random.default_rng(1)
    features = np.column_stack([rng.normal(size=(300, 2)) * [1, 50], np.zeros(300)])
    rows = [(float(row[0] + rng.normal() > 0), row) for row in features.tolist()]
    examples = spark.createDataFrame(
        rows, "label double, features array<double>"
    ).coalesce(2)
    params = {
        "featuresCol": "vector",
        "regParam": 0.01,
        "standardization": False,
        "tol": 1e-9,
    }
    model = LogisticRegression(**params).fit(with_vectors(examples))
    expected = [*model.coefficients.toArray(), model.intercept]
    assert fit_regression(examples, 3, 0.01) == pytest.approx(expected, abs=1e-5)


def reference_absorption(events):
    sorted_events = sorted(rows_of(events))
    types = sorted({row[3] for row in sorted_events} | {"Churn", "Renew"})
    transitions = Counter(
        (a[3], b[3]) for a, b in pairwise(sorted_events) if a[0] == b[0]
    )
    counts = np.array([[transitions[a, b] for b in types] for a in types], dtype=float)
    for absorbing_state in map(types.index, ("Churn", "Renew")):
        counts[absorbing_state] = np.eye(len(types))[absorbing_state]
    transition_matrix = counts / counts.sum(axis=1, keepdims=True).clip(min=1)
    churn_probs = np.linalg.matrix_power(transition_matrix, 2**18)[
        :, types.index("Churn")
    ]
    rows = zip(types, counts.sum(axis=1).astype(int).tolist(), churn_probs.tolist())
    return [row for row in rows if row[0] not in ("Churn", "Renew")]


def test_absorption_matches_transition_matrix_power(spark, odd_lookback, odd_dir):
    result = predictions.churn_absorption(spark, odd_dir)
    assert_same_rows(result, reference_absorption(odd_lookback.events))


@pytest.mark.parametrize("more_types", [0, 1100])
def test_absorption_with_cycles_dangling_states_and_many_types(spark, more_types):
    histories = [
        "a a a Churn a b b Renew",
        "loop loop loop loop",
        "b rare a dead",
        "x y Churn",
    ]
    histories += [
        "slow " * 200 + "a",
        "to fro " * 200 + "b",
        "round about round about round",
    ]
    if more_types:
        walk = np.random.default_rng(1).permutation(np.repeat(np.arange(more_types), 2))
        histories += [f"b {' '.join(map(str, walk))} x", "7 Renew"]
    events = make_events(
        spark,
        [
            (user, i, state)
            for user in histories
            for i, state in enumerate(user.split())
        ],
    )
    assert_same_rows(
        markov.compute_absorption_probabilities(events), reference_absorption(events)
    )


def assert_near_optimal_matches(matches, queries, candidates, tolerance):
    assert sorted(row[0] for row in matches) == sorted(queries)
    candidate_matrix = np.array(list(candidates.values()))
    for user, match, similarity in matches:
        assert similarity == pytest.approx(queries[user] @ candidates[match], abs=1e-12)
        assert (
            similarity >= (candidate_matrix @ queries[user]).max() - tolerance - 1e-12
        )


def test_lookalike_matches_are_near_optimal(spark, data_dir):
    vectors = {"Renew": {}, "Churn": {}}
    for user, (cohort, counts) in type_counts(data_dir, read_mixes(data_dir)).items():
        if counts.any():
            vectors[cohort][user] = counts / np.linalg.norm(counts)
    matches = rows_of(predictions.churn_lookalikes(spark, data_dir))
    assert_near_optimal_matches(
        matches, vectors["Renew"], vectors["Churn"], tolerance=0.02
    )


def test_multi_block_search_is_exact_with_zero_tolerance(spark):
    counts = np.random.default_rng(1).integers(0, 6, size=(600, 4)) + [1, 0, 0, 0]
    counts[::3] = [1, 1, 0, 0]
    vectors = list(enumerate(counts / np.linalg.norm(counts, axis=1, keepdims=True)))
    queries = dict(vectors[:200])
    candidates = dict(vectors[200:])

    def to_df(vectors_by_user):
        rows = [(user, vector.tolist()) for user, vector in vectors_by_user.items()]
        return spark.createDataFrame(rows, "user_id bigint, vector array<double>")

    matches = lookalikes.nearest_neighbours(
        to_df(queries), to_df(candidates), 0.0, block_rows=16
    )
    assert_near_optimal_matches(rows_of(matches), queries, candidates, tolerance=0)


def check_clusters(members, data_dir):
    """Validate cluster assignments and return the ratio of within-cluster to total variance."""
    users = type_counts(data_dir, read_mixes(data_dir))
    assert sorted(row[0] for row in members) == sorted(
        u for u in users if users[u][1].any()
    )
    vectors = np.array([users[row[0]][1] / users[row[0]][1].sum() for row in members])
    cluster_ids, labels = np.unique([row[2] for row in members], return_inverse=True)
    centroids = np.array(
        [vectors[labels == i].mean(axis=0) for i in range(len(cluster_ids))]
    )
    distances = np.linalg.norm(vectors[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert set(cluster_ids) <= set(range(5))
    assert [row[3] for row in members] == pytest.approx(assigned_distances, abs=1e-9)
    assert (assigned_distances <= distances.min(axis=1) + 1e-12).mean() >= 0.98
    return (assigned_distances**2).sum() / ((vectors - vectors.mean(axis=0)) ** 2).sum()


@pytest.mark.parametrize("tables", ["sample_dir", "large_sample_dir"])
def test_clusters_explain_most_of_the_variance(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    members = rows_of(predictions.behaviour_clusters(spark, data_dir))
    assert check_clusters(members, data_dir) <= 0.45


def test_cluster_profiles_match_member_statistics(spark, odd_lookback, odd_dir, out):
    types = [mix.event_type for mix in read_mixes(odd_dir)]
    members = rows_of(clusters.cluster_users(odd_lookback, types, out))
    check_clusters(members, odd_dir)
    for profile in spark.read.parquet(out).collect():
        churned = [row[1] == "Churn" for row in members if row[2] == profile.cluster_no]
        assert profile.users == len(churned)
        assert profile.churn_rate == pytest.approx(np.mean(churned))
        assert sum(profile.mean_mix.values()) == pytest.approx(1)


def test_identical_users_form_one_cluster(spark, out):
    rows = [
        (user, i, event_type)
        for user in "abc"
        for i, event_type in enumerate(["Voice", "Renew"])
    ]
    members = clusters.cluster_users(
        Lookback(make_events(spark, rows)), ["Voice", "Data"], out
    )
    assert_same_rows(members, [(user, "Renew", 0, 0.0) for user in "abc"])


def test_auc_and_log_loss_match_reference_formulas(spark):
    rng = np.random.default_rng(1)
    scores = rng.integers(1, 10, 200) / 10
    churned = rng.random(200) < scores
    rows = list(zip(scores.tolist(), churned.astype(float).tolist()))
    auc = (np.sign(scores[churned, None] - scores[~churned]).mean() + 1) / 2
    log_loss = -np.log(np.where(churned, scores, 1 - scores)).mean()
    metrics = evaluate_scores(spark.createDataFrame(rows, "score double, label double"))
    assert_same_rows(metrics, [(200, churned.sum(), auc, log_loss)])
