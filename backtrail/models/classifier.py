"""Classify each user's decision as churn or renewal based on their prior activity."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    log1p,
    map_from_arrays,
    right,
    transform,
)

from backtrail.functions.time import DAY_MS, HOUR_MS, WEEK_MS
from backtrail.models.evaluation import publish_report, evaluate_scores
from backtrail.models.features import (
    entries_as_vector,
    labelled_type_values,
    build_vocabulary,
)
from backtrail.models.newton import fit_regression
from backtrail.models.scorer import ChurnScorer
from backtrail.operators.lookback import Lookback
from backtrail.operators.mixes import count_matrix, mix_types, build_event_type_table
from backtrail.params import CHURN
from backtrail.session import materialize
from backtrail.sinks.files import require_absent
from backtrail.sources.mixes import TypeMix

HORIZONS_MS = (2 * HOUR_MS, DAY_MS, WEEK_MS)


def is_held_out() -> Column:
    """Return a predicate for the holdout set: users whose ID ends in 0 or 5."""
    return right(col("user_id").cast("string"), lit(1)).isin("0", "5")


def train_and_score(
    lookback: Lookback, output_dir: str, penalty: float = 0.005
) -> DataFrame:
    """Train and save a ``scorer``, write a holdout ``report`` and score all anchored users.

    Scoring uses the saved model. Each event type in the training set gets its own log-count
    features. They are not standardised, so the L2 ``penalty`` shrinks the coefficients of rare
    types unless the signal is strong.
    """
    spark = lookback.events.sparkSession
    require_absent(spark, output_dir)
    settings = {
        "vocabulary": build_vocabulary(lookback.activity().filter(~is_held_out())),
        "horizons_ms": HORIZONS_MS,
    }
    examples = materialize(
        _build_examples(lookback, **settings).withColumn("held_out", is_held_out())
    )
    train_df = examples.filter("NOT held_out")
    scorer = ChurnScorer.fit(train_df, settings, penalty, standardization=False)
    scorer.save(spark, f"{output_dir}/scorer")

    scored = ChurnScorer.load(spark, f"{output_dir}/scorer").score(examples)
    publish_report(evaluate_scores(scored.filter("held_out")), output_dir)
    return scored.select(
        "user_id", "cohort", "held_out", col("score").alias("churn_score")
    )


def score_decisions(lookback: Lookback, output_dir: str) -> DataFrame:
    """Score new data with the model saved by :func:`train_and_score`."""
    scorer = ChurnScorer.load(lookback.events.sparkSession, f"{output_dir}/scorer")
    scored = scorer.score(_build_examples(lookback, **scorer.settings))
    return scored.select("user_id", "cohort", col("score").alias("churn_score"))


def fit_type_coefficients(
    lookback: Lookback, mixes: Sequence[TypeMix], penalty: float = 0.01
) -> DataFrame:
    """Fit a churn coefficient for each event type in ``mixes``.

    The coefficients of ``ln(1 + count)`` minimise the mean logistic loss plus ``penalty / 2``
    times their squared L2 norm. The intercept is not penalised. The result is empty unless both
    cohorts have users.
    """
    event_types = mix_types(mixes)
    num_users = sum(lookback.cohort_users.values())
    if event_types and 0 < lookback.cohort_users.get(CHURN, 0) < num_users:
        log_counts = transform(
            F.slice("counts", 1, len(event_types)), lambda x: log1p(x)
        )
        examples = count_matrix(lookback, mixes).select(
            (col("cohort") == CHURN).cast("double").alias("label"),
            log_counts.alias("features"),
        )
        weights = fit_regression(materialize(examples), len(event_types), penalty)
    else:
        event_types, weights = [], [0.0]

    *coefs, intercept = weights
    coef_by_type = map_from_arrays(lit(event_types), lit(coefs)).cast(
        "map<string,double>"
    )
    return build_event_type_table(
        lookback.events.sparkSession, event_types
    ).withColumns(
        {
            "coefficient": coef_by_type[col("event_type")],
            "intercept": lit(intercept),
            "users": lit(num_users).cast("long"),
        }
    )


def _build_examples(
    lookback: Lookback, vocabulary: Sequence[str], horizons_ms: Sequence[int]
) -> DataFrame:
    counts = [*(count_if(col("gap_ms") < ms) for ms in horizons_ms), F.count("*")]
    log_counts = [log1p(count) for count in counts]
    users = labelled_type_values(lookback, lookback.activity(), vocabulary, log_counts)
    features = entries_as_vector(col("entries"), len(vocabulary), len(log_counts))
    return users.withColumn("features", features).drop("entries")
