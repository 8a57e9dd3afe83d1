"""Tune the lookback parameters and regularization penalty for churn prediction."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict
from functools import partial, reduce
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    avg,
    col,
    concat,
    desc,
    explode,
    lit,
    log1p,
    pmod,
    posexplode,
    row_number,
    stddev,
    struct,
    transform,
    when,
    xxhash64,
)

from backtrail.functions.time import floor_divide
from backtrail.functions.weights import age_weight
from backtrail.models.evaluation import evaluate_scores
from backtrail.models.features import (
    entries_as_vector,
    labelled_type_values,
    build_vocabulary,
)
from backtrail.models.scorer import ChurnScorer
from backtrail.operators.lookback import Lookback
from backtrail.params import LookbackParams
from backtrail.session import materialize, run_concurrently
from backtrail.sinks.files import require_absent, write_table

DEFAULT_GRID = tuple(
    LookbackParams(
        interval_seconds=width, interval_count=count, aging_unit_seconds=unit
    )
    for (width, count), unit in product([(60, 100), (3600, 22), (86400, 28)], [4, 3600])
)
DEFAULT_PENALTIES = (0.005, 0.1)

_SETTING_COLUMNS = ("interval_seconds", "interval_count", "aging_unit_seconds")
_VALUES_PER_TYPE = 3


def tune(
    lookback: Lookback,
    output_dir: str,
    grid: Sequence[LookbackParams] = DEFAULT_GRID,
    penalties: Sequence[float] = DEFAULT_PENALTIES,
    num_folds: int = 3,
) -> DataFrame:
    """Run a cross-validated grid search, then refit and save the best model.

    Each candidate combines a grid point with a penalty. All candidates share the anchors of
    ``lookback``, one feature extraction pass, the same user folds and the same training passes.

    Writes the best model to ``scorer``. Also writes and returns ``trials``, which has one row per
    candidate, ranked by mean held-out AUC.
    """
    if num_folds < 2 or not grid or not penalties:
        raise ValueError(
            "tuning needs two folds, one set of settings and one penalty at least"
        )
    spark = lookback.events.sparkSession
    require_absent(spark, output_dir)
    activity = lookback.activity(max(params.horizon_ms for params in grid))
    vocabulary = build_vocabulary(activity)
    feature_exprs = [expr for params in grid for expr in _type_values(params)]
    examples = materialize(
        labelled_type_values(lookback, activity, vocabulary, feature_exprs).select(
            "label",
            pmod(xxhash64("user_id"), lit(num_folds)).cast("int").alias("fold"),
            posexplode(array(*map(_get_grid_entries, range(len(grid))))).alias(
                "grid_no", "entries"
            ),
        )
    )
    scored = _score_held_out(examples, len(vocabulary), len(grid), num_folds, penalties)
    trials = write_table(_rank_candidates(scored, grid), f"{output_dir}/trials")

    best = trials.filter("is_best").first()
    if best is not None:
        settings = {"params": asdict(grid[best.grid_no]), "vocabulary": vocabulary}
        training = _with_features(
            examples.filter(col("grid_no") == best.grid_no), vocabulary
        )
        scorer = ChurnScorer.fit(
            training, settings, best.penalty, standardization=False
        )
        scorer.save(spark, f"{output_dir}/scorer")
    return trials


def score_with_best_model(events: DataFrame, output_dir: str) -> DataFrame:
    """Score each anchored user with the parameters and model saved by :func:`tune`."""
    scorer = ChurnScorer.load(events.sparkSession, f"{output_dir}/scorer")
    params = LookbackParams(**scorer.settings["params"])
    lookback = Lookback(events, params)
    activity = lookback.activity(params.horizon_ms)
    vocabulary = scorer.settings["vocabulary"]
    users = labelled_type_values(lookback, activity, vocabulary, _type_values(params))
    scored = scorer.score(_with_features(users, vocabulary))
    return scored.select("user_id", "cohort", col("score").alias("churn_score"))


def _type_values(params: LookbackParams) -> list[Column]:
    """Return the log-scaled count, weight and recency aggregates for an event type."""
    gap_ms = col("gap_ms")
    row_values = [
        lit(1.0),
        age_weight(params.aging_unit_ms)(gap_ms) / params.aging_unit_ms,
        1 / (1 + floor_divide(gap_ms, params.interval_ms)),
    ]
    in_horizon = gap_ms < params.horizon_ms
    return [
        log1p(F.sum(when(in_horizon, value).otherwise(0.0))) for value in row_values
    ]


def _with_features(users: DataFrame, vocabulary: Sequence[str]) -> DataFrame:
    features = entries_as_vector(col("entries"), len(vocabulary), _VALUES_PER_TYPE)
    return users.withColumn("features", features)


def _get_grid_entries(grid_no: int) -> Column:
    """Extract one grid point's ``entries``, keeping only event types seen within its horizon."""

    def slice_values(entry: Column) -> Column:
        start = grid_no * _VALUES_PER_TYPE + 1
        return entry.withField(
            "value", F.slice(entry["value"], start, _VALUES_PER_TYPE)
        )

    return F.filter(
        transform("entries", slice_values), lambda entry: entry["value"][0] > 0
    )


def _score_held_out(
    examples: DataFrame,
    num_types: int,
    grid_size: int,
    num_folds: int,
    penalties: Sequence[float],
) -> DataFrame:
    """Compute each example's out-of-fold ``score`` for every ``penalty``.

    The models for all grid points and folds are fitted as a single regression to share training
    passes. Each model has its own block of features, including an intercept, so no training data
    leaks between models.
    """
    num_models = grid_size * num_folds

    def with_features(df: DataFrame, fold_col: str) -> DataFrame:
        offset = (col("grid_no") * num_folds + col(fold_col)) * (num_types + 1)
        ones = array_repeat(lit(1.0), _VALUES_PER_TYPE)
        intercept = struct(lit(num_types).alias("index"), ones.alias("value"))
        entries = transform(
            concat("entries", array(intercept)),
            lambda entry: entry.withField("index", entry["index"] + offset),
        )
        features = entries_as_vector(
            col("entries"), num_models * (num_types + 1), _VALUES_PER_TYPE
        )
        return df.withColumn("entries", entries).withColumn("features", features)

    replicated = examples.withColumn("held_fold", explode(lit(list(range(num_folds)))))
    replicated = replicated.filter(col("held_fold") != col("fold"))
    training = materialize(
        with_features(replicated, "held_fold").select("label", "features")
    )
    options = {"standardization": False, "fitIntercept": False}

    def fit_and_score(penalty: float) -> DataFrame:
        scorer = ChurnScorer.fit(training, {}, penalty / num_models, **options)
        scored = scorer.score(with_features(examples, "fold"))
        return scored.withColumn("penalty", lit(float(penalty)))

    tasks = [partial(fit_and_score, penalty) for penalty in penalties]
    return reduce(DataFrame.unionByName, run_concurrently(examples.sparkSession, tasks))


def _rank_candidates(scored: DataFrame, grid: Sequence[LookbackParams]) -> DataFrame:
    setting_cols = [
        lit([getattr(params, name) for params in grid])[col("grid_no")]
        .cast("long")
        .alias(name)
        for name in _SETTING_COLUMNS
    ]
    rank_window = Window.orderBy(
        desc("mean_auc"), "mean_log_loss", "grid_no", "penalty"
    )
    return (
        evaluate_scores(scored, by=["grid_no", "penalty", "fold"])
        .groupBy("grid_no", *setting_cols, "penalty")
        .agg(
            F.sum("users").alias("users"),
            avg("auc").alias("mean_auc"),
            stddev("auc").alias("auc_spread"),
            avg("log_loss").alias("mean_log_loss"),
        )
        .withColumn("place", row_number().over(rank_window))
        .withColumn("is_best", col("place") == 1)
    )
