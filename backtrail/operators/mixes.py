"""Analyses based on the planners' assumed event type distributions (mixes) for renew and churn."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    arrays_zip,
    avg,
    coalesce,
    col,
    concat,
    explode,
    inline,
    lit,
    log,
    pmod,
    struct,
    when,
)

from backtrail.operators.cohorts import (
    LAST_NEAR_POSITION,
    assign_positions,
    share_of_group,
)
from backtrail.operators.lookback import Lookback, has_event_type
from backtrail.params import CHURN, RENEW
from backtrail.sources.mixes import TypeMix

# An event's pseudo-random draw is (event_id * DRAW_MULTIPLIER) mod NUM_DRAW_VALUES.
NUM_DRAW_VALUES = 100
DRAW_MULTIPLIER = 7919

_BISECTION_STEPS = 30


def mix_types(mixes: Sequence[TypeMix]) -> list[str]:
    return [mix.event_type for mix in mixes]


def build_event_type_table(spark: SparkSession, types: Sequence[str]) -> DataFrame:
    """Build one ``event_type`` row per type, so reports can include types with no events."""
    type_array = lit(list(types)).cast("array<string>")
    return spark.range(1, numPartitions=1).select(
        explode(type_array).alias("event_type")
    )


def sums_by_type(value: Column, types: Sequence[str]) -> Column:
    """Aggregate ``value`` into an array with one sum for each of ``types``, 0 for absent types."""
    return array(
        *[F.sum(when(col("event_type") == name, value).otherwise(0)) for name in types]
    )


def type_vectors(lookback: Lookback, types: Sequence[str]) -> DataFrame:
    """Return ``cohort``, ``used_rows`` and ``counts`` per user with look-back rows of ``types``."""
    return (
        lookback.rows_of(types)
        .groupBy("user_id", "cohort")
        .agg(
            F.count("*").alias("used_rows"),
            sums_by_type(lit(1), types).cast("array<double>").alias("counts"),
        )
    )


def count_matrix(lookback: Lookback, mixes: Sequence[TypeMix]) -> DataFrame:
    """Return count and weight vectors for each anchored user.

    Each vector has one element per mix type and a final element for all other types.
    """
    types = mix_types(mixes)

    def build_vector(column_name: str) -> Column:
        other_types_sum = F.sum(
            when(has_event_type(types), 0).otherwise(col(column_name))
        )
        return concat(sums_by_type(col(column_name), types), array(other_types_sum))

    zero_rows = lookback.anchors.select(
        "user_id", "cohort", lit(0).alias("cnt"), lit(0.0).alias("weight")
    )
    return (
        lookback.tally(weight=lookback.weight)
        .unionByName(zero_rows, allowMissingColumns=True)
        .groupBy("user_id", "cohort")
        .agg(
            build_vector("cnt").alias("counts"), build_vector("weight").alias("weights")
        )
    )


def expected_and_observed(
    lookback: Lookback, mixes: Sequence[TypeMix], last_near: int = LAST_NEAR_POSITION
) -> DataFrame:
    """Return the observed and expected share of each mix type per cohort and phase.

    The expected share is the renew mix, interpolated towards the churn mix along a churning user's
    ramp. It is linear in the ramp, so only the mean ramp of each group is needed.
    """
    types = mix_types(mixes)
    groups = (
        assign_positions(lookback, last_near)
        .filter(has_event_type(types))
        .groupBy("cohort", "phase")
        .agg(
            F.count("*").alias("group_rows"),
            avg(_planned_blend()).alias("blend"),
            sums_by_type(lit(1), types).cast("array<bigint>").alias("cnt"),
        )
    )
    per_type = arrays_zip(
        lit(types).cast("array<string>").alias("event_type"),
        _percentages(mixes).alias("mix"),
        col("cnt"),
    )
    return groups.select(
        "cohort", "phase", "group_rows", "blend", inline(per_type)
    ).select(
        "cohort",
        "phase",
        "event_type",
        "cnt",
        (col("cnt") / col("group_rows")).alias("observed_share"),
        _blended_share(col("mix"), col("blend")).alias("expected_share"),
    )


def fit_blends(lookback: Lookback, mixes: Sequence[TypeMix]) -> DataFrame:
    """Fit each user's maximum-likelihood ``blend`` between the renew (0) and churn (1) mixes.

    The log-likelihood is concave in the blend, so bisection on the sign of its derivative finds
    the maximum.
    """
    informative_mixes = [
        mix
        for mix in mixes
        if mix.renew_pct != mix.churn_pct
        and all(0 < pct < math.inf for pct in (mix.renew_pct, mix.churn_pct))
    ]
    counts = [col("counts")[i] for i in range(len(informative_mixes))]
    # Each pole is the blend at which a type's share is zero; it lies outside [0, 1].
    poles = [
        mix.renew_pct / (mix.renew_pct - mix.churn_pct) for mix in informative_mixes
    ]

    def is_increasing(blend: Column) -> Column:
        return (
            sum(
                (count / (blend - pole) for count, pole in zip(counts, poles)), lit(0.0)
            )
            > 0
        )

    steps = lit([0.5**level for level in range(1, _BISECTION_STEPS + 1)])
    best_blend = aggregate(
        steps,
        lit(0.0),
        lambda low, step: when(is_increasing(low + step), low + step).otherwise(low),
    )
    blend = col("blend")
    log_likelihoods = (
        count * log(_blended_share(mix._asdict(), blend))
        for count, mix in zip(counts, informative_mixes)
    )
    return (
        type_vectors(lookback, mix_types(informative_mixes))
        .withColumn("blend", best_blend)
        .withColumn(
            "blend", when(blend == 1 - 0.5**_BISECTION_STEPS, 1.0).otherwise(blend)
        )
        .withColumn("log_likelihood", sum(log_likelihoods, lit(0.0)))
        .drop("counts")
    )


def fit_log_likelihood_ratios(
    lookback: Lookback, mixes: Sequence[TypeMix]
) -> DataFrame:
    """Compute each mix type's smoothed share of counted rows per cohort, and their log ratio."""
    types = mix_types(mixes)

    def smoothed_count(cohort: str) -> Column:
        return F.sum(when(col("cohort") == cohort, col("cnt")).otherwise(0)) + 1

    return (
        lookback.tally()
        .filter(has_event_type(types))
        .unionByName(
            build_event_type_table(lookback.events.sparkSession, types),
            allowMissingColumns=True,
        )
        .groupBy("event_type")
        .agg(smoothed_count(CHURN).alias("churn"), smoothed_count(RENEW).alias("renew"))
        .select(
            "event_type",
            share_of_group("churn").alias("churn_share"),
            share_of_group("renew").alias("renew_share"),
        )
        .withColumn("evidence", log(col("churn_share") / col("renew_share")))
    )


def assign_groups(df: DataFrame, mixes: Sequence[TypeMix]) -> DataFrame:
    """Assign each distinct ``event_id`` a deterministic ``draw`` and its group in each mix."""

    def group_for_draw(percentages: list[float]) -> Column:
        fallback = mixes[0].group_id if mixes else None
        bounds = list(zip(accumulate(percentages), mixes))
        groups = [
            next((mix.group_id for bound, mix in bounds if bound >= draw), fallback)
            for draw in range(NUM_DRAW_VALUES)
        ]
        return lit(groups).cast("array<bigint>")[col("draw").cast("int")]

    return (
        df.select("event_id")
        .distinct()
        .withColumn("draw", _deterministic_draw())
        .withColumn("renew_group", group_for_draw([mix.renew_pct for mix in mixes]))
        .withColumn("churn_group", group_for_draw([mix.churn_pct for mix in mixes]))
    )


def assign_blended_types(
    lookback: Lookback, mixes: Sequence[TypeMix], last_near: int = LAST_NEAR_POSITION
) -> DataFrame:
    """Use each look-back row's draw to sample a ``planned_type`` from the mix for its position.

    The result has the real users and positions but a known difference between the cohorts, which
    shows whether an analysis would detect the change that the planners assume.
    """
    blend = _planned_blend()
    renew_bounds = accumulate(mix.renew_pct for mix in mixes)
    churn_bounds = accumulate(mix.churn_pct for mix in mixes)
    candidate_types = [
        when(renew + (churn - renew) * col("blend") >= col("draw"), mix.event_type)
        for mix, renew, churn in zip(mixes, renew_bounds, churn_bounds)
    ]
    fallback = lit(mixes[0].event_type if mixes else None).cast("string")
    return (
        assign_positions(lookback, last_near)
        .select(
            "user_id",
            "pos",
            "event_id",
            "cohort",
            blend.alias("blend"),
            _deterministic_draw().alias("draw"),
        )
        .withColumn("planned_type", coalesce(*candidate_types, fallback))
    )


def _deterministic_draw() -> Column:
    """Map the event id to a number in ``[0, NUM_DRAW_VALUES)``, without overflow for any id."""
    return pmod(
        pmod("event_id", lit(NUM_DRAW_VALUES)) * DRAW_MULTIPLIER, lit(NUM_DRAW_VALUES)
    ).cast("long")


def _planned_blend() -> Column:
    return when(col("cohort") == CHURN, col("ramp")).otherwise(0.0)


def _percentages(mixes: Sequence[TypeMix]) -> Column:
    pairs = [struct(lit(mix.renew_pct), lit(mix.churn_pct)) for mix in mixes]
    return array(*pairs).cast("array<struct<renew_pct:double,churn_pct:double>>")


def _blended_share(mix: Column | dict, blend: Column) -> Column:
    return (mix["renew_pct"] * (1 - blend) + mix["churn_pct"] * blend) / 100
