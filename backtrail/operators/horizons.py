"""Event counts and weights over the horizon before each of a user's decisions.

Time is bucketed into horizon-length periods, so a decision's horizon overlaps only its own period
and the previous one, and a high-volume user's events are spread over many join keys. Periods with
few overlapping horizons use a direct join between decisions and events. In a *crowded* period that
join would approach a Cartesian product, so the sums come from running totals instead, at a cost
per decision that does not grow with the number of events.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    collect_list,
    count,
    explode,
    inline,
    lit,
    pandas_udf,
    sequence,
    sort_array,
    struct,
)

from backtrail.functions.time import period_index
from backtrail.functions.weights import AGING_RATE, age_weight
from backtrail.operators.decisions import distinct_decisions
from backtrail.operators.lookback import with_gaps
from backtrail.operators.skew import LookupTable
from backtrail.params import DEFAULT_PARAMS, LookbackParams
from backtrail.session import materialize, shuffle_partitions

_PERIOD_KEY = ["user_id", "period"]
_MAX_MATRIX_CELLS = 100_000


def compute_lookback_per_decision(
    events: DataFrame,
    params: LookbackParams = DEFAULT_PARAMS,
    crowded_above: int = 64,
    block_ms: int = 256_000,
) -> DataFrame:
    """Return ``outcome``, ``cnt`` and ``weight`` per user, decision and event type in the horizon.

    A period is crowded if more than ``crowded_above`` decisions look back into it. Its decisions
    and events are then joined in blocks of ``block_ms``. Both parameters affect only the execution
    strategy, not the result.
    """
    period = period_index(col("time_ms"), max(params.horizon_ms, 1))
    decisions_per_period = count("*").over(Window.partitionBy(*_PERIOD_KEY))
    decisions = materialize(
        distinct_decisions(events, params.inflection_types)
        .withColumn("period", explode(array(period, period - 1)))
        .withColumnRenamed("time_ms", "anchor_ms")
        .withColumn("is_crowded", decisions_per_period > crowded_above)
    )
    keyed_events = events.select(
        "user_id", period.alias("period"), "time_ms", "event_type"
    )
    sums = _sums_by_join(keyed_events, decisions.where("NOT is_crowded"), params)
    if not (crowded := decisions.where("is_crowded")).isEmpty():
        sums = sums.unionByName(
            _sums_by_running_totals(keyed_events, crowded, params, block_ms)
        )

    # Exclude each decision from its own count. Its weight is 0, so weights need no adjustment.
    self_count = (col("event_type") == col("outcome")).cast("long")
    return (
        sums.groupBy(
            "user_id", col("anchor_ms").alias("decision_ms"), "event_type", "outcome"
        )
        .agg((F.sum("cnt") - self_count).alias("cnt"), F.sum("weight").alias("weight"))
        .where(col("cnt") > 0)
    )


def _sums_by_join(
    events: DataFrame, decisions: DataFrame, params: LookbackParams
) -> DataFrame:
    pairs = LookupTable(decisions, on=_PERIOD_KEY).join_to(events, few_match=True)
    return with_gaps(pairs, params.horizon_ms).select(
        "user_id",
        "event_type",
        "anchor_ms",
        "outcome",
        lit(1).alias("cnt"),
        age_weight(params.aging_unit_ms)(col("gap_ms")).alias("weight"),
    )


def _sums_by_running_totals(
    events: DataFrame, decisions: DataFrame, params: LookbackParams, block_ms: int
) -> DataFrame:
    """Compute partial counts and weights per block using running totals.

    The collected decision and event arrays each hold at most one entry per millisecond of a block,
    so their size is bounded regardless of data volume.
    """
    join_key = [*_PERIOD_KEY, "block"]
    anchor_ms = col("anchor_ms")
    horizon_blocks = sequence(
        period_index(F.min(anchor_ms) - params.horizon_ms, block_ms),
        period_index(F.max(anchor_ms), block_ms),
    )
    decision_blocks = (
        decisions.groupBy(*_PERIOD_KEY, period_index(anchor_ms, block_ms))
        .agg(
            collect_list(struct(anchor_ms, "outcome")).alias("decisions"),
            horizon_blocks.alias("blocks"),
        )
        .select(*_PERIOD_KEY, explode("blocks").alias("block"), "decisions")
    )
    event_blocks = (
        LookupTable(
            materialize(decisions.select(*_PERIOD_KEY).distinct()), on=_PERIOD_KEY
        )
        .join_to(events, "left_semi", few_match=True)
        .groupBy(*_PERIOD_KEY, "event_type", "time_ms")
        .count()
        .withColumn("block", period_index(col("time_ms"), block_ms))
        .repartition(shuffle_partitions(events.sparkSession), *join_key)
        .groupBy(*join_key, "event_type")
        .agg(sort_array(collect_list(struct("time_ms", "count"))).alias("moments"))
    )
    sums = _horizon_sums(params)(
        "decisions.anchor_ms", "moments.time_ms", "moments.count"
    )
    per_decision = arrays_zip("decisions", "sums.cnt", "sums.weight")
    return (
        event_blocks.join(decision_blocks, join_key)
        .withColumn("sums", sums)
        .select("user_id", "event_type", inline(per_decision))
        .select("user_id", "event_type", "decisions.*", "cnt", "weight")
        .where(col("cnt") > 0)
    )


def _horizon_sums(params: LookbackParams) -> Callable[..., Column]:
    """Build a pandas UDF that computes each decision's event count and weight.

    The UDF takes decision times, sorted event times and the row count at each event time. The
    weight is linear in the gap as long as the age in whole units is constant. Events in the same
    aging unit have one of two ages, so two prefix sum differences cover them all.
    """
    horizon_ms = params.horizon_ms
    unit_ms = params.aging_unit_ms

    def compute_sums(
        decision_times: np.ndarray, times: np.ndarray, counts: np.ndarray
    ) -> tuple:
        decision_times, times = decision_times - times[0], times - times[0]
        cum_counts = np.append(0, counts.cumsum())
        cum_times = np.append(0, (counts * times).cumsum())
        units, unit_starts = np.unique(times // unit_ms, return_index=True)
        unit_ends = np.append(unit_starts[1:], len(times))
        lower, upper = times.searchsorted(
            [decision_times - horizon_ms, decision_times], side="right"
        )

        weights = np.zeros(len(decision_times))
        batch_size = max(_MAX_MATRIX_CELLS // len(units), 1)
        for batch in (
            slice(i, i + batch_size) for i in range(0, len(decision_times), batch_size)
        ):
            anchor_ms = decision_times[batch, None]
            bounds = (lower[batch, None], upper[batch, None])
            age = anchor_ms // unit_ms - units
            splits = times.searchsorted(anchor_ms - age * unit_ms, side="right")
            for start, end, event_age in (
                (unit_starts, splits, age),
                (splits, unit_ends, age - 1),
            ):
                start = start.clip(*bounds)
                end = end.clip(*bounds)
                row_count = cum_counts[end] - cum_counts[start]
                gap_sums = row_count * anchor_ms - (cum_times[end] - cum_times[start])
                weights[batch] += (
                    gap_sums / (1 + AGING_RATE * event_age.clip(min=0))
                ).sum(axis=1)
        return cum_counts[upper] - cum_counts[lower], weights

    @pandas_udf("cnt array<bigint>, weight array<double>")
    def sums_udf(
        decision_times: pd.Series, times: pd.Series, counts: pd.Series
    ) -> pd.DataFrame:
        return pd.DataFrame(
            map(compute_sums, decision_times, times, counts), columns=["cnt", "weight"]
        )

    return sums_udf
