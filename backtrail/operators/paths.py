"""Event sequence analyses: final paths, transitions and funnels."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    count_if,
    desc,
    lit,
    posexplode,
    row_number,
    struct,
    when,
)

from backtrail.operators.cohorts import share_of_group
from backtrail.operators.lookback import Lookback
from backtrail.operators.ordering import EVENT_ORDER, lag
from backtrail.operators.skew import LookupTable
from backtrail.params import CHURN
from backtrail.session import materialize

ESCALATION = ("SlowLink", "Dropout", "Complaint")


def final_paths(lookback: Lookback, length: int = 3) -> DataFrame:
    """Compute the user count and churn rate per path of the last ``length`` non-decision events.

    Steps are ordered oldest first. Filtering on ``row_number`` lets Spark keep only ``length``
    rows per user before the shuffle.
    """
    newest_first = Window.partitionBy("user_id").orderBy(*map(desc, EVENT_ORDER))
    step_ranks = {f"step_{length - rank + 1}": rank for rank in range(length, 0, -1)}
    types_by_step = [
        F.max(when(col("back") == rank, col("event_type"))).alias(name)
        for name, rank in step_ranks.items()
    ]
    return (
        lookback.activity()
        .withColumn("back", row_number().over(newest_first))
        .filter(col("back") <= length)
        .groupBy("user_id", "cohort")
        .agg(*types_by_step)
        .filter(col("step_1").isNotNull())
        .groupBy(*step_ranks)
        .agg(
            count("*").alias("users"),
            count_if(col("cohort") == CHURN).alias("churn_users"),
        )
        .withColumn("churn_rate", col("churn_users") / col("users"))
    )


def compute_transitions(lookback: Lookback) -> DataFrame:
    """Compute the count, probability and mean wait of each event type transition per cohort."""
    wait_ms = col("time_ms") - col("from_ms")
    return (
        lookback.histories()
        .scan(from_type=lag(col("event_type")), from_ms=lag(col("time_ms")))
        .filter(col("from_type").isNotNull())
        .groupBy("cohort", "from_type", col("event_type").alias("to_type"))
        .agg(count("*").alias("cnt"), avg(wait_ms).alias("mean_wait_ms"))
        .withColumn("probability", share_of_group("cnt", "cohort", "from_type"))
        .select("cohort", "from_type", "to_type", "cnt", "probability", "mean_wait_ms")
    )


def compute_funnel(
    lookback: Lookback, stage_types: Sequence[str] = ESCALATION
) -> DataFrame:
    """Count the users in each cohort who reach each funnel stage.

    A user reaches ``stage`` if their counted rows contain the first ``stage`` entries of
    ``stage_types`` in order. Greedily taking the earliest eligible row at each stage never misses
    a match, so only one row per user is carried between stages.
    """
    events = materialize(
        lookback.rows_of(stage_types, lookback.params.horizon_ms).select(
            "user_id", "cohort", "event_type", struct(*EVENT_ORDER).alias("position")
        )
    )
    stage_dfs = [lookback.anchors.select("cohort", lit(0).alias("stage"))]
    earliest_matches = None
    for stage, event_type in enumerate(stage_types, start=1):
        candidates = events.filter(col("event_type") == event_type)
        if earliest_matches is not None:
            candidates = LookupTable(earliest_matches.drop("cohort")).join_to(
                candidates
            )
            candidates = candidates.filter(col("position") > col("reached"))
        earliest_matches = materialize(
            candidates.groupBy("user_id", "cohort").agg(
                F.min("position").alias("reached")
            )
        )
        stage_dfs.append(earliest_matches.select("cohort", lit(stage).alias("stage")))

    stage_counts = array(
        *[count_if(col("stage") == stage) for stage in range(len(stage_dfs))]
    )
    return (
        reduce(DataFrame.unionByName, stage_dfs)
        .groupBy("cohort")
        .agg(stage_counts.alias("per_stage"))
        .select("*", posexplode("per_stage").alias("stage", "users"))
        .select(
            "cohort",
            col("stage").cast("long"),
            "users",
            (col("users") / col("per_stage")[0]).alias("share"),
        )
    )
