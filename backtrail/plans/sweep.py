"""Run a parameter sweep from a table of settings, sharing event scans across all runs."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    concat_ws,
    explode,
    greatest,
    least,
    lit,
    nullif,
    sort_array,
    split,
    try_multiply,
    when,
)

from backtrail.functions.weights import age_weight
from backtrail.operators.lookback import (
    anchor_struct,
    bucket_index,
    join_with_anchors,
    tally,
)
from backtrail.operators.results import timeline_slots
from backtrail.operators.skew import LookupTable
from backtrail.params import MAX_DURATION_MS
from backtrail.session import materialize
from backtrail.sinks.files import require_absent, write_table
from backtrail.sources.tables import require_columns

_SETTINGS = (
    "interval_seconds",
    "interval_count",
    "inflection_types",
    "aging_unit_seconds",
)
_POSITIVE_SETTINGS = ("interval_seconds", "aging_unit_seconds")


class SweepOutput(NamedTuple):
    results: DataFrame
    invalid_runs: DataFrame


def validate_runs(runs: DataFrame) -> DataFrame:
    """Add a ``reason`` column listing each run's validation errors, or null if it is valid."""
    require_columns(runs, ["run_id", *_SETTINGS])
    errors = [when(col(name).isNull(), f"{name} is missing") for name in _SETTINGS]
    errors += [
        when(col(name) <= 0, f"{name} must be above 0") for name in _POSITIVE_SETTINGS
    ]
    return runs.withColumn("reason", nullif(concat_ws("; ", *errors), lit("")))


def results_per_run(events: DataFrame, valid_runs: DataFrame) -> DataFrame:
    """Compute ``cnt``, ``weight`` and timeline length (``slots``) per run, user and counted type.

    Runs with the same inflection types share anchors. Events are filtered to the widest horizon
    among those runs before being fanned out to each run.
    """
    interval_ms = col("interval_ms")
    last_bucket = col("last_bucket")
    inflection_types = array_distinct(array_remove(split("inflection_types", ","), ""))
    horizon_ms = try_multiply(interval_ms, greatest(last_bucket + 1, lit(0)))
    types_window = Window.partitionBy("types")
    runs = materialize(
        valid_runs.select(
            "run_id",
            sort_array(inflection_types).alias("types"),
            (col("interval_seconds").cast("long") * 1000).alias("interval_ms"),
            (col("interval_count").cast("long") + 1).alias("last_bucket"),
            (col("aging_unit_seconds").cast("long") * 1000).alias("aging_unit_ms"),
        ).withColumns(
            {
                "list_id": F.min("run_id").over(types_window),
                "reach_ms": F.max(least(horizon_ms, lit(MAX_DURATION_MS))).over(
                    types_window
                ),
            }
        )
    )
    type_lists = runs.select(
        "list_id", "reach_ms", explode("types").alias("event_type")
    ).distinct()
    anchors = LookupTable(materialize(_anchors_per_type_list(events, type_lists)))
    max_gap_ms = runs.agg(F.max("reach_ms")).first()[0] or 0
    pairs = join_with_anchors(events, anchors, max_gap_ms).filter(
        col("gap_ms") < col("reach_ms")
    )

    run_cols = ["run_id", "interval_ms", "last_bucket", "aging_unit_ms"]
    run_events = LookupTable(runs.select("list_id", *run_cols), on=["list_id"]).join_to(
        pairs
    )
    counted = run_events.filter(bucket_index(interval_ms) <= last_bucket)
    return (
        tally(
            counted,
            [*run_cols, "anchor_ms", "first_ms"],
            weight=age_weight(col("aging_unit_ms")),
        )
        .withColumn("slots", timeline_slots(interval_ms, last_bucket))
        .select("run_id", "user_id", "event_type", "cnt", "weight", "slots")
    )


def _anchors_per_type_list(events: DataFrame, type_lists: DataFrame) -> DataFrame:
    """Compute each user's first event time and their anchor per type list in a single scan."""
    inflection_types = type_lists.select(
        "event_type", lit(True).alias("is_listed")
    ).distinct()
    decision = when(col("is_listed"), anchor_struct()).alias("decision")
    latest_per_type = (
        LookupTable(inflection_types, on=["event_type"])
        .join_to(events, "left")
        .groupBy("user_id", decision)
        .agg(F.min("time_ms").alias("first_ms"))
        .groupBy("user_id", col("decision.cohort").alias("event_type"))
        .agg(F.min("first_ms").alias("first_ms"), F.max("decision").alias("decision"))
        .withColumn("first_ms", F.min("first_ms").over(Window.partitionBy("user_id")))
    )
    return (
        LookupTable(type_lists, on=["event_type"])
        .join_to(latest_per_type)
        .groupBy("user_id", "list_id", "reach_ms", "first_ms")
        .agg(*[F.max("decision")[name].alias(name) for name in ("anchor_ms", "cohort")])
    )


def run_sweep(events: DataFrame, runs: DataFrame, output_dir: str) -> SweepOutput:
    """Write ``results``, one partition per valid run, and ``invalid_runs`` with their errors."""
    results_path = f"{output_dir}/results"
    invalid_path = f"{output_dir}/invalid_runs"
    require_absent(events.sparkSession, results_path, invalid_path)
    validated_runs = validate_runs(runs)
    is_valid = col("reason").isNull()
    invalid_runs = write_table(validated_runs.filter(~is_valid), invalid_path)
    results = results_per_run(events, validated_runs.filter(is_valid))
    return SweepOutput(
        write_table(results, results_path, partition_by=("run_id",)), invalid_runs
    )
