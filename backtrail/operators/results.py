"""The results of a look-back analysis: counts, weights and timelines per user and event type.

A timeline starts with one empty slot; bucket ``k`` is in slot ``k + 1``. It ends with the bucket of
the user's first event or at the horizon, whichever comes first, so all of a user's timelines have
the same length.
"""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    create_map,
    flatten,
    greatest,
    least,
    lit,
    map_from_entries,
    posexplode,
    posexplode_outer,
    sort_array,
    struct,
    transform,
    when,
)

from backtrail.functions.series import collect_entries, densify
from backtrail.functions.time import floor_divide
from backtrail.functions.weights import WeightFormula, age_weight
from backtrail.operators.lookback import (
    Lookback,
    bucket_index,
    join_with_anchors,
    tally,
)
from backtrail.operators.skew import LookupTable
from backtrail.params import LookbackParams

_TIMELINE_KEYS = ("user_id", "event_type", "cohort", "anchor_ms", "slots")


def timeline_slots(interval_ms: Column | int, last_bucket: Column | int) -> Column:
    """Compute the length of a user's timelines from ``anchor_ms`` and ``first_ms``."""
    oldest_bucket = floor_divide(col("anchor_ms") - col("first_ms"), interval_ms)
    return least(oldest_bucket, lit(last_bucket)) + 2


def counts_and_weights(lookback: Lookback, **weights: WeightFormula) -> DataFrame:
    """Return ``cnt`` and one sum per weight formula, defaulting to the standard ``weight``."""
    weights = weights or {"weight": lookback.weight}
    return lookback.tally(**weights).select("user_id", "event_type", "cnt", *weights)


def bucket_counts(lookback: Lookback) -> DataFrame:
    """Return timelines in sparse long format, with one row per non-empty bucket."""
    return lookback.tally(bucket_index(lookback.params.interval_ms)).drop("cohort")


def aggregate_slots(
    users: DataFrame, events: DataFrame, params: LookbackParams
) -> DataFrame:
    """Aggregate ``cnt`` and ``weight`` per user, type and ``slot``, with the number of ``slots``.

    ``users`` is a stored or materialised table with ``first_ms``, ``anchor_ms`` and ``cohort``.
    """
    num_slots = timeline_slots(params.interval_ms, params.last_bucket).alias("slots")
    anchored_users = users.filter(col("cohort").isNotNull())
    anchors = LookupTable(
        anchored_users.select("user_id", "anchor_ms", "cohort", num_slots)
    )
    return tally(
        join_with_anchors(events, anchors, params.horizon_ms),
        ["anchor_ms", "slots", (bucket_index(params.interval_ms) + 1).alias("slot")],
        weight=age_weight(params.aging_unit_ms),
    )


def sparse_results(
    users: DataFrame, events: DataFrame, params: LookbackParams
) -> DataFrame:
    """Compute results for ``users`` with sparse timelines, omitting zeros to save storage."""
    return _collect_sparse_timelines(aggregate_slots(users, events, params))


def merge_slots(sparse_df: DataFrame, slots_df: DataFrame) -> DataFrame:
    """Merge :func:`aggregate_slots` rows into :func:`sparse_results` for the same anchors."""
    # Only the total weight is stored, so assign it to the first entry.
    existing_slots = sparse_df.select(
        "*", posexplode("entries").alias("no", "entry")
    ).select(
        *_TIMELINE_KEYS,
        col("entry.index").alias("slot"),
        col("entry.value").alias("cnt"),
        when(col("no") == 0, col("weight")).alias("weight"),
    )
    return _collect_sparse_timelines(
        existing_slots.unionByName(slots_df)
        .groupBy(*_TIMELINE_KEYS, "slot")
        .agg(*_total_aggregates())
    )


def _collect_sparse_timelines(slots_df: DataFrame) -> DataFrame:
    entries = collect_entries(col("slot"), col("cnt"))
    return slots_df.groupBy(*_TIMELINE_KEYS).agg(
        *_total_aggregates(), entries.alias("entries")
    )


def _total_aggregates() -> list[Column]:
    return [F.sum(name).alias(name) for name in ("cnt", "weight")]


def densify_timelines(sparse_df: DataFrame) -> DataFrame:
    """Convert the timelines of :func:`sparse_results` to zero-filled ``counts``."""
    counts = densify(col("entries"), col("slots"), lit(0).cast("long"))
    return sparse_df.withColumn("counts", counts).drop("entries", "slots")


def full_results(lookback: Lookback) -> DataFrame:
    """Return count, weight, timeline (``counts``), ``cohort`` and ``anchor_ms`` per user and type."""
    return densify_timelines(
        sparse_results(lookback.users, lookback.events, lookback.params)
    )


def timelines(lookback: Lookback) -> DataFrame:
    """Return one zero-filled array of ``counts`` per user and counted type."""
    return full_results(lookback).select("user_id", "event_type", "counts")


def dense_timelines(lookback: Lookback) -> DataFrame:
    """Return timelines in gap-filled long format, with one row per ``slot``."""
    return (
        timelines(lookback)
        .select(
            "user_id", "event_type", posexplode_outer("counts").alias("slot", "cnt")
        )
        .withColumn("slot", col("slot").cast("long"))
    )


def counted_types(lookback: Lookback) -> DataFrame:
    """Return the sorted set of each user's counted event types."""
    return (
        lookback.tally()
        .groupBy("user_id")
        .agg(
            sort_array(collect_list("event_type")).alias("event_types"),
            count("*").alias("type_count"),
        )
    )


def nested_results(lookback: Lookback) -> DataFrame:
    """Return a map of totals and an array of per-slot maps for each user, anchored or not."""
    # A user has at most one row per type and slot here, however many events they have.
    type_window = Window.partitionBy("user_id", "event_type")
    type_total = struct(
        *[F.sum(name).over(type_window).alias(name) for name in ("cnt", "weight")]
    )
    is_first_slot = col("slot") == F.min("slot").over(type_window)
    user_aggregates = (
        aggregate_slots(lookback.users, lookback.events, lookback.params)
        .repartition("user_id")
        .withColumn("total", when(is_first_slot, struct("event_type", type_total)))
        .groupBy("user_id", "slot")
        .agg(
            collect_list("total").alias("totals"),
            collect_list(struct("event_type", "cnt")).alias("types"),
        )
        .groupBy("user_id")
        .agg(
            flatten(collect_list("totals")).alias("totals"),
            collect_entries(col("slot"), col("types")).alias("entries"),
        )
    )
    params = lookback.params
    has_history = (col("first_ms") < col("anchor_ms")) | col("entries").isNotNull()
    length = when(has_history, timeline_slots(params.interval_ms, params.last_bucket))
    slot_maps = transform(
        coalesce("entries", array()),
        lambda entry: entry.withField("value", map_from_entries(entry["value"])),
    )
    empty_map = create_map().cast("map<string,bigint>")
    return (
        lookback.users.join(user_aggregates, "user_id", "left")
        .withColumn("slot_maps", slot_maps)
        .select(
            "user_id",
            map_from_entries(coalesce("totals", array())).alias("counts_and_weights"),
            densify(col("slot_maps"), greatest(length, lit(1)), empty_map).alias(
                "timeline"
            ),
        )
    )


def annotated_rows(lookback: Lookback) -> DataFrame:
    """Return every look-back row, even beyond the horizon, with its gap, bucket and weight."""
    return lookback.rows().select(
        "user_id",
        "event_id",
        "event_type",
        "cohort",
        "gap_ms",
        bucket_index(lookback.params.interval_ms),
        (col("gap_ms") < lookback.params.horizon_ms).alias("in_horizon"),
        lookback.weight(col("gap_ms")).alias("weight"),
    )


def anchor_report(lookback: Lookback) -> DataFrame:
    """Return each anchor with the user's counts of decision rows and of rows after the anchor."""
    post_anchor_counts = (
        lookback.with_anchor(lookback.events.select("user_id", "time_ms"))
        .filter(col("time_ms") > col("anchor_ms"))
        .groupBy("user_id")
        .count()
    )
    return lookback.anchors.join(post_anchor_counts, "user_id", "left").select(
        "user_id",
        "anchor_event_id",
        "cohort",
        "anchor_ms",
        "inflection_rows",
        coalesce("count", lit(0)).alias("later_rows"),
    )


def unreported_users(lookback: Lookback) -> DataFrame:
    """Return users who have events but no counted rows, with the reason for their exclusion."""
    gap_ms = col("anchor_ms") - col("time_ms")
    user_stats = (
        lookback.with_anchor(lookback.events.select("user_id", "time_ms"), "left")
        .groupBy("user_id")
        .agg(
            count("*").alias("event_rows"),
            count_if(gap_ms == 0).alias("rows_at_anchor"),
            F.min(when(gap_ms > 0, gap_ms)).alias("nearest_earlier_ms"),
        )
    )
    min_gap_ms = when(col("rows_at_anchor") > 1, 0).otherwise(col("nearest_earlier_ms"))
    reason = (
        when(col("rows_at_anchor") == 0, "no_anchor")
        .when(min_gap_ms.isNull(), "no_history")
        .when(min_gap_ms >= lookback.params.horizon_ms, "beyond_horizon")
    )
    return user_stats.select(
        "user_id",
        reason.alias("reason"),
        "event_rows",
        min_gap_ms.alias("nearest_gap_ms"),
    ).filter(col("reason").isNotNull())


def preview(lookback: Lookback, num_users: int = 100) -> DataFrame:
    """Compute counts and weights for only the ``num_users`` smallest user ids."""
    preview_users = (
        lookback.events.select("user_id").distinct().sort("user_id").head(num_users)
    )
    preview_events = lookback.events.filter(
        col("user_id").isin([row.user_id for row in preview_users])
    )
    return counts_and_weights(Lookback(preview_events, lookback.params))


def summarize_run(
    raw_df: DataFrame, lookback: Lookback, counts: DataFrame
) -> DataFrame:
    """Return one row of totals for a run that produced the per-type ``counts`` from ``raw_df``."""
    metric_dfs = [
        raw_df.agg(count("*").alias("all_rows")),
        lookback.users.select("event_rows", lit(1).alias("users")),
        counts.select(col("cnt").alias("counted_rows"), lit(1).alias("output_rows")),
    ]
    metrics = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True), metric_dfs
    )
    totals = metrics.agg(
        *[coalesce(F.sum(c), lit(0)).alias(c) for c in metrics.columns]
    )
    return totals.select(
        (col("all_rows") - col("event_rows")).alias("ignored_rows"),
        "event_rows",
        "users",
        "counted_rows",
        col("output_rows").alias("timeline_rows"),
        col("output_rows").alias("weight_rows"),
    )
