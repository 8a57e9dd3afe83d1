"""Point-in-time results for several versions of the feed, computed in shared scans of the events.

Events have a ``known_from`` column, an orderable value such as a month or a batch number. Version
``v`` includes the events with ``known_from <= v``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, inline, lit, struct, when

from backtrail.functions.weights import age_weight
from backtrail.operators.lookback import (
    anchor_struct,
    has_event_type,
    join_with_anchors,
    tally,
)
from backtrail.operators.skew import LookupTable
from backtrail.params import DEFAULT_PARAMS, LookbackParams
from backtrail.session import materialize


def counts_by_version(
    events: DataFrame,
    versions: Sequence,
    params: LookbackParams = DEFAULT_PARAMS,
    only_users: DataFrame | None = None,
) -> DataFrame:
    """Compute ``cohort``, ``anchor_ms``, ``cnt`` and ``weight`` per version, user and type."""
    known_from = col("known_from")
    anchor_per_version = [
        struct(
            lit(version).alias("version"),
            F.max(when(known_from <= version, anchor_struct())).alias("anchor"),
        )
        for version in versions
    ]
    anchors = (
        events.filter(has_event_type(params.inflection_types))
        .groupBy("user_id")
        .agg(array(*anchor_per_version).alias("anchors"))
        .select("user_id", inline("anchors"))
        .filter(col("anchor").isNotNull())
        .select("user_id", "version", "anchor.anchor_ms", "anchor.cohort")
    )
    if only_users is not None:
        anchors = anchors.join(only_users, "user_id", "left_semi")
    joined = join_with_anchors(
        events, LookupTable(materialize(anchors)), params.horizon_ms
    )
    visible_events = joined.filter(known_from <= col("version"))
    return tally(
        visible_events,
        ["version", "anchor_ms"],
        weight=age_weight(params.aging_unit_ms),
    )


def changed_results(
    existing: DataFrame, incoming: DataFrame, params: LookbackParams = DEFAULT_PARAMS
) -> DataFrame:
    """Return the result rows that the ``incoming`` events insert, update or delete.

    Only the histories of users present in ``incoming`` are analysed.
    """
    affected_users = incoming.select("user_id").distinct()
    versions = {"old": 0, "new": 1}
    events = existing.withColumn("known_from", lit(versions["old"])).unionByName(
        incoming.withColumn("known_from", lit(versions["new"]))
    )
    pivot_columns = {
        f"{prefix}_{name}": F.max(when(col("version") == version, col(name)))
        for name in ("cnt", "anchor_ms")
        for prefix, version in versions.items()
    }
    has_changed = (col("old_cnt") != col("new_cnt")) | (
        col("old_anchor_ms") != col("new_anchor_ms")
    )
    change_type = (
        when(col("old_cnt").isNull(), "insert")
        .when(col("new_cnt").isNull(), "delete")
        .when(has_changed, "update")
    )
    return (
        counts_by_version(
            events, list(versions.values()), params, only_users=affected_users
        )
        .groupBy("user_id", "event_type")
        .agg(*[column.alias(name) for name, column in pivot_columns.items()])
        .select(
            "user_id", "event_type", change_type.alias("change_type"), *pivot_columns
        )
        .filter(col("change_type").isNotNull())
    )
