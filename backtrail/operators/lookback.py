"""Find each user's anchor and each event's time gap to it, the first step of every analysis.

A user's events are ordered by time, event id and type. The latest event of an inflection type is
the user's *anchor*, and its type is their *cohort*. All other events at or before the anchor's
timestamp are *lookback rows*, including duplicates of the anchor and earlier decisions. Those
within the horizon are *counted*.

Anchors are computed by aggregation and joined back to the events. This avoids the skew of a
per-user window: even a shared account with a third of all events is distributed across the cluster.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    create_map,
    explode,
    lit,
    struct,
    when,
)

from backtrail.functions.time import period_index, floor_divide
from backtrail.functions.weights import WeightFormula, age_weight
from backtrail.operators.ordering import EVENT_ORDER, SlicedHistories
from backtrail.operators.sieve import bloom_filter
from backtrail.operators.skew import LookupTable, repeat_rows
from backtrail.params import DEFAULT_PARAMS, LookbackParams
from backtrail.session import materialize

ANCHOR_COLUMNS = ("anchor_ms", "anchor_event_id", "cohort")


def has_event_type(types: Sequence[str]) -> Column:
    return col("event_type").isin(list(types))


def anchor_struct(*extra_cols: str) -> Column:
    """Pack an event into a struct of ``ANCHOR_COLUMNS`` and ``extra_cols`` that sorts latest last."""
    fields = [col(old).alias(new) for old, new in zip(EVENT_ORDER, ANCHOR_COLUMNS)]
    return struct(*fields, *extra_cols)


def bucket_index(interval_ms: Column | int) -> Column:
    """Return the bucket index of the row's ``gap_ms``, starting at 0 at the anchor."""
    return floor_divide(col("gap_ms"), interval_ms).alias("bucket_no")


def profile_users(events: DataFrame, inflection_types: Sequence[str]) -> DataFrame:
    """Return each user's ``event_rows``, ``first_ms``, ``last_ms`` and latest decision.

    The decision columns are ``ANCHOR_COLUMNS``, ``anchor_copies`` (the number of rows identical to
    the anchor, including itself) and ``inflection_rows`` (the user's decision row count). All are
    null for users without a decision.

    A hash aggregation first reduces each user's events to one row per distinct decision and one
    row for everything else, so only those few rows are sorted to find the latest.
    """
    is_decision = has_event_type(inflection_types)
    decision_cols = [when(is_decision, col(name)).alias(name) for name in EVENT_ORDER]
    return (
        events.select("user_id", col("time_ms").alias("seen_ms"), *decision_cols)
        .groupBy("user_id", *EVENT_ORDER)
        .agg(
            count("*").alias("anchor_copies"),
            F.min("seen_ms").alias("first_ms"),
            F.max("seen_ms").alias("last_ms"),
        )
        .groupBy("user_id")
        .agg(
            F.sum("anchor_copies").alias("event_rows"),
            F.min("first_ms").alias("first_ms"),
            F.max("last_ms").alias("last_ms"),
            F.max(when(is_decision, anchor_struct("anchor_copies"))).alias("anchor"),
            F.sum(when(is_decision, col("anchor_copies"))).alias("inflection_rows"),
        )
        .select(
            "user_id",
            "event_rows",
            "first_ms",
            "last_ms",
            "anchor.*",
            "inflection_rows",
        )
    )


def find_anchors(events: DataFrame, inflection_types: Sequence[str]) -> DataFrame:
    """Return the decision columns of :func:`profile_users` for users who have a decision."""
    decisions = events.filter(has_event_type(inflection_types))
    return profile_users(decisions, inflection_types).drop(
        "event_rows", "first_ms", "last_ms"
    )


def with_gaps(pairs: DataFrame, horizon_ms: int | None = None) -> DataFrame:
    """Add ``gap_ms`` to event-anchor pairs; drop events after the anchor or outside the horizon."""
    gap_ms = col("gap_ms")
    in_horizon = (
        gap_ms >= 0 if horizon_ms is None else gap_ms.between(0, horizon_ms - 1)
    )
    return pairs.withColumn("gap_ms", col("anchor_ms") - col("time_ms")).filter(
        in_horizon
    )


def join_with_anchors(
    events: DataFrame, anchors: LookupTable, horizon_ms: int | None
) -> DataFrame:
    """Join events to their users' anchors and apply :func:`with_gaps`.

    If the join needs a shuffle and a horizon is set, a Bloom filter prunes most events first. A
    horizon overlaps at most two horizon-length periods, so a user's other periods can be skipped.
    """
    if horizon_ms and not anchors.is_broadcast:
        period = period_index(col("anchor_ms"), horizon_ms)
        horizon_periods = anchors.table.select(
            "user_id", explode(array(period, period - 1))
        )
        filter_key = ["user_id", period_index(col("time_ms"), horizon_ms)]
        events = bloom_filter(
            events, filter_key, horizon_periods, 2 * anchors.row_count
        )
    return with_gaps(anchors.join_to(events), horizon_ms)


def tally(
    pairs: DataFrame, by: Sequence[Column | str], **weights: WeightFormula
) -> DataFrame:
    """Aggregate ``cnt`` and weights per user, cohort, event type and ``by``, excluding the anchor.

    ``pairs`` still contains the anchor. Filtering it out would also drop its exact duplicates,
    which must be kept, so it is subtracted from its group instead. If a user has multiple anchors,
    ``by`` must distinguish them.
    """
    gap_ms = col("gap_ms")
    is_earlier = gap_ms > 0
    aggregated = pairs.groupBy("user_id", "cohort", "event_type", *by).agg(
        count_if(is_earlier).alias("cnt"),
        count_if(~is_earlier).alias("tied"),
        *[
            F.sum(when(is_earlier, func(gap_ms))).alias(name)
            for name, func in weights.items()
        ],
    )
    contains_anchor = (col("event_type") == col("cohort")) & (col("tied") > 0)
    ties = col("tied") - contains_anchor.cast("long")
    zero_gap = lit(0).cast("long")
    weight_sums = {
        name: coalesce(name, lit(0.0))
        + when(ties > 0, ties * func(zero_gap)).otherwise(0.0)
        for name, func in weights.items()
    }
    return (
        aggregated.withColumns({"cnt": col("cnt") + ties, **weight_sums})
        .filter(col("cnt") > 0)
        .drop("tied")
    )


class Lookback:
    """A view of events relative to each user's anchor.

    The per-user tables are computed once, on first use, and shared by all analyses of this object.

    Attributes:
        events: rows of ``user_id, time_ms, event_id, event_type``, as from ``usable_events``.
        params: the analysis parameters.
    """

    def __init__(
        self, events: DataFrame, params: LookbackParams = DEFAULT_PARAMS
    ) -> None:
        self.events = events.select("user_id", *EVENT_ORDER)
        self.params = params

    @cached_property
    def anchors(self) -> DataFrame:
        """The materialized result of :func:`find_anchors`."""
        return materialize(find_anchors(self.events, self.params.inflection_types))

    @cached_property
    def users(self) -> DataFrame:
        """The materialized result of :func:`profile_users`."""
        return materialize(profile_users(self.events, self.params.inflection_types))

    @cached_property
    def cohort_users(self) -> dict[str, int]:
        """The number of users in each inflection type's cohort, or 0 if it is empty."""
        sizes = dict(self.anchors.groupBy("cohort").count().collect())
        return {cohort: sizes.get(cohort, 0) for cohort in self.params.inflection_types}

    @cached_property
    def _anchor_lookup(self) -> LookupTable:
        return LookupTable(self.anchors.select("user_id", *ANCHOR_COLUMNS))

    @property
    def weight(self) -> WeightFormula:
        return age_weight(self.params.aging_unit_ms)

    def cohort_size(self) -> Column:
        """Return the number of users in the row's ``cohort``."""
        sizes = create_map(
            *[lit(item) for pair in self.cohort_users.items() for item in pair]
        )
        return sizes[col("cohort")].cast("long")

    def with_anchor(self, df: DataFrame, how: str = "inner") -> DataFrame:
        """Add ``ANCHOR_COLUMNS`` to ``df`` by joining on ``user_id``."""
        return self._anchor_lookup.join_to(df, how)

    def tally(self, *by: Column | str, **weights: WeightFormula) -> DataFrame:
        """Apply :func:`tally` to the rows within the horizon."""
        return tally(self._pairs(self.events, self.params.horizon_ms), by, **weights)

    def rows(self, horizon_ms: int | None = None) -> DataFrame:
        """Return lookback rows with ``ANCHOR_COLUMNS`` and ``gap_ms`` (no horizon by default)."""
        return _drop_anchor_event(
            self._pairs(self._events_and_spare_copies(), horizon_ms)
        )

    def rows_of(self, types: Sequence[str], horizon_ms: int | None = None) -> DataFrame:
        """Return the :meth:`rows` whose event type is in ``types``."""
        if set(types) & set(self.params.inflection_types):
            return self.rows(horizon_ms).filter(has_event_type(types))
        return self._pairs(self.events.filter(has_event_type(types)), horizon_ms)

    def activity(self, horizon_ms: int | None = None) -> DataFrame:
        """Return the :meth:`rows` that are not decisions."""
        return self._pairs(
            self.events.filter(~has_event_type(self.params.inflection_types)),
            horizon_ms,
        )

    def histories(self) -> SlicedHistories:
        """Prepare all :meth:`rows` for window functions. The join and windows share one shuffle."""
        sliced = SlicedHistories.of(
            self._events_and_spare_copies(), spread_like=self.events
        )
        return (
            sliced.join(self._anchor_lookup)
            .transform(with_gaps)
            .transform(_drop_anchor_event)
        )

    def _pairs(self, events: DataFrame, horizon_ms: int | None) -> DataFrame:
        return join_with_anchors(events, self._anchor_lookup, horizon_ms)

    def _events_and_spare_copies(self) -> DataFrame:
        """Return the events plus a copy of each anchor duplicate, flagged ``is_spare``.

        Filtering out an anchor also drops its exact duplicates, so the flagged copies replace them.
        """
        event_cols = [
            col(old).alias(new) for old, new in zip(ANCHOR_COLUMNS, EVENT_ORDER)
        ]
        duplicates = repeat_rows(self.anchors, col("anchor_copies") - 1)
        return self.events.withColumn("is_spare", lit(False)).unionByName(
            duplicates.select("user_id", *event_cols, lit(True).alias("is_spare"))
        )


def _drop_anchor_event(pairs: DataFrame) -> DataFrame:
    equals_anchor = (
        (col("time_ms") == col("anchor_ms"))
        & (col("event_type") == col("cohort"))
        & col("event_id").eqNullSafe(col("anchor_event_id"))
    )
    return pairs.filter(col("is_spare") | ~equals_anchor).drop("is_spare")
