"""Incrementally update the lookback results as event batches arrive."""

from __future__ import annotations

import operator
from dataclasses import asdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    greatest,
    least,
    lit,
    ntile,
    struct,
    when,
)

from backtrail.functions.time import DAY_MS, period_index
from backtrail.operators import results
from backtrail.operators.lookback import ANCHOR_COLUMNS, profile_users
from backtrail.operators.skew import LookupTable
from backtrail.params import DEFAULT_PARAMS, LookbackParams
from backtrail.session import materialize
from backtrail.sinks.files import pin_settings
from backtrail.sinks.parts import UpsertTable, require_batch_committed

_EVENT_COLUMNS = ("user_id", "time_ms", "event_type")
# Maximum number of time/user range predicates in a history scan, regardless of the days it reads.
_SCAN_RANGES = 32


class LiveLookback:
    """Incremental counts, weights and timelines that match a full run over all batches so far.

    Three tables are stored under ``path``: ``results``, ``users`` (each user's first event time and
    anchor) and ``history`` (events that could still fall within a later decision's horizon,
    organized by day and user). If a user's anchor is unchanged, the batch's counts are added to the
    stored counts. The history is read only to fill the new horizon when an anchor changes. Every
    batch written to a path must use the same ``params`` as the first.
    """

    def __init__(
        self, spark: SparkSession, path: str, params: LookbackParams = DEFAULT_PARAMS
    ) -> None:
        self.path = path
        self.params = params
        day = period_index(col("time_ms"), DAY_MS)
        self._results = UpsertTable(spark, f"{path}/results", key=["user_id"])
        self._users = UpsertTable(spark, f"{path}/users", key=["user_id"])
        self._history = UpsertTable(
            spark, f"{path}/history", segment=day, order=["user_id"]
        )

    def apply(self, events: DataFrame, delivery_no: int) -> None:
        """Process a batch and upsert the affected users' rows. Compatible with ``foreachBatch``.

        Batch numbers must increase, and committed batches are skipped. An interrupted batch resumes
        at the first unwritten table, which is safe because each table depends only on tables
        written after it.
        """
        pin_settings(events.sparkSession, self.path, asdict(self.params))
        if not self._history.is_next(delivery_no):
            return
        require_batch_committed(self._results, self._history, delivery_no)
        users = materialize(self._merged_users(events))
        batch = events.select(*_EVENT_COLUMNS)
        if self._results.is_next(delivery_no):
            # Events after the anchor don't affect results; the inclusive bound keeps new anchors.
            affected = users.filter(
                col("delivered_ms") <= col("anchor.anchor_ms")
            ).select(
                "user_id", "first_ms", "anchor.anchor_ms", "anchor.cohort", "has_moved"
            )
            self._results.upsert(
                self._revised(affected, batch), delivery_no, cleared=affected
            )
        self._users.upsert(users.select("user_id", "first_ms", "anchor"), delivery_no)

        gap_ms = col("anchor_ms") - col("time_ms")
        anchored = LookupTable(users.select("user_id", "anchor.anchor_ms")).join_to(
            batch
        )
        retained_events = anchored.filter(
            gap_ms.isNull() | (gap_ms < self.params.horizon_ms)
        )
        self._history.upsert(retained_events.select(*_EVENT_COLUMNS), delivery_no)

    def read(self) -> DataFrame:
        """Return ``cohort``, ``anchor_ms``, ``cnt``, ``weight`` and ``counts`` by user and type."""
        return results.densify_timelines(self._results.read())

    def _merged_users(self, batch: DataFrame) -> DataFrame:
        """Merge the first event time and anchor of each user in the batch with the stored state.

        ``delivered_ms`` is the user's earliest event time within the batch.
        """
        incoming = profile_users(batch, self.params.inflection_types).select(
            "user_id",
            "first_ms",
            when(col("cohort").isNotNull(), struct(*ANCHOR_COLUMNS)).alias("anchor"),
        )
        stored = incoming.limit(0)
        if self._users.last_batch() is not None:
            incoming = materialize(incoming)
            batch_user_ids = LookupTable(incoming.select("user_id"))
            stored = batch_user_ids.join_to(
                self._users.read(), "left_semi", few_match=True
            )
        previous_state = stored.select(
            "user_id", struct("first_ms", "anchor").alias("known")
        )
        anchor = greatest("anchor", "known.anchor")
        return incoming.join(previous_state, "user_id", "left").select(
            "user_id",
            least("first_ms", "known.first_ms").alias("first_ms"),
            anchor.alias("anchor"),
            (~anchor.eqNullSafe(col("known.anchor"))).alias("has_moved"),
            col("first_ms").alias("delivered_ms"),
        )

    def _revised(self, affected: DataFrame, batch: DataFrame) -> DataFrame:
        if self._results.last_batch() is None:
            return results.sparse_results(affected, batch, self.params)
        changed = affected.filter("has_moved")
        unchanged = affected.filter("NOT has_moved")
        # The aggregation subtracts the anchor event, so add back anchors from earlier batches.
        anchors = unchanged.select("user_id", "anchor_ms", "cohort")
        events = batch.union(anchors).union(self._history_before(changed))
        slots = results.timeline_slots(self.params.interval_ms, self.params.last_bucket)
        timeline_lengths = LookupTable(
            unchanged.select("user_id", slots.alias("slots"))
        )
        stored = timeline_lengths.join_to(
            self._results.read().drop("slots"), few_match=True
        )
        return results.merge_slots(
            stored, results.aggregate_slots(affected, events, self.params)
        )

    def _history_before(self, users: DataFrame) -> DataFrame:
        """Read these users' stored events, scanning only the days that overlap their horizons."""
        daily_bounds = users.groupBy(
            period_index(col("anchor_ms"), DAY_MS).alias("day")
        ).agg(
            (F.min("anchor_ms") - self.params.horizon_ms).alias("from_ms"),
            F.max("anchor_ms").alias("to_ms"),
            F.min("user_id").alias("from_id"),
            F.max("user_id").alias("to_id"),
        )
        scan_ranges = (
            daily_bounds.withColumn(
                "range_no", ntile(_SCAN_RANGES).over(Window.orderBy("day"))
            )
            .groupBy("range_no")
            .agg(
                struct(F.min("from_ms"), F.max("to_ms")).alias("times"),
                struct(F.min("from_id"), F.max("to_id")).alias("users"),
                collect_list(struct(period_index(col("from_ms"), DAY_MS), "day")).alias(
                    "days"
                ),
            )
            .collect()
        )
        day_spans = [span for row in scan_ranges for span in row.days]
        history = self._history.read(
            lambda day: any(low <= day <= high for low, high in day_spans)
        )
        predicates = (
            col("time_ms").between(*row.times) & col("user_id").between(*row.users)
            for row in scan_ranges
        )
        candidates = history.filter(reduce(operator.or_, predicates, lit(False)))
        return LookupTable(users.select("user_id")).join_to(
            candidates, "left_semi", few_match=True
        )
