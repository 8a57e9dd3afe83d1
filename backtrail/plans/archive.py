"""Keep the live event history small by archiving rows that are beyond the look-back horizon."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, unix_millis

from backtrail.functions.time import WEEK_MS, period_index
from backtrail.operators.lookback import has_event_type
from backtrail.operators.skew import LookupTable
from backtrail.params import DEFAULT_PARAMS, LookbackParams
from backtrail.plans.event_store import FEED_COLUMNS
from backtrail.session import materialize
from backtrail.sinks.files import pin_settings
from backtrail.sinks.parts import UpsertTable, require_batch_committed
from backtrail.sources.tables import is_usable, require_columns


class TieredHistory:
    """Stores every ingested row, unchanged, in either the ``live`` table or the ``archive``.

    Anchors only move forward, so a row beyond the horizon of its user's anchor is never counted
    again. These expired rows are archived, except those at the user's latest expired millisecond,
    which show that the timeline reaches the horizon. Rows missing a user, time or type are also
    archived. The live table therefore yields the same counts, weights and timelines as the full
    history, both now and after any future batch.
    """

    def __init__(
        self, spark: SparkSession, path: str, params: LookbackParams = DEFAULT_PARAMS
    ) -> None:
        self.path = path
        self.params = params
        week = period_index(col("time_ms"), WEEK_MS)
        key = ["user_id", "time_ms", "delivery_no"]
        self._archive = UpsertTable(spark, f"{path}/archive")
        self._live = UpsertTable(
            spark, f"{path}/live", key, segment=week, order=["user_id"]
        )

    def apply(self, batch: DataFrame, delivery_no: int) -> None:
        """Ingest a batch and archive the rows it expires. ``delivery_no`` must be increasing.

        An already applied batch is skipped, and a partially applied batch is completed.
        """
        require_columns(batch, FEED_COLUMNS)
        settings = {
            "horizon_ms": self.params.horizon_ms,
            "types": self.params.inflection_types,
        }
        pin_settings(batch.sparkSession, self.path, settings)
        if not self._live.is_next(delivery_no):
            return
        require_batch_committed(self._archive, self._live, delivery_no)
        incoming = batch.select(
            *FEED_COLUMNS,
            unix_millis("ts").alias("time_ms"),
            lit(delivery_no).cast("long").alias("delivery_no"),
        )
        valid_rows = incoming.filter(is_usable())
        existing = (
            valid_rows.limit(0)
            if self._live.last_batch() is None
            else self._live.read()
        )

        cutoffs = LookupTable(materialize(self._live_from(existing, valid_rows)))
        is_expired = coalesce(col("time_ms") < col("live_from_ms"), lit(False))
        evicted = materialize(
            cutoffs.join_to(existing, few_match=True).filter(is_expired)
        )
        valid_with_cutoff = cutoffs.join_to(valid_rows, "left")
        to_archive = incoming.filter(~is_usable()).select(*FEED_COLUMNS)
        for expired in (evicted, valid_with_cutoff.filter(is_expired)):
            to_archive = to_archive.union(expired.select(*FEED_COLUMNS))
        self._archive.upsert(to_archive, delivery_no)
        retained = valid_with_cutoff.filter(~is_expired).select(*valid_rows.columns)
        self._live.upsert(
            retained, delivery_no, cleared=evicted.select(*self._live.key).distinct()
        )

    def _live_from(self, existing: DataFrame, incoming: DataFrame) -> DataFrame:
        """Return the oldest timestamp to retain for each incoming user with rows to archive."""
        events = existing.unionByName(incoming)
        anchors = (
            events.filter(has_event_type(self.params.inflection_types))
            .groupBy("user_id")
            .agg(F.max("time_ms").alias("anchor_ms"))
            .join(incoming.select("user_id").distinct(), "user_id")
        )
        return (
            LookupTable(materialize(anchors))
            .join_to(events.select("user_id", "time_ms"), few_match=True)
            .filter(col("anchor_ms") - col("time_ms") >= self.params.horizon_ms)
            .groupBy("user_id")
            .agg(
                F.max("time_ms").alias("live_from_ms"),
                F.min("time_ms").alias("first_ms"),
            )
            .filter(col("first_ms") < col("live_from_ms"))
            .drop("first_ms")
        )

    def live(self) -> DataFrame:
        return self._live.read().select(*FEED_COLUMNS)

    def archive(self) -> DataFrame:
        """Read the archive, excluding any batch not yet committed to the live table."""
        return self._archive.read(through_batch=self._live.last_batch())

    def read(self) -> DataFrame:
        """Return the union of both tables, with a ``tier`` column identifying each row's source."""
        tiers = (("live", self.live()), ("archive", self.archive()))
        live, archive = (df.withColumn("tier", lit(name)) for name, df in tiers)
        return live.union(archive)
