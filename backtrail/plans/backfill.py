"""Point-in-time snapshots of the results as of the end of each month."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable
from dataclasses import asdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, trunc, unix_millis, year
from pyspark.sql.types import DataType

from backtrail.functions.time import utc_date
from backtrail.operators.versions import counts_by_version
from backtrail.params import DEFAULT_PARAMS, LookbackParams
from backtrail.sinks.files import pin_settings, working_folder, write_table
from backtrail.sinks.parts import UpsertTable
from backtrail.sources.tables import usable_events

_SNAPSHOT_SCHEMA = (
    "snapshot_month date, user_id string, event_type string, cohort string, cnt bigint,"
    " weight double"
)


def _received_month() -> Column:
    return trunc(utc_date(unix_millis("received_at")), "month")


class MonthlySnapshots:
    """Snapshots partitioned by UTC month of receipt, each built from rows received by month end.

    A month is *closed* once it has been built from a feed that extends past the end of that month.
    Until then its snapshot is provisional, and every backfill rebuilds it.
    """

    def __init__(
        self, spark: SparkSession, path: str, params: LookbackParams = DEFAULT_PARAMS
    ) -> None:
        self.params = params
        year_month = 100 * year("snapshot_month") + F.month("snapshot_month")
        self._table = UpsertTable(
            spark, path, ["snapshot_month"], year_month, max_layers=1
        )

    def backfill(self, feed: DataFrame, months_per_pass: int = 12) -> list[dt.date]:
        """Build missing or provisional snapshots, oldest first, and return the months built."""
        months = sorted(
            month for (month,) in feed.select(_received_month()).distinct().collect()
        )
        closed_by_month = self._table.notes()
        pending_months = [
            month for month in months if not closed_by_month.get(str(month))
        ]
        for start in range(0, len(pending_months), months_per_pass):
            self._build(
                feed, pending_months[start : start + months_per_pass], months[-1]
            )
        return pending_months

    def rebuild(self, feed: DataFrame, months: Iterable[dt.date]) -> None:
        """Overwrite the snapshots for the given months only."""
        if months := sorted({month.replace(day=1) for month in months}):
            self._build(
                feed,
                months,
                feed.agg(F.max(_received_month())).first()[0] or dt.date.min,
            )

    def _build(
        self, feed: DataFrame, months: list[dt.date], open_month: dt.date
    ) -> None:
        """Compute the snapshots in one pass over the feed, then commit each month separately."""
        spark = feed.sparkSession
        pin_settings(spark, self._table.path, asdict(self.params))
        next_month = (months[-1] + dt.timedelta(days=31)).replace(day=1)
        cutoff = dt.datetime.combine(next_month, dt.time(), dt.timezone.utc)
        events = usable_events(
            feed.filter(col("received_at") < cutoff),
            keep=[_received_month().alias("known_from")],
        )
        counts = counts_by_version(events, months, self.params)
        counts = counts.withColumnRenamed("version", "snapshot_month").to(
            DataType.fromDDL(_SNAPSHOT_SCHEMA)
        )
        with working_folder(spark, "months") as staging_dir:
            snapshots = write_table(
                counts, staging_dir, partition_by=("snapshot_month",)
            )
            for month in months:
                self._table.upsert(
                    snapshots.filter(col("snapshot_month") == month),
                    (self._table.last_batch() or 0) + 1,
                    cleared=spark.range(1).select(lit(month).alias("snapshot_month")),
                    **{str(month): month < open_month},
                )

    def read(self) -> DataFrame:
        """Read all snapshots, or return an empty DataFrame if none have been built."""
        if self._table.last_batch() is None:
            return self._table.spark.createDataFrame([], _SNAPSHOT_SCHEMA)
        return self._table.read()
