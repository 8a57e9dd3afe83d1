"""Persistent event history, deduplicated by event ID."""

from __future__ import annotations

from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, struct

from backtrail.functions.series import count_at_or_below
from backtrail.operators.sieve import split_by_bloom_filter
from backtrail.operators.skew import LookupTable
from backtrail.session import materialize
from backtrail.sinks.parts import UpsertTable
from backtrail.sources.tables import require_columns

FEED_COLUMNS = ("event_id", "user_id", "ts", "event_type", "extra", "received_at")

# For each event ID, keep the row that sorts last by these columns; nulls sort first.
_DEDUP_ORDER_COLUMNS = ("received_at", "ts", "user_id", "event_type", "extra")


def get_latest_records(feed: DataFrame) -> DataFrame:
    """Return the latest record for each ``event_id``.

    IDs are counted first so that only potential duplicates are shuffled. This scans ``feed`` more
    than once, so it should be stored or materialised.
    """
    require_columns(feed, FEED_COLUMNS)
    id_counts = feed.groupBy("event_id").count()
    duplicate_ids = materialize(id_counts.filter(col("count") > 1).select("event_id"))
    df = feed.select(*FEED_COLUMNS)
    candidates, unique = split_by_bloom_filter(
        df, ["event_id"], duplicate_ids, duplicate_ids.count()
    )
    return (
        candidates.groupBy("event_id")
        .agg(F.max(struct(*_DEDUP_ORDER_COLUMNS)).alias("winner"))
        .select("event_id", "winner.*")
        .select(*FEED_COLUMNS)
        .unionByName(unique)
    )


class EventStore:
    """An event table that deduplicates redelivered events and upserts corrections.

    Merges are idempotent and order-independent: the contents depend only on the set of rows merged.
    Rows are range-partitioned by ID, with about ``range_rows`` rows per range as long as IDs
    increase over time. A merge reads and compacts only the ranges that cover its batch's IDs.
    """

    def __init__(
        self, spark: SparkSession, path: str, range_rows: int = 100_000_000
    ) -> None:
        self._table = UpsertTable(spark, path, key=["event_id"], order=["event_id"])
        self._range_rows = range_rows

    def merge(self, batch: DataFrame) -> None:
        """Upsert a batch, writing only the rows that are new or supersede a stored row.

        The batch is scanned more than once, so it must not change during the merge. The first batch
        needs no comparison with existing rows, so it is written without being materialised.
        """
        changes = get_latest_records(batch)
        last_batch = self._table.last_batch()
        if last_batch is not None:
            changes = materialize(changes)
        ranges = _IdRanges(**self._table.notes()).extended(changes, self._range_rows)
        self._table.segment = ranges.number()
        if last_batch is None:
            self._table.upsert(changes, 0, **asdict(ranges))
            return
        changes = materialize(self._outranking(changes))
        if not changes.isEmpty():
            self._table.upsert(changes, last_batch + 1, **asdict(ranges))

    def _outranking(self, incoming: DataFrame) -> DataFrame:
        affected_ranges = {
            i for (i,) in incoming.select(self._table.segment).distinct().collect()
        }
        incoming_ids = LookupTable(incoming.select("event_id"), on=["event_id"])
        candidates = self._table.read(lambda i: i in affected_ranges)
        existing = incoming_ids.join_to(candidates, "left_semi", few_match=True)
        sort_key = struct(*_DEDUP_ORDER_COLUMNS)
        return (
            incoming.join(
                existing.select("event_id", sort_key.alias("stored")),
                "event_id",
                "left",
            )
            .filter(col("stored").isNull() | (sort_key > col("stored")))
            .select(*FEED_COLUMNS)
        )

    def read(self) -> DataFrame:
        return self._table.read()


@dataclass(frozen=True)
class _IdRanges:
    """Range partition metadata: start IDs, the maximum stored ID and the last range's row count."""

    starts: list[int] = field(default_factory=list)
    last_id: int = -(2**63)
    open_rows: int = 0

    def number(self) -> Column:
        starts = lit(self.starts).cast("array<bigint>")
        return count_at_or_below(starts, len(self.starts), col("event_id"))

    def extended(self, rows: DataFrame, range_rows: int) -> _IdRanges:
        """Return the ranges extended to cover ``rows``.

        New ranges start above the maximum stored ID, so existing rows never change range.
        """
        new_rows = rows.filter(col("event_id") > self.last_id)
        row_count, max_id = new_rows.agg(count("*"), F.max("event_id")).first()
        if row_count == 0:
            return self
        n_full, open_rows = divmod(self.open_rows + row_count, range_rows)
        probs = [
            (i * range_rows - self.open_rows) / row_count for i in range(1, n_full + 1)
        ]
        bounds = map(
            int,
            new_rows.approxQuantile("event_id", probs, 0.1 / n_full) if n_full else [],
        )
        starts = sorted(
            {bound + 1 for bound in bounds if self.last_id <= bound < 2**63 - 1}
        )
        return _IdRanges(sorted({*self.starts, *starts}), max_id, open_rows)
