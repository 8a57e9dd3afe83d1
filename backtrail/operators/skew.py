"""Joins and other transformations that handle data skew.

A hot key's rows are split into *slices* that are processed by different tasks. Sampling only
determines the number of slices per key. Every row is processed, and no result depends on the
sample.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    floor,
    least,
    lit,
    min_by,
    octet_length,
    rand,
    sequence,
    spark_partition_id,
    struct,
)

from backtrail.operators.sieve import split_by_bloom_filter
from backtrail.session import (
    allows_broadcasts,
    broadcast_bytes,
    materialize,
    shuffle_partitions,
    slice_rows,
)

MAX_SLICES = 100_000
SAMPLES_PER_SLICE = 16
# Only split a key if it clearly exceeds the size of one slice.
HEAVY_KEY_SAMPLES = SAMPLES_PER_SLICE * 3 // 2


def sample_for_slicing(rows: DataFrame) -> DataFrame:
    """Return a uniform sample in which ``SAMPLES_PER_SLICE`` rows represent one slice of ``rows``.

    Sampled rows are assigned to a fixed number of random buckets and one row is kept per bucket,
    so the sample represents at most ``MAX_SLICES`` slices; larger tables get larger slices. This
    bounds the amount of hot-key data that is collected or broadcast.
    """
    fraction = min(1.0, SAMPLES_PER_SLICE / slice_rows(rows.sparkSession))
    sampled = rows.sample(fraction, seed=1).select(
        struct("*").alias("row"),
        floor(rand(2_000_003) * (MAX_SLICES * SAMPLES_PER_SLICE)).alias("place"),
        rand(4_000_037).alias("ticket"),
    )
    return (
        sampled.groupBy("place")
        .agg(min_by("row", "ticket").alias("row"))
        .select("row.*")
    )


def estimate_table_size(table: DataFrame) -> tuple[int, int]:
    """Return the row count and a deliberately high estimate of the in-memory size in bytes.

    Each row is estimated as the length of its string representation plus 8 bytes per column.
    """
    row_bytes = octet_length(struct("*").cast("string")) + 8 * len(table.columns)
    row_count, size_bytes = table.agg(count("*"), F.sum(row_bytes)).first()
    return row_count, size_bytes or 0


class LookupTable:
    """A lookup table with few rows per key, for joining to potentially skewed tables.

    Its size is computed once up front, so it should be stored or materialised. A small table is
    broadcast, which avoids shuffling the large side. Otherwise both sides are shuffled, and each
    hot key is salted in proportion to its row count. The salt is derived from the input partition
    ID: unlike a row hash it spreads duplicate rows, and unlike a random number it is stable across
    task retries.
    """

    def __init__(self, table: DataFrame, on: Sequence[str] = ("user_id",)) -> None:
        self.table = table
        self.on = list(on)
        self.row_count, size_bytes = estimate_table_size(table)
        spark = table.sparkSession
        self.is_broadcast = size_bytes < broadcast_bytes(spark) and allows_broadcasts(
            spark
        )
        self._fits_by_partition = size_bytes < broadcast_bytes(
            spark
        ) * shuffle_partitions(spark)

    def join_to(
        self, rows: DataFrame, how: str = "inner", *, few_match: bool = False
    ) -> DataFrame:
        """Join ``rows`` with the lookup table; ``how`` is inner, left, left_semi or left_anti.

        With ``few_match``, a Bloom filter removes most unmatched rows before any shuffle. Join
        types that keep unmatched rows scan them a second time instead of shuffling them.
        """
        if self.is_broadcast:
            return rows.join(broadcast(self.table), self.on, how)
        if few_match:
            join_keys = self.table.select(*self.on)
            candidates, unmatched = split_by_bloom_filter(
                rows, self.on, join_keys, self.row_count
            )
            joined = self.join_to(candidates, how)
            if how in ("inner", "left_semi"):
                return joined
            return joined.unionByName(unmatched, allowMissingColumns=True)
        hot_keys = self._heavy_keys(rows)
        salt = spark_partition_id() % coalesce("slices", lit(1))
        salted = rows.join(broadcast(hot_keys), self.on, "left").select(
            *rows.columns, salt.alias("slice_no")
        )
        return self.join_to_slices(salted, hot_keys, how).drop("slice_no")

    def join_to_slices(
        self, rows: DataFrame, hot_keys: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join to rows salted with ``slice_no``, given the number of ``slices`` per hot key."""
        if self.is_broadcast:
            return rows.join(broadcast(self.table), self.on, how)
        salt_values = sequence(lit(0), coalesce("slices", lit(1)) - 1)
        replicated = self.table.join(broadcast(hot_keys), self.on, "left").select(
            *self.table.columns, explode(salt_values).alias("slice_no")
        )
        # A shuffle hash join avoids sorting the large side, but cannot spill to disk.
        strategy = "shuffle_hash" if self._fits_by_partition else "merge"
        return rows.join(replicated.hint(strategy), [*self.on, "slice_no"], how)

    def _heavy_keys(self, rows: DataFrame) -> DataFrame:
        """Return the hot keys (fewer than ``MAX_SLICES``) and their slice counts.

        The result is materialised so that both sides of the join see the same values.
        """
        sample_count = col("count")
        return materialize(
            sample_for_slicing(rows.select(*self.on))
            .groupBy(*self.on)
            .count()
            .filter(sample_count > HEAVY_KEY_SAMPLES)
            .select(
                *self.on,
                ceil(sample_count / SAMPLES_PER_SLICE).cast("int").alias("slices"),
            )
        )


def repeat_rows(rows: DataFrame, num_copies: Column) -> DataFrame:
    """Repeat each row ``num_copies`` times, spreading large expansions across tasks."""
    chunk_size = slice_rows(rows.sparkSession)
    chunks = rows.filter(num_copies > 0).withColumn(
        "run_start", explode(sequence(lit(0), num_copies - 1, lit(chunk_size)))
    )
    chunk_end = least(col("run_start") + chunk_size, num_copies) - 1
    return (
        chunks.repartition(*chunks.columns)
        .withColumn("copy_no", explode(sequence("run_start", chunk_end)))
        .select(*rows.columns)
    )


def deduplicate_within_batches(rows: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch, for use before a shuffle that has no partial aggregation."""

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.table(batch).group_by(batch.schema.names, use_threads=False)
            yield from grouped.aggregate([]).to_batches()

    return rows.mapInArrow(deduplicate, rows.schema)
