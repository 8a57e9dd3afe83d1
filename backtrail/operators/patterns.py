"""Frequent itemset and sequential pattern mining on the events before each kind of decision."""

from __future__ import annotations

import math
from collections.abc import Callable
from fractions import Fraction

import pandas as pd
from pyspark.ml.fpm import FPGrowth, PrefixSpan
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count_distinct,
    flatten,
    lit,
    pandas_udf,
    size,
    sort_array,
    struct,
    transform,
)

from backtrail.functions.time import floor_divide
from backtrail.operators.lookback import Lookback, has_event_type
from backtrail.operators.ordering import EVENT_ORDER, SlicedHistories, place
from backtrail.operators.skew import LookupTable
from backtrail.session import materialize, shuffle_partitions

_PIECES_PER_MERGE = 64


def mine_frequent_itemsets(
    lookback: Lookback, min_support: float = 0.02, min_users: int = 3
) -> DataFrame:
    """Mine frequent itemsets of counted event types per cohort, excluding decisions."""
    baskets = (
        lookback.tally()
        .where(~has_event_type(lookback.params.inflection_types))
        .groupBy("user_id", "cohort")
        .agg(collect_list("event_type").alias("types"))
    )

    def run_fp_growth(cohort_df: DataFrame, support: float) -> DataFrame:
        model = FPGrowth(itemsCol="types", minSupport=support).fit(cohort_df)
        return model.freqItemsets.select(sort_array("items").alias("found"), "freq")

    min_counts = _min_support_by_cohort(lookback, min_support, min_users)
    return _mine_patterns_by_cohort(
        lookback, baskets, min_counts, run_fp_growth
    ).withColumnRenamed("found", "event_types")


def mine_frequent_sequences(
    lookback: Lookback,
    min_support: float = 0.05,
    min_users: int = 3,
    max_length: int = 4,
    piece_rows: int = 10_000,
) -> DataFrame:
    """Mine frequent sequential patterns of two or more counted event types per cohort.

    Histories with more than ``piece_rows`` rows are compacted in chunks instead of being collected
    in full; see :func:`short_sequences`.
    """
    min_counts = _min_support_by_cohort(lookback, min_support, min_users)
    counted_events = lookback.activity(lookback.params.horizon_ms)
    rows = materialize(counted_events.select("user_id", "cohort", *EVENT_ORDER))
    heavy_users = materialize(
        rows.groupBy("user_id").count().where(col("count") > piece_rows)
    )
    heavy_user_lookup = LookupTable(heavy_users)
    sequences = (
        heavy_user_lookup.join_to(rows, "left_anti")
        .groupBy("user_id", "cohort")
        .agg(_collect_ordered_types().alias("types"))
    )
    if heavy_user_lookup.row_count:
        frequent_types = (
            rows.groupBy("event_type")
            .agg(count_distinct("user_id").alias("users"))
            .where(col("users") >= min(min_counts.values()))
        )
        heavy_rows = heavy_user_lookup.join_to(rows, "left_semi", few_match=True)
        heavy_rows = LookupTable(
            materialize(frequent_types), on=["event_type"]
        ).join_to(heavy_rows, "left_semi")
        max_user_rows = heavy_users.agg(F.max("count")).first()[0]
        sequences = sequences.unionByName(
            short_sequences(heavy_rows, max_length, piece_rows, max_user_rows)
        )

    def run_prefix_span(cohort_df: DataFrame, support: float) -> DataFrame:
        sequence_df = cohort_df.select(
            transform("types", lambda name: array(name)).alias("sequence")
        )
        miner = PrefixSpan(minSupport=support, maxPatternLength=max_length)
        return (
            miner.findFrequentSequentialPatterns(sequence_df)
            .select(flatten("sequence").alias("found"), "freq")
            .where(size("found") >= 2)
        )

    return _mine_patterns_by_cohort(
        lookback, sequences, min_counts, run_prefix_span
    ).withColumnRenamed("found", "pattern")


def short_sequences(
    rows: DataFrame, max_length: int, piece_rows: int, longest: int
) -> DataFrame:
    """Compact each user's sequence of ``types``, preserving all subsequences up to ``max_length``.

    A row is kept only if it completes the first occurrence of such a subsequence. Dropping the
    other rows preserves all patterns, even across chunks (Simon's congruence), and for a given
    ``max_length`` the resulting length bound depends only on the number of types. Chunks are
    compacted, concatenated and compacted again.
    """

    def compact_sequence(types: list[str]) -> list[str]:
        # Per type, the length of the shortest unseen pattern that its next row would complete.
        min_unseen_length: dict[str, int] = {}
        compacted = []
        for event_type in types:
            length = min_unseen_length.get(event_type, 1)
            if length <= max_length:
                compacted.append(event_type)
                min_unseen_length = {
                    other: min(n, length + 1) for other, n in min_unseen_length.items()
                }
                min_unseen_length[event_type] = length + 1
        return compacted

    @pandas_udf("array<string>")
    def compact_sequence_udf(sequences: pd.Series) -> pd.Series:
        return sequences.map(compact_sequence)

    chunks = (
        SlicedHistories.of(rows)
        .scan(place=place())
        .groupBy(
            "user_id",
            "cohort",
            floor_divide(col("place") - 1, piece_rows).alias("piece"),
        )
        .agg(_collect_ordered_types().alias("types"))
        .withColumn("types", compact_sequence_udf("types"))
    )
    while piece_rows < longest:
        piece_rows *= _PIECES_PER_MERGE
        merged_types = flatten(
            sort_array(collect_list(struct("piece", "types")))["types"]
        )
        merged_chunk_id = floor_divide(col("piece"), _PIECES_PER_MERGE).alias("piece")
        chunks = (
            chunks.groupBy("user_id", "cohort", merged_chunk_id)
            .agg(merged_types.alias("types"))
            .withColumn("types", compact_sequence_udf("types"))
        )
    return chunks.drop("piece")


def _collect_ordered_types() -> Column:
    return sort_array(collect_list(struct(*EVENT_ORDER)))["event_type"]


def _min_support_by_cohort(
    lookback: Lookback, min_support: float, min_users: int
) -> dict[str, int]:
    """Return each cohort's minimum support as a user count.

    ``min_support`` is treated as an exact decimal, so 7% of 100 users is 7, not 8.
    """
    return {
        cohort: max(min_users, 1, math.ceil(Fraction(str(min_support)) * user_count))
        for cohort, user_count in lookback.cohort_users.items()
    }


def _mine_patterns_by_cohort(
    lookback: Lookback,
    user_df: DataFrame,
    min_counts: dict[str, int],
    run_miner: Callable[[DataFrame, float], DataFrame],
) -> DataFrame:
    """Run a miner on each cohort, passing the minimum support as a fraction of its input rows."""
    spark = user_df.sparkSession
    user_df = materialize(user_df.repartition(shuffle_partitions(spark), "user_id"))
    results = spark.range(0).select(
        lit("").alias("cohort"),
        array().cast("array<string>").alias("found"),
        col("id").alias("freq"),
    )
    for cohort, user_count in user_df.groupBy("cohort").count().collect():
        if user_count >= min_counts[cohort]:
            cohort_df = user_df.where(col("cohort") == cohort)
            patterns = run_miner(cohort_df, (min_counts[cohort] - 0.5) / user_count)
            results = results.unionByName(patterns.withColumn("cohort", lit(cohort)))
    return results.withColumnRenamed("freq", "users").withColumn(
        "support", col("users") / lookback.cohort_size()
    )
