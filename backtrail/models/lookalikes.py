"""Match each renewing user to a similar churned user by approximate nearest neighbour search.

Churned users' unit vectors are partitioned into cells by nearest pivot, and each cell is split into
small blocks. Each renewing user first probes one block of their own cell, which usually yields a
match within the tolerance of the best possible. The remaining users probe progressively more
blocks, only in cells that the triangle inequality cannot prune. The tolerance is therefore
guaranteed for every user.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    min_by,
    pandas_udf,
    pmod,
    sequence,
    sqrt,
    struct,
    xxhash64,
)
from pyspark.sql.types import DoubleType, StructField, StructType

from backtrail.functions.vectors import divide_vector, dot
from backtrail.operators.lookback import Lookback
from backtrail.operators.mixes import type_vectors
from backtrail.params import CHURN, RENEW
from backtrail.session import materialize, shuffle_partitions

MAX_CELLS = 4096

_WIDENING_FACTOR = 16
_MAX_MATRIX_CELLS = 1_000_000
_ROUNDING_TOLERANCE = 1e-7


def find_lookalikes(
    lookback: Lookback,
    types: list[str],
    tolerance: float = 0.02,
    block_rows: int = 2000,
) -> DataFrame:
    """Return a ``churned_user_id`` and cosine ``similarity`` for each renewing user.

    The similarity is at most ``tolerance`` below that of the exact nearest neighbour.
    """
    counts = col("counts")
    users = materialize(
        type_vectors(lookback, types)
        .withColumn("length", sqrt(dot(counts, counts)))
        .select(
            "user_id", "cohort", divide_vector(counts, col("length")).alias("vector")
        )
    )
    renewed, churned = (users.where(col("cohort") == name) for name in (RENEW, CHURN))
    matches = nearest_neighbours(renewed, churned, tolerance, block_rows)
    return matches.withColumnRenamed("match_id", "churned_user_id")


def nearest_neighbours(
    queries: DataFrame, candidates: DataFrame, tolerance: float, block_rows: int
) -> DataFrame:
    """Return ``user_id, match_id, similarity`` for each query's approximate nearest candidate.

    Both inputs must have a ``user_id`` and a unit-length ``vector``.
    """
    candidates = materialize(
        candidates.groupBy("vector").agg(F.min("user_id").alias("match_id"))
    )
    num_candidates = candidates.count()
    if num_candidates == 0:
        empty_df = queries.where(lit(False))
        return empty_df.select(
            "user_id", col("user_id").alias("match_id"), lit(0.0).alias("similarity")
        )

    index = _CellIndex(
        candidates, min(MAX_CELLS, math.isqrt(num_candidates)), block_rows
    )
    initial_probes = queries.select(
        "user_id", "vector", index.cell_of("vector")["cell"].alias("cell")
    )
    matches = materialize(index.search(initial_probes, range(1)))

    is_pending = col("similarity") < 1 - tolerance
    resolved = matches.where(~is_pending)
    pending = matches.where(is_pending)
    blocks = range(1)
    while blocks.start < index.most_blocks and not pending.isEmpty():
        cells = index.promising_cells("vector", col("similarity") + tolerance)
        probes = pending.select("user_id", "vector", explode(cells).alias("cell"))
        matches = materialize(
            pending.unionByName(index.search(probes, blocks))
            .groupBy("user_id")
            .agg(F.max(struct("similarity", "match_id", "vector")).alias("best"))
            .select("user_id", "best.*")
        )
        resolved = resolved.unionByName(matches.where(~is_pending))
        pending = matches.where(is_pending)
        blocks = range(blocks.stop, blocks.stop * _WIDENING_FACTOR)
    return resolved.unionByName(pending).select("user_id", "match_id", "similarity")


class _CellIndex:
    """Index of candidate vectors, partitioned by nearest pivot.

    Only the pivots and one row per cell are collected to the driver.
    """

    def __init__(self, candidates: DataFrame, num_cells: int, block_rows: int) -> None:
        id_hash = xxhash64("match_id")
        sample = candidates.groupBy(pmod(id_hash, lit(num_cells))).agg(
            min_by("vector", id_hash)
        )
        self._pivots = np.array([vector for _, vector in sorted(sample.collect())])
        self._block_rows = block_rows

        assignments = materialize(
            candidates.withColumn("home", self.cell_of("vector"))
            .select("*", "home.*")
            .drop("home")
        )
        self._cells = materialize(
            assignments.groupBy("cell").agg(
                ceil(count("*") / block_rows).alias("blocks"),
                F.max("radius").alias("radius"),
            )
        )
        self._radii = np.zeros(len(self._pivots))
        self.most_blocks = 0
        for cell, num_blocks, radius in self._cells.collect():
            self._radii[cell], self.most_blocks = radius, max(
                num_blocks, self.most_blocks
            )
        self._offered = assignments.join(broadcast(self._cells), "cell").select(
            "cell",
            pmod(F.hash("match_id"), "blocks").alias("block"),
            "match_id",
            col("vector").alias("offer"),
        )

    def cell_of(self, vector_col: str) -> Column:
        """Return a struct of the nearest pivot (``cell``) and the distance to it (``radius``)."""
        pivots = self._pivots

        @pandas_udf("cell bigint, radius double")
        def find_nearest_pivot(vectors: pd.Series) -> pd.DataFrame:
            cosines = np.stack(vectors) @ pivots.T
            radius = np.sqrt((2 - 2 * cosines.max(axis=1)).clip(min=0))
            return pd.DataFrame({"cell": cosines.argmax(axis=1), "radius": radius})

        return find_nearest_pivot(vector_col)

    def promising_cells(self, vector_col: str, threshold: Column) -> Column:
        """Return the cells that may contain a match with cosine similarity above ``threshold``."""
        pivots, radii = self._pivots, self._radii

        def to_distance(cosines: np.ndarray) -> np.ndarray:
            return np.sqrt((2 - 2 * cosines).clip(min=0))

        def prune_cells(points: np.ndarray, thresholds: np.ndarray) -> pa.Array:
            max_dist = to_distance(thresholds)[:, None] + _ROUNDING_TOLERANCE
            cosines = points @ pivots.T
            in_range = to_distance(cosines) - radii <= max_dist
            # Each cell lies beyond the hyperplane midway between its pivot and the query's pivot.
            pivot_dist = (
                to_distance(pivots[cosines.argmax(axis=1)] @ pivots.T)
                + _ROUNDING_TOLERANCE
            )
            mask = in_range & (
                cosines.max(axis=1, keepdims=True) - cosines <= max_dist * pivot_dist
            )
            offsets = np.append(0, mask.sum(axis=1).cumsum()).astype(np.int32)
            return pa.ListArray.from_arrays(offsets, mask.nonzero()[1])

        @arrow_udf("array<bigint>")
        def find_candidate_cells(vectors: pa.Array, thresholds: pa.Array) -> pa.Array:
            points = vectors.flatten().to_numpy().reshape(len(vectors), -1)
            num_chunks = math.ceil(len(points) * len(pivots) / _MAX_MATRIX_CELLS)
            chunks = (
                np.array_split(arr, num_chunks)
                for arr in (points, thresholds.to_numpy())
            )
            return pa.concat_arrays(list(map(prune_cells, *chunks)))

        return find_candidate_cells(vector_col, threshold)

    def search(self, probes: DataFrame, blocks: range) -> DataFrame:
        """Return each probe's best match in each of the given blocks of its ``cell``.

        Probes in skewed cells are sharded, so each cogroup holds at most about one block of rows
        from each side.
        """

        def find_best_matches(queries: pa.Table, candidates: pa.Table) -> pa.Table:
            if queries.num_rows == 0 or candidates.num_rows == 0:
                queries = queries.slice(0, 0)
                best_idx = np.zeros(0, int)
                similarity = np.zeros(0)
            else:
                left = queries["vector"].to_numpy()
                right = candidates["offer"].to_numpy()
                cosines = np.stack(left) @ np.stack(right).T
                best_idx = cosines.argmax(axis=1)
                similarity = cosines.max(axis=1).clip(max=1)
            return pa.table(
                {
                    "user_id": queries["user_id"],
                    "vector": queries["vector"],
                    "match_id": candidates["match_id"].take(best_idx),
                    "similarity": similarity,
                }
            )

        probes = materialize(probes)
        shard_count = ceil(count("*") / self._block_rows).alias("shards")
        cell_stats = broadcast(
            probes.groupBy("cell").agg(shard_count).join(self._cells, "cell")
        )
        last_block = least("blocks", lit(blocks.stop)) - 1
        queries = (
            probes.join(cell_stats, "cell")
            .where(col("blocks") > blocks.start)
            .withColumn("block", explode(sequence(lit(blocks.start), last_block)))
            .withColumn("shard", pmod(xxhash64("user_id"), "shards"))
        )
        candidates = (
            self._offered.where(col("block").between(blocks.start, blocks.stop - 1))
            .join(cell_stats, "cell")
            .withColumn("shard", explode(sequence(lit(0), col("shards") - 1)))
        )
        id_type = probes.schema["user_id"].dataType
        schema = StructType(
            [
                StructField("user_id", id_type),
                probes.schema["vector"],
                StructField("match_id", id_type),
                StructField("similarity", DoubleType()),
            ]
        )
        keys = ["cell", "block", "shard"]
        num_partitions = shuffle_partitions(probes.sparkSession)
        left = queries.select(*keys, "user_id", "vector").repartition(
            num_partitions, *keys
        )
        right = candidates.select(*keys, "match_id", "offer").repartition(
            num_partitions, *keys
        )
        return (
            left.groupBy(*keys)
            .cogroup(right.groupBy(*keys))
            .applyInArrow(find_best_matches, schema)
        )
