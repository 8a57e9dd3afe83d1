"""Near-duplicate detection based on the Hamming distance between SimHash fingerprints.

Each fingerprint is split into 32 two-bit segments and embedded as the vector of their bit counts.
The Manhattan distance between two vectors is at most the Hamming distance between their
fingerprints, so a range join on the vectors finds every matching pair, and an exact comparison
removes the false positives.

The join uses grid partitioning. Vectors within distance ``r`` differ in at most ``r`` segments, so
they share a cell in at least one of ``r + 1`` grids over disjoint sets of segments. Oversized cells
are split recursively on their free segments until every cell is small enough or has at most ``r``
free segments. Fingerprints are deduplicated first, so exact duplicates never cause cell skew.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    explode,
    first,
    lit,
    lower,
    lpad,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from backtrail.llm.batches import (
    Batches,
    map_batches,
    text_udf,
    utf8_bytes,
    rebatch_by_group,
)
from backtrail.llm.components import connected_components, build_spanning_forest
from backtrail.llm.documents import join_results, document_key, keyed_texts
from backtrail.operators.skew import LookupTable
from backtrail.session import materialize

_HASH_SEED = 42
_SEGMENT_LOW_BIT_MASK = 0x5555555555555555


@dataclass(frozen=True)
class SimHashSettings:
    """Settings for SimHash near-duplicate detection.

    Cells with more than ``cell_size`` fingerprints are split. This threshold never affects results.
    """

    shingle_words: int = 3
    max_distance: int = 3
    cell_size: int = 1024

    def __post_init__(self) -> None:
        if (
            self.shingle_words < 1
            or self.cell_size < 1
            or not 0 <= self.max_distance < 32
        ):
            raise ValueError(
                f"sizes must be positive and the distance from 0 to 31: {self}"
            )


def find_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Return each row's ``doc_id``, hex ``fingerprint`` and ``component_id``.

    Text is split on whitespace, with A-Z lowercased. A text shorter than a shingle counts as one
    shingle. Texts without words have fingerprint zero and are matched like any other.

    ``component_id`` is the minimum id in the row's connected component. Rows with a null id are
    matched too, but ``component_id`` is null only if no member has an id.
    """
    return _assign_representatives(docs, settings).select(
        col("key.doc_id"),
        lower(lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"),
        col("leader.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame, settings: SimHashSettings = SimHashSettings()
) -> DataFrame:
    """Keep exactly one row with the minimum id from each :func:`find_near_duplicates` component.

    Ties are broken by the smallest text hash, and arbitrarily among duplicate rows.
    """
    duplicate_keys = materialize(
        _assign_representatives(docs, settings)
        .groupBy("key", (col("key") == col("leader")).alias("leads"))
        .count()
        .filter(~col("leads") | (col("count") > 1))
    )
    unique_docs = join_results(docs, duplicate_keys.select("key"), "left_anti")
    duplicate_representatives = duplicate_keys.filter("leads").select("key")
    if duplicate_representatives.isEmpty():
        return unique_docs
    duplicate_rows = join_results(docs, duplicate_representatives, "left_semi")
    deduplicated = duplicate_rows.groupBy(document_key()).agg(
        first(struct("*")).alias("row")
    )
    return unique_docs.union(deduplicated.select("row.*"))


def _assign_representatives(docs: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return each row's ``key``, ``fingerprint`` and component representative key (``leader``)."""
    fingerprint_batch = partial(_fingerprints, shingle_words=settings.shingle_words)
    fingerprint = text_udf(docs.sparkSession, fingerprint_batch, "long")("text")
    rows = materialize(
        keyed_texts(docs).select("key", fingerprint.alias("fingerprint"))
    )
    sort_key = struct(col("key.doc_id").isNull().alias("lacks_id"), "key")
    min_key = F.min(sort_key).alias("first")
    row_count = F.count("*").alias("rows")
    distinct_fingerprints = materialize(
        rows.groupBy("fingerprint").agg(min_key, row_count)
    )

    components = connected_components(
        link_fingerprints(distinct_fingerprints, settings)
    )
    duplicates = materialize(
        distinct_fingerprints.join(
            components.toDF("fingerprint", "component"), "fingerprint", "left"
        )
        .filter((col("rows") > 1) | col("component").isNotNull())
        .withColumn("component", coalesce("component", "fingerprint"))
    )
    component_keys = materialize(
        duplicates.groupBy("component").agg(F.min("first")["key"].alias("leader"))
    )
    representatives = (
        LookupTable(component_keys, ["component"])
        .join_to(duplicates)
        .select("fingerprint", "leader")
    )
    assigned = LookupTable(materialize(representatives), ["fingerprint"]).join_to(
        rows, "left"
    )
    return assigned.withColumn("leader", coalesce("leader", "key"))


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    majority_bits = np.zeros((len(texts), 64), bool)
    for row_bits, text in zip(majority_bits, utf8_bytes(texts)):
        words = text.lower().split()
        shifted = (
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
        shingles = map(b" ".join, zip(*shifted))
        hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(_HASH_SEED)), "<u8")
        bits = np.unpackbits(hashes.view(np.uint8)).reshape(-1, 64)
        row_bits[:] = bits.sum(axis=0, dtype=np.uint32) > len(hashes) // 2
    return np.packbits(majority_bits).view("<i8")


def link_fingerprints(
    distinct_fingerprints: DataFrame, settings: SimHashSettings
) -> DataFrame:
    """Return edges (``node, other``) that connect all fingerprints within ``max_distance``.

    Each task returns a spanning forest of its verified pairs, so it never emits more edges than rows.
    """
    cells = _assign_cells(distinct_fingerprints.select("fingerprint"), settings).select(
        xxhash64("free", "cell").alias("cell"), "counts", "fingerprint"
    )
    sorted_cells = cells.repartition("cell").sortWithinPartitions(
        "cell", bit_count("counts")
    )
    join_batches = partial(_join_within_cells, radius=settings.max_distance)
    return map_batches(sorted_cells, join_batches, "node long, other long")


def segment_counts(fingerprint: Column) -> Column:
    """Encode each segment's bit count in unary (00, 01 or 11) at the segment's bit position.

    Masking the result selects coordinates, and the Hamming distance between two results equals the
    Manhattan distance between their count vectors.
    """
    low = fingerprint.bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_SEGMENT_LOW_BIT_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _assign_cells(points: DataFrame, settings: SimHashSettings) -> DataFrame:
    """Return one row per point and assigned cell. ``free`` masks the segments ``cell`` does not fix."""
    num_grids = settings.max_distance + 1
    full_mask = lit(-1).cast("long")
    initial_masks = (
        points.sparkSession.range(1)
        .select(_refine_grids(full_mask, num_grids))
        .first()[0]
    )
    assignments = points.select(
        "fingerprint",
        segment_counts(col("fingerprint")).alias("counts"),
        lit(initial_masks).cast("array<long>").alias("finer"),
    )
    leaf_cells = []
    while True:
        rows = assignments.select(
            "fingerprint", "counts", explode("finer").alias("free")
        )
        rows = rows.withColumn("cell", col("counts").bitwiseAND(bitwise_not("free")))
        oversized_cells = (
            rows.groupBy("free", "cell")
            .count()
            .filter(
                (col("count") > settings.cell_size)
                & (bit_count("free") >= 2 * num_grids)
            )
            .select(
                "free", "cell", _refine_grids(col("free"), num_grids).alias("finer")
            )
        )
        lookup = LookupTable(materialize(oversized_cells), ["free", "cell"])
        if not lookup.row_count:
            return reduce(DataFrame.unionByName, leaf_cells, rows)
        assignments = materialize(lookup.join_to(rows, "left"))
        leaf_cells.append(assignments.filter(col("finer").isNull()).drop("finer"))


def _refine_grids(free_mask: Column, num_grids: int) -> Column:
    """Assign the free segments round-robin to ``num_grids`` grids and return each remaining free mask."""
    segments = lit([3 << shift for shift in range(0, 62, 2)] + [-1 << 62])
    free_segments = F.filter(
        segments, lambda segment: segment.bitwiseAND(free_mask) != 0
    )

    def clear_assigned_segments(grid: int) -> Column:
        assigned_segments = F.filter(
            free_segments, lambda _, index: index % num_grids == grid
        )
        return aggregate(
            assigned_segments, free_mask, lambda mask, segment: mask.bitwiseXOR(segment)
        )

    return array(*map(clear_assigned_segments, range(num_grids)))


def _join_within_cells(batches: Batches, radius: int) -> Iterator[dict]:
    """Yield a spanning forest of the fingerprint pairs that share a cell and are within ``radius``.

    Each cell is scanned in order of total bit count. The difference between two totals is a lower
    bound on the distance between their vectors, so the scan can stop early.
    """
    for batch in rebatch_by_group(batches, "cell"):
        cell, counts, fingerprint = (column.to_numpy() for column in batch.columns)
        counts = counts.view(np.uint64)
        bits = fingerprint.view(np.uint64)
        popcount = np.bitwise_count(counts)
        left, pairs = np.arange(len(cell)), []
        for offset in count(1):
            left = left[left + offset < len(cell)]
            in_range = popcount[left + offset] <= popcount[left] + radius
            left = left[in_range & (cell[left + offset] == cell[left])]
            candidates = left[
                np.bitwise_count(counts[left] ^ counts[left + offset]) <= radius
            ]
            matches = candidates[
                np.bitwise_count(bits[candidates] ^ bits[candidates + offset]) <= radius
            ]
            pairs.append(np.stack([matches, matches + offset]))
            if not len(left):
                break
        yield build_spanning_forest(fingerprint[np.hstack(pairs)])
