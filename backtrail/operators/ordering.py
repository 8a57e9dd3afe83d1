"""Skew-resistant window functions that avoid processing a user's whole history in one task.

A long history is range-partitioned into slices at sampled split points. Windows run within each
slice in parallel. A second window, over one summary row per slice, computes the carry-over that
each slice needs from the others. Every row is shuffled once.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    broadcast,
    coalesce,
    col,
    collect_list,
    desc,
    get,
    lit,
    max_by,
    min_by,
    monotonically_increasing_id,
    size,
    sort_array,
    struct,
    when,
)

from backtrail.operators.skew import (
    HEAVY_KEY_SAMPLES,
    SAMPLES_PER_SLICE,
    LookupTable,
    sample_for_slicing,
)
from backtrail.session import materialize

EVENT_ORDER = ("time_ms", "event_id", "event_type")


class SliceBoundaries(NamedTuple):
    """Aggregates that return the first and last non-null value of a slice, in scan order."""

    first: Callable[[Column], Column]
    last: Callable[[Column], Column]


@dataclass(frozen=True)
class SlicedWindowFunction:
    """A window function that can be computed slice by slice.

    Attributes:
        inside: computes the local result, using only the row's own slice.
        summary: aggregates one slice.
        carry: computes a slice's carry-over from a window over the user's slice summaries.
        combine: merges ``inside`` and ``carry`` into the final result; ``carry`` may be null.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Callable[[SliceBoundaries], Column]
    carry: Callable[[Column, WindowSpec], Column]
    combine: Callable[[Column, Column], Column]


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)


def running_sum(value: Column) -> SlicedWindowFunction:
    """Sum ``value``, which must not be null, up to and including the current row."""
    return SlicedWindowFunction(
        inside=lambda window: F.sum(value).over(_cumulative_frame(window)),
        summary=lambda boundaries: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_preceding_frame(window)),
        combine=lambda local, carry: local + coalesce(carry, lit(0)),
    )


def place() -> SlicedWindowFunction:
    """Return the 1-based row number. Unlike ``row_number``, it is not limited to 32 bits."""
    return running_sum(lit(1))


def total(value: Column) -> SlicedWindowFunction:
    """Sum ``value`` over the user's whole history."""
    return SlicedWindowFunction(
        inside=lambda window: F.sum(value).over(_unbounded_frame(window)),
        summary=lambda boundaries: F.sum(value),
        carry=lambda summary, window: F.sum(summary).over(_unbounded_frame(window)),
        combine=lambda local, carry: coalesce(carry, local),
    )


def last_non_null(value: Column) -> SlicedWindowFunction:
    """Return the last non-null ``value`` in scan order, up to and including the current row."""
    return SlicedWindowFunction(
        inside=lambda window: F.last(value, ignorenulls=True).over(
            _cumulative_frame(window)
        ),
        summary=lambda boundaries: boundaries.last(value),
        carry=lambda summary, window: F.last(summary, ignorenulls=True).over(
            _preceding_frame(window)
        ),
        combine=coalesce,
    )


def lag(value: Column) -> SlicedWindowFunction:
    """Return the previous row's ``value``, which must not be null."""
    return SlicedWindowFunction(
        inside=lambda window: F.lag(value).over(window),
        summary=lambda boundaries: boundaries.last(value),
        carry=lambda summary, window: F.lag(summary).over(window),
        combine=coalesce,
    )


def lead(value: Column) -> SlicedWindowFunction:
    """Return the next row's ``value``, which must not be null."""
    return SlicedWindowFunction(
        inside=lambda window: F.lead(value).over(window),
        summary=lambda boundaries: boundaries.first(value),
        carry=lambda summary, window: F.lead(summary).over(window),
        combine=coalesce,
    )


@dataclass(frozen=True)
class SlicedHistories:
    """User histories split into slices for :meth:`scan`. Create instances with :meth:`of`.

    Attributes:
        rows: the rows, each with a ``slice_no`` that is non-decreasing in its user's ``order``.
        order: the sort columns, starting with a time column.
        is_cut: whether any user has more than one slice.
        slice_counts: ``user_id`` and ``slices`` of those users; fewer than ``MAX_SLICES`` rows.
    """

    rows: DataFrame
    order: Sequence[str]
    is_cut: bool
    slice_counts: DataFrame

    @classmethod
    def of(
        cls,
        rows: DataFrame,
        order: Sequence[str] = EVENT_ORDER,
        spread_like: DataFrame | None = None,
    ) -> SlicedHistories:
        """Split long histories by time, or by the full sort key if one timestamp overflows a slice.

        Args:
            rows: must be deterministic across reads. A user's rows that tie in ``order`` must be
                interchangeable.
            order: the sort columns, starting with a time column.
            spread_like: a table to sample the split points from, with a similar distribution of
                users and times but cheaper to read than ``rows``.
        """
        key = col(order[0])
        splits = _compute_split_points(
            rows if spread_like is None else spread_like, key
        )
        if pc.any(splits["has_equal_cuts"]).as_py():
            users_with_ties = splits.filter(splits["has_equal_cuts"]).select(
                ["user_id"]
            )
            rows = _number_copies(
                rows, rows.sparkSession.createDataFrame(users_with_ties)
            )
            order = [*order, "copy_no"]
            key = struct(*order)
            splits = _compute_split_points(rows, key)

        splits_df = rows.sparkSession.createDataFrame(
            splits.select(["user_id", "cuts"])
        )
        max_splits = pc.max(pc.list_value_length(splits["cuts"])).as_py() or 0
        return cls(
            rows=_with_slice_no(rows, key, splits_df, max_splits),
            order=order,
            is_cut=max_splits > 0,
            slice_counts=splits_df.select(
                "user_id", (size("cuts") + 1).alias("slices")
            ),
        )

    def join(self, user_lookup: LookupTable) -> SlicedHistories:
        """Join a per-user lookup table. If the join requires a shuffle, the scan reuses it."""
        return replace(
            self, rows=user_lookup.join_to_slices(self.rows, self.slice_counts)
        )

    def transform(self, func: Callable[[DataFrame], DataFrame]) -> SlicedHistories:
        """Apply ``func`` to filter the rows or add columns."""
        return replace(self, rows=func(self.rows))

    def scan(
        self, *, newest_first: bool = False, **window_funcs: SlicedWindowFunction
    ) -> DataFrame:
        """Add one column per window function, computed over each user's history."""
        direction = desc if newest_first else asc
        slice_window = Window.partitionBy("user_id", "slice_no").orderBy(
            *map(direction, self.order)
        )
        result = self.rows.withColumns(
            {name: func.inside(slice_window) for name, func in window_funcs.items()}
        )
        if self.is_cut:
            carries = broadcast(self._carries(window_funcs, newest_first))
            result = result.join(carries, ["user_id", "slice_no"], "left").withColumns(
                {
                    name: func.combine(col(name), col("carry")[name])
                    for name, func in window_funcs.items()
                }
            )
        return result.drop("slice_no", "copy_no", "carry")

    def _carries(
        self, window_funcs: dict[str, SlicedWindowFunction], newest_first: bool
    ) -> DataFrame:
        """Return one carry-over row per slice of a split history, under ``2 * MAX_SLICES`` rows."""

        def boundary_agg(
            agg_func: Callable[[Column, Column], Column],
        ) -> Callable[[Column], Column]:
            return lambda value: agg_func(
                value, when(value.isNotNull(), struct(*self.order))
            )

        oldest = boundary_agg(min_by)
        newest = boundary_agg(max_by)
        boundaries = (
            SliceBoundaries(newest, oldest)
            if newest_first
            else SliceBoundaries(oldest, newest)
        )
        direction = desc if newest_first else asc
        user_window = Window.partitionBy("user_id").orderBy(direction("slice_no"))
        carry_cols = [
            func.carry(col(name), user_window).alias(name)
            for name, func in window_funcs.items()
        ]
        return (
            self.rows.join(broadcast(self.slice_counts), "user_id", "left_semi")
            .groupBy("user_id", "slice_no")
            .agg(
                *[
                    func.summary(boundaries).alias(name)
                    for name, func in window_funcs.items()
                ]
            )
            .select("user_id", "slice_no", struct(*carry_cols).alias("carry"))
        )


def _number_copies(rows: DataFrame, users: DataFrame) -> DataFrame:
    """Add a ``copy_no`` tiebreaker: unique per row for the small set of ``users``, otherwise 0.

    The numbered rows are materialised so that every pass and task retry sees the same values.
    """
    matched, unmatched = (
        rows.join(broadcast(users), "user_id", how) for how in ("semi", "anti")
    )
    numbered = materialize(matched.withColumn("copy_no", monotonically_increasing_id()))
    return unmatched.withColumn("copy_no", lit(0)).unionByName(numbered)


def _compute_split_points(rows: DataFrame, key: Column) -> pa.Table:
    """Return sorted split points for each long history, at most ``MAX_SLICES`` in total."""
    splits = F.filter("keys", lambda _, i: (i > 0) & (i % SAMPLES_PER_SLICE == 0))
    duplicate_splits = F.filter("cuts", lambda split, i: split == get("cuts", i + 1))
    return (
        sample_for_slicing(rows.select("user_id", key.alias("key")))
        .groupBy("user_id")
        .agg(sort_array(collect_list("key")).alias("keys"))
        .filter(size("keys") > HEAVY_KEY_SAMPLES)
        .select("user_id", splits.alias("cuts"))
        .withColumn("has_equal_cuts", size(duplicate_splits) > 0)
        .toArrow()
    )


def _with_slice_no(
    rows: DataFrame, key: Column, splits_df: DataFrame, max_splits: int
) -> DataFrame:
    """Add ``slice_no``, the number of the user's split points at or below the row's key.

    Uses a binary search that determines one bit per step.
    """
    sliced = rows.withColumn("slice_no", lit(0))
    if max_splits == 0:
        return sliced
    sliced = sliced.join(broadcast(splits_df), "user_id", "left")
    for bit in reversed(range(max_splits.bit_length())):
        probe = col("slice_no") + 2**bit
        at_or_after_split = get("cuts", probe - 1) <= key
        sliced = sliced.withColumn(
            "slice_no", when(at_or_after_split, probe).otherwise(col("slice_no"))
        )
    return sliced.drop("cuts")
