"""Sparse-to-dense array conversion and binary search on sorted arrays."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    array,
    array_repeat,
    coalesce,
    collect_list,
    concat,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
)


def collect_entries(index: Column, value: Column) -> Column:
    """Collect sorted (index, value) structs for :func:`densify`.

    Indices must be unique within each group.
    """
    return sort_array(collect_list(struct(index.alias("index"), value.alias("value"))))


def densify(entries: Column, length: Column | int, fill_value: Column) -> Column:
    """Expand sparse entries to an array of ``length`` items, with ``fill_value`` in the gaps.

    Each gap is filled in one operation, so cost scales with the number of entries, not the length.
    """

    def get_gap_start(position: Column) -> Column:
        return coalesce(get(entries, position - 1)["index"] + 1, lit(0))

    def fill_gap(position: Column, gap_end: Column) -> Column:
        return array_repeat(fill_value, (gap_end - get_gap_start(position)).cast("int"))

    segments = transform(
        entries,
        lambda entry, i: concat(fill_gap(i, entry["index"]), array(entry["value"])),
    )
    return concat(flatten(segments), fill_gap(size(entries), lit(length)))


def count_at_or_below(sorted_array: Column, max_length: int, value: Column) -> Column:
    """Count items <= ``value`` by binary search in an ascending array of up to ``max_length``."""
    strides = lit([2**bit for bit in reversed(range(max_length.bit_length()))]).cast(
        "array<int>"
    )

    def advance(count: Column, stride: Column) -> Column:
        probe = count + stride
        return when(get(sorted_array, probe - 1) <= value, probe).otherwise(count)

    return aggregate(strides, lit(0), advance)
