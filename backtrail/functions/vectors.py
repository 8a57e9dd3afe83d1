"""Arithmetic on short arrays of doubles, and sparse vectors for MLlib."""

from __future__ import annotations

from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column
from pyspark.sql.functions import (
    aggregate,
    from_json,
    lit,
    sqrt,
    struct,
    to_json,
    transform,
    zip_with,
)
from pyspark.sql.types import StructType


def dot(left: Column, right: Column) -> Column:
    products = zip_with(left, right, lambda a, b: a * b)
    return aggregate(products, lit(0.0), lambda acc, x: acc + x)


def divide_vector(vector: Column, divisor: Column) -> Column:
    return transform(vector, lambda x: x / divisor)


def euclidean_distance(left: Column, right: Column) -> Column:
    """Return the Euclidean distance between two vectors."""
    squared_diffs = zip_with(left, right, lambda a, b: (a - b) * (a - b))
    return sqrt(aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x))


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build an MLlib sparse vector from ascending ``indices`` and their ``values``.

    Spark has no column function for this, but it can parse VectorUDT's storage struct from JSON.
    """
    fields = {"type": lit(0), "size": lit(size), "indices": indices, "values": values}
    udt_struct = struct(*[value.alias(name) for name, value in fields.items()]).alias(
        "vector"
    )
    schema = StructType().add("vector", VectorUDT())
    return from_json(to_json(struct(udt_struct)), schema)["vector"]
