"""Split a stored table into deliveries (batches) in arrival order."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, timestamp_micros, unix_micros

DEFAULT_DELIVERIES = 3


def split_deliveries(
    df: DataFrame,
    arrival_col: str = "received_at",
    num_deliveries: int = DEFAULT_DELIVERIES,
) -> list[DataFrame]:
    """Split ``df`` into equal-width ranges of ``arrival_col``, which must not contain nulls."""
    if num_deliveries < 1:
        raise ValueError(
            f"the number of deliveries must be at least 1, got {num_deliveries}"
        )
    is_timestamp = dict(df.dtypes)[arrival_col] == "timestamp"
    numeric_arrival = unix_micros(arrival_col) if is_timestamp else col(arrival_col)
    low, high = df.agg(F.min(numeric_arrival), F.max(numeric_arrival)).first()
    if low is None:
        return [df]
    bounds = [
        lit(low + (high - low) * i // num_deliveries) for i in range(1, num_deliveries)
    ]
    if is_timestamp:
        bounds = [timestamp_micros(bound) for bound in bounds]
    arrived_by = [
        lit(False),
        *(col(arrival_col) <= bound for bound in bounds),
        lit(True),
    ]
    return [df.filter(by_end & ~by_start) for by_start, by_end in pairwise(arrived_by)]
