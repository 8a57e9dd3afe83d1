"""Load assumed event type distributions (mixes) from a small planning table."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from backtrail.sources.tables import require_columns

MAX_MIX_TYPES = 1000


class TypeMix(NamedTuple):
    """An event type's assumed percentage of all events, for renewing and for churning users."""

    group_id: int
    event_type: str
    renew_pct: float
    churn_pct: float


def load_mixes(df: DataFrame) -> list[TypeMix]:
    """Collect the mixes in ascending ``group_id`` order, for use as literals in a query plan."""
    require_columns(df, TypeMix._fields)
    rows = df.select(*TypeMix._fields).head(MAX_MIX_TYPES + 1)
    if len(rows) > MAX_MIX_TYPES:
        raise ValueError(f"a mix may list at most {MAX_MIX_TYPES} event types")
    return sorted(TypeMix(*row) for row in rows)
