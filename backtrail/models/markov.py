"""Model activity as a Markov chain over event types, with churn and renewal as absorbing states."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from backtrail.operators.lookback import has_event_type
from backtrail.operators.ordering import SlicedHistories, lead
from backtrail.params import CHURN, DECISION_TYPES

_TOLERANCE = 1e-15


def compute_absorption_probabilities(events: DataFrame) -> DataFrame:
    """Compute the probability of reaching churn before renewal from each event type.

    Transitions are counted in Spark. Only the counts, one per observed pair of consecutive types,
    are collected to the driver to solve the chain.
    """
    transitions = (
        SlicedHistories.of(events)
        .scan(next_type=lead(col("event_type")))
        .filter(~has_event_type(DECISION_TYPES))
        .groupBy("event_type", "next_type")
        .agg(count("next_type").alias("cnt"))
        .toArrow()
    )
    types = transitions["event_type"].unique().sort()
    states = pa.concat_arrays([types, pa.array([CHURN], types.type)])
    source, target = (
        pc.index_in(transitions[name], states).fill_null(len(states)).to_numpy()
        for name in ("event_type", "next_type")
    )
    counts = transitions["cnt"].to_numpy()
    columns = {
        "event_type": types,
        "transitions": np.bincount(source, counts, len(types)).astype(np.int64),
        "churn_probability": _solve_churn_probabilities(
            len(types), source, target, counts
        ),
    }
    return events.sparkSession.createDataFrame(pa.table(columns))


def _solve_churn_probabilities(
    num_types: int, source: np.ndarray, target: np.ndarray, counts: np.ndarray
) -> np.ndarray:
    """Solve for each event type's churn probability from the transition counts.

    Target indices below ``num_types`` are event types, ``num_types`` is churn, and
    ``num_types + 1`` is any other terminal state.
    """
    # Drop self-transitions, which delay absorption without changing its probability.
    counts = counts * (source != target)
    probs = counts / np.bincount(source, counts, num_types).clip(min=1)[source]

    def apply_transition(values: np.ndarray, churn_value: float) -> np.ndarray:
        return np.bincount(
            source, probs * np.append(values, [churn_value, 0])[target], num_types
        )

    direct_churn_probs = apply_transition(np.zeros(num_types), 1).astype(float)
    return _solve_gmres(lambda x: x - apply_transition(x, 0), direct_churn_probs).clip(
        0, 1
    )


def _solve_gmres(
    matvec: Callable[[np.ndarray], np.ndarray], rhs: np.ndarray
) -> np.ndarray:
    """Solve ``matvec(x) == rhs`` with GMRES.

    A cycle with a low exit probability adds only a few iterations. The solution lies in the Krylov
    subspace of ``rhs``, so types that cannot reach churn stay at zero and the result is the
    minimal solution.
    """
    rhs_norm = np.linalg.norm(rhs)
    if rhs_norm == 0:
        return rhs
    # The residual is inversely proportional to the norm of `normal`, which is orthogonal to all
    # Hessenberg columns so far.
    basis = rhs[None] / rhs_norm
    columns = []
    normal = np.ones(1)
    while True:
        direction, column = matvec(basis[-1]), np.zeros(len(basis))
        for _ in range(2):
            projection = basis @ direction
            direction, column = direction - projection @ basis, column + projection
        direction_norm = np.linalg.norm(direction)
        columns.append(np.append(column, direction_norm))
        if len(basis) == len(rhs) or direction_norm <= _TOLERANCE * abs(
            normal @ column
        ):
            break
        normal = np.append(normal, -(normal @ column) / direction_norm)
        basis = np.vstack([basis, direction / direction_norm])
    num_rows = len(basis) + 1
    hessenberg = np.column_stack(
        [np.pad(column, (0, num_rows - len(column))) for column in columns]
    )
    return np.linalg.lstsq(hessenberg, np.pad([rhs_norm], (0, num_rows - 1)))[0] @ basis
