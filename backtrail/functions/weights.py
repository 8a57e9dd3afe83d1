"""Formulas that map the gap between an event and its anchor, in milliseconds, to a weight."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from backtrail.functions.time import floor_divide

WeightFormula = Callable[[Column], Column]

# Increase in the weight's divisor per whole unit of age.
AGING_RATE = 0.65


def _age_divisor(gap_ms: Column, unit_ms: Column | int) -> Column:
    return 1 + AGING_RATE * floor_divide(gap_ms, unit_ms)


def age_weight(unit_ms: Column | int) -> WeightFormula:
    """Return the standard formula: 0 at the anchor, saturating near ``unit_ms / AGING_RATE``."""
    return lambda gap_ms: gap_ms / _age_divisor(gap_ms, unit_ms)


def hyperbolic_decay(unit_ms: int) -> WeightFormula:
    """Return a formula that is 1 at the anchor and decays one step per unit of age."""
    return lambda gap_ms: 1 / _age_divisor(gap_ms, unit_ms)


def exponential_decay(half_life_ms: int) -> WeightFormula:
    """Return a formula that is 1 at the anchor and halves every ``half_life_ms``."""
    return lambda gap_ms: F.pow(lit(0.5), gap_ms / half_life_ms)
