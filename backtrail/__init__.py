"""Look-back analysis on Spark of the events that precede each user's decision."""

from backtrail.operators.lookback import Lookback
from backtrail.operators.results import counts_and_weights, timelines
from backtrail.params import LookbackParams
from backtrail.plans.analysis import RunReport, analyze_table, analyze_text
from backtrail.session import build_session
from backtrail.sources.tables import EventColumns, usable_events

__all__ = [
    "EventColumns",
    "Lookback",
    "LookbackParams",
    "RunReport",
    "analyze_table",
    "analyze_text",
    "build_session",
    "counts_and_weights",
    "timelines",
    "usable_events",
]
