"""Parameters and event type constants for the look-back analysis."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

CHURN = "Churn"
RENEW = "Renew"
DECISION_TYPES = (CHURN, RENEW)
TROUBLE_TYPES = ("Dropout", "SlowLink", "Complaint")

# Upper bound on durations, so that adding a duration to a timestamp cannot overflow 64 bits.
MAX_DURATION_MS = 2**62


@dataclass(frozen=True)
class LookbackParams:
    """Anchor event types, horizon and bucket size of a look-back analysis.

    Attributes:
        interval_seconds: width of one timeline bucket.
        interval_count: buckets ``0`` to ``interval_count + 1`` are counted, so -1 keeps one bucket
            and anything lower keeps none.
        inflection_types: event types that can be a user's anchor, as a sequence or as one
            comma-separated string. They are matched exactly, without trimming.
        aging_unit_seconds: the unit in which the weight formula measures age.
    """

    interval_seconds: int = 60
    interval_count: int = 100
    inflection_types: Sequence[str] = DECISION_TYPES
    aging_unit_seconds: int = 4

    def __post_init__(self) -> None:
        for name in ("interval_seconds", "interval_count", "aging_unit_seconds"):
            value = getattr(self, name)
            if isinstance(value, bool) or not isinstance(value, int):
                raise ValueError(f"{name} must be a whole number, got {value!r}")
            if abs(value) > MAX_DURATION_MS // 1000:
                raise ValueError(f"{name} is too large: {value}")
            if value <= 0 and name != "interval_count":
                raise ValueError(f"{name} must be above 0, got {value}")

        event_types = self.inflection_types
        if isinstance(event_types, str):
            event_types = [token for token in event_types.split(",") if token]
        if not event_types or not all(isinstance(name, str) for name in event_types):
            raise ValueError(
                f"inflection_types must name at least one event type, got {self.inflection_types!r}"
            )
        object.__setattr__(self, "inflection_types", tuple(dict.fromkeys(event_types)))

    @property
    def interval_ms(self) -> int:
        return self.interval_seconds * 1000

    @property
    def aging_unit_ms(self) -> int:
        return self.aging_unit_seconds * 1000

    @property
    def last_bucket(self) -> int:
        """Index of the oldest bucket that is counted."""
        return self.interval_count + 1

    @property
    def horizon_ms(self) -> int:
        """Exclusive upper bound on the gap between a counted event and its anchor."""
        return min(max(self.last_bucket + 1, 0) * self.interval_ms, MAX_DURATION_MS)


DEFAULT_PARAMS = LookbackParams()
