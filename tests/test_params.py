from __future__ import annotations

import pytest

from backtrail import LookbackParams


@pytest.mark.parametrize(
    "settings",
    [
        {"interval_seconds": 0},
        {"interval_seconds": -60},
        {"interval_seconds": 1.5},
        {"interval_seconds": 2**62},
        {"interval_count": None},
        {"aging_unit_seconds": 0},
        {"aging_unit_seconds": True},
        {"inflection_types": ","},
        {"inflection_types": ["Churn", None]},
    ],
)
def test_invalid_settings_raise_error_with_parameter_name(settings):
    with pytest.raises(ValueError, match=next(iter(settings))):
        LookbackParams(**settings)


def test_inflection_types_are_split_but_not_trimmed():
    params = LookbackParams(inflection_types="Churn, Renew,Churn,")
    assert params.inflection_types == ("Churn", " Renew")


@pytest.mark.parametrize(
    ("count", "minutes"), [(100, 102), (0, 2), (-1, 1), (-2, 0), (-9, 0)]
)
def test_horizon_spans_interval_count_plus_two_buckets(count, minutes):
    assert LookbackParams(interval_count=count).horizon_ms == minutes * 60_000


def test_durations_do_not_overflow_int32():
    assert LookbackParams(interval_seconds=2_592_000).interval_ms == 2_592_000_000
