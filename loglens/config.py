"""Default windows and thresholds. Every operator takes these as parameters."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

RECENT = dt.timedelta(minutes=5)
LOOKBACK = dt.timedelta(minutes=60)
SIGNATURE_RECENT = dt.timedelta(minutes=10)
SIGNATURE_LOOKBACK = dt.timedelta(hours=24)
OVERVIEW_WINDOW = dt.timedelta(hours=1)
BREAKDOWN_WINDOW = dt.timedelta(minutes=10)
ERROR_SEVERITY = "ERROR"

# Relative rank error allowed to approximate percentiles is 1 / APPROX_ACCURACY.
APPROX_ACCURACY = 1000


@dataclass(frozen=True)
class SpikeThresholds:
    """An error spike fires when ``error_count >= min_errors`` and either
    ``rate >= coalesce(baseline, no_baseline_rate) * multiplier`` or
    ``coalesce(baseline, 0) < low_baseline and rate >= floor_rate``."""

    min_errors: int
    multiplier: float
    no_baseline_rate: float
    low_baseline: float
    floor_rate: float


SPIKE_PRESETS = {
    # The thresholds of the running detector.
    "live": SpikeThresholds(min_errors=3, multiplier=2.0, no_baseline_rate=0.01, low_baseline=0.05, floor_rate=0.15),
    # The stricter thresholds of the detector's written query set.
    "strict": SpikeThresholds(min_errors=5, multiplier=3.0, no_baseline_rate=0.0, low_baseline=0.05, floor_rate=0.2),
}


@dataclass(frozen=True)
class LatencyThresholds:
    """A latency regression fires when ``request_count >= min_requests`` and
    ``p95 >= coalesce(baseline_p95, no_baseline_p95) * multiplier``."""

    min_requests: int = 10
    multiplier: int = 2
    no_baseline_p95: int = 100


LATENCY_DEFAULT = LatencyThresholds()
MIN_NOVEL_OCCURRENCES = 3

# Incident grading.
CRITICAL_RATE = 0.5
WARNING_RATE = 0.2
CRITICAL_P95 = 10000
WARNING_P95 = 5000
