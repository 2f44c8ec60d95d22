"""Thresholds and constants of the analyses, with their default values.

Every hard-coded limit of the analyses is a field here so that a team can
tune it per workload; the defaults reproduce the standard results.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Upper bounds (ms) of the cumulative latency histogram; +Infinity closes it.
HISTOGRAM_BOUNDS_MS = (5.0, 8.0, 10.0, 12.0, 15.0, 18.0, 20.0, 25.0, 30.0, 50.0, float("inf"))

# Feature order of the two breach-model feature sets.
FEATURES_A = ("batch_size", "cpu_usage_clean", "throughput", "cv_latency")
FEATURES_B = FEATURES_A + ("rho", "AI")


@dataclass(frozen=True)
class SeriesOrder:
    """How runs of one series are ordered and split into blocks for ordered windows."""

    keys: tuple[str, ...] = ("service_id",)
    time: str = "wall_clock_time"
    tiebreak: str = "run_id"
    block_seconds: int = 3600            # longest block; busier series get shorter ones
    block_rows: int = 1_000_000          # about the most runs of a series in one block


@dataclass(frozen=True)
class Limits:
    sla_ms: float = 20.0                 # latency limit of a run or a point
    cliff_k: float = 1.5                 # slope > mean + k sd marks a cliff
    drift_limit: float = 0.2             # p99 drift flag
    growth_limit: float = 0.05           # crossover growth
    zone_k: float = 0.5                  # growth-zone width
    smooth_width: int = 5                # rolling CPU median width
    spike_cpu: float = 75.0              # CPU spike level
    matrix_dim: int = 512                # d of the measured (b x d)(d x d) product
    value_bytes: int = 4                 # bytes per matrix element
    l1_mib: float = 0.125
    l2_mib: float = 12.0


@dataclass(frozen=True)
class Alarms:
    """Bottleneck alarm thresholds."""

    collapse_pct: float = 35.0           # throughput more than 35% below peak
    growth: float = 1.8                  # latency more than 1.8x its minimum
    cpu: float = 75.0
    cv: float = 0.35
    breach_pct: float = 50.0
    d2_k: float = 1.5
    quick_degrading_pct: float = 20.0    # quick rules: throughput 20% below peak
    cpu_critical: float = 90.0


@dataclass(frozen=True)
class CostParams:
    item_rate: float = 1e-6              # dollars per item of batch
    item_penalty: float = 0.05           # dollars per breaching run
    efficiency_eps: float = 0.01
    weights: dict = field(default_factory=lambda: {
        "latency_first": (0.6, 0.2, 0.2),
        "cost_first": (0.2, 0.6, 0.2),
        "safety_first": (0.2, 0.2, 0.6),
    })
    no_breach_margin: int = 999


DEFAULT_ORDER = SeriesOrder()
DEFAULT_LIMITS = Limits()
DEFAULT_ALARMS = Alarms()
DEFAULT_COST = CostParams()
