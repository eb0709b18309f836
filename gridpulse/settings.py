"""Thresholds and fixed lookup values used across the engine.

Every rule that classifies data reads its limits from one frozen
:class:`Settings` object, so a team can tune a threshold in one place and
tests can build variants without touching code.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Text that marks an outage as not excluded from the regulatory indicators.
NOT_EXCLUDED_REASON = "Não houve Expurgo"

# Brazilian federative units by the two-digit prefix of the 7-digit
# municipality code (official IBGE numbering).
STATE_BY_PREFIX = {
    11: "RO", 12: "AC", 13: "AM", 14: "RR", 15: "PA", 16: "AP", 17: "TO",
    21: "MA", 22: "PI", 23: "CE", 24: "RN", 25: "PB", 26: "PE", 27: "AL",
    28: "SE", 29: "BA",
    31: "MG", 32: "ES", 33: "RJ", 35: "SP",
    41: "PR", 42: "SC", 43: "RS",
    50: "MS", 51: "MT", 52: "GO", 53: "DF",
}

STATUSES = (
    "evaluated", "absent", "invalid_unit", "low_coverage",
    "outlier", "bad_denominator", "no_baseline",
)
SEVERITIES = ("high", "moderate", "normal", "drop")
ALERT_SEVERITIES = ("high", "moderate")
ABSENCE_REASONS = ("utility_absent", "unit_retired", "unit_quiet")


@dataclass(frozen=True)
class Settings:
    """All tunable limits, with the values the product ships with."""

    # Cleaning
    municipality_min: int = 1_000_000
    municipality_max: int = 9_999_999
    long_duration_minutes: int = 10_080
    not_excluded_reason: str = NOT_EXCLUDED_REASON
    error_max_chars: int = 2_000

    # Denominators and level shifts
    outlier_factor: float = 3.0
    shift_factor: float = 2.0
    shift_min_months: int = 2

    # Aggregation
    concentration_top_k: int = 5
    concentration_threshold: float = 0.7
    period_coverage_share: float = 0.5
    utility_coverage_share: float = 0.5

    # Detection
    min_earlier_periods: int = 12
    min_baseline_points: int = 12
    min_active: int = 100
    high_iqr: float = 3.0
    moderate_iqr: float = 1.5
    drop_ratio: float = 0.25
    submission_share: float = 0.5
    expected_window: int = 12
    expected_min_present: int = 6
    retired_after: int = 3

    # Reports
    regional_saturation: float = 0.5
    regional_min_fleet: int = 10
    feeder_drilldown_from_year: int = 2026
    page_size_default: int = 50
    page_size_max: int = 200
    page_max: int = 10_000
    ranking_limit_default: int = 20
    ranking_limit_max: int = 100

    states: dict = field(default_factory=lambda: dict(STATE_BY_PREFIX))


DEFAULT = Settings()
