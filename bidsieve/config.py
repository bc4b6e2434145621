"""Thresholds, weights and other risk scoring settings, grouped by risk factor."""

from __future__ import annotations

import math
from collections.abc import Mapping
from dataclasses import astuple, dataclass, fields, replace
from typing import Any


@dataclass(frozen=True)
class InputRules:
    """Whether contracts without a customer are scored as one pooled customer or dropped."""

    pool_unknown_customers: bool = True


@dataclass(frozen=True)
class PriceRules:
    """Thresholds and scores for price outliers within a purchasing method or across the market."""

    full_score_deviations: float = 3.0
    fence_iqrs: float = 1.5
    fence_score: float = 0.7
    model_weight: float = 0.5
    extreme_percent: int = 99
    extreme_score: float = 0.8


@dataclass(frozen=True)
class ConcentrationRules:
    """Thresholds and scores for excessive dependence between a customer and a provider."""

    count_share: float = 0.5
    value_share: float = 0.7
    captive_customers: int = 2
    captive_contracts: int = 10
    captive_score: float = 0.85
    exclusive_days: int = 365
    exclusive_share: float = 0.8
    exclusive_score: float = 0.9
    dominant_share: float = 0.2
    dominant_score: float = 0.6


@dataclass(frozen=True)
class SplittingRules:
    """Thresholds and scores for detecting a purchase split into multiple contracts.

    A contract's band is the time window of contracts with the same customer and provider, dated at
    most ``band_days`` before or after it.
    """

    band_days: int = 30
    band_contracts: int = 5
    near_equal_cv: float = 0.2
    near_equal_divisor: int = 8
    near_equal_cap: float = 0.95
    similar_cv: float = 0.4
    similar_divisor: int = 12
    similar_cap: float = 0.7
    round_unit: int = 1000
    round_share: float = 0.8
    round_score: float = 0.7
    rapid_gap_days: int = 7
    rapid_contracts: int = 5
    rapid_score: float = 0.6

    def __post_init__(self) -> None:
        if not isinstance(self.band_days, int) or self.band_days < 1:
            raise ValueError(
                f"band_days must be a whole number of at least 1: {self.band_days}"
            )


@dataclass(frozen=True)
class CompetitionRules:
    """Thresholds and scores for purchasing methods or customers with too few providers."""

    thin_ratio: float = 0.2
    thin_score: float = 0.7
    single_source_methods: tuple[int, ...] = (6, 7)
    single_source_score: float = 0.5
    limited_providers: int = 3
    limited_contracts: int = 20
    limited_score: float = 0.8
    win_rate: float = 0.5
    win_rate_score: float = 0.6
    closed_providers: int = 5
    closed_contracts: int = 50
    closed_score: float = 0.9


@dataclass(frozen=True)
class Weights:
    """Weight of each factor in the risk score."""

    price: float = 0.25
    concentration: float = 0.30
    splitting: float = 0.20
    competition: float = 0.25

    def __post_init__(self) -> None:
        weights = astuple(self)
        if not all(
            math.isfinite(weight) and weight >= 0 for weight in weights
        ) or not any(weights):
            raise ValueError(
                f"Weights must be finite, not negative and not all zero: {weights}"
            )

    def normalised(self) -> tuple[float, ...]:
        """Return the four weights in factor order, normalised to sum to 1."""
        total_weight = (
            self.price + self.concentration + self.splitting + self.competition
        )
        return tuple(weight / total_weight for weight in astuple(self))


@dataclass(frozen=True)
class RiskThresholds:
    """Inclusive upper bounds of the GREEN and YELLOW risk levels."""

    green_up_to: float = 0.30
    yellow_up_to: float = 0.65


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters and random seed of the isolation forest."""

    trees: int = 200
    rows_per_tree: int = 256
    seed: int = 42
    outlier_percent: int = 10


@dataclass(frozen=True)
class Settings:
    """All settings for a scoring run."""

    price: PriceRules = PriceRules()
    concentration: ConcentrationRules = ConcentrationRules()
    splitting: SplittingRules = SplittingRules()
    competition: CompetitionRules = CompetitionRules()
    weights: Weights = Weights()
    levels: RiskThresholds = RiskThresholds()
    forest: ForestSettings = ForestSettings()
    input: InputRules = InputRules()

    def changed(self, **overrides: Mapping[str, Any]) -> Settings:
        """Return a copy with overrides applied, e.g. ``changed(splitting={"band_contracts": 3})``."""
        unknown = sorted(set(overrides) - {section.name for section in fields(self)})
        if unknown:
            raise ValueError(f"Unknown settings sections: {', '.join(unknown)}")
        updated = {
            name: replace(getattr(self, name), **values)
            for name, values in overrides.items()
        }
        return replace(self, **updated)


DEFAULTS = Settings()
