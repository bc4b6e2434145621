"""Combine the four factors into a risk score and a risk level."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidsieve.config import RiskThresholds
from bidsieve.schema import FACTORS, GREEN, LEVELS, RED, YELLOW

# A rounded factor above this value is reported as a reason for the contract's risk.
HIGH_FACTOR_THRESHOLD = 0.5


def weighted_risk(
    weights: Sequence[float | Column], price: Column | None = None
) -> Column:
    """Return the weighted sum of the unrounded factors. If given, ``price`` overrides the price factor.

    Terms are added in factor order so that scores on the boundary between two levels are reproducible.
    """
    factors = [F.col(name) for name in FACTORS]
    if price is not None:
        factors[0] = price
    return reduce(
        add, (factor * weight for factor, weight in zip(factors, weights, strict=True))
    )


def risk_level(risk: Column, thresholds: RiskThresholds) -> Column:
    """Classify an unrounded risk score as GREEN, YELLOW or RED."""
    return (
        F.when(risk <= thresholds.green_up_to, GREEN)
        .when(risk <= thresholds.yellow_up_to, YELLOW)
        .otherwise(RED)
    )


def level_severity(level: Column) -> Column:
    """Map a risk level to an ordinal that increases with severity."""
    return F.array_position(F.lit(list(LEVELS)), level)


def is_red() -> Column:
    """Check whether a contract has the highest risk level."""
    return F.col("risk_level") == RED


def to_thousandths(score: Column) -> Column:
    """Convert a score to whole thousandths using half-even rounding."""
    return F.rint(score * 1000)


def round_score(score: Column) -> Column:
    """Round a score to the three decimal places used in the output."""
    return to_thousandths(score) / 1000


def mean_score(rounded_score: Column) -> Column:
    """Average rounded scores as whole thousandths, which sum exactly regardless of row order."""
    return F.avg(to_thousandths(rounded_score)) / 1000


def level_counts(levels: Sequence[str] = (RED, YELLOW, GREEN)) -> list[Column]:
    """Return one count aggregate per risk level, with aliases such as ``red_contracts``."""
    level = F.col("risk_level")
    return [
        F.count_if(level == name).alias(f"{name.lower()}_contracts") for name in levels
    ]


def output_score_columns(
    weights: Sequence[float | Column], thresholds: RiskThresholds
) -> dict[str, Column]:
    """Derive the five rounded scores and the risk level from the four unrounded factor columns.

    The level is assigned before rounding, so a risk of 0.6504 shows as 0.65 and is still RED.
    """
    risk = weighted_risk(weights)
    return {
        **{name: round_score(F.col(name)) for name in FACTORS},
        "risk_score": round_score(risk),
        "risk_level": risk_level(risk, thresholds),
    }
