"""Human-readable labels and descriptions for scored contracts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from bidsieve.functions.risk import HIGH_FACTOR_THRESHOLD
from bidsieve.schema import AMOUNT, GREEN, LOT, RED, YELLOW

CURRENCY = "KZT"

# Report labels for risk levels and factors, and short labels for a contract's risk indicators.
LEVEL_LABELS = {RED: "High Risk", YELLOW: "Medium Risk", GREEN: "Low Risk"}
FACTOR_LABELS = {
    "price_anomaly": "Price Anomaly",
    "supplier_concentration": "Supplier Concentration",
    "contract_splitting": "Contract Splitting",
    "low_competition": "Low Competition",
}
FACTOR_INDICATORS = {
    "price_anomaly": "Price",
    "supplier_concentration": "Concentration",
    "contract_splitting": "Splitting",
    "low_competition": "Competition",
}


def risk_indicators() -> Column:
    """Concatenate the labels of a contract's high-scoring factors, e.g. ``Price, Splitting``."""
    labels = [
        F.when(F.col(factor) > HIGH_FACTOR_THRESHOLD, name)
        for factor, name in FACTOR_INDICATORS.items()
    ]
    return F.concat_ws(", ", *labels)


def format_risk_line(with_level: bool = True) -> Column:
    """Format a contract as one line, e.g. ``Lot 88-1: Risk=0.740 (RED) - 3,406,000 KZT``."""
    return F.format_string(
        f"Lot %s: Risk=%s%s - %s {CURRENCY}",
        LOT,
        F.format_number("risk_score", 3),
        F.format_string(" (%s)", "risk_level") if with_level else F.lit(""),
        F.format_number(AMOUNT, 0),
    )
