"""Column names and types shared by the whole library."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

ROW_ID = "row_id"
LOT = "lot_id"
PROVIDER = "provider_bin"
CUSTOMER = "customer_bin"
AMOUNT = "contract_sum"
PAID = "paid_sum"
DATE = "accept_date"
METHOD = "order_method_id"
RECEIVED_AT = "received_at"

PAIR = (CUSTOMER, PROVIDER)

# The seven required input fields, with their types after validation.
FIELD_TYPES = {
    LOT: "string",
    PROVIDER: "bigint",
    CUSTOMER: "string",
    AMOUNT: "double",
    PAID: "double",
    DATE: "timestamp_ntz",
    METHOD: "bigint",
}
FIELDS = tuple(FIELD_TYPES)
CONTRACT_COLUMNS = (ROW_ID, *FIELDS)

FACTORS = (
    "price_anomaly",
    "supplier_concentration",
    "contract_splitting",
    "low_competition",
)
SCORES = (*FACTORS, "risk_score")
SCORE_COLUMNS = (*SCORES, "risk_level")
RESULT_TYPES = {
    **FIELD_TYPES,
    **dict.fromkeys(SCORES, "double"),
    "risk_level": "string",
}

GREEN, YELLOW, RED = LEVELS = ("GREEN", "YELLOW", "RED")

# Sentinel for a missing lot or customer ID, so contracts without a customer are scored as one customer.
UNKNOWN_ID = "nan"

# Grouping columns that partition a table into independent markets, e.g. ("year",) or ("upload_id",).
# All statistics are computed per group. The columns must be non-null; () means the whole table.
Scope = Sequence[str]


class MissingColumnsError(ValueError):
    """Raised when an input lacks required columns; ``missing`` lists all of them."""

    def __init__(self, missing: Sequence[str], source: str) -> None:
        super().__init__(f"Missing required columns in {source}: {', '.join(missing)}")
        self.missing = tuple(missing)


def require_columns(
    columns: Iterable[str], required: Sequence[str] = FIELDS, source: str = "the input"
) -> None:
    """Raise :class:`MissingColumnsError` unless every required column is present."""
    available = set(columns)
    missing = [name for name in required if name not in available]
    if missing:
        raise MissingColumnsError(missing, source)
