"""Rules for the four risk factors, defined as expressions over feature columns.

Each rule is a separate predicate, and each module's ``verdict`` (``evaluate_rules`` in ``competition``)
combines its rules into a factor. A threshold may be a column instead of a literal, so multiple
thresholds can be evaluated in a single pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F


@dataclass(frozen=True)
class FactorResult:
    """A factor's rule conditions, keyed by rule name, and its unrounded score."""

    conditions: dict[str, Column]
    score: Column

    @property
    def flags(self) -> dict[str, Column]:
        """The conditions as non-null booleans. A rule with null features counts as not triggered."""
        return {
            name: F.coalesce(condition, F.lit(False))
            for name, condition in self.conditions.items()
        }


def max_triggered_score(*rules: tuple[Column, Column | float]) -> Column:
    """Return the highest score among the triggered (condition, score) pairs, or 0 if none trigger."""
    return F.greatest(
        F.lit(0.0), *(F.when(condition, score) for condition, score in rules)
    )
