"""Cumulative snapshots of an append-only table, without storing or shuffling a copy of each.

A row's ``cutoff`` is the first snapshot that contains it. The row also appears in all later snapshots.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

CUTOFF = "cutoff"

# The ``cutoff`` values when that column is the scope. Empty for any other scope.
Cutoffs = Sequence[int]


def explode_by_cutoff(df: DataFrame, cutoffs: Cutoffs) -> DataFrame:
    """Replicate each row for its own ``cutoff`` and every later one, without a shuffle."""
    if not cutoffs:
        return df
    exploded_df = df.withColumn("_state", F.explode(F.lit(list(cutoffs)))).filter(
        f"_state >= {CUTOFF}"
    )
    return exploded_df.withColumn(CUTOFF, F.col("_state")).drop("_state")
