"""The model's six features and their robust scaling."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsieve.functions.amounts import log_sum, payment_ratio, price_category
from bidsieve.operators.lookup import Transform, build_lookup
from bidsieve.operators.percentiles import compute_column_percentiles
from bidsieve.operators.profiles import QUARTILES

FEATURE_COLUMNS = (
    "log_sum",
    "payment_ratio",
    "provider_avg_value",
    "customer_avg_value",
    "method_avg_value",
    "price_category",
)


def with_model_features(df: DataFrame) -> DataFrame:
    """Add the six feature columns to contracts that have the three means and ``price_edges``.

    Null features, such as the method mean of a contract without a method, are filled with 0.
    """
    derived = {
        "log_sum": log_sum(),
        "payment_ratio": payment_ratio(),
        "price_category": price_category(F.col("price_edges")).cast("double"),
    }
    features = {
        name: derived[name] if name in derived else F.col(name)
        for name in FEATURE_COLUMNS
    }
    return df.withColumns(
        {name: F.coalesce(features[name], F.lit(0.0)) for name in FEATURE_COLUMNS}
    )


def compute_scaling_stats(features_df: DataFrame) -> DataFrame:
    """Return one row with each feature's exact ``<feature>_median`` and ``<feature>_spread``.

    The spread is the interquartile range, or 1 if that range is 0.
    """
    spread = F.when(F.col("p75") > F.col("p25"), F.col("p75") - F.col("p25")).otherwise(
        1.0
    )
    quartiles = compute_column_percentiles(features_df, FEATURE_COLUMNS, QUARTILES)

    def get_feature_stat(name: str, statistic: Column) -> Column:
        return F.max(F.when(F.col("column_name") == name, statistic))

    return quartiles.agg(
        F.max("value_count").alias("scaled_contracts"),
        *(
            get_feature_stat(name, F.col("p50")).alias(f"{name}_median")
            for name in FEATURE_COLUMNS
        ),
        *(
            get_feature_stat(name, spread).alias(f"{name}_spread")
            for name in FEATURE_COLUMNS
        ),
    )


def build_scaling_lookup(scaling_stats: DataFrame) -> Transform:
    """Return a transform that adds the output of :func:`compute_scaling_stats` to every row."""
    return build_lookup(scaling_stats, (), "scaled_contracts")


def robust_scale(name: str, value: Column) -> Column:
    """Subtract the named feature's median and divide by its spread. Requires the scaling stats columns."""
    return (value - F.col(f"{name}_median")) / F.col(f"{name}_spread")


def scaled_features() -> dict[str, Column]:
    """Return the :func:`robust_scale` expression for each of the six features."""
    return {name: robust_scale(name, F.col(name)) for name in FEATURE_COLUMNS}
