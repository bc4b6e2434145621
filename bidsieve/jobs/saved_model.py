"""Train the model on historical contracts, save it, and score new contracts without refitting."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, Settings
from bidsieve.functions.amounts import mean
from bidsieve.model.forest import fit_forest, load_forest_scorer, ml_risk
from bidsieve.model.inputs import (
    FEATURE_COLUMNS,
    compute_scaling_stats,
    with_model_features,
)
from bidsieve.operators.lookup import build_stored_lookup
from bidsieve.operators.profiles import method_benchmarks
from bidsieve.operators.sizing import fits_broadcast, spread
from bidsieve.plans.market import market_lookup, price_levels
from bidsieve.schema import AMOUNT, CUSTOMER, METHOD, PROVIDER, ROW_ID
from bidsieve.session import run_concurrently
from bidsieve.sources.scratch import materialize, scratch_scope
from bidsieve.sources.versions import VersionedFolder

_PARTY_KEYS = {"provider": PROVIDER, "customer": CUSTOMER}


class SavedModel:
    """A trained forest and all the artifacts needed to score a new contract independently.

    The model is a folder of Parquet tables: mean amounts per provider and customer, method
    benchmarks, market price levels, scaling statistics, tree nodes, and the training score range.
    The tables of means grow with the data, so they are joined rather than collected. The forest is
    the same one that scoring the history would fit. Its thresholds are in raw feature units; the
    scaling statistics convert them to robust-scaled units.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder

    @classmethod
    def train(
        cls, history: DataFrame, path: str, settings: Settings = DEFAULTS
    ) -> None:
        """Fit on valid contracts and publish the model at ``path``, replacing any earlier one."""
        spark = history.sparkSession
        with scratch_scope(spark):
            VersionedFolder(spark, path).publish(
                lambda folder: cls(spark, folder)._fit(history, settings)
            )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> SavedModel:
        """Load the latest model published at ``path``."""
        return cls(spark, VersionedFolder(spark, path).current_paths()[0])

    def score(
        self, contracts: DataFrame, extra_columns: dict[str, Column] | None = None
    ) -> DataFrame:
        """Add the six unscaled features, ``anomaly_score`` and ``ml_risk`` to valid contracts.

        A party or method unseen in training has a mean of 0. The risk is clamped to [0, 1].
        Rows are scored independently, and a model trained on empty data returns no rows. Any
        ``extra_columns`` are also added; they may reference the historical price benchmarks.
        """
        with_score_range = build_stored_lookup(
            self._read("score_range"), (), "trained_on"
        )
        scored = with_score_range(
            self._with_anomaly_score(self._with_inputs(contracts))
        )
        risk = ml_risk(
            F.col("anomaly_score"), F.col("lowest_score"), F.col("highest_score")
        )
        return scored.filter("trained_on > 0").select(
            *contracts.columns,
            *(column.alias(name) for name, column in (extra_columns or {}).items()),
            *FEATURE_COLUMNS,
            "anomaly_score",
            F.greatest(F.least(risk, F.lit(1.0)), F.lit(0.0)).alias("ml_risk"),
        )

    def _fit(self, history: DataFrame, settings: Settings) -> None:
        def save_means() -> None:
            for name, key in _PARTY_KEYS.items():
                means = history.groupBy(key).agg(
                    F.count("*").alias(f"{name}_contracts"),
                    mean(F.col(AMOUNT)).alias(f"{name}_avg_value"),
                )
                self._write(f"{name}_means", means)

        def save_forest() -> None:
            self._write("nodes", fit_forest(features, settings.forest))
            score_range = self._with_anomaly_score(features).agg(
                F.count("*").alias("trained_on"),
                F.min("anomaly_score").alias("lowest_score"),
                F.max("anomaly_score").alias("highest_score"),
            )
            self._write("score_range", score_range)

        run_concurrently(
            self._spark,
            save_means,
            lambda: self._write("method_benchmarks", method_benchmarks(history)),
            lambda: self._write(
                "price_levels", price_levels(history, settings.price, deciles=True)
            ),
        )
        features = materialize(
            self._with_inputs(history).select(
                ROW_ID, *FEATURE_COLUMNS, "market_contracts"
            )
        )
        run_concurrently(
            self._spark,
            save_forest,
            lambda: self._write("scaling", compute_scaling_stats(features)),
        )

    def _with_inputs(self, contracts: DataFrame) -> DataFrame:
        means = {name: self._read(f"{name}_means") for name in _PARTY_KEYS}
        # Join large tables of means first, while rows are narrow. That shuffle also repartitions the rows.
        df = (
            spread(contracts) if all(map(fits_broadcast, means.values())) else contracts
        )
        for name, key in reversed(_PARTY_KEYS.items()):
            df = build_stored_lookup(means[name], [key], f"{name}_contracts")(df)
        df = build_stored_lookup(
            self._read("method_benchmarks"), [METHOD], "method_contracts"
        )(df)
        return with_model_features(market_lookup(self._read("price_levels"))(df))

    def _with_anomaly_score(self, features: DataFrame) -> DataFrame:
        score = load_forest_scorer(self._read("nodes"))(*FEATURE_COLUMNS)[
            "anomaly_score"
        ]
        return features.withColumn("anomaly_score", score)

    def _read(self, table_name: str) -> DataFrame:
        return self._spark.read.parquet(f"{self._folder}/{table_name}")

    def _write(self, table_name: str, df: DataFrame) -> None:
        df.write.parquet(f"{self._folder}/{table_name}")
