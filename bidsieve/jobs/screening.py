"""Compute full scores for new contracts as of their arrival, without rescoring earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bidsieve.config import DEFAULTS, Settings
from bidsieve.functions.rules import price
from bidsieve.jobs.saved_model import SavedModel
from bidsieve.plans.as_of import compute_factors_as_of_arrival
from bidsieve.plans.scoring import publish, with_price_anomaly
from bidsieve.schema import CONTRACT_COLUMNS, ROW_ID, SCORE_COLUMNS
from bidsieve.sources.published import publish_parquet
from bidsieve.sources.scratch import scratch_scope


def score_new_contracts(
    history: DataFrame,
    new_contracts: DataFrame,
    model: SavedModel,
    path: str,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish and return the scores of new valid contracts, with their price factor components.

    The price factor comes from the saved ``model``, trained only on the history. For the other three
    factors, see :func:`~bidsieve.plans.as_of.compute_factors_as_of_arrival`. A model trained on an
    empty history returns no rows.
    """
    verdict = price.verdict(settings.price)
    rule_columns = {
        "statistical_score": verdict.score,
        "price_extreme": verdict.flags["price_extreme"],
    }
    price_columns = [ROW_ID, *rule_columns, "ml_risk"]
    with scratch_scope(new_contracts.sparkSession):
        price_scores = model.score(
            new_contracts.select(*CONTRACT_COLUMNS), rule_columns
        ).select(*price_columns)
        factors = price_scores.join(
            compute_factors_as_of_arrival(history, new_contracts, settings), ROW_ID
        )
        scores = publish(
            with_price_anomaly(factors, F.col("ml_risk"), settings), settings
        )
        return publish_parquet(scores.select(*price_columns, *SCORE_COLUMNS), path)
