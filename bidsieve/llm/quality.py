"""Text quality classifier using regularised quadratic discriminant analysis on text features.

See Friedman, "Regularized Discriminant Analysis", JASA 1989. Each class is a Gaussian whose covariance
is shrunk towards the pooled covariance and towards its diagonal. Fitting needs only per-class counts,
sums and sums of products, which are pre-aggregated per partition. Labels are broadcast to avoid
shuffling the texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from bidsieve.llm.corpus import select_id_and_text, valid_text
from bidsieve.llm.text_statistics import FEATURE_NAMES, compute_text_features
from bidsieve.llm.workers import slice_text_batches
from bidsieve.operators.sizing import spread

MIN_QUALITY_SCORE = 0.3

# Larger label sets are uniformly downsampled to about this size, which bounds the broadcast.
MAX_LABELS = 50_000


@dataclass(frozen=True)
class Shrinkage:
    """Shrinkage weights towards the pooled covariance and the diagonal, plus a variance floor."""

    to_pooled: float = 0.25
    to_diagonal: float = 0.02
    least_variance: float = 1e-4


class Gaussian(NamedTuple):
    """The distribution of one class. ``whitening`` is the inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitening: np.ndarray
    log_weight: float

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return log(prior * density) for each row, up to a constant shared by all classes."""
        mahalanobis = np.square((features - self.mean) @ self.whitening.T).sum(axis=1)
        return self.log_weight - mahalanobis / 2


class QualityModel(NamedTuple):
    """Binary classifier with pre-factored covariances, so scoring needs only matrix products."""

    poor: Gaussian
    good: Gaussian

    def scores(self, features: np.ndarray) -> np.ndarray:
        """Return the probability of good quality for each row of features."""
        log_odds = self.good.log_density(features) - self.poor.log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    shrinkage: Shrinkage = Shrinkage(),
    max_labels: int = MAX_LABELS,
) -> QualityModel:
    """Fit the model on documents labelled 0 or 1 in ``labels`` (``doc_id``, ``quality``).

    Labels are deduplicated and, if needed, downsampled to about ``max_labels``. Null labels and labels
    with unknown or null ids are ignored. If either class has no examples, every text is scored with
    the smoothed fraction of good examples, which is 0.5 for an empty training set.
    """

    def accumulate_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(shape)
        for batch in slice_text_batches(batches):
            design_matrix = np.column_stack(
                [np.ones(len(batch)), _compute_feature_matrix(batch["text"])]
            )
            for label in (0, 1):
                class_rows = design_matrix[batch["quality"].to_numpy() == label]
                sums[label] += class_rows.T @ class_rows
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    shape = (2, len(FEATURE_NAMES) + 1, len(FEATURE_NAMES) + 1)
    valid_labels_df = (
        labels.select("doc_id", F.col("quality").cast("int"))
        .filter("quality IN (0, 1)")
        .distinct()
    )
    sampled_labels_df = valid_labels_df.filter(
        F.pmod(F.xxhash64("doc_id"), F.lit(valid_labels_df.count() or 1)) < max_labels
    )
    train_df = select_id_and_text(spread(docs, "doc_id")).join(
        F.broadcast(sampled_labels_df), "doc_id"
    )
    totals_df = (
        train_df.mapInArrow(accumulate_moments, "cell long, value double")
        .groupBy("cell")
        .sum("value")
    )
    moments = np.zeros(shape)
    for flat_idx, total in totals_df.collect():
        moments.flat[flat_idx] = total
    return build_model_from_moments(moments, shrinkage)


def build_model_from_moments(moments: np.ndarray, shrinkage: Shrinkage) -> QualityModel:
    """Build the model from per-class Gram matrices of the features with a leading column of ones."""
    counts = moments[:, 0, 0]
    sums = moments[:, 0, 1:]
    products = moments[:, 1:, 1:]
    log_priors = np.log((counts + 1) / (counts.sum() + 2))
    identity = np.eye(sums.shape[1])
    if not counts.all():
        return QualityModel(
            *(
                Gaussian(np.zeros(len(identity)), 0 * identity, prior)
                for prior in log_priors
            )
        )
    means = sums / counts[:, None]
    scatters = products - sums[:, :, None] * means[:, None, :]
    pooled = scatters.sum(axis=0) / counts.sum()
    gaussians = []
    for count, mean, scatter, log_prior in zip(counts, means, scatters, log_priors):
        covariance = (
            1 - shrinkage.to_pooled
        ) * scatter / count + shrinkage.to_pooled * pooled
        covariance *= 1 - shrinkage.to_diagonal * (1 - identity)
        factor = np.linalg.cholesky(covariance + shrinkage.least_variance * identity)
        gaussians.append(
            Gaussian(
                mean, np.linalg.inv(factor), log_prior - np.log(factor.diagonal()).sum()
            )
        )
    return QualityModel(*gaussians)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return ``doc_id`` and ``score``, the probability of good quality from 0 to 1, for every row.

    The score depends only on the full text; null is scored as empty text. Rows with null or duplicate
    ids are scored individually. Empty input returns an empty result. Other columns are ignored.
    """
    return spread(docs, "doc_id").select("doc_id", _score(model).alias("score"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Keep documents whose :func:`score_quality` score is at least ``min_score``, preserving all columns."""
    return docs.filter(_score(model) >= min_score)


def _score(model: QualityModel) -> Column:
    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.scores(_compute_feature_matrix(texts)))

    return score(valid_text())


def _compute_feature_matrix(texts: pa.Array) -> np.ndarray:
    features = [
        compute_text_features(text.as_py()) for text in texts.cast(pa.large_binary())
    ]
    return np.reshape(features, (-1, len(FEATURE_NAMES)))
