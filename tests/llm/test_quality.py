"""Tests for the quality classifier against a reference formula and on held-out documents."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import DataFrame

from bidsieve.llm.quality import (
    Shrinkage,
    fit_quality_model,
    filter_by_quality,
    score_quality,
)
from bidsieve.llm.text_statistics import FEATURE_NAMES, compute_text_features
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    collect_row_counts,
    documents,
    generate_text,
)
from tests.support import table

LABEL_SCHEMA = "doc_id long, quality int"


def generate_document_text(doc_id: int) -> str:
    """Generate synthetic prose, deliberately corrupting it for every fourth ID."""
    text = generate_text(40 + doc_id % 300, doc_id)
    words = text.split()
    corrupted_texts = [
        " ".join(words[:1] * len(words)),
        "$$$ ".join(words),
        "!! ".join(words).upper(),
    ]
    return text if doc_id % 4 else corrupted_texts[doc_id % 3]


ROWS = [(doc_id, generate_document_text(doc_id)) for doc_id in range(100, 700)]
LABELS = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(100, 400)]


def fit_and_score(docs: DataFrame, *fit_args) -> DataFrame:
    return score_quality(docs, fit_quality_model(docs, *fit_args))


def test_computes_features_for_short_text():
    features = dict(zip(FEATURE_NAMES, compute_text_features(b"AB 1!\nAB 1!")))
    ratios = {
        name: round(np.sin(features[name]) ** 2, 6) for name in FEATURE_NAMES[:10]
    }
    assert ratios == {
        "capitals": round(4 / 11, 6),
        "digits": round(2 / 11, 6),
        "stops": 0,
        "exclamations": round(2 / 11, 6),
        "symbols": 0,
        "line_breaks": round(1 / 11, 6),
        "repeated_words": 0.5,
        "repeated_word_pairs": 0.25,
        "repeated_lines": 0.5,
        "short_words": 1,
    }
    assert [features[name] for name in FEATURE_NAMES[10:]] == pytest.approx(
        [np.log(3), 0, 5**-0.5]
    )


def test_scores_match_gaussian_posteriors_with_covariance_shrinkage(spark):
    # Arbitrary labels keep the scores away from 0 and 1, where any formula would agree.
    labels = [(doc_id, int(doc_id % 7 < 3)) for doc_id, _ in ROWS]
    shrinkage = Shrinkage(0.3, 0.2, 1e-3)
    features = np.array([compute_text_features(text.encode()) for _, text in ROWS])
    class_samples = [
        features[[quality == label for _, quality in labels]] for label in (0, 1)
    ]
    pooled_cov = sum(
        len(samples) * np.cov(samples.T, bias=True) for samples in class_samples
    ) / len(features)
    weights = []
    for samples in class_samples:
        blended_cov = 0.7 * np.cov(samples.T, bias=True) + 0.3 * pooled_cov
        covariance = (
            0.8 * blended_cov
            + 0.2 * np.diag(np.diag(blended_cov))
            + 1e-3 * np.eye(len(FEATURE_NAMES))
        )
        centered = features - samples.mean(axis=0)
        distances = np.einsum(
            "ij,jk,ik->i", centered, np.linalg.inv(covariance), centered
        )
        weights.append(
            (len(samples) + 1)
            * np.exp(-distances / 2)
            / np.sqrt(np.linalg.det(covariance))
        )

    noisy_labels_df = table(
        spark,
        [*labels, *labels[:50], (None, 1), (100, None), (101, 7), (9999, 0)],
        LABEL_SCHEMA,
    )
    scores = sorted(
        fit_and_score(documents(spark, ROWS), noisy_labels_df, shrinkage).collect()
    )
    assert [row.score for row in scores] == pytest.approx(
        weights[1] / sum(weights), abs=1e-6
    )


@pytest.mark.parametrize("max_labels", [1000, 150])
def test_filter_generalizes_to_unlabelled_documents_of_any_length(spark, max_labels):
    docs = documents(spark, [*ROWS, (701, generate_text(30_000, 1))])
    filtered_df = filter_by_quality(
        docs,
        fit_quality_model(
            docs, table(spark, LABELS, LABEL_SCHEMA), max_labels=max_labels
        ),
    )
    assert filtered_df.columns == docs.columns
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i in range(100, 702) if i % 4
    ]


def test_edge_case_scores_depend_only_on_text(spark):
    scores = fit_and_score(
        documents(spark, [*ROWS, *EDGE_CASE_DOCUMENTS]),
        table(spark, LABELS, LABEL_SCHEMA),
    ).collect()
    assert len(scores) == len(ROWS) + len(EDGE_CASE_DOCUMENTS)
    assert all(0 <= row.score <= 1 for row in scores)
    score_by_id = dict(scores)
    assert (score_by_id[1], score_by_id[6]) == pytest.approx(
        (score_by_id[2], score_by_id[8])
    )


@pytest.mark.parametrize(("labels", "score"), [([], 0.5), ([(4, 1), (5, 1)], 0.75)])
def test_scores_fall_back_to_prior_when_a_class_is_missing(spark, labels, score):
    scores_df = fit_and_score(
        documents(spark, EDGE_CASE_DOCUMENTS), table(spark, labels, LABEL_SCHEMA)
    )
    assert [
        value for (value,) in collect_row_counts(scores_df, "score")
    ] == pytest.approx([score])


def test_empty_input_returns_no_scores(spark):
    assert (
        fit_and_score(documents(spark, []), table(spark, LABELS, LABEL_SCHEMA)).count()
        == 0
    )
