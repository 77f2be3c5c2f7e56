"""Training data sampling for classifiers, and logistic regression for a small number of features."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docmart.llm.support.frames import sanitize_text
from docmart.llm.support.scratch import ScratchStorage

NUM_FOLDS = 5


def sample_labelled_documents(
    documents: DataFrame,
    labels: DataFrame,
    label: str,
    max_examples: int,
    max_bytes: int,
    doc_id: str,
    text: str,
) -> DataFrame:
    """Return a deterministic sample (text, label, fold) of at most ``max_examples`` ids and ``max_bytes`` of text.

    Texts are never truncated. Labels other than 0 and 1 are ignored, as are ids with conflicting labels or no
    matching document. Identical texts are assigned to the same one of the ``NUM_FOLDS`` folds.
    """
    label_col = F.col("label")
    sample_key = F.xxhash64("id").alias("lot")
    valid_labels_df = labels.select(
        F.col(doc_id).alias("id"), F.col(label).cast("int").alias("label")
    ).filter(label_col.isin(0, 1))
    consistent_labels_df = (
        valid_labels_df.groupBy("id")
        .agg(F.avg(label_col).alias("label"))
        .filter(label_col.isin(0, 1))
    )
    texts = documents.select(
        F.col(doc_id).alias("id"), sanitize_text(text).alias("text")
    )
    sampled_labels_df = (
        consistent_labels_df.join(texts.select("id").distinct(), "id")
        .orderBy(sample_key, "id")
        .limit(max_examples)
    )
    fold = F.pmod(F.xxhash64("text"), F.lit(NUM_FOLDS)).cast("int").alias("fold")
    examples = texts.join(F.broadcast(sampled_labels_df), "id").select(
        "text", label_col.cast("int").alias("label"), fold, sample_key
    )
    sample = ScratchStorage(documents.sparkSession).write(examples)
    sizes = (
        sample.groupBy("lot")
        .agg(F.sum(F.octet_length("text")).alias("bytes"))
        .toArrow()
        .sort_by("lot")
    )
    cutoff_index = int(
        np.searchsorted(np.cumsum(sizes["bytes"].to_numpy()), max_bytes, "right")
    )
    return (
        sample.filter(F.col("lot") < sizes["lot"][cutoff_index].as_py())
        if cutoff_index < len(sizes)
        else sample
    ).drop("lot")


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))


def fit_logistic(
    features: np.ndarray, targets: np.ndarray, prior: np.ndarray, pull: float
) -> np.ndarray:
    """Fit logistic regression weights by damped Newton steps, L2-regularised towards ``prior`` with strength ``pull``.

    The result is independent of row order and equals the prior for empty input.
    """
    order = np.lexsort([targets, *features.T])
    features, targets = features[order], targets[order]

    def loss(weights: np.ndarray) -> float:
        margins = features @ weights
        return np.sum(np.logaddexp(0, margins) - targets * margins) + pull / 2 * np.sum(
            (weights - prior) ** 2
        )

    weights = prior.astype(float)
    for _ in range(100):
        probabilities = sigmoid(features @ weights)
        gradient = features.T @ (probabilities - targets) + pull * (weights - prior)
        hessian = (
            features.T * probabilities * (1 - probabilities)
        ) @ features + pull * np.eye(len(prior))
        step = np.linalg.solve(hessian, gradient)
        while loss(weights - step) > loss(weights):
            step /= 2
        weights = weights - step
        if np.abs(step).max() < 1e-9:
            break
    return weights
