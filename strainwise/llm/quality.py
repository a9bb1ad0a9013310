"""A weakly supervised quality classifier that needs no labelled data.

Heuristic labelling functions vote on every document. Expectation-maximization estimates their
accuracies from their agreement (Dawid and Skene, 1979). The resulting probabilities are used as
soft labels to train a logistic regression on hashed features, which then scores every document,
including those on which the labelling functions abstain or disagree.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, pmod, xxhash64

from strainwise.llm.documents import (
    apply_text_udf,
    select_id_and_text,
    limit_arrow_batch_size,
)
from strainwise.llm.text_signals import CLEAN, JUNK, LABELLING_FUNCTIONS, TextSignals
from strainwise.llm.words import to_list_array

# Pseudo-counts of (correct, incorrect) votes for each labelling function. The priors assume clean
# text is rarely labelled junk, which prevents label switching and keeps an all-clean corpus from
# being split into two classes.
CLEAN_ACCURACY_PRIOR = (19.0, 1.0)
JUNK_ACCURACY_PRIOR = (1.0, 1.0)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model: the clean class prior and each labelling function's per-class accuracy."""

    clean_share: float
    accuracy_on_clean: np.ndarray
    accuracy_on_junk: np.ndarray

    @classmethod
    def fit(
        cls, patterns: np.ndarray, counts: np.ndarray, tolerance: float = 1e-9
    ) -> LabelModel:
        """Run EM to convergence on the distinct vote patterns and their counts."""
        clean_votes = patterns == CLEAN
        junk_votes = patterns == JUNK
        counts = counts * patterns.any(axis=1)

        def estimate_accuracy(
            weights: np.ndarray, is_correct: np.ndarray, prior: tuple
        ) -> np.ndarray:
            return (weights @ is_correct + prior[0]) / (
                weights @ (clean_votes | junk_votes) + sum(prior)
            )

        p_clean = 0.9 * 0.25 ** junk_votes.sum(axis=1)
        while True:
            clean_counts = counts * p_clean
            junk_counts = counts * (1 - p_clean)
            model = cls(
                float((clean_counts.sum() + 2) / (counts.sum() + 3)),
                estimate_accuracy(clean_counts, clean_votes, CLEAN_ACCURACY_PRIOR),
                estimate_accuracy(junk_counts, junk_votes, JUNK_ACCURACY_PRIOR),
            )
            prev_p_clean = p_clean
            p_clean = model.p_clean(patterns)
            if np.abs(p_clean - prev_p_clean).max(initial=0) < tolerance:
                return model

    def p_clean(self, votes: np.ndarray) -> np.ndarray:
        """Return the posterior probability of clean text per row of votes, ignoring abstentions."""
        clean_log_ratio = np.log(self.accuracy_on_clean / (1 - self.accuracy_on_junk))
        junk_log_ratio = np.log(self.accuracy_on_junk / (1 - self.accuracy_on_clean))
        log_likelihood_ratio = (votes == CLEAN) @ clean_log_ratio - (
            votes == JUNK
        ) @ junk_log_ratio
        return _sigmoid(_logit(self.clean_share) + log_likelihood_ratio)


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression on hashed features, and the label model used to train it."""

    labels: LabelModel
    weights: np.ndarray
    intercept: float

    def quality(self) -> Column:
        """Return the probability that the full ``text`` is clean, or 0 if it is null or blank."""

        def score_texts(texts: pa.Array) -> pa.Array:
            signals = TextSignals(texts)
            feature_indices, scales = signals.features(len(self.weights))
            weight_sums = np.bincount(
                signals.texts, self.weights[feature_indices].sum(axis=0), len(texts)
            )
            scores = _sigmoid(weight_sums * scales + self.intercept)
            return pa.array(np.where(signals.words.counts() > 0, scores, 0.0))

        return apply_text_udf(score_texts, "double")

    def score(self, docs: DataFrame, min_quality: float = 0.5) -> DataFrame:
        """Add ``quality_score`` and a ``keep`` flag for scores of at least ``min_quality``."""
        scored = docs.withColumn("quality_score", self.quality())
        return scored.withColumn("keep", col("quality_score") >= min_quality)

    def filter(self, docs: DataFrame, min_quality: float = 0.5) -> DataFrame:
        """Return the rows of ``docs`` that score at least ``min_quality``, unchanged."""
        return docs.filter(self.quality() >= min_quality)


def fit_quality_model(
    docs: DataFrame,
    training_docs: int = 8000,
    n_features: int = 1024,
    l2_penalty: float = 2e-5,
) -> QualityModel:
    """Fit the label model on all of ``docs`` and the logistic regression on a sample.

    The sample is selected by hash and has at most ``training_docs`` rows of ``n_features``
    features, which are fitted in a single task. Scores depend only on ``text``, so ids may be null
    or duplicated, and identical texts get the same score. A model fitted on an empty DataFrame
    keeps every text that has words.
    """
    limit_arrow_batch_size(docs.sparkSession)
    texts = select_id_and_text(docs)
    # Safe to collect: at most 3 ** len(LABELLING_FUNCTIONS) rows, regardless of corpus size.
    vote_counts = sorted(
        texts.groupBy(_weak_label_votes().alias("votes")).count().collect()
    )
    patterns = np.array([row.votes for row in vote_counts], np.int8).reshape(
        -1, len(LABELLING_FUNCTIONS)
    )
    counts = np.array([row["count"] for row in vote_counts], np.int64)
    label_model = LabelModel.fit(patterns, counts)

    hashed_texts = texts.withColumn("lot", xxhash64("doc_id", "text"))
    sampled_texts = hashed_texts.filter(
        pmod("lot", lit(max(int(counts.sum()), 1))) < training_docs
    )
    sample = sampled_texts.select(
        "lot", _training_example(label_model, n_features).alias("example")
    )
    limited_sample = sample.dropDuplicates(["lot"]).orderBy("lot").limit(training_docs)

    def fit_scorer(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inputs = np.ones((training_docs, n_features + 1), np.float32)
        p_clean = []
        for batch in batches:
            features = batch["features"].flatten().to_numpy().reshape(-1, n_features)
            inputs[len(p_clean) : len(p_clean) + len(batch), :-1] = features
            p_clean += batch["p_clean"].to_pylist()
        if p_clean:
            weights = _fit_logistic_regression(
                inputs[: len(p_clean)], np.array(p_clean), l2_penalty
            )
            yield pa.record_batch(
                {"weights": [weights[:-1]], "intercept": weights[-1:]}
            )

    examples = limited_sample.select("example.*").coalesce(1)
    fitted = examples.mapInArrow(
        fit_scorer, "weights array<double>, intercept double"
    ).collect()
    weights, intercept = (
        fitted[0] if fitted else ([0.0] * n_features, _logit(label_model.clean_share))
    )
    return QualityModel(label_model, np.array(weights), intercept)


def _fit_logistic_regression(
    inputs: np.ndarray,
    soft_labels: np.ndarray,
    l2_penalty: float,
    tolerance: float = 1e-9,
) -> np.ndarray:
    """Return the weights that minimize mean cross-entropy with L2 regularization.

    Runs Newton's method with a step-halving line search until the loss improves by no more than
    ``tolerance``.
    """

    def compute_logits(weights: np.ndarray) -> np.ndarray:
        return np.einsum("nd,d->n", inputs, weights)

    def compute_loss(weights: np.ndarray) -> float:
        cross_entropy = (
            np.logaddexp(0, logits := compute_logits(weights)) - soft_labels * logits
        )
        return cross_entropy.mean() + l2_penalty * weights @ weights / 2

    weights, improvement = np.zeros(inputs.shape[1]), np.inf
    while improvement > tolerance:
        p, prev_loss = _sigmoid(compute_logits(weights)), compute_loss(weights)
        gradient = (
            np.einsum("n,nd->d", p - soft_labels, inputs) / len(p)
            + l2_penalty * weights
        )
        row_scales = np.sqrt(p * (1 - p) / len(p), dtype=np.float32)[:, None]
        scaled_blocks = (
            inputs[i : i + 1000] * row_scales[i : i + 1000]
            for i in range(0, len(p), 1000)
        )
        hessian = sum(block.T @ block for block in scaled_blocks) + l2_penalty * np.eye(
            len(weights)
        )
        step = np.linalg.solve(hessian, gradient)
        while (improvement := prev_loss - compute_loss(weights - step)) < 0:
            step /= 2
        weights -= step
    return weights


def _weak_label_votes() -> Column:
    def compute_votes(texts: pa.Array) -> pa.Array:
        return _matrix_to_list_array(TextSignals(texts).votes())

    return apply_text_udf(compute_votes, "array<tinyint>")


def _training_example(label_model: LabelModel, n_features: int) -> Column:
    """Return a struct column with the ``features`` of ``text`` and its soft label ``p_clean``."""

    def build_examples(texts: pa.Array) -> pa.Array:
        signals = TextSignals(texts)
        feature_indices, scales = signals.features(n_features)
        flat_indices = (signals.texts * n_features + feature_indices).ravel()
        counts = np.bincount(flat_indices, minlength=len(texts) * n_features).reshape(
            -1, n_features
        )
        features = _matrix_to_list_array(
            np.multiply(counts, scales[:, None], dtype=np.float32)
        )
        p_clean = pa.array(label_model.p_clean(signals.votes()))
        return pa.StructArray.from_arrays([features, p_clean], ["features", "p_clean"])

    return apply_text_udf(build_examples, "features array<float>, p_clean double")


def _matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    return to_list_array(matrix.ravel(), np.arange(len(matrix) + 1) * matrix.shape[1])


def _logit(p: float) -> float:
    return float(np.log(p / (1 - p)))


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-x.clip(-30, 30)))
