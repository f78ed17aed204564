"""A document quality classifier: kernel ridge regression on text statistics, calibrated to probabilities.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-size linear model. Each
partition computes partial sums of the normal equations, so training uses all labelled rows and only the aggregates
reach the driver. Isotonic regression on leave-one-out scores then maps scores to the probability of high quality.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from docketry.llm.batches import (
    Batches,
    flatten_list_column,
    to_list_column,
    rebatch_by_text_size,
)
from docketry.llm.corpus import materialize_and_clean_shuffle, select_document_texts
from docketry.llm.text_statistics import STATISTICS, text_statistics
from docketry.sources.scratch import discard

_TEXT_BYTES_PER_BATCH = 2**22
_TRAINING_ROWS_PER_TASK = 25_000
# Scores are clipped to [-1, 2] and binned in steps of 0.001 before calibration.
_SCORE_STEPS, _SCORE_RANGE = 1000, (-1, 2)


@dataclass(frozen=True)
class FourierFeatures:
    """Maps text statistics to random features whose inner products approximate a Gaussian kernel."""

    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, bandwidths: np.ndarray, n_features: int, seed: int
    ) -> FourierFeatures:
        """Sample random features for a kernel with the given bandwidth per statistic."""
        rng = np.random.default_rng(seed)
        frequencies = (
            rng.normal(size=(len(bandwidths), n_features)) / bandwidths[:, None]
        )
        return cls(frequencies, rng.uniform(0, 2 * np.pi, n_features))

    def of(self, statistics: np.ndarray) -> np.ndarray:
        """Transform each row of statistics into a feature vector."""
        return np.cos(statistics @ self.frequencies + self.phases) * math.sqrt(
            2 / len(self.phases)
        )


@dataclass(frozen=True)
class QualityModel:
    """A ridge model with the positive-class `prior` as its intercept and a monotonic calibration `curve`."""

    features: FourierFeatures
    prior: float
    weights: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, stats_df: DataFrame) -> DataFrame:
        """Return `doc_id` and a calibrated `score` in [0, 1] for each row produced by `describe`."""

        def score_batches(batches: Batches) -> Batches:
            for batch in batches:
                raw_scores = (
                    self.prior
                    + self.features.of(_statistics_matrix(batch)) @ self.weights
                )
                yield pa.record_batch(
                    {
                        "doc_id": batch["doc_id"],
                        "score": np.interp(raw_scores, *self.curve),
                    }
                )

        return stats_df.mapInArrow(score_batches, "doc_id long, score double")


def classify_quality(
    docs: DataFrame, labels: DataFrame, threshold: float = 0.3
) -> DataFrame:
    """Train on `labels.quality` and return each document's `doc_id`, `score` and `predicted` (1 if score >= threshold).

    A score depends only on the text; null and empty texts are scored like any other. See `fit_quality_model` for
    label handling and `corpus` for other input edge cases.
    """
    stats_df = materialize_and_clean_shuffle(describe(docs))
    scored_df = fit_quality_model(stats_df, labels).score(stats_df)
    return scored_df.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def describe(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and the `statistics` computed over each document's full text."""

    def compute_statistics(batches: Batches) -> Batches:
        for chunk in rebatch_by_text_size(batches, _TEXT_BYTES_PER_BATCH):
            values = np.concatenate(
                [text_statistics(text) for text in chunk["text"].to_pylist()]
            )
            statistics = to_list_column(
                values, len(STATISTICS) * np.arange(len(chunk) + 1)
            )
            yield pa.record_batch({"doc_id": chunk["doc_id"], "statistics": statistics})

    return select_document_texts(docs).mapInArrow(
        compute_statistics, "doc_id long, statistics array<double>"
    )


def fit_quality_model(
    stats_df: DataFrame,
    labels: DataFrame,
    n_features: int = 256,
    bandwidth: float = 4,
    ridge: float = 0.1,
    seed: int = 0,
) -> QualityModel:
    """Fit a model on the `describe` rows that have a `quality` of 0 or 1 in `labels`; other labels are ignored.

    `bandwidth` is in standard deviations of each statistic over all documents. Multiple labels for a document are
    averaged. If all labels are equal, every score is that label; with no labels, every score is 0.5.
    """
    stddevs = stats_df.agg(
        *(F.stddev_pop(F.col("statistics")[i]) for i in range(len(STATISTICS)))
    ).first()
    # Floor the standard deviation so that outliers in a near-constant statistic do not dominate the kernel distance.
    features = FourierFeatures.draw(
        bandwidth * np.array([max(s or 0, 0.02) for s in stddevs]), n_features, seed
    )

    mean_labels_df = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("label"))
    )
    labelled_df = materialize_and_clean_shuffle(
        stats_df.join(mean_labels_df, "doc_id").drop("doc_id")
    )
    n_rows, prior = labelled_df.agg(
        F.count("*"), F.coalesce(F.avg("label"), F.lit(0.5))
    ).first()
    training_df = labelled_df.coalesce(n_rows // _TRAINING_ROWS_PER_TASK + 1)

    gram, moments = _normal_equations(training_df, features, prior)
    # Invert by eigendecomposition: the threaded LU in `inv` and `solve` can hang in a process that has forked a JVM.
    eigenvalues, eigenvectors = np.linalg.eigh(gram)
    inverse = eigenvectors / (eigenvalues + ridge) @ eigenvectors.T
    weights = inverse @ moments
    score_bins = _leave_one_out_scores(
        training_df, features, prior, weights, inverse
    ) or [(prior, prior, 1)]
    discard(labelled_df)
    scores, positive_rates, bin_counts = map(np.array, zip(*score_bins))
    return QualityModel(
        features,
        prior,
        weights,
        (scores, isotonic_regression(positive_rates, bin_counts)),
    )


def isotonic_regression(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Return the non-decreasing weighted least-squares fit, using the pool adjacent violators algorithm (PAVA)."""
    pools: list[np.ndarray] = []
    for value, weight in zip(values, weights):
        pool = np.array([value * weight, weight, 1.0])
        while pools and pools[-1][0] / pools[-1][1] > pool[0] / pool[1]:
            pool += pools.pop()
        pools.append(pool)
    totals, pooled_weights, lengths = np.array(pools).T
    return np.repeat(totals / pooled_weights, lengths.astype(int))


def _statistics_matrix(batch: pa.RecordBatch) -> np.ndarray:
    return flatten_list_column(batch["statistics"])[0].reshape(-1, len(STATISTICS))


def _normal_equations(
    training_df: DataFrame, features: FourierFeatures, prior: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute Z'Z and Z'(y - prior) over all rows, where Z is the feature matrix and y is the label vector."""
    shape = len(features.phases), len(features.phases) + 1

    def compute_partial_sums(batches: Batches) -> Batches:
        sums = np.zeros(shape)
        for batch in batches:
            feature_matrix = features.of(_statistics_matrix(batch))
            sums += feature_matrix.T @ np.column_stack(
                [feature_matrix, batch["label"].to_numpy() - prior]
            )
        yield pa.record_batch({"cell": np.arange(sums.size), "value": sums.ravel()})

    cells = (
        training_df.mapInArrow(compute_partial_sums, "cell long, value double")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    total = np.zeros(shape)
    total.flat[cells[0].to_numpy()] = cells[1].to_numpy()
    return total[:, :-1], total[:, -1]


def _leave_one_out_scores(
    training_df: DataFrame,
    features: FourierFeatures,
    prior: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, float, int]]:
    """Bin the leave-one-out scores and return (score, mean label, row count) per bin, in ascending score order."""

    def compute_binned_scores(batches: Batches) -> Batches:
        for batch in batches:
            feature_matrix = features.of(_statistics_matrix(batch))
            labels = batch["label"].to_numpy()
            leverage = ((feature_matrix @ inverse) * feature_matrix).sum(axis=1)
            loo_scores = labels - (labels - prior - feature_matrix @ weights) / (
                1 - leverage
            )
            binned_scores = (
                np.round(np.clip(loo_scores, *_SCORE_RANGE) * _SCORE_STEPS)
                / _SCORE_STEPS
            )
            yield pa.record_batch({"score": binned_scores, "label": labels})

    scored_df = training_df.mapInArrow(
        compute_binned_scores, "score double, label double"
    )
    return sorted(
        scored_df.groupBy("score").agg(F.avg("label"), F.count("*")).collect()
    )
