"""Classify document quality using calibrated kernel ridge regression over text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with a fixed-width
linear model. Its normal equations are sums over rows, so every labelled row is used and each
partition emits only one small matrix. Isotonic regression then calibrates ridge scores into
probabilities. It is fitted on leave-one-out scores, which ridge regression gives in closed form.

For out-of-distribution text, the ridge score is just the positive label rate plus noise, which
would let unseen kinds of low-quality text through. The model's predictive variance detects these
cases: scores shrink to zero as it approaches the variance of a text unlike any training example.
"""

import math
import string
import zlib
from collections import Counter
from dataclasses import dataclass
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    greatest,
    lit,
    stddev_pop,
    zeroifnull,
)

from ratewright.functions.hashing import DEFAULT_SEED
from ratewright.llm.kernels import apply_text_udf, sliced_udf
from ratewright.operators.arrays import (
    Batches,
    to_nonzero_cells,
    ridge_inverse,
    sum_partition_arrays,
    to_matrix,
)
from ratewright.sources.workspace import materialize

# Byte classes whose relative frequencies in a text are used as features.
_BYTE_CLASSES = {
    "capitals": string.ascii_uppercase,
    "digits": string.digits,
    "spacing": string.whitespace,
    "sentence_marks": ".,;:",
    "other_marks": "".join(char for char in string.punctuation if char not in ".,;:"),
}
_BYTE_CLASS_MATRIX = np.array(
    [np.isin(range(256), list(chars.encode())) for chars in _BYTE_CLASSES.values()]
)

STATISTIC_NAMES = (
    *_BYTE_CLASSES,
    "log_words",
    "log_word_bytes",
    "log_line_words",
    "distinct_words",
    "distinct_word_pairs",
    "commonest_word",
    "stutters",
    "distinct_lines",
    "compressed_size",
)

# Prevents a statistic that is nearly constant in training from making normal texts look like outliers.
_MIN_STDDEV = 0.05

# Ridge scores target 0 or 1. For calibration they are clipped to this range and rounded to this step.
_SCORE_RANGE = (-1.0, 2.0)
_SCORE_STEP = 0.001


def text_statistics(text: Column | str) -> Column:
    """Compute a full text's statistics in ``STATISTIC_NAMES`` order; all zero if null or blank."""
    return apply_text_udf(_compute_statistics, "array<double>", text)


@dataclass(frozen=True)
class FourierFeatures:
    """A random feature map whose inner products approximate a Gaussian kernel."""

    center: np.ndarray
    frequencies: np.ndarray

    @property
    def width(self) -> int:
        """The number of features: a cosine and a sine for each frequency."""
        return 2 * self.frequencies.shape[1]

    def __call__(self, statistics: pa.Array) -> np.ndarray:
        angles = (
            to_matrix(statistics, len(self.center)) - self.center
        ) @ self.frequencies
        return np.hstack([np.cos(angles), np.sin(angles)]) * math.sqrt(2 / self.width)


@dataclass(frozen=True)
class QualityModel:
    """Ridge weights, the regularized Gram matrix's ``inverse`` and an isotonic calibration curve."""

    features: FourierFeatures
    intercept: float
    weights: np.ndarray
    inverse: np.ndarray
    curve: tuple[np.ndarray, np.ndarray]

    def score(self, statistics: Column | str) -> Column:
        """Predict the probability of label 1 from a ``text_statistics`` column.

        Out-of-distribution texts, which usually include empty ones, score like negative examples.
        """

        def score_batch(values: pa.Array) -> pa.Array:
            feature_matrix = self.features(values)
            confidence = _biweight_confidence(
                _leverage(feature_matrix, self.inverse), self.inverse
            )
            ridge_scores = self.intercept + feature_matrix @ self.weights
            return pa.array(np.interp(confidence * ridge_scores, *self.curve))

        return sliced_udf(lambda: score_batch, "double")(statistics)

    def keep_good(
        self, docs_df: DataFrame, min_score: float, text_col: str = "text"
    ) -> DataFrame:
        """Filter to rows that score at least ``min_score``, leaving them unchanged. Does not shuffle.

        Each row is scored on its text alone, and null text is treated as empty.
        """
        return docs_df.filter(self.score(text_statistics(text_col)) >= min_score)


def fit_quality_model(
    examples_df: DataFrame,
    statistics_col: str = "statistics",
    label_col: str = "quality",
    n_frequencies: int = 128,
    bandwidth: float = 4.0,
    penalty: float = 0.05,
    seed: int = DEFAULT_SEED,
) -> QualityModel:
    """Fit a model on all rows of ``examples_df`` with non-null statistics and a label of 0 or 1.

    ``bandwidth`` is the kernel bandwidth, in standard deviations of the statistics. Rows are not
    deduplicated, and other columns are ignored. If all labels are equal, every text gets that
    score. If there are no labelled rows, every text scores 1.
    """
    label = col(label_col).cast("double").alias("label")
    train_df = examples_df.select(col(statistics_col).alias("statistics"), label)
    train_df = materialize(
        train_df.filter("statistics IS NOT NULL AND label IN (0, 1)")
    )

    columns = [col("statistics")[index] for index in range(len(STATISTIC_NAMES))]
    intercept, means, stddevs = train_df.agg(
        coalesce(avg("label"), lit(1.0)),
        array(*(zeroifnull(avg(column)) for column in columns)),
        array(*(greatest(stddev_pop(column), lit(_MIN_STDDEV)) for column in columns)),
    ).first()
    directions = np.random.default_rng(seed).standard_normal(
        (len(STATISTIC_NAMES), n_frequencies)
    )
    features = FourierFeatures(
        np.array(means), directions / (bandwidth * np.c_[stddevs])
    )

    gram, moments = _normal_equations(train_df, features, intercept)
    inverse = ridge_inverse(gram, penalty)
    weights = inverse @ moments
    histogram = _leave_one_out_histogram(
        train_df, features, intercept, weights, inverse
    )
    curve = fit_isotonic_curve(histogram or [(0.0, 1, 1.0)])
    return QualityModel(features, intercept, weights, inverse, curve)


def fit_isotonic_curve(
    histogram: list[tuple[float, int, float]],
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a non-decreasing curve to ``(score, n_rows, n_positive)`` by pooling adjacent violators.

    The curve is constant within each pool and should be linearly interpolated between pools.
    """
    pools: list[tuple[float, float, int, float]] = []
    for score, n_rows, n_positive in sorted(histogram):
        min_score = score
        while pools and pools[-1][3] * n_rows >= n_positive * pools[-1][2]:
            min_score, _, pooled_rows, pooled_positive = pools.pop()
            n_rows = n_rows + pooled_rows
            n_positive = n_positive + pooled_positive
        pools.append((min_score, score, n_rows, n_positive))
    points = {bound: positive / n for *bounds, n, positive in pools for bound in bounds}
    return np.array(list(points)), np.array(list(points.values()))


def _normal_equations(
    train_df: DataFrame, features: FourierFeatures, intercept: float
) -> tuple[np.ndarray, np.ndarray]:
    """Compute ``Z'Z`` and ``Z'(y - intercept)`` by summing per-partition results element-wise."""
    shape = (features.width, features.width + 1)

    def sum_partition(batches: Batches) -> Batches:
        total = np.zeros(shape)
        for batch in batches:
            feature_matrix = features(batch["statistics"])
            total += feature_matrix.T @ np.column_stack(
                [feature_matrix, batch["label"].to_numpy() - intercept]
            )
        yield to_nonzero_cells(np.triu(total))

    augmented = sum_partition_arrays(train_df, sum_partition, shape)
    upper = augmented[:, :-1]
    return upper + np.triu(upper, 1).T, augmented[:, -1]


def _leave_one_out_histogram(
    train_df: DataFrame,
    features: FourierFeatures,
    intercept: float,
    weights: np.ndarray,
    inverse: np.ndarray,
) -> list[tuple[float, int, float]]:
    """Return ``(score, n_rows, n_positive)`` for each bin of leave-one-out scores."""

    def score_batches(batches: Batches) -> Batches:
        for batch in batches:
            feature_matrix = features(batch["statistics"])
            labels = batch["label"].to_numpy()
            leverage = _leverage(feature_matrix, inverse)
            loo_scores = labels - (labels - intercept - feature_matrix @ weights) / (
                1 - leverage
            )
            loo_scores *= _biweight_confidence(leverage / (1 - leverage), inverse)
            steps = np.rint(np.clip(loo_scores, *_SCORE_RANGE) / _SCORE_STEP).astype(
                np.int64
            )
            yield pa.record_batch({"step": steps, "label": labels})

    scored_df = train_df.mapInArrow(score_batches, "step long, label double")
    histogram = scored_df.groupBy("step").agg(count("*"), F.sum("label")).collect()
    return [
        (step * _SCORE_STEP, n_rows, n_positive)
        for step, n_rows, n_positive in histogram
    ]


def _leverage(feature_matrix: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    """Return the variance of each row's ridge score, relative to the label noise variance."""
    return ((feature_matrix @ inverse) * feature_matrix).sum(axis=1)


def _biweight_confidence(leverage: np.ndarray, inverse: np.ndarray) -> np.ndarray:
    """Return Tukey's biweight: 1 near the training data, decaying smoothly to 0 far from it.

    An out-of-distribution text's feature vector points in a random direction, so its expected
    leverage is the mean of the diagonal of ``inverse``. Normalizing by that keeps the decay
    consistent across training set sizes.
    """
    novelty = np.minimum(leverage / inverse.diagonal().mean(), 1)
    return (1 - novelty**2) ** 2


def _compute_statistics(text: bytes) -> list[float]:
    words = text.split()
    if not words:
        return [0.0] * len(STATISTIC_NAMES)
    n_words, word_counts = len(words), Counter(words)
    lines = [line for line in text.split(b"\n") if line.strip()]
    byte_counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    return [
        *(_BYTE_CLASS_MATRIX @ byte_counts / len(text)).tolist(),
        math.log(n_words),
        math.log(len(text) / n_words),
        math.log(n_words / len(lines)),
        len(word_counts) / n_words,
        (len(set(zip(words, words[1:]))) + 1) / n_words,
        (max(word_counts.values()) - 1) / n_words,
        sum(map(eq, words, words[1:])) / n_words,
        len(set(lines)) / len(lines),
        min(len(zlib.compress(text, 1, wbits=-15)) / len(text), 1.0),
    ]
