"""Document quality classification using regularised quadratic discriminant analysis (Friedman, 1989).

Each class is modelled as a Gaussian over a few transformed text features. High-quality text clusters tightly while
low-quality text varies in many directions. Per-class covariances capture this; a linear decision boundary can't.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchframe.llm.frames import (
    clean_binary_labels,
    select_id_and_text,
    checkpoint_to_storage,
)
from matchframe.llm.text import Measures, with_text_measures

# The (numerator, denominator) measures of each ratio feature.
RATIO_FEATURES = [
    ("n_symbols", "word_chars"),
    ("n_capitals", "word_chars"),
    ("n_non_letters", "word_chars"),
    ("n_short_words", "n_words"),
    ("n_dup_words", "n_words"),
    ("n_dup_pairs", "n_words"),
    ("n_dup_lines", "n_lines"),
]
NUM_FEATURES = len(RATIO_FEATURES) + 2
_MIN_VARIANCE = 1e-4


def extract_features(text: Column) -> Column:
    """Return a text's log word count, log mean word length and arcsine square roots of :data:`RATIO_FEATURES`.

    These transforms make counts and proportions approximately normal. Null or empty text yields all zeros.
    """

    def build_vector(measures: Measures) -> Column:
        def safe_ratio(numerator: str, denominator: str) -> Column:
            return measures[numerator] / F.greatest(measures[denominator], F.lit(1))

        ratios = [F.asin(F.sqrt(safe_ratio(*feature))) for feature in RATIO_FEATURES]
        return F.array(
            F.log1p(measures["n_words"]),
            F.log1p(safe_ratio("word_chars", "n_words")),
            *ratios,
        )

    return with_text_measures(
        text, lambda measures: measures.knowing(["word_chars"], build_vector)
    )


@dataclass(frozen=True)
class Gaussian:
    """A class's mean and the lower Cholesky factor of its covariance, precomputed for scoring."""

    mean: np.ndarray
    cholesky: np.ndarray

    def log_density(self, features: np.ndarray) -> np.ndarray:
        """Return the log density up to a constant: -0.5 * (squared Mahalanobis distance + log determinant)."""
        whitened = np.linalg.solve(self.cholesky, (features - self.mean).T)
        return -0.5 * (whitened**2).sum(axis=0) - np.log(self.cholesky.diagonal()).sum()


@dataclass(frozen=True)
class Discriminant:
    """The prior log odds of label 1 and a Gaussian per label. ``classes`` is empty unless both had examples."""

    prior_log_odds: float
    classes: Sequence[Gaussian]

    @classmethod
    def fit(
        cls, examples: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
    ) -> "Discriminant":
        """Fit the model on the ``label`` and ``statistics`` columns of all rows, in a single aggregation.

        Each class covariance is blended with the pooled covariance by ``pooling``, then with the diagonal of
        overall variances by ``shrinkage``. This keeps the fit stable with constant features or very small classes.
        """
        if not (0 <= pooling <= 1 and 0 < shrinkage <= 1):
            raise ValueError(
                "pooling must be from 0 to 1, and shrinkage above 0 and at most 1"
            )
        counts, means, covariances = _compute_class_moments(examples)
        prior_log_odds = float(np.log((counts[1] + 1) / (counts[0] + 1)))
        if not counts.all():
            return cls(prior_log_odds, [])
        weights = counts / counts.sum()
        pooled = np.average(covariances, axis=0, weights=weights)
        variances = np.maximum(
            pooled.diagonal() + weights.prod() * (means[1] - means[0]) ** 2,
            _MIN_VARIANCE,
        )
        shrunk = (1 - shrinkage) * (
            (1 - pooling) * covariances + pooling * pooled
        ) + shrinkage * np.diag(variances)
        return cls(
            prior_log_odds,
            [Gaussian(*params) for params in zip(means, np.linalg.cholesky(shrunk))],
        )

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        log_odds = np.full(len(features), self.prior_log_odds)
        if self.classes:
            log_odds += self.classes[1].log_density(features) - self.classes[
                0
            ].log_density(features)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, features: Column) -> Column:
        """Return the probability of label 1 for a feature vector from :func:`extract_features`."""

        @F.arrow_udf("double")
        def probability(vectors: pa.Array) -> pa.Array:
            return pa.array(
                self.probabilities(
                    vectors.flatten().to_numpy().reshape(-1, NUM_FEATURES)
                )
            )

        return probability(features)


def _compute_class_moments(
    examples: DataFrame,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Compute the count, mean and covariance of each class."""
    rows, columns = np.triu_indices(NUM_FEATURES)
    means_sql = ", ".join(f"avg(statistics[{i}])" for i in range(NUM_FEATURES))
    products_sql = ", ".join(
        f"avg(statistics[{row}] * statistics[{column}])"
        for row, column in zip(rows, columns)
    )
    moments = examples.groupBy("label").agg(
        F.count("*"), F.expr(f"array({means_sql})"), F.expr(f"array({products_sql})")
    )
    counts = np.zeros(2)
    means = np.zeros((2, NUM_FEATURES))
    products = np.zeros((2, NUM_FEATURES, NUM_FEATURES))
    for label, count, mean, upper_triangle in moments.collect():
        counts[label], means[label] = count, mean
        products[label, rows, columns] = products[label, columns, rows] = upper_triangle
    return counts, means, products - means[:, :, None] * means[:, None, :]


def score_quality(
    docs: DataFrame, labels: DataFrame, pooling: float = 0.05, shrinkage: float = 0.05
) -> DataFrame:
    """Fit on all ``labels`` (``doc_id``, ``label``) and return each row's ``doc_id`` and ``score``, from 0 to 1.

    Texts are read once, without truncation; null text is scored as empty. Identical texts get identical scores,
    duplicate rows are preserved, and rows with a null id are scored but not used for training. Null labels are ignored.
    If either class has no examples, every score is the smoothed proportion of label 1, which is 0.5 without labels.
    Other columns are not read, so they can't cause name collisions. Empty input returns no rows.
    """
    features = checkpoint_to_storage(
        select_id_and_text(docs).select(
            "doc_id", extract_features(F.col("text")).alias("statistics")
        )
    )
    model = Discriminant.fit(
        features.join(clean_binary_labels(labels), "doc_id"), pooling, shrinkage
    )
    return features.select("doc_id", model.score(F.col("statistics")).alias("score"))
