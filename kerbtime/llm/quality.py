"""Document quality classifier using regularised quadratic discriminant analysis (QDA).

Each class is modelled as a Gaussian over eleven transformed features. Per-class counts, sums and
sums of squares are aggregated over all labelled documents, and only those are collected to the
driver. Scoring compares the two log densities, using precomputed Cholesky factors for the
Mahalanobis terms.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, broadcast, col, count, lit

from kerbtime.llm.arrays import to_list_array, run_starts
from kerbtime.llm.texts import map_texts, split_words
from kerbtime.operators.joins import join_salted
from kerbtime.scratch import materialize_with_metric

# Each pattern defines a feature: the fraction of a text's words that match it.
WORD_PATTERNS = {
    "shouted": r"^\P{Ll}*\p{Lu}\P{Ll}*\p{Lu}\P{Ll}*$",
    "only_signs": r"^[^\pL\pN]+$",
    "with_signs": r"[^\pL\pM\pN]{3}|[!?]{2}",
    "with_digits": r"\pN",
    "ending_sentence": r"\pL[.!?]$",
    "short": r"^\pL{1,3}$",
}
FEATURE_NAMES = (
    "words",
    "lines",
    "distinct",
    "stuttered",
    *WORD_PATTERNS,
    "words_per_character",
)
# Smoothing term added to word-count denominators, so that a few words are never strong evidence.
PRIOR_WORDS = 10
# Distinct words are counted per passage of this length, to make long and short texts comparable.
PASSAGE_WORDS = 64
MAX_BROADCAST_LABELS = 1_000_000


def extract_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURE_NAMES` per text, as arcsine-square-root transformed ratios.

    The transform stabilises variance and keeps features in the same range for any text length.
    """
    vocabulary, word_ids, text_ids = split_words(texts)

    def sum_per_text(weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(text_ids, weights, len(texts))

    def count_runs(values: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[run_starts(values)], minlength=len(texts))

    n_words = sum_per_text()
    positions = np.arange(len(text_ids)) - (np.cumsum(n_words) - n_words)[text_ids]
    counts = [
        n_words,
        pc.count_substring(texts, "\n").to_numpy().clip(0, n_words),
        count_runs(
            np.sort(
                np.cumsum(positions % PASSAGE_WORDS == 0) * len(vocabulary) + word_ids
            )
        ),
        n_words - count_runs(text_ids * len(vocabulary) + word_ids),
        *(
            sum_per_text(
                np.asarray(pc.match_substring_regex(vocabulary, pattern))[word_ids]
            )
            for pattern in WORD_PATTERNS.values()
        ),
    ]
    n_chars = sum_per_text(pc.utf8_length(vocabulary).to_numpy()[word_ids])
    ratios = np.vstack(
        [counts / (n_words + PRIOR_WORDS), n_words / np.maximum(n_chars, 1)]
    )
    return np.arcsin(np.sqrt(ratios)).T


@dataclass(frozen=True)
class Gaussian:
    """A class-conditional Gaussian.

    `whitening` is the inverse Cholesky factor; `offset` holds the log-prior and determinant terms.
    """

    mean: np.ndarray
    whitening: np.ndarray
    offset: float

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray, prior: float) -> "Gaussian":
        """Build a Gaussian using the Cholesky decomposition of `covariance`."""
        factor = np.linalg.cholesky(covariance)
        return cls(
            mean, np.linalg.inv(factor), np.log(prior) - np.log(np.diag(factor)).sum()
        )

    def log_density(self, points: np.ndarray) -> np.ndarray:
        """Return log(prior * density), up to a constant shared by all classes."""
        whitened = np.einsum("ij,nj->ni", self.whitening, points - self.mean)
        return self.offset - np.square(whitened).sum(axis=1) / 2


@dataclass(frozen=True)
class QualityModel:
    """A QDA model with one Gaussian each for label 0 (`poor`) and label 1 (`good`)."""

    poor: Gaussian
    good: Gaussian

    def probability(self, points: np.ndarray) -> np.ndarray:
        """Return the posterior probability of label 1 for each feature vector."""
        log_odds = self.good.log_density(points) - self.poor.log_density(points)
        return np.exp(-np.logaddexp(0, -log_odds))

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that each full text is high quality. Null is scored as empty."""

        def score_batch(texts: pa.Array) -> pa.Array:
            return pa.array(self.probability(extract_features(texts)))

        return map_texts(text, lambda: score_batch, "double")


def _extract_feature_lists(texts: pa.Array) -> pa.Array:
    return to_list_array(
        extract_features(texts).ravel(), [len(FEATURE_NAMES)] * len(texts)
    )


def _build_training_examples(
    docs: DataFrame, labels: DataFrame, broadcast_labels: int
) -> DataFrame:
    """Return the `label` and `statistics` of each labelled document, without shuffling text."""
    features = map_texts("text", lambda: _extract_feature_lists, "array<double>").alias(
        "statistics"
    )
    labels, n_labels = materialize_with_metric(
        labels.select("doc_id", "label"), "labels", count("*")
    )
    if n_labels > broadcast_labels:
        return join_salted(
            docs.select("doc_id", features), labels, ["doc_id"], counted_in=docs
        )
    labelled_docs = docs.select("doc_id", "text").join(broadcast(labels), "doc_id")
    return labelled_docs.select("label", features)


def fit_discriminant(
    moments: np.ndarray, pooling: float, shrinkage: float
) -> QualityModel:
    """Fit the model from each label's summed outer products of (1, features) with itself."""
    counts = moments[:, 0, 0]
    sums = moments[:, 0, 1:]
    squares = moments[:, 1:, 1:]
    priors = (counts + 1) / (counts.sum() + 2)
    if not counts.all():
        standard_normal = np.zeros(sums.shape[1]), np.eye(sums.shape[1])
        return QualityModel(*(Gaussian.of(*standard_normal, prior) for prior in priors))

    means = sums / counts[:, None]
    class_covs = squares / counts[:, None, None] - means[:, :, None] * means[:, None, :]
    pooled_cov = np.average(class_covs, axis=0, weights=counts)
    variances = (
        np.diag(squares.sum(axis=0)) / counts.sum()
        - (sums.sum(axis=0) / counts.sum()) ** 2
    )
    blended_covs = (1 - pooling) * class_covs + pooling * pooled_cov
    shrunk_covs = (1 - shrinkage) * blended_covs + np.diag(shrinkage * variances + 1e-6)
    return QualityModel(*map(Gaussian.of, means, shrunk_covs, priors))


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    pooling: float = 0.1,
    shrinkage: float = 0.1,
    broadcast_labels: int = MAX_BROADCAST_LABELS,
) -> QualityModel:
    """Train on all `docs` that have a row in `labels`, the output of `clean_binary_labels`.

    Each class covariance is blended with the pooled covariance by `pooling`, then shrunk towards
    the overall variances by `shrinkage`. Duplicate documents each count, and null text is treated
    as empty. If a class has no examples, every text scores the smoothed prior of label 1, which is
    0.5 for an empty training set.

    Up to `broadcast_labels` labels are broadcast, so features are extracted only for labelled
    documents. Above that, features are extracted for all documents and shuffle-joined to the
    labels. Both strategies produce the same model.
    """
    features = [lit(1.0), *(col("statistics")[i] for i in range(len(FEATURE_NAMES)))]
    rows, columns = np.triu_indices(len(features))
    products = array([F.sum(features[i] * features[j]) for i, j in zip(rows, columns)])
    class_sums = (
        _build_training_examples(docs, labels, broadcast_labels)
        .groupBy("label")
        .agg(products)
    )
    moments = np.zeros((2, len(features), len(features)))
    for label, sums in class_sums.collect():
        moments[label, rows, columns] = moments[label, columns, rows] = sums
    return fit_discriminant(moments, pooling, shrinkage)
