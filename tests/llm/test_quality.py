import numpy as np
import pyarrow as pa
import pytest

from kerbtime.llm.labels import clean_binary_labels
from kerbtime.llm.quality import (
    PRIOR_WORDS,
    FEATURE_NAMES,
    extract_features,
    fit_quality_model,
)
from tests.build import create_df
from tests.llm.corpus import (
    LABELS_SCHEMA,
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    with_clashing_columns,
)

# Synthetic corruptions used to generate low-quality texts.
TEXT_CORRUPTIONS = [
    lambda text: " | ".join(text.split()),
    lambda text: "!! ".join(text.upper().split()),
    lambda text: " ".join(word for word in text.split()[:12] for _ in range(10)),
]
TEXTS = [
    (
        TEXT_CORRUPTIONS[n % 3](generate_text(n))
        if n % 4 == 0
        else generate_text(n, 30 + 5 * n)
    )
    for n in range(120)
]
TRUE_LABELS = [int(n % 4 != 0) for n in range(120)]


def scores(spark, label_rows, texts, **fit_kwargs) -> list[float]:
    labels = clean_binary_labels(create_df(spark, LABELS_SCHEMA, label_rows), "quality")
    docs = with_clashing_columns(documents(spark, TEXTS)).repartition(3)
    model = fit_quality_model(docs, labels, **fit_kwargs)
    return column(documents(spark, texts).withColumn("score", model.score()), "score")


def test_features_match_hand_computed_values():
    (features,) = extract_features(pa.array(["AB AB ### long.\nx 4"]))
    ratios = dict(zip(FEATURE_NAMES, np.sin(features) ** 2))
    assert ratios.pop("words_per_character") == pytest.approx(6 / 14)
    assert {
        name: round(ratio * (6 + PRIOR_WORDS), 9) for name, ratio in ratios.items()
    } == {
        "words": 6,
        "lines": 1,
        "distinct": 5,
        "stuttered": 1,
        "shouted": 2,
        "only_signs": 1,
        "with_signs": 1,
        "with_digits": 1,
        "ending_sentence": 1,
        "short": 3,
    }


@pytest.mark.parametrize("limit", [0, 1_000])
def test_scores_match_gaussian_posterior_with_covariance_shrinkage(spark, limit):
    train_features = extract_features(pa.array(TEXTS))
    labels = np.array(TRUE_LABELS)
    class_covs = [
        np.cov(train_features[labels == label].T, bias=True) for label in (0, 1)
    ]
    pooled_cov = np.average(class_covs, axis=0, weights=np.bincount(labels))
    test_texts = [generate_text(n, 100) + " | x" * n for n in range(12)]
    test_features = extract_features(pa.array(test_texts))
    log_joint = []
    for label in (0, 1):
        covariance = (
            0.81 * class_covs[label]
            + 0.09 * pooled_cov
            + np.diag(0.1 * train_features.var(axis=0) + 1e-6)
        )
        centred = test_features - train_features[labels == label].mean(axis=0)
        mahalanobis_sq = np.sum(centred @ np.linalg.inv(covariance) * centred, axis=1)
        prior = np.sum(labels == label) + 1
        log_joint.append(
            np.log(prior) - (np.linalg.slogdet(covariance)[1] + mahalanobis_sq) / 2
        )
    expected = 1 / (1 + np.exp(log_joint[0] - log_joint[1]))
    actual = scores(spark, enumerate(TRUE_LABELS), test_texts, broadcast_labels=limit)
    assert actual == pytest.approx(expected, rel=1e-6)


def test_classifies_unseen_texts_and_scores_edge_cases(spark):
    junk_with_clean_prefix = generate_text(1) + TEXT_CORRUPTIONS[0](
        generate_text(2, 300_000)
    )
    texts = [*TEXTS[60:], junk_with_clean_prefix, *EDGE_CASE_TEXTS]
    actual = scores(spark, enumerate(TRUE_LABELS[:60]), texts)
    assert [int(score >= 0.5) for score in actual[:61]] == [*TRUE_LABELS[60:], 0]
    assert all(0 <= score <= 1 for score in actual)
    assert actual[61] == actual[62]


def test_clean_text_scores_above_threshold_at_any_length(spark):
    texts = [generate_text(7, num_words) for num_words in (3, 12, 5_000, 400_000)]
    assert min(scores(spark, enumerate(TRUE_LABELS), texts)) > 0.5


def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    invalid_labels = [(0, None), (None, 1), (3, 0), (3, 1), (5, 7)]
    assert scores(spark, invalid_labels, ["a", None]) == pytest.approx([0.5, 0.5])
    assert scores(spark, [(1, 1), (2, 1), (2, 1)], ["a | b"]) == pytest.approx([0.75])
