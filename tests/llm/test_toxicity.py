"""Tests for the toxicity classifier. All insults are made up for testing."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest

from kerbtime.llm import string_kernel, toxicity
from tests.build import create_df
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    with_clashing_columns,
)

INSULTS = ["dolthead", "numskull", "clodpoll", "jackfool"]
LABELS_SCHEMA = "doc_id bigint, label int"


def make_toxic_text(seed: int, insult: str, num_prefix_words: int = 60) -> str:
    return f"{generate_text(seed, num_prefix_words)[:-1]} {insult} {generate_text(seed + 1_000, 40)}"


def reference_kernel(left: str, right: str) -> float:
    def extract_features(word: str) -> Counter:
        weights, padded = Counter(), f"^{word}$"
        for a, b, c in itertools.combinations(range(len(padded)), 3):
            if c - a - 2 <= string_kernel.MAX_SKIPPED:
                weights[padded[a], padded[b], padded[c]] += string_kernel.DECAY ** (
                    c - a - 2
                )
        return weights

    def dot(x: Counter, y: Counter) -> float:
        return sum(weight * y[key] for key, weight in x.items())

    x = extract_features(left)
    y = extract_features(right)
    return (dot(x, y) / math.sqrt(dot(x, x) * dot(y, y))) ** string_kernel.DEGREE


@pytest.fixture(scope="module")
def model(spark) -> toxicity.ToxicityModel:
    texts = [
        make_toxic_text(n, INSULTS[n % 4]) if n % 5 == 0 else generate_text(n)
        for n in range(400)
    ]
    labels = create_df(spark, LABELS_SCHEMA, [(n, int(n % 5 == 0)) for n in range(410)])
    docs = with_clashing_columns(documents(spark, [*texts, *EDGE_CASE_TEXTS]))
    return toxicity.fit_toxicity_model(
        docs.union(docs), labels, toxicity.TrainingSettings(300, 1_500, 64)
    )


def scores(spark, model, texts) -> np.ndarray:
    return np.array(
        column(documents(spark, texts).withColumn("score", model.score()), "score")
    )


def test_kernel_matches_subsequence_enumeration():
    landmarks = ["banana", "a", "éclair"]
    words = ["banxana", "ananas", "a", "zzz", "eclair"] * 400
    expected = {
        word: [reference_kernel(word, landmark) for landmark in landmarks]
        for word in set(words)
    }
    matrix = string_kernel.LandmarkKernel(landmarks).matrix(words)
    np.testing.assert_allclose(matrix, [expected[word] for word in words], atol=1e-12)


def test_extract_sentences_returns_distinct_normalised_words(spark):
    docs = documents(spark, ["You F.o-0ol, you! d o l t 42\nNext", "1 2", None])
    assert column(
        docs.withColumn("split", toxicity.extract_sentences("text")), "split"
    ) == [
        [["fool", "you"], ["dolt"], ["next"]],
        [],
        [],
    ]


def test_margin_sums_nearby_words_at_any_offset_in_long_sentence(spark):
    two_word_model = toxicity.ToxicityModel(
        string_kernel.LandmarkKernel(["utter", "dolt"]), np.ones(2), -1.5
    )
    paired_texts = [f"{'ba ' * offset}utter dolt{' ba' * 20}" for offset in range(34)]
    unpaired_texts = [f"utter {'ba ' * 15}dolt", "utter. dolt", "dolt dolt"]
    margins = column(
        documents(spark, paired_texts + unpaired_texts).withColumn(
            "m", two_word_model.margin()
        ),
        "m",
    )
    assert margins == pytest.approx([0.5] * 34 + [-0.5] * 3)


def test_classifies_unseen_texts(spark, model):
    toxic_texts = [make_toxic_text(n, INSULTS[n % 4]) for n in range(500, 540)]
    assert scores(spark, model, toxic_texts).min() > 0.5
    assert scores(spark, model, [generate_text(n) for n in range(600, 700)]).max() < 0.5


def test_detects_obfuscated_insults(spark, model):
    obfuscated_insults = [
        "d.o.l.t.h.e.a.d",
        "n u m s k u l l",
        "clodxpoll",
        "JACK*FOOL",
        "dollthead",
    ]
    assert (
        scores(
            spark, model, [make_toxic_text(7, insult) for insult in obfuscated_insults]
        ).min()
        > 0.5
    )


def test_detects_insult_at_end_of_long_text_and_scores_edge_cases_as_non_toxic(
    spark, model
):
    texts = [
        make_toxic_text(1, INSULTS[0], 400_000),
        generate_text(1, 400_000),
        "ab" * 300_000,
        *EDGE_CASE_TEXTS,
    ]
    actual = scores(spark, model, texts)
    assert 0.5 < actual[0] <= 1 and 0 <= actual[1:].min() and actual[1:].max() < 0.5


def test_falls_back_to_smoothed_prior_when_a_class_is_missing(spark):
    docs = documents(spark, ["a", "b"])
    for labels, expected in [([], 0.5), ([(0, 0), (1, 0)], 0.25)]:
        model = toxicity.fit_toxicity_model(
            docs, create_df(spark, LABELS_SCHEMA, labels)
        )
        assert scores(spark, model, ["c", None]) == pytest.approx(expected)
