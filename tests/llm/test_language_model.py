import math
import tracemalloc
from collections import Counter

import numpy as np
import pytest

from kerbtime.llm.bloom import build_filter, expected_counts, probe_levels
from kerbtime.llm.language_model import merge_counts, fit_language_model
from tests.compare import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    documents,
    generate_text,
    with_clashing_columns,
)

TRAINING_TEXTS = [
    *EDGE_CASE_TEXTS,
    generate_text(1),
    *(generate_text(n, 600) for n in range(40)),
]
SCORING_TEXTS = [*TRAINING_TEXTS, "never seen", generate_text(99, 450_000)]


def tokens(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), "end"]


def test_bloom_filter_never_undercounts_and_rarely_overcounts():
    keys = np.random.default_rng(0).integers(0, 2**64, 200_000, np.uint64)
    counts = np.random.default_rng(1).zipf(1.8, 100_000)
    levels = probe_levels(build_filter(keys[:100_000], counts), keys)
    true_levels = np.append(np.floor(np.log2(counts)) + 1, np.zeros(100_000))
    assert (levels >= true_levels).all() and np.mean(levels > true_levels) < 0.02
    assert list(expected_counts(np.arange(4))) == [0, 1, 2.5, 5.5]


def test_merge_counts_sums_shared_ngrams_in_bounded_memory():
    def make_partial_counts(index: int) -> tuple[np.ndarray, np.ndarray]:
        return np.r_[:1_000, 1_000 + index].astype(np.uint64), np.full(
            1_001, 2**30, np.int32
        )

    tracemalloc.start()
    keys, counts = merge_counts(map(make_partial_counts, range(3_000)), at_once=10_000)
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert keys.tolist() == list(range(4_000))
    assert counts.tolist() == [3_000 * 2**30] * 1_000 + [2**30] * 3_000
    # Holding all partial counts in memory would take 36 MB.
    assert peak_bytes < 2_000_000


@pytest.mark.parametrize("order", [1, 3])
def test_baseline_is_exact_and_shuffle_scoring_matches_broadcast(spark, order):
    model = fit_language_model(
        documents(spark, TRAINING_TEXTS), order, shard_bytes=30_000
    )
    docs = with_clashing_columns(documents(spark, SCORING_TEXTS))
    scores = model.score(docs).toArrow()
    assert_same_rows(model.score(docs, broadcast_bytes=0), scores)

    counts = Counter(token for text in TRAINING_TEXTS for token in tokens(text))
    assert model.train_tokens == counts.total() and len(scores) == len(SCORING_TEXTS)
    denominator = counts.total() + len(counts) + 1
    for row in scores.to_pylist():
        token_counts = [counts[token] for token in tokens(SCORING_TEXTS[row["doc_id"]])]
        assert (row["n_tokens"], row["n_known"]) == (
            len(token_counts),
            np.count_nonzero(token_counts),
        )
        assert row["base_score"] == pytest.approx(
            sum(math.log10((c + 1) / denominator) for c in token_counts)
        )
        assert -math.inf < row["score"] < 0


def test_score_matches_manual_calculation(spark):
    model = fit_language_model(documents(spark, ["a b"]), novelty=1.0)
    # The training text has three distinct tokens. Each token, context and bigram occurs once.
    successors = 2**0.75
    unigram_prob = (1 + 1) / (3 + 3 + 1)
    seen_prob, unseen_prob = (
        (bigram_count + successors * unigram_prob) / (1 + successors)
        for bigram_count in (1, 0)
    )
    scores = column(model.score(documents(spark, ["A b", "b a"])), "score")
    assert scores == pytest.approx(
        [3 * math.log10(seen_prob), 3 * math.log10(unseen_prob)]
    )


def test_word_order_affects_score_on_held_out_text(spark):
    phrases = [generate_text(n, 4) for n in range(50)]
    phrase_indices = np.random.default_rng(2).integers(0, 50, (61, 40))
    *training_texts, held_out = (
        " ".join(phrases[n] for n in row) for row in phrase_indices
    )
    model = fit_language_model(documents(spark, training_texts))
    result = model.score(
        documents(spark, [held_out, " ".join(reversed(held_out.split()))])
    )
    (original_score, reversed_score), base_scores = column(result, "score"), column(
        result, "base_score"
    )
    assert (
        base_scores[0] == pytest.approx(base_scores[1])
        and original_score > base_scores[0] > reversed_score
    )


def test_model_trained_on_empty_corpus_scores_zero(spark):
    model = fit_language_model(documents(spark, []))
    docs = documents(spark, ["a b", None])
    for threshold in (-1, 1):
        rows = sorted(
            map(tuple, model.score(docs, broadcast_bytes=threshold).collect())
        )
        assert rows == [(0, 3, 0, 0.0, 0.0), (1, 1, 0, 0.0, 0.0)]
