import functools

import pyarrow as pa
import pytest

from kerbtime.llm.pieces import Vocabulary, pre_tokens, read_model
from kerbtime.llm.token_counts import (
    UNKNOWN_PENALTY,
    ForwardTrie,
    count_tokens,
    compute_unigram_scores,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_clashing_columns,
)

UNIGRAM_SCORES = compute_unigram_scores(Vocabulary(read_model()))
UNKNOWN = min(UNIGRAM_SCORES.values()) - UNKNOWN_PENALTY


@functools.cache
def likeliest(text: str) -> tuple[float, int]:
    """Return the log probability and token count of the best segmentation, without using a trie."""
    if not text:
        return 0.0, 0
    suffixes = [
        (start, UNIGRAM_SCORES[text[start:]], 1)
        for start in range(len(text))
        if text[start:] in UNIGRAM_SCORES
    ]
    suffixes.append((len(text) - 1, UNKNOWN, len(text[-1].encode())))
    candidates = [
        (likeliest(text[:start])[0] + score, likeliest(text[:start])[1] + num_tokens)
        for start, score, num_tokens in suffixes
    ]
    return max(candidates, key=lambda candidate: candidate[0])


def test_token_counts_match_reference_segmentation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(1, 400_000),
        generate_text(2),
        generate_text(2),
    ]
    rows = (
        count_tokens(with_clashing_columns(documents(spark, texts)))
        .drop("text")
        .collect()
    )
    assert len(rows) == len(texts)
    for row in rows:
        expected = [likeliest(pre_token) for pre_token in pre_tokens(texts[row.doc_id])]
        assert (row.n_pre_tokens, row.n_tokens) == (
            len(expected),
            sum(num_tokens for _, num_tokens in expected),
        )
        assert row.log_probability == pytest.approx(sum(score for score, _ in expected))
        assert row.score == "mine"


def test_trie_scores_shared_prefix_once_and_prefers_longer_piece_on_ties():
    trie = ForwardTrie({"a": -1.0, "b": -1.0, "ab": -2.0, "c": -1.0})
    terminals = [trie.insert(word) for word in ("abc", "ab", "abé", "abc")]
    assert len(trie.score) == 1 + len("abcé")
    assert [trie.count[node] for node in terminals] == [2, 1, 3, 2]


def test_trie_node_limit_does_not_change_results_even_for_long_words():
    small_trie = ForwardTrie(UNIGRAM_SCORES, max_nodes=10)
    large_trie = ForwardTrie(UNIGRAM_SCORES)
    for text in (generate_text(1), "xy" * 50_000, generate_text(2)):
        assert small_trie(pa.array([text])) == large_trie(pa.array([text]))
