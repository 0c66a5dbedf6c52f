"""Token counting under a unigram model, using Viterbi segmentation memoised in a trie.

The best segmentation of a prefix does not depend on what follows it. Each worker therefore inserts
its distinct pre-tokens into a trie and computes the forward score and token count once per node.
A text's token count is the sum of the counts at the terminal nodes of its pre-tokens.
"""

import math
from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from kerbtime.llm.pieces import Vocabulary, pre_tokens, read_model
from kerbtime.llm.texts import map_texts

TRIE_NODES = 1_000_000
# Log-probability penalty for an unknown character relative to the rarest piece, in nats.
UNKNOWN_PENALTY = 10.0

_COUNT_COLUMN_TYPES = {
    "n_pre_tokens": "bigint",
    "n_tokens": "bigint",
    "log_probability": "double",
}
_CODE_POINT_BITS = 21


def compute_unigram_scores(vocabulary: Vocabulary) -> dict[str, float]:
    """Return the natural log probability of each piece.

    A merge-based (BPE) model only ranks its pieces, so probabilities are derived using Zipf's law.
    """
    if not vocabulary.merge_type:
        return vocabulary.scores
    ranked = sorted(vocabulary.scores, key=vocabulary.scores.get, reverse=True)
    total = sum(1 / rank for rank in range(1, len(ranked) + 1))
    return {piece: -math.log(rank * total) for rank, piece in enumerate(ranked, 1)}


class ForwardTrie:
    """A trie whose nodes hold the `score` and token `count` of their prefix's best segmentation."""

    def __init__(self, scores: dict[str, float], max_nodes: int = TRIE_NODES):
        self.max_nodes = max_nodes
        self.unknown = min(scores.values()) - UNKNOWN_PENALTY
        # Indexing every suffix of every piece lets the backward search stop at the first miss.
        suffixes = {
            piece[start:]: -math.inf
            for piece in scores
            for start in range(1, len(piece))
        }
        self.endings = suffixes | scores
        self.children: dict[int, int] = {}
        self.score = array("d", [0])
        self.count = array("q", [0])

    def _extend(self, pre_token: str, path: list[int]) -> None:
        """Score and append the next prefix's node. `path` holds the nodes of shorter prefixes."""
        end = len(path)
        scores = self.score
        suffixes = self.endings
        best_score = -math.inf
        predecessor = path[-1]
        num_tokens = 1
        for start in range(end - 1, -1, -1):
            if (piece_score := suffixes.get(pre_token[start:end])) is None:
                break
            if (total := scores[path[start]] + piece_score) >= best_score:
                best_score, predecessor = total, path[start]
        if (total := scores[path[-1]] + self.unknown) > best_score:
            best_score = total
            predecessor = path[-1]
            num_tokens = len(pre_token[end - 1].encode())
        scores.append(best_score)
        self.count.append(self.count[predecessor] + num_tokens)

    def insert(self, pre_token: str) -> int:
        """Insert a pre-token and return its terminal node. Only new prefixes are scored."""
        node, path, children = 0, [0], self.children
        for code_point in map(ord, pre_token):
            edge = node << _CODE_POINT_BITS | code_point
            if (node := children.get(edge)) is None:
                node = children[edge] = len(self.score)
                self._extend(pre_token, path)
            path.append(node)
        return node

    def _prune(self, num_nodes: int) -> None:
        """Keep the oldest `num_nodes` nodes. Parents precede children, so the trie stays valid."""
        for _ in range(len(self.children) - num_nodes):
            self.children.popitem()
        del self.score[num_nodes + 1 :], self.count[num_nodes + 1 :]

    def __call__(self, texts: pa.Array) -> pa.Array:
        if len(self.children) > self.max_nodes:
            self._prune(self.max_nodes // 2)
        pre_tokenized = pa.array(
            map(pre_tokens, texts.to_pylist()), pa.list_(pa.string())
        )
        encoded = pre_tokenized.flatten().dictionary_encode()
        nodes = np.fromiter(map(self.insert, encoded.dictionary.to_pylist()), np.int64)
        terminals = nodes[encoded.indices.to_numpy()]
        text_ids = pre_tokenized.value_parent_indices()
        counts, scores = (
            np.bincount(
                text_ids, np.asarray(node_values)[terminals], len(texts)
            ).astype(np.float64)
            for node_values in (self.count, self.score)
        )
        totals = [
            pre_tokenized.value_lengths().cast(pa.int64()),
            counts.astype(np.int64),
            scores,
        ]
        return pa.StructArray.from_arrays(totals, list(_COUNT_COLUMN_TYPES))


def count_tokens(docs: DataFrame, model_path: str | None = None) -> DataFrame:
    """Add `n_pre_tokens`, `n_tokens` and `log_probability` for each text's best segmentation.

    Out-of-vocabulary characters fall back to one token per byte. Ties between equally likely
    segmentations are broken in favour of the longer last piece. Null and empty texts count as zero,
    long texts are not truncated, and all rows are kept, including duplicates. No shuffle is needed.
    """
    model = read_model(model_path)
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _COUNT_COLUMN_TYPES.items()
    )
    counts = map_texts(
        "text", lambda: ForwardTrie(compute_unigram_scores(Vocabulary(model))), schema
    )
    return docs.withColumns({name: counts[name] for name in _COUNT_COLUMN_TYPES})
