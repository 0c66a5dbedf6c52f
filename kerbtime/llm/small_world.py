"""A hierarchical navigable small-world (HNSW) graph over the unit vectors of one shard.

Inserts and searches run in blocks so that each step is vectorised with NumPy.
"""

from dataclasses import dataclass

import numpy as np

BLOCK_SIZE = 256
NO_NODE = -1


def _take_per_row(values: np.ndarray, columns: np.ndarray) -> np.ndarray:
    return np.take_along_axis(values, columns, axis=1)


@dataclass(frozen=True)
class SmallWorld:
    """An HNSW index. `layers[level][node]` lists a node's neighbours, padded with `NO_NODE`.

    The vectors are assumed to be in random order, so each layer can be a prefix of the one below.
    """

    vectors: np.ndarray
    layers: list[np.ndarray]

    @classmethod
    def build(cls, vectors: np.ndarray, degree: int, beam: int) -> "SmallWorld":
        """Build the index, with up to `degree` neighbours per node and twice that on level 0."""
        layers = [np.full((len(vectors), 2 * degree), NO_NODE, np.int32)]
        while (size := len(layers[-1]) // degree) > 1:
            layers.append(np.full((size, degree), NO_NODE, np.int32))
        graph = cls(vectors.astype(np.float32), layers)
        start = 1
        while start < len(vectors):
            stop = min(start + min(start, BLOCK_SIZE), len(vectors))
            graph._insert(np.arange(start, stop), degree, beam)
            start = stop
        return graph

    def search(self, queries: np.ndarray, beam: int) -> np.ndarray:
        """Return `beam` approximate nearest neighbours per unit query vector, in no set order."""
        queries, nearest = queries.astype(np.float32), np.zeros(
            (len(queries), 1), np.int32
        )
        for layer in self.layers[:0:-1]:
            nearest = self._search_layer(layer, queries, nearest, 1)
        return self._search_layer(self.layers[0], queries, nearest, beam)

    def _similarities(self, queries: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        products = np.matmul(self.vectors[nodes], queries[:, :, None])[:, :, 0]
        return np.where(nodes == NO_NODE, -np.inf, products)

    def _search_layer(
        self, layer: np.ndarray, queries: np.ndarray, candidates: np.ndarray, beam: int
    ) -> np.ndarray:
        """Run a beam search, expanding each query's best unexpanded node until none remain."""
        nodes = np.full((len(queries), beam), NO_NODE, np.int32)
        scores = np.full(nodes.shape, -np.inf, np.float32)
        unexpanded = np.zeros(nodes.shape, bool)
        visited = np.zeros((len(queries), len(layer) + 1), bool)
        visited[:, NO_NODE] = True
        active = np.arange(len(queries))
        while len(active):
            is_new = ~visited[active[:, None], candidates]
            visited[active[:, None], candidates] = True
            candidates = np.where(is_new, candidates, NO_NODE)
            merged = np.hstack(
                [scores[active], self._similarities(queries[active], candidates)]
            )
            best = np.argsort(-merged, axis=1, kind="stable")[:, :beam]
            scores[active] = _take_per_row(merged, best)
            nodes[active] = _take_per_row(np.hstack([nodes[active], candidates]), best)
            unexpanded[active] = _take_per_row(
                np.hstack([unexpanded[active], is_new]), best
            )

            active = active[unexpanded[active].any(axis=1)]
            to_expand = unexpanded[active].argmax(axis=1)
            unexpanded[active, to_expand] = False
            candidates = layer[nodes[active, to_expand]]
        return nodes

    def _diverse(
        self, nodes: np.ndarray, candidates: np.ndarray, count: int
    ) -> np.ndarray:
        """Select up to `count` neighbours per node using the HNSW diversity heuristic.

        Candidates closer to the node than to any already selected neighbour come first.
        """
        scores = self._similarities(self.vectors[nodes], candidates)
        order = np.argsort(-scores, axis=1, kind="stable")
        order = order[:, : (candidates != NO_NODE).sum(axis=1).max()]
        candidates = _take_per_row(candidates, order)
        scores = _take_per_row(scores, order)
        vectors = self.vectors[candidates]
        dominates = vectors @ vectors.transpose(0, 2, 1) > scores[:, None, :]
        selected = candidates != NO_NODE
        for i in range(candidates.shape[1] - 1):
            selected[:, i + 1 :] &= ~(selected[:, i, None] & dominates[:, i, i + 1 :])
        return _take_per_row(
            candidates, np.argsort(~selected, axis=1, kind="stable")[:, :count]
        )

    def _link_back(self, layer: np.ndarray, nodes: np.ndarray, degree: int) -> None:
        """Add reverse edges to the new nodes, pruning any neighbour lists that overflow."""
        ranks, rows = np.nonzero(layer[nodes].T != NO_NODE)
        order = np.argsort(layer[nodes[rows], ranks], kind="stable")
        sources, ranks = nodes[rows[order]], ranks[order]
        targets, starts, target_idx = np.unique(layer[sources, ranks], True, True)
        slot = np.arange(len(sources)) - starts[target_idx]
        backlinks = np.full((len(targets), degree), NO_NODE, np.int32)
        backlinks[target_idx[slot < degree], slot[slot < degree]] = sources[
            slot < degree
        ]

        max_degree = layer.shape[1]
        backlinks[(backlinks[:, :, None] == layer[targets][:, None, :]).any(axis=2)] = (
            NO_NODE
        )
        candidates = -np.sort(-np.hstack([layer[targets], backlinks]), axis=1)
        layer[targets] = candidates[:, :max_degree]
        overflow_rows = np.flatnonzero(candidates[:, max_degree] != NO_NODE)
        for start in range(0, len(overflow_rows), BLOCK_SIZE):
            block = overflow_rows[start : start + BLOCK_SIZE]
            layer[targets[block]] = self._diverse(
                targets[block], candidates[block], max_degree
            )

    def _insert(self, block: np.ndarray, degree: int, beam: int) -> None:
        queries = self.vectors[block]
        nearest = np.zeros((len(block), 1), np.int32)
        for layer in reversed(self.layers):
            nodes = block[block < len(layer)]
            nearest = self._search_layer(
                layer, queries, nearest, beam if len(nodes) else 1
            )
            if len(nodes):
                # The search cannot reach other nodes in this block yet, so compare them directly.
                similarities = self.vectors[nodes] @ self.vectors[nodes].T
                np.fill_diagonal(similarities, -np.inf)
                block_neighbours = nodes[
                    np.argsort(-similarities, axis=1)[:, : min(degree, len(nodes) - 1)]
                ]
                selected = self._diverse(
                    nodes, np.hstack([nearest[: len(nodes)], block_neighbours]), degree
                )
                layer[nodes, : selected.shape[1]] = selected
                self._link_back(layer, nodes, degree)
