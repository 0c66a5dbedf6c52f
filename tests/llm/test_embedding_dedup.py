import numpy as np
import pytest

from kerbtime.llm.embedding_dedup import GraphSettings, find_embedding_near_duplicates
from kerbtime.llm.small_world import NO_NODE, SmallWorld
from kerbtime.llm.vectors import l2_normalise
from tests.build import create_df
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_VECTORS,
    components,
    embeddings,
    with_clashing_columns,
)


def make_clustered_vectors() -> np.ndarray:
    """Build singletons, near-threshold pairs, a loose and a tight cluster, and exact duplicates."""
    rng = np.random.default_rng(2)
    base_vectors = rng.normal(size=(1_200, 24))
    groups = [
        base_vectors,
        base_vectors[:300] + 0.38 * rng.normal(size=(300, 24)),
        base_vectors[300] + 0.3 * rng.normal(size=(150, 24)),
        base_vectors[301] + 0.05 * rng.normal(size=(300, 24)),
        np.tile(base_vectors[0], (200, 1)),
    ]
    return rng.permutation(np.vstack(groups)).astype(np.float32).astype(np.float64)


def test_graph_is_layered_and_wider_beam_improves_recall():
    rng = np.random.default_rng(1)
    points, queries = (
        l2_normalise(rng.normal(size=(size, 32))) for size in (2_000, 200)
    )
    graph = SmallWorld.build(points, degree=8, beam=24)
    assert [len(layer) for layer in graph.layers] == [2_000, 250, 31, 3]
    for node, neighbours in enumerate(graph.layers[0].tolist()):
        valid_neighbours = [
            neighbour for neighbour in neighbours if neighbour != NO_NODE
        ]
        assert (
            valid_neighbours
            and len({node, *valid_neighbours}) == len(valid_neighbours) + 1
        )

    nearest = (queries @ points.T).argmax(axis=1)[:, None]
    narrow_recall, wide_recall = (
        (graph.search(queries, beam) == nearest).any(axis=1).mean() for beam in (2, 96)
    )
    assert narrow_recall < 0.9 and wide_recall >= 0.98


@pytest.mark.parametrize(
    "settings",
    [GraphSettings(), GraphSettings(shard_size=400, degree=6, beam=2, recall=1.0)],
)
def test_links_and_components_match_brute_force(spark, settings):
    vectors = make_clustered_vectors()
    labels = (np.arange(len(vectors)) % 5 == 0).astype(int)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = (unit_vectors @ unit_vectors.T >= 0.93) & (labels[:, None] == labels)
    expected = components(
        len(vectors), lambda node: np.flatnonzero(adjacency[node]).tolist()
    )

    result = find_embedding_near_duplicates(
        embeddings(spark, vectors, labels.tolist()), 0.93, settings
    )
    actual = result.toPandas().sort_values("vec_id")
    assert (actual.n_links <= adjacency.sum(axis=1) - 1).all()
    assert (actual.n_links == adjacency.sum(axis=1) - 1).mean() >= 0.995
    assert (actual.component_id == expected).mean() >= 0.995
    assert (actual.kept == (actual.vec_id == actual.component_id)).all()
    assert actual.audited_recall.min() >= settings.recall


@pytest.mark.parametrize("shard_size", [1, 100])
def test_invalid_rows_have_no_links_and_components_are_transitive(spark, shard_size):
    chain = [(n, [np.cos(0.3 * n), np.sin(0.3 * n)], 1) for n in (1, 2, 3)]
    outside_chain = [
        (4, chain[0][1], None),
        (5, chain[0][1], None),
        (6, chain[0][1], 2),
        (7, [3.0], 1),
    ]
    invalid_rows = [
        (10 + n, vector, 1) for n, vector in enumerate(EDGE_CASE_VECTORS * 2)
    ]
    rows = [*chain, chain[2], (None, [1e-40], 1), *outside_chain, *invalid_rows]
    result = find_embedding_near_duplicates(
        with_clashing_columns(create_df(spark, EMBEDDINGS_SCHEMA, rows)),
        0.93,
        GraphSettings(shard_size),
    )
    assert to_sorted_tuples(result, "vec_id", "n_links", "component_id", "kept") == [
        *[(1, 1, 1, True), (2, 3, 1, False), (3, 2, 1, False), (3, 2, 1, False)],
        *[(4, 0, 4, True), (5, 0, 5, True), (6, 0, 6, True), (7, 1, 7, True)],
        *[(vec_id, 0, vec_id, True) for vec_id, _, _ in invalid_rows],
        (None, 1, 7, False),
    ]
