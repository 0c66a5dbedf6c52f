import numpy as np
import pytest

from kerbtime.llm.kmeans_tree import KMeansTree
from kerbtime.llm.neighbours import TreeIndex, TreeSettings, find_nearest_neighbours
from tests.build import create_df
from tests.compare import to_sorted_tuples
from tests.llm.corpus import (
    EMBEDDINGS_SCHEMA,
    EDGE_CASE_VECTORS,
    embeddings,
    with_clashing_columns,
)

SMALL_TREE_SETTINGS = TreeSettings(
    sample_size=900, branching=4, leaf_size=12, block_rows=300, block_queries=50
)


def test_traversal_visits_each_leaf_once_and_splitting_stops_on_duplicates():
    points = np.random.default_rng(0).normal(size=(500, 8))
    points[:200] = points[0]
    tree = KMeansTree.fit(points, branching=3, leaf_size=10)
    leaves = [node for node, children in enumerate(tree.children) if not children]
    assert sorted(tree.best_bins_first(points[-1])) == leaves
    assert len(leaves) > 27 and set(tree.assign(points)) <= set(leaves)


def test_recall_against_brute_force_with_varying_norms_and_many_duplicates(spark):
    rng = np.random.default_rng(3)
    vectors = rng.normal(size=(3_000, 16)) * rng.uniform(0.5, 2, (3_000, 1))
    vectors[::3] = vectors[0]
    vectors = vectors.astype(np.float32).astype(np.float64)
    embeddings_df = embeddings(spark, vectors)
    neighbours = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id % 10 = 0"), 20, SMALL_TREE_SETTINGS
    ).toPandas()

    recalls = []
    for query_id, rows in neighbours.sort_values("rank").groupby("query_id"):
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -np.inf
        assert list(rows["rank"]) == list(range(1, 21))
        assert list(rows.score) == pytest.approx(scores[rows.vec_id], rel=1e-12)
        assert list(rows.vec_id) == sorted(
            rows.vec_id, key=lambda vec_id: (-scores[vec_id], vec_id)
        )
        recalls.append(
            np.isin(np.argsort(-scores, kind="stable")[:20], rows.vec_id).mean()
        )
    assert len(recalls) == 300 and np.mean(recalls) >= 0.92


def test_clustered_vectors_need_few_leaf_visits_and_higher_recall_needs_more(spark):
    rng = np.random.default_rng(5)
    centroids = rng.normal(size=(30, 32))
    embeddings_df = embeddings(
        spark, centroids[np.arange(1_800) % 30] + rng.normal(size=(1_800, 32)) / 5
    )
    vectors = embeddings_df.selectExpr("vec_id", "embedding AS vector")
    queries = vectors.where("vec_id < 100").withColumnRenamed("vec_id", "query_id")
    leaf_visits = []
    for target_recall in (0.5, 0.95):
        index = TreeIndex.build(
            vectors, 1_800, TreeSettings(leaf_size=16, recall=target_recall)
        )
        required_visits, measured_recall = index.calibrate(queries, 100, 10)
        assert measured_recall >= target_recall
        leaf_visits.append(required_visits)
    assert leaf_visits[0] < leaf_visits[1] < np.count_nonzero(index.router.sizes) / 5


def test_ignores_invalid_rows_and_breaks_ties_by_smaller_id(spark):
    rows = [
        *[(0, [1.0, 0.0])] * 2,
        *[(3, [2.0, 1.0]), (2, [2.0, -1.0]), (1, [-1.0, 0.0])],
        *[(None, [9.0, 9.0]), (4, [9.0, 9.0, 9.0])],
        *enumerate(EDGE_CASE_VECTORS, 10),
    ]
    embeddings_df = with_clashing_columns(create_df(spark, EMBEDDINGS_SCHEMA, rows))
    neighbours = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id = 0 OR vec_id > 3"), 20
    )
    assert to_sorted_tuples(neighbours, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 2, 2.0),
        (0, 2, 3, 2.0),
        (0, 3, 1, -1.0),
    ]
    assert find_nearest_neighbours(embeddings_df, embeddings_df.limit(0), 20).isEmpty()
    assert find_nearest_neighbours(
        embeddings_df.where("vec_id = 0"), embeddings_df.where("vec_id = 0"), 20
    ).isEmpty()


def test_searches_each_vector_dimensionality_separately(spark):
    vectors = [[1.0, 0.0], [2.0, 0.0], [3.0, 0.0], [1.0, 1.0, 1.0], [1.0, 2.0, 3.0]]
    embeddings_df = create_df(spark, EMBEDDINGS_SCHEMA, enumerate(vectors))
    neighbours = find_nearest_neighbours(
        embeddings_df, embeddings_df.where("vec_id IN (0, 3)"), 20
    )
    assert to_sorted_tuples(neighbours, "query_id", "rank", "vec_id", "score") == [
        (0, 1, 2, 3.0),
        (0, 2, 1, 2.0),
        (3, 1, 4, 6.0),
    ]
