"""Approximate nearest neighbour search by inner product, using a hierarchical k-means tree.

The tree is fitted on a bounded sample, and every row is assigned to a leaf. Leaves are concatenated
and split into equal-sized blocks, so a large leaf spans several. Each query selects leaves by
best-bin-first search and is routed only to their blocks. The number of leaves probed is increased
until a sample of queries reaches the target recall against an exhaustive search.
"""

import functools
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    explode,
    floor,
    lit,
    monotonically_increasing_id,
    pmod,
    row_number,
    sequence,
    xxhash64,
)

from kerbtime.llm.arrays import to_list_array, concat_ranges, run_starts
from kerbtime.llm.frames import bounded_sample
from kerbtime.llm.kmeans_tree import KMeansTree
from kerbtime.llm.vectors import as_matrix, is_valid_vector
from kerbtime.scratch import materialize, materialize_with_metric

QUERY_BATCH_SIZE = 256
NEIGHBOURS_SCHEMA = (
    "query_id bigint, rank int, vec_id bigint, score double, calibrated_recall double"
)

_CANDIDATE_SCHEMA = pa.schema(
    {
        "query_id": pa.int64(),
        "vec_id": pa.int64(),
        "score": pa.float64(),
        "leaf": pa.int32(),
    }
)


@dataclass(frozen=True)
class TreeSettings:
    """Settings for tree fitting, recall calibration and per-task size limits."""

    sample_size: int = 32_768
    branching: int = 32
    leaf_size: int = 48
    calibration_queries: int = 256
    recall: float = 0.95
    block_rows: int = 4096
    block_queries: int = 16_384


@dataclass(frozen=True)
class _Router:
    """Routes queries to leaves and blocks. `sizes` holds the indexed row count of each node."""

    tree: KMeansTree
    sizes: np.ndarray
    block_rows: int

    @property
    def offsets(self) -> np.ndarray:
        return np.cumsum(self.sizes) - self.sizes

    def leaves(self, query: np.ndarray, num_probes: int, min_rows: int) -> list[int]:
        """Return the first `num_probes` non-empty leaves, or more if needed to cover `min_rows`."""
        selected, sizes = [], self.sizes.tolist()
        for leaf in self.tree.best_bins_first(query):
            if sizes[leaf]:
                selected.append(leaf)
                min_rows -= sizes[leaf]
                if len(selected) >= num_probes and min_rows <= 0:
                    break
        return selected

    def route(
        self, queries: pa.RecordBatch, num_probes: int, min_rows: int
    ) -> pa.RecordBatch:
        """Return one row per query and `block`, with the `leaves` to probe in that block."""
        selected = [
            self.leaves(query, num_probes, min_rows)
            for query in as_matrix(queries["vector"])
        ]
        leaves = np.concatenate([np.sort(query_leaves) for query_leaves in selected])
        first_blocks = self.offsets[leaves] // self.block_rows
        block_counts = (
            (self.offsets[leaves] + self.sizes[leaves] - 1) // self.block_rows
            - first_blocks
            + 1
        )
        rows = np.repeat(
            np.repeat(np.arange(len(selected)), list(map(len, selected))), block_counts
        )
        blocks = concat_ranges(first_blocks, block_counts)
        starts = run_starts(blocks * len(selected) + rows)
        leaf_lists = to_list_array(
            leaves.repeat(block_counts).astype(np.int32),
            np.diff(starts, append=len(rows)),
        )
        routed = queries.take(rows[starts]).append_column(
            "block", pa.array(blocks[starts])
        )
        return routed.append_column("leaves", leaf_lists)


def _search_block(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return each query's top `k` candidates from the leaves it probes in one block."""
    results = [_CANDIDATE_SCHEMA.empty_table()]
    if not len(candidates):
        return results[0]
    candidates = candidates.sort_by("leaf")
    points = as_matrix(candidates["vector"])
    ids = candidates["vec_id"].to_numpy()
    leaves = candidates["leaf"].to_numpy()
    leaf_starts = run_starts(leaves)
    for offset in range(0, len(queries), QUERY_BATCH_SIZE):
        batch = queries.slice(offset, QUERY_BATCH_SIZE)
        query_vectors = as_matrix(batch["vector"])
        query_ids = batch["query_id"].to_numpy()
        probed_leaves = pc.list_flatten(batch["leaves"]).to_numpy()
        query_indices = np.repeat(
            np.arange(len(batch)), pc.list_value_length(batch["leaves"])
        )
        scores = np.full((len(batch), len(ids)), -np.inf)
        for start, end in zip(leaf_starts, [*leaf_starts[1:], len(ids)]):
            rows = query_indices[probed_leaves == leaves[start]]
            # Unlike matmul, einsum sums in a fixed order, so duplicate vectors tie exactly.
            scores[rows, start:end] = np.einsum(
                "qd,nd->qn", query_vectors[rows], points[start:end]
            )
        scores[(query_ids[:, None] == ids) | np.isnan(scores)] = -np.inf

        kth_scores = np.partition(scores, max(len(ids) - k, 0), axis=1)[
            :, max(len(ids) - k, 0), None
        ]
        rows, columns = np.nonzero((scores >= kth_scores) & (scores > -np.inf))
        sort_order = np.lexsort((ids[columns], -scores[rows, columns], rows))
        top_k = sort_order[np.arange(len(rows)) - np.searchsorted(rows, rows) < k]
        rows, columns = rows[top_k], columns[top_k]
        arrays = [query_ids[rows], ids[columns], scores[rows, columns], leaves[columns]]
        results.append(pa.table(arrays, schema=_CANDIDATE_SCHEMA))
    return pa.concat_tables(results)


@dataclass(frozen=True)
class TreeIndex:
    """A k-means tree index that stores each row with its `leaf` and `block`."""

    members: DataFrame
    router: _Router
    settings: TreeSettings

    @classmethod
    def build(
        cls, vectors: DataFrame, num_rows: int, settings: TreeSettings
    ) -> "TreeIndex":
        """Index `num_rows` rows (at least one) of `vec_id` and valid, same-dimension `vector`s."""
        sample_key = xxhash64("vec_id", "vector")
        sample = bounded_sample(
            vectors, settings.sample_size, sample_key, num_rows
        ).toArrow()
        points = as_matrix(
            (sample if len(sample) else vectors.limit(1).toArrow())["vector"]
        )
        tree = KMeansTree.fit(points, settings.branching, settings.leaf_size)

        def assign_leaves(batch: pa.Array) -> pa.Array:
            return pa.array(tree.assign(as_matrix(batch)))

        leaf = arrow_udf(assign_leaves, "int")("vector")
        row_id = monotonically_increasing_id()
        assigned = materialize(
            vectors.withColumns({"leaf": leaf, "ticket": row_id}), "leaves"
        )
        sizes = np.zeros(len(tree.children), np.int64)
        for leaf_id, size in assigned.groupBy("leaf").count().collect():
            sizes[leaf_id] = size
        router = _Router(tree, sizes, settings.block_rows)

        # The layout has one row per tree node, so its size is bounded by the sample size.
        layout = pa.table(
            {"leaf": np.arange(len(sizes)), "size": sizes, "offset": router.offsets}
        )
        slot = col("offset") + pmod(xxhash64("ticket"), "size")
        block = floor(slot / settings.block_rows).alias("block")
        with_layout = assigned.join(
            broadcast(vectors.sparkSession.createDataFrame(layout)), "leaf"
        )
        return cls(
            with_layout.select("vec_id", "vector", "leaf", block), router, settings
        )

    def search(
        self, queries: DataFrame, num_queries: int, k: int, num_probes: int
    ) -> DataFrame:
        """Return the top `k` matches in `num_probes` leaves for each (`query_id`, `vector`) row."""
        router = self.router
        num_salts = max(math.ceil(num_queries / self.settings.block_queries), 1)

        def route_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            num_blocks = int(router.sizes.sum()) // router.block_rows + 1
            slice_size = int(np.clip(100_000 // num_blocks, 1, QUERY_BATCH_SIZE))
            for batch in batches:
                for start in range(0, len(batch), slice_size):
                    yield router.route(
                        batch.slice(start, slice_size), num_probes, 2 * k
                    )

        # Tree traversal is CPU-heavy relative to the input size, so spread queries over all cores.
        parallelism = queries.sparkSession.sparkContext.defaultParallelism
        routed = (
            queries.repartition(
                max(num_salts, min(parallelism, num_queries // QUERY_BATCH_SIZE)),
                "query_id",
            )
            .mapInArrow(
                route_batches,
                f"{queries.schema.toDDL()}, block bigint, leaves array<int>",
            )
            .withColumn("wave", pmod(xxhash64("query_id"), lit(num_salts)).cast("int"))
        )
        # Cogroup key types must match on both sides, or equal keys hash to different partitions.
        candidates = self.members.withColumn(
            "wave", explode(sequence(lit(0), lit(num_salts - 1)))
        )
        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            routed.groupBy("block", "wave")
            .cogroup(candidates.groupBy("block", "wave"))
            .applyInArrow(
                lambda query_group, candidate_group: _search_block(
                    query_group, candidate_group, k
                ),
                "query_id bigint, vec_id bigint, score double, leaf int",
            )
            .withColumn("rank", row_number().over(rank_window))
            .filter(col("rank") <= k)
        )

    def calibrate(
        self, queries: DataFrame, num_queries: int, k: int
    ) -> tuple[int, float]:
        """Return the number of leaves to probe for the target recall, and the measured recall."""
        sample_size = self.settings.calibration_queries
        num_nodes = len(self.router.sizes)
        sample = materialize(
            bounded_sample(queries, sample_size, xxhash64("query_id"), num_queries),
            "probes",
        )
        leaf_ranks = {}
        for query_id, vector in sample.collect():
            probe_order = self.router.leaves(np.array(vector, np.float64), num_nodes, 0)
            leaf_ranks[query_id] = dict(zip(probe_order, range(num_nodes)))
        ground_truth = (
            self.search(sample, sample_size, k, num_nodes)
            .select("query_id", "leaf")
            .collect()
        )
        if not ground_truth:
            return num_nodes, 1.0
        match_ranks = np.array(
            [leaf_ranks[query_id][leaf] for query_id, leaf in ground_truth]
        )
        num_probes = 1
        while (recall := float(np.mean(match_ranks < num_probes))) < min(
            self.settings.recall, 1
        ):
            num_probes = math.ceil(num_probes * 1.1)
        return num_probes, recall


def find_nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int,
    settings: TreeSettings = TreeSettings(),
) -> DataFrame:
    """Return each query's approximate top `k` rows by inner product, as `NEIGHBOURS_SCHEMA`.

    Both inputs need `vec_id` and `embedding` columns. A query never matches rows with its own ID.
    Ties go to the smaller ID. Duplicate candidates can occupy several ranks, while queries are
    deduplicated by ID, keeping the minimum vector. Rows with a null ID or an invalid vector are
    dropped. Vectors are indexed and calibrated separately by dimension, and a query only matches
    candidates of the same dimension. The result is empty if there are no queries or no candidates.
    """

    def select_valid(df: DataFrame, id_alias: str) -> DataFrame:
        return df.filter(
            col("vec_id").isNotNull() & is_valid_vector("embedding")
        ).select(
            col("vec_id").cast("bigint").alias(id_alias),
            col("embedding").alias("vector"),
        )

    vectors = select_valid(embeddings, "vec_id")
    vector_dim = F.size("vector")
    counts_by_dim = dict(vectors.groupBy(vector_dim).count().collect())
    valid_queries = select_valid(queries, "query_id").filter(
        vector_dim.isin(list(counts_by_dim))
    )
    unique_queries = materialize(
        valid_queries.groupBy("query_id").agg(F.min("vector").alias("vector")),
        "queries",
    )

    def search_dimension(dim: int, num_queries: int) -> DataFrame:
        index = TreeIndex.build(
            vectors.filter(vector_dim == dim), counts_by_dim[dim], settings
        )
        dim_queries = unique_queries.filter(vector_dim == dim)
        num_probes, recall = index.calibrate(dim_queries, num_queries, k)
        return index.search(dim_queries, num_queries, k, num_probes).select(
            "query_id",
            "rank",
            "vec_id",
            "score",
            lit(recall).alias("calibrated_recall"),
        )

    results = [
        search_dimension(*row)
        for row in sorted(unique_queries.groupBy(vector_dim).count().collect())
    ]
    if not results:
        return embeddings.sparkSession.createDataFrame([], NEIGHBOURS_SCHEMA)
    return functools.reduce(DataFrame.union, results)
