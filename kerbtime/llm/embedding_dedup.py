"""Near-duplicate detection for embeddings, using one small-world graph index per shard.

Exact duplicates are counted and collapsed into one vector. Each label's distinct vectors are
hash-partitioned into shards of bounded size, and every vector queries every shard of its label.
A task processes two shards, increases the beam width until a recall audit against brute force
passes, and verifies candidates in double precision. It returns node degrees and a spanning forest
rather than all matching pairs.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    first,
    lit,
    monotonically_increasing_id,
    pmod,
    sha2,
    size,
    unhex,
    when,
    xxhash64,
)

from kerbtime.llm.arrays import UnionFind
from kerbtime.llm.frames import replicate_to_partition_pairs, with_component_min
from kerbtime.llm.small_world import BLOCK_SIZE, NO_NODE, SmallWorld
from kerbtime.llm.vectors import as_matrix, is_valid_vector, l2_normalise
from kerbtime.operators.joins import join_salted
from kerbtime.scratch import materialize

IndexPairs = tuple[np.ndarray, np.ndarray]

SCORE_BATCH_SIZE = 2_000_000


@dataclass(frozen=True)
class GraphSettings:
    """Vectors per shard, neighbours per node, initial beam width, audit size and target recall."""

    shard_size: int = 20_000
    degree: int = 16
    beam: int = 24
    audit_queries: int = 128
    recall: float = 0.99


@dataclass(frozen=True)
class _Shard:
    """A graph index with its double-precision unit vectors and its row offset within the task."""

    graph: SmallWorld
    units: np.ndarray
    offset: int

    @classmethod
    def read(cls, table: pa.Table, offset: int) -> "_Shard":
        unit_vectors = l2_normalise(as_matrix(table["vector"]))
        layers = []
        layer_counts = pc.list_value_length(table["neighbours"]).to_numpy()
        for level in range(layer_counts[0]):
            neighbours = pc.list_element(
                table["neighbours"][: (layer_counts > level).sum()], level
            )
            layers.append(
                pc.list_flatten(neighbours).to_numpy().reshape(len(neighbours), -1)
            )
        return cls(
            SmallWorld(unit_vectors.astype(np.float32), layers), unit_vectors, offset
        )

    def matches(
        self, queries: np.ndarray, beam_width: int, threshold: float
    ) -> IndexPairs:
        """Search the graph and return (query, node) pairs verified by exact cosine similarity."""
        pairs = []
        batch_size = int(
            np.clip(
                SCORE_BATCH_SIZE // (beam_width * queries.shape[1]), 1, 2 * BLOCK_SIZE
            )
        )
        for start in range(0, len(queries), batch_size):
            batch = queries[start : start + batch_size]
            candidates = self.graph.search(batch, beam_width)
            similarities = np.einsum("qbd,qd->qb", self.units[candidates], batch)
            rows, cols = np.nonzero(
                (candidates != NO_NODE) & (similarities >= threshold)
            )
            pairs.append([start + rows, candidates[rows, cols]])
        return tuple(np.hstack(pairs))

    def recall(self, queries: np.ndarray, beam_width: int, threshold: float) -> float:
        """Return the mean recall of the graph search against brute force.

        True match counts are capped at the beam width, since a saturated beam triggers a full scan.
        """
        true_counts = (queries @ self.units.T >= threshold).sum(axis=1)
        match_counts = np.bincount(
            self.matches(queries, beam_width, threshold)[0], minlength=len(queries)
        )
        recalls = match_counts[true_counts > 0] / np.minimum(
            true_counts[true_counts > 0], beam_width
        )
        return float(recalls.clip(0, 1).mean()) if len(recalls) else 1.0

    def audited_beam(
        self, queries: np.ndarray, threshold: float, settings: GraphSettings
    ) -> tuple[int, float]:
        """Double the beam width until it meets the target recall or covers the whole shard.

        Most real queries have no match, so synthetic worst-case probes must pass as well. These
        are generated just within the similarity threshold of vectors sampled from the shard.
        """
        rng = np.random.default_rng(0)
        sample = rng.permutation(self.units)[: settings.audit_queries]
        noise = rng.normal(size=sample.shape)
        orthogonal = l2_normalise(
            noise - sample * (noise * sample).sum(axis=1, keepdims=True)
        )
        angle = 0.99 * np.arccos(threshold)
        probes = l2_normalise(np.cos(angle) * sample + np.sin(angle) * orthogonal)
        query_sets = probes, rng.permutation(queries)[: settings.audit_queries]
        beam_width = settings.beam
        while beam_width < len(self.units):
            recall = min(
                self.recall(query_set, beam_width, threshold)
                for query_set in query_sets
            )
            if recall >= settings.recall:
                return beam_width, recall
            beam_width *= 2
        return beam_width, 1.0


def _build_shard(table: pa.Table, settings: GraphSettings) -> pa.Table:
    table = table.sort_by("digest")
    graph = SmallWorld.build(
        l2_normalise(as_matrix(table["vector"])), settings.degree, settings.beam
    )
    neighbours = [
        [layer[node] for layer in graph.layers if node < len(layer)]
        for node in range(len(table))
    ]
    return table.append_column(
        "neighbours", pa.array(neighbours, pa.list_(pa.list_(pa.int32())))
    )


def _brute_force_edges(
    query_shard: _Shard, index_shard: _Shard, needs_scan: np.ndarray, threshold: float
) -> Iterator:
    """Yield all edges of the rows flagged in `needs_scan`.

    An edge between two flagged rows is emitted only once, from the lower index.
    """
    rows = np.flatnonzero(needs_scan[query_shard.offset :][: len(query_shard.units)])
    batch_size = max(SCORE_BATCH_SIZE // len(index_shard.units), 1)
    for start in range(0, len(rows), batch_size):
        batch = rows[start : start + batch_size]
        batch_indices, nodes = np.nonzero(
            query_shard.units[batch] @ index_shard.units.T >= threshold
        )
        left = batch[batch_indices] + query_shard.offset
        right = nodes + index_shard.offset
        dedup_mask = ~needs_scan[right] | (left < right)
        yield left[dedup_mask], right[dedup_mask]


def _find_shard_edges(
    table: pa.Table, threshold: float, settings: GraphSettings
) -> pa.Table:
    """Search two shards against each other, or one against itself, keeping edges found either way.

    A query whose beam is saturated with matches may have more, so it falls back to a full scan.
    """
    table = table.sort_by([("shard", "ascending"), ("digest", "ascending")])
    split_index = pc.sum(pc.equal(table["shard"], table["low"])).as_py()
    if table["low"][0] == table["high"][0]:
        shard_pairs = [(_Shard.read(table, 0),) * 2]
    elif 0 < split_index < len(table):
        low = _Shard.read(table[:split_index], 0)
        high = _Shard.read(table[split_index:], split_index)
        shard_pairs = [(low, high), (high, low)]
    else:
        shard_pairs = []

    matches = [np.empty((2, 0), np.int64)]
    needs_scan = np.zeros(len(table), bool)
    recalls = [1.0]
    for query_shard, index_shard in shard_pairs:
        beam_width, recall = index_shard.audited_beam(
            query_shard.units, threshold, settings
        )
        query_indices, nodes = index_shard.matches(
            query_shard.units, beam_width, threshold
        )
        is_saturated = (
            np.bincount(query_indices, minlength=len(query_shard.units)) == beam_width
        )
        needs_scan[query_shard.offset :][: len(is_saturated)] = is_saturated | (
            beam_width >= len(index_shard.units)
        )
        matches.append([query_indices + query_shard.offset, nodes + index_shard.offset])
        recalls.append(recall)

    copy_counts = table["copies"].to_numpy()
    degrees = np.zeros(len(table))
    forest = UnionFind(len(table))

    def add_edges(left: np.ndarray, right: np.ndarray) -> None:
        degrees[:] += np.bincount(
            np.append(left, right), copy_counts[np.append(right, left)], len(table)
        )
        forest.join(left, right)

    edges = np.unique(np.sort(np.hstack(matches), axis=0), axis=1)
    add_edges(*edges[:, (edges[0] < edges[1]) & ~needs_scan[edges].any(axis=0)])
    for query_shard, index_shard in shard_pairs:
        for batch in _brute_force_edges(
            query_shard, index_shard, needs_scan, threshold
        ):
            add_edges(*batch)
    return pa.table(
        {
            "node": table["node"],
            "root": table["node"].take(forest.root),
            "links": degrees.astype(np.int64),
            "recall": np.full(len(table), min(recalls)),
        }
    )


def _search_shards(
    nodes: DataFrame, threshold: float, settings: GraphSettings
) -> DataFrame:
    """Return one row per node and shard of its label, with `links`, `root` and audited `recall`."""
    num_shards = ceil(count("*") / settings.shard_size).alias("shards")
    shard_counts = materialize(nodes.groupBy("family").agg(num_shards), "families")
    shard_id = pmod(xxhash64("digest"), "shards").alias("shard")
    sharded_nodes = join_salted(
        nodes, shard_counts, ["family"], salt=xxhash64("digest")
    ).select("family", "shards", shard_id, "node", "digest", "copies", "vector")
    graphs = sharded_nodes.groupBy("family", "shard").applyInArrow(
        lambda table: _build_shard(table, settings),
        f"{sharded_nodes.schema.toNullable().toDDL()}, neighbours array<array<int>>",
    )
    return (
        replicate_to_partition_pairs(materialize(graphs, "graphs"), "shard", "shards")
        .groupBy("family", "low", "high")
        .applyInArrow(
            lambda table: _find_shard_edges(table, threshold, settings),
            "node bigint, root bigint, links bigint, recall double",
        )
    )


def find_embedding_near_duplicates(
    embeddings: DataFrame,
    threshold: float = 0.93,
    settings: GraphSettings = GraphSettings(),
) -> DataFrame:
    """Match vectors of the same `label` and dimension with cosine similarity >= `threshold`.

    Returns one row per input row, with `vec_id`, `n_links` (number of other rows matched),
    `component_id` (smallest id in its connected component), `kept` (whether it has that id) and
    `audited_recall` (lowest recall among the searches involving it).

    Rows with a null label or an invalid vector match nothing. Duplicate rows match each other, and
    rows with a null id are matched like any other. Empty input gives an empty result.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("threshold must be a cosine.")
    blocking_key = concat_ws(":", size("embedding"), col("label").cast("string"))
    digest = unhex(sha2(concat(blocking_key, col("embedding").cast("string")), 256))
    is_eligible = col("label").isNotNull() & is_valid_vector("embedding")
    vectors = materialize(
        embeddings.select(
            "vec_id",
            blocking_key.alias("family"),
            when(is_eligible, digest).alias("digest"),
            col("embedding").alias("vector"),
        ),
        "vectors",
    )
    nodes = materialize(
        vectors.filter(col("digest").isNotNull())
        .groupBy("family", "digest")
        .agg(
            F.min("vec_id").alias("first"),
            count("*").alias("copies"),
            first("vector").alias("vector"),
        )
        .withColumn("node", monotonically_increasing_id()),
        "distinct",
    )
    search_results = materialize(_search_shards(nodes, threshold, settings), "found")
    degrees = search_results.groupBy("node").agg(
        F.sum("links").alias("links"), F.min("recall").alias("audited_recall")
    )
    components = with_component_min(
        nodes.select("node", "digest", "first", "copies").join(degrees, "node"),
        search_results.filter("node <> root").selectExpr(
            "node AS source", "root AS target"
        ),
    )
    component_id = coalesce("smallest", "vec_id")
    return join_salted(
        vectors.select("vec_id", "digest"), components, ["digest"], "left"
    ).select(
        "vec_id",
        coalesce(col("links") + col("copies") - 1, lit(0)).alias("n_links"),
        component_id.alias("component_id"),
        component_id.eqNullSafe(col("vec_id")).alias("kept"),
        "audited_recall",
    )
