"""Iterative graph algorithms on edge DataFrames with `source` and `target` columns."""

import itertools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    xxhash64,
)

from kerbtime.operators.joins import ROWS_PER_TASK
from kerbtime.scratch import materialize, materialize_with_metric
from kerbtime.session import cached


def _contract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Within each batch of edges, map every node to the lowest-hash node in its component."""
    for batch in batches:
        source, target, source_hash, target_hash = (
            column.to_numpy() for column in batch.columns
        )
        endpoints = np.column_stack(
            [np.append(source_hash, target_hash), np.append(source, target)]
        )
        unique_endpoints, inverse = np.unique(endpoints, axis=0, return_inverse=True)
        nodes, (u, v) = unique_endpoints[:, 1], inverse.reshape(2, -1)
        root = np.arange(len(nodes))
        while (root[u] != root[v]).any():
            np.minimum.at(
                root, np.maximum(root[u], root[v]), np.minimum(root[u], root[v])
            )
            while (root != root[root]).any():
                root = root[root]
        yield pa.record_batch({"node": nodes, "root": nodes[root]})


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each bigint `node` of an undirected graph with a representative of its `component`.

    Uses randomised contraction: within each batch of edges, connected nodes are contracted into a
    root chosen by hash. Roots that share a node form the next, smaller graph, until no edges remain.
    Each pass is expected to remove a constant fraction of the nodes, regardless of graph diameter.
    """
    labels_by_level = []
    for level in itertools.count():
        reverse_edge = struct(
            col("target").alias("source"), col("source").alias("target")
        )
        roots = materialize(
            edges.select(inline(array(struct("source", "target"), reverse_edge)))
            .hint("rebalance", "source")
            .sortWithinPartitions("source")
            .withColumns(
                {
                    f"{endpoint}_draw": xxhash64(endpoint, lit(level))
                    for endpoint in ("source", "target")
                }
            )
            .mapInArrow(_contract_batches, "node bigint, root bigint"),
            "roots",
        )
        # Materialize so Spark can split the skewed join: a hub node has a row in every batch.
        labels = materialize(
            roots.groupBy("node").agg(F.min("root").alias("component")), "labels"
        )
        labels_by_level.append(labels)
        edges, edge_count = materialize_with_metric(
            roots.join(labels, "node")
            .filter(col("root") != col("component"))
            .select(col("root").alias("source"), col("component").alias("target"))
            .distinct(),
            "edges",
            count("*"),
        )
        if not edge_count:
            break

    components = labels_by_level.pop()
    for labels in reversed(labels_by_level):
        component_mapping = components.toDF("component", "merged")
        components = labels.join(component_mapping, "component", "left").select(
            "node", coalesce("merged", "component").alias("component")
        )
    return components


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float = 0.85
) -> DataFrame:
    """Compute the PageRank `score` and total `outgoing` weight of each `node`. Scores sum to 1.

    A node distributes its score in proportion to the `weight` of its outgoing edges. Dangling nodes
    distribute theirs uniformly across all nodes.
    """
    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    nodes, node_count = materialize_with_metric(
        nodes.join(
            out_weights.withColumnRenamed("source", "node"), "node", "left"
        ).fillna({"outgoing": 0}),
        "nodes",
        count("*"),
    )
    transitions, edge_count = materialize_with_metric(
        edges.join(nodes.withColumnRenamed("node", "source"), "source").select(
            col("source").alias("node"),
            "target",
            (damping * col("weight") / col("outgoing")).alias("share"),
        ),
        "shares",
        count("*"),
    )

    # A score is the damped inflow plus a uniform share of the teleport and dangling-node mass.
    def with_scores(
        df: DataFrame, inflows: DataFrame, total_inflow: float
    ) -> DataFrame:
        base_score = (1 - total_inflow) / max(node_count, 1)
        score = coalesce("inflow", lit(0.0)) + base_score
        return (
            df.join(inflows, "node", "left").withColumn("score", score).drop("inflow")
        )

    inflows, total_inflow = nodes.select("node", lit(0.0).alias("inflow")), 0.0
    # Partition and cache the edges once so that each iteration shuffles only the scores.
    with cached(
        transitions.repartition(edge_count // ROWS_PER_TASK + 1, "node")
    ) as cached_edges:
        for _ in range(iterations):
            inflows, total_inflow = materialize_with_metric(
                with_scores(cached_edges, inflows, total_inflow)
                .groupBy(col("target").alias("node"))
                .agg(F.sum(col("score") * col("share")).alias("inflow")),
                "inflows",
                F.sum("inflow"),
            )
    return with_scores(nodes, inflows, total_inflow)
