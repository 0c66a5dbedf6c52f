"""SimHash near-duplicate detection using a byte-position index and count filtering.

Fingerprints within Hamming distance `d` match in at least `8 - d` of their eight byte positions. An
inverted index from (position, byte) to fingerprints counts the matching bytes of each pair, and
pairs that reach that minimum are verified by exact Hamming distance.

With a single global index, each posting list would hold 1/256 of the corpus. However, at least half
of the matching bytes must fall in one half of the fingerprint, so the index can be partitioned by
each combination of that many positions (a route, used as a blocking key) without missing any pair.
Oversized buckets are split into tiles. Tasks return spanning forests rather than all pairs.
"""

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    lit,
    pmod,
    posexplode,
    row_number,
    shiftright,
    struct,
    to_json,
    xxhash64,
)

from kerbtime.llm.arrays import UnionFind, chunk_by_size, concat_ranges
from kerbtime.llm.frames import replicate_to_partition_pairs, with_component_min
from kerbtime.llm.texts import map_texts
from kerbtime.operators.joins import join_salted
from kerbtime.scratch import materialize, materialize_with_metric

SEED = 42
SHINGLE_WORDS = 3
MAX_HAMMING_DISTANCE = 3
PARTITION_SIZE = 1024
ENTRIES_PER_GROUP = 50_000
MIN_GROUPS = 512
PAIR_BATCH_SIZE = 1_000_000
HASH_BATCH_SIZE = 50_000


def _compute_simhash(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, itertools.repeat(SEED)), "<u8"
    )
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), HASH_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + HASH_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return int.from_bytes(
        np.packbits(2 * bit_counts > len(hashes)), "little", signed=True
    )


def fingerprint(
    text: Column | str = "text", shingle_words: int = SHINGLE_WORDS
) -> Column:
    """Compute a bigint SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Only ASCII letters are lowercased. Text shorter than `shingle_words` forms a single shingle, and
    null or blank text hashes to zero.
    """

    def hash_batch(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).to_pylist()
        return pa.array(
            [_compute_simhash(value, shingle_words) for value in encoded], pa.int64()
        )

    return map_texts(text, lambda: hash_batch, "bigint")


def routes(max_distance: int) -> list[tuple[int, ...]]:
    """Return byte-position sets such that any pair within `max_distance` fully matches on one."""
    if not 0 <= max_distance <= 6:
        raise ValueError("max_distance must be from 0 to 6.")
    size = math.ceil((8 - max_distance) / 2)
    return [
        *itertools.combinations(range(4), size),
        *itertools.combinations(range(4, 8), size),
    ]


def _find_candidate_pairs(
    terms: np.ndarray, min_overlap: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield bounded batches of row pairs that share at least `min_overlap` index terms."""
    n_rows, width = terms.shape
    order = np.argsort(terms, axis=None, kind="stable")
    postings = order // width
    offsets = np.argsort(order).reshape(terms.shape)
    n_following = (
        np.searchsorted(terms.ravel()[order], terms, side="right") - offsets - 1
    )
    for batch in chunk_by_size(n_following.sum(axis=1), PAIR_BATCH_SIZE):
        left = np.repeat(np.arange(n_rows)[batch], n_following[batch].sum(axis=1))
        right = postings[
            concat_ranges(offsets[batch].ravel() + 1, n_following[batch].ravel())
        ]
        pairs, overlap = np.unique(left * n_rows + right, return_counts=True)
        yield np.divmod(pairs[overlap >= min_overlap], n_rows)


def _find_spanning_edges(entries: pa.Table, max_distance: int) -> pa.Table:
    """Return spanning forest edges for the near-duplicate fingerprints in each tile.

    Indexes the bytes outside each entry's route, filters by count, then verifies Hamming distance.
    """
    nodes = entries["node"].to_numpy()
    all_routes = routes(max_distance)
    fingerprints = nodes.astype("<u8")
    non_route_positions = np.array(
        [sorted(set(range(8)) - set(route)) for route in all_routes]
    )
    positions = non_route_positions[entries["route"].to_numpy()]
    values = np.take_along_axis(
        fingerprints.view(np.uint8).reshape(-1, 8), positions, axis=1
    )
    tiles = np.unique(entries["tile"].to_numpy(), return_inverse=True)[1]
    terms = (tiles[:, None] * 8 + positions) * 256 + values

    forest = UnionFind(len(nodes))
    for left, right in _find_candidate_pairs(
        terms, 8 - max_distance - len(all_routes[0])
    ):
        is_match = (
            np.bitwise_count(fingerprints[left] ^ fingerprints[right]) <= max_distance
        )
        forest.join(left[is_match], right[is_match])
    is_non_root = nodes != nodes[forest.root]
    return pa.table(
        {"source": nodes[is_non_root], "target": nodes[forest.root][is_non_root]}
    )


def build_fingerprint_edges(
    nodes: DataFrame,
    max_distance: int = MAX_HAMMING_DISTANCE,
    partition_size: int = PARTITION_SIZE,
) -> DataFrame:
    """Build edges between the distinct fingerprints in `node`.

    The edges give the same connected components as all pairs within `max_distance` would.
    """
    bucket_keys = [
        xxhash64(
            lit(route_id), *(shiftright("node", 8 * i).bitwiseAND(255) for i in route)
        )
        for route_id, route in enumerate(routes(max_distance))
    ]
    entries = nodes.select(
        "node", posexplode(array(*bucket_keys)).alias("route", "bucket")
    )
    candidate_buckets, n_entries = materialize_with_metric(
        entries.groupBy("bucket")
        .agg(count("*").alias("size"))
        .filter("size > 1")
        .withColumn("parts", ceil(col("size") / partition_size)),
        "buckets",
        F.sum(col("size") * col("parts")),
    )
    partitioned = join_salted(
        entries, candidate_buckets, ["bucket"], salt=xxhash64("node")
    ).withColumn("part", pmod(xxhash64("node"), "parts"))
    n_groups = max(n_entries // ENTRIES_PER_GROUP, MIN_GROUPS)
    edges = (
        replicate_to_partition_pairs(partitioned, "part", "parts")
        .select("node", "route", xxhash64("bucket", "low", "high").alias("tile"))
        .withColumn("group", pmod("tile", lit(n_groups)))
        .groupBy("group")
        .applyInArrow(
            lambda table: _find_spanning_edges(table, max_distance),
            "source long, target long",
        )
    )
    return materialize(edges.distinct(), "links")


def _row_key() -> Column:
    """Build a key that distinguishes rows with null or duplicate ids. Sorts by id, nulls last."""
    return struct(
        col("doc_id").isNull().alias("nameless"),
        "doc_id",
        xxhash64("text").alias("content"),
    )


def _cluster_fingerprints(
    fingerprints: DataFrame, max_distance: int, partition_size: int
) -> DataFrame:
    """Label each distinct fingerprint `node` with its connected component's `smallest` row key."""
    nodes = materialize(
        fingerprints.groupBy("node").agg(F.min("identity").alias("first")), "distinct"
    )
    return with_component_min(
        nodes, build_fingerprint_edges(nodes, max_distance, partition_size)
    )


def _fingerprint_documents(docs: DataFrame, shingle_words: int) -> DataFrame:
    node = fingerprint("text", shingle_words)
    return docs.select(_row_key().alias("identity"), node.alias("node"))


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
    partition_size: int = PARTITION_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id` (its component's smallest id).

    Texts are hashed without truncation. Null and blank texts have fingerprint zero and are matched
    like any other. Duplicate rows are preserved, and rows that share only an id are separate
    documents. `component_id` is null if every id in the component is null. Empty input yields
    empty output.
    """
    fingerprints = materialize(
        _fingerprint_documents(docs, shingle_words), "fingerprints"
    )
    components = _cluster_fingerprints(
        fingerprints, max_distance, partition_size
    ).select("node", "smallest")
    return join_salted(fingerprints, components, ["node"]).select(
        "identity.doc_id",
        col("node").alias("fingerprint"),
        col("smallest.doc_id").alias("component_id"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_HAMMING_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, the one with the smallest id, per `find_near_duplicate_groups` group."""
    components = _cluster_fingerprints(
        _fingerprint_documents(docs, shingle_words), max_distance, PARTITION_SIZE
    )
    canonical_keys = components.filter("first = smallest").selectExpr(
        "string(first) AS identity"
    )
    dedup_window = Window.partitionBy("identity").orderBy(
        to_json(col("row").dropFields("text"))
    )
    # A string key and an inner join let the join reuse the window's shuffle of the texts.
    return (
        docs.select(
            _row_key().cast("string").alias("identity"), struct("*").alias("row")
        )
        .withColumn("repeat", row_number().over(dedup_window))
        .filter("repeat = 1")
        .join(canonical_keys, "identity")
        .select("row.*")
    )
