import itertools
import re

import numpy as np
import pytest
import xxhash

from kerbtime.llm import simhash
from tests.build import create_df
from tests.compare import to_sorted_tuples
from tests.llm import corpus
from tests.llm.corpus import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    column,
    components,
    documents,
    generate_text,
)


def plain_fingerprint(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingle_starts = range(max(len(words) - 2, 1) if words else 0)
    hashes = [
        xxhash.xxh64_intdigest(" ".join(words[i : i + 3]).encode(), 42)
        for i in shingle_starts
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def reference_components(fingerprints: np.ndarray, max_distance: int) -> list[int]:
    adjacency = np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
    return components(
        len(fingerprints), lambda node: np.flatnonzero(adjacency[node]).tolist()
    )


def test_groups_match_brute_force(spark):
    near_duplicates = [
        generate_text(n % 5, 900) + " " + generate_text(n, n // 5) for n in range(100)
    ]
    texts = [*EDGE_CASE_TEXTS, "ONE", "a b c d", "x " * 140_000, *near_duplicates]
    groups = simhash.find_near_duplicate_groups(
        corpus.with_clashing_columns(documents(spark, texts))
    )
    fingerprints = np.array(list(map(plain_fingerprint, texts)), np.uint64)
    assert column(groups, "fingerprint") == fingerprints.view(np.int64).tolist()
    assert column(groups, "component_id") == reference_components(fingerprints, 3)
    assert len(set(reference_components(fingerprints, 3))) < len(
        set(fingerprints.tolist())
    )


@pytest.mark.parametrize("distance", range(7))
def test_pairs_within_hamming_distance_share_a_route(distance):
    for differing_blocks in itertools.combinations(range(8), distance):
        assert any(
            set(route).isdisjoint(differing_blocks)
            for route in simhash.routes(distance)
        )


@pytest.mark.parametrize(
    ("distance", "part_size"), [(3, 16), (3, 1024), (1, 16), (6, 64)]
)
def test_skewed_buckets_preserve_connected_components(spark, distance, part_size):
    flipped_bits = np.random.default_rng(distance).integers(
        0, 64, (1_500, distance + 1), np.uint64
    )
    fingerprints = np.unique(
        np.bitwise_xor.reduce(1 << flipped_bits, axis=1) ^ 0x0123456789ABCDEF
    )
    nodes = fingerprints.view(np.int64).tolist()
    edges = simhash.build_fingerprint_edges(
        create_df(spark, "node bigint", zip(nodes)), distance, part_size
    )
    adjacency = [[] for _ in nodes]
    for edge in edges.collect():
        for src, dst in (edge, edge[::-1]):
            adjacency[nodes.index(src)].append(nodes.index(dst))
    expected = reference_components(fingerprints, distance)
    assert components(len(nodes), adjacency.__getitem__) == expected


def test_keeps_one_row_per_group_with_null_or_duplicate_ids(spark):
    rows = [
        *[(4, generate_text(1), "a")] * 3,
        (None, generate_text(1), "b"),
        (9, generate_text(1).upper(), "c"),
        (4, generate_text(2), "d"),
        *[(None, generate_text(3), source) for source in "fe"],
        (7, None, "g"),
        (8, "", "h"),
    ]
    docs = corpus.with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    deduplicated_df = simhash.drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert to_sorted_tuples(deduplicated_df, "source", "row") == [
        (source, "mine") for source in "adeg"
    ]
    assert to_sorted_tuples(
        simhash.find_near_duplicate_groups(docs), "doc_id", "component_id"
    ) == [
        *[(4, 4)] * 4,
        *[(7, 7), (8, 7), (9, 4), (None, 4)],
        *[(None, None)] * 2,
    ]


def test_shuffles_texts_once_after_map_side_deduplication(spark, settings, capsys):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    simhash.drop_near_duplicates(documents(spark, ["a", "b"])).explain()
    plan_above_scan = re.split(
        "LocalTableScan|Scan ExistingRDD", capsys.readouterr().out
    )[0]
    assert (
        plan_above_scan.count("Exchange") == 1
        and "Partial" in plan_above_scan.split("Exchange")[1]
    )
