import itertools
import math
import random
from fractions import Fraction

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, lit

from kerbtime.operators import (
    dedupe,
    graphs,
    joins,
    kmeans,
    matching,
    proximity,
    ranks,
    sequences,
)
from tests import plain
from tests.build import create_df
from tests.compare import to_sorted_tuples, assert_same_rows


def partition(labelled_rows: list[tuple]) -> set[frozenset]:
    groups = {}
    for *member, label in labelled_rows:
        groups.setdefault(label, set()).add(tuple(member))
    return set(map(frozenset, groups.values()))


def generate_random_points(count: int, seed: int) -> list[tuple[float, float]]:
    """Generate points within a few hundred metres of a city, the antimeridian and the North Pole."""
    rng = random.Random(seed)

    def jitter(degrees: float) -> float:
        return degrees + rng.uniform(-0.004, 0.004)

    return [
        *((jitter(3), jitter(101)) for _ in range(count)),
        *((jitter(-17), jitter(360) % 360 - 180) for _ in range(count)),
        *((90 - abs(jitter(0)), rng.uniform(-180, 180)) for _ in range(count)),
    ]


def test_deduplicate_sorts_nulls_last_and_keeps_null_keys(spark):
    rows = [
        ("a", None, 1),
        ("a", "b", 2),
        ("a", "B", 3),
        (None, "z", 4),
        (None, "é", 5),
    ]
    df = create_df(spark, "key string, text string, n int", rows)
    deduplicated_df = dedupe.deduplicate(df, ["key"], ["text"])
    assert to_sorted_tuples(deduplicated_df) == [("a", "B", 3), (None, "z", 4)]


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    keys = ["hot"] * 60 + [None] * 30 + ["cold", "unknown"]
    skewed_df = create_df(spark, "n int, key string", enumerate(keys))
    lower_bounds = [("hot", 10), ("hot", 50), ("cold", 0), (None, 0)]
    lookup_df = create_df(spark, "key string, least int", lower_bounds)
    condition = col("n") >= col("least")
    expected_df = skewed_df.join(
        lookup_df, (skewed_df.key == lookup_df.key) & condition, how
    ).drop(lookup_df.key)
    for salt in (col("n"), None):
        options = {"salt": salt, "rows_per_task": 7}
        salted_df = joins.join_salted(
            skewed_df, lookup_df, ["key"], how, condition, **options
        )
        assert_same_rows(salted_df, expected_df)


@pytest.mark.parametrize("bucketed", [False, True])
def test_quantiles_are_exact(spark, bucketed):
    rng = random.Random(1)
    values = {
        key: [rng.randint(-30, 30) for _ in range(n)]
        for key, n in [("a", 200), (None, 20)]
    }
    values["b"] = [7]
    df = create_df(
        spark, "key string, x int", [(k, x) for k, xs in values.items() for x in xs]
    )
    probabilities = [ranks.MEDIAN, Fraction(17, 20)]
    bucket = floor(col("x") / 8) if bucketed else None
    histogram_df = ranks.build_ranked_histogram(df, ["key"], "x", bucket=bucket)
    quantiles_df = histogram_df.groupBy("key").agg(
        array(*(ranks.quantile("x", p) for p in probabilities))
    )
    assert dict(quantiles_df.collect()) == {
        key: [sorted(xs)[math.ceil(p * len(xs)) - 1] for p in probabilities]
        for key, xs in values.items()
    }


@pytest.mark.parametrize("tasks", [None, 5])
@pytest.mark.parametrize("bucketed", [False, True])
def test_ranks_do_not_depend_on_buckets_or_tasks(spark, bucketed, tasks):
    values = {"a": [None, -0.0, 0.0, 1.5, 9.0, 9.0, 30.0], None: [9.0, 17.0]}
    df = create_df(
        spark, "key string, x double", [(k, x) for k, xs in values.items() for x in xs]
    )
    bucket = floor(col("x") / 8) if bucketed else None
    total = F.sum("x").alias("total")
    ranked_df = ranks.build_ranked_histogram(
        df, ["key"], "x", total, bucket=bucket, tasks=tasks
    )
    assert to_sorted_tuples(
        ranked_df, "key", "x", "n", "total", "n_upto", "n_group"
    ) == [
        ("a", 0.0, 2, 0.0, 3, 7),
        ("a", 1.5, 1, 1.5, 4, 7),
        ("a", 9.0, 2, 18.0, 6, 7),
        ("a", 30.0, 1, 30.0, 7, 7),
        ("a", None, 1, None, 1, 7),
        (None, 9.0, 1, 9.0, 1, 2),
        (None, 17.0, 1, 17.0, 2, 2),
    ]


def test_neighbours_are_linked_across_empty_blocks(spark):
    times = {"a": [1, 2, 15, 71, 72, 73, 80], "b": [15]}
    rows = [(key, t // 10, t) for key, ts in times.items() for t in ts]
    neighbours_df = sequences.with_neighbours(
        create_df(spark, "key string, block int, t int", rows), ["key"], "block", ["t"]
    ).select(
        "key", "t", col("previous.t").alias("before"), col("following.t").alias("after")
    )
    assert to_sorted_tuples(neighbours_df) == [
        (key, *row)
        for key, ts in times.items()
        for row in zip(ts, [None, *ts], [*ts[1:], None])
    ]


def test_streaks_span_multiple_blocks(spark):
    rng = random.Random(2)
    flags = [True] * 9 + [rng.choice([True] * 6 + [False, None]) for _ in range(150)]
    rows = [("a", t // 4, t, flag) for t, flag in enumerate(flags)]
    streaks_df = sequences.with_streak(
        create_df(spark, "id string, block int, t int, on boolean", rows),
        ["id"],
        "block",
        ["t"],
        "on",
    )
    expected_lengths = itertools.accumulate(
        flags, lambda length, flag: length + 1 if flag else 0
    )
    assert to_sorted_tuples(streaks_df, "t", "streak") == list(
        enumerate(expected_lengths)
    )


@pytest.mark.parametrize("min_reports", [1, 3])
def test_spans_merge_across_days(spark, min_reports):
    rng, max_gap = random.Random(3), 40_000
    epochs = itertools.accumulate(rng.choices([1, 9_000, max_gap, max_gap + 1], k=300))
    reports = [(epoch, rng.choice(["x", "x", "x", None])) for epoch in epochs]
    expected_spans = []
    for epoch, state in reports:
        if (
            expected_spans
            and expected_spans[-1][0] == state
            and epoch - expected_spans[-1][2] <= max_gap
        ):
            expected_spans[-1][2:] = epoch, expected_spans[-1][3] + 1
        else:
            expected_spans.append([state, epoch, epoch, 1])

    spans_df = create_df(spark, "t bigint, state string", reports).select(
        lit("bus").alias("key"), "state", *sequences.single_report_span("t")
    )
    has_min_reports = col("reports") >= min_reports
    merged_df = sequences.merge_spans(
        spans_df, "key", max_gap, ["state"], has_min_reports
    )
    assert set(to_sorted_tuples(merged_df.drop("key"))) == {
        (*span, span is expected_spans[-1])
        for span in expected_spans
        if span[3] >= min_reports or span is expected_spans[-1]
    }


def test_connected_components_handles_chains_longer_than_arrow_batch(spark, settings):
    settings("spark.sql.execution.arrow.maxRecordsPerBatch", 200)
    nodes = random.Random(4).sample(range(-(10**12), 10**12), 700)
    chain = nodes[:400]
    star = nodes[400:698]
    pair = nodes[698:]
    edges = [
        *itertools.pairwise(chain),
        *((star[0], leaf) for leaf in star[1:]),
        pair,
        pair,
    ]
    components_df = graphs.connected_components(
        create_df(spark, "source bigint, target bigint", edges)
    )
    expected = {frozenset(zip(group)) for group in (chain, star, pair)}
    assert partition(to_sorted_tuples(components_df)) == expected


def test_distance_join_handles_antimeridian_and_pole(spark):
    left = generate_random_points(40, seed=5)
    right = generate_random_points(40, seed=6)
    pairs_df = proximity.join_within_distance(
        create_df(spark, "a double, b double", left),
        ("a", "b"),
        create_df(spark, "c double, d double", right),
        ("c", "d"),
        metres=150,
    )
    expected = [(*p, *q) for p in left for q in right if plain.distance(p, q) <= 150]
    assert to_sorted_tuples(pairs_df) == sorted(expected)


def test_single_linkage_handles_antimeridian_and_pole(spark):
    points = generate_random_points(60, seed=7)
    points_df = create_df(spark, "lat double, lon double", points + points[:9])
    clusters = to_sorted_tuples(
        proximity.cluster_single_linkage(points_df, ("lat", "lon"), metres=100)
    )
    assert len(clusters) == len(points)
    assert partition(clusters) == plain.components(
        points, lambda p, q: plain.distance(p, q) <= 100
    )


def test_single_linkage_clusters_dense_points_without_enumerating_pairs(spark):
    step, point_id = 1e-6, col("id")
    dense_points_df = spark.range(250_000).select(
        (3 + step * (point_id % 500)).alias("lat"),
        (101 + step * floor(point_id / 500)).alias("lon"),
    )
    clusters_df = proximity.cluster_single_linkage(
        dense_points_df, ("lat", "lon"), metres=100
    )
    assert to_sorted_tuples(clusters_df.groupBy("cluster").count(), "count") == [
        (250_000,)
    ]


def create_runs_df(spark, runs: list[tuple[list, list]]):
    schema = (
        "run int, track array<struct<lat: double, lon: double, part: string, point: int>>,"
        " stops array<struct<stop_lat: double, stop_lon: double, stop: string, place: int>>"
    )
    return create_df(spark, schema, [(run_id, *run) for run_id, run in enumerate(runs)])


def test_match_nearest_handles_ties_groups_and_multiple_stop_locations(spark):
    rng = random.Random(10)
    coords = [(3 + rng.random(), 101 + rng.random()) for _ in range(500)]

    def sample_points(count: int, labels: list, pool_size: int) -> list[tuple]:
        return [
            (*rng.choice(coords[:pool_size]), rng.choice(labels), n)
            for n in range(count)
        ]

    runs = [
        (sample_points(1, [None], 9), sample_points(1, ["a"], 9)),
        (sample_points(30, ["x"], 9), [(*coords[-n], str(n), n) for n in range(1, 6)]),
        (sample_points(30, ["x", "y", None], 9), sample_points(12, list("abcd"), 20)),
        (
            sample_points(700, ["x", "y"], 500),
            sample_points(120, list(map(str, range(90))), 500),
        ),
    ]
    expected = set()
    for run_id, (track, locations) in enumerate(runs):
        for stop in {location[2] for location in locations}:
            pairs = [
                (
                    plain.distance(point[:2], location[:2]),
                    point[2],
                    point[3],
                    location[3],
                )
                for point in track
                for location in locations
                if location[2] == stop
            ]
            min_distances = {
                min(p[0] for p in pairs if p[1] == group)
                for group in {p[1] for p in pairs}
            }
            first_location_by_point = {
                point: location
                for metres, _, point, location in pairs[::-1]
                if metres in min_distances
            }
            expected |= {(run_id, *match) for match in first_location_by_point.items()}
    matches_df = matching.match_nearest(create_runs_df(spark, runs))
    assert to_sorted_tuples(matches_df, "run", "point", "place") == sorted(expected)


def test_match_in_order_finds_optimal_assignment(spark):
    rng = random.Random(11)

    def sample_points(count: int) -> list[tuple]:
        return [(3 + rng.random(), 101 + rng.random(), None, n) for n in range(count)]

    def match_brute_force(track: list, stops: list) -> tuple:
        return min(
            itertools.combinations_with_replacement(range(len(track)), len(stops)),
            key=lambda indices: sum(
                plain.distance(track[i][:2], s[:2]) for i, s in zip(indices, stops)
            ),
        )

    runs = [
        (sample_points(num_points), sample_points(num_stops))
        for num_points in (1, 2, 10)
        for num_stops in (1, 4)
    ]
    matches_df = matching.match_in_order(create_runs_df(spark, runs))
    assert to_sorted_tuples(matches_df, "run", "place", "point") == [
        (run_id, *match)
        for run_id, run in enumerate(runs)
        for match in enumerate(match_brute_force(*run))
    ]


def test_kmeans_finds_optimal_clustering_despite_outliers(spark):
    points = np.random.default_rng(8).standard_cauchy((8, 2))

    def compute_inertia(labels) -> float:
        clusters = (points[np.array(labels) == label] for label in set(labels))
        return sum(
            ((cluster - cluster.mean(axis=0)) ** 2).sum() for cluster in clusters
        )

    points_df = create_df(spark, "x double, y double", points.tolist())
    centroids = kmeans.fit_centres(points_df, ["x", "y"], k=3)
    labels = [
        label
        for (label,) in points_df.select(
            kmeans.nearest_centre("xy", centroids)
        ).collect()
    ]
    assert compute_inertia(labels) == pytest.approx(
        min(map(compute_inertia, itertools.product(range(3), repeat=8)))
    )


def test_kmeans_with_fewer_distinct_points_than_clusters(spark):
    points_df = create_df(spark, "x double", [(1.0,), (1.0,), (5.0,)])
    assert sorted(kmeans.fit_centres(points_df, ["x"], k=4)) == [[1.0], [5.0]]
