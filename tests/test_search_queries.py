"""Compare search and iterative queries with pure-Python reference implementations."""

import itertools
import math
from collections import Counter
from datetime import date

import pytest

from tests import plain
from tests.compare import (
    to_arrow_table,
    to_sorted_tuples,
    assert_same_rows,
    read_table,
    run_reference_sql,
)
from tests.plain import group_rows


@pytest.fixture(scope="module")
def trips(rough_data) -> dict[str, list[dict]]:
    visits = (
        run_reference_sql("trip_visits", rough_data)
        .sort_by("stop_sequence")
        .to_pylist()
    )
    return {trip: rows for (trip,), rows in group_rows(visits, "trip_id").items()}


@pytest.fixture(scope="module")
def cluster_of(rough_data) -> dict[str, str]:
    return dict(
        to_sorted_tuples(
            run_reference_sql("stop_clusters", rough_data), "stop_id", "cluster_id"
        )
    )


@pytest.mark.query("earliest_arrivals")
def test_earliest_arrivals(result, rough_data, trips, cluster_of):
    route_trips = to_sorted_tuples(
        read_table(rough_data, "trips"), "route_id", "trip_id"
    )
    trunk_visits = [
        visit
        for route, trip in route_trips
        if route == "X1"
        for visit in trips.get(trip, [])
    ]
    ride_edges = [
        (board["stop_id"], board["departure_s"], alight["stop_id"], alight["arrival_s"])
        for trip, day in to_sorted_tuples(
            run_reference_sql("due_trips", rough_data), "trip_id", "service_date"
        )
        if day == date(2026, 5, 6)
        for board, alight in itertools.combinations(trips.get(trip, []), 2)
    ]
    walk_edges = [
        (src, dst)
        for src in cluster_of
        for dst in cluster_of
        if cluster_of[src] == cluster_of[dst]
    ]

    earliest = {visit["stop_id"]: 25_200 for visit in trunk_visits}
    previous = None
    while earliest != previous:
        previous = dict(earliest)
        candidates = [
            (dst, earliest[src] + 120) for src, dst in walk_edges if src in earliest
        ]
        candidates += [
            (dst, end)
            for src, start, dst, end in ride_edges
            if earliest.get(src, math.inf) <= start <= end
        ]
        for stop, arrival_s in candidates:
            if arrival_s < earliest.get(stop, math.inf):
                earliest[stop] = arrival_s
    assert len(set(earliest.values())) > 50
    assert to_sorted_tuples(result) == sorted(
        (stop, arrival_s, arrival_s - 25_200) for stop, arrival_s in earliest.items()
    )


@pytest.mark.query("stop_importance")
def test_stop_importance(result, trips, cluster_of):
    edges = [
        (src, dst)
        for visits in trips.values()
        for src, dst in itertools.pairwise(
            filter(None, (cluster_of.get(v["stop_id"]) for v in visits))
        )
        if src != dst
    ]
    out_degree = Counter(src for src, _ in edges)
    nodes = set(cluster_of.values())
    score = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_mass = sum(score[node] for node in nodes if not out_degree[node])
        inflow = dict.fromkeys(nodes, dangling_mass / len(nodes))
        for src, dst in edges:
            inflow[dst] += score[src] / out_degree[src]
        score = {node: 0.15 / len(nodes) + 0.85 * inflow[node] for node in nodes}
    assert_same_rows(
        result,
        [
            {"cluster_id": n, "departures": out_degree[n], "score": score[n]}
            for n in nodes
        ],
    )


@pytest.mark.query("ordered_arrivals")
def test_ordered_arrivals_are_monotonic_and_minimize_total_distance(
    result, rough_data, trips
):
    pings = (
        run_reference_sql("service_day_pings", rough_data)
        .sort_by("position_timestamp")
        .to_pylist()
    )
    tracks = group_rows(pings, "trip_id", "service_date")
    runs = group_rows(
        to_arrow_table(result).sort_by("stop_sequence").to_pylist(),
        "trip_id",
        "service_date",
    )
    assert runs.keys() == tracks.keys()

    for key, rows in runs.items():
        track = {
            ping["position_timestamp"]: (ping["lat"], ping["lon"])
            for ping in tracks[key]
        }
        stops = [
            (v["stop_lat"], v["stop_lon"])
            for v in trips[key[0]]
            if v["stop_lat"] is not None
        ]
        min_costs = [0.0] * len(track)
        for stop in stops:
            costs = (
                cost + plain.distance(position, stop)
                for cost, position in zip(min_costs, track.values())
            )
            min_costs = list(itertools.accumulate(costs, min))

        times = [row["position_timestamp"] for row in rows]
        distances_m = [
            plain.distance(track[ts], stop)
            for ts, stop in zip(times, stops, strict=True)
        ]
        assert times == sorted(times)
        assert [row["distance_m"] for row in rows] == pytest.approx(
            distances_m, abs=1e-6
        )
        assert [row["total_m"] for row in rows] == pytest.approx(
            [min_costs[-1]] * len(rows)
        )
