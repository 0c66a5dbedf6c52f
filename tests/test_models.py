"""Tests that evaluate models on holdout dates or against an exact solution."""

import random
from datetime import date, datetime, timedelta

import numpy as np
import pandas as pd
import pytest

from kerbtime.plans.models import predictions, shapes, trip_matching
from kerbtime.plans.staging.timetable import trip_visits
from kerbtime.plans.staging.tracks import vehicle_fixes
from tests import build
from tests.compare import (
    to_arrow_table,
    to_sorted_tuples,
    assert_same_rows,
    sql,
    run_reference_sql,
)

FIRST_HOLDOUT_DATE = date(2026, 5, 10)
ARRIVALS_SCHEMA = (
    "trip_id string, position_date date, stop_sequence bigint, stop_id string, route_id string,"
    " planned_arrival_time timestamp_ntz, delay_seconds bigint"
)
STOPS = [(stop_id, 3 + 0.005 * i, 101.0) for i, stop_id in enumerate("abcde")]
TRIPS = {
    "north": "1 a 8:00:00; 2 b 8:03:00; 3 c 8:06:00; 4 d 8:09:00; 5 e 8:12:00",
    "north later": "1 a 8:20:00; 2 b 8:23:00; 3 c 8:26:00; 4 d 8:29:00; 5 e 8:32:00",
    "south": "1 e 8:00:00; 2 d 8:03:00; 3 c 8:06:00; 4 b 8:09:00; 5 a 8:12:00",
}


@pytest.fixture(scope="module")
def arrivals(rough_data):
    return run_reference_sql("stop_arrivals", rough_data)


@pytest.fixture(scope="module")
def visits(spark):
    return trip_visits(build.stops(spark, STOPS), build.stop_times(spark, TRIPS))


def runs(spark, delays_by_day: dict[int, list[int]]):
    rows = [
        (
            "north",
            date(2026, 5, day),
            stop,
            str(stop),
            None,
            datetime(2026, 5, day, 8, stop),
            delay,
        )
        for day, delays in delays_by_day.items()
        for stop, delay in enumerate(delays)
    ]
    return build.create_df(spark, ARRIVALS_SCHEMA, rows)


@pytest.mark.query("predict_downstream_delay")
def test_downstream_delay_beats_persistence_baseline(result, arrivals):
    examples_sql = """
        SELECT trip_id, position_date, stop_sequence,
               lead(stop_sequence, 5) OVER run AS target_sequence,
               delay_seconds AS current_delay, lead(delay_seconds, 5) OVER run AS actual_delay
        FROM arrivals
        WHERE position_date >= '2026-05-10'
        WINDOW run AS (PARTITION BY trip_id, position_date ORDER BY stop_sequence)
        QUALIFY target_sequence IS NOT NULL
    """
    assert_same_rows(
        result.drop_columns("predicted_delay"), sql(examples_sql, arrivals=arrivals)
    )
    result_pdf = result.to_pandas()
    errors = (
        result_pdf[["predicted_delay", "current_delay"]]
        .sub(result_pdf.actual_delay, axis=0)
        .abs()
    )
    assert (
        errors.predicted_delay.mean(skipna=False) <= 0.85 * errors.current_delay.mean()
    )


@pytest.mark.query("predict_late_runs")
def test_late_run_risk_beats_the_base_rate(result, arrivals):
    outcomes = sql(
        "SELECT trip_id, position_date, route_id, delay_seconds > 300 AS ended_late FROM arrivals"
        " QUALIFY stop_sequence = max(stop_sequence) OVER (PARTITION BY trip_id, position_date)",
        arrivals=arrivals,
    )
    holdout = sql("FROM ends WHERE position_date >= '2026-05-10'", ends=outcomes)
    assert_same_rows(result.drop_columns("risk"), holdout)
    train = sql("FROM ends WHERE position_date < '2026-05-10'", ends=outcomes)
    ended_late = np.array(result["ended_late"])
    risk = np.array(result["risk"])
    assert ((risk >= 0) & (risk <= 1)).all()
    base_rate = np.mean(train["ended_late"])
    assert np.mean((risk - ended_late) ** 2) <= 0.85 * np.mean(
        (base_rate - ended_late) ** 2
    )


def test_predictions_do_not_leak_future_data(spark, visits):
    history = {day: [day * day * stop * 2 for stop in range(7)] for day in range(3, 10)}

    def predict(future_delay: int) -> list[float]:
        arrivals_df = runs(
            spark,
            {
                **history,
                10: [0, 20] + [future_delay] * 5,
                11: [0, 9] + [future_delay] * 5,
            },
        )
        delays_df = predictions.predict_downstream_delay(
            arrivals_df, FIRST_HOLDOUT_DATE
        )
        risks_df = predictions.predict_late_runs(
            arrivals_df, visits, FIRST_HOLDOUT_DATE
        )
        return [
            row[-1] for row in to_sorted_tuples(delays_df) + to_sorted_tuples(risks_df)
        ]

    assert predict(future_delay=0) == pytest.approx(predict(future_delay=500))


def test_predicts_large_linear_delay_growth(spark):
    arrivals_df = runs(
        spark, {day: [80 * stop for stop in range(6)] for day in range(3, 11)}
    )
    delays_df = predictions.predict_downstream_delay(arrivals_df, FIRST_HOLDOUT_DATE)
    assert to_sorted_tuples(delays_df, "predicted_delay") == [(pytest.approx(400),)]


def test_predictions_without_training_data(spark, visits):
    arrivals_df = runs(spark, {10: [7, 8, 9, 10, 11, 400]})
    delays_df = predictions.predict_downstream_delay(arrivals_df, FIRST_HOLDOUT_DATE)
    assert to_sorted_tuples(delays_df, "actual_delay", "predicted_delay") == [
        (400, 7.0)
    ]
    risks_df = predictions.predict_late_runs(arrivals_df, visits, FIRST_HOLDOUT_DATE)
    assert to_sorted_tuples(risks_df, "ended_late", "risk") == [(True, 0.5)]


def test_predictions_from_single_on_time_training_run(spark, visits):
    arrivals_df = runs(spark, {9: [0] * 6, 10: [7] * 6})
    delays_df = predictions.predict_downstream_delay(arrivals_df, FIRST_HOLDOUT_DATE)
    assert to_sorted_tuples(delays_df, "predicted_delay") == [(7.0,)]
    assert (
        predictions.predict_late_runs(arrivals_df, visits, FIRST_HOLDOUT_DATE)
        .first()
        .risk
        < 0.5
    )


@pytest.mark.query("route_delay_profiles")
def test_route_cluster_inertia_is_close_to_best_kmeans_restart(result, arrivals):
    time_bands = {
        "morning": (5, 9),
        "midday": (10, 15),
        "evening": (16, 19),
        "night": (20, 22),
    }
    mean_exprs = ", ".join(
        "coalesce(avg(delay_seconds)"
        f" FILTER (hour(planned_arrival_time) BETWEEN {first_hour} AND {last_hour}),"
        f" avg(delay_seconds)) AS {band}"
        for band, (first_hour, last_hour) in time_bands.items()
    )
    profiles_sql = f"SELECT route_id, {mean_exprs} FROM arrivals WHERE route_id IS NOT NULL GROUP BY ALL"
    assert_same_rows(
        result.drop_columns("cluster"), sql(profiles_sql, arrivals=arrivals)
    )

    routes_pdf = result.sort_by("route_id").to_pandas()
    points = routes_pdf[list(time_bands)].to_numpy()
    rng = np.random.default_rng(0)

    def compute_inertia(labels) -> float:
        return sum(
            points[labels == k].var(axis=0).sum() * (labels == k).sum()
            for k in set(labels)
        )

    def run_kmeans() -> float:
        centroids = rng.choice(points, 4, replace=False)
        for _ in range(10):
            labels = ((points[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)
            centroids = np.array(
                [points[labels == k].mean(axis=0) for k in set(labels)]
            )
        return compute_inertia(labels)

    assert list(routes_pdf.cluster.unique()) == [1, 2, 3, 4]
    assert compute_inertia(routes_pdf.cluster.to_numpy()) <= 1.05 * min(
        run_kmeans() for _ in range(1_000)
    )


@pytest.mark.query("delay_factor_effects")
def test_factor_effects_equal_the_dense_ridge_solution(result, arrivals):
    arrivals_pdf = arrivals.to_pandas().dropna(subset="route_id")
    factors = {
        "route": arrivals_pdf.route_id,
        "hour": arrivals_pdf.planned_arrival_time.dt.hour,
        "weekday": arrivals_pdf.position_date.map(date.isoweekday),
    }
    design = pd.get_dummies(
        pd.DataFrame(factors).astype(str), prefix_sep="|", dtype=float
    )
    baseline = arrivals_pdf.delay_seconds.mean()
    effects = np.linalg.solve(
        design.T @ design + 10 * np.eye(design.shape[1]),
        design.T @ (arrivals_pdf.delay_seconds - baseline),
    )
    expected = [
        dict(zip(result.column_names, (*name.split("|"), int(count), baseline, effect)))
        for (name, count), effect in zip(design.sum().items(), effects)
    ]
    assert_same_rows(result, expected)


@pytest.mark.query("infer_missing_trips")
def test_most_inferred_trips_match_reported_trips(result, rough_data):
    segments_sql = """
        SELECT vehicle_id, min(position_timestamp) AS started_at, count(*) AS fixes,
               trip_id AS reported_trip_id
        FROM (SELECT *, sum(if(continues, 0, 1)) OVER (PARTITION BY vehicle_id ORDER BY epoch) AS n
              FROM (SELECT *, epoch - lag(epoch) OVER track <= 600
                              AND trip_id IS NOT DISTINCT FROM lag(trip_id) OVER track AS continues
                    FROM fixes WINDOW track AS (PARTITION BY vehicle_id ORDER BY epoch)))
        GROUP BY vehicle_id, n, trip_id
        HAVING count(*) >= 20 AND min(position_date) >= '2026-05-10'
    """
    expected = sql(segments_sql, fixes=run_reference_sql("vehicle_fixes", rough_data))
    assert_same_rows(result.drop_columns("inferred_trip_id"), expected)
    result_pdf = result.to_pandas()
    known_trip_ids = run_reference_sql("trip_visits", rough_data)["trip_id"].to_pylist()
    assert result_pdf.inferred_trip_id.dropna().isin(known_trip_ids).all()
    labelled_pdf = result_pdf[result_pdf.reported_trip_id.isin(known_trip_ids)]
    assert len(labelled_pdf) >= 100
    assert (
        labelled_pdf.inferred_trip_id == labelled_pdf.reported_trip_id
    ).mean() >= 0.8


def test_trip_inference_uses_direction_and_time_and_ignores_reported_trip(
    spark, visits
):
    def make_pings(
        vehicle: str,
        start: str,
        reported_trip: str | None,
        from_lat: float,
        to_lat: float,
    ):
        epoch = build.local_epoch(f"2026-05-10 {start}")
        track = enumerate(np.linspace(from_lat, to_lat, 25))
        return [
            build.ping(epoch + 30 * n, reported_trip, lat, vehicle=vehicle)
            for n, lat in track
        ]

    pings = [
        *make_pings("mistaken", "08:01", "south", 3.0, 3.02),
        *make_pings("parked", "08:00", None, 3.0, 3.0),
        *make_pings("unsigned", "08:22", None, 3.0, 3.02),
        *make_pings("very late", "10:00", None, 3.02, 3.0),
    ]
    fixes_df = vehicle_fixes(build.log(spark, pings))
    inferred_df = trip_matching.infer_missing_trips(
        fixes_df, visits, FIRST_HOLDOUT_DATE
    )
    assert to_sorted_tuples(inferred_df, "vehicle_id", "inferred_trip_id") == [
        ("mistaken", "north"),
        ("parked", None),
        ("unsigned", "north later"),
        ("very late", "south"),
    ]


@pytest.mark.parametrize(
    "branch",
    [
        "; 4 x 9:14:00; 5 y 9:17:00",
        pytest.param(
            "",
            marks=pytest.mark.xfail(
                strict=True, reason="a short trip, all passed, fits better"
            ),
        ),
    ],
)
def test_very_late_bus_is_not_matched_to_partly_overlapping_on_time_trip(spark, branch):
    stops = [*STOPS, ("x", 3.01, 101.01), ("y", 3.01, 101.02)]
    trips = {
        "own": TRIPS["north"],
        "other": f"1 a 9:05:00; 2 b 9:08:00; 3 c 9:11:00{branch}",
    }
    visits_df = trip_visits(build.stops(spark, stops), build.stop_times(spark, trips))
    epoch = build.local_epoch("2026-05-10 09:00")
    track = enumerate(np.linspace(3.0, 3.02, 25))
    pings = [build.ping(epoch + 30 * n, None, lat, vehicle="late") for n, lat in track]
    fixes_df = vehicle_fixes(build.log(spark, pings))
    inferred_df = trip_matching.infer_missing_trips(
        fixes_df, visits_df, FIRST_HOLDOUT_DATE
    )
    assert to_sorted_tuples(inferred_df, "vehicle_id", "inferred_trip_id") == [
        ("late", "own")
    ]


def test_shapes_recover_a_regular_detour_and_ignore_a_rare_one(spark, visits):
    def get_path_lon(offset: float, lat: float) -> float:
        """Return the longitude on a path that detours by up to `offset` degrees between stops 2 and 4."""
        return 101 + offset * max(0.0, 1 - abs(lat - 3.01) / 0.005)

    rng, pings = random.Random(9), []
    for day, offset in enumerate([0.0] * 24 + [0.004] * 14 + [-0.004]):
        start = datetime(2026, 3, 1, 8) + timedelta(days=day)
        for n, lat in enumerate(np.arange(3 + rng.uniform(0, 0.001), 3.02, 0.001)):
            lon = (
                get_path_lon(offset, lat)
                + rng.gauss(0, 0.00008)
                + (0.05 if rng.random() < 0.01 else 0)
            )
            pings.append(
                build.ping(build.local_epoch(str(start)) + 30 * n, "north", lat, lon)
            )

    shapes_pdf = shapes.learn_route_shapes(
        vehicle_fixes(build.log(spark, pings)), visits
    ).toPandas()
    variants = shapes_pdf.sort_values("point_no").groupby("variant")
    assert list(variants.runs.first()) == [24, 14]
    for (_, points), offset in zip(variants, [0.0, 0.004], strict=True):
        errors = points.longitude - [
            get_path_lon(offset, lat) for lat in points.latitude
        ]
        assert errors.abs().max() * 111_195 < 25
        assert points.latitude.diff().dropna().between(-0.0002, 0.001).all()
        assert points.latitude.max() - points.latitude.min() > 0.019


def test_shape_follows_gps_tracks_despite_outlier_stop_coordinates(spark):
    stops_df = build.stops(
        spark, [("c", 40.0, -70.0) if s[0] == "c" else s for s in STOPS]
    )
    start = build.local_epoch("2026-03-01 08:00")
    pings = [
        build.ping(start + 86_400 * day + 30 * n, "north", 3 + n / 1_000)
        for day in range(3)
        for n in range(21)
    ]
    visits_df = trip_visits(stops_df, build.stop_times(spark, TRIPS))
    shapes_df = shapes.learn_route_shapes(
        vehicle_fixes(build.log(spark, pings)), visits_df
    )
    assert to_sorted_tuples(shapes_df, "point_no", "latitude") == [
        (n + 1, 3 + n / 1_000) for n in range(21)
    ]


def test_shapes_fully_cover_loops_directions_long_legs_and_depot_legs(spark):
    locations = {
        **{
            "hub": (3.0, 101.0),
            "n": (3.01, 101.0),
            "e": (3.0, 101.01),
            "far": (3.09, 101.0),
        },
        **{"s": (2.99, 101.0), "w": (3.0, 100.99), "depot": (3.0, 100.995)},
    }
    # Route, scheduled stops and the waypoints actually driven.
    trips = {
        "clockwise": ("A", "hub n e hub", "hub n e hub"),
        "anticlockwise": ("A", "hub e n hub", "hub e n hub"),
        "other loop": ("B", "hub s w hub", "hub s w hub"),
        "express": ("C", "hub far", "depot hub far"),
    }
    timetable, pings, metres_by_trip = {}, [], {}
    for trip, (route, stops, waypoints) in trips.items():
        timetable[trip] = ";".join(
            f"{n} {stop} 8:00:00" for n, stop in enumerate(stops.split())
        )
        vertices = np.array([locations[name] for name in waypoints.split()])
        cumulative_metres = (
            np.append(0, np.cumsum(np.hypot(*np.diff(vertices, axis=0).T))) * 111_195
        )
        metres_by_trip[trip], sample_metres = cumulative_metres[-1], np.arange(
            0, cumulative_metres[-1], 20
        )
        track = zip(
            *(np.interp(sample_metres, cumulative_metres, axis) for axis in vertices.T)
        )
        for n, coords in enumerate(track):
            pings += [
                build.ping(86_400 * day + n, trip, *coords, route, trip)
                for day in range(3)
            ]

    visits_df = trip_visits(
        build.stops(spark, [(name, *coords) for name, coords in locations.items()]),
        build.stop_times(spark, timetable),
    )
    shapes_df = shapes.learn_route_shapes(
        vehicle_fixes(build.log(spark, pings)), visits_df
    )
    point_counts = to_sorted_tuples(shapes_df.groupBy("like_trip_id", "runs").count())
    assert point_counts == [
        (trip, 3, pytest.approx(metres_by_trip[trip] / 50, abs=3))
        for trip in sorted(trips)
    ]


@pytest.mark.query("learn_route_shapes")
def test_learnt_shapes_cover_most_vehicle_fixes(result, rough_data):
    coverage_sql = """
        SELECT avg(EXISTS (SELECT 1 FROM shapes s
                           WHERE s.route_id = f.route_id AND abs(s.latitude - f.latitude) < 0.00045
                             AND abs(s.longitude - f.longitude) < 0.00045)::INT) AS share
        FROM fixes f
        WHERE route_id IS NOT NULL
        GROUP BY ROLLUP (route_id)
        HAVING count(*) >= 200
        ORDER BY route_id NULLS FIRST
    """
    coverage = sql(
        coverage_sql,
        shapes=result,
        fixes=run_reference_sql("vehicle_fixes", rough_data),
    )
    overall, *per_route = coverage["share"].to_pylist()
    assert overall >= 0.95
    assert len(per_route) > 5 and min(per_route) >= 0.85


@pytest.mark.query("stream_arrival_forecasts")
def test_streaming_forecasts_beat_persistence_baseline_after_warmup(result, rough_data):
    errors_sql = """
        SELECT abs(predicted_delay - delay_seconds) AS ours,
               abs(current_delay - delay_seconds) AS unchanged
        FROM forecasts JOIN observed USING (trip_id, service_date, stop_sequence)
        WHERE service_date >= '2026-05-10'
    """
    observed = run_reference_sql("overnight_arrivals", rough_data)
    errors_pdf = sql(
        errors_sql, forecasts=to_arrow_table(result), observed=observed
    ).to_pandas()
    inliers_pdf = errors_pdf[errors_pdf.unchanged < 900]
    assert inliers_pdf.ours.mean() <= 0.9 * inliers_pdf.unchanged.mean()
    assert errors_pdf.ours.mean() <= 0.95 * errors_pdf.unchanged.mean()
