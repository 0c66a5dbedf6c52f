"""Boundary tests for report thresholds, with hand-calculated expected values."""

import math
from datetime import date, datetime, timedelta

import pytest
from pyspark.sql.functions import explode, lit

from kerbtime.plans.fleet import deviations, halts, traffic
from kerbtime.plans.punctuality import interpolation, service_days
from kerbtime.plans.quality import audit
from kerbtime.plans.quality.pings import missed_trips
from kerbtime.plans.reports import routes, service
from kerbtime.plans.staging.positions import dated_pings, dedupe_positions
from kerbtime.plans.staging.timetable import due_trips, trip_visits
from kerbtime.plans.staging.tracks import vehicle_fixes
from kerbtime.sources import schemas
from tests import build
from tests.build import create_df, local_epoch, ping
from tests.compare import to_sorted_tuples

EIGHT_AM_EPOCH = local_epoch("2026-05-04 08:00")
DEGREES_PER_METRE = 1 / 111_195
ARRIVALS_SCHEMA = (
    "trip_id string, position_date date, stop_sequence bigint, stop_id string, route_id string,"
    " vehicle_id string, stop_lat double, stop_lon double, planned_arrival_time timestamp_ntz,"
    " actual_arrival_time timestamp_ntz, delay_seconds bigint"
)
STOPS = [(name, 3 + index / 100, 101.0) for index, name in enumerate("abcdefg")]


def arrival(
    trip_id: str,
    planned_offset_s: int,
    delay_s: int,
    route_id="R",
    stop_sequence=2,
    lat=3.0,
) -> tuple:
    planned_time = datetime(2026, 5, 4, 8) + timedelta(seconds=planned_offset_s)
    actual_time = planned_time + timedelta(seconds=delay_s)
    return (
        trip_id,
        planned_time.date(),
        stop_sequence,
        "s",
        route_id,
        "V",
        lat,
        101.0,
        planned_time,
        actual_time,
        delay_s,
    )


def offset_longitude(metres: float, lat: float = 3.01) -> float:
    return 101 + metres * DEGREES_PER_METRE / math.cos(math.radians(lat))


@pytest.fixture(scope="module")
def visits(spark):
    def format_stop_times(stop_ids: str) -> str:
        return ";".join(
            f"{n} {stop_id} 8:0{n}:00" for n, stop_id in enumerate(stop_ids, 1)
        )

    trips = {
        "T": format_stop_times("abc"),
        "long": format_stop_times("abcdefg"),
        "loop": format_stop_times("abcdefa"),
    }
    return trip_visits(build.stops(spark, STOPS), build.stop_times(spark, trips))


def test_on_time_window_includes_one_minute_early_and_five_minutes_late(spark):
    arrivals_df = create_df(
        spark,
        ARRIVALS_SCHEMA,
        [arrival(str(delay), 0, delay) for delay in (-61, -60, 300, 301)],
    )
    assert to_sorted_tuples(routes.on_time_performance(arrivals_df))[0][2:] == (
        4,
        1,
        2,
        1,
        0.5,
        -60,
        301,
    )


def test_connections_require_2_to_20_minute_planned_wait_and_2_minute_transfer(spark):
    # Each case is (planned wait in seconds, feeder delay in seconds, walking distance in metres).
    cases = [
        (119, 0, 0),
        (120, 0, 199),
        (120, 1, 0),
        (1200, 0, 0),
        (1201, 0, 0),
        (600, 0, 201),
    ]
    rows = []
    for n, (wait_s, delay_s, distance_m) in enumerate(cases):
        rows.append(arrival(f"feeder{n}", 0, delay_s, f"F{n}", lat=3.0 + n))
        rows.append(
            arrival(f"main{n}", wait_s, 0, lat=3 + n + distance_m * DEGREES_PER_METRE)
        )
    arrivals_df = create_df(spark, ARRIVALS_SCHEMA, rows)
    feeders_df = create_df(
        spark, "trip_id string", [(f"feeder{n}",) for n in range(len(cases))]
    )
    connections = to_sorted_tuples(
        service.feeder_connections(arrivals_df, feeders_df), "feeder_route_id", "made"
    )
    assert connections == [("F1", 1), ("F2", 0), ("F3", 1)]


def test_headways_at_exactly_50_or_150_percent_of_planned_are_regular(spark):
    planned = [0, 600, 1200, 1800, 3600, 5401]
    # The actual headways are 300, 299, 900 and 2701 s. The last planned one is excluded as too long.
    actual = [0, 300, 599, 1499, 4200, 4200]
    rows = [
        arrival(str(planned_s), planned_s, actual_s - planned_s)
        for planned_s, actual_s in zip(planned, actual)
    ]
    ((*_, headways, bunched, gapped, planned_wait, actual_wait),) = to_sorted_tuples(
        service.headway_regularity(create_df(spark, ARRIVALS_SCHEMA, rows))
    )
    assert (headways, bunched, gapped, planned_wait) == (4, 1, 1, 600)
    assert actual_wait == pytest.approx((300**2 + 299**2 + 900**2 + 2701**2) / 8400)


def test_delay_over_five_minutes_carries_over_within_thirty_minutes(spark):
    arrivals_and_delays = [
        (0, 301),
        (1800, 301),
        (1900, 301),
        (3701, 301),
        (3800, 300),
        (3900, 301),
    ]
    rows = [
        arrival(str(n), actual_s - delay_s, delay_s)
        for n, (actual_s, delay_s) in enumerate(arrivals_and_delays)
    ]
    carry_over_df = service.delay_carry_over(create_df(spark, ARRIVALS_SCHEMA, rows))
    assert [row[-1] for row in to_sorted_tuples(carry_over_df)] == [0, 1, 2, 0, 0, 0]


def test_dwell_uses_40_metre_radius_and_tolerates_two_minute_gap(spark, visits):
    track = [(0, 39), (120, 0), (241, 0), (300, 0), (310, 41), (320, 0), (380, 0)]
    pings = [
        ping(EIGHT_AM_EPOCH + offset_s, lat=3.01 + distance_m * DEGREES_PER_METRE)
        for offset_s, distance_m in track
    ]
    dwells_df = halts.compute_stop_dwell_times(
        vehicle_fixes(build.log(spark, pings)), visits
    )
    assert to_sorted_tuples(dwells_df) == [
        ("b", 3, 2, pytest.approx((120 + 59 + 60) / 3), 120)
    ]


def test_off_route_episode_requires_three_fixes_beyond_200_metres(spark, visits):
    offsets = enumerate([201, 201, 199, 201, 250, 201, 0])
    pings = [
        ping(EIGHT_AM_EPOCH + 1_000 * n, lat=3.01, lon=offset_longitude(metres))
        for n, metres in offsets
    ]
    episodes_df = deviations.detect_off_route_episodes(
        vehicle_fixes(build.log(spark, pings)), visits
    )
    assert to_sorted_tuples(episodes_df, "fixes", "max_offset_m") == [
        (3, pytest.approx(250))
    ]


def test_detects_bunching_within_30_seconds_200_metres_and_45_degrees(spark):
    cases = {
        "in": (30, 199, 35),
        "late": (31, 0, 350),
        "far": (0, 201, 350),
        "turned": (0, 0, 36),
    }
    pings = []
    for route, other_fix in cases.items():
        for bus, (offset_s, metres, bearing) in zip("ab", [(0, 0, 350), other_fix]):
            position = {
                "lat": 3 + metres * DEGREES_PER_METRE,
                "bearing": float(bearing),
                "speed": 5.0,
            }
            pings.append(
                ping(
                    EIGHT_AM_EPOCH + offset_s,
                    route=route,
                    vehicle=route + bus,
                    **position,
                )
            )
    pairs_df = traffic.detect_bus_bunching(vehicle_fixes(build.log(spark, pings)))
    assert to_sorted_tuples(pairs_df, "vehicle_a", "vehicle_b", "contacts") == [
        ("ina", "inb", 1)
    ]


def test_interpolates_arrivals_on_segments_up_to_two_minutes_within_100_metres(
    spark, visits
):
    pings = []
    for day, (seconds, metres) in enumerate([(120, 100), (121, 0), (120, 100.01)]):
        start = EIGHT_AM_EPOCH + 86_400 * day
        lon = offset_longitude(metres)
        pings += [ping(start, "T", 3.009, lon), ping(start + seconds, "T", 3.013, lon)]
    arrivals_df = interpolation.interpolated_arrivals(
        dedupe_positions(build.log(spark, pings)), visits
    )
    assert to_sorted_tuples(arrivals_df, "passed_s", "distance_cm") == [
        (pytest.approx(8 * 3600 + 30), 10_000)
    ]


def test_missed_trips_uses_start_date_and_falls_back_to_ping_date(spark):
    service_except_wednesdays = ("s", 1, 1, 0, 1, 1, 1, 1, "20260504", "20260507")
    calendar_df = create_df(
        spark, schemas.SERVICE_CALENDAR_SCHEMA, [service_except_wednesdays]
    )
    trips_df = create_df(spark, schemas.TRIPS_SCHEMA, [("T", "R", "s")] * 2)
    ping_with_start_date = {
        **ping(EIGHT_AM_EPOCH + 86_400),
        "trip": {"tripId": "T", "startDate": "20260504"},
    }
    pings = [
        ping_with_start_date,
        ping(local_epoch("2026-05-07 00:00")),
        ping(EIGHT_AM_EPOCH + 86_400, "t"),
    ]
    scheduled_df = due_trips(trips_df, calendar_df, date(2026, 5, 3), date(2026, 5, 12))
    missed = to_sorted_tuples(
        missed_trips(dated_pings(build.log(spark, pings)), scheduled_df)
    )
    assert [(day.day, count) for _, day, *_, count in missed] == [
        (4, 0),
        (5, 1),
        (7, 0),
    ]


def test_each_audit_rule_flags_only_the_expected_rows(spark):
    # Synthetic violations, each with the expected rule name in stop_headsign.
    rows = [
        ("T", 1, "a", "8:00:00", "8:00:00", None),
        ("T", 2, "a", "08:00:00", None, None),
        ("T", None, "a", "8:00:00", "8:00:00", "missing_key"),
        *[("T", 3, "a", "8:03:00", "8:03:00", "repeated_key")] * 2,
        ("T", 4, "a", None, None, "untimed"),
        ("T", 5, "a", "8:60:00", "8:05:00", "bad_time"),
        ("T", 6, "a", "8:06:00", "8:05:59", "leaves_early"),
        ("T", 7, "a", "8:05:59", "8:07:00", "runs_backward"),
        ("T", 8, "A", "25:00:00", "25:00:00", "unknown_stop"),
        ("T", 9, "zero", "25:00:00", "25:00:00", "unplaced_stop"),
        ("t", 1, "a", "8:00:00", "8:00:00", "unknown_trip"),
    ]
    schema = (
        "trip_id string, stop_sequence bigint, stop_id string, arrival_time string,"
        " departure_time string, stop_headsign string"
    )
    violations_df = audit.find_rule_violations(
        build.stops(spark, [*STOPS, ("zero", 0.0, 0.0)]),
        create_df(spark, schema, rows).withColumn("feed", lit("main")),
        create_df(spark, schemas.TRIPS_SCHEMA, [("T",)]),
    )
    exploded_df = violations_df.select("stop_headsign", explode("rules"))
    assert to_sorted_tuples(exploded_df) == sorted(
        (row[-1], row[-1]) for row in rows if row[-1]
    )


def test_run_is_curtailed_by_three_missed_stops_including_terminus(spark, visits):
    served_stops = [
        *(("long", stops) for stops in ("defg", "cdefg", "abc", "aefg")),
        ("loop", "defa"),
    ]
    pings = [
        ping(
            EIGHT_AM_EPOCH + 86_400 * day + 60 * n,
            trip,
            STOPS["abcdefg".index(stop)][1],
        )
        for day, (trip, stops) in enumerate(served_stops)
        for n, stop in enumerate(stops)
    ]
    runs_df = service_days.curtailed_runs(
        dedupe_positions(build.log(spark, pings)), visits
    )
    assert to_sorted_tuples(
        runs_df, "trip_id", "missed_at_start", "missed_at_end", "served", "planned"
    ) == [
        ("long", 0, 4, 3, 7),
        ("long", 3, 0, 4, 7),
        ("loop", 3, 0, 4, 7),
    ]
