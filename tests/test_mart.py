"""Tests for the mart and its reports on a synthetic network where each trip covers one rule."""

import re
from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from kerbtime.functions.clock import delay_minutes
from kerbtime.plans.punctuality import mart, service_days
from kerbtime.plans.reports import dashboard
from kerbtime.plans.staging import positions, schedule, timetable
from kerbtime.plans.views import Views
from kerbtime.scratch import materialize
from tests import build
from tests.compare import to_sorted_tuples, assert_same_rows
from tests.plans import find_subtrees

STOPS = [
    *((f"m{n + 1}", lat, 101.6) for n, lat in enumerate([3.10, 3.11, 3.12, 3.13])),
    *((f"n{n + 1}", lat, 101.7) for n, lat in enumerate([3.20, 3.21, 3.22])),
]
TRIPS = {
    "plain": "1 m1 08:00:00; 2 m2 08:05:50; 3 m3 08:10:00; 4 m4 08:15:00",
    "dawn": "1 m1 04:50:00; 2 m2 04:59:59; 3 m3 05:00:00; 4 m4 05:10:00",
    "night": "1 m1 22:50:00; 2 m2 22:59:59; 3 m3 23:00:00; 4 m4 24:10:00",
    "over24": "1 m1 24:00:00; 2 m2 24:30:00; 3 m3 29:10:00; 4 m4 29:30:00",
    "zero": "0 n1 09:00:00; 1 n2 09:05:00; 2 n3 09:10:00; 3 unknown 09:15:00",
    "loop": "1 n1 10:00:00; 2 n2 10:05:00; 3 n3 10:10:00; 4 n2 10:15:00; 5 n1 10:20:00",
    "relabel": "1 n1 11:00:00; 2 n2 11:05:00; 3 n3 11:10:00",
}
# Day of March 2026 and local time, trip, latitude, longitude and route.
PINGS = [
    ("23 08:05:30", "plain", 3.108, 101.6, "R1"),
    ("23 08:06:00", "plain", 3.11, 101.6, "R1"),
    ("23 08:06:00", "plain", 3.11, 101.6, "R1"),
    ("23 08:07:00", "plain", None, None, "R1"),
    ("23 08:09:20", "plain", 3.1205, 101.6, "R1"),
    ("23 08:09:50", "plain", 3.1205, 101.6, "R1"),
    ("24 08:07:00", "plain", 3.111, 101.6, "R1"),
    ("23 05:02:00", "dawn", 3.12, 101.6, "R1"),
    ("23 23:03:00", "night", 3.11, 101.6, "R2"),
    ("23 05:12:00", "over24", 3.12, 101.6, "R2"),
    ("23 09:01:00", "zero", 3.2, 101.7, "R3"),
    ("23 10:11:00", "loop", 3.22, 101.7, "R3"),
    ("23 10:16:00", "loop", 3.21, 101.7, "R3"),
    ("23 11:05:00", "relabel", 3.21, 101.7, "R4"),
    ("23 11:06:00", "relabel", 3.212, 101.7, "R4"),
    ("23 11:07:00", "relabel", 3.212, 101.7, "R5"),
    ("23 12:00:00", None, 3.1, 101.6, None),
    ("23 12:00:00", "TEST", 3.1, 101.6, "TEST"),
]
# Trip, route, stop, sequence, actual and planned time, delay in minutes and distance in metres.
EXPECTED_ARRIVALS = [
    ("plain", "R1", "m2", 2, "23 08:06:00", "23 08:05:50", 1, 0.0),
    ("plain", "R1", "m3", 3, "23 08:09:20", "23 08:10:00", -1, 55.6),
    ("plain", "R1", "m3", 3, "23 08:09:50", "23 08:10:00", -1, 55.6),
    ("plain", "R1", "m2", 2, "24 08:07:00", "24 08:05:50", 2, 111.2),
    ("plain", "R1", "m3", 3, "24 08:07:00", "24 08:10:00", -3, 1000.76),
    ("dawn", "R1", "m3", 3, "23 05:02:00", "23 05:00:00", 2, 0.0),
    ("night", "R2", "m2", 2, "23 23:03:00", "23 22:59:59", 4, 0.0),
    ("over24", "R2", "m3", 3, "23 05:12:00", "23 05:10:00", 2, 0.0),
    ("zero", "R3", "n1", 0, "23 09:01:00", "23 09:00:00", 1, 0.0),
    ("loop", "R3", "n3", 3, "23 10:11:00", "23 10:10:00", 1, 0.0),
    ("loop", "R3", "n2", 2, "23 10:16:00", "23 10:05:00", 11, 0.0),
    ("relabel", "R4", "n2", 2, "23 11:05:00", "23 11:05:00", 0, 0.0),
    ("relabel", "R4", "n2", 2, "23 11:06:00", "23 11:05:00", 1, 222.39),
    ("relabel", "R5", "n2", 2, "23 11:07:00", "23 11:05:00", 2, 222.39),
]


def stage_pings(spark, pings):
    rows = [
        build.ping(build.local_epoch(f"2026-03-{time}"), *rest) for time, *rest in pings
    ]
    return positions.stage_positions(build.log(spark, rows))


def compute_punctuality(spark, pings=PINGS, stops=STOPS):
    schedule_df = schedule.build_schedule(
        build.stops(spark, stops), build.stop_times(spark, TRIPS)
    )
    return mart.punctuality(stage_pings(spark, pings), schedule_df)


def format_day_and_time(column: str):
    return substring(col(column).cast("string"), 9, 11).alias(column)


@pytest.fixture(scope="module")
def small_mart(spark):
    return materialize(compute_punctuality(spark), "mart")


@pytest.fixture(scope="module")
def visits(spark):
    visits_df = timetable.trip_visits(
        build.stops(spark, STOPS), build.stop_times(spark, TRIPS)
    )
    return materialize(visits_df, "visits")


def test_mart_matches_expected_arrivals(small_mart):
    actual_df = small_mart.select(
        "trip_id",
        "route_id",
        "stop_id",
        "stop_sequence",
        format_day_and_time("actual_arrival_time"),
        format_day_and_time("planned_arrival_time"),
        delay_minutes().alias("delay"),
        F.round("min_distance", 2).alias("metres"),
    )
    assert to_sorted_tuples(actual_df) == sorted(EXPECTED_ARRIVALS)


def test_mart_is_unaffected_by_duplicates_and_input_order(spark, small_mart):
    assert_same_rows(
        compute_punctuality(spark, PINGS[::-1] * 2, STOPS[::-1] * 2), small_mart
    )


def test_duplicate_stop_id_resolves_to_nearest_location(spark):
    pings = [
        ("23 08:06", "plain", 3.111, 101.6, "R1"),
        ("23 08:07", "plain", 3.5, 101.6, "R1"),
    ]
    mart_df = compute_punctuality(
        spark, pings, [*STOPS, ("m2", 3.5, 101.6), ("m2", 101.6, 3.5)]
    )
    assert to_sorted_tuples(
        mart_df.filter("stop_id = 'm2'"), "stop_lat", "min_distance"
    ) == [(3.5, 0.0)]


def test_long_trip_is_matched_in_chunks_without_dropping_stops(spark):
    stop_sequences = range(1, 3 * mart.STOPS_PER_ROW)
    stops_df = build.stops(
        spark, [(str(n), 3 + n / 1_000, 101.0) for n in stop_sequences]
    )
    stop_times_df = build.stop_times(
        spark, {"T": ";".join(f"{n} {n} 8:00:00" for n in stop_sequences)}
    )
    start = build.local_epoch("2026-03-23 08:00")
    log_df = build.log(
        spark, [build.ping(start + n, lat=3 + n / 1_000) for n in stop_sequences]
    )
    arrivals_df = mart.stop_arrivals(
        positions.dedupe_positions(log_df),
        schedule.locate_stop_times(stops_df, stop_times_df),
    )
    assert to_sorted_tuples(arrivals_df, "stop_sequence", "delay_seconds") == [
        (n, n) for n in stop_sequences[1:-1]
    ]


def test_dashboard_reports_match_expected_values(small_mart):
    assert to_sorted_tuples(dashboard.average_delay(small_mart)) == [(14, 22, 22 / 14)]
    assert to_sorted_tuples(dashboard.worst_routes(small_mart, k=3)) == [
        (1, "R3", 3, 13 / 3),
        (2, "R2", 2, 3.0),
        (3, "R5", 1, 2.0),
    ]
    assert dict(
        to_sorted_tuples(dashboard.delay_by_hour(small_mart), "hour_label", "avg_delay")
    ) == {
        "05 AM": 2.0,
        "08 AM": -0.4,
        "09 AM": 1.0,
        "10 AM": 6.0,
        "11 AM": 1.0,
        "10 PM": 4.0,
    }
    heatmap_rows = to_sorted_tuples(
        dashboard.delay_heatmap(small_mart), "location", "total_delay", "arrivals"
    )
    assert heatmap_rows[:2] == [("3.11,101.6", 7, 3), ("3.12,101.6", -1, 5)]


def test_dashboard_date_filter_prunes_partitions(small_mart, warehouse, tmp_path):
    warehouse.mart.overwrite(small_mart)
    for file in tmp_path.rglob("position_date=2026-03-23/*.parquet"):
        file.write_text("made-up damage that fails any read")
    filtered_df = dashboard.filter_mart(
        warehouse.mart.read(), start=date(2026, 3, 24), routes=["R1"]
    )
    assert to_sorted_tuples(dashboard.average_delay(filtered_df)) == [(2, -1, -0.5)]


def test_overnight_trip_uses_previous_service_date(spark, visits):
    pings_df = stage_pings(spark, [("24 00:33:00", "over24", 3.11, 101.6, "R2")])
    arrivals_df = service_days.overnight_arrivals(pings_df, visits)
    assert to_sorted_tuples(arrivals_df, "service_date", "delay_seconds") == [
        (date(2026, 3, 23), 180)
    ]


def test_stop_visited_twice_has_two_arrivals(spark, visits):
    track = {"10:01": 3.2, "10:06": 3.2101, "10:11": 3.22, "10:16": 3.21, "10:22": 3.2}
    pings_df = stage_pings(
        spark, [(f"23 {time}", "loop", lat, 101.7, "R3") for time, lat in track.items()]
    )

    arrival_rows = to_sorted_tuples(service_days.ordered_arrivals(pings_df, visits))
    assert [row[4].minute for row in arrival_rows] == [1, 6, 11, 16, 22]
    terminus_df = service_days.terminus_punctuality(pings_df, visits)
    assert to_sorted_tuples(
        terminus_df, "start_delay_seconds", "end_delay_seconds"
    ) == [(60, 120)]


def test_pings_are_deduplicated_early_and_never_broadcast(
    spark, settings, small_data, capsys
):
    settings("spark.sql.maxMetadataStringLength", 1_000)
    Views(spark, small_data).mart().explain()
    plan = capsys.readouterr().out
    plan_sections = plan.split("position_log.parquet")
    above_scan, above_counts, above_hot_scan, above_hot_counts, _ = plan_sections
    assert re.search(r"WindowGroupLimit \[.*position_timestamp.*Final", above_scan)
    assert above_scan.count("Exchange") == 1 and "BroadcastExchange" not in above_scan
    assert "Sort" not in above_scan.split("Exchange")[1]
    _, before_hot_shuffle = above_hot_scan.split("Exchange")
    assert re.search(
        r"WindowGroupLimit \[.*position_timestamp.*Partial", before_hot_shuffle
    )
    assert above_counts.count("Exchange") == above_hot_counts.count("Exchange") == 2
    log_broadcasts = [
        tree
        for tree in find_subtrees(plan, "BroadcastExchange")
        if "position_log" in tree
    ]
    assert len(log_broadcasts) == 2
    assert all(
        "TakeOrderedAndProject(limit=10000" in tree.splitlines()[0]
        for tree in log_broadcasts
    )
    assert not re.search("BatchEvalPython|Cartesian|NestedLoop", plan)
    assert not re.search("startDate|licensePlate|bearing", plan)


def test_mart_date_filter_is_pushed_below_ping_shuffle(spark, small_data, capsys):
    dashboard.filter_mart(
        Views(spark, small_data).mart(), start=date(2026, 5, 9)
    ).explain()
    above_scan = capsys.readouterr().out.split("FileScan")[0]
    assert "2026-05-09" in above_scan.rsplit("WindowGroupLimit", 1)[1]
