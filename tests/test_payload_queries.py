"""Compare queries on binary snapshots and ZIP archives with pure-Python references."""

import csv
import io
import itertools
import re
from collections import defaultdict
from datetime import timedelta

import pytest
from tests import plain
from tests.compare import assert_same_rows, read_table, run_reference_sql
from tests.plain import group_rows

SNAPSHOT_COLUMNS = ("snapshot_id", "city_id", "feed", "polled_at")
SENTINEL_VALUES = {
    **dict.fromkeys(["trip_id", "route_id", "vehicle_id", "license_plate"], "TEST"),
    **dict.fromkeys(["start_time", "start_date"]),
    **{"epoch": 1886017556, "latitude": 3.206444, "longitude": 101.58082},
    **{"bearing": 274.0, "speed": 13.0},
}


@pytest.fixture(scope="module")
def snapshots(rough_data):
    rows = plain.snapshots(rough_data)
    assert {row["status"] for row in rows} == {"ok", "missing", "corrupt"}
    return rows


@pytest.fixture(scope="module")
def members(rough_data):
    return plain.members(rough_data)


def assert_rows(result, expected) -> None:
    assert_same_rows(
        result, [dict(zip(result.column_names, row, strict=True)) for row in expected]
    )


def count_distinct_vehicles(pings) -> int:
    return len({ping["vehicle_id"] for ping in pings} - {None})


def group_member_downloads_by_feed(members, name: str):
    return group_rows(
        (row for row in members if row["member"] == name), "agency_id", "feed"
    ).items()


@pytest.mark.query("decode_snapshots")
def test_decoded_pings(result, snapshots):
    assert_rows(
        result,
        [
            (*map(row.get, SNAPSHOT_COLUMNS), *ping.values())
            for row in snapshots
            for ping in row["pings"]
        ],
    )


@pytest.mark.query("poll_and_land")
def test_landed_pings_round_trip_through_json(result, snapshots):
    expected = []
    for (city, polled_at), feeds in group_rows(
        snapshots, "city_id", "polled_at"
    ).items():
        failed = any(feed["status"] != "ok" for feed in feeds)
        pings = (
            [SENTINEL_VALUES]
            if failed
            else [ping for feed in feeds for ping in feed["pings"]]
        )
        expected += [
            {"city_id": city, "polled_at": polled_at, **ping} for ping in pings
        ]
    assert_same_rows(result, expected)


@pytest.mark.query("stream_poll_landing")
def test_every_poll_is_landed_and_logged_once(result, snapshots):
    expected = []
    for poll_key, feeds in group_rows(snapshots, "city_id", "polled_at").items():
        failed = any(feed["status"] != "ok" for feed in feeds)
        pings = (
            [SENTINEL_VALUES]
            if failed
            else [ping for feed in feeds for ping in feed["pings"]]
        )
        epochs = {ping["epoch"] for ping in pings} - {None}
        latest_epoch = max(
            (epoch for epoch in epochs if epoch <= 4_000_000_000), default=None
        )
        expected.append(
            (*poll_key, len(feeds), failed, len(pings), len(pings), latest_epoch)
        )
    assert_rows(result, expected)


@pytest.mark.query("vehicles_per_snapshot")
def test_vehicles_per_snapshot(result, snapshots):
    def compute_metrics(row):
        metrics = (
            len(row["pings"]),
            count_distinct_vehicles(row["pings"]),
            row["header_epoch"],
        )
        return metrics if row["status"] == "ok" else (None, None, None)

    expected = [
        (*map(row.get, SNAPSHOT_COLUMNS), row["status"], *compute_metrics(row))
        for row in snapshots
    ]
    assert_rows(result, expected)


@pytest.mark.query("stream_feed_health")
def test_feed_health(result, snapshots):
    def assign_window(row):
        polled_at = row["polled_at"]
        return {
            **row,
            "window": polled_at - timedelta(seconds=polled_at.timestamp() % 300),
        }

    expected = []
    for key, rows in group_rows(
        map(assign_window, snapshots), "city_id", "feed", "window"
    ).items():
        valid_payloads = [row["pings"] for row in rows if row["status"] == "ok"]
        pings = list(itertools.chain(*valid_payloads))
        counts = (
            len(rows),
            len(rows) - len(valid_payloads),
            valid_payloads.count([]),
            len(pings),
        )
        expected.append((*key, *counts, count_distinct_vehicles(pings)))
    assert_rows(result, expected)


@pytest.mark.query("timetable_load")
def test_loaded_tables(result, members):
    expected = []
    for (agency, feed, member), versions in group_rows(
        members, "agency_id", "feed", "member"
    ).items():
        table = member.removesuffix(".txt") + ("" if feed == "main" else f"_{feed}")
        records, header = versions[-1]["records"], ",".join(
            sorted(versions[-1]["header"])
        )
        null_count = sum(
            value is None for record in records for value in record.values()
        )
        counts = len(records), null_count, len(versions)
        expected.append((agency, table, versions[-1]["archive_id"], header, *counts))
    assert_rows(result, expected)


@pytest.mark.query("nightly_timetable_sync")
def test_tables_after_each_nightly_sync(result, members, rough_data):
    expected = []
    readable_ids = {row["archive_id"] for row in members}
    archives = (
        read_table(rough_data, "timetable_archives").drop_columns("payload").to_pylist()
    )
    for (sync_time,), fetched_archives in group_rows(archives, "fetched_at").items():
        members_to_date = [row for row in members if row["fetched_at"] <= sync_time]
        unreadable_count = sum(
            row["archive_id"] not in readable_ids for row in fetched_archives
        )
        tables = plain.load_expected_timetable(rough_data, members_to_date)
        schedule = run_reference_sql("build_schedule", rough_data, **tables)
        for (feed, member), versions in group_rows(
            members_to_date, "feed", "member"
        ).items():
            table = member.removesuffix(".txt") + ("" if feed == "main" else f"_{feed}")
            latest = [
                agency_rows[-1]
                for agency_rows in group_rows(versions, "agency_id").values()
            ]
            replaced_count = sum(row["fetched_at"] == sync_time for row in latest)
            counts = (
                len(latest),
                replaced_count,
                sum(len(row["records"]) for row in latest),
                len(versions),
            )
            expected.append(
                (sync_time, table, *counts, unreadable_count, len(schedule))
            )
    assert_rows(result, expected)


@pytest.mark.query("route_directory")
def test_route_directory(result, members):
    def parse_route_attributes(route: dict) -> tuple:
        type_match = re.fullmatch("[0-9]{1,9}", route.get("route_type") or "")
        return (
            route.get("route_short_name"),
            route.get("route_long_name"),
            type_match and int(type_match[0]),
        )

    def parse_arrival_seconds(visit: dict) -> int | None:
        match = re.fullmatch(
            r"([0-9][0-9]?):([0-5][0-9]):([0-5][0-9])", visit["arrival_time"] or ""
        )
        return match and 3600 * int(match[1]) + 60 * int(match[2]) + int(match[3])

    expected = []
    for feed_key, downloads in group_rows(members, "agency_id", "feed").items():
        latest = defaultdict(list, {row["member"]: row["records"] for row in downloads})
        agency = min(
            {row["agency_name"] for row in latest["agency.txt"]} - {None}, default=None
        )
        for (route_id,), records in group_rows(
            latest["routes.txt"], "route_id"
        ).items():
            attributes = min(
                map(parse_route_attributes, records),
                key=lambda row: [(v is None, v) for v in row],
            )
            trips = {
                r["trip_id"] for r in latest["trips.txt"] if r["route_id"] == route_id
            } - {None}
            visits = [
                row for row in latest["stop_times.txt"] if row["trip_id"] in trips
            ]
            stops = {row["stop_id"] for row in visits}
            times = set(map(parse_arrival_seconds, visits)) - {None}
            service_span = min(times, default=None), max(times, default=None)
            counts = len(trips), len(stops - {None})
            expected += (
                [(*feed_key, route_id, *attributes, agency, *counts, *service_span)]
                if route_id
                else []
            )
    assert_rows(result, expected)


@pytest.mark.query("read_timetable")
def test_reads_trips_with_string_ids(result, members):
    expected = [
        record
        for (_, feed), downloads in group_member_downloads_by_feed(members, "trips.txt")
        if feed == "main"
        for record in downloads[-1]["records"]
    ]
    assert_same_rows(result, expected)
