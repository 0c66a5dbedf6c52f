"""Tests for batch job outputs and idempotency. The invalid inputs are synthetic."""

import json
import os
from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from kerbtime.jobs import compaction, polling, position_load, refresh, timetable_load
from kerbtime.sources import folders, schemas
from kerbtime.sources.warehouse import Warehouse
from tests import build
from tests.build import (
    entity,
    create_df,
    make_landed_file,
    local_epoch,
    encode_message,
    ping,
    utc,
    make_zip,
)
from tests.compare import to_sorted_tuples

RUN_TIME = utc("2026-05-13 20:00")
NEXT_RUN_TIME = utc("2026-05-14 20:00")
STOPS_CSV = "stop_id,stop_lat,stop_lon\na,3.0,101\nb,3.01,101\nc,3.02,101\n"
STOP_TIMES_CSV_TEMPLATE = "trip_id,stop_id,stop_sequence,arrival_time\nT,a,1,8:00:00\nT,b,2,{}\nT,c,3,9:00:00\n"


def find_files(folder: str, pattern: str = "part-*") -> list[Path]:
    return sorted(Path(folder).rglob(pattern))


def get_file_versions(folder: str | Path, pattern: str = "*.*") -> dict[Path, tuple]:
    """Return each file's inode and modification time, used to detect rewrites."""
    stats = {file: file.stat() for file in find_files(folder, pattern)}
    return {file: (stat.st_ino, stat.st_mtime_ns) for file, stat in stats.items()}


def save(file: Path, content: bytes, modified_at: str) -> None:
    file.parent.mkdir(parents=True, exist_ok=True)
    file.write_bytes(content)
    os.utime(file, (utc(modified_at).timestamp(),) * 2)


def make_feed_snapshots(spark, main: bytes | None, feeder: bytes | None):
    rows = [(1, 7, "main", RUN_TIME, main), (2, 7, "feeder", RUN_TIME, feeder)]
    return create_df(spark, schemas.FEED_SNAPSHOTS_SCHEMA, rows)


def create_archive_downloads_df(spark, *archives: tuple[int, str, bytes | None]):
    """Create one agency's archive downloads from (day of May 2026, feed, payload) tuples."""
    rows = [
        (10 * day + (feed != "main"), 1, feed, utc(f"2026-05-{day:02} 20:00"), payload)
        for day, feed, payload in archives
    ]
    return create_df(spark, schemas.TIMETABLE_ARCHIVES_SCHEMA, rows)


def test_landing_a_poll_again_overwrites_its_file(spark, tmp_path):
    def land_and_read(main, feeder) -> list[dict]:
        polling.land_polls(make_feed_snapshots(spark, main, feeder), str(tmp_path))
        (file,) = find_files(tmp_path, "*.json")
        return [json.loads(line) for line in sorted(file.read_text().split())]

    main = encode_message(entity(1, "a"))
    feeder = encode_message(entity(2, "b"))
    (sentinel,) = land_and_read(main, feeder[:-1])
    assert sentinel["trip"] == {"tripId": "TEST", "routeId": "TEST"}
    assert land_and_read(None, None) == [sentinel]
    assert [record["timestamp"] for record in land_and_read(main, feeder)] == ["1", "2"]
    assert land_and_read(b"", b"") == []


def test_repeated_landing_and_loading_does_not_duplicate_pings(
    spark, warehouse, tmp_path
):
    snapshot_dir = tmp_path / "snapshots/city_id=7/feed=main"
    landing_dir = str(tmp_path / "landing")

    def land_and_load(run_time: datetime) -> int:
        snapshots_df = folders.read_snapshot_folder(spark, str(tmp_path / "snapshots"))
        versions_before = get_file_versions(landing_dir)
        new_poll_count = polling.land_new_polls(snapshots_df, landing_dir)
        polling.land_polls(snapshots_df, landing_dir)
        assert versions_before.items() <= get_file_versions(landing_dir).items()
        for file in get_file_versions(landing_dir).keys() - versions_before:
            os.utime(file, (run_time.timestamp() - 3_600,) * 2)
        position_load.load_window(
            warehouse, folders.read_landing_folder(spark, landing_dir), run_time
        )
        return new_poll_count

    save(
        snapshot_dir / "100.pb",
        encode_message(entity(1, "a"), entity(2, "b")),
        "2026-05-13 10:00",
    )
    save(snapshot_dir / "130.pb", b"", "2026-05-13 10:00")
    assert land_and_load(RUN_TIME) == 2
    save(snapshot_dir / "160.pb", encode_message(entity(3, "a")), "2026-05-14 10:00")
    assert land_and_load(NEXT_RUN_TIME) == 1

    assert to_sorted_tuples(warehouse.log.read(), "timestamp") == [(1,), (2,), (3,)]
    files_df = folders.read_landing_folder(spark, landing_dir)
    assert to_sorted_tuples(
        files_df.filter("content = ''").selectExpr("unix_seconds(polled_at)")
    ) == [(130,)]


def test_retry_with_fewer_files_preserves_rows_from_omitted_files(spark, warehouse):
    first_time = "2026-05-13 10:00"
    second_time = "2026-05-13 11:00"
    attempts = [
        [
            make_landed_file(first_time, [ping(1), "bad"]),
            make_landed_file(second_time, [ping(2), "worse"]),
        ],
        [],
        [make_landed_file(second_time, [ping(2), ping(3)])],
    ]
    for rows in attempts:
        position_load.load_window(
            warehouse, create_df(spark, schemas.LANDED_FILES_SCHEMA, rows), RUN_TIME
        )
    assert to_sorted_tuples(warehouse.log.read(), "timestamp") == [(1,), (2,), (3,)]
    assert to_sorted_tuples(warehouse.bad_lines.read(), "bad_line") == [("bad",)]


def test_log_schema_evolution_persists_and_rejects_type_changes(spark, warehouse):
    warehouse.with_ping_fields(schemas.LATER_PING_FIELDS)
    reopened = Warehouse(spark, warehouse.root)
    file = make_landed_file("2026-05-13 10:00", [ping(1, odometer=5)])
    files_df = create_df(spark, schemas.LANDED_FILES_SCHEMA, [file])
    assert (
        position_load.load_window(reopened, files_df, RUN_TIME)
        .first()
        .position.odometer
        == 5
    )
    with pytest.raises(ValueError, match="cannot become"):
        reopened.with_ping_fields({"occupancyStatus": "double"})


def test_compaction_adds_late_file_without_rewriting_other_partitions(spark, warehouse):
    rows = [
        make_landed_file("2026-05-12 15:59", ["a\r", "", "b"]),
        make_landed_file("2026-05-12 16:00", []),
    ]
    late_file = make_landed_file("2026-05-12 16:01", [])
    compaction.compact_files(
        warehouse, create_df(spark, schemas.LANDED_FILES_SCHEMA, rows)
    )
    versions_before = get_file_versions(warehouse.poll_bundles.path, "*12/part-*")
    compaction.compact_files(
        warehouse, create_df(spark, schemas.LANDED_FILES_SCHEMA, [*rows, late_file])
    )

    assert (
        len(versions_before) == 1
        and get_file_versions(warehouse.poll_bundles.path, "*12/part-*")
        == versions_before
    )
    restored = to_sorted_tuples(
        compaction.restore_files(warehouse), "poll_date", "content"
    )
    assert [(poll_date.day, content) for poll_date, content in restored] == [
        (12, "a\r\n\nb"),
        (13, ""),
        (13, ""),
    ]


def test_failed_snapshots_are_quarantined_with_their_payload(spark, warehouse):
    polling.validate_snapshots(warehouse, make_feed_snapshots(spark, b"", b"<html>"))
    quarantined = to_sorted_tuples(warehouse.bad_snapshots.read(), "status", "payload")
    assert quarantined == [("corrupt", b"<html>")]


def test_daily_load_filters_to_its_window_and_is_idempotent(spark, warehouse):
    files_df = create_df(
        spark,
        schemas.LANDED_FILES_SCHEMA,
        [
            make_landed_file("2026-05-12 19:49:59", [ping(1)]),
            make_landed_file("2026-05-12 19:50:00", [ping(2), "no JSON"]),
            make_landed_file("2026-05-13 19:55:00", [ping(3)]),
            make_landed_file(
                "2026-05-13 19:56:00", [ping(4)], prefix="realtime_poll_json_old"
            ),
            make_landed_file("2026-05-13 20:00:00", [ping(5)]),
        ],
    )
    for run_time in (RUN_TIME, NEXT_RUN_TIME, RUN_TIME, utc("2026-06-01 20:00")):
        position_load.load_window(warehouse, files_df, run_time)

    log_rows = to_sorted_tuples(warehouse.log.read(), "loaded_at", "timestamp")
    assert [(loaded_at.day, epoch) for loaded_at, epoch in log_rows] == [
        (13, 2),
        (13, 3),
        (14, 3),
        (14, 5),
    ]
    assert to_sorted_tuples(
        warehouse.bad_lines.read(), "object_name", "line_no", "bad_line"
    ) == [("realtime_poll_json/1/2026-05-12 19:50:00.json", 2, "no JSON")]


def test_load_window_rejects_naive_run_time(spark, warehouse):
    with pytest.raises(ValueError, match="time zone"):
        position_load.load_window(warehouse, spark.range(0), datetime(2026, 5, 13, 20))


def test_backfill_resumes_from_interrupted_run(spark, warehouse):
    rows = [
        make_landed_file(f"2026-05-{day} 10:00", [ping(day)]) for day in (11, 13, 20)
    ]
    files_df = create_df(spark, schemas.LANDED_FILES_SCHEMA, rows)
    seen_timestamps = []

    def fail_on_second_run(appended_df):
        seen_timestamps.append(appended_df.first().timestamp)
        if len(seen_timestamps) == 2:
            raise InterruptedError

    with pytest.raises(InterruptedError):
        position_load.backfill(warehouse, files_df, NEXT_RUN_TIME, fail_on_second_run)
    run_log_df = position_load.backfill(
        warehouse, files_df, NEXT_RUN_TIME, fail_on_second_run
    )

    assert seen_timestamps == [11, 13, 13]
    assert to_sorted_tuples(warehouse.log.read(), "timestamp") == [(11,), (13,)]
    assert (
        to_sorted_tuples(run_log_df, "files", "pings", "bad_lines") == [(1, 1, 0)] * 2
    )


def test_split_log_writes_clean_and_quarantine_tables(spark, warehouse):
    log_df = build.log(
        spark, [ping(1), ping(-1), ping(2, trip="t"), ping(3, lat=0.0, lon=0.0)]
    )
    position_load.split_log(
        warehouse, log_df, build.stop_times(spark, {"T": "1 a 8:00:00"})
    )

    def read_verdicts(table: str) -> list[tuple]:
        df = spark.read.parquet(f"{warehouse.root}/checked_pings/table={table}")
        return to_sorted_tuples(df, "timestamp", "verdict")

    assert read_verdicts("clean") == [(1, "ok")]
    assert read_verdicts("quarantine") == [
        (-1, "no_time"),
        (2, "unknown_trip"),
        (3, "bad_position"),
    ]


def test_each_table_holds_the_latest_readable_download(spark, warehouse):
    trips_csv = 'trip_id,seats,name\n007,40,"b,\n""x"""\n006,,a\n'
    first_archive = (
        1,
        "main",
        make_zip(stops=STOPS_CSV, trips=trips_csv, notes="text\nold"),
    )
    feeder_archive = (2, "feeder", make_zip(stops=STOPS_CSV))
    later_archives = [
        (2, "main", make_zip(notes="text")),
        (3, "main", None),
        feeder_archive,
    ]
    for archives in ([first_archive], later_archives, [first_archive]):
        timetable_load.load_timetables(
            warehouse, create_archive_downloads_df(spark, *archives)
        )

    assert to_sorted_tuples(
        timetable_load.summarise_loaded_tables(warehouse).drop("agency_id")
    ) == [
        ("notes", 20, "text", 0, 0, 2),
        ("stops", 10, "stop_id,stop_lat,stop_lon", 3, 0, 1),
        ("stops_feeder", 21, "stop_id,stop_lat,stop_lon", 3, 0, 1),
        ("trips", 10, "name,seats,trip_id", 2, 1, 1),
    ]
    assert to_sorted_tuples(timetable_load.read_timetable(warehouse, "trips")) == [
        ("a", None, "006"),
        ('b,\n"x"', 40, "007"),
    ]
    assert to_sorted_tuples(warehouse.bad_archives.read(), "archive_id") == [(30,)]
    (raw_copy,) = find_files(
        warehouse.timetable_copies, "download=2026-05-01_10/trips.txt"
    )
    assert raw_copy.read_text() == trips_csv
    assert len(find_files(warehouse.timetable_copies, "*.txt")) == 5


def test_refresh_reads_only_new_archives_and_leaves_other_agencies_unchanged(
    spark, warehouse, tmp_path
):
    def write_archive(agency_id: int, epoch: int, arrival_time: str) -> None:
        members = {
            "stops": STOPS_CSV,
            "stop_times": STOP_TIMES_CSV_TEMPLATE.format(arrival_time),
            "../_odd": "A,a,\n1,2,3",
        }
        file = tmp_path / f"archives/agency_id={agency_id}/feed=main/{epoch}.zip"
        save(file, make_zip(**members), "2026-05-13 10:00")

    def run_refresh() -> None:
        archives_df = folders.read_archive_folder(spark, str(tmp_path / "archives"))
        refresh.daily_refresh(
            warehouse,
            create_df(spark, schemas.LANDED_FILES_SCHEMA, []),
            archives_df,
            RUN_TIME,
        )

    write_archive(1, 100, "8:01:00")
    write_archive(2, 100, "8:02:00")
    run_refresh()
    versions_before = get_file_versions(warehouse.timetable, "1-*") | get_file_versions(
        warehouse.timetable_copies
    )
    write_archive(1, 100, "never read")
    write_archive(2, 200, "8:03:00")
    run_refresh()

    assert (
        len(versions_before) == 3 + 6
        and versions_before.items()
        <= get_file_versions(f"{warehouse.root}/raw").items()
    )
    stop_times = pq.read_table(
        f"{warehouse.timetable}/stop_times", filters=[("stop_sequence", "=", 2)]
    )
    assert to_sorted_tuples(stop_times, "_agency_id", "arrival_time") == [
        (1, "8:01:00"),
        (2, "8:03:00"),
    ]
    planned_df = (
        warehouse.schedule.read()
        .filter("stop_id = 'b'")
        .select("arrival_time")
        .distinct()
    )
    assert to_sorted_tuples(planned_df) == [("8:01:00",), ("8:03:00",)]
    assert to_sorted_tuples(timetable_load.read_timetable(warehouse, "../_odd")) == [
        (1,),
        (1,),
    ]


@pytest.mark.parametrize(
    ("rescore_history", "expected"),
    [
        (
            True,
            [(12, "08:07", "08:04"), (13, "08:05", "08:05"), (13, "08:06", "08:04")],
        ),
        (False, [(12, "08:07", "08:05"), (13, "08:06", "08:04")]),
    ],
)
def test_refresh_with_new_timetable_and_closer_late_arriving_ping(
    spark, warehouse, rescore_history, expected
):
    def make_ping(time: str, lat: float) -> dict:
        return ping(local_epoch(f"2026-05-{time}"), lat=lat)

    files_df = create_df(
        spark,
        schemas.LANDED_FILES_SCHEMA,
        [
            make_landed_file("2026-05-13 00:00", [make_ping("12 08:07", 3.01)]),
            make_landed_file("2026-05-13 01:00", [make_ping("13 08:05", 3.009)]),
            make_landed_file("2026-05-14 01:00", [make_ping("13 08:06", 3.01)]),
        ],
    )
    archives_df = create_archive_downloads_df(
        spark,
        (
            13,
            "main",
            make_zip(
                stops=STOPS_CSV, stop_times=STOP_TIMES_CSV_TEMPLATE.format("8:05:00")
            ),
        ),
        (
            14,
            "main",
            make_zip(
                stops=STOPS_CSV, stop_times=STOP_TIMES_CSV_TEMPLATE.format("8:04:00")
            ),
        ),
    )
    for run_time in (RUN_TIME, NEXT_RUN_TIME, NEXT_RUN_TIME):
        refresh.daily_refresh(
            warehouse, files_df, archives_df, run_time, rescore_history
        )

    arrival_times = to_sorted_tuples(
        warehouse.mart.read(), "actual_arrival_time", "planned_arrival_time"
    )
    assert [
        (actual.day, f"{actual:%H:%M}", f"{planned:%H:%M}")
        for actual, planned in arrival_times
    ] == expected
    assert to_sorted_tuples(
        warehouse.positions.read().groupBy("position_date").count()
    ) == [
        (date(2026, 5, 12), 1),
        (date(2026, 5, 13), 2),
    ]
