"""Tests for streaming jobs, covering incremental input, restarts between batches and replay."""

from dataclasses import replace
from pathlib import Path

import pytest

from kerbtime.functions.clock import DAY
from kerbtime.functions.pings import LOAD_WINDOW_SECONDS
from kerbtime.jobs import refresh
from kerbtime.jobs.timetable_load import rebuild_schedule
from kerbtime.plans.staging.timetable import trip_visits
from kerbtime.sources import schemas
from kerbtime.sources.warehouse import Warehouse
from kerbtime.streaming import alerts, forecasts, ingest, monitors, vehicles
from kerbtime.streaming.sinks import await_all
from tests import build
from tests.build import entity, create_df, local_epoch, encode_message, ping, utc
from tests.compare import to_sorted_tuples

EIGHT_AM_EPOCH = local_epoch("2026-05-04 08:00")
STOPS = [("a", 3.0, 101.0), ("b", 3.01, 101.0), ("c", 3.02, 101.0)]
TRIPS = {
    "T": "1 a 8:00:00; 2 b 8:10:00; 3 c 8:20:00",
    "U": "1 a 8:00:00; 2 unplaced 8:01:00; 3 b 8:02:00; 4 c 8:03:00",
}


class Feed:
    """Send batches of pings or snapshots to a streaming job, running it to completion each time."""

    def __init__(
        self, warehouse, job, *job_args, schema: str = schemas.POSITION_LOG_SCHEMA
    ):
        self.warehouse = warehouse
        self.job = job
        self.arguments = job_args
        self.inbox = warehouse.table("inbox", schema)

    def deliver(self, *rows: dict | tuple) -> None:
        self.inbox.append(
            create_df(self.warehouse.spark, self.inbox.schema, rows).coalesce(1)
        )
        self.drain()

    def drain(self) -> None:
        await_all(self.job(self.inbox.stream(), self.warehouse, *self.arguments))

    def repeat_last_batch(self) -> None:
        """Replay the last batch, simulating a crash between its writes and checkpoint commit."""
        commit_file = max(Path(self.warehouse.root).glob("checkpoints/*/commits/[0-9]"))
        commit_file.unlink()
        commit_file.with_name(f".{commit_file.name}.crc").unlink(missing_ok=True)
        self.drain()
        assert commit_file.exists()


def collect_with_relative_times(table, *columns: str) -> list[tuple]:
    df = table.read()
    timestamp_cols = {name for name, dtype in df.dtypes if dtype == "timestamp"}
    exprs = (
        f"unix_seconds({c}) - {EIGHT_AM_EPOCH} AS {c}" if c in timestamp_cols else c
        for c in columns
    )
    return to_sorted_tuples(df.selectExpr(*exprs))


@pytest.fixture(scope="module")
def points(spark):
    visits_df = trip_visits(build.stops(spark, STOPS), build.stop_times(spark, TRIPS))
    return alerts.timing_points(visits_df)


def test_sentinels_and_future_timestamps_do_not_drop_timely_pings(warehouse):
    feed = Feed(warehouse, ingest.dedupe_pings)
    now = EIGHT_AM_EPOCH + LOAD_WINDOW_SECONDS
    future_epoch = now + 900 * DAY
    feed.deliver(
        ping(now, loaded=now),
        ping(future_epoch, "TEST", loaded=now),
        ping(future_epoch, loaded=now),
    )
    feed.deliver(
        *(
            ping(epoch, loaded=now)
            for epoch in (
                now,
                EIGHT_AM_EPOCH + 1,
                EIGHT_AM_EPOCH + 1,
                EIGHT_AM_EPOCH,
                None,
            )
        )
    )

    unique_pings = collect_with_relative_times(
        ingest.unique_pings_table(warehouse), "position_timestamp"
    )
    assert unique_pings == [(1,), (LOAD_WINDOW_SECONDS,)]
    reasons = collect_with_relative_times(
        ingest.untimely_pings_table(warehouse), "reason"
    )
    assert reasons == [("future",), ("late",), ("marker",), ("undated",)]


def test_late_ping_updates_mart_and_can_clear_partition(spark, warehouse):
    rebuild_schedule(
        warehouse, build.stops(spark, STOPS), build.stop_times(spark, TRIPS)
    )
    feed = Feed(warehouse, ingest.refresh_mart)
    feed.deliver(
        ping(EIGHT_AM_EPOCH + 600, lat=3.009),
        ping(EIGHT_AM_EPOCH + DAY),
        ping(EIGHT_AM_EPOCH + 2 * DAY),
    )
    unaffected_files = set(Path(warehouse.mart.path).glob("*2026-05-06/*"))
    feed.deliver(
        ping(EIGHT_AM_EPOCH + 630, lat=3.01),
        ping(EIGHT_AM_EPOCH + DAY, lat=None, vehicle="A"),
    )

    assert collect_with_relative_times(warehouse.mart, "position_timestamp") == [
        (630,),
        (2 * DAY,),
    ]
    assert set(Path(warehouse.mart.path).glob("*2026-05-06/*")) == unaffected_files


def test_new_ping_in_existing_partition_rescores_only_affected_run(
    spark, warehouse, monkeypatch
):
    def punctuality_spy(positions, schedule, **options):
        scored_trips.extend(to_sorted_tuples(positions, "trip_id"))
        return original_punctuality(positions, schedule, **options)

    rebuild_schedule(
        warehouse, build.stops(spark, STOPS), build.stop_times(spark, TRIPS)
    )
    feed = Feed(warehouse, ingest.refresh_mart)
    scored_trips = []
    original_punctuality = refresh.punctuality
    feed.deliver(
        ping(EIGHT_AM_EPOCH, "T"),
        ping(EIGHT_AM_EPOCH, "U"),
        ping(EIGHT_AM_EPOCH + DAY, "T"),
    )
    existing_files = set(Path(warehouse.positions.path).rglob("part-*"))
    monkeypatch.setattr(refresh, "punctuality", punctuality_spy)
    feed.deliver(ping(EIGHT_AM_EPOCH + 600, "T", lat=3.01))

    assert scored_trips == [("T",), ("T",)]
    assert existing_files < set(Path(warehouse.positions.path).rglob("part-*"))
    feed.repeat_last_batch()
    mart = collect_with_relative_times(warehouse.mart, "trip_id", "position_timestamp")
    assert mart == [("T", 600), ("T", DAY), ("U", 0)]


def test_late_arriving_snapshot_is_counted_once(warehouse):
    def make_snapshot(snapshot_id: int, poll_time: str) -> tuple:
        return (
            snapshot_id,
            1,
            "main",
            utc(f"2026-05-04 {poll_time}"),
            encode_message(entity(1, "bus")),
        )

    feed = Feed(
        warehouse, monitors.watch_feed_health, schema=schemas.FEED_SNAPSHOTS_SCHEMA
    )
    feed.deliver(make_snapshot(1, "08:00"), make_snapshot(2, "11:00"))
    feed.deliver(make_snapshot(1, "08:00"), make_snapshot(3, "08:04:59"))
    health_df = monitors.feed_health_table(warehouse).read()
    assert to_sorted_tuples(health_df, "snapshots", "entities", "vehicles") == [
        (1, 1, 1),
        (2, 2, 1),
    ]


def test_redelivered_poll_is_landed_and_logged_once(warehouse, tmp_path):
    polls = [
        (
            1,
            7,
            "main",
            utc("2026-05-04 08:00"),
            encode_message(entity(5, "a"), entity(6, "b")),
        ),
        (2, 7, "main", utc("2026-05-04 07:00"), b""),
        (
            3,
            7,
            "main",
            utc("2026-05-04 09:00"),
            encode_message(entity(7, "a", lat=float("nan"))),
        ),
    ]
    landing_dir = str(tmp_path / "landing")
    feed = Feed(
        warehouse,
        ingest.land_and_load_polls,
        landing_dir,
        schema=schemas.FEED_SNAPSHOTS_SCHEMA,
    )
    feed.deliver(polls[0], polls[0])
    (file,) = Path(landing_dir).rglob("*.json")
    original_mtime = file.stat().st_mtime_ns
    feed.deliver(*polls)
    feed.repeat_last_batch()

    assert file.stat().st_mtime_ns == original_mtime
    assert [
        row[2:]
        for row in to_sorted_tuples(ingest.build_landing_report(warehouse, landing_dir))
    ] == [
        (1, False, 0, 0, None),
        (1, False, 2, 2, 6),
        (1, False, 1, 1, 7),
    ]


def test_late_ping_does_not_overwrite_latest_position(warehouse):
    feed = Feed(warehouse, vehicles.track_latest_positions)
    feed.deliver(
        ping(EIGHT_AM_EPOCH + 60, trip=None),
        ping(EIGHT_AM_EPOCH + 99, loaded=EIGHT_AM_EPOCH),
    )
    feed.deliver(ping(EIGHT_AM_EPOCH))
    table = vehicles.latest_positions_table(warehouse)
    assert collect_with_relative_times(table, "position_timestamp", "trip_id") == [
        (60, None)
    ]


def test_sessions_merge_on_late_data_close_once_and_expire_from_state(warehouse):
    def read_sessions() -> list[tuple]:
        table = vehicles.SESSIONS.table(warehouse)
        return collect_with_relative_times(
            table, "started_at", "ended_at", "reports", "trips"
        )

    feed = Feed(warehouse, vehicles.SESSIONS.start)
    now = EIGHT_AM_EPOCH + LOAD_WINDOW_SECONDS
    feed.deliver(
        ping(EIGHT_AM_EPOCH, loaded=EIGHT_AM_EPOCH),
        ping(EIGHT_AM_EPOCH + 1200, loaded=now),
    )
    assert read_sessions() == [(0, 0, 1, 1), (1200, 1200, 1, 1)]

    later_epoch = EIGHT_AM_EPOCH + 3 * DAY
    feed.deliver(
        ping(EIGHT_AM_EPOCH + 600, "U", loaded=now),
        ping(later_epoch, None, loaded=later_epoch),
    )
    feed.repeat_last_batch()
    assert read_sessions() == [(0, 1200, 3, 2), (3 * DAY, 3 * DAY, 1, 0)]

    sessions_before = read_sessions()
    feed.deliver(ping(EIGHT_AM_EPOCH, loaded=EIGHT_AM_EPOCH))
    assert read_sessions() == sessions_before
    assert to_sorted_tuples(vehicles.SESSIONS.pending(warehouse).read(), "first_s") == [
        (later_epoch,)
    ]
    assert len(list(Path(vehicles.SESSIONS.table(warehouse).path).glob("*=*"))) == 2


def test_session_continues_after_first_day_expires_from_state(warehouse):
    feed = Feed(warehouse, vehicles.SESSIONS.start)
    now = EIGHT_AM_EPOCH + LOAD_WINDOW_SECONDS
    feed.deliver(
        ping(EIGHT_AM_EPOCH - 900, loaded=EIGHT_AM_EPOCH),
        ping(EIGHT_AM_EPOCH - 300, "U", loaded=EIGHT_AM_EPOCH),
    )
    for epoch, vehicle in [(now, "other"), (now, "other"), (EIGHT_AM_EPOCH + 300, "V")]:
        feed.deliver(ping(epoch, vehicle=vehicle, loaded=now))
    table = vehicles.SESSIONS.table(warehouse)
    assert collect_with_relative_times(
        table, "started_at", "ended_at", "reports", "trips"
    )[0] == (-900, 300, 3, 2)


def test_only_reopened_session_of_updated_vehicle_is_remerged(warehouse):
    merged_spans = []

    def merge_spy(spans_df):
        merged_spans.extend(to_sorted_tuples(spans_df, "vehicle_id", "first_s"))
        return vehicles.SESSIONS.merge(spans_df)

    tracker = replace(vehicles.SESSIONS, merge=merge_spy)
    now = EIGHT_AM_EPOCH + 9_000
    feed = Feed(warehouse, tracker.start)
    feed.deliver(
        *(
            ping(EIGHT_AM_EPOCH + offset, vehicle=vehicle, loaded=now)
            for offset in (0, 5_000)
            for vehicle in "AB"
        )
    )
    merged_spans.clear()
    feed.deliver(ping(EIGHT_AM_EPOCH + 5_030, vehicle="A", loaded=now))
    assert merged_spans == [
        ("A", EIGHT_AM_EPOCH + 5_000),
        ("A", EIGHT_AM_EPOCH + 5_030),
    ]
    assert collect_with_relative_times(
        vehicles.SESSIONS.table(warehouse), "reports"
    ) == [(1,), (1,), (1,), (2,)]


def test_late_fix_at_different_location_retracts_standstill(warehouse):
    feed = Feed(warehouse, vehicles.STANDSTILLS.start)
    now = EIGHT_AM_EPOCH + 400
    table = vehicles.STANDSTILLS.table(warehouse)
    duplicate_pings = [ping(EIGHT_AM_EPOCH, vehicle="frozen", loaded=now)] * 12
    feed.deliver(
        *duplicate_pings,
        *(ping(EIGHT_AM_EPOCH + offset, loaded=now) for offset in (0, 120, 240, 300)),
    )
    assert collect_with_relative_times(
        table, "vehicle_id", "started_at", "ended_at", "fixes"
    ) == [("V", 0, 300, 4)]

    feed.deliver(ping(EIGHT_AM_EPOCH + 150, lat=3.001, loaded=now))
    assert table.read().isEmpty()


def test_out_of_order_ping_updates_alert_to_earlier_event_time(warehouse, points):
    feed = Feed(warehouse, alerts.raise_late_alerts, points)
    now = EIGHT_AM_EPOCH + 2_000
    feed.deliver(
        ping(EIGHT_AM_EPOCH + 600, loaded=now),
        ping(EIGHT_AM_EPOCH + 1_900, lat=3.02, loaded=now),
    )
    feed.deliver(ping(EIGHT_AM_EPOCH + 1_201, lat=3.01, loaded=now))
    table = alerts.late_alerts_table(warehouse)
    assert collect_with_relative_times(
        table, "alert_at", "stop_id", "delay_seconds"
    ) == [(1_201, "b", 601)]


def test_forecasts_learn_from_stop_events_across_batches(warehouse, points):
    feed = Feed(warehouse, forecasts.publish_forecasts, points)
    for epoch, lat in [
        (EIGHT_AM_EPOCH, 3.0),
        (EIGHT_AM_EPOCH + 800, 3.01),
        (EIGHT_AM_EPOCH + DAY + 10, 3.0),
    ]:
        feed.deliver(ping(epoch, lat=lat, loaded=epoch))
    feed.repeat_last_batch()

    # The model expects half of the single 200 s delay increase; the 100 s residual gets weight 0.6.
    learned_gain = round(200 * 0.6 / (0.6 + forecasts.PRIOR_WEIGHT))
    table = forecasts.forecasts_table(warehouse)
    assert collect_with_relative_times(
        table, "issued_at", "stop_id", "predicted_delay"
    ) == [
        (0, "b", 0),
        (0, "c", 0),
        (800, "c", 200),
        (DAY + 10, "b", 10 + learned_gain),
        (DAY + 10, "c", 10 + learned_gain),
    ]


def test_each_stop_event_forecasts_all_downstream_stops_regardless_of_batching(
    spark, tmp_path, points
):
    track = enumerate([3.0, 3.0, 3.01])
    pings = [
        ping(EIGHT_AM_EPOCH + 30 * i, "U", lat, loaded=EIGHT_AM_EPOCH + 99)
        for i, lat in track
    ]
    for name, batches in {"one": [pings], "many": [[row] for row in pings]}.items():
        warehouse = Warehouse(spark, str(tmp_path / name))
        feed = Feed(warehouse, forecasts.publish_forecasts, points)
        for batch in batches:
            feed.deliver(*batch)
        forecast_rows = collect_with_relative_times(
            forecasts.forecasts_table(warehouse), "issued_at", "stop_id"
        )
        assert forecast_rows == [(0, "b"), (0, "c"), (0, "unplaced"), (60, "c")]


def test_model_learns_consistent_delay_downweights_outliers_and_decays_history(spark):
    def run_model_update(model_rows: list[tuple], gains: list[int]) -> tuple:
        stop_events = [
            (str(run), stop, sequence, delay, EIGHT_AM_EPOCH, True)
            for run, gain in enumerate(gains)
            for stop, sequence, delay in [("a", 1, 0), ("b", 2, gain)]
        ]
        model_schema = "previous_stop_id string, stop_id string, gain double, passes double, epoch bigint"
        event_schema = (
            "trip_id string, stop_id string, stop_sequence bigint, delay_seconds bigint,"
            " epoch bigint, new boolean, service_date date"
        )
        updated_df = forecasts.update_model(
            create_df(spark, model_schema, model_rows),
            create_df(spark, event_schema, stop_events),
        )
        return to_sorted_tuples(updated_df, "gain", "passes")[0]

    assert run_model_update([], [360] * 30) == (360, 30)
    assert run_model_update([("a", "b", 0.0, 30.0, EIGHT_AM_EPOCH)], [3_000])[
        0
    ] == pytest.approx(2, abs=0.1)
    one_half_life_ago = EIGHT_AM_EPOCH - forecasts.HALF_LIFE_SECONDS
    assert run_model_update([("a", "b", 0.0, 2.0, one_half_life_ago)], [40]) == (20, 2)
