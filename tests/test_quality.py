"""Edge cases for data quality checks and fleet metrics. The invalid inputs are synthetic."""

from datetime import datetime

from kerbtime.functions.clock import HOUR
from kerbtime.plans.fleet import deviations, usage
from kerbtime.plans.quality import pings, polling
from kerbtime.plans.staging.positions import dated_pings
from kerbtime.plans.staging.tracks import vehicle_fixes
from kerbtime.sources import schemas
from tests import build
from tests.build import make_landed_file, ping, utc
from tests.compare import to_sorted_tuples


def test_freshness_ignores_sentinels_and_future_timestamps(spark):
    latest_epoch = int(utc("2026-05-02 00:00").timestamp())
    log_df = build.log(
        spark,
        [
            ping(latest_epoch, None),
            ping(latest_epoch + HOUR, "TEST"),
            ping(2 * latest_epoch),
        ],
    )
    check_times = [
        "01 00:00:00",
        "03 00:00:00",
        "03 00:00:01",
        "04 00:00:00",
        "04 00:00:01",
    ]
    freshness_df = pings.source_freshness(
        dated_pings(log_df), [utc(f"2026-05-{ts}") for ts in check_times]
    )
    assert [row[-1] for row in to_sorted_tuples(freshness_df)] == [
        "error",
        "pass",
        "warn",
        "warn",
        "error",
    ]


def test_outage_spanning_midnight_counts_only_valid_sentinels(spark):
    files = [
        make_landed_file("2026-05-01 23:58:30", []),
        make_landed_file(
            "2026-05-01 23:59:00", ['{"trip": {"tripId": "TEST"}, "timestamp": "bad"}']
        ),
        make_landed_file("2026-05-01 23:59:30", [ping(1, "TEST")]),
        make_landed_file("2026-05-02 00:00:00", [r'{"trip": {"tripId": "\u0054EST"}}']),
        make_landed_file("2026-05-02 00:01:00.9", [ping(1, "TESTED")]),
        make_landed_file("2026-05-02 00:09:00", [ping(1, "TEST")]),
    ]
    outages_df = polling.poll_outages(
        build.create_df(spark, schemas.LANDED_FILES_SCHEMA, files)
    )
    assert to_sorted_tuples(outages_df, "last_good", "gap_seconds", "failed_polls") == [
        (datetime(2026, 5, 1, 23, 59), 120, 2)
    ]


def test_detects_gps_spike_across_local_midnight(spark):
    midnight = build.local_epoch("2026-05-02 00:00")
    lat_by_offset = {-60: 9.0, -30: 3.0, -1: 3.0, 0: 3.5, 30: 3.0}
    log_df = build.log(
        spark,
        [ping(midnight + offset, lat=lat) for offset, lat in lat_by_offset.items()],
    )
    assert to_sorted_tuples(
        deviations.detect_gps_spikes(vehicle_fixes(log_df)), "latitude"
    ) == [(3.5,)]


def test_peak_counts_distinct_vehicles_with_inclusive_duty_bounds(spark):
    duties = [
        ("a", "T", 0, 100),
        ("a", "U", 10, 20),
        ("b", "T", 100, 100),
        ("c", "T", 101, 200),
    ]
    rows = [
        ping(epoch, trip, vehicle=vehicle)
        for vehicle, trip, *epochs in duties
        for epoch in epochs
    ]
    peaks_df = usage.compute_peak_vehicles(vehicle_fixes(build.log(spark, rows)))
    assert to_sorted_tuples(peaks_df, "duties", "vehicles", "peak", "peak_at") == [
        (4, 3, 2, datetime(1970, 1, 1, 0, 1, 40))
    ]
