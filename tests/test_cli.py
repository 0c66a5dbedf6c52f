"""End-to-end CLI tests, from raw file ingestion to reports."""

import os

import pytest

from kerbtime import cli
from kerbtime.sources.warehouse import Warehouse
from kerbtime.streaming.monitors import feed_health_table
from tests.build import entity, local_epoch, encode_message, make_zip
from tests.compare import to_sorted_tuples

STOPS_CSV = "stop_id,stop_lat,stop_lon\na,3.0,101\nb,3.01,101\nc,3.02,101\n"
STOP_TIMES_CSV = (
    "trip_id,stop_id,stop_sequence,arrival_time\nT,a,1,\nT,b,2,8:05:00\nT,c,3,\n"
)


def test_builds_dashboard_and_streaming_tables_from_raw_files(spark, tmp_path):
    def run_cli(command: str, *path_options: str, extra_args: tuple = ()) -> None:
        path_args = [f"--{option}={tmp_path / option}" for option in path_options]
        args = cli.parse_arguments([*command.split(), *path_args, *extra_args])
        args.run(spark, args)

    poll_epoch = local_epoch("2026-05-13 08:08")
    for relative_path, content in {
        f"snapshots/city_id=1/feed=main/{poll_epoch}.pb": encode_message(
            entity(poll_epoch, "bus", lat=3.01)
        ),
        f"archives/agency_id=1/feed=main/{poll_epoch}.zip": make_zip(
            stops=STOPS_CSV, stop_times=STOP_TIMES_CSV
        ),
    }.items():
        (tmp_path / relative_path).parent.mkdir(parents=True)
        (tmp_path / relative_path).write_bytes(content)

    run_cli("land", "snapshots", "landing")
    for file in (tmp_path / "landing").rglob("*.json"):
        os.utime(file, (poll_epoch, poll_epoch))
    run_cli(
        "nightly",
        "landing",
        "archives",
        "warehouse",
        extra_args=("--run-time=2026-05-13T20:00",),
    )
    run_cli(
        "dashboard", "warehouse", "out", extra_args=("--start=2026-05-13", "--route=R")
    )
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out")), "report", "label", "avg_delay"
    ) == [
        ("hour", "08 AM", 3.0),
        ("location", None, 3.0),
        ("overall", None, 3.0),
        ("route", "R", 3.0),
    ]

    for run_index, as_of_args in enumerate([("--as-of=2026-05-14T00:08",), ()]):
        run_cli(
            "freshness",
            "warehouse",
            extra_args=(*as_of_args, f"--out={tmp_path}/freshness/run={run_index}"),
        )
    freshness_df = spark.read.parquet(f"{tmp_path}/freshness")
    assert to_sorted_tuples(freshness_df, "run", "status") == [
        (0, "pass"),
        (1, "error"),
    ]

    run_cli("add-fields position.odometer=double", "warehouse")
    run_cli(
        "compact", "landing", "warehouse", extra_args=("--run-time=2026-05-13T20:00",)
    )
    run_cli("follow-landing", "landing", "warehouse")
    for table in (*cli.LOG_STREAMS, *cli.TIMETABLE_STREAMS):
        run_cli(f"follow-log {table}", "warehouse")
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert to_sorted_tuples(warehouse.log.read(), "load_id") == [
        ("20260513T200000Z",),
        ("stream-0",),
    ]
    assert "odometer" in warehouse.ping_fields["position"]
    assert warehouse.poll_bundles.read().count() == 1
    latest_df = spark.read.parquet(f"{warehouse.root}/live/latest_positions")
    assert to_sorted_tuples(latest_df, "vehicle_id", "latitude") == [("bus", 3.01)]

    run_cli("timetables", "archives", "warehouse")
    assert to_sorted_tuples(warehouse.timetable_downloads.read(), "member") == [
        ("stop_times.txt",),
        ("stops.txt",),
    ]
    run_cli("follow-snapshots", "snapshots", "warehouse")
    assert to_sorted_tuples(
        feed_health_table(warehouse).read(), "feed", "vehicles"
    ) == [("main", 1)]
    run_cli("follow-polls", "snapshots", "landing", "warehouse")
    assert warehouse.log.read(["polls-0"]).count() == 1


@pytest.mark.parametrize(
    ("query", "table"),
    [
        ("timetable_audit", "timetable_faults"),
        ("delay_cube", "delay_cube"),
        ("approx_active_fleet", "fleet_sketches"),
    ],
)
def test_stored_report_is_readable_from_warehouse(
    spark, small_data, tmp_path, query, table
):
    args = cli.parse_arguments(
        ["query", query, f"--data={small_data}", f"--store-in={tmp_path}"]
    )
    args.run(spark, args)
    assert not Warehouse(spark, str(tmp_path)).report(table).isEmpty()


def test_list_prints_query_descriptions(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert descriptions["worst_routes"] == "The ten routes with the longest mean delay."
