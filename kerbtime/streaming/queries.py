"""Queries that run the streaming jobs on a directory of input tables.

Each query replays a full table through its job in several micro-batches, restarting between them,
and returns the job's output table from a new warehouse in the shared scratch directory.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbtime.jobs.timetable_load import rebuild_schedule
from kerbtime.plans.staging.positions import FLAT_COLUMN_NAMES, flatten_positions
from kerbtime.plans.views import Views
from kerbtime.scratch import new_folder
from kerbtime.sources.warehouse import Warehouse
from kerbtime.streaming import alerts, forecasts, ingest, monitors, vehicles
from kerbtime.streaming.replay import replay


def _replay_to_warehouse(
    df: DataFrame, arrival_col: str, job: Callable, *job_args
) -> Warehouse:
    warehouse = Warehouse.scratch(df.sparkSession)
    replay(df, arrival_col, lambda stream: job(stream, warehouse, *job_args))
    return warehouse


def _replay_position_log(views: Views, job: Callable, *job_args) -> Warehouse:
    return _replay_to_warehouse(views.position_log(), "loaded_at", job, *job_args)


def stream_landed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw position log after ingesting each landed poll file exactly once."""
    files = Views(spark, data_dir).landed_files()
    log = _replay_to_warehouse(
        files, "modified_at", ingest.load_landed_files
    ).log.read()
    return flatten_positions(log).select(
        "object_name", "line_no", *FLAT_COLUMN_NAMES.values()
    )


def stream_poll_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land and load each poll once, then return its counts of landed lines and logged rows."""
    snapshots = Views(spark, data_dir).feed_snapshots()
    landing_dir = new_folder(spark, "landing")
    warehouse = _replay_to_warehouse(
        snapshots, "polled_at", ingest.land_and_load_polls, landing_dir
    )
    return ingest.build_landing_report(warehouse, landing_dir)


def stream_feed_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return health metrics for each feed in five-minute windows."""
    snapshots = Views(spark, data_dir).feed_snapshots()
    warehouse = _replay_to_warehouse(snapshots, "polled_at", monitors.watch_feed_health)
    return monitors.feed_health_table(warehouse).read().drop("window_date")


def stream_dedupe_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timely pings, deduplicated by timestamp and trip."""
    warehouse = _replay_position_log(Views(spark, data_dir), ingest.dedupe_pings)
    return ingest.unique_pings_table(warehouse).read()


def stream_mart_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mart after refreshing it with each micro-batch."""
    views = Views(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    rebuild_schedule(warehouse, views.stops(), views.stop_times())
    replay(
        views.position_log(),
        "loaded_at",
        lambda log: ingest.refresh_mart(log, warehouse),
    )
    return warehouse.mart.read()


def stream_latest_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest position of each bus."""
    warehouse = _replay_position_log(
        Views(spark, data_dir), vehicles.track_latest_positions
    )
    return vehicles.latest_positions_table(warehouse).read()


def stream_route_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bus activity for each route in sliding windows."""
    warehouse = _replay_position_log(
        Views(spark, data_dir), monitors.watch_route_activity
    )
    return monitors.route_activity_table(warehouse).read().drop("slot")


def stream_vehicle_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the activity sessions of each bus."""
    warehouse = _replay_position_log(Views(spark, data_dir), vehicles.SESSIONS.start)
    return vehicles.SESSIONS.table(warehouse).read().drop("day")


def stream_stalled_buses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buses that were stationary for at least five minutes during a trip."""
    warehouse = _replay_position_log(Views(spark, data_dir), vehicles.STANDSTILLS.start)
    return vehicles.STANDSTILLS.table(warehouse).read().drop("day")


def stream_late_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one alert per trip and day on which a bus was over ten minutes late at a stop."""
    views = Views(spark, data_dir)
    warehouse = _replay_position_log(
        views, alerts.raise_late_alerts, alerts.timing_points(views.visits())
    )
    return alerts.late_alerts_table(warehouse).read()


def stream_arrival_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the arrival forecasts issued at each load for the upcoming stops of active buses."""
    views = Views(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    timing_points = alerts.timing_points(views.visits())
    job = partial(
        forecasts.publish_forecasts, warehouse=warehouse, points=timing_points
    )
    replay(views.position_log(), "loaded_at", job, deliveries=None)
    return forecasts.forecasts_table(warehouse).read().drop("batch")
