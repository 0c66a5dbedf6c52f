"""Fleet and GPS queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbtime.plans.fleet import deviations, halts, traffic, usage
from kerbtime.plans.staging.positions import dated_pings
from kerbtime.plans.views import Views
from kerbtime.sources.landing import parse_landed_pings
from kerbtime.sources.schemas import LATER_PING_FIELDS
from kerbtime.sources.warehouse import Warehouse


def vehicle_day_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trip count, reporting time and distance per vehicle and day."""
    return usage.summarise_vehicle_days(Views(spark, data_dir).fixes(motion=False))


def peak_vehicles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the peak number of vehicles concurrently in service per route and day."""
    return usage.compute_peak_vehicles(Views(spark, data_dir).fixes(motion=False))


def crowding_by_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the share of reports with no seats available, per route and hour."""
    pings = parse_landed_pings(Views(spark, data_dir).landed_files(), LATER_PING_FIELDS)
    return usage.compute_crowding_by_route(dated_pings(pings))


def approx_active_fleet(
    spark: SparkSession, data_dir: str, warehouse: str | None = None
) -> DataFrame:
    """Estimate distinct vehicles and trips per day, week and overall from `fleet_sketches`."""
    sketches = usage.build_daily_fleet_sketches(Views(spark, data_dir).pings())
    stored_sketches = Warehouse.at(spark, warehouse).store_report(
        "fleet_sketches", sketches
    )
    return usage.estimate_active_fleet(stored_sketches)


def congestion_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bus speeds by grid cell and hour."""
    return traffic.build_congestion_grid(Views(spark, data_dir).fixes())


def approx_halt_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the grid cells where each route's buses are most often stationary."""
    return traffic.find_frequent_halt_cells(Views(spark, data_dir).pings())


def bunched_bus_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of buses travelling close together on the same route."""
    return traffic.detect_bus_bunching(Views(spark, data_dir).fixes())


def gps_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outlier fixes whose implied incoming and outgoing speeds are both implausible."""
    return deviations.detect_gps_spikes(Views(spark, data_dir).fixes(motion=False))


def off_route_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the episodes in which buses deviated from their routes."""
    views = Views(spark, data_dir)
    fixes = views.fixes(motion=False)
    return deviations.detect_off_route_episodes(
        fixes, views.visits(), claims=views.claims()
    )


def misplaced_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each stop's observed location with its published location."""
    views = Views(spark, data_dir)
    return halts.detect_misplaced_stops(
        views.fixes(), views.visits(), claims=views.claims()
    )


def stop_dwell_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return dwell time statistics per stop."""
    views = Views(spark, data_dir)
    return halts.compute_stop_dwell_times(
        views.fixes(motion=False), views.visits(), claims=views.claims()
    )
