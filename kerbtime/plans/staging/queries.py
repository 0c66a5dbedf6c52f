"""Staging queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbtime.plans.staging import positions, schedule, timetable, tracks
from kerbtime.plans.views import Views
from kerbtime.sources import snapshots


def decode_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the readable binary snapshots into one row per ping, with its source snapshot."""
    decoded = snapshots.decode_snapshots(Views(spark, data_dir).feed_snapshots())
    return positions.flatten_positions(snapshots.explode_snapshot_pings(decoded))


def flatten_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the raw log's nested fields into top-level columns."""
    return positions.flatten_positions(Views(spark, data_dir).position_log())


def union_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged stops from all feeds, including duplicates."""
    return schedule.stage_stops(Views(spark, data_dir).stops())


def union_stop_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staged stop times from all feeds, including duplicates."""
    return schedule.stage_stop_times(Views(spark, data_dir).stop_times())


def last_stop_sequence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the sequence number of each trip's last known stop."""
    views = Views(spark, data_dir)
    return schedule.last_stop_sequence(views.stops(), views.stop_times())


def stop_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one cleaned record per stop across all feeds."""
    return Views(spark, data_dir).directory()


def trip_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one visit per trip and stop sequence, with the stop's coordinates."""
    views = Views(spark, data_dir)
    return timetable.trip_visits(views.stops(), views.stop_times())


def vehicle_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vehicle's GPS track, with the time and distance between consecutive fixes."""
    return tracks.vehicle_tracks(Views(spark, data_dir).fixes())
