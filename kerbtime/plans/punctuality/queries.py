"""Arrival queries over a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from kerbtime.plans.punctuality import interpolation, mart, published, service_days
from kerbtime.plans.views import Views


def min_stop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's minimum distance to each of its stops."""
    views = Views(spark, data_dir)
    return mart.min_stop_distance(views.positions(), views.schedule())


def stop_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one arrival per run and visit matched near the stop, with its delay in seconds."""
    return Views(spark, data_dir).arrivals()


def punctuality_as_published(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the mart using the timetable version in effect on each date."""
    views = Views(spark, data_dir)
    return published.punctuality_as_published(
        views.positions(), views.timetable_archives()
    )


def overnight_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate arrivals at all hours, including trips that cross midnight."""
    views = Views(spark, data_dir)
    return service_days.overnight_arrivals(
        views.positions(), views.visits(), claims=views.claims()
    )


def curtailed_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs that skipped the start or end of their trip."""
    views = Views(spark, data_dir)
    return service_days.curtailed_runs(
        views.positions(), views.visits(), claims=views.claims()
    )


def terminus_punctuality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute departure delay at the first stop and arrival delay at the last."""
    views = Views(spark, data_dir)
    return service_days.terminus_punctuality(
        views.positions(), views.visits(), claims=views.claims()
    )


def interpolated_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interpolate stop arrival times between consecutive pings."""
    views = Views(spark, data_dir)
    return interpolation.interpolated_arrivals(views.positions(), views.visits())


def ordered_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match pings to stops in timetable order."""
    views = Views(spark, data_dir)
    return service_days.ordered_arrivals(
        views.positions(), views.visits(), views.claims()
    )
