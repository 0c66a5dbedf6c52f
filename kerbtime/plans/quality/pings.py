"""Data quality checks for the raw log. All functions expect dated, flattened pings."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    date_format,
    inline,
    lit,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
)

from kerbtime.functions.clock import HOUR, LOCAL_ZONE, local_date
from kerbtime.functions.geo import BUS_COORDS, is_valid_position
from kerbtime.functions.pings import age_at_load, is_marker
from kerbtime.operators.joins import join_salted
from kerbtime.plans.punctuality.mart import RUN_KEY


def source_freshness(
    pings: DataFrame,
    check_times: Sequence[datetime],
    warn_hours: int = 24,
    error_hours: int = 48,
) -> DataFrame:
    """Return the latest ping's age at each check time, with a 'pass', 'warn' or 'error' status.

    Sentinel records and future timestamps are ignored so they cannot mask stale data.
    """

    def build_check(check_time: datetime) -> Column:
        is_past = col("epoch") <= unix_seconds(lit(check_time))
        latest_timestamp = timestamp_seconds(F.max(when(is_past, col("epoch"))))
        return struct(
            lit(check_time).alias("as_of"), latest_timestamp.alias("newest_ping")
        )

    age = unix_seconds("as_of") - unix_seconds("newest_ping")
    status = when(age <= warn_hours * HOUR, "pass").when(
        age <= error_hours * HOUR, "warn"
    )
    return (
        pings.filter(~is_marker())
        .agg(array(*map(build_check, check_times)).alias("checks"))
        .select(inline("checks"))
        .withColumns({"age_seconds": age, "status": status.otherwise("error")})
    )


def classify_pings(pings: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Add a `verdict` column with the first validation rule each ping fails, or 'ok'."""
    known_trips = stop_times.select("trip_id").distinct().withColumn("known", lit(True))
    verdict = (
        when(is_marker(), "marker")
        .when(col("epoch").isNull(), "no_time")
        .when(age_at_load() < 0, "future")
        .when(col("latitude").isNull() | col("longitude").isNull(), "no_position")
        .when(~is_valid_position(BUS_COORDS), "bad_position")
        .when(col("trip_id").isNull(), "no_trip")
        .when(col("known").isNull(), "unknown_trip")
        .otherwise("ok")
    )
    joined = join_salted(pings, known_trips, ["trip_id"], "left")
    return joined.withColumn("verdict", verdict).drop("known")


def count_verdicts(classified_pings: DataFrame) -> DataFrame:
    """Count pings and distinct vehicles per load and verdict."""
    return classified_pings.groupBy("loaded_at", "verdict").agg(
        count("*").alias("pings"), count_distinct("vehicle_id").alias("vehicles")
    )


def shared_trip_conflicts(pings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Find runs with multiple vehicles or routes, which scoring would conflate."""
    trip_pings = pings.filter(~is_marker()).dropna(subset=["trip_id", "epoch"])
    trip_pings = trip_pings.withColumn("position_date", local_date("epoch", zone))
    vehicle_id = when(col("kind") == "vehicle_id", col("id"))
    conflicts = (
        trip_pings.unpivot(list(RUN_KEY), ["vehicle_id", "route_id"], "kind", "id")
        .distinct()
        .groupBy(*RUN_KEY)
        .agg(
            count(vehicle_id).alias("vehicles"),
            (count("id") - count(vehicle_id)).alias("routes"),
            F.min(vehicle_id).alias("first_vehicle"),
            F.max(vehicle_id).alias("last_vehicle"),
        )
        .filter((col("vehicles") > 1) | (col("routes") > 1))
    )
    timestamp_conflicts = (
        trip_pings.groupBy("epoch", *RUN_KEY)
        .agg((F.min("vehicle_id") < F.max("vehicle_id")).alias("clashes"))
        .filter("clashes")
        .groupBy(*RUN_KEY)
        .count()
    )
    return conflicts.join(timestamp_conflicts, list(RUN_KEY), "left").select(
        *RUN_KEY,
        "vehicles",
        "routes",
        coalesce("count", lit(0)).alias("clashing_seconds"),
        "first_vehicle",
        "last_vehicle",
    )


def missed_trips(
    pings: DataFrame, scheduled_trips: DataFrame, zone: str = LOCAL_ZONE
) -> DataFrame:
    """Count scheduled trips with no pings, per route and service date.

    A ping's service date is its `start_date`, falling back to the local date of its timestamp.
    """
    fallback_date = when(col("start_date").isNull(), local_date("epoch", zone))
    observed_trips = (
        pings.select("trip_id", "start_date", fallback_date.alias("own_date"))
        .distinct()
        .groupBy("trip_id", coalesce("start_date", date_format("own_date", "yyyyMMdd")))
        .agg(lit(True))
        .toDF("trip_id", "day", "seen")
    )
    return (
        scheduled_trips.withColumn("day", date_format("service_date", "yyyyMMdd"))
        .join(observed_trips, ["trip_id", "day"], "left")
        .groupBy("route_id", "service_date")
        .agg(count("*").alias("due"), count("seen").alias("seen"))
        .withColumn("missed", col("due") - col("seen"))
    )
