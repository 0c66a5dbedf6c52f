"""Arrivals per service day, supporting trips that cross midnight or contain loops."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    greatest,
    lead,
    lit,
    struct,
    timestamp_seconds,
    unix_date,
    when,
)

from kerbtime.functions import clock, collect_sorted, geo
from kerbtime.functions.geo import BUS_COORDS, STOP_COORDS
from kerbtime.operators.dedupe import deduplicate
from kerbtime.operators.joins import join_salted
from kerbtime.operators.matching import group_runs, match_in_order
from kerbtime.plans.punctuality.mart import NEAR_STOP_RADIUS_M
from kerbtime.plans.staging.positions import filter_valid_positions
from kerbtime.plans.staging.timetable import (
    is_intermediate,
    has_coordinates,
    with_trip_start,
)

SERVICE_RUN_KEY = ("trip_id", "service_date")
AT_STOP_RADIUS_M = 100


def _with_service_date(
    positions: DataFrame, trips: DataFrame, claims: DataFrame | None
) -> DataFrame:
    """Join valid positions to `trips` and derive `service_date` using `trip_start_s`.

    Skewed trip IDs, detected from the raw log's `claims`, are salted by date across several tasks.
    """
    valid_positions = filter_valid_positions(positions)
    date_salt = unix_date("position_date")
    joined = join_salted(
        valid_positions, trips, ["trip_id"], salt=date_salt, counted_in=claims
    )
    return joined.withColumn(
        "service_date", clock.service_date("wall_s", "trip_start_s")
    )


def _join_nearby_visits(
    positions: DataFrame, visits: DataFrame, radius_m: float, claims: DataFrame | None
) -> DataFrame:
    return (
        _with_service_date(
            positions, with_trip_start(visits).filter(has_coordinates()), claims
        )
        .filter(geo.within_distance(BUS_COORDS, STOP_COORDS, radius_m))
        .withColumn("distance_m", geo.distance_m(BUS_COORDS, STOP_COORDS))
    )


def overnight_arrivals(
    positions: DataFrame,
    visits: DataFrame,
    radius_m: float = NEAR_STOP_RADIUS_M,
    claims: DataFrame | None = None,
) -> DataFrame:
    """Find the nearest ping within `radius_m` per intermediate visit and service day, at any hour."""
    candidates = _join_nearby_visits(positions, visits, radius_m, claims).filter(
        is_intermediate()
    )
    planned_arrival_s = clock.midnight_seconds("service_date") + col("arrival_s")
    return deduplicate(
        candidates, ["stop_sequence", *SERVICE_RUN_KEY], ["distance_m", "epoch"]
    ).select(
        *SERVICE_RUN_KEY,
        "stop_sequence",
        "stop_id",
        clock.to_wall_clock(planned_arrival_s).alias("planned_arrival_time"),
        clock.to_wall_clock("wall_s").alias("actual_arrival_time"),
        (col("wall_s") - planned_arrival_s).alias("delay_seconds"),
        "distance_m",
    )


def curtailed_runs(
    positions: DataFrame,
    visits: DataFrame,
    min_missed_stops: int = 3,
    radius_m: float = NEAR_STOP_RADIUS_M,
    claims: DataFrame | None = None,
) -> DataFrame:
    """Find runs that skipped the start or end of their trip.

    These runs do not show up as missed or late, but have no ping near at least `min_missed_stops`
    consecutive stops at one end of the trip, including the terminus. A loop starts and ends at the
    same location, so the first stop counts as served only if observed before all of the run's
    `overnight_arrivals`, and the last stop only if observed after them.
    """
    observed_visits = (
        _join_nearby_visits(positions, visits, radius_m, claims)
        .groupBy(*SERVICE_RUN_KEY, "stop_sequence", "visit_no", "is_last")
        .agg(
            F.min("wall_s").alias("first_seen"),
            F.max("wall_s").alias("last_seen"),
            F.min(struct("distance_m", "wall_s"))["wall_s"].alias("arrived"),
        )
    )
    run_window = Window.partitionBy(*SERVICE_RUN_KEY)
    arrival = when(is_intermediate(), col("arrived"))
    is_trip_start = (col("visit_no") == 1) & (
        col("first_seen") <= F.min(arrival).over(run_window)
    )
    is_trip_end = col("is_last") & (col("last_seen") >= F.max(arrival).over(run_window))
    served_ranges = (
        observed_visits.withColumn(
            "is_served", is_intermediate() | is_trip_start | is_trip_end
        )
        .filter("is_served")
        .groupBy(*SERVICE_RUN_KEY)
        .agg(
            count("*").alias("served"),
            F.min("stop_sequence").alias("first_served"),
            F.max("stop_sequence").alias("last_served"),
        )
    )
    return (
        served_ranges.join(
            visits.filter(has_coordinates()).select("trip_id", "stop_sequence"),
            "trip_id",
        )
        .groupBy(*served_ranges.columns)
        .agg(
            count("*").alias("planned"),
            count_if(col("stop_sequence") < col("first_served")).alias(
                "missed_at_start"
            ),
            count_if(col("stop_sequence") > col("last_served")).alias("missed_at_end"),
        )
        .filter(greatest("missed_at_start", "missed_at_end") >= min_missed_stops)
    )


def terminus_punctuality(
    positions: DataFrame,
    visits: DataFrame,
    radius_m: float = AT_STOP_RADIUS_M,
    claims: DataFrame | None = None,
) -> DataFrame:
    """Compute first-stop departure and last-stop arrival times and delays per trip and service day.

    Departure is the earliest ping at the first stop that is followed by one elsewhere. Arrival
    requires half the planned duration to have elapsed, which distinguishes the end of a circular
    trip from its start.
    """
    visit = struct("visit_no", "arrival_s", "departure_s", *STOP_COORDS)
    termini = (
        visits.groupBy("trip_id")
        .agg(F.min(visit).alias("first"), F.max(visit).alias("last"))
        .withColumn("trip_start_s", col("first.arrival_s"))
    )

    def is_at_terminus(terminus: str) -> Column:
        is_near = geo.within_distance(
            BUS_COORDS, (f"{terminus}.stop_lat", f"{terminus}.stop_lon"), radius_m
        )
        return coalesce(is_near, lit(False)).alias(f"at_{terminus}")

    pings = _with_service_date(positions, termini, claims).select(
        *SERVICE_RUN_KEY,
        "epoch",
        "wall_s",
        col("first.departure_s").alias("start_s"),
        col("last.arrival_s").alias("end_s"),
        is_at_terminus("first"),
        is_at_terminus("last"),
    )
    run_window = Window.partitionBy(*SERVICE_RUN_KEY)
    is_departure = col("at_first") & ~lead("at_first").over(run_window.orderBy("epoch"))
    elapsed_s = col("wall_s") - col("departed")
    min_duration_s = (col("end_s") - col("start_s")) / 2
    is_trip_end = col("at_last") & (elapsed_s > 0) & (elapsed_s >= min_duration_s)
    midnight = clock.midnight_seconds("service_date")
    return (
        pings.withColumn("leaving", when(is_departure, col("wall_s")))
        .filter(col("leaving").isNotNull() | col("at_last"))
        .withColumn("departed", F.min("leaving").over(run_window))
        .filter(col("departed").isNotNull())
        .groupBy(*SERVICE_RUN_KEY, "start_s", "end_s", "departed")
        .agg(F.min(when(is_trip_end, col("wall_s"))).alias("ended"))
        .select(
            *SERVICE_RUN_KEY,
            clock.to_wall_clock("departed").alias("departed_at"),
            clock.to_wall_clock("ended").alias("ended_at"),
            (col("departed") - midnight - col("start_s")).alias("start_delay_seconds"),
            (col("ended") - midnight - col("end_s")).alias("end_delay_seconds"),
        )
    )


def ordered_arrivals(
    positions: DataFrame, visits: DataFrame, claims: DataFrame | None = None
) -> DataFrame:
    """Match a ping to each visit with coordinates, in timetable order, minimising total distance.

    Unlike nearest-ping matching, this distinguishes repeated visits to the same stop.
    """
    trip_starts = visits.filter(col("visit_no") == 1).selectExpr(
        "trip_id", "arrival_s AS trip_start_s"
    )
    pings = _with_service_date(positions, trip_starts, claims)
    track = collect_sorted(struct(*BUS_COORDS, "epoch"), "epoch")
    visit = struct(*STOP_COORDS, "stop_sequence", "stop_id")
    stops = (
        visits.filter(has_coordinates())
        .groupBy("trip_id")
        .agg(collect_sorted(visit, "stop_sequence").alias("stops"))
    )
    return (
        match_in_order(group_runs(pings, track, stops, ["trip_id"], "service_date"))
        .select(
            *SERVICE_RUN_KEY,
            "stop_sequence",
            "stop_id",
            timestamp_seconds("epoch").alias("position_timestamp"),
            geo.distance_m(BUS_COORDS, STOP_COORDS).alias("distance_m"),
        )
        .withColumn(
            "total_m", F.sum("distance_m").over(Window.partitionBy(*SERVICE_RUN_KEY))
        )
    )
