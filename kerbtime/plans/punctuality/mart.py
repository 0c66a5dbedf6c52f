"""Build the punctuality mart, using a trip's nearest ping to each stop as its arrival.

Realtime feeds report positions rather than arrivals, so this is the best available proxy.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    ceil,
    col,
    collect_list,
    collect_set,
    count,
    isnull,
    pmod,
    struct,
    timestamp_seconds,
    unix_seconds,
    when,
    xxhash64,
)

from kerbtime.functions import clock, collect_sorted, geo
from kerbtime.functions.geo import BUS_COORDS, STOP_COORDS
from kerbtime.functions.pings import MEASURE_TYPE, as_measure, to_billionths
from kerbtime.operators.dedupe import deduplicate
from kerbtime.operators.matching import group_runs, match_nearest
from kerbtime.sources.schemas import MART_FIELDS

# A run is a trip on one local date. It has at most one position per second, so it fits in one task.
RUN_KEY = ("trip_id", "position_date")
MART_KEY = ("position_timestamp", "trip_id", "stop_id")
# Runs are split at midnight, so planned arrivals from 23:00 to 05:00 cannot be scored reliably.
SERVICE_HOURS = range(5, 23)
NEAR_STOP_RADIUS_M = 150
# Trips with more stops than this are matched in chunks of roughly this size.
STOPS_PER_ROW = 256

_VISIT_COLUMNS = ("stop_sequence", "arrival_s", "departure_s")


def select_stops_to_score(
    schedule: DataFrame, hours: range = SERVICE_HOURS, scope: Sequence[str] = ()
) -> DataFrame:
    """Select the first eligible visit per trip, stop and location.

    Excludes sequence number 1 and the trip's last stop, which coincide on circular routes.
    All visits to a stop share the same nearest ping, so they are deduplicated before matching.
    """
    arrival, departure = (
        clock.seconds_of_day(clock.schedule_seconds(f"{event}_time")).alias(
            f"{event}_s"
        )
        for event in ("arrival", "departure")
    )
    group_keys = [*scope, "trip_id", "stop_id", *STOP_COORDS]
    in_service_hours = clock.hour_of_day("arrival_s").between(
        hours.start, hours.stop - 1
    )
    visit = struct("stop_sequence", "arrival_s", isnull("departure_s"), "departure_s")
    return (
        schedule.select(*group_keys, "stop_sequence", arrival, departure)
        .groupBy(*group_keys)
        .agg(
            F.min(when((col("stop_sequence") != 1) & in_service_hours, visit)).alias(
                "visit"
            ),
            F.max(F.max("stop_sequence"))
            .over(Window.partitionBy(*scope, "trip_id"))
            .alias("last"),
        )
        .filter(
            (col("visit.stop_sequence") != col("last")) & geo.is_in_range(STOP_COORDS)
        )
        .select(*group_keys, *(f"visit.{name}" for name in _VISIT_COLUMNS))
    )


def find_nearest_pings(
    positions: DataFrame,
    stops: DataFrame,
    carry: Sequence[str],
    scope: Sequence[str] = (),
    days: int | None = None,
    only: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Find the nearest pings and their `min_distance` for each run and stop.

    Ties are kept and no distance threshold applies. A run reported under several routes has one
    minimum distance per route and keeps every ping at any of those distances. A ping equidistant
    from two locations of a stop matches the western one. The output includes each ping's route,
    coordinates and the pass-through columns in `carry`. `only` restricts the result to the given
    runs; their dates are joined to the stops to avoid a join on individual pings.
    """
    trip_keys = [*scope, "trip_id"]
    stop_cols = [*STOP_COORDS, "stop_id"]
    pings = (
        positions.withColumns({name: col(name).cast("double") for name in BUS_COORDS})
        .filter("trip_id IS NOT NULL AND position_timestamp IS NOT NULL")
        .filter(geo.is_in_range(BUS_COORDS))
    )
    stop_struct = struct(*stop_cols, *stops.drop(*trip_keys, *stop_cols).columns)
    num_chunks = ceil(count("*").over(Window.partitionBy(*trip_keys)) / STOPS_PER_ROW)
    stop_chunks = (
        stops.withColumn("part", pmod(xxhash64("stop_id"), num_chunks))
        .groupBy(*trip_keys, "part")
        .agg(collect_sorted(stop_struct, "stop_lon", "stop_lat").alias("stops"))
    )
    if only is not None:
        requested_dates = only.groupBy("trip_id").agg(
            collect_set("position_date").alias("dates")
        )
        stop_chunks = stop_chunks.join(requested_dates.hint("merge"), "trip_id")
    coord_cols = BUS_COORDS
    if all(dtype == MEASURE_TYPE for _, dtype in positions.select(*BUS_COORDS).dtypes):
        # Stored coordinates are multiples of 1e-9, so shuffle them as longs for better compression.
        pings = pings.withColumns(
            {name: to_billionths(name).cast("long") for name in BUS_COORDS}
        )
        coord_cols = [(col(name) / 1e9).alias(name) for name in BUS_COORDS]
    track = collect_list(struct(*coord_cols, "route_id", *carry))
    runs = group_runs(
        pings, track, stop_chunks, trip_keys, "position_date", days, tasks
    )
    runs = runs.drop(*scope, "part")
    if only is not None:
        runs = runs.filter(array_contains("dates", col("position_date"))).drop("dates")
    return match_nearest(runs).withColumn(
        "min_distance", geo.distance_m(BUS_COORDS, STOP_COORDS)
    )


def punctuality(
    positions: DataFrame,
    schedule: DataFrame,
    hours: range = SERVICE_HOURS,
    scope: Sequence[str] = (),
    days: int | None = None,
    only: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Build the mart of planned and actual times for every run and intermediate stop.

    A stationary bus produces one row per tied nearest ping. `scope` lists the join keys in both
    inputs that identify which schedule applies to a position's date. `days`, the typical number
    of days per schedule, is only a performance hint. `only` restricts scoring to the given runs.
    `tasks` sets the parallelism for positions that are not already partitioned.
    """
    # Epoch seconds and a near-constant UTC offset are cheaper to shuffle than two timestamps.
    epoch = unix_seconds("position_timestamp")
    time_cols = {
        "epoch": epoch,
        "offset_s": clock.to_wall_seconds("actual_arrival_time") - epoch,
    }
    pings = positions.withColumns(time_cols)
    stops = select_stops_to_score(schedule, hours, scope)
    matches = find_nearest_pings(
        pings, stops, list(time_cols), scope, days, only, tasks
    )
    return matches.withColumns(
        {
            "position_timestamp": timestamp_seconds("epoch"),
            "actual_arrival_time": clock.to_wall_clock(col("epoch") + col("offset_s")),
            "planned_arrival_time": clock.planned_datetime(
                "position_date", "arrival_s"
            ),
            "planned_departure_time": clock.planned_datetime(
                "position_date", "departure_s"
            ),
            **{name: as_measure(name) for name in BUS_COORDS},
        }
    ).select(*MART_FIELDS)


def min_stop_distance(positions: DataFrame, schedule: DataFrame) -> DataFrame:
    """Compute the minimum ping-to-stop distance in metres per run, stop and route."""
    stops = (
        schedule.filter(geo.is_in_range(STOP_COORDS))
        .select("trip_id", "stop_id", *STOP_COORDS)
        .distinct()
    )
    return (
        find_nearest_pings(positions, stops, carry=())
        .groupBy(*RUN_KEY, "stop_id", "route_id")
        .agg(F.min("min_distance").alias("min_distance"))
    )


def stop_arrivals(
    positions: DataFrame, schedule: DataFrame, radius_m: float = NEAR_STOP_RADIUS_M
) -> DataFrame:
    """Return one arrival per run and visit: the earliest mart row within `radius_m` of the stop."""
    passthrough_cols = ["position_timestamp", "actual_arrival_time", "vehicle_id"]
    matches = find_nearest_pings(
        positions, select_stops_to_score(schedule), passthrough_cols
    )
    # Partitioning by run reduces shuffle size and benefits downstream per-run operations.
    nearby_matches = matches.filter(col("min_distance") <= radius_m).repartition(
        *RUN_KEY
    )
    order_cols = ["position_timestamp", "stop_id", "stop_lon", "stop_lat"]
    planned_arrival = clock.planned_datetime("position_date", "arrival_s")
    return deduplicate(nearby_matches, [*RUN_KEY, "stop_sequence"], order_cols).select(
        *RUN_KEY,
        "stop_sequence",
        "stop_id",
        "route_id",
        "vehicle_id",
        *STOP_COORDS,
        planned_arrival.alias("planned_arrival_time"),
        "actual_arrival_time",
        clock.seconds_between(planned_arrival, "actual_arrival_time").alias(
            "delay_seconds"
        ),
    )
