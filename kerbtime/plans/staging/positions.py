"""Stage the nested raw log as positions: one typed ping per trip and second, with local time."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, timestamp_seconds, unix_seconds

from kerbtime.functions import clock
from kerbtime.functions.clock import LOCAL_ZONE
from kerbtime.functions.geo import BUS_COORDS, is_valid_position
from kerbtime.functions.pings import (
    as_measure,
    pack_measure,
    position_block,
    to_nine_places,
    unpack_measure,
)
from kerbtime.operators.dedupe import deduplicate_grouped
from kerbtime.operators.joins import estimate_num_partitions
from kerbtime.operators.matching import SALT_COLUMN, with_salt
from kerbtime.sources.schemas import PING_FIELDS, POSITION_FIELDS

FLAT_COLUMN_NAMES = {
    "timestamp": "epoch",
    "trip.tripId": "trip_id",
    "trip.startTime": "start_time",
    "trip.startDate": "start_date",
    "trip.routeId": "route_id",
    "position.latitude": "latitude",
    "position.longitude": "longitude",
    "position.bearing": "bearing",
    "position.speed": "speed",
    "vehicle.id": "vehicle_id",
    "vehicle.licensePlate": "license_plate",
}
MEASURES = ("latitude", "longitude", "bearing", "speed")
POSITION_KEY = ("position_timestamp", "trip_id")
# Deduplication keeps the first ping per key in this order, regardless of source or load time.
POSITION_TIEBREAKERS = ("vehicle_id", "route_id", *MEASURES, "vehicle_license_plate")


def flatten_positions(log: DataFrame) -> DataFrame:
    """Flatten nested ping fields into columns, leaving values as is. Other columns come first."""
    flat_cols = (col(path).alias(name) for path, name in FLAT_COLUMN_NAMES.items())
    return log.select(*log.drop(*PING_FIELDS).columns, *flat_cols)


def dated_pings(log: DataFrame) -> DataFrame:
    """Flatten the log and set invalid `epoch` values to null, so the column is safe to use."""
    return flatten_positions(log).withColumn("epoch", clock.valid_epoch("epoch"))


def round_pings(pings: DataFrame) -> DataFrame:
    """Select the position key and tiebreakers from `dated_pings` output, rounding the measures."""
    return pings.select(
        timestamp_seconds("epoch").alias("position_timestamp"),
        "trip_id",
        "route_id",
        *(to_nine_places(name).alias(name) for name in MEASURES),
        "vehicle_id",
        col("license_plate").alias("vehicle_license_plate"),
    )


def _with_local_date(pings: DataFrame, zone: str) -> DataFrame:
    local_date = clock.local_date(unix_seconds("position_timestamp"), zone)
    return pings.withColumn("position_date", local_date)


def _with_local_time(pings: DataFrame, zone: str) -> DataFrame:
    local_seconds = clock.local_seconds(unix_seconds("position_timestamp"), zone)
    return pings.withColumn("actual_arrival_time", clock.to_wall_clock(local_seconds))


def localise(pings: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Add the local date and wall-clock time to rounded pings."""
    return _with_local_time(_with_local_date(pings, zone), zone)


def to_storage_schema(positions: DataFrame) -> DataFrame:
    """Conform localised pings to the positions table schema, casting measures to decimals."""
    measures = {name: as_measure(name) for name in MEASURES}
    return positions.withColumns(measures).select(*POSITION_FIELDS)


def _pack_pings(pings: DataFrame) -> DataFrame:
    """Encode rounded pings' timestamps and coordinates as integers for shuffle compression."""
    epoch_col = {"position_timestamp": unix_seconds("position_timestamp")}
    return pings.withColumns(
        epoch_col | {name: pack_measure(name) for name in BUS_COORDS}
    )


def _unpack_pings(pings: DataFrame) -> DataFrame:
    timestamp_col = {"position_timestamp": timestamp_seconds("position_timestamp")}
    return pings.withColumns(
        timestamp_col | {name: unpack_measure(name) for name in BUS_COORDS}
    )


def stage_positions(log: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Convert a raw log to deduplicated positions in the storage schema.

    Polls repeat stale fixes and loads overlap, so one row is kept per timestamp and trip. Null is
    treated as a regular key value, and marker rows are retained. The output is clustered by date
    and block, ready for writing.
    """
    pings = _with_local_date(round_pings(dated_pings(log)), zone).withColumn(
        "block", position_block()
    )
    partition_cols = ["position_date", "block"]
    key_cols = ["trip_id", "position_timestamp"]
    packed = _pack_pings(pings)
    num_partitions = estimate_num_partitions(log)
    deduped = deduplicate_grouped(
        packed, partition_cols, key_cols, POSITION_TIEBREAKERS, tasks=num_partitions
    )
    return to_storage_schema(_with_local_time(_unpack_pings(deduped), zone))


def dedupe_positions(log: DataFrame, zone: str = LOCAL_ZONE) -> DataFrame:
    """Deduplicate like `stage_positions`, keeping only the columns needed for stop matching.

    Coordinates are returned as doubles. Bearing, speed and license plate are the last tiebreakers,
    so they need not be read. The date is derived from the timestamp, but is part of the key so
    that date filters are pushed down below the shuffle. The shuffle partitions by trip and salt,
    and stop matching reuses it. Pings without a trip cannot match a stop and are dropped. The log
    is counted to scale the number of partitions with its size.
    """
    tiebreakers = POSITION_TIEBREAKERS[: POSITION_TIEBREAKERS.index("bearing")]
    pings = (
        round_pings(dated_pings(log))
        .select(*POSITION_KEY, *tiebreakers)
        .dropna(subset="trip_id")
    )
    salted = with_salt(_with_local_date(pings, zone), "position_date")
    time_cols = ["position_date", "position_timestamp"]
    trip_ids = pings.select("trip_id")
    packed = _pack_pings(salted)
    num_partitions = estimate_num_partitions(log)
    deduped = deduplicate_grouped(
        packed,
        ["trip_id", SALT_COLUMN],
        time_cols,
        tiebreakers,
        trip_ids,
        num_partitions,
    )
    return _with_local_time(_unpack_pings(deduped), zone)


def filter_valid_positions(positions: DataFrame) -> DataFrame:
    """Keep positions with a trip, timestamp and valid coordinates; derive `epoch` and `wall_s`."""
    return (
        positions.filter(
            col("trip_id").isNotNull() & col("position_timestamp").isNotNull()
        )
        .select(
            "trip_id",
            "position_date",
            unix_seconds("position_timestamp").alias("epoch"),
            clock.to_wall_seconds("actual_arrival_time").alias("wall_s"),
            *(col(name).cast("double").alias(name) for name in BUS_COORDS),
        )
        .filter(is_valid_position(BUS_COORDS))
    )
