"""Vehicle GPS tracks. A *fix* is a validated ping, deduplicated by vehicle and second."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, timestamp_seconds, when, xxhash64

from kerbtime.functions.clock import LOCAL_ZONE, local_date
from kerbtime.functions.geo import BUS_COORDS, distance_m, is_valid_position
from kerbtime.functions.pings import age_at_load, is_marker
from kerbtime.operators.dedupe import deduplicate_grouped
from kerbtime.operators.joins import join_salted
from kerbtime.operators.sequences import with_neighbours
from kerbtime.plans.staging.positions import dated_pings

MAX_SPEED = 40
# A vehicle run is one vehicle on one trip on one local date.
VEHICLE_RUN_KEY = ("vehicle_id", "trip_id", "position_date")
# Value columns of a fix, in tiebreak order for pings with the same vehicle and second.
FIX_VALUE_COLUMNS = ("trip_id", "route_id", "latitude", "longitude", "bearing", "speed")


def clean_pings(pings: DataFrame) -> DataFrame:
    """Filter `dated_pings` output to rows with a vehicle, a plausible time and valid coordinates.

    Duplicates are kept. Out-of-range bearings and speeds are set to null.
    """
    bearing, speed = col("bearing"), col("speed")
    return (
        pings.filter(~is_marker() & col("vehicle_id").isNotNull())
        .filter((age_at_load() >= 0) & is_valid_position(BUS_COORDS))
        .withColumns(
            {
                "bearing": when(bearing.between(0, 360), bearing),
                "speed": when(speed.between(0, MAX_SPEED), speed),
            }
        )
        .select("vehicle_id", "epoch", *FIX_VALUE_COLUMNS)
    )


def vehicle_fixes(
    log: DataFrame, zone: str = LOCAL_ZONE, include_motion: bool = True
) -> DataFrame:
    """Extract one fix per vehicle and `epoch`: at most 86,400 per vehicle and `position_date`.

    If `include_motion` is false, bearing and speed are not read. Other columns are unaffected.
    """
    value_cols = (
        FIX_VALUE_COLUMNS
        if include_motion
        else FIX_VALUE_COLUMNS[: FIX_VALUE_COLUMNS.index("bearing")]
    )
    pings = dated_pings(log)
    position_date = local_date("epoch", zone).alias("position_date")
    valid_pings = clean_pings(pings).select(
        "vehicle_id", "epoch", *value_cols, position_date
    )
    partition_cols = ["vehicle_id", "position_date"]
    vehicle_ids = pings.select("vehicle_id").dropna()
    return deduplicate_grouped(
        valid_pings, partition_cols, ["epoch"], value_cols, vehicle_ids
    )


def with_fix_deltas(fixes: DataFrame) -> DataFrame:
    """Add `gap_seconds` and `step_m` since the vehicle's previous fix, and the `following` fix.

    Pass only the required columns, since every column is copied to the neighbouring rows.
    """
    linked_fixes = with_neighbours(fixes, ["vehicle_id"], "position_date", ["epoch"])
    deltas = {
        "gap_seconds": col("epoch") - col("previous.epoch"),
        "step_m": distance_m(("previous.latitude", "previous.longitude"), BUS_COORDS),
    }
    return linked_fixes.withColumns(deltas).drop("previous")


def vehicle_tracks(fixes: DataFrame) -> DataFrame:
    """Return each vehicle's fixes with time and distance deltas, across trips and dates."""
    return with_fix_deltas(fixes).select(
        "vehicle_id",
        timestamp_seconds("epoch").alias("position_timestamp"),
        "position_date",
        *FIX_VALUE_COLUMNS,
        "gap_seconds",
        "step_m",
    )


def join_fixes_to_timetable(
    fixes: DataFrame,
    timetable: DataFrame,
    condition: Column | None = None,
    how: str = "inner",
    claims: DataFrame | None = None,
) -> DataFrame:
    """Join fixes to the timetable on `trip_id`, salted because many vehicles may report one trip.

    Hot keys are detected from `claims`, the raw log's `trip_id` values. If it is omitted, they are
    detected from `fixes`, which is then computed twice.
    """
    salt = xxhash64("vehicle_id", "epoch")
    return join_salted(
        fixes, timetable, ["trip_id"], how, condition, salt=salt, counted_in=claims
    )
