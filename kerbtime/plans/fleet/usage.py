"""Fleet size and vehicle utilisation metrics."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    concat,
    count,
    count_distinct,
    count_if,
    date_sub,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    struct,
    timestamp_seconds,
    weekday,
    when,
)

from kerbtime.functions.clock import (
    LOCAL_ZONE,
    MINUTE,
    hour_of_day,
    local_date,
    local_seconds,
)
from kerbtime.functions.pings import is_marker
from kerbtime.plans.staging.tracks import MAX_SPEED, with_fix_deltas

# GTFS-Realtime occupancy statuses that mean passengers must stand or cannot board.
CROWDED_STATUSES = ("STANDING_ROOM_ONLY", "CRUSHED_STANDING_ROOM_ONLY", "FULL")
# 16,384 registers: at most 16 KB per sketch, and a standard error below 1%.
_HLL_PRECISION = 14
_SKETCH_COLUMNS = {"vehicles": "vehicle_id", "trips": "trip_id"}


def summarise_vehicle_days(fixes: DataFrame, max_gap: int = 5 * MINUTE) -> DataFrame:
    """Compute the trip count, reporting time and kilometres per vehicle and day.

    Steps that span long reporting gaps or imply implausible speeds add neither time nor distance.
    """
    gap_seconds = col("gap_seconds")
    step_m = col("step_m")
    is_plausible = (gap_seconds <= max_gap) & (step_m <= MAX_SPEED * gap_seconds)

    def sum_km_where(condition: Column) -> Column:
        return F.sum(when(condition, step_m).otherwise(0.0)) / 1000

    return (
        with_fix_deltas(fixes.drop("route_id", "bearing", "speed"))
        .groupBy("vehicle_id", "position_date")
        .agg(
            count("*").alias("fixes"),
            count_distinct("trip_id").alias("trips"),
            timestamp_seconds(F.min("epoch")).alias("first_seen"),
            timestamp_seconds(F.max("epoch")).alias("last_seen"),
            F.sum(when(is_plausible, gap_seconds).otherwise(0)).alias(
                "reporting_seconds"
            ),
            sum_km_where(is_plausible).alias("km"),
            sum_km_where(is_plausible & col("trip_id").isNull()).alias("empty_km"),
        )
    )


def compute_peak_vehicles(fixes: DataFrame) -> DataFrame:
    """Compute the peak number of concurrent vehicles per route and day, and when it first occurs.

    A duty lasts from a vehicle's first to its last fix on a trip. Start and end events are
    aggregated per second before the running sum, so even the largest route has at most one row for
    each second of the day.
    """
    route_day_keys = ("route_id", "position_date")
    duties = (
        fixes.dropna(subset=["trip_id", "route_id"])
        .groupBy(*route_day_keys, "vehicle_id", "trip_id")
        .agg(F.min("epoch").alias("start"), (F.max("epoch") + 1).alias("stop"))
    )
    prior_duties_window = (
        Window.partitionBy(*route_day_keys, "vehicle_id")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    # Clip any overlap with the vehicle's earlier duties to avoid double-counting it.
    def build_event(epoch_col: str, delta: int) -> Column:
        clipped_epoch = greatest(epoch_col, "busy_until")
        return struct(clipped_epoch.alias("second"), lit(delta).alias("step"))

    is_start = col("step") > 0
    running_window = Window.partitionBy(*route_day_keys).orderBy("second")
    first_peak = F.max(struct("on_duty", (-col("second")).alias("earliness")))
    return (
        duties.withColumn("busy_until", F.max("stop").over(prior_duties_window))
        .select("*", inline(array(build_event("start", 1), build_event("stop", -1))))
        .groupBy(*route_day_keys, "second")
        .agg(
            F.sum("step").alias("change"),
            count_if(is_start).alias("duties"),
            count_if(is_start & col("busy_until").isNull()).alias("vehicles"),
        )
        .withColumn("on_duty", F.sum("change").over(running_window))
        .groupBy(*route_day_keys)
        .agg(
            F.sum("duties").alias("duties"),
            F.sum("vehicles").alias("vehicles"),
            first_peak["on_duty"].alias("peak"),
            timestamp_seconds(-first_peak["earliness"]).alias("peak_at"),
        )
    )


def compute_crowding_by_route(
    pings: DataFrame, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Compute the share of reports with no seats available, per route and local hour.

    Expects dated pings with an `occupancyStatus`. Reports repeated across polls are deduplicated.
    """
    crowded_count = count_if("is_crowded")
    return (
        pings.filter(~is_marker())
        .dropna(subset=["epoch", "vehicle_id", "route_id", "occupancyStatus"])
        .groupBy("epoch", "vehicle_id", "route_id")
        .agg(
            bool_or(col("occupancyStatus").isin(*CROWDED_STATUSES)).alias("is_crowded")
        )
        .groupBy(
            "route_id",
            hour_of_day(local_seconds("epoch", timezone)).alias("local_hour"),
        )
        .agg(
            count("*").alias("reports"),
            crowded_count.alias("crowded"),
            (crowded_count / count("*")).alias("crowded_share"),
        )
    )


def build_daily_fleet_sketches(
    pings: DataFrame, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Build each day's ping count and bounded-size HyperLogLog sketches of vehicles and trips."""
    # Prefix the IDs because sketches ignore empty strings, which are valid IDs here.
    sketches = (
        hll_sketch_agg(concat(lit("#"), column), _HLL_PRECISION).alias(name)
        for name, column in _SKETCH_COLUMNS.items()
    )
    return (
        pings.filter(col("epoch").isNotNull() & ~is_marker())
        .groupBy(local_date("epoch", timezone).alias("day"))
        .agg(count("*").alias("pings"), *sketches)
    )


def estimate_active_fleet(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles and trips per day, week and overall from the daily sketches."""
    day = col("day")
    period_starts = {
        "day": day,
        "week": date_sub(day, weekday(day)),
        "all": lit(None).cast("date"),
    }
    periods = (
        struct(lit(name).alias("period"), start.alias("start"))
        for name, start in period_starts.items()
    )
    return (
        sketches.select("*", inline(array(*periods)))
        .groupBy("period", "start")
        .agg(
            coalesce("start", F.min(day)).alias("period_start"),
            F.sum("pings").alias("pings"),
            *(
                hll_sketch_estimate(hll_union_agg(name)).alias(name)
                for name in _SKETCH_COLUMNS
            ),
        )
        .drop("start")
    )
