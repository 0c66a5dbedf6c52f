"""Congestion, frequent halt locations and bus bunching."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    call_function,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    inline,
    lit,
    sequence,
    timestamp_seconds,
)

from kerbtime.functions.clock import LOCAL_ZONE, hour_of_day, local_seconds, period
from kerbtime.functions.geo import (
    BUS_COORDS,
    grid_cell,
    bearing_difference,
    is_valid_position,
)
from kerbtime.functions.pings import is_marker
from kerbtime.operators.proximity import join_within_distance
from kerbtime.operators.ranks import quantile, build_ranked_histogram

_CELL_KEY = ("cell_y", "cell_x")


def build_congestion_grid(
    fixes: DataFrame, cells_per_degree: int = 256, timezone: str = LOCAL_ZONE
) -> DataFrame:
    """Aggregate in-service speeds by cell and hour, with each cell's all-hours 85th percentile."""
    in_service_fixes = fixes.dropna(subset=["trip_id", "speed"]).withColumns(
        grid_cell(BUS_COORDS, cells_per_degree)
    )
    local_hour = hour_of_day(local_seconds("epoch", timezone)).alias("local_hour")
    hourly_stats = in_service_fixes.groupBy(*_CELL_KEY, local_hour).agg(
        count("*").alias("fixes"),
        count_distinct("vehicle_id").alias("vehicles"),
        count_if(col("speed") == 0).alias("halted"),
        avg("speed").alias("avg_speed"),
    )
    free_flow_speeds = (
        build_ranked_histogram(
            in_service_fixes, _CELL_KEY, "speed", bucket=floor("speed")
        )
        .groupBy(*_CELL_KEY)
        .agg(quantile("speed", Fraction(17, 20)).alias("free_speed"))
    )
    return hourly_stats.join(free_flow_speeds, list(_CELL_KEY))


def find_frequent_halt_cells(
    pings: DataFrame,
    min_share: float = 0.045,
    cells_per_degree: int = 1024,
    max_items_tracked: int = 1_000,
) -> DataFrame:
    """Find the cells with an estimated `min_share` or more of a route's halts.

    Each route uses a frequent-items sketch of fixed size `max_items_tracked`, regardless of its
    number of cells. The count error is at most 3.5 / `max_items_tracked` of the route's halts.
    """
    grid_width = 361 * cells_per_degree
    cell_offset = 180 * cells_per_degree
    cell = grid_cell(BUS_COORDS, cells_per_degree)
    cell_id = (cell["cell_y"] + cell_offset) * grid_width + cell["cell_x"] + cell_offset
    top_cells = call_function(
        "approx_top_k", cell_id, lit(int(2 / min_share)), lit(max_items_tracked)
    ).alias("frequent")
    return (
        pings.filter(~is_marker() & col("route_id").isNotNull())
        .filter(is_valid_position(BUS_COORDS) & (col("speed") == 0))
        .groupBy("route_id")
        .agg(count("*").alias("route_halts"), top_cells)
        .select("route_id", "route_halts", inline("frequent").alias("number", "halts"))
        .filter(col("halts") >= min_share * col("route_halts"))
        .select(
            "route_id",
            (period("number", grid_width) - cell_offset).alias("cell_y"),
            (col("number") % grid_width - cell_offset).alias("cell_x"),
            "halts",
            "route_halts",
        )
    )


def detect_bus_bunching(
    fixes: DataFrame,
    max_seconds: int = 30,
    max_metres: float = 200,
    max_bearing_diff: float = 45,
) -> DataFrame:
    """Find pairs of buses travelling close together in the same direction, per route and day.

    The self-join is keyed on route, time bin and grid cube, so a route that runs in many cities
    costs no more than a separate route per city.
    """
    moving_fixes = fixes.dropna(subset=["route_id", "bearing"]).filter(col("speed") > 0)
    bin_seconds = 8 * max_seconds
    min_epoch = col("other_epoch") - max_seconds
    max_epoch = col("other_epoch") + max_seconds
    other_fixes = moving_fixes.toDF(
        *(f"other_{name}" for name in moving_fixes.columns)
    ).withColumn(
        "slot",
        explode(
            sequence(period(min_epoch, bin_seconds), period(max_epoch, bin_seconds))
        ),
    )
    join_conditions = [
        period("epoch", bin_seconds) == col("slot"),
        col("route_id") == col("other_route_id"),
        col("vehicle_id") < col("other_vehicle_id"),
        col("epoch").between(min_epoch, max_epoch),
        bearing_difference("bearing", "other_bearing") <= max_bearing_diff,
    ]
    other_coords = ("other_latitude", "other_longitude")
    fix_pairs = join_within_distance(
        moving_fixes,
        BUS_COORDS,
        other_fixes.hint("merge"),
        other_coords,
        max_metres,
        join_conditions,
        cube_factor=24.0,
    )
    return fix_pairs.groupBy(
        "route_id",
        "position_date",
        col("vehicle_id").alias("vehicle_a"),
        col("other_vehicle_id").alias("vehicle_b"),
    ).agg(
        count("*").alias("contacts"),
        timestamp_seconds(F.min("epoch")).alias("first_contact"),
        timestamp_seconds(F.max("epoch")).alias("last_contact"),
    )
