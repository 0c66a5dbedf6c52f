"""Service reliability reports: running times, headways, transfers and delay propagation."""

from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    explode,
    lead,
    lit,
    pmod,
    sequence,
    struct,
    try_divide,
)

from kerbtime.functions.clock import (
    DAY,
    HOUR,
    MINUTE,
    period,
    schedule_text,
    to_wall_seconds,
)
from kerbtime.functions.geo import STOP_COORDS
from kerbtime.operators.dedupe import deduplicate
from kerbtime.operators.proximity import join_within_distance
from kerbtime.operators.ranks import MEDIAN, quantile, build_ranked_histogram
from kerbtime.operators.sequences import with_neighbours, with_streak
from kerbtime.plans.punctuality.mart import RUN_KEY
from kerbtime.plans.reports.routes import LATE_SECONDS
from kerbtime.scratch import materialize


def _with_times_in_seconds(arrivals: DataFrame) -> DataFrame:
    time_cols = {
        kind: to_wall_seconds(f"{kind}_arrival_time") for kind in ("planned", "actual")
    }
    return arrivals.withColumns(time_cols)


def retiming_proposal(arrivals: DataFrame, min_days: int = 3) -> DataFrame:
    """Propose a time for each visit from its median arrival, non-decreasing along the trip."""
    visit_key = ("trip_id", "stop_sequence")
    observed = _with_times_in_seconds(arrivals).withColumn(
        "second", pmod("actual", DAY)
    )
    planned = F.min(pmod("planned", DAY)).alias("planned_s")
    medians = (
        build_ranked_histogram(observed, visit_key, "second", planned)
        .groupBy(*visit_key)
        .agg(
            F.sum("n").alias("days"),
            F.min("planned_s").alias("planned_s"),
            quantile("second", MEDIAN).alias("median_s"),
        )
        .filter(col("days") >= min_days)
    )
    proposed = F.max("median_s").over(
        Window.partitionBy("trip_id").orderBy("stop_sequence")
    )
    return medians.withColumn("proposed", proposed).select(
        *medians.columns,
        schedule_text("proposed").alias("proposed_time"),
        (col("proposed") - col("planned_s")).alias("shift_seconds"),
    )


def segment_run_times(arrivals: DataFrame) -> DataFrame:
    """Compare planned and actual running times between consecutive observed stops of a run."""
    run_window = Window.partitionBy(*RUN_KEY).orderBy("stop_sequence")
    segment_key = ("from_stop_id", "to_stop_id")
    traversals = (
        _with_times_in_seconds(arrivals)
        .select(
            col("stop_id").alias("from_stop_id"),
            lead("stop_id").over(run_window).alias("to_stop_id"),
            (lead("planned").over(run_window) - col("planned")).alias("planned"),
            (lead("actual").over(run_window) - col("actual")).alias("actual"),
        )
        .filter((col("planned") >= 0) & (col("actual") >= 0))
    )
    count = F.sum("n")
    planned = F.sum("planned")
    actual = F.sum(col("actual") * col("n"))
    return (
        build_ranked_histogram(
            traversals, segment_key, "actual", F.sum("planned").alias("planned")
        )
        .groupBy(*segment_key)
        .agg(
            count.alias("passes"),
            (planned / count).alias("avg_planned"),
            (actual / count).alias("avg_actual"),
            quantile("actual", Fraction(17, 20)).alias("p85_actual"),
            (actual - planned).alias("lost_seconds"),
        )
    )


def headway_regularity(
    arrivals: DataFrame, max_headway: int = 30 * MINUTE
) -> DataFrame:
    """Measure bunching, gaps and mean waiting time per route and stop.

    The waiting time assumes that passengers arrive at random.
    """

    def mean_wait(headway: Column) -> Column:
        return try_divide(F.sum(F.pow(headway, 2)), 2 * F.sum(headway))

    partition_cols = ("stop_id", "route_id", "position_date")
    order_cols = ("planned", "trip_id", "stop_sequence")
    stop_arrivals = materialize(
        _with_times_in_seconds(arrivals.filter(col("route_id").isNotNull()))
        .select(*partition_cols, *order_cols, "actual")
        .withColumn("hour", period("planned", HOUR)),
        "calls",
    )
    planned_headway = col("planned") - col("previous.planned")
    actual_headway = F.abs(col("actual") - col("previous.actual"))
    return (
        with_neighbours(stop_arrivals, partition_cols, "hour", order_cols)
        .filter(planned_headway.between(1, max_headway))
        .groupBy("route_id", "stop_id")
        .agg(
            F.count("*").alias("headways"),
            count_if(2 * actual_headway < planned_headway).alias("bunched"),
            count_if(2 * actual_headway > 3 * planned_headway).alias("gapped"),
            mean_wait(planned_headway).alias("planned_wait"),
            mean_wait(actual_headway).alias("actual_wait"),
        )
    )


def feeder_connections(
    arrivals: DataFrame,
    feeder_trips: DataFrame,
    max_walk_m: float = 200,
    min_transfer_time: int = 2 * MINUTE,
    max_wait: int = 20 * MINUTE,
) -> DataFrame:
    """Compute the success rate of the first planned transfer from a feeder bus to a main bus.

    `feeder_trips` contains the `trip_id` of each feeder trip. Arrivals are joined on spatial grid
    cells and time buckets.
    """
    feeder_flags = (
        feeder_trips.select("trip_id").distinct().withColumn("is_feeder", lit(True))
    )
    stop_arrivals = materialize(
        _with_times_in_seconds(arrivals)
        .select(
            *RUN_KEY, "stop_sequence", "route_id", *STOP_COORDS, "planned", "actual"
        )
        .join(feeder_flags, "trip_id", "left"),
        "calls",
    )
    earliest = col("planned") + min_transfer_time
    latest = col("planned") + max_wait
    buckets = sequence(period(earliest, max_wait), period(latest, max_wait))
    feeder_arrivals = (
        stop_arrivals.filter("is_feeder")
        .withColumn("slot", explode(buckets))
        .hint("merge")
    )
    # When main buses share a location and planned time, only the first can be the chosen transfer.
    main_arrivals = deduplicate(
        stop_arrivals.filter(col("is_feeder").isNull()),
        ["planned", *STOP_COORDS, "position_date"],
        ["trip_id", "stop_sequence"],
    ).withColumnsRenamed({name: f"main_{name}" for name in stop_arrivals.columns})

    time_conditions = [
        col("position_date") == col("main_position_date"),
        col("slot") == period("main_planned", max_wait),
        col("main_planned").between(earliest, latest),
    ]
    candidates = join_within_distance(
        main_arrivals,
        ("main_stop_lat", "main_stop_lon"),
        feeder_arrivals,
        STOP_COORDS,
        max_walk_m,
        time_conditions,
    )
    order_cols = ["main_planned", "main_trip_id", "main_stop_sequence"]
    success_count = count_if(col("main_actual") - col("actual") >= min_transfer_time)
    return (
        deduplicate(candidates, ["planned", "stop_sequence", *RUN_KEY], order_cols)
        .groupBy(col("route_id").alias("feeder_route_id"), "main_route_id")
        .agg(
            F.count("*").alias("connections"),
            success_count.alias("made"),
            (success_count / F.count("*")).alias("made_share"),
        )
    )


def delay_carry_over(
    arrivals: DataFrame,
    late_threshold: int = LATE_SECONDS,
    max_turnaround: int = 30 * MINUTE,
) -> DataFrame:
    """Link each run to the vehicle's previous run and count consecutive runs inheriting delay."""
    arrival = struct("stop_sequence", "vehicle_id", "delay_seconds", "actual")
    runs = materialize(
        _with_times_in_seconds(arrivals)
        .groupBy(*RUN_KEY)
        .agg(F.min(arrival).alias("first"), F.max(arrival).alias("last"))
        .select(
            *RUN_KEY,
            "first.vehicle_id",
            col("first.delay_seconds").alias("start_delay"),
            col("last.delay_seconds").alias("end_delay"),
            col("first.actual").alias("started"),
            col("last.actual").alias("ended"),
            period("first.actual", 10 * MINUTE).alias("block"),
        ),
        "runs",
    )
    partition_cols = ("vehicle_id", "position_date")
    order_cols = ("started", "trip_id")
    inherits_delay = (
        (col("start_delay") > late_threshold)
        & (col("previous_end_delay") > late_threshold)
        & col("turnaround_seconds").between(0, max_turnaround)
    )
    linked_runs = (
        with_neighbours(
            runs.dropna(subset="vehicle_id"), partition_cols, "block", order_cols
        )
        .withColumns(
            {
                "previous_trip_id": col("previous.trip_id"),
                "previous_end_delay": col("previous.end_delay"),
                "turnaround_seconds": col("started") - col("previous.ended"),
            }
        )
        .withColumn("inherits", inherits_delay)
    )
    return (
        with_streak(linked_runs, partition_cols, "block", order_cols, "inherits")
        .unionByName(runs.filter(col("vehicle_id").isNull()), allowMissingColumns=True)
        .select(
            *RUN_KEY,
            "vehicle_id",
            "start_delay",
            "end_delay",
            "previous_trip_id",
            "previous_end_delay",
            "turnaround_seconds",
            coalesce("streak", lit(0)).cast("int").alias("chain_length"),
        )
    )
