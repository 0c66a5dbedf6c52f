"""Real-time arrival forecasts from an online learning model.

The model stores the typical change in delay (`gain`) on each segment between consecutive stops.
The predicted delay at a downstream stop is the current delay plus the gains of the segments in
between. Each micro-batch is forecast with the model from earlier batches, then used to update it.
"""

from contextlib import ExitStack

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    greatest,
    lag,
    last,
    lit,
    percentile_approx,
    rint,
    timestamp_seconds,
    when,
    xxhash64,
)
from pyspark.sql.streaming import StreamingQuery

from kerbtime.functions.clock import DAY, planned_datetime
from kerbtime.operators.dedupe import deduplicate
from kerbtime.plans.punctuality.service_days import SERVICE_RUN_KEY
from kerbtime.plans.staging.timetable import has_coordinates
from kerbtime.scratch import temporarily_materialized
from kerbtime.session import run_concurrently
from kerbtime.sources.tables import Table
from kerbtime.sources.warehouse import Warehouse
from kerbtime.streaming.alerts import match_pings_to_stops
from kerbtime.streaming.sinks import BatchStateStore, append_idempotent, for_each_batch

# Event-time half-life of an observation's weight, so that the model adapts to drift.
HALF_LIFE_SECONDS = 14 * DAY
# Shrinks each segment's gain towards zero. With this many observations, the gain is halved.
PRIOR_WEIGHT = 3
# Above this threshold, an observation's weight is inversely proportional to its residual (Huber).
TYPICAL_RESIDUAL_SECONDS = 60

_SEGMENT_KEY = ["previous_stop_id", "stop_id"]
_PASSING_KEY = [*SERVICE_RUN_KEY, "stop_sequence"]
_MODEL_SCHEMA = (
    "previous_stop_id string, stop_id string, gain double, passes double, epoch bigint"
)
_PASSINGS_SCHEMA = (
    "trip_id string, service_date date, epoch bigint, stop_sequence bigint, stop_id string,"
    " delay_seconds bigint, batch bigint"
)


def forecasts_table(warehouse: Warehouse) -> Table:
    """Return the forecast history table. A stop's current forecast has the latest `issued_at`."""
    return warehouse.table(
        "live/arrival_forecasts",
        "trip_id string, service_date date, issued_at timestamp, from_sequence bigint,"
        " stop_sequence bigint, stop_id string, planned_arrival_time timestamp_ntz,"
        " predicted_arrival_time timestamp_ntz, current_delay bigint, predicted_delay bigint,"
        " batch bigint",
        partition_by="service_date",
        block=lambda: xxhash64(*SERVICE_RUN_KEY),
    )


def forecast_arrivals(
    passings_df: DataFrame, points: DataFrame, model_df: DataFrame
) -> DataFrame:
    """Predict arrivals at all stops downstream of each passing, with or without coordinates."""
    trip_window = Window.partitionBy("trip_id").orderBy("stop_sequence")
    previous_geocoded_stop = last(
        when(has_coordinates(), col("stop_id")), ignorenulls=True
    ).over(trip_window.rowsBetween(Window.unboundedPreceding, -1))
    smoothed_gain = col("gain") * col("passes") / (col("passes") + PRIOR_WEIGHT)
    cumulative_gains_df = (
        points.join(passings_df.select("trip_id"), "trip_id", "left_semi")
        .withColumn("previous_stop_id", previous_geocoded_stop)
        .join(model_df, _SEGMENT_KEY, "left")
        .withColumn(
            "gained", F.sum(coalesce(smoothed_gain, lit(0.0))).over(trip_window)
        )
        .select("trip_id", "stop_sequence", "stop_id", "arrival_s", "gained")
    )
    origins_df = (
        passings_df.drop("stop_id")
        .join(cumulative_gains_df, ["trip_id", "stop_sequence"])
        .select(
            *SERVICE_RUN_KEY,
            timestamp_seconds("epoch").alias("issued_at"),
            col("stop_sequence").alias("from_sequence"),
            col("delay_seconds").alias("current_delay"),
            (col("arrival_s") + col("delay_seconds")).alias("now_s"),
            col("gained").alias("gained_so_far"),
        )
    )
    additional_delay = rint(col("gained") - col("gained_so_far")).cast("bigint")
    predicted_arrival_s = greatest(
        "now_s", col("arrival_s") + col("current_delay") + additional_delay
    )
    # Joining on trip co-locates each run's forecasts, so the write needs no further shuffle.
    return (
        origins_df.join(cumulative_gains_df.hint("merge"), "trip_id")
        .filter(col("stop_sequence") > col("from_sequence"))
        .select(
            *SERVICE_RUN_KEY,
            "issued_at",
            "from_sequence",
            "stop_sequence",
            "stop_id",
            planned_datetime("service_date", "arrival_s").alias("planned_arrival_time"),
            planned_datetime("service_date", predicted_arrival_s).alias(
                "predicted_arrival_time"
            ),
            "current_delay",
            (predicted_arrival_s - col("arrival_s")).alias("predicted_delay"),
        )
    )


def update_model(model_df: DataFrame, passings_df: DataFrame) -> DataFrame:
    """Update each segment's weighted mean gain with the passings flagged `new`.

    Outliers far from both the model and the batch median are downweighted, never dropped.
    """
    run_window = Window.partitionBy(*SERVICE_RUN_KEY).orderBy("stop_sequence")
    observations_df = passings_df.select(
        lag("stop_id").over(run_window).alias("previous_stop_id"),
        "stop_id",
        (col("delay_seconds") - lag("delay_seconds").over(run_window)).alias("gain"),
        lit(1.0).alias("passes"),
        "epoch",
        "new",
    ).filter("new AND gain IS NOT NULL")
    combined_df = model_df.withColumn("new", lit(False)).unionByName(observations_df)

    def sum_model_rows(value: Column) -> Column:
        return F.sum(when(col("new"), 0).otherwise(value))

    batch_median = percentile_approx(when(col("new"), col("gain")), 0.5, 100)
    expected_gain = (
        sum_model_rows(col("gain") * col("passes")) + count_if("new") * batch_median
    ) / (F.sum("passes") + 1)
    segment_stats_df = combined_df.groupBy(*_SEGMENT_KEY).agg(
        expected_gain.alias("expected"), F.max("epoch").alias("latest")
    )
    clamped_residual = greatest(
        F.abs(col("gain") - col("expected")), lit(TYPICAL_RESIDUAL_SECONDS)
    )
    weight = when(col("new"), TYPICAL_RESIDUAL_SECONDS / clamped_residual).otherwise(
        col("passes")
    )
    weight *= F.pow(0.5, (col("latest") - col("epoch")) / HALF_LIFE_SECONDS)
    return (
        combined_df.join(segment_stats_df, _SEGMENT_KEY)
        .groupBy(*_SEGMENT_KEY)
        .agg(
            (F.sum(weight * col("gain")) / F.sum(weight)).alias("gain"),
            F.sum(weight).alias("passes"),
            F.max("epoch").alias("epoch"),
        )
    )


def publish_forecasts(
    log: DataFrame, warehouse: Warehouse, points: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Forecast all downstream `timing_points` of a run when it is first observed at each stop."""
    table = forecasts_table(warehouse)
    model_store = BatchStateStore(warehouse, "segment_gains", _MODEL_SCHEMA)
    passings_table = warehouse.table(
        "state/passings", _PASSINGS_SCHEMA, partition_by="service_date"
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        first_pings_df = deduplicate(
            match_pings_to_stops(batch_df, points, warehouse.zone),
            _PASSING_KEY,
            ["epoch"],
        )
        with ExitStack() as stack:
            observed_df = stack.enter_context(
                temporarily_materialized(first_pings_df, "passings")
            )
            model_df = model_store.before(batch_id)
            service_dates = passings_table.partitions_of(observed_df)
            history_df = (
                passings_table.read(service_dates)
                .filter(col("batch") < batch_id)
                .drop("batch")
                .join(
                    observed_df.select(*SERVICE_RUN_KEY),
                    list(SERVICE_RUN_KEY),
                    "left_semi",
                )
            )
            unmatched_df = observed_df.join(
                history_df.select(*_PASSING_KEY), _PASSING_KEY, "left_anti"
            )
            new_passings_df = stack.enter_context(
                temporarily_materialized(unmatched_df, "new_passings")
            )
            forecasts_df = forecast_arrivals(new_passings_df, points, model_df)
            forecast_key = [*_PASSING_KEY, "from_sequence"]
            passings_df = new_passings_df.withColumn("new", lit(True)).unionByName(
                history_df.withColumn("new", lit(False))
            )
            run_concurrently(
                warehouse.spark,
                lambda: append_idempotent(
                    table, forecasts_df, forecast_key, batch_id, service_dates
                ),
                lambda: append_idempotent(
                    passings_table,
                    new_passings_df,
                    _PASSING_KEY,
                    batch_id,
                    service_dates,
                ),
                lambda: model_store.save(batch_id, update_model(model_df, passings_df)),
            )

    return for_each_batch(
        log, process_batch, warehouse.checkpoint("arrival_forecasts"), interval
    )
