"""Alerts for buses that pass a stop significantly behind schedule."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, timestamp_seconds
from pyspark.sql.streaming import StreamingQuery

from kerbtime.functions import clock, geo
from kerbtime.functions.geo import BUS_COORDS, STOP_COORDS
from kerbtime.operators.dedupe import deduplicate
from kerbtime.operators.joins import join_salted
from kerbtime.plans.punctuality.service_days import AT_STOP_RADIUS_M, SERVICE_RUN_KEY
from kerbtime.plans.staging.timetable import has_coordinates, with_trip_start
from kerbtime.scratch import materialize
from kerbtime.sources.tables import Table
from kerbtime.sources.warehouse import Warehouse
from kerbtime.streaming.ingest import filter_timely_pings
from kerbtime.streaming.sinks import for_each_batch


def timing_points(visits_df: DataFrame) -> DataFrame:
    """Add trip start times to stop visits and materialize them for reuse across micro-batches."""
    return materialize(with_trip_start(visits_df), "timing_points")


def match_pings_to_stops(log: DataFrame, points: DataFrame, zone: str) -> DataFrame:
    """Match timely pings to nearby stops on their trip and compute `delay_seconds`.

    If a ping matches several stop visits, as on a loop route, keep the one closest in time.
    """
    pings_df = (
        filter_timely_pings(log)
        .dropna(subset="trip_id")
        .filter(geo.is_valid_position(BUS_COORDS))
    )
    local_seconds = clock.local_seconds("epoch", zone)
    geocoded_points_df = points.filter(has_coordinates())
    matched_df = (
        join_salted(
            pings_df,
            geocoded_points_df,
            ["trip_id"],
            condition=geo.within_distance(BUS_COORDS, STOP_COORDS, AT_STOP_RADIUS_M),
        )
        .withColumn("service_date", clock.service_date(local_seconds, "trip_start_s"))
        .withColumn(
            "delay_seconds",
            local_seconds - clock.midnight_seconds("service_date") - col("arrival_s"),
        )
        .select(
            *SERVICE_RUN_KEY,
            "epoch",
            *BUS_COORDS,
            "stop_sequence",
            "stop_id",
            "delay_seconds"
        )
    )
    match_order = [F.abs("delay_seconds"), "stop_sequence"]
    return deduplicate(matched_df, ["epoch", "trip_id", *BUS_COORDS], match_order).drop(
        *BUS_COORDS
    )


def late_alerts_table(warehouse: Warehouse) -> Table:
    """Return the output table of `raise_late_alerts`, with one alert per trip and service day."""
    return warehouse.table(
        "live/late_alerts",
        "trip_id string, service_date date, alert_at timestamp, stop_sequence bigint,"
        " stop_id string, delay_seconds bigint",
        partition_by="service_date",
    )


def raise_late_alerts(
    log: DataFrame,
    warehouse: Warehouse,
    points: DataFrame,
    interval: str | None = None,
    late_seconds: int = 10 * clock.MINUTE,
) -> StreamingQuery:
    """Upsert the first delay over `late_seconds` at `timing_points`, per trip and service day."""
    table = late_alerts_table(warehouse)
    alert_order = ["alert_at", "stop_sequence"]

    def upsert_alerts(batch_df: DataFrame, _: int) -> None:
        alerts_df = (
            match_pings_to_stops(batch_df, points, warehouse.zone)
            .filter(col("delay_seconds") > late_seconds)
            .withColumn("alert_at", timestamp_seconds("epoch"))
            .drop("epoch")
        )
        table.merge(
            deduplicate(alerts_df, SERVICE_RUN_KEY, alert_order),
            SERVICE_RUN_KEY,
            alert_order,
        )

    return for_each_batch(
        log, upsert_alerts, warehouse.checkpoint("late_alerts"), interval
    )
