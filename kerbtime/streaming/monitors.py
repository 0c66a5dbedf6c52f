"""Exact streaming counts over event-time windows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_size,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    flatten,
    lit,
    size,
    stack,
    timestamp_seconds,
    unix_seconds,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from kerbtime.functions.clock import HOUR, MINUTE, local_date, period
from kerbtime.plans.quality.polling import snapshot_vehicle_ids
from kerbtime.scratch import temporarily_materialized
from kerbtime.sources.snapshots import decode_snapshots
from kerbtime.sources.tables import Table
from kerbtime.sources.warehouse import Warehouse
from kerbtime.streaming.ingest import ALLOWED_LATENESS, filter_timely_pings
from kerbtime.streaming.sinks import for_each_batch

HEALTH_WINDOW = 5 * MINUTE
# Time span of one route activity partition. Updating a count rewrites its whole partition.
ACTIVITY_SLOT = 4 * HOUR

_FEED_WINDOW_SCHEMA = "city_id bigint, feed string, window_start timestamp"


def feed_health_table(warehouse: Warehouse) -> Table:
    """Return the metrics table written by `watch_feed_health`."""
    return warehouse.table(
        "live/feed_health",
        f"{_FEED_WINDOW_SCHEMA}, snapshots bigint, failed bigint, empty bigint, entities bigint,"
        " vehicles bigint, window_date date",
        partition_by="window_date",
    )


def watch_feed_health(
    snapshots: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Count each feed's snapshots, failures, entities and vehicles in 5-minute tumbling windows.

    Per-snapshot summaries are persisted and used to recompute the windows affected by each
    micro-batch. No watermark is needed, so late snapshots are always counted.
    """
    table = feed_health_table(warehouse)
    window_key = ["window_start", "city_id", "feed"]
    summaries_table = warehouse.table(
        "state/snapshot_summaries",
        f"{_FEED_WINDOW_SCHEMA}, snapshot_id bigint, status string, entities int,"
        " vehicle_ids array<string>, window_date date",
        partition_by="window_date",
    )
    window_start = period(unix_seconds("polled_at"), HEALTH_WINDOW) * HEALTH_WINDOW
    summary_columns = {
        "window_start": timestamp_seconds(window_start),
        "window_date": local_date(window_start, warehouse.zone),
        "entities": array_size("pings"),
        "vehicle_ids": snapshot_vehicle_ids(),
    }
    vehicle_count = size(array_distinct(flatten(collect_set("vehicle_ids"))))
    metrics = [
        count("*").alias("snapshots"),
        count_if(col("status") != "ok").alias("failed"),
        count_if(col("entities") == 0).alias("empty"),
        coalesce(F.sum("entities"), lit(0)).alias("entities"),
        vehicle_count.cast("bigint").alias("vehicles"),
    ]

    def upsert_metrics(batch_df: DataFrame, _: int) -> None:
        summaries_df = (
            decode_snapshots(batch_df)
            .withColumns(summary_columns)
            .select(*summaries_table.columns)
        )
        with temporarily_materialized(
            summaries_df.dropDuplicates(["snapshot_id"]), "polled"
        ) as updates_df:
            summaries_table.merge(updates_df, ["snapshot_id"])
            affected_df = summaries_table.read(table.partitions_of(updates_df)).join(
                updates_df, window_key, "left_semi"
            )
            table.merge(
                affected_df.groupBy(*window_key, "window_date").agg(*metrics),
                window_key,
            )

    return for_each_batch(
        snapshots, upsert_metrics, warehouse.checkpoint("feed_health"), interval
    )


def route_activity_table(warehouse: Warehouse) -> Table:
    """Return the metrics table written by `watch_route_activity`."""
    return warehouse.table(
        "live/route_activity",
        "route_id string, window_start timestamp, reports bigint, vehicles bigint, trips bigint,"
        " slot bigint",
        partition_by="slot",
    )


def watch_route_activity(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Count distinct reports, vehicles and trips per route in 15-minute windows (5-minute slide).

    Structured Streaming does not support distinct aggregations, so rows are deduplicated with the
    counted value in the key and then aggregated. This also spreads a busy route's state across all
    tasks. Updated windows are upserted immediately; the watermark evicts state for closed windows.
    """
    pings_df = (
        filter_timely_pings(log)
        .dropna(subset=["route_id", "vehicle_id"])
        .select(
            "route_id", "vehicle_id", "trip_id", timestamp_seconds("epoch").alias("at")
        )
        .withWatermark("at", ALLOWED_LATENESS)
    )

    def build_sliding_window() -> Column:
        return window("at", "15 minutes", "5 minutes")

    reports_df = pings_df.dropDuplicates(["at", "route_id", "vehicle_id"]).select(
        "route_id", build_sliding_window(), lit("reports").alias("counted")
    )
    unpivoted_ids = stack(
        lit(2), lit("vehicles"), "vehicle_id", lit("trips"), "trip_id"
    )
    vehicles_and_trips_df = (
        pings_df.select("route_id", build_sliding_window(), "vehicle_id", "trip_id")
        .select("route_id", "window", unpivoted_ids.alias("counted", "id"))
        .dropna(subset="id")
        .dropDuplicates()
        .drop("id")
    )
    counts_df = (
        reports_df.unionByName(vehicles_and_trips_df)
        .groupBy("route_id", "window")
        .agg(
            *(
                count_if(col("counted") == metric).alias(metric)
                for metric in ("reports", "vehicles", "trips")
            )
        )
    )
    window_start = col("window.start")
    table = route_activity_table(warehouse)
    return for_each_batch(
        counts_df.withColumns(
            {
                "window_start": window_start,
                "slot": period(unix_seconds(window_start), ACTIVITY_SLOT),
            }
        ),
        lambda batch_df, _: table.merge(batch_df, ["window_start", "route_id"]),
        warehouse.checkpoint("route_activity"),
        interval,
    )
