"""Streaming ingestion of pings into the raw log, the positions table and the mart."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    current_timestamp,
    lit,
    struct,
    unix_seconds,
)
from pyspark.sql.streaming import StreamingQuery

from kerbtime.functions.clock import valid_epoch, to_wall_date
from kerbtime.functions.pings import LOAD_WINDOW_SECONDS, timestamp_rejection_reason
from kerbtime.jobs.polling import build_poll_contents
from kerbtime.jobs.position_load import append_files
from kerbtime.jobs.refresh import refresh_affected_runs
from kerbtime.plans.staging import positions
from kerbtime.scratch import temporarily_materialized
from kerbtime.sources import schemas
from kerbtime.sources.files import FileStore
from kerbtime.sources.folders import read_landing_folder
from kerbtime.sources.landing import POLL_KEY, decode_utf8, split_lines, write_polls
from kerbtime.sources.tables import Table
from kerbtime.sources.warehouse import Warehouse
from kerbtime.streaming.sinks import append_stream, for_each_batch

# A timely ping is less than this old at load time. Provided the log arrives in load order,
# using this as the watermark delay never drops a timely ping.
ALLOWED_LATENESS = f"{LOAD_WINDOW_SECONDS} seconds"


def filter_timely_pings(log: DataFrame) -> DataFrame:
    """Return flattened pings timestamped within their load window, excluding marker rows."""
    return positions.dated_pings(log).filter(timestamp_rejection_reason().isNull())


def load_landed_files(
    files: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Append each newly landed poll file to the raw log exactly once and quarantine bad lines."""

    def load_batch(batch_df: DataFrame, batch_id: int) -> None:
        append_files(warehouse, batch_df, f"stream-{batch_id}", col("modified_at"))

    return for_each_batch(
        files, load_batch, warehouse.checkpoint("landed_files"), interval
    )


def landed_polls_table(warehouse: Warehouse) -> Table:
    """Return the ledger of polls processed by `land_and_load_polls`."""
    return warehouse.table(
        "raw/landed_polls",
        "city_id bigint, polled_at timestamp, snapshots bigint, failed boolean, object_name string,"
        " batch bigint, day date",
        partition_by="day",
    )


def land_and_load_polls(
    snapshots: DataFrame,
    warehouse: Warehouse,
    landing: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Write each new poll to the landing zone and append it to the raw log exactly once.

    All snapshots of a poll must arrive in the same batch. Redelivered polls are skipped before
    decoding. Retries are idempotent: a batch yields the same files and overwrites its own log rows.
    """
    ledger = landed_polls_table(warehouse)
    file_store = FileStore(warehouse.spark, landing)
    poll_date = to_wall_date(unix_seconds("polled_at")).alias("day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ledger.recover()
        processed_df = ledger.read(ledger.partitions_of(batch_df.select(poll_date)))
        new_snapshots_df = batch_df.join(
            processed_df.filter(col("batch") < batch_id), list(POLL_KEY), "left_anti"
        )
        with temporarily_materialized(
            write_polls(build_poll_contents(new_snapshots_df), landing), "polls"
        ) as landed_df:
            files_df = landed_df.withColumn(
                "content", decode_utf8(file_store.content("object_name"))
            )
            load_id = f"polls-{batch_id}"
            append_files(
                warehouse, files_df, load_id, current_timestamp(), non_finite=True
            )
            batch_column = lit(batch_id).cast("bigint").alias("batch")
            ledger.merge(landed_df.select("*", batch_column, poll_date), POLL_KEY)

    return for_each_batch(
        snapshots, process_batch, warehouse.checkpoint("polls"), interval
    )


def build_landing_report(warehouse: Warehouse, landing: str) -> DataFrame:
    """Report each processed poll's file line count (`landed`) and raw log row count (`logged`)."""
    lines_df = split_lines(read_landing_folder(warehouse.spark, landing))
    line_counts_df = lines_df.groupBy("object_name").agg(count("*").alias("landed"))
    log_stats_df = (
        warehouse.log.read()
        .groupBy("object_name")
        .agg(
            count("*").alias("logged"),
            F.max(valid_epoch("timestamp")).alias("newest_epoch"),
        )
    )
    return (
        landed_polls_table(warehouse)
        .read()
        .join(line_counts_df, "object_name", "left")
        .join(log_stats_df, "object_name", "left")
        .fillna({"landed": 0, "logged": 0})
        .drop("object_name", "batch", "day")
    )


def unique_pings_table(warehouse: Warehouse) -> Table:
    """Return the table of deduplicated pings written by `dedupe_pings`."""
    schema = schemas.to_ddl(schemas.POSITION_FIELDS)
    return warehouse.table("live/unique_pings", schema, partition_by="position_date")


def untimely_pings_table(warehouse: Warehouse) -> Table:
    """Return the `dedupe_pings` quarantine table for markers and undated, future or late pings."""
    return warehouse.table(
        "quarantine/untimely_pings", f"{schemas.POSITION_LOG_SCHEMA}, reason string"
    )


def dedupe_pings(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> list[StreamingQuery]:
    """Deduplicate timely pings by timestamp and trip, evicting state as the watermark advances."""
    deduplicated_df = (
        positions.round_pings(filter_timely_pings(log))
        .withWatermark("position_timestamp", ALLOWED_LATENESS)
        .dropDuplicates(list(positions.POSITION_KEY))
    )
    staged_df = positions.to_storage_schema(
        positions.localise(deduplicated_df, warehouse.zone)
    )
    rejected_df = (
        positions.dated_pings(log.withColumn("row", struct("*")))
        .select("row.*", timestamp_rejection_reason().alias("reason"))
        .dropna(subset="reason")
    )
    return [
        append_stream(
            unique_pings_table(warehouse),
            staged_df,
            warehouse.checkpoint("unique"),
            interval,
        ),
        append_stream(
            untimely_pings_table(warehouse),
            rejected_df,
            warehouse.checkpoint("untimely"),
            interval,
        ),
    ]


def refresh_mart(
    log: DataFrame, warehouse: Warehouse, interval: str | None = None
) -> StreamingQuery:
    """Incrementally update positions and the mart to match a full refresh on the stored timetable.

    State lives in the tables, so there is no watermark and late pings are never dropped. Each
    micro-batch recomputes only the affected runs.
    """
    return for_each_batch(
        log,
        lambda batch_df, _: refresh_affected_runs(warehouse, batch_df),
        warehouse.checkpoint("mart"),
        interval,
    )
