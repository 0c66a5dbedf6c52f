"""Load landing files into the raw log."""

from collections.abc import Callable
from datetime import UTC, datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    count,
    count_if,
    explode,
    lit,
    struct,
    unix_micros,
    when,
)

from kerbtime.functions.clock import DAY, HOUR, MICROS
from kerbtime.functions.pings import LOAD_WINDOW_SECONDS
from kerbtime.plans.quality.pings import classify_pings, source_freshness
from kerbtime.plans.staging.positions import dated_pings
from kerbtime.session import cached, run_concurrently
from kerbtime.sources import landing
from kerbtime.sources.tables import Table
from kerbtime.sources.warehouse import Warehouse

RUN_HOUR_UTC = 20


def load_id(run_time: datetime) -> str:
    """Return the ID of the load at `run_time`, used as its log partition name."""
    return f"{run_time.astimezone(UTC):%Y%m%dT%H%M%SZ}"


def append_files(
    warehouse: Warehouse,
    files: DataFrame,
    partition: str,
    loaded_at: Column,
    non_finite: bool = False,
) -> DataFrame:
    """Append pings from the poll files to a load's log `partition`, and return the full partition.

    Lines rejected by `parse_lines` are quarantined. Rerunning a load replaces only the rows from
    the reprocessed files. Nothing is written if there are no input files.
    """
    files = landing.filter_poll_files(files)
    object_names = files.select("object_name")

    def write_rows(table: Table, df: DataFrame) -> None:
        table.recover()
        if table.read([partition]).inputFiles():
            with_load_id = df.withColumn("load_id", lit(partition))
            table.replace_rows(with_load_id, object_names, ["object_name"], [partition])
        else:
            table.write_partition(df, partition)

    warehouse.log.recover()
    if not object_names.isEmpty():
        lines = landing.split_lines(files).select(
            "object_name", "line_no", "line", loaded_at.alias("loaded_at")
        )
        with cached(
            landing.parse_lines(lines, warehouse.ping_fields, non_finite)
        ) as parsed:
            run_concurrently(
                warehouse.spark,
                lambda: write_rows(warehouse.log, landing.filter_valid_lines(parsed)),
                lambda: write_rows(warehouse.bad_lines, landing.bad_lines(parsed)),
            )
    return warehouse.log.read([partition])


def load_window(
    warehouse: Warehouse, files: DataFrame, run_time: datetime
) -> DataFrame:
    """Run the daily load, appending files modified in the lookback window before `run_time`."""
    window_files = files.filter(landing.in_load_window(run_time))
    return append_files(warehouse, window_files, load_id(run_time), lit(run_time))


def get_next_run_times(df: DataFrame, *timestamps: Column) -> list[datetime]:
    """Return the first daily run time at or after each timestamp, deduplicated and oldest first."""
    offsets = (
        unix_micros(timestamp) / MICROS - RUN_HOUR_UTC * HOUR
        for timestamp in timestamps
    )
    days = df.select(explode(array(*(ceil(offset / DAY) for offset in offsets))))
    first_run = datetime(1970, 1, 1, RUN_HOUR_UTC, tzinfo=UTC)
    return sorted(
        first_run + timedelta(days=day) for (day,) in days.distinct().collect()
    )


def _get_due_run_times(files: DataFrame) -> list[datetime]:
    """Return the daily run times whose load windows contain at least one file."""
    earliest = col("modified_at") + timedelta(microseconds=1)
    return get_next_run_times(
        files, earliest, earliest + timedelta(seconds=LOAD_WINDOW_SECONDS - DAY)
    )


def record_run(warehouse: Warehouse, files: DataFrame, run_time: datetime) -> None:
    """Record a completed daily run in the load ledger, with its file and row counts."""
    partition = load_id(run_time)

    def count_loaded_rows(table: Table) -> Column:
        return table.read([partition]).agg(count("*")).scalar()

    ledger_entry = landing.filter_poll_files(
        files.filter(landing.in_load_window(run_time))
    ).agg(
        lit(run_time).alias("run_time"),
        count("*").alias("files"),
        count_if(landing.in_load_window(run_time - timedelta(days=1))).alias(
            "overlap_files"
        ),
        count_if(col("polled_at") < lit(landing.window_start(run_time))).alias(
            "late_files"
        ),
        count_loaded_rows(warehouse.log).alias("pings"),
        count_loaded_rows(warehouse.bad_lines).alias("bad_lines"),
    )
    warehouse.load_ledger.write_partition(ledger_entry, partition)


def backfill(
    warehouse: Warehouse,
    files: DataFrame,
    until: datetime | None = None,
    after_load: Callable[[DataFrame], object] | None = None,
) -> DataFrame:
    """Run every daily load up to `until` that is missing from the ledger, and return the ledger.

    A run is recorded only after its pings are written and the `after_load` callback has finished,
    so an interrupted run is retried and overwrites its partial output.
    """
    completed_loads = warehouse.load_ledger.partitions_of(warehouse.load_ledger.read())
    for run_time in _get_due_run_times(landing.filter_poll_files(files)):
        if load_id(run_time) in completed_loads or (
            until is not None and run_time > until
        ):
            continue
        appended = load_window(warehouse, files, run_time)
        if after_load:
            after_load(appended)
        record_run(warehouse, files, run_time)
    return warehouse.load_ledger.read().drop("load_id")


def check_log_freshness(
    warehouse: Warehouse, as_of: datetime | None = None
) -> DataFrame:
    """Return the `source_freshness` of the raw log at `as_of`, which defaults to now."""
    return source_freshness(
        dated_pings(warehouse.log.read()), [as_of or datetime.now(UTC)]
    )


def build_log_report(warehouse: Warehouse, run_time: datetime) -> DataFrame:
    """Build a one-row log summary after a run: row counts, added-field coverage and freshness."""
    fields = warehouse.ping_fields
    occupancy = col("occupancyStatus") if "occupancyStatus" in fields else lit(None)
    odometer = (
        col("position.odometer") if "odometer" in fields["position"] else lit(None)
    )
    counts = warehouse.log.read().agg(
        lit(run_time).alias("run_time"),
        count_if(col("load_id") == load_id(run_time)).alias("appended"),
        count("*").alias("log_rows"),
        count(occupancy).alias("with_occupancy"),
        count(odometer).alias("with_odometer"),
    )
    freshness = (
        check_log_freshness(warehouse, run_time)
        .drop("as_of")
        .select(struct("*"))
        .scalar()
    )
    return counts.withColumn("freshness", freshness).select(
        *counts.columns, "freshness.*"
    )


def split_log(warehouse: Warehouse, log: DataFrame, stop_times: DataFrame) -> DataFrame:
    """Split a raw log into clean and quarantined rows by `verdict`, and return all written rows.

    Both `checked_pings/table=clean` and `checked_pings/table=quarantine` are written in one pass.
    """
    pings = dated_pings(log.withColumn("row", struct("*")))
    target_table = (
        when(col("verdict") == "ok", "clean").otherwise("quarantine").alias("table")
    )
    classified = classify_pings(pings, stop_times).select(
        "row.*", "verdict", target_table
    )
    output_path = f"{warehouse.root}/checked_pings"
    classified.write.mode("overwrite").option(
        "partitionOverwriteMode", "static"
    ).parquet(output_path, partitionBy="table")
    return warehouse.spark.read.schema(classified.schema).parquet(output_path)
