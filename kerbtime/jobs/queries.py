"""Entry points that run the batch jobs against a directory of input tables.

Each query creates a warehouse in the shared scratch directory and returns the data written to it.
"""

from collections.abc import Sequence
from datetime import datetime, timedelta
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, octet_length, sha2

from kerbtime import defaults
from kerbtime.jobs import compaction, polling, position_load, refresh
from kerbtime.jobs import timetable_load as timetables
from kerbtime.plans.punctuality.mart import MART_KEY, punctuality
from kerbtime.plans.quality.pings import count_verdicts
from kerbtime.plans.staging import positions
from kerbtime.plans.timetables import routes
from kerbtime.plans.views import Views
from kerbtime.scratch import materialize, new_folder
from kerbtime.sources.folders import read_landing_folder
from kerbtime.sources.landing import read_polls
from kerbtime.sources.schemas import LATER_PING_FIELDS
from kerbtime.sources.warehouse import Warehouse


def poll_and_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode all snapshots, land one file per poll, and read the pings back."""
    landing_dir = new_folder(spark, "landing")
    polling.land_polls(Views(spark, data_dir).feed_snapshots(), landing_dir)
    return positions.flatten_positions(
        read_polls(read_landing_folder(spark, landing_dir))
    )


def vehicles_per_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the vehicles in every snapshot and quarantine the failed responses."""
    snapshots = Views(spark, data_dir).feed_snapshots()
    return polling.validate_snapshots(Warehouse.scratch(spark), snapshots)


def daily_position_load(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Append one day's landed files to the raw log."""
    files = Views(spark, data_dir).landed_files()
    appended = position_load.load_window(Warehouse.scratch(spark), files, run_time)
    return positions.flatten_positions(appended).select(
        *positions.FLAT_COLUMN_NAMES.values(), "loaded_at"
    )


def backfill_missed_loads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all daily loads and return the load ledger."""
    return position_load.backfill(
        Warehouse.scratch(spark), Views(spark, data_dir).landed_files()
    )


def append_new_fields(
    spark: SparkSession, data_dir: str, schema_changed_at: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Load files into a single log across a schema change that adds two fields to the feeds."""
    files = Views(spark, data_dir).landed_files()
    modified_at = col("modified_at")
    warehouse = Warehouse.scratch(spark)
    evolved_warehouse = warehouse.with_ping_fields(LATER_PING_FIELDS)
    position_load.append_files(
        warehouse, files.filter(modified_at < lit(schema_changed_at)), "1", modified_at
    )
    position_load.append_files(
        evolved_warehouse,
        files.filter(modified_at >= lit(schema_changed_at)),
        "2",
        modified_at,
    )
    log = evolved_warehouse.log.read().withColumn("odometer", col("position.odometer"))
    return positions.flatten_positions(log).select(
        col("load_id").cast("int").alias("load_no"),
        "epoch",
        "trip_id",
        "vehicle_id",
        "latitude",
        "longitude",
        "odometer",
        col("occupancyStatus").alias("occupancy_status"),
    )


def nightly_log_upkeep(
    spark: SparkSession,
    data_dir: str,
    run_times: Sequence[datetime] = defaults.MAINTENANCE_RUN_TIMES,
    schema_changed_at: datetime = defaults.MAINTENANCE_RUN_TIMES[1],
) -> DataFrame:
    """Report log size and freshness after each nightly load, one of which evolves the schema."""
    data = Views(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    warehouse.log.write_partition(data.position_log(), refresh.INITIAL_LOAD)
    files, reports = data.landed_files(), []
    for run_time in run_times:
        warehouse = Warehouse(spark, warehouse.root)
        if run_time == schema_changed_at:
            warehouse = warehouse.with_ping_fields(LATER_PING_FIELDS)
        position_load.load_window(warehouse, files, run_time)
        reports.append(
            materialize(position_load.build_log_report(warehouse, run_time), "report")
        )
    return reduce(DataFrame.unionByName, reports)


def compact_landed_files(
    spark: SparkSession, data_dir: str, first_run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Compact the poll files into daily bundles in two runs, then checksum each restored file."""
    files = Views(spark, data_dir).landed_files()
    warehouse = Warehouse.scratch(spark)
    in_first_batch = col("modified_at") < lit(first_run_time)
    for batch_filter in (in_first_batch, ~in_first_batch):
        compaction.compact_files(warehouse, files.filter(batch_filter))
    return compaction.restore_files(warehouse).select(
        "object_name",
        "city_id",
        "poll_date",
        "polled_at",
        "modified_at",
        octet_length("content").cast("bigint").alias("bytes"),
        sha2("content", 256).alias("digest"),
    )


def quarantine_pings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the raw log into clean and quarantined pings, and count each verdict per load."""
    data = Views(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    classified_pings = position_load.split_log(
        warehouse, data.position_log(), data.stop_times()
    )
    return count_verdicts(positions.flatten_positions(classified_pings))


def timetable_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all timetable archives, keep dated copies, and summarise the loaded tables."""
    warehouse = Warehouse.scratch(spark)
    timetables.load_timetables(warehouse, Views(spark, data_dir).timetable_archives())
    return timetables.summarise_loaded_tables(warehouse)


def read_timetable(
    spark: SparkSession, data_dir: str, member: str = "trips"
) -> DataFrame:
    """Load all timetable archives and read the main feed's `member` table with inferred types."""
    warehouse = Warehouse.scratch(spark)
    timetables.load_timetables(warehouse, Views(spark, data_dir).timetable_archives())
    return timetables.read_timetable(warehouse, member)


def nightly_timetable_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the timetable archives in nightly batches and report table stats after each run."""
    archives = Views(spark, data_dir).timetable_archives()
    warehouse = Warehouse.scratch(spark)
    reports = []
    for run_time in position_load.get_next_run_times(archives, col("fetched_at")) or [
        defaults.RUN_TIME
    ]:
        timetables.sync_timetables(warehouse, archives, run_time)
        report = timetables.build_sync_report(
            warehouse, since=run_time - timedelta(days=1)
        )
        reports.append(
            materialize(report.select(lit(run_time).alias("run_time"), "*"), "report")
        )
    return reduce(DataFrame.unionByName, reports)


def route_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all timetable archives and summarise each published route from the stored tables."""
    warehouse = Warehouse.scratch(spark)
    timetables.load_timetables(warehouse, Views(spark, data_dir).timetable_archives())
    return routes.route_directory(
        timetables.read_member(warehouse, "routes"),
        timetables.read_member(warehouse, "agency", "agency_name"),
        timetables.read_member(warehouse, "trips", "route_id", "trip_id"),
        timetables.read_member(
            warehouse, "stop_times", "trip_id", "stop_id", "arrival_time"
        ),
    )


def build_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """Combine the timetables of all feeds and write the schedule with stop locations."""
    data = Views(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    timetables.rebuild_schedule(warehouse, data.stops(), data.stop_times())
    return warehouse.schedule.read()


def schedule_from_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the schedule with stop locations from the latest readable archives."""
    warehouse = Warehouse.scratch(spark)
    timetables.sync_timetables(warehouse, Views(spark, data_dir).timetable_archives())
    return warehouse.schedule.read()


def stage_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the raw log into the typed, localised and deduplicated positions table."""
    warehouse = Warehouse.scratch(spark)
    refresh.merge_positions(warehouse, Views(spark, data_dir).position_log())
    return warehouse.positions.read()


def upsert_positions(
    spark: SparkSession,
    data_dir: str,
    cutoffs: Sequence[datetime] = defaults.POSITION_BATCH_CUTOFFS,
) -> DataFrame:
    """Upsert the log into the positions table in batches; later batches overwrite matching rows."""
    log = Views(spark, data_dir).position_log()
    table = Warehouse.scratch(spark).positions.with_columns("batch_no int")
    batch_no_expr = sum(
        ((col("loaded_at") >= lit(cutoff)).cast("int") for cutoff in cutoffs), lit(1)
    )
    for batch_no in range(1, len(cutoffs) + 2):
        batch = log.filter(batch_no_expr == batch_no)
        staged = positions.stage_positions(batch).withColumn("batch_no", lit(batch_no))
        table.merge(staged, positions.POSITION_KEY)
    return table.read()


def punctuality_mart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and write the mart of scheduled vs. actual arrivals from the raw log and timetables."""
    mart = Warehouse.scratch(spark).mart
    mart.overwrite(Views(spark, data_dir).mart())
    return mart.read()


def merge_mart_runs(
    spark: SparkSession,
    data_dir: str,
    first_run_time: datetime = defaults.FIRST_MART_RUN,
) -> DataFrame:
    """Upsert two successive job runs into the mart and flag rows produced only by the first."""
    data = Views(spark, data_dir)
    mart = Warehouse.scratch(spark).mart.with_columns("run_no int")
    log = data.position_log()
    for run_no, log_snapshot in enumerate(
        [log.filter(col("loaded_at") < lit(first_run_time)), log], 1
    ):
        updates = punctuality(positions.dedupe_positions(log_snapshot), data.schedule())
        mart.merge(updates.withColumn("run_no", lit(run_no)), MART_KEY)
    return mart.read().withColumn("superseded", col("run_no") == 1).drop("run_no")


def refresh_touched_dates(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Load one day's files and rebuild only the mart's date partitions that received pings."""
    data = Views(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh.initialise_warehouse(warehouse, data)
    appended = position_load.load_window(warehouse, data.landed_files(), run_time)
    days = [day for day in refresh.refresh_touched_dates(warehouse, appended) if day]
    return warehouse.mart.read().withColumn("rebuilt", col("position_date").isin(days))


def daily_refresh(
    spark: SparkSession, data_dir: str, run_time: datetime = defaults.RUN_TIME
) -> DataFrame:
    """Initialise a warehouse from the input tables, run the nightly job, and return the mart."""
    data = Views(spark, data_dir)
    warehouse = Warehouse.scratch(spark)
    refresh.initialise_warehouse(warehouse, data)
    refresh.daily_refresh(
        warehouse, data.landed_files(), data.timetable_archives(), run_time
    )
    return warehouse.mart.read()
