"""Load downloaded archives into the timetable and schedule tables."""

import logging
from collections.abc import Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    col,
    concat_ws,
    count,
    count_if,
    desc,
    explode,
    lit,
    regexp_replace,
    row_number,
    sort_array,
    struct,
    when,
)

from kerbtime.plans.staging import schedule
from kerbtime.plans.timetables import members
from kerbtime.scratch import materialize_with_metric
from kerbtime.session import run_concurrently
from kerbtime.sources.dataset import MAIN_FEED
from kerbtime.sources.files import FileStore, get_file_parallelism, safe_name
from kerbtime.sources.member_files import (
    ORIGIN_FIELDS,
    resolve_column_types,
    extract_members,
    store_members,
)
from kerbtime.sources.schemas import MEMBER_FIELDS, to_ddl
from kerbtime.sources.tables import create_empty_df
from kerbtime.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

_MEMBER_KEY = ("archive_id", "member")
_PUBLISHER_MEMBER_KEY = (*members.PUBLISHER, "member")


def _table_name() -> Column:
    suffix = when(col("feed") != MAIN_FEED, col("feed"))
    return concat_ws("_", regexp_replace("member", r"\.txt\z", ""), suffix)


def _is_latest() -> Column:
    newest_first = (desc(name) for name in members.DOWNLOAD_ORDER)
    return (
        row_number().over(
            Window.partitionBy(*_PUBLISHER_MEMBER_KEY).orderBy(*newest_first)
        )
        == 1
    )


def _filter_unprocessed_archives(
    warehouse: Warehouse, archives: DataFrame
) -> DataFrame:
    """Return archives that are neither in the download ledger nor quarantined at archive level."""
    unreadable_ids = (
        warehouse.bad_archives.read()
        .filter(col("member").isNull())
        .select("archive_id")
    )
    processed_ids = (
        warehouse.timetable_downloads.read().select("archive_id").union(unreadable_ids)
    )
    return archives.join(processed_ids, "archive_id", "left_anti")


def load_timetables(warehouse: Warehouse, archives: DataFrame) -> None:
    """Save a dated copy of every member and overwrite each publisher's tables with the latest data.

    There is one table per member and feed. Unreadable archives are quarantined. The previous
    download stays current if an archive is unreadable, lacks the member, or is older than the one
    already loaded. Archives processed by a completed run are skipped, so `archives` may hold one
    day's downloads or the full history. Members of the same archive are parsed in separate tasks.
    """
    spark = warehouse.spark
    ledger = warehouse.timetable_downloads
    copy_store = FileStore(spark, warehouse.timetable_copies)
    extracted, failure_count = materialize_with_metric(
        extract_members(_filter_unprocessed_archives(warehouse, archives), copy_store),
        "members",
        count("problem"),
    )
    new_members = (
        extracted.filter(col("problem").isNull())
        .withColumns({"table_name": _table_name(), "is_new": lit(True)})
        .unionByName(ledger.read().drop("empty_fields"), allowMissingColumns=True)
        .withColumn("is_latest", _is_latest())
        .filter("is_new")
        .repartition(get_file_parallelism(spark), *_MEMBER_KEY)
    )
    if failure_count:
        failures = extracted.dropna(subset="problem").drop("header", "copy")
        warehouse.bad_archives.merge(failures, _MEMBER_KEY)
        logger.warning(
            "%d archives or members failed; see %s",
            failure_count,
            warehouse.bad_archives.path,
        )
    stored_members = store_members(
        new_members, copy_store, FileStore(spark, warehouse.timetable)
    )
    # Commit to the ledger last, writing all of an archive's members to the same file.
    ledger.append(stored_members.select(*ledger.columns).repartition("archive_id"))


def _scan_tables(
    warehouse: Warehouse, predicate: Column, types: Mapping[str, str]
) -> DataFrame:
    """Read the tables whose ledger rows match `predicate`, at most one per member and feed."""
    table_names = (
        warehouse.timetable_downloads.read()
        .filter(predicate)
        .select("table_name")
        .distinct()
    )
    paths = [
        f"{warehouse.timetable}/{safe_name(name)}" for (name,) in table_names.collect()
    ]
    spark = warehouse.spark
    schema = to_ddl({**types, **ORIGIN_FIELDS})
    return (
        spark.read.schema(schema).parquet(*paths)
        if paths
        else create_empty_df(spark, schema)
    )


def read_member(warehouse: Warehouse, member: str, *columns: str) -> DataFrame:
    """Read a member's `columns` (default: its declared columns), plus `agency_id` and `feed`."""
    declared_types = MEMBER_FIELDS.get(member, {})
    types = {
        name: declared_types.get(name, "string") for name in columns or declared_types
    }
    records = _scan_tables(warehouse, col("member") == f"{member}.txt", types)
    publisher_cols = (col(f"_{name}").alias(name) for name in members.PUBLISHER)
    return records.select(*publisher_cols, *types)


def read_timetable(
    warehouse: Warehouse, member: str, feed: str = MAIN_FEED
) -> DataFrame:
    """Read all columns of a loaded table, such as 'trips', inferring any undeclared types."""
    predicate = (col("member") == f"{member}.txt") & (col("feed") == feed)
    latest_downloads = members.latest_downloads(
        warehouse.timetable_downloads.read().filter(predicate)
    )
    header = sorted(
        name
        for (name,) in latest_downloads.select(explode("header")).distinct().collect()
    )
    stored_types = resolve_column_types(member, header)
    records = _scan_tables(warehouse, predicate, stored_types).select(
        struct("*").alias("record")
    )
    columns = {name: col("record")[name] for name in stored_types}
    raw_records = records.select(
        lit(member).alias("member"),
        lit(list(stored_types)).cast("array<string>").alias("header"),
        array(*(column.cast("string") for column in columns.values())).alias("fields"),
    )
    inferred_types = (
        members.infer_member_types(raw_records)
        .select("column_name", "data_type")
        .collect()
    )
    types = stored_types | dict(inferred_types) | MEMBER_FIELDS.get(member, {})
    return records.select(
        *(columns[name].cast(dtype).alias(name) for name, dtype in types.items())
    )


def _get_current_loads(warehouse: Warehouse) -> DataFrame:
    """Return the latest ledger row per publisher and member, with `record_count` and `copies_kept`."""
    records_by_member = _scan_tables(warehouse, lit(True), {}).groupBy(
        *(col(f"_{name}").alias(name) for name in _MEMBER_KEY)
    )
    copy_count = count("*").over(Window.partitionBy(*_PUBLISHER_MEMBER_KEY))
    return (
        warehouse.timetable_downloads.read()
        .withColumns({"is_latest": _is_latest(), "copies_kept": copy_count})
        .filter("is_latest")
        .join(
            records_by_member.agg(count("*").alias("record_count")),
            list(_MEMBER_KEY),
            "left",
        )
        .fillna({"record_count": 0})
    )


def summarise_loaded_tables(warehouse: Warehouse) -> DataFrame:
    """Summarise each agency's tables: source archive, columns, record count and empty fields."""
    return _get_current_loads(warehouse).select(
        "agency_id",
        "table_name",
        "archive_id",
        array_join(sort_array("header"), ",").alias("header"),
        "record_count",
        "empty_fields",
        "copies_kept",
    )


def rebuild_schedule(
    warehouse: Warehouse, stops: DataFrame, stop_times: DataFrame
) -> None:
    """Rebuild the combined stops and stop times, the schedule and each trip's last stop."""

    def write_schedule_and_last_stops() -> None:
        warehouse.schedule.overwrite(schedule.build_schedule(stops, stop_times))
        trips = warehouse.schedule.read().select(*warehouse.last_stops.columns)
        warehouse.last_stops.overwrite(trips.dropna(subset="trip_id").distinct())

    run_concurrently(
        warehouse.spark,
        write_schedule_and_last_stops,
        lambda: warehouse.stops.overwrite(schedule.stage_stops(stops)),
        lambda: warehouse.stop_times.overwrite(schedule.stage_stop_times(stop_times)),
    )


def sync_timetables(
    warehouse: Warehouse, archives: DataFrame, run_time: datetime | None = None
) -> None:
    """Load the new archives fetched by `run_time`, and rebuild the schedule from the tables."""
    eligible_archives = (
        archives.filter(col("fetched_at") <= lit(run_time)) if run_time else archives
    )
    load_timetables(warehouse, eligible_archives)
    rebuild_schedule(
        warehouse, read_member(warehouse, "stops"), read_member(warehouse, "stop_times")
    )


def build_sync_report(warehouse: Warehouse, since: datetime) -> DataFrame:
    """Report each table's current state and the changes from archives fetched after `since`."""
    is_recent = col("fetched_at") > lit(since)
    unreadable_archives = warehouse.bad_archives.read().filter(
        is_recent & col("member").isNull()
    )
    return (
        _get_current_loads(warehouse)
        .groupBy("table_name")
        .agg(
            count("*").alias("agencies"),
            count_if(is_recent).alias("replaced"),
            F.sum("record_count").alias("records"),
            F.sum("copies_kept").alias("copies"),
        )
        .withColumn("unreadable", unreadable_archives.agg(count("*")).scalar())
        .withColumn("schedule_rows", warehouse.schedule.read().agg(count("*")).scalar())
    )
