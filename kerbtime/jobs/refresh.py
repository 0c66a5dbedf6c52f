"""Refresh jobs for the positions table and the punctuality mart."""

from collections.abc import Collection
from datetime import date, datetime
from itertools import accumulate

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from kerbtime.functions.clock import LOCAL_ZONE, local_date, valid_epoch
from kerbtime.jobs.position_load import load_window, record_run
from kerbtime.jobs.timetable_load import rebuild_schedule, sync_timetables
from kerbtime.operators.joins import estimate_num_partitions
from kerbtime.plans.punctuality.mart import MART_KEY, RUN_KEY, punctuality
from kerbtime.plans.staging import positions
from kerbtime.plans.staging.schedule import locate_stop_times
from kerbtime.scratch import temporarily_materialized
from kerbtime.session import run_concurrently
from kerbtime.sources.dataset import Dataset
from kerbtime.sources.warehouse import Warehouse

INITIAL_LOAD = "initial"
# Maximum number of affected trip runs to broadcast, to avoid shuffling other pings on those dates.
BROADCAST_RUNS = 250_000


def get_affected_dates(log: DataFrame, zone: str = LOCAL_ZONE) -> list[date | None]:
    """Return the distinct local dates of the raw pings, with None for undated pings.

    Valid epochs span 46,300 days, which bounds the number of rows collected to the driver.
    """
    days = log.select(local_date(valid_epoch("timestamp"), zone)).distinct()
    return [day for (day,) in days.collect()]


def merge_positions(warehouse: Warehouse, log: DataFrame) -> list[date | None]:
    """Upsert raw pings into the positions table and return the affected dates.

    Conflicts are resolved with the staging tiebreakers, so the result is independent of arrival
    order and batching. Other date partitions are neither read nor written.
    """
    staged = positions.stage_positions(log, warehouse.zone)
    merge_key = positions.POSITION_KEY
    tiebreakers = positions.POSITION_TIEBREAKERS
    days = get_affected_dates(log, warehouse.zone)
    warehouse.positions.merge(
        staged, merge_key, tiebreakers, mostly_new=True, partitions=days
    )
    return days


def _read_positions_for_runs(warehouse: Warehouse, runs: DataFrame) -> DataFrame:
    """Read positions for `runs` without a shuffle. Dates over the broadcast limit are read in full."""
    run_counts = sorted(
        runs.groupBy("position_date").count().collect(), key=lambda row: row["count"]
    )
    num_broadcast_days = sum(
        total <= BROADCAST_RUNS
        for total in accumulate(count for _, count in run_counts)
    )
    days = [day for day, _ in run_counts]
    broadcast_runs = broadcast(
        runs.filter(col("position_date").isin(days[:num_broadcast_days]))
    )
    matched = warehouse.positions.read(days[:num_broadcast_days]).join(
        broadcast_runs, list(RUN_KEY), "left_semi"
    )
    return matched.unionByName(warehouse.positions.read(days[num_broadcast_days:]))


def score(
    warehouse: Warehouse,
    days: Collection[date | None] | None = None,
    runs: DataFrame | None = None,
) -> DataFrame:
    """Compute the mart from the stored timetable and positions, optionally for given days or runs."""
    schedule = locate_stop_times(warehouse.stops.read(), warehouse.stop_times.read())
    if runs is None:
        pings = warehouse.positions.read(days)
    else:
        pings = _read_positions_for_runs(warehouse, runs)
        schedule = schedule.join(runs.select("trip_id"), "trip_id", "left_semi")
    day_count = len(warehouse.positions.days() if days is None else days)
    return punctuality(
        pings, schedule, days=day_count, only=runs, tasks=estimate_num_partitions(pings)
    )


def refresh_touched_dates(warehouse: Warehouse, log: DataFrame) -> list[date | None]:
    """Upsert new pings, including late-arriving ones, and rebuild only the affected mart partitions.

    Each date is recomputed from all its positions, which drops arrivals superseded by a closer ping.
    """
    days = merge_positions(warehouse, log)
    if any(days):
        warehouse.mart.replace_partitions(score(warehouse, days), days)
    return days


def refresh_affected_runs(warehouse: Warehouse, log: DataFrame) -> None:
    """Upsert new pings, including late-arriving ones, and recompute only the affected trip runs."""
    merge_positions(warehouse, log)
    position_date = local_date("epoch", warehouse.zone).alias("position_date")
    affected_runs = (
        positions.dated_pings(log).select("trip_id", position_date).dropna().distinct()
    )
    with temporarily_materialized(affected_runs, "runs") as runs:
        days = warehouse.mart.partitions_of(runs)
        warehouse.mart.replace_rows(
            score(warehouse, days, runs), runs, list(RUN_KEY), days
        )


def initialise_warehouse(warehouse: Warehouse, data: Dataset) -> None:
    """Populate a warehouse from an existing raw log and timetable."""
    log = data.position_log()
    run_concurrently(
        warehouse.spark,
        lambda: warehouse.log.write_partition(log, INITIAL_LOAD),
        lambda: warehouse.positions.overwrite(
            positions.stage_positions(log, warehouse.zone)
        ),
        lambda: rebuild_schedule(warehouse, data.stops(), data.stop_times()),
    )
    warehouse.mart.overwrite(score(warehouse))


def daily_refresh(
    warehouse: Warehouse,
    files: DataFrame,
    archives: DataFrame,
    run_time: datetime,
    rescore_history: bool = True,
) -> None:
    """Run the nightly job: load new timetables and the day's files, then update the mart.

    With `rescore_history`, all dates are recomputed against the new timetable and upserted into
    the mart, so no rows are deleted. Otherwise, only the dates that received pings are rebuilt.
    Files and archives from previous runs are not reread.
    """
    if rescore_history:
        run_concurrently(
            warehouse.spark,
            lambda: sync_timetables(warehouse, archives, run_time),
            lambda: merge_positions(warehouse, load_window(warehouse, files, run_time)),
        )
        warehouse.mart.merge(score(warehouse), MART_KEY)
    else:
        sync_timetables(warehouse, archives, run_time)
        refresh_touched_dates(warehouse, load_window(warehouse, files, run_time))
    record_run(warehouse, files, run_time)
