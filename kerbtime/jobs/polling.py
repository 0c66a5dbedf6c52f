"""Convert binary feed snapshots into one landing file per city and poll."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_distinct,
    bool_or,
    col,
    concat_ws,
    flatten,
    lit,
    size,
    struct,
    transform,
    when,
)

from kerbtime.functions import collect_sorted
from kerbtime.functions.pings import SENTINEL_ID
from kerbtime.plans.quality.polling import vehicles_per_snapshot
from kerbtime.scratch import materialize
from kerbtime.sources.files import get_file_parallelism
from kerbtime.sources.folders import read_landing_folder
from kerbtime.sources.landing import POLL_KEY, ping_json, write_polls
from kerbtime.sources.snapshots import decode_snapshots
from kerbtime.sources.warehouse import Warehouse

# Placeholder timestamp and position of the sentinel record written for a failed poll.
SENTINEL_EPOCH = 1_886_017_556
SENTINEL_POSITION = {
    "latitude": 3.206444,
    "longitude": 101.58082,
    "bearing": 274.0,
    "speed": 13.0,
}


def _sentinel_record() -> Column:
    def build_struct(name: str, **fields) -> Column:
        return struct(
            *(lit(value).alias(field) for field, value in fields.items())
        ).alias(name)

    return struct(
        lit(SENTINEL_EPOCH).alias("timestamp"),
        build_struct("trip", tripId=SENTINEL_ID, routeId=SENTINEL_ID),
        build_struct("position", **SENTINEL_POSITION),
        build_struct("vehicle", id=SENTINEL_ID, licensePlate=SENTINEL_ID),
    )


def build_poll_contents(snapshots: DataFrame) -> DataFrame:
    """Return one row per poll with its `snapshots` count, `failed` flag and file `content`.

    The content is the JSON lines from all of the poll's feeds, or only the sentinel record if any
    snapshot is missing or corrupt. Repeated snapshots are deduplicated.
    """
    feed = struct("snapshot_id", transform("pings", ping_json).alias("lines"))
    feeds = array_distinct(collect_sorted(col("feed"), "snapshot_id"))
    failed = bool_or(col("status") != "ok")
    lines = when(failed, array(ping_json(_sentinel_record()))).otherwise(
        flatten(feeds["lines"])
    )
    return (
        decode_snapshots(snapshots)
        .select(*POLL_KEY, "snapshot_id", "status", feed.alias("feed"))
        .repartition(get_file_parallelism(snapshots.sparkSession), *POLL_KEY)
        .groupBy(*POLL_KEY)
        .agg(
            size(feeds).cast("bigint").alias("snapshots"),
            failed.alias("failed"),
            concat_ws("\n", lines, lit("")).alias("content"),
        )
    )


def land_polls(snapshots: DataFrame, landing_dir: str) -> int:
    """Write one file per poll, overwriting any existing one, and return the number written."""
    return write_polls(build_poll_contents(snapshots), landing_dir).count()


def land_new_polls(snapshots: DataFrame, landing_dir: str) -> int:
    """Write only the polls whose landing file is missing or older than a snapshot's `saved_at`."""
    landed = read_landing_folder(snapshots.sparkSession, landing_dir).select(
        *POLL_KEY, "modified_at"
    )
    pending = (
        snapshots.select(*POLL_KEY, "saved_at")
        .join(landed, list(POLL_KEY), "left")
        .filter("modified_at IS NULL OR modified_at < saved_at")
    )
    pending_keys = materialize(pending.select(*POLL_KEY), "polls")
    return land_polls(
        snapshots.join(pending_keys, list(POLL_KEY), "left_semi"), landing_dir
    )


def validate_snapshots(warehouse: Warehouse, snapshots: DataFrame) -> DataFrame:
    """Count vehicles per snapshot and quarantine missing or corrupt snapshots."""
    counts = materialize(
        vehicles_per_snapshot(decode_snapshots(snapshots)), "snapshot_counts"
    )
    failed = counts.filter(col("status") != "ok").select("snapshot_id", "status")
    warehouse.bad_snapshots.merge(
        snapshots.join(failed, "snapshot_id"), ["snapshot_id"]
    )
    return counts
