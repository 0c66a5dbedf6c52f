"""Lossless compaction of small poll files into one bundle per city and day."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import concat_ws, unix_seconds

from kerbtime.functions.clock import local_date
from kerbtime.sources.landing import filter_poll_files
from kerbtime.sources.warehouse import Warehouse


def compact_files(warehouse: Warehouse, files: DataFrame) -> None:
    """Upsert poll files into their bundles, content unchanged. Unaffected bundles are not read."""
    poll_date = local_date(unix_seconds("polled_at"), warehouse.zone)
    bundled = filter_poll_files(files).withColumns(
        {"poll_date": poll_date, "bundle": concat_ws("_", "city_id", poll_date)}
    )
    warehouse.poll_bundles.merge(bundled, ["object_name"])


def restore_files(warehouse: Warehouse) -> DataFrame:
    """Read the compacted files with their `poll_date`. Any load can use them as landing files."""
    return warehouse.poll_bundles.read().drop("bundle")
