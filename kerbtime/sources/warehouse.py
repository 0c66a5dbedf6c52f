"""Definitions of the tables that the jobs maintain under one root directory."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import replace
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from kerbtime.filesystem import Folder
from kerbtime.functions.clock import LOCAL_ZONE
from kerbtime.functions.pings import position_block
from kerbtime.scratch import new_folder
from kerbtime.sources import schemas
from kerbtime.sources.files import safe_name
from kerbtime.sources.schemas import PING_FIELDS, Fields, to_ddl
from kerbtime.sources.tables import Table

_DOWNLOAD_SCHEMA = "archive_id bigint, agency_id bigint, feed string, fetched_at timestamp, member string"
# Timestamps and coordinates change little between pings, so they are delta encoded. This requires
# Parquet v2, as does dictionary encoding for decimals such as bearings and speeds.
_TRACK_ENCODING = {"parquet.writer.version": "v2"} | {
    f"parquet.enable.dictionary#{name}": "false"
    for name in ("actual_arrival_time", "latitude", "longitude")
}


def _encode_field_file_names(
    fields: Fields, parent_path: tuple[str, ...] = ()
) -> Iterator[str]:
    """Encode each leaf field's path and type as a file name, such as 'position,odometer,double'."""
    for name, data_type in fields.items():
        if isinstance(data_type, dict):
            yield from _encode_field_file_names(data_type, (*parent_path, name))
        else:
            yield ",".join(map(safe_name, (*parent_path, name, data_type)))


def _parse_field_file_name(file_name: str) -> Fields:
    *field_path, data_type = map(unquote, file_name.split(","))
    return schemas.nested_field(field_path, data_type)


class Warehouse:
    """Catalog of table names, schemas and layouts. `zone` is the transit network's time zone."""

    def __init__(self, spark: SparkSession, root: str, zone: str = LOCAL_ZONE):
        self.spark = spark
        self.root = root
        self.zone = zone

        # Schema evolution: each field added to the raw log is recorded in an empty file's name.
        self._added_fields = Folder(spark, f"{root}/raw/added_ping_fields")
        added_fields = map(_parse_field_file_name, sorted(self._added_fields.names()))
        self.ping_fields = reduce(schemas.with_fields, added_fields, PING_FIELDS)

        # Each load writes its own partition of the log, so reloading is idempotent.
        self.log = self.table(
            "raw/position_log",
            f"{to_ddl(self.ping_fields)}, loaded_at timestamp, object_name string, line_no bigint,"
            " load_id string",
            partition_by="load_id",
        )
        self.load_ledger = self.table(
            "raw/load_ledger",
            "run_time timestamp, files bigint, overlap_files bigint, late_files bigint,"
            " pings bigint, bad_lines bigint, load_id string",
            partition_by="load_id",
        )
        self.timetable_copies = f"{root}/raw/timetable_copies"
        self.timetable = f"{root}/raw/timetable"
        self.timetable_downloads = self.table(
            "raw/timetable_downloads",
            f"{_DOWNLOAD_SCHEMA}, table_name string, header array<string>, copy string,"
            " empty_fields bigint",
        )
        self.poll_bundles = self.table(
            "raw/poll_bundles",
            f"{schemas.LANDED_FILES_SCHEMA}, poll_date date, bundle string",
            partition_by="bundle",
        )

        self.bad_lines = self.table(
            "quarantine/lines",
            "object_name string, line_no bigint, bad_line string, load_id string",
            partition_by="load_id",
        )
        self.bad_snapshots = self.table(
            "quarantine/snapshots", f"{schemas.FEED_SNAPSHOTS_SCHEMA}, status string"
        )
        self.bad_archives = self.table(
            "quarantine/archives", f"{_DOWNLOAD_SCHEMA}, problem string"
        )

        self.stops = self.table(
            "staging/stops",
            "stop_id string, stop_name string, stop_lat double, stop_lon double, feed string",
        )
        self.stop_times = self.table(
            "staging/stop_times",
            "trip_id string, stop_id string, stop_sequence bigint, arrival_time string,"
            " departure_time string, stop_headsign string, feed string",
        )
        self.schedule = self.table("staging/schedule", to_ddl(schemas.SCHEDULE_FIELDS))
        self.last_stops = self.table(
            "staging/last_stops", "trip_id string, max_stop_sequence bigint"
        )
        positions_table = self.table(
            "staging/positions",
            to_ddl(schemas.POSITION_FIELDS),
            partition_by="position_date",
            block=position_block,
        )
        self.positions = replace(positions_table, encoding=_TRACK_ENCODING)
        # Readers filter by day and route. Adding the trip lets a large route span several files.
        self.mart = self.table(
            "marts/punctuality",
            to_ddl(schemas.MART_FIELDS),
            partition_by="position_date",
            cluster_by=["route_id", "trip_id"],
            block=position_block,
        )

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Warehouse":
        """Create an empty warehouse in the shared scratch directory."""
        return cls(spark, new_folder(spark, "warehouse"))

    @classmethod
    def at(cls, spark: SparkSession, root: str | None) -> "Warehouse":
        """Open the warehouse at `root`, or create a `scratch` warehouse if no root is given."""
        return cls(spark, root) if root else cls.scratch(spark)

    def with_ping_fields(self, new_fields: Fields) -> "Warehouse":
        """Permanently add fields to the raw log schema and return the reopened warehouse."""
        # Fail on a changed or unknown type before persisting any schema change.
        StructType.fromDDL(to_ddl(schemas.with_fields(self.ping_fields, new_fields)))
        for file_name in _encode_field_file_names(new_fields):
            self._added_fields.touch(file_name)
        return Warehouse(self.spark, self.root, self.zone)

    def store_report(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table `reports/<name>` and read it back."""
        df.write.mode("overwrite").parquet(f"{self.root}/reports/{name}")
        return self.report(name)

    def report(self, name: str) -> DataFrame:
        """Read a report written by `store_report`."""
        return self.spark.read.parquet(f"{self.root}/reports/{name}")

    def table(
        self,
        name: str,
        schema: str,
        partition_by: str | None = None,
        cluster_by: Sequence[str] = (),
        block: Callable[[], Column] | None = None,
    ) -> Table:
        """Define a table under the warehouse root."""
        return Table(
            self.spark, f"{self.root}/{name}", schema, partition_by, cluster_by, block
        )

    def checkpoint(self, stream_name: str) -> str:
        """Return the checkpoint location for a stream."""
        return f"{self.root}/checkpoints/{stream_name}"
