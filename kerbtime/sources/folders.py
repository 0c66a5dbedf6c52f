"""Read directories of raw files into DataFrames matching the input table schemas.

    landing/realtime_poll_json/city_id=<n>/day=<date>/polled_us=<n>.json
    snapshots/city_id=<n>/feed=<name>/<epoch>.pb
    archives/agency_id=<n>/feed=<name>/<epoch>.zip

Timestamps are epoch values because Hadoop paths cannot contain colons. Batch reads list files on
executors and open only those whose content the query needs. Streaming reads use Spark's file
source, which skips empty files.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    lit,
    regexp_extract,
    timestamp_micros,
    timestamp_seconds,
    xxhash64,
)

from kerbtime.sources.files import FileStore, list_files
from kerbtime.sources.landing import POLL_PREFIX, decode_utf8

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def _read_binary_files(spark: SparkSession, folder: str, streaming: bool) -> DataFrame:
    """Read each file's relative path (`name`), `modified_at` and binary `content`."""
    if streaming:
        reader = spark.readStream.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
        return reader.load(folder, recursiveFileLookup=True).select(
            regexp_extract("path", r".*/((city|agency)_id=.*)", 1).alias("name"),
            col("modificationTime").alias("modified_at"),
            "content",
        )
    store = FileStore(spark, folder)
    return list_files(spark, store).withColumn("content", store.content("name"))


def _extract_path_value(key: str, data_type: str = "bigint") -> Column:
    value_pattern = "-?[0-9]+" if data_type == "bigint" else "[^/]+"
    return (
        regexp_extract("name", f"{key}=({value_pattern})", 1).cast(data_type).alias(key)
    )


def read_landing_folder(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read poll files from the landing directory with the `landed_files` schema."""
    return _read_binary_files(spark, f"{folder}/{POLL_PREFIX}", streaming).select(
        concat(lit(POLL_PREFIX), "name").alias("object_name"),
        _extract_path_value("city_id"),
        timestamp_micros(_extract_path_value("polled_us")).alias("polled_at"),
        "modified_at",
        decode_utf8(col("content")).alias("content"),
    )


def _select_payloads(
    files_df: DataFrame, id_col: str, owner_col: str, time_col: str
) -> DataFrame:
    epoch = regexp_extract("name", r"/([0-9]+)\.\w+$", 1).cast("bigint")
    key_cols = (
        _extract_path_value(owner_col),
        _extract_path_value("feed", "string"),
        timestamp_seconds(epoch).alias(time_col),
    )
    payload = col("content").alias("payload")
    return files_df.select(
        xxhash64(*key_cols).alias(id_col), *key_cols, payload, "modified_at"
    )


def read_snapshot_folder(
    spark: SparkSession, folder: str, streaming: bool = False
) -> DataFrame:
    """Read saved realtime feed responses with the `feed_snapshots` schema plus `saved_at`."""
    snapshots_df = _select_payloads(
        _read_binary_files(spark, folder, streaming),
        "snapshot_id",
        "city_id",
        "polled_at",
    )
    return snapshots_df.withColumnRenamed("modified_at", "saved_at")


def read_archive_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read downloaded timetables with the `timetable_archives` schema."""
    files_df = _read_binary_files(spark, folder, streaming=False)
    return _select_payloads(files_df, "archive_id", "agency_id", "fetched_at").drop(
        "modified_at"
    )
