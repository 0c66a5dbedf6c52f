"""Readers for a network's input tables, stored as `<name>.parquet` in a single directory."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from kerbtime.functions.clock import LOCAL_ZONE
from kerbtime.sources import schemas

MAIN_FEED = "main"
FEEDER_FEED = "feeder"
FEEDS = (MAIN_FEED, FEEDER_FEED)


def union_feeds(dfs_by_feed: Mapping[str, DataFrame]) -> DataFrame:
    """Union per-feed DataFrames without deduplicating, tagging each row with its `feed`."""
    tagged_dfs = (df.withColumn("feed", lit(feed)) for feed, df in dfs_by_feed.items())
    return reduce(DataFrame.unionByName, tagged_dfs)


def spread(df: DataFrame) -> DataFrame:
    """Repartition a payload table to the default parallelism if it has too few partitions.

    Payload tables are small on disk but expensive to process, so a scan may produce too few input
    splits. The shuffle is skipped if there are at least half as many partitions as cores.
    """
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if df.rdd.getNumPartitions() < parallelism / 2
        else df
    )


@dataclass(frozen=True)
class Dataset:
    """Lazy readers for the input tables. Stops and stop times are unioned across feeds."""

    spark: SparkSession
    folder: str
    feeds: Sequence[str] = FEEDS
    zone: str = LOCAL_ZONE

    def _scan(self, table_name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(
            f"{self.folder}/{table_name}.parquet"
        )

    def _pooled(self, member: str) -> DataFrame:
        schema = schemas.to_ddl(schemas.MEMBER_FIELDS[member])
        tables = {
            feed: member if feed == MAIN_FEED else f"{member}_{feed}"
            for feed in self.feeds
        }
        return union_feeds(
            {feed: self._scan(table, schema) for feed, table in tables.items()}
        )

    def position_log(self) -> DataFrame:
        """Read the raw position log, with one nested row per ping, poll and load."""
        return self._scan("position_log", schemas.POSITION_LOG_SCHEMA)

    def landed_files(self) -> DataFrame:
        """Read the landed files table, with one row per JSON Lines file."""
        return spread(self._scan("landed_files", schemas.LANDED_FILES_SCHEMA))

    def feed_snapshots(self) -> DataFrame:
        """Read the binary responses from the realtime feeds."""
        return spread(self._scan("feed_snapshots", schemas.FEED_SNAPSHOTS_SCHEMA))

    def timetable_archives(self) -> DataFrame:
        """Read the downloaded timetable ZIP archives."""
        return spread(
            self._scan("timetable_archives", schemas.TIMETABLE_ARCHIVES_SCHEMA)
        )

    def stops(self) -> DataFrame:
        """Read the loaded stops for all feeds."""
        return self._pooled("stops")

    def stop_times(self) -> DataFrame:
        """Read the loaded stop times for all feeds."""
        return self._pooled("stop_times")

    def trips(self) -> DataFrame:
        """Read the trips table, which maps each trip to its route and service."""
        return self._scan("trips", schemas.TRIPS_SCHEMA)

    def service_calendar(self) -> DataFrame:
        """Read the weekdays and date range on which each service runs."""
        return self._scan("service_calendar", schemas.SERVICE_CALENDAR_SCHEMA)
