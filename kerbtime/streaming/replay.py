"""Replay a stored table through a streaming job to backfill its results."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, timestamp_seconds, unix_seconds
from pyspark.sql.streaming import StreamingQuery

from kerbtime.filesystem import Folder
from kerbtime.functions.clock import DAY, period
from kerbtime.scratch import new_folder
from kerbtime.sources.tables import COMPRESSION
from kerbtime.streaming.sinks import await_all

StreamingJob = Callable[[DataFrame], StreamingQuery | Sequence[StreamingQuery]]


def _create_replay_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same config, defaulting to one state partition per core."""
    session = spark.newSession()
    partitions_key = "spark.sql.shuffle.partitions"
    for key, value in spark.conf.getAll.items():
        if session.conf.get(key, None) != value:
            session.conf.set(key, value)
    session.conf.set(
        partitions_key,
        spark.conf.get(partitions_key, str(spark.sparkContext.defaultParallelism)),
    )
    return session


def _split_into_batches(
    df: DataFrame, arrival_col: str, cutoffs: Sequence[float]
) -> list[DataFrame]:
    """Split `df` after each of the `cutoffs` (epoch seconds). Null arrivals go in the first batch.

    Each batch is a filter that can be pushed down. A single partitioned write would sort all rows.
    """
    arrived_at = col(arrival_col)
    boundaries = [
        timestamp_seconds(lit(int(cutoff) + 1)) for cutoff in sorted(set(cutoffs))
    ]
    lower_bounds = [lit(True), *(arrived_at >= boundary for boundary in boundaries)]
    upper_bounds = [
        *(arrived_at.isNull() | (arrived_at < boundary) for boundary in boundaries),
        lit(True),
    ]
    return [
        df.filter(lower & upper) for lower, upper in zip(lower_bounds, upper_bounds)
    ]


def replay(
    df: DataFrame, arrival_col: str, job: StreamingJob, deliveries: int | None = 3
) -> None:
    """Replay `df` through an `availableNow` job, ordered by the timestamp column `arrival_col`.

    Rows are split into up to `deliveries` batches of similar size, or one per UTC day if None.
    Rows with the same arrival time stay in the same batch. The job is restarted for each batch and
    resumes from its checkpoint.
    """
    spark = _create_replay_session(df.sparkSession)
    arrival_s = unix_seconds(arrival_col)
    if deliveries is None:
        days = df.select(period(arrival_s, DAY)).dropna().distinct().collect()
        cutoffs = sorted(day * DAY - 1 for (day,) in days)[1:]
    else:
        probabilities = [i / deliveries for i in range(1, deliveries)]
        cutoffs = df.select(arrival_s.alias("second")).approxQuantile(
            "second", probabilities, 0.01
        )

    folder = Folder(spark, new_folder(spark, "replay"))
    folder.create("arrived")
    stream = spark.readStream.schema(df.schema).parquet(
        f"{folder.path}/arrived", recursiveFileLookup=True
    )
    for index, batch_df in enumerate(_split_into_batches(df, arrival_col, cutoffs)):
        if not batch_df.isEmpty():
            batch_df.write.parquet(
                f"{folder.path}/arrived/{index}", compression=COMPRESSION
            )
            await_all(job(stream))
