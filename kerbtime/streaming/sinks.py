"""Helpers for starting streaming queries and writing to tables with exactly-once semantics."""

from collections.abc import Callable, Collection, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbtime.sources.tables import Table
from kerbtime.sources.warehouse import Warehouse


def _start_query(
    writer: DataStreamWriter, checkpoint: str, interval: str | None
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def await_all(started_queries: StreamingQuery | Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. If one fails, stop the others and raise its error."""
    queries = (
        started_queries if isinstance(started_queries, Sequence) else [started_queries]
    )
    try:
        while not all([query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def append_stream(
    table: Table, stream: DataFrame, checkpoint: str, interval: str | None
) -> StreamingQuery:
    """Append a stream to a table through Spark's file sink, which commits each batch once."""
    writer = stream.writeStream.format("parquet").option("path", table.path)
    if table.partition_by:
        writer = writer.partitionBy(table.partition_by)
    return _start_query(writer, checkpoint, interval)


def for_each_batch(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], object],
    checkpoint: str,
    interval: str | None,
) -> StreamingQuery:
    """Pass each micro-batch of new or updated rows to `process_batch`, which must be idempotent."""
    writer = stream.writeStream.outputMode("update").foreachBatch(process_batch)
    return _start_query(writer, checkpoint, interval)


def append_idempotent(
    table: Table, df: DataFrame, keys: list[str], batch_id: int, partitions: Collection
) -> None:
    """Append rows to `partitions`, tagged with their `batch`, skipping any it already wrote."""
    existing_keys = (
        table.read(partitions).filter(col("batch") == batch_id).select(*keys)
    )
    # Only a retried batch has existing keys. Otherwise skip the anti join, which shuffles all rows.
    new_df = (
        df
        if existing_keys.isEmpty()
        else df.join(existing_keys.hint("merge"), keys, "left_anti")
    )
    table.append(new_df.withColumn("batch", lit(batch_id).cast("bigint")))


class BatchStateStore:
    """State passed between micro-batches, double-buffered in two tables.

    Batch N overwrites the state of batch N-2, so a retry still reads the intact state of N-1.
    """

    def __init__(self, warehouse: Warehouse, name: str, schema: str):
        self._turns = [
            warehouse.table(f"state/{name}/{parity}", schema)
            for parity in ("even", "odd")
        ]

    def before(self, batch_id: int) -> DataFrame:
        """Return the state saved by the previous batch, which is empty for the first batch."""
        return self._turns[(batch_id - 1) % 2].read()

    def save(self, batch_id: int, df: DataFrame) -> DataFrame:
        """Save `df` as the state for the next batch and return the stored rows."""
        table = self._turns[batch_id % 2]
        table.overwrite(df)
        return table.read()
