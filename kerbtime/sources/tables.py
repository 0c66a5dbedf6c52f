"""Plain Parquet tables with idempotent writes.

Each table supports a single writer at a time and is readable by any Parquet reader.
"""

import re
from collections.abc import Callable, Collection, Iterator, Mapping, Sequence
from contextlib import contextmanager, nullcontext
from dataclasses import dataclass, field, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    inline,
    lead,
    lit,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from kerbtime.filesystem import Folder
from kerbtime.functions import ColumnOrName
from kerbtime.operators.dedupe import sort_order
from kerbtime.operators.joins import (
    join_null_safe,
    repartition_by_keys,
    estimate_num_partitions,
)
from kerbtime.scratch import temporarily_materialized

# Marker file names for a fully written journal, before and after it is applied to the table.
PENDING_MARKER = "_PENDING"
APPLIED_MARKER = "_APPLIED"
# A partition with this many files below this size is compacted by the next merge that changes it.
SMALL_FILES = 64
SMALL_FILE_BYTES = 4 << 20
COMPRESSION = "zstd"
# A partitioned write sorts each task's input. Spark packs a few dozen small files into a task,
# so capping a merge's intermediate files at this many rows keeps that sort from spilling.
INTERIM_FILE_ROWS = 100_000
# Broadcast up to this many replaced keys to avoid shuffling the unchanged rows.
BROADCAST_KEYS = 250_000
# Broadcast limit for hashes of keys in both the table and the updates. Hashes are far smaller.
BROADCAST_HASHES = 1_000_000
# Spark's null placeholder and the characters it escapes in partition directory names.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
_PARTITION_ESCAPE_PATTERN = re.compile(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""")


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create an empty DataFrame that the optimiser prunes from joins and unions."""
    null_struct = lit(None).cast(StructType.fromDDL(schema))
    return spark.range(0).select(inline(array(null_struct))).limit(0)


@dataclass(frozen=True)
class Table:
    """A Parquet table that reads as empty until its first write.

    Reads use the declared `schema`, so fields can be added, including nested ones: they read as
    null from older files. Rows are sorted by `cluster_by` within each partition, which enables
    file skipping for filters on those columns.

    `block` maps each row's key to a bounded group of similar rows. If it is set, writers supply
    rows already grouped by block, so a write only shuffles them again for clustering.
    `encoding` holds Parquet writer options tuned to the columns.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str | None = None
    cluster_by: Sequence[str] = ()
    block: Callable[[], Column] | None = None
    encoding: Mapping[str, str] = field(default_factory=dict, compare=False)

    @property
    def _interim(self) -> dict[str, str]:
        return {**self.encoding, "maxRecordsPerFile": str(INTERIM_FILE_ROWS)}

    @property
    def _folder(self) -> Folder:
        return Folder(self.spark, self.path)

    @property
    def _journal(self) -> Folder:
        return Folder(self.spark, f"{self.path}.journal")

    @property
    def columns(self) -> list[str]:
        """The declared column names."""
        return StructType.fromDDL(self.schema).names

    def with_columns(self, columns: str) -> "Table":
        """Return a copy of this table definition with `columns` appended to its schema."""
        return replace(self, schema=f"{self.schema}, {columns}")

    def exists(self) -> bool:
        """Return whether the table has been written to."""
        return any(not name.startswith(("_", ".")) for name in self._folder.names())

    def _partition_name(self, value: str | date | None) -> str:
        """Return the directory name that Spark uses for a partition value."""
        text = _NULL_PARTITION if value is None else str(value)
        return f"{self.partition_by}=" + _PARTITION_ESCAPE_PATTERN.sub(
            lambda match: f"%{ord(match[0]):02X}", text
        )

    def read(self, partitions: Collection | None = None) -> DataFrame:
        """Read the whole table, or only the given partitions without listing the others."""
        schema = StructType.fromDDL(self.schema)
        folder = self._folder
        if partitions is None or not self.partition_by:
            paths = [self.path] if self.exists() else []
        else:
            partition_dirs = map(self._partition_name, partitions)
            paths = [
                f"{self.path}/{name}" for name in partition_dirs if folder.exists(name)
            ]
        if not paths:
            return create_empty_df(self.spark, self.schema)
        df = (
            self.spark.read.schema(schema).option("basePath", self.path).parquet(*paths)
        )
        return df.select(*schema.names)

    def stream(self) -> DataFrame:
        """Read existing and newly added files as a stream."""
        return self.spark.readStream.schema(self.schema).parquet(self.path)

    def partitions_of(self, df: DataFrame) -> list:
        """Collect the distinct partition values in `df`, bounded by the number of partitions."""
        return [value for (value,) in df.select(self.partition_by).distinct().collect()]

    def days(self) -> list[date]:
        """Return the sorted partition dates of a date-partitioned table."""
        matches = (
            re.search(r"=(\d{4}-\d\d-\d\d)$", name) for name in self._folder.names()
        )
        return sorted(date.fromisoformat(match[1]) for match in matches if match)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the whole table."""
        self.recover()
        self._write(df, "static")

    def append(self, df: DataFrame) -> None:
        """Append rows. Unlike the other writes, this is not idempotent."""
        self.recover()
        self._write(df, "append")

    def write_partition(self, df: DataFrame, value: str | date) -> None:
        """Overwrite a single partition with `df`, without a shuffle."""
        partition_path = f"{self.path}/{self._partition_name(value)}"
        df.drop(self.partition_by).write.parquet(
            partition_path, "overwrite", compression=COMPRESSION
        )

    def clear(self, partition: str | date) -> None:
        """Truncate a single partition."""
        self.write_partition(create_empty_df(self.spark, self.schema), partition)

    def replace_partitions(
        self, df: DataFrame, days: Collection[date | None] = ()
    ) -> None:
        """Overwrite only the partitions present in `df` (dynamic partition overwrite).

        In a date-partitioned table, any of the given `days` absent from `df` are truncated.
        """
        self.recover()
        with self._replacing(days):
            self._write(df, "dynamic")

    def merge(
        self,
        updates_df: DataFrame,
        keys: Sequence[str],
        prefer: Sequence[ColumnOrName] = (),
        mostly_new: bool = False,
        partitions: list | None = None,
    ) -> None:
        """Upsert rows using null-safe matching on `keys`. Rows are never deleted.

        `updates_df` must have one row per key. An update applies unless the existing row sorts
        before it by `prefer`. The key must determine a row's partition. Only affected partitions
        are read. New keys are appended, and only a change to an existing row requires a rewrite.

        Two hints affect performance only: `mostly_new` compares keys before full rows, and passing
        the updates' `partitions` lets rows for new partitions be written directly, without staging.
        """
        self.recover()
        updates_df = updates_df.select(*self.columns)
        if not self.exists():
            self._write(updates_df, "append")
            return
        if direct_partitions := self._unseen(partitions or []):
            self._write(updates_df.filter(self._is_in(direct_partitions)), "append")
            updates_df = updates_df.filter(~self._is_in(direct_partitions))
        with temporarily_materialized(
            updates_df, "updates", COMPRESSION, self._interim
        ) as staged_df:
            affected_partitions = (
                self.partitions_of(staged_df) if self.partition_by else []
            )
            new_partitions = self._unseen(affected_partitions)
            merge_existing = self._merge_by_keys if mostly_new else self._merge_by_rows
            merge_existing(
                staged_df.filter(~self._is_in(new_partitions)),
                affected_partitions,
                keys,
                prefer,
            )
            if new_partitions:
                self._publish(staged_df.filter(self._is_in(new_partitions)), "append")

    def replace_rows(
        self,
        updates_df: DataFrame,
        stale_df: DataFrame,
        on: list | Column,
        partitions: Collection,
    ) -> None:
        """Delete rows matching `stale_df` from the given partitions and insert `updates_df`."""
        self.recover()
        if partitions:
            unchanged_df = self.read(partitions).join(stale_df, on, "left_anti")
            with self._replacing(partitions):
                self._rewrite(
                    unchanged_df.unionByName(updates_df.select(*self.columns))
                )

    def recover(self) -> None:
        """Replay any pending journal to finish an interrupted rewrite. Called before writes."""
        journal = self._journal
        if journal.exists(PENDING_MARKER):
            self._publish(
                self.spark.read.schema(self.schema).parquet(journal.path), "dynamic"
            )
            journal.rename(PENDING_MARKER, APPLIED_MARKER)

    def _unseen(self, partitions: list) -> list:
        """Return partitions that do not exist yet, for direct writes. Empty if `block` is unset."""
        candidates = partitions if self.block else []
        folder = self._folder
        return [
            value
            for value in candidates
            if not folder.exists(self._partition_name(value))
        ]

    def _is_crowded(self, partition: str | date | None) -> bool:
        file_sizes = self._folder.sizes(
            self._partition_name(partition) if self.partition_by else ""
        )
        return sum(size < SMALL_FILE_BYTES for size in file_sizes) >= SMALL_FILES

    @property
    def _partition(self) -> Column:
        return col(self.partition_by) if self.partition_by else lit(None)

    def _is_in(self, partitions: list) -> Column:
        non_null_values = [value for value in partitions if value is not None]
        is_null = self._partition.isNull()
        return (~is_null & self._partition.isin(non_null_values)) | (
            is_null & (None in partitions)
        )

    def _merge_by_rows(
        self,
        updates_df: DataFrame,
        partitions: list,
        keys: Sequence[str],
        prefer: Sequence,
    ) -> None:
        changes_df = self._changes(updates_df, partitions, keys, prefer)
        with temporarily_materialized(changes_df, "new", COMPRESSION) as staged_df:
            self._apply_changes(staged_df, keys)

    def _merge_by_keys(
        self,
        updates_df: DataFrame,
        partitions: list,
        keys: Sequence[str],
        prefer: Sequence,
    ) -> None:
        """Shuffle only the keys to find matches, then compare full rows for the matching keys.

        A hash collision only causes an extra row comparison.
        """
        all_keys_df = (
            self._rivals(updates_df, partitions, keys)
            .select(*keys)
            .union(updates_df.select(*keys))
        )
        repartitioned_df = self._in_blocks(
            all_keys_df, keys, estimate_num_partitions(all_keys_df)
        )
        key_counts_df = repartitioned_df.groupBy("_block", *keys).agg(
            F.count("*").alias("_n")
        )
        matched_hashes_df = key_counts_df.filter("_n > 1").select(
            xxhash64(*keys).alias("_hash")
        )
        with temporarily_materialized(matched_hashes_df, "shared") as hashes_df:
            if hashes_df.count() > BROADCAST_HASHES:
                self._merge_by_rows(updates_df, partitions, keys, prefer)
                return

            def filter_by_key_hash(df: DataFrame, how: str = "left_semi") -> DataFrame:
                return df.join(
                    broadcast(hashes_df), xxhash64(*keys) == col("_hash"), how
                )

            inserts_df = filter_by_key_hash(updates_df, "left_anti").withColumn(
                "_replaces", lit(False)
            )
            changes_df = self._changes(
                updates_df, partitions, keys, prefer, filter_by_key_hash
            )
            with temporarily_materialized(changes_df, "new", COMPRESSION) as staged_df:
                self._apply_changes(staged_df.unionByName(inserts_df), keys)

    def _rivals(
        self, updates_df: DataFrame, partitions: list, keys: Sequence[str]
    ) -> DataFrame:
        """Read the existing rows that may share a key with an update.

        If the first key is a timestamp, its lower bound lets the scan skip older files.
        """
        first_key = col(keys[0])
        is_candidate = first_key.isNull() | (
            first_key >= updates_df.agg(F.min(first_key)).scalar()
        )
        return self.read(partitions).filter(is_candidate)

    def _in_blocks(
        self, df: DataFrame, keys: Sequence[str], tasks: int | None = None
    ) -> DataFrame:
        block_id = self.block() if self.block else F.hash(*keys)
        return repartition_by_keys(df.withColumn("_block", block_id), ["_block"], tasks)

    def _changes(
        self,
        updates_df: DataFrame,
        partitions: list,
        keys: Sequence[str],
        prefer: Sequence[ColumnOrName],
        prefilter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Return the new and changed rows, with `_replaces` set if they replace an existing row.

        Updates and existing rows are compared in a single shuffle, by block if one is defined.
        `prefilter` limits the comparison to a small subset. Without it, all rows are compared and
        the number of shuffle partitions is estimated from the input.
        """
        row = struct(*self.columns)
        existing_df = self._rivals(updates_df, partitions, keys).withColumn(
            "_stored", lit(True)
        )
        combined_df = existing_df.unionByName(
            updates_df.withColumn("_stored", lit(False))
        )
        candidates_df, tasks = (
            (prefilter(combined_df), None)
            if prefilter
            else (combined_df, estimate_num_partitions(combined_df))
        )
        key_window = Window.partitionBy("_block", *keys).orderBy(
            *sort_order([*prefer, "_stored"])
        )
        rank_columns = {
            "_rank": row_number().over(key_window),
            "_beaten": lead(row).over(key_window),
        }
        return (
            self._in_blocks(candidates_df, keys, tasks)
            .withColumns(rank_columns)
            .filter(
                (col("_rank") == 1) & ~col("_stored") & ~row.eqNullSafe(col("_beaten"))
            )
            .select(*self.columns, col("_beaten").isNotNull().alias("_replaces"))
        )

    def _apply_changes(self, changes_df: DataFrame, keys: Sequence[str]) -> None:
        def filter_changes(partitions: list) -> DataFrame:
            return changes_df.filter(self._is_in(partitions)).select(*self.columns)

        update_counts = dict(
            changes_df.groupBy(self._partition).agg(count_if("_replaces")).collect()
        )
        rewrite_partitions = [
            value
            for value, count in update_counts.items()
            if count or self._is_crowded(value)
        ]
        if rewrite_partitions:
            join_hint = (
                "broadcast"
                if sum(update_counts.values()) <= BROADCAST_KEYS
                else "merge"
            )
            replaced_keys_df = (
                changes_df.filter("_replaces").select(*keys).hint(join_hint)
            )
            unchanged_df = join_null_safe(
                self.read(rewrite_partitions), replaced_keys_df, keys, "left_anti"
            )
            self._rewrite(unchanged_df.unionByName(filter_changes(rewrite_partitions)))
        if append_partitions := list(update_counts.keys() - rewrite_partitions):
            self._publish(filter_changes(append_partitions), "append")

    def _rewrite(self, df: DataFrame) -> None:
        """Overwrite partitions with rows derived from them, using a write-ahead journal.

        If the job fails while swapping partitions, `recover` completes the swap from the journal,
        so no data is lost.
        """
        writer = df.write.options(**self._interim)
        writer.parquet(self._journal.path, "overwrite", compression=COMPRESSION)
        self._journal.touch(PENDING_MARKER)
        self.recover()

    @contextmanager
    def _replacing(self, partitions: Collection) -> Iterator[None]:
        """Truncate any of the given partitions that the enclosed write leaves untouched."""

        def list_files(partition: str | date | None) -> set[str]:
            return set(self._folder.names(self._partition_name(partition)))

        files_before = {partition: list_files(partition) for partition in partitions}
        yield
        for partition, old_files in files_before.items():
            if old_files and list_files(partition) == old_files:
                self.clear(partition)

    def _write(self, df: DataFrame, mode: str) -> None:
        # Range partitioning samples its input, so materialize it to avoid computing it twice.
        materialization = temporarily_materialized(df, "rows", COMPRESSION)
        with materialization if self.cluster_by else nullcontext(df) as output_df:
            self._publish(output_df, mode)

    def _publish(self, df: DataFrame, mode: str) -> None:
        """Write `df`. `mode` is 'append' or a partition overwrite mode, 'static' or 'dynamic'."""
        # Both range partitioning and rebalancing split a large partition across tasks and files.
        if self.cluster_by:
            sort_columns = [self.partition_by, *self.cluster_by]
            range_args = (
                [tasks, *sort_columns]
                if (tasks := estimate_num_partitions(df))
                else sort_columns
            )
            df = df.repartitionByRange(*range_args).sortWithinPartitions(*sort_columns)
        elif self.partition_by and not self.block:
            df = df.hint("rebalance", self.partition_by)
        writer = df.write.options(**self.encoding).mode("append")
        if mode != "append":
            writer = writer.mode("overwrite").option("partitionOverwriteMode", mode)
        writer.parquet(
            self.path, partitionBy=self.partition_by, compression=COMPRESSION
        )
