"""Null-safe joins, salted joins for skewed keys, and shuffle partition sizing."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
)

ROWS_PER_TASK = 1_000_000
# Session config key that overrides `ROWS_PER_TASK` in salted joins.
ROWS_PER_TASK_SETTING = "spark.kerbtime.rowsPerTask"
# Limits the broadcast size. Any key outside the top 10,000 accounts for under 0.01% of the rows.
MAX_SALTED_KEYS = 10_000
# Spark streams shuffle writes up to this many partitions. Above it, each map task buffers its split
# in memory.
STREAMED_TASKS = 200


def join_null_safe(
    left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join on `keys` using null-safe equality, keeping the left side's key columns."""
    aliases = {key: f"_right_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return left.join(right.withColumnsRenamed(aliases), join_conditions, how).drop(
        *aliases.values()
    )


def estimate_num_partitions(df: DataFrame) -> int | None:
    """Return a shuffle partition count for `df`, or None if it is small enough to leave to Spark.

    Spark sizes partitions by compressed bytes, up to `spark.sql.shuffle.partitions`, so highly
    compressible data ends up in too few. This function counts `df` eagerly, so it must be cheap to
    read. Partitions grow to twice `ROWS_PER_TASK` before their count exceeds `STREAMED_TASKS`.
    """
    spark = df.sparkSession
    required_partitions = math.ceil(df.count() / ROWS_PER_TASK)
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    if required_partitions <= min(
        shuffle_partitions, spark.sparkContext.defaultParallelism
    ):
        return None
    return max(
        min(required_partitions, STREAMED_TASKS), math.ceil(required_partitions / 2)
    )


def repartition_by_keys(
    df: DataFrame, keys: Sequence[str], tasks: int | None = None
) -> DataFrame:
    """Hash-partition by `keys` into `tasks` partitions, or let Spark choose the count if unset."""
    return df.repartition(tasks, *keys) if tasks else df.repartition(*keys)


def find_hot_keys(
    df: DataFrame, keys: Sequence[str], rows_per_task: int | None = None
) -> DataFrame:
    """Return keys with over `rows_per_task` rows, and the partition count each needs as `_parts`."""
    if rows_per_task is None:
        rows_per_task = int(
            df.sparkSession.conf.get(ROWS_PER_TASK_SETTING, str(ROWS_PER_TASK))
        )
    return broadcast(
        df.groupBy(*keys)
        .agg(ceil(count("*") / rows_per_task).alias("_parts"))
        .filter("_parts > 1")
        .orderBy(desc("_parts"), *keys)
        .limit(MAX_SALTED_KEYS)
    )


def join_salted(
    df: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    condition: Column | None = None,
    *,
    salt: Column | None = None,
    counted_in: DataFrame | None = None,
    rows_per_task: int | None = None,
) -> DataFrame:
    """Join `df` to `lookup` on `keys`, salting hot keys to spread their rows across tasks.

    The result matches a regular inner, left, semi or anti join with the additional `condition`.
    Adaptive query execution cannot split such a join when the lookup is already grouped by the keys.

    Hot keys have more than `rows_per_task` rows, counted in `df` or in `counted_in`, a cheaper
    DataFrame with the same keys. Only their lookup rows are replicated. Their rows in `df` are
    bucketed by the integer `salt`, or by input partition id by default, which also spreads out
    exact duplicates.
    """
    hot_keys = find_hot_keys(
        df if counted_in is None else counted_in, keys, rows_per_task
    )
    num_buckets = coalesce("_parts", lit(1))
    bucket = pmod(spark_partition_id() if salt is None else salt, num_buckets)
    salted_df = join_null_safe(df, hot_keys, keys, "left").select(
        *df.columns, bucket.alias("_part")
    )

    aliases = {key: f"_lookup_{key}" for key in (*keys, "_part")}
    replicated_lookup = (
        join_null_safe(lookup, hot_keys, keys, "left")
        .select(
            *lookup.columns, explode(sequence(lit(0), num_buckets - 1)).alias("_part")
        )
        .withColumnsRenamed(aliases)
    )
    join_conditions = [col(key) == col(alias) for key, alias in aliases.items()]
    if condition is not None:
        join_conditions.append(condition)
    return salted_df.join(replicated_lookup, join_conditions, how).drop(
        "_part", *aliases.values()
    )
