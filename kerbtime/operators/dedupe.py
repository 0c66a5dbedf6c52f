"""Deduplication and top-N selection per key.

Spark evaluates a filter on `row_number` both before and after the shuffle, so each input task emits
at most the requested number of rows per key, regardless of how many duplicates the key has.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_last, col

from kerbtime.functions import ColumnOrName
from kerbtime.operators.joins import find_hot_keys, join_null_safe, repartition_by_keys


def sort_order(order_by: Sequence[ColumnOrName]) -> list[Column]:
    """Build sort expressions. Columns given by name sort ascending with nulls last."""
    return [
        asc_nulls_last(column) if isinstance(column, str) else column
        for column in order_by
    ]


def top_n_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    limit: int,
    rank_col: str,
) -> DataFrame:
    """Return the first `limit` rows per key, including null keys, numbered from 1 in `rank_col`."""
    row_number = F.row_number().over(
        Window.partitionBy(*keys).orderBy(*sort_order(order_by))
    )
    return df.withColumn(rank_col, row_number).filter(col(rank_col) <= limit)


def deduplicate(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName]
) -> DataFrame:
    """Keep the first row per key according to `order_by`. List the most selective key first."""
    return top_n_per_key(df, keys, order_by, 1, "_rank").drop("_rank")


def deduplicate_grouped(
    df: DataFrame,
    group_cols: Sequence[str],
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    counted_in: DataFrame | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Deduplicate on `group_cols` and `keys`, optimised for large tables with few duplicates.

    Map-side deduplication would sort entire input splits without shrinking the shuffle, so rows are
    repartitioned directly by `group_cols`, into `tasks` partitions. The result is sorted by group
    and keys, so it compresses well, and later steps on the same groups need no shuffle.

    Only hot groups are deduplicated beforehand, so their duplicates never end up in a single task.
    They are detected by counting rows in `df`, or in `counted_in`, a cheaper DataFrame containing
    some of the group columns.
    """
    key_df = df.select(*group_cols) if counted_in is None else counted_in
    hot_keys = find_hot_keys(key_df, key_df.columns)
    dedup_keys = [*group_cols, *keys]
    non_hot_rows = join_null_safe(df, hot_keys, key_df.columns, "left_anti")
    deduped_hot_rows = deduplicate(
        join_null_safe(df, hot_keys, key_df.columns, "left_semi"), dedup_keys, order_by
    )
    return deduplicate(
        repartition_by_keys(
            non_hot_rows.unionByName(deduped_hot_rows), group_cols, tasks
        ),
        dedup_keys,
        order_by,
    )
