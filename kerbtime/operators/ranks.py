"""Exact order statistics per group, without collecting a group's rows into one partition."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from kerbtime.operators.joins import repartition_by_keys

MEDIAN = Fraction(1, 2)


def build_ranked_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    *extra_aggs: Column,
    bucket: Column | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Return one row per group and distinct non-null `value_col`, with cumulative counts.

    `n` counts the rows with that value, `n_upto` those with that value or less, and `n_group`
    all rows in the group. `extra_aggs` are additional aggregates computed per value.

    Partial aggregation before the shuffle is sufficient for low-cardinality values, such as the
    seconds of a day. Otherwise pass `bucket`, an expression that is non-decreasing in the value,
    so that each bucket can be ranked in a separate task.

    When values rarely repeat, partial aggregation would hold entire input splits in memory. Pass
    `tasks` in that case to shuffle the rows unaggregated and run every step with that parallelism.
    """

    def maybe_repartition(input_df: DataFrame, *extra_keys: str) -> DataFrame:
        return (
            repartition_by_keys(input_df, [*keys, *extra_keys], tasks)
            if tasks
            else input_df
        )

    histogram = (
        maybe_repartition(df, value_col)
        .groupBy(*keys, value_col)
        .agg(count("*").alias("n"), *extra_aggs)
    )
    group_window = Window.partitionBy(*keys)
    if bucket is None:
        return maybe_repartition(histogram).withColumns(
            {
                "n_upto": F.sum("n").over(group_window.orderBy(value_col)),
                "n_group": F.sum("n").over(group_window),
            }
        )

    histogram = histogram.withColumn("_bucket", bucket)
    bucket_counts = (
        maybe_repartition(histogram, "_bucket")
        .groupBy(*keys, "_bucket")
        .agg(F.sum("n").alias("n"))
    )
    offsets = maybe_repartition(bucket_counts).select(
        *keys,
        "_bucket",
        (F.sum("n").over(group_window.orderBy("_bucket")) - col("n")).alias("n"),
        F.sum("n").over(group_window).alias("_total"),
    )
    # An offset row has a null value, so it sorts first in its bucket and seeds the running count.
    bucket_window = Window.partitionBy(*keys, "_bucket").orderBy(value_col)
    return (
        maybe_repartition(
            histogram.unionByName(offsets, allowMissingColumns=True), "_bucket"
        )
        .withColumns(
            {
                "n_group": F.max("_total").over(bucket_window),
                "n_upto": F.sum("n").over(bucket_window),
            }
        )
        .filter(col("_total").isNull())
        .drop("_bucket", "_total")
    )


def quantile(value_col: str, probability: Fraction) -> Column:
    """Aggregate a ranked histogram to the value at rank ceil(probability * group row count)."""
    reaches_rank = (
        col("n_upto") * probability.denominator
        >= col("n_group") * probability.numerator
    )
    return F.min(when(reaches_rank, col(value_col)))


def count_rows_where(condition: Column) -> Column:
    """Aggregate a histogram to the number of original rows that satisfy `condition`."""
    return F.sum(when(condition, col("n")).otherwise(0))
