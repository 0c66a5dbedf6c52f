"""DataFrame transformations shared by several operators."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
)

from kerbtime.operators.graphs import connected_components
from kerbtime.operators.joins import join_salted
from kerbtime.scratch import materialize


def bounded_sample(
    df: DataFrame, max_rows: int, hash_col: Column, total_rows: int
) -> DataFrame:
    """Sample at most `max_rows` rows by `hash_col`, keeping all if `total_rows` <= `max_rows`.

    Rows are filtered within their partitions, so only about `max_rows` reach the final sort.
    """
    return (
        df.filter(pmod(hash_col, lit(max(total_rows, 1))) < max_rows)
        .orderBy(hash_col)
        .limit(max_rows)
    )


def with_component_min(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add `smallest`, the minimum of `first` over each `node`'s component, including the node."""
    labelled = materialize(
        nodes.join(connected_components(edges), "node", "left").withColumn(
            "component", coalesce("component", "node")
        ),
        "components",
    )
    component_mins = labelled.groupBy("component").agg(F.min("first").alias("smallest"))
    return join_salted(
        labelled, materialize(component_mins, "smallest"), ["component"]
    ).drop("component")


def replicate_to_partition_pairs(
    df: DataFrame, partition_col: str, num_partitions_col: str
) -> DataFrame:
    """Replicate each row to every partition pair (`low`, `high`) of its group that includes its own.

    Any two rows of a group are then co-located in a task that holds at most two partitions.
    """
    other_partition = explode(sequence(lit(0), col(num_partitions_col) - 1))
    pair_cols = {
        "low": least(partition_col, "other"),
        "high": greatest(partition_col, "other"),
    }
    return df.withColumn("other", other_partition).withColumns(pair_cols).drop("other")
