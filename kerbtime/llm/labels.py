"""Held-out folds and training labels for the classifiers and the language model."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, crc32


def held_out(num_folds: int, fold: int) -> Column:
    """Check whether the CRC-32 of the `doc_id` string modulo `num_folds` is `fold`; false if null."""
    return (crc32(col("doc_id").cast("string")) % num_folds).eqNullSafe(fold)


def clean_binary_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one `label` per `doc_id`, dropping non-binary values and ids with conflicting labels."""
    return (
        labels.filter(col("doc_id").isNotNull() & col(label_col).isin(0, 1))
        .groupBy("doc_id")
        .agg(
            F.min(label_col).cast("int").alias("label"),
            F.max(label_col).alias("highest"),
        )
        .filter(col("label") == col("highest"))
        .drop("highest")
    )
