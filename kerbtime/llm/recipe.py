"""Table readers, holdout folds and weights shared by the named queries and the corpus pipeline."""

from pyspark.sql import Column, DataFrame, SparkSession

from kerbtime.llm import mixing
from kerbtime.llm.labels import clean_binary_labels, held_out
from kerbtime.llm.quality import QualityModel, fit_quality_model

SOURCE_WEIGHTS = (5, 2, 1)
MIX_VOLUME = 1.5
MAX_EPOCHS = 2


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the `documents`, `labels` or `embeddings` table from `data_dir`."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str, is_holdout: Column
) -> DataFrame:
    """Read one binary label column, excluding rows in the holdout fold."""
    return clean_binary_labels(
        read_table(spark, data_dir, "labels").filter(~is_holdout), label_col
    )


def quality_holdout_fold() -> Column:
    """Return a predicate for the third of documents held out from quality model training."""
    return held_out(3, 1)


def train_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Train the quality classifier on `docs` and the training labels in `data_dir`."""
    return fit_quality_model(
        docs,
        read_training_labels(
            docs.sparkSession, data_dir, "quality", quality_holdout_fold()
        ),
    )


def compute_mix_targets(doc_sizes: DataFrame) -> DataFrame:
    """Compute the target word count for each source."""
    weights = mixing.round_robin_weights(SOURCE_WEIGHTS)
    return mixing.compute_source_targets(
        mixing.compute_source_sizes(doc_sizes), weights, MIX_VOLUME, MAX_EPOCHS
    )
