"""Pipeline that turns raw documents into a mixed, tokenised training corpus.

Each stage takes (spark, docs, sf_dir) and processes the full output of the previous stage. All
stages except the last preserve the `documents` schema.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, size, struct, when

from kerbtime.llm import mixing, recipe
from kerbtime.llm.pieces import round_trip
from kerbtime.llm.sanitise import sanitise
from kerbtime.llm.simhash import drop_near_duplicates
from kerbtime.llm.texts import clean_text
from kerbtime.scratch import materialize


def _wrap_original_row(docs: DataFrame, *required_cols: str) -> DataFrame:
    """Select an operator's inputs and nest the row in `original` to avoid column name clashes."""
    return docs.select(
        *required_cols, struct("*").withField("text", lit("")).alias("original")
    )


def _restore_original_row(df: DataFrame, text_col: str) -> DataFrame:
    restored_row = col("original").withField("text", col(text_col))
    return df.select(restored_row.alias("original")).select("original.*")


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a quality score below 0.5. Keep all of them if there are no labels."""
    return docs.filter(recipe.train_quality_model(docs, sf_dir).score() >= 0.5)


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate to one row per SimHash cluster. Null and blank texts form a single cluster."""
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask PII and terms that reveal it, and recompute `n_chars` where the text changed."""
    masked = sanitise(_wrap_original_row(docs, "text"))
    length = when(size("spans") > 0, F.length("sanitised")).otherwise(
        col("original.n_chars")
    )
    updated = masked.withColumn(
        "original", col("original").withField("n_chars", length)
    )
    return _restore_original_row(updated, "sanitised")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target. Repeated documents keep their `doc_id`."""
    doc_sizes = mixing.compute_document_sizes(docs)
    mixture = mixing.plan_mixture(doc_sizes, recipe.compute_mix_targets(doc_sizes))
    return _restore_original_row(
        mixture.draw(_wrap_original_row(docs, "doc_id", "source", "text")), "text"
    )


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as SentencePiece `ids` and check the round trip. Treat null as empty."""
    encoded = round_trip("text")
    return docs.select(
        "doc_id",
        "source",
        encoded["ids"].alias("ids"),
        size(encoded["ids"]).cast("bigint").alias("n_tokens"),
        (encoded["decoded"] == clean_text()).alias("round_trips"),
    )


STAGES = [
    ("quality", keep_good_documents),
    ("near_duplicates", keep_one_of_each_group),
    ("personal_data", mask_personal_data),
    ("mixing", mix_sources),
    ("encoding", encode_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, materializing each result in shared storage."""
    docs = recipe.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), name)
    return docs
