"""Queries that run each operator on a full table, read from `<sf_dir>/<name>.parquet`."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    concat_ws,
    lit,
    lower,
    lpad,
    sha2,
    size,
    sort_array,
    struct,
    transform,
)

from kerbtime.llm import mixing, recipe
from kerbtime.llm.embedding_dedup import find_embedding_near_duplicates
from kerbtime.llm.labels import held_out
from kerbtime.llm.language_model import fit_language_model
from kerbtime.llm.neighbours import find_nearest_neighbours
from kerbtime.llm.personal_spans import PII_PATTERNS
from kerbtime.llm.pieces import round_trip
from kerbtime.llm.recipe import read_table
from kerbtime.llm.sanitise import sanitise
from kerbtime.llm.simhash import find_near_duplicate_groups
from kerbtime.llm.token_counts import count_tokens
from kerbtime.llm.toxicity import fit_toxicity_model
from kerbtime.operators.joins import join_salted


def piece_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its ids and decoded text."""
    encoded = round_trip("text")
    return read_table(spark, sf_dir, "documents").select(
        "doc_id",
        size(encoded["ids"]).cast("bigint").alias("n_tokens"),
        sha2(concat_ws(",", encoded["ids"].cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2(encoded["decoded"], 256).alias("decoded_sha256"),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group same-label embeddings connected by a cosine similarity of at least 0.93."""
    return find_embedding_near_duplicates(
        read_table(spark, sf_dir, "embeddings"), threshold=0.93
    )


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for each `vec_id` divisible by 20."""
    embeddings = read_table(spark, sf_dir, "embeddings")
    return find_nearest_neighbours(
        embeddings, embeddings.filter("vec_id % 20 = 0"), k=20
    )


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII counts by kind and all spans that sanitisation would redact."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span.kind.isin(*kinds))

    def format_spans(spans: Column) -> Column:
        formatted = transform(
            spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
        )
        return concat_ws(",", formatted)

    return sanitise(
        read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in PII_PATTERNS
        ),
        sha2(format_spans(filter_spans(*PII_PATTERNS)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the word count sampled from each document, with its source's size and target."""
    doc_sizes = mixing.compute_document_sizes(read_table(spark, sf_dir, "documents"))
    targets = recipe.compute_mix_targets(doc_sizes)
    stream = mixing.source_stream_id()
    assignments = (
        mixing.plan_mixture(doc_sizes, targets)
        .draw(doc_sizes, col("key"))
        .groupBy(stream, "key")
        .agg(sort_array(collect_set(struct("epoch", "shard")))["shard"].alias("shards"))
    )
    docs_with_targets = mixing.join_lookup(
        doc_sizes.select("doc_id", "size", "key", stream),
        targets.select(stream, "source_size", "target"),
        ["stream"],
    )
    shards = coalesce("shards", array())
    return join_salted(
        docs_with_targets, assignments, ["stream", "key"], "left"
    ).select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (col("size") * size(shards)).alias("taken"),
        concat_ws(",", shards).alias("shards"),
    )


def _predict_fold(docs: DataFrame, is_holdout: Column, score: Column) -> DataFrame:
    scored = docs.select("doc_id", is_holdout.alias("held_out"), score.alias("score"))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, holding out a fifth of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = held_out(5, 0)
    model = fit_toxicity_model(
        docs, recipe.read_training_labels(spark, sf_dir, "toxic", is_holdout)
    )
    return _predict_fold(docs, is_holdout, model.score())


def quality_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's probability of high quality, holding out a third of the labels."""
    docs = read_table(spark, sf_dir, "documents")
    return _predict_fold(
        docs,
        recipe.quality_holdout_fold(),
        recipe.train_quality_model(docs, sf_dir).score(),
    )


def token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's pre-token count, unigram token count and log probability."""
    docs = read_table(spark, sf_dir, "documents")
    return count_tokens(docs.select("doc_id", "source", "text")).drop("text")


def simhash_groups(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's SimHash of three-word shingles and its group at Hamming distance 3."""
    groups = find_near_duplicate_groups(read_table(spark, sf_dir, "documents"))
    return groups.withColumn("fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0")))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log probability under a model trained with a seventh held out."""
    docs = read_table(spark, sf_dir, "documents")
    is_holdout = held_out(7, 2)
    model = fit_language_model(docs.filter(~is_holdout))
    return model.score(docs).select(
        "doc_id",
        is_holdout.alias("held_out"),
        "n_tokens",
        "n_known",
        lit(model.train_tokens).cast("bigint").alias("train_tokens"),
        "base_score",
        "score",
    )
