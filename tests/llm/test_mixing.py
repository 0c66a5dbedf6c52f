import math

import numpy as np
import pytest
from pyspark.sql.functions import col, length, lit, spark_partition_id

from kerbtime.llm import mixing
from tests.build import create_df
from tests.compare import to_sorted_tuples
from tests.llm.corpus import DOCUMENTS_SCHEMA, uses_python_udf, with_clashing_columns

SOURCE_SIZES_SCHEMA = "source string, source_size bigint"


def sample_mixture(docs, volume: float = 1.5, **plan_kwargs):
    doc_sizes = mixing.compute_document_sizes(docs)
    weights = mixing.round_robin_weights([5, 2, 1])
    targets = mixing.compute_source_targets(
        mixing.compute_source_sizes(doc_sizes), weights, volume
    )
    return mixing.plan_mixture(doc_sizes, targets, **plan_kwargs).draw(docs), targets


def test_redistributes_excess_from_capped_sources(spark):
    sizes = create_df(
        spark, SOURCE_SIZES_SCHEMA, [(None, 500), ("b", 300), ("a", 150), ("Z", 50)]
    )
    targets = mixing.compute_source_targets(
        sizes, mixing.round_robin_weights([5, 2, 1]), 1.5, 2
    )
    # 'Z' and then 'a' are capped at twice their size, leaving 1100 of 1500 words to split 1:5.
    expected = {"Z": 100, "a": 300, "b": 1100 / 6, None: 5500 / 6}
    assert dict(to_sorted_tuples(targets, "source", "target")) == pytest.approx(
        expected
    )


def test_targets_respect_caps_and_zero_weights(spark):
    sizes = create_df(spark, SOURCE_SIZES_SCHEMA, [("a", 10), ("b", 20), ("c", 0)])
    targets = mixing.compute_source_targets(
        sizes, mixing.round_robin_weights([1, 0, 1]), 9, 2
    )
    assert to_sorted_tuples(targets, "source", "target") == [
        ("a", 20),
        ("b", 0),
        ("c", 0),
    ]


@pytest.mark.parametrize(
    ("total", "marked", "draws"), [(20, 7, 12), (9, 9, 4), (0, 0, 0)]
)
def test_hypergeometric_samples_match_pmf(spark, total, marked, draws):
    params = (lit(value).cast("bigint") for value in (total, marked, draws))
    outcome_counts = (
        spark.range(20_000)
        .groupBy(mixing.sample_hypergeometric(*params, col("id")))
        .count()
    )
    for outcome, count in outcome_counts.collect():
        combinations = math.comb(marked, outcome) * math.comb(
            total - marked, draws - outcome
        )
        assert count / 20_000 == pytest.approx(
            combinations / math.comb(total, draws), abs=0.01
        )


def test_split_quotas_assigns_each_index_once_to_balanced_random_shards(spark):
    quotas = {1: 3_000_000, 2: 1_000_000, 3: 5, 4: 0}
    allocations = mixing.split_quotas(
        create_df(spark, "stream long, quota long", quotas.items()), 300
    )
    allocations = allocations.toPandas().sort_values(["stream", "first"])
    for stream, stream_rows in allocations.groupby("stream"):
        assert [*stream_rows["first"], quotas[stream]] == [
            0,
            *stream_rows["count"].cumsum(),
        ]
    shard_sizes = allocations.groupby("shard")["count"].sum()
    assert len(shard_sizes) == 300 and shard_sizes.max() - shard_sizes.min() <= 1
    expected_std = math.sqrt(shard_sizes.mean() * 0.75 * 0.25)
    assert allocations[allocations.stream == 2]["count"].std() == pytest.approx(
        expected_std, rel=0.15
    )


def test_mixture_meets_targets_with_deterministic_shuffled_shards(spark, monkeypatch):
    sources = ["hot", "hot", "hot", "b", "c", None]
    rows = [(n, "word " * (1 + n * 7 % 40), sources[n % 6]) for n in range(3_000)]
    docs = with_clashing_columns(create_df(spark, DOCUMENTS_SCHEMA, rows))
    mixture_df, targets = sample_mixture(docs)
    assert not uses_python_udf(mixture_df)
    samples = (
        mixture_df.withColumn("partition", spark_partition_id())
        .toPandas()
        .fillna({"source": "null"})
    )
    samples["words"] = samples.text.str.len() // 5

    words_by_source = samples.groupby("source").words.sum()
    for source, target in to_sorted_tuples(targets, "source", "target"):
        assert abs(words_by_source[source or "null"] - target) <= 20
    assert not samples.duplicated(["doc_id", "epoch"]).any() and set(samples.epoch) == {
        0,
        1,
    }
    assert (samples.partition == samples.shard).all() and set(samples.key) == {"mine"}
    for _, shard in samples.groupby("shard"):
        assert shard.words.sum() == pytest.approx(samples.words.sum() / 8, rel=0.2)
        assert shard.source.nunique() == 4 and shard.position.is_monotonic_increasing
        assert (
            np.mean(shard.source.to_numpy()[1:] != shard.source.to_numpy()[:-1]) > 0.5
        )

    monkeypatch.setattr(mixing, "BROADCAST_ROWS", 0)
    rerun_df, _ = sample_mixture(docs.repartition(5))
    assert to_sorted_tuples(rerun_df, "doc_id", "shard") == to_sorted_tuples(
        mixture_df, "doc_id", "shard"
    )


def test_mixture_keeps_edge_case_documents_intact(spark):
    rows = [
        (None, "a b", "s"),
        (1, "c", "s"),
        (1, "c", "s"),
        (2, None, "s"),
        (3, "", "wordless"),
    ]
    mixture_df, _ = sample_mixture(
        create_df(spark, DOCUMENTS_SCHEMA, [*rows, (4, "d " * 500_000, "s")]),
        2,
        min_shards=1,
    )
    lengths = to_sorted_tuples(
        mixture_df.select("doc_id", length("text").alias("length"))
    )
    assert (
        lengths
        == [(1, 1)] * 4 + [(2, None)] * 2 + [(4, 1_000_000)] * 2 + [(None, 3)] * 2
    )
