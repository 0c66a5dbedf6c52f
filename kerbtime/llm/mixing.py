"""Mix data sources to target weights using only built-in Spark functions.

Each source is sampled in epochs, each with its own hash-based order, until it reaches its target
word count. Sampled documents are grouped into blocks, and the block count is the source's exact
quota. The output shards are recursively bisected, with a multivariate hypergeometric draw splitting
the quotas at each node. This distributes blocks as a global shuffle would, using only counts. Each
shard then takes its range of every source's permuted blocks and shuffles its documents locally.

Documents are never ranked within a source, so a dominant source does not cause task skew. Only the
source table, with one row per source, is processed in a single partition.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    asc_nulls_last,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    pmod,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    size,
    sort_array,
    sqrt,
    struct,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from kerbtime.llm.expressions import let, uniform
from kerbtime.llm.texts import WORD_PATTERN, clean_text
from kerbtime.operators.joins import join_salted
from kerbtime.scratch import materialize, materialize_with_metric

BROADCAST_ROWS = 1_000_000
CUTOFF_BINS = 128
# A prime larger than any quota, so multiplying by it modulo the quota permutes the block IDs.
_STRIDE = 2_654_435_761


def document_key() -> Column:
    """Return a document's sampling key, shared only by rows with the same ID and text."""
    return xxhash64("doc_id", "text")


def compute_document_sizes(docs: DataFrame) -> DataFrame:
    """Return each row's `doc_id`, `source`, `key` and `size` in words (0 for null text)."""
    word_count = regexp_count(clean_text(), lit(WORD_PATTERN)).cast("bigint")
    doc_sizes = docs.select(
        "doc_id", "source", document_key().alias("key"), word_count.alias("size")
    )
    return materialize(doc_sizes, "sizes")


def compute_source_sizes(doc_sizes: DataFrame) -> DataFrame:
    """Sum word counts into a `source_size` per `source`, treating null as its own source."""
    return doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size"))


def round_robin_weights(weights: Sequence[float]) -> Column:
    """Assign weights round-robin to sources sorted by code point, with nulls last."""
    source_idx = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[source_idx % len(weights)]


def compute_source_targets(
    source_sizes: DataFrame,
    weight: Column,
    volume: float = 1.0,
    max_epochs: float = 2.0,
) -> DataFrame:
    """Add each source's `target`: its weighted share of `volume` times the total word count.

    Targets are capped at `max_epochs` times the source size, and the excess is redistributed by
    weight until none exceeds its cap. A source without a positive weight gets a target of 0.
    """
    cap = col("source_size") * float(max_epochs)
    window = Window.orderBy(try_divide(cap, "weight"), "source")
    capped_words = F.sum(when(col("weight") > 0, cap)).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    remaining_words = F.sum("source_size").over(full_window) * float(volume) - coalesce(
        capped_words, lit(0.0)
    )
    remaining_weight = F.sum("weight").over(
        window.rowsBetween(0, Window.unboundedFollowing)
    )
    # Capping too few or too many sources underestimates words per unit weight, so take the maximum.
    words_per_weight = coalesce(F.max("per_weight").over(full_window), lit(0.0))
    target = least(cap, words_per_weight * col("weight"))
    return materialize(
        source_sizes.select(
            "source", "source_size", greatest(weight, lit(0.0)).alias("weight")
        )
        .withColumn("per_weight", try_divide(remaining_words, remaining_weight))
        .select("source", "source_size", target.alias("target")),
        "targets",
    )


def join_lookup(df: DataFrame, table: DataFrame, keys: list[str]) -> DataFrame:
    """Join a materialized numeric lookup table: broadcast up to `BROADCAST_ROWS`, else salted."""
    if table.count() <= BROADCAST_ROWS:
        return df.join(broadcast(table), keys)
    return join_salted(df, table, keys)


def source_stream_id() -> Column:
    """Hash `source` to a non-null numeric join key."""
    return xxhash64("source").alias("stream")


def _plan_streams(
    doc_sizes: DataFrame, targets: DataFrame, block_words: float, seed: int
) -> DataFrame:
    """Compute each source's full `epochs`, partial-epoch `cut`, `blocks` per epoch and `quota`.

    The cutoff is the last draw that brings the word count closer to the target. Successively finer
    histograms of the draws locate its bin, until that bin has few enough documents to sort.
    """
    epochs = floor(col("target") / col("source_size"))
    streams = materialize(
        targets.filter("target > 0 AND source_size > 0").select(
            source_stream_id(),
            epochs.alias("epochs"),
            (col("target") - epochs * col("source_size")).alias("wanted"),
            ceil(col("source_size") / block_words).alias("blocks"),
        ),
        "streams",
    )
    draws = join_lookup(
        doc_sizes.select(source_stream_id(), "key", "size"), streams, ["stream"]
    ).select(
        "stream", "wanted", "size", uniform("key", "epochs", lit(seed)).alias("draw")
    )

    def compute_remaining_words(df: DataFrame, order_col: str) -> DataFrame:
        preceding_words = F.sum("size").over(
            Window.partitionBy("stream").orderBy(order_col)
        ) - col("size")
        totals = df.groupBy("stream", "wanted", order_col).agg(
            F.sum("size").alias("size")
        )
        return totals.withColumn("wanted", col("wanted") - preceding_words)

    for level in range(1, math.ceil(math.log(doc_sizes.count() + 1, CUTOFF_BINS))):
        binned = draws.withColumn("bin", floor(col("draw") * CUTOFF_BINS**level))
        boundary_bins = (
            compute_remaining_words(binned, "bin")
            .filter("wanted > 0 AND wanted <= size")
            .drop("size")
        )
        candidates = join_lookup(
            binned.drop("wanted"), materialize(boundary_bins, "bins"), ["stream", "bin"]
        )
        draws = materialize(candidates, "draws")
    cutoffs = (
        compute_remaining_words(draws, "draw")
        .groupBy("stream")
        .agg(
            coalesce(
                F.max(when(col("wanted") > col("size") / 2, col("draw"))),
                F.min("draw") - 2.0**-53,
            ).alias("cut")
        )
    )
    partial_blocks = coalesce(floor(col("cut") * col("blocks")) + 1, lit(0))
    quota = col("epochs") * col("blocks") + partial_blocks
    return (
        streams.join(cutoffs, "stream", "left")
        .withColumn("quota", quota)
        .drop("wanted")
    )


def sample_hypergeometric(
    total: Column, successes: Column, draws: Column, seed: Column
) -> Column:
    """Sample how many of `successes` items appear in `draws` from `total`, without replacement.

    Uses weighted reservoir sampling over outcomes within eight standard deviations of the mean.
    Each weight is derived from the previous one using the ratio of their probabilities.
    """
    population = greatest(total, lit(1))
    mean = successes / population * draws
    margin = (
        8 * sqrt(mean * (1 - successes / population) * (1 - draws / population)) + 8
    )
    lower_bound = greatest(lit(0), draws + successes - total, floor(mean - margin))
    upper_bound = least(draws, successes, ceil(mean + margin))

    def make_state(sample: Column, weight: Column, weight_sum: Column) -> Column:
        return struct(
            sample.alias("chosen"), weight.alias("weight"), weight_sum.alias("seen")
        )

    def update_state(acc: Column, outcome: Column) -> Column:
        weight_sum = acc.seen + acc.weight
        sample = when(
            uniform(seed, outcome) * weight_sum < acc.weight, outcome
        ).otherwise(acc.chosen)
        failures_left = total - successes - draws + outcome
        ratio = (
            (successes - outcome)
            / (outcome + 1)
            * (draws - outcome)
            / (failures_left + 1)
        )
        return make_state(sample, acc.weight * ratio, weight_sum)

    initial_state = make_state(lower_bound, lit(1.0), lit(0.0))
    return aggregate(
        sequence(lower_bound, upper_bound),
        initial_state,
        update_state,
        lambda acc: acc.chosen,
    )


def split_quotas(quotas: DataFrame, num_shards: int, seed: int = 0) -> DataFrame:
    """Split each `stream`'s `quota` across shards with nearly equal block counts.

    Each row assigns a `shard` the `count` slots starting at `first`. The ranges cover every slot
    exactly once.
    """

    def make_share(stream: Column, start: Column, count: Column) -> Column:
        return struct(
            stream.alias("stream"), start.alias("first"), count.alias("count")
        )

    def make_node(shard: Column, width: Column, shares: Column) -> Column:
        non_empty = F.filter(shares, lambda share: share["count"] > 0)
        return struct(
            shard.alias("shard"), width.alias("width"), non_empty.alias("shares")
        )

    def make_state(total: Column, draws: Column, drawn: Column) -> Column:
        return struct(total.alias("total"), draws.alias("draws"), drawn.alias("drawn"))

    shard, width = col("shard"), col("width")
    left_width = shiftright(width, 1)

    def sample_source(acc: Column, share: Column) -> Column:
        draw_seed = xxhash64(lit(seed), shard, width, share.stream)
        return let(
            sample_hypergeometric(acc.total, share["count"], acc.draws, draw_seed),
            lambda n: make_state(
                acc.total - share["count"], acc.draws - n, array_append(acc.drawn, n)
            ),
        )

    def split_node(drawn: Column) -> Column:
        left = zip_with(
            "shares",
            drawn,
            lambda share, n: make_share(share.stream, share["first"], n),
        )
        right = zip_with(
            "shares",
            drawn,
            lambda share, n: make_share(
                share.stream, share["first"] + n, share["count"] - n
            ),
        )
        return array(
            make_node(shard, left_width, left),
            make_node(shard + left_width, width - left_width, right),
        )

    zero = lit(0).cast("bigint")
    total = aggregate("shares", zero, lambda acc, share: acc + share["count"])
    initial_state = make_state(
        total, floor(total * left_width / width), array().cast("array<bigint>")
    )
    children = inline(
        aggregate(
            "shares", initial_state, sample_source, lambda acc: split_node(acc.drawn)
        )
    )

    shares = sort_array(collect_list(make_share(col("stream"), zero, col("quota"))))
    nodes = quotas.agg(make_node(lit(0), lit(num_shards), shares).alias("root")).select(
        "root.*"
    )
    for depth in range(1, (num_shards - 1).bit_length() + 1):
        nodes = nodes.select(children).filter(size("shares") > 0)
        if depth % 8 == 0:
            nodes = nodes.repartition(256, "shard")
    return nodes.select("shard", inline("shares"))


@dataclass(frozen=True)
class MixturePlan:
    """Sampling parameters for each source, and the `shard` assigned to each `block`."""

    streams: DataFrame
    placements: DataFrame
    shards: int
    seed: int

    def draw(self, docs: DataFrame, key: Column | None = None) -> DataFrame:
        """Return one row per sampled document occurrence, with `epoch`, `shard` and `position`.

        Partition `n` holds shard `n`, sorted by the random `position`. `docs` must be the input to
        `compute_document_sizes`, or its output with the `key` column passed as `key`. Rows with the
        same ID and text are sampled together. Texts are never truncated, and empty texts are
        sampled like any other.
        """
        key = (document_key() if key is None else key).alias("key")
        keyed_docs = docs.select(struct("*").alias("doc"), source_stream_id(), key)
        draw = uniform("key", "epoch", lit(self.seed))
        num_blocks = col("blocks")
        sampled_docs = (
            join_lookup(keyed_docs, self.streams, ["stream"])
            .withColumn("epoch", explode(sequence(lit(0), "epochs")))
            .filter((col("epoch") < col("epochs")) | (draw <= col("cut")))
            .withColumn("block", col("epoch") * num_blocks + floor(draw * num_blocks))
        )
        output_doc = (
            col("doc")
            .withField("epoch", col("epoch"))
            .withField("shard", col("shard"))
            .withField("position", uniform("key", "epoch", "shard", lit(self.seed)))
        )
        return (
            join_lookup(sampled_docs, self.placements, ["stream", "block"])
            .select(output_doc.alias("doc"))
            .select("doc.*")
            .repartitionById(self.shards, "shard")
            .sortWithinPartitions("position")
        )


def plan_mixture(
    doc_sizes: DataFrame,
    targets: DataFrame,
    shard_words: int = 8_000_000,
    min_shards: int = 8,
    blocks_per_shard: int = 64,
    seed: int = 0,
) -> MixturePlan:
    """Build a deterministic plan from `compute_document_sizes` and `compute_source_targets` output.

    Each source is within half a document (including its exact duplicates) of its target. Sources
    with no words or no target are skipped, and empty input produces an empty mixture.
    """
    total_words = targets.agg(F.sum(ceil("target"))).first()[0] or 0
    num_shards = max(min_shards, math.ceil(total_words / shard_words))
    block_words = max(total_words / num_shards / blocks_per_shard, 1.0)
    streams, max_quota = materialize_with_metric(
        _plan_streams(doc_sizes, targets, block_words, seed), "quotas", F.max("quota")
    )
    if max_quota >= _STRIDE:
        raise ValueError(
            "Too many blocks; raise shard_words or lower blocks_per_shard."
        )

    slot = explode(sequence("first", col("first") + col("count") - 1))
    offset = pmod(xxhash64("stream", lit(seed)), "quota")
    block = (col("place") * _STRIDE + offset) % col("quota")
    placements = (
        join_lookup(split_quotas(streams, num_shards, seed), streams, ["stream"])
        .withColumn("place", slot)
        .select("stream", block.alias("block"), "shard")
    )
    return MixturePlan(streams, materialize(placements, "placements"), num_shards, seed)
