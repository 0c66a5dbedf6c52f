"""Score texts with an n-gram language model stored in a log-frequency Bloom filter.

A text is tokenized into ASCII-lowercased words followed by an end token. N-gram counts are
pre-aggregated within tasks, then hash-partitioned into shards of bounded size. Each shard holds one
part of the filter, plus exact unigram counts for a baseline score. The filter is broadcast if it
fits within a size limit. Otherwise, the lookup keys are shuffled to the shards, which gives the
same scores.
"""

import itertools
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    collect_list,
    flatten,
    monotonically_increasing_id,
    octet_length,
    sort_array,
    struct,
)

from kerbtime.llm.arrays import to_list_array, run_starts
from kerbtime.llm.bloom import build_filter, expected_counts, mix64, probe_levels
from kerbtime.llm.texts import SLICE_BYTES, split_words, text_slices, clean_text
from kerbtime.scratch import materialize, materialize_with_metric

SHARD_TEXT_BYTES = 32 << 20
MAX_BROADCAST_BYTES = 192 << 20
# Shards are broadcast in bundles large enough that a worker's allocator releases their memory.
BUNDLE_BYTES = 33 << 20
COUNT_BATCH_SIZE = 1 << 20

# Keys are hashes with the lowest bit set for unigrams and cleared for higher-order n-grams.
_BEGIN, _END = (xxhash.xxh64_intdigest(marker) | 1 for marker in (b" begin", b" end"))
_SHARD_COLUMNS = ("filter", "tokens", "counts")
_SCORE_SCHEMA = "n_tokens bigint, n_known bigint, base_score double, score double"

Shard = tuple[bytes, bytes, bytes]
Counts = tuple[np.ndarray, np.ndarray]
ProbeResults = tuple[np.ndarray, np.ndarray]


class _Ngrams:
    """The n-grams ending at each token in a batch of texts, each prefixed with a begin token.

    `keys` holds the sorted distinct hashes, and `index[n - 1]` maps each position to its n-gram.
    Positions with too few preceding tokens fall back to the lower-order n-gram.
    """

    def __init__(self, texts: pa.Array, order: int):
        vocab, indices, doc_indices = split_words(pc.ascii_lower(texts))
        vocab_bytes = vocab.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxhash.xxh64_intdigest, vocab_bytes), np.uint64) | 1
        lengths = np.bincount(doc_indices, minlength=len(texts)) + 2
        doc_offsets = np.cumsum(lengths) - lengths
        tokens = np.full(lengths.sum(), _END, np.uint64)
        tokens[doc_offsets] = _BEGIN
        tokens[np.arange(len(indices)) + 2 * doc_indices + 1] = hashes[indices]

        self.owner = np.repeat(np.arange(len(texts)), lengths)
        self.place = np.arange(len(tokens)) - doc_offsets[self.owner]
        ngrams = [tokens]
        for context_len in range(1, order):
            higher_order = mix64(mix64(np.roll(ngrams[-1], 1)) + tokens) >> 1 << 1
            ngrams.append(np.where(self.place >= context_len, higher_order, ngrams[-1]))
        self.keys, indices = np.unique(ngrams, return_inverse=True)
        self.index = indices.reshape(order, -1)

    def counts(self) -> np.ndarray:
        """Return the number of occurrences of each key."""
        has_full_context = self.place >= np.arange(len(self.index))[:, None]
        return np.bincount(self.index[has_full_context], minlength=len(self.keys))

    def by_shard(self, num_shards: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted IDs of the shards the keys map to, and the number of keys in each."""
        shard_ids = ((self.keys >> 32) * num_shards >> 32).view(np.int64)
        starts = run_starts(shard_ids)
        return shard_ids[starts], np.diff(starts, append=len(shard_ids))


def _sum_by_key(partial_counts: list[Counts]) -> Counts:
    keys, counts = map(np.concatenate, zip(*partial_counts))
    sort_order = np.argsort(keys)
    keys = keys[sort_order]
    counts = counts[sort_order]
    starts = run_starts(keys)
    return keys[starts], np.add.reduceat(counts, starts, dtype=np.int64)


def merge_counts(
    partial_counts: Iterable[Counts], at_once: int = COUNT_BATCH_SIZE
) -> Counts:
    """Merge partial counts into sorted distinct keys and their totals.

    A common n-gram appears in every slice of the corpus, so counts are merged incrementally to
    keep memory proportional to the number of distinct keys.
    """
    buffer = [(np.empty(0, np.uint64), np.empty(0, np.int32))]
    num_pending = 0
    for partial in partial_counts:
        buffer.append(partial)
        num_pending += len(partial[0])
        if num_pending >= max(at_once, len(buffer[0][0])):
            buffer, num_pending = [_sum_by_key(buffer)], 0
    return _sum_by_key(buffer) if num_pending else buffer[0]


def _build_shard(
    shard: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    keys, counts = merge_counts(
        (
            batch["keys"].flatten().to_numpy().view(np.uint64),
            batch["counts"].flatten().to_numpy(),
        )
        for batch in batches
    )
    is_unigram = keys & 1 == 1
    count_dtype = np.min_scalar_type(counts.max())
    arrays = (
        build_filter(keys, counts),
        keys[is_unigram],
        counts[is_unigram].astype(count_dtype),
    )
    in_vocab = is_unigram & (keys != _BEGIN)
    yield pa.record_batch(
        {
            "shard": [shard[0].as_py()],
            **{name: [array.tobytes()] for name, array in zip(_SHARD_COLUMNS, arrays)},
            "distinct": [int(in_vocab.sum())],
            "total": [int(counts[in_vocab].sum())],
        }
    )


def _probe_shard(shard: Shard | None, keys: np.ndarray) -> ProbeResults:
    """Look up each key's Bloom filter level and each unigram's exact count in a shard."""
    exact_counts = np.zeros(len(keys), np.int64)
    if shard is None:
        return np.zeros(len(keys), np.int8), exact_counts
    bloom_filter, tokens = (np.frombuffer(buffer, np.uint64) for buffer in shard[:2])
    if len(tokens):
        counts = np.frombuffer(shard[2], f"u{len(shard[2]) // len(tokens)}")
        unigram_idx = np.flatnonzero(keys & 1)
        pos = np.searchsorted(tokens, keys[unigram_idx]).clip(0, len(tokens) - 1)
        exact_counts[unigram_idx] = np.where(
            tokens[pos] == keys[unigram_idx], counts[pos], 0
        )
    return probe_levels(bloom_filter, keys), exact_counts


@dataclass(frozen=True)
class _Scorer:
    """Scoring parameters for tasks. `total` and `distinct` are training token counts."""

    order: int
    shards: int
    total: int
    distinct: int
    novelty: float

    def probabilities(self, ngrams: _Ngrams, levels: np.ndarray) -> np.ndarray:
        """Return the probability at each position, interpolating each order with the one below.

        As in Witten-Bell smoothing, the lower order is weighted by the context's number of distinct
        successors, estimated from its count using Heaps' law. An n-gram's frequency is capped at
        that of its prefix and suffix, which corrects most Bloom filter false positives.
        """
        ngram_levels = levels[ngrams.index[0]]
        probs = (expected_counts(ngram_levels).clip(0, self.total) + 1) / self.outcomes
        for context_len, indices in enumerate(ngrams.index[1:], 1):
            context_levels = np.where(
                ngrams.place >= context_len, np.roll(ngram_levels, 1), 0
            )
            ngram_levels = np.minimum(
                levels[indices], np.minimum(ngram_levels, context_levels)
            )
            counts = expected_counts(np.arange(64))
            successors = (self.novelty * (counts + 1) ** 0.75)[context_levels]
            probs = (counts[ngram_levels] + successors * probs) / (
                counts[context_levels] + successors
            )
        return probs

    @property
    def outcomes(self) -> int:
        return self.total + self.distinct + 1

    def score(
        self, docs: pa.RecordBatch, probe: Callable[[_Ngrams], ProbeResults]
    ) -> pa.RecordBatch:
        ngrams = _Ngrams(docs["text"], self.order)
        levels, exact_counts = probe(ngrams)
        counts = exact_counts[ngrams.index[0]]
        is_token = ngrams.place > 0

        def sum_by_doc(values: np.ndarray) -> np.ndarray:
            return np.bincount(ngrams.owner, values * is_token)

        return pa.record_batch(
            {
                "doc_id": docs["doc_id"],
                "n_tokens": sum_by_doc(is_token).astype(np.int64),
                "n_known": sum_by_doc(counts > 0).astype(np.int64),
                "base_score": sum_by_doc(np.log10((counts + 1) / self.outcomes)),
                "score": sum_by_doc(np.log10(self.probabilities(ngrams, levels))),
            }
        )


def _slice_batches(
    batches: Iterator[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    return (
        batch[rows]
        for batch in batches
        for rows in text_slices(batch["text"], slice_bytes)
    )


def _probe_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Look up each row's `keys`. Rows must be sorted by shard, with each shard's data row first."""
    shard_cache: dict[int, Shard] = {}
    for batch in batches:
        results = []
        for row_idx, (shard, keys) in enumerate(
            zip(batch["shard"].to_pylist(), batch["keys"])
        ):
            if keys.is_valid:
                results.append(
                    _probe_shard(
                        shard_cache.get(shard), keys.values.to_numpy().view(np.uint64)
                    )
                )
            else:
                shard_cache = {
                    shard: tuple(
                        batch[name][row_idx].as_py() for name in _SHARD_COLUMNS
                    )
                }
        if results:
            output = batch.select(["chunk", "shard"]).filter(batch["keys"].is_valid())
            for name, values in zip(("levels", "exact"), zip(*results)):
                list_array = to_list_array(
                    np.concatenate(values), list(map(len, values))
                )
                output = output.append_column(name, list_array)
            yield output


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model: the materialized shard table, its size in bytes, and its scorer."""

    table: DataFrame
    size: int
    scorer: _Scorer

    @property
    def train_tokens(self) -> int:
        """The number of training tokens, including end tokens."""
        return self.scorer.total

    def score(
        self, docs: DataFrame, broadcast_bytes: int = MAX_BROADCAST_BYTES
    ) -> DataFrame:
        """Return `doc_id`, `n_tokens`, `n_known`, `base_score` and `score` for each row.

        Both scores are log10 probabilities of the whole text: `score` uses the n-gram model, and
        `base_score` uses exact unigram counts with add-one smoothing. A null or empty text is
        scored as a single end token. IDs are only passed through, so may be null or duplicated.
        """
        texts = docs.select("doc_id", clean_text().alias("text"))
        schema = (
            f"doc_id {texts.schema['doc_id'].dataType.simpleString()}, {_SCORE_SCHEMA}"
        )
        score_fn = (
            self._score_by_broadcast
            if self.size <= broadcast_bytes
            else self._score_by_shuffle
        )
        return score_fn(texts, schema)

    def _broadcast(self) -> Callable[[int], Shard | None]:
        """Broadcast all shards and return a function that looks one up by ID on a worker."""
        sc = self.table.sparkSession.sparkContext
        broadcasts = []
        shard_locations = {}
        bundle = bytearray()
        for row in self.table.toLocalIterator():
            offsets = [len(bundle)]
            for name in _SHARD_COLUMNS:
                bundle += row[name]
                offsets.append(len(bundle))
            shard_locations[row["shard"]] = len(broadcasts), offsets
            bundle += bytes(-len(bundle) % 8)
            if len(bundle) >= BUNDLE_BYTES:
                broadcasts.append(sc.broadcast(bundle))
                bundle = bytearray()
        broadcasts.append(sc.broadcast(bundle))

        def get_shard(shard: int) -> Shard | None:
            if shard not in shard_locations:
                return None
            bundle_idx, offsets = shard_locations[shard]
            buffer = memoryview(broadcasts[bundle_idx].value)
            return tuple(
                buffer[start:end] for start, end in itertools.pairwise(offsets)
            )

        return get_shard

    def _score_by_broadcast(self, texts: DataFrame, schema: str) -> DataFrame:
        scorer, get_shard = self.scorer, self._broadcast()

        def probe(ngrams: _Ngrams) -> ProbeResults:
            shard_ids, sizes = ngrams.by_shard(scorer.shards)
            results = map(
                _probe_shard,
                map(get_shard, shard_ids),
                np.split(ngrams.keys, np.cumsum(sizes)),
            )
            return tuple(map(np.concatenate, zip(*results)))

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            # Release unused Arrow buffers and use smaller slices to leave memory for the filter.
            pa.default_memory_pool().release_unused()
            return (
                scorer.score(docs, probe)
                for docs in _slice_batches(batches, SLICE_BYTES // 4)
            )

        return texts.mapInArrow(score_batches, schema)

    def _score_by_shuffle(self, texts: DataFrame, schema: str) -> DataFrame:
        """Shuffle each chunk's distinct n-grams to their shards, then join and score the results."""
        scorer = self.scorer

        def pack_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for docs in _slice_batches(batches):
                yield pa.record_batch(
                    {"docs": to_list_array(docs.to_struct_array(), [len(docs)])}
                )

        def build_probes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for chunk_id, docs in zip(batch["chunk"], batch["docs"]):
                    ngrams = _Ngrams(docs.values.field("text"), scorer.order)
                    shard_ids, sizes = ngrams.by_shard(scorer.shards)
                    keys = to_list_array(ngrams.keys.view(np.int64), sizes)
                    chunk_ids = pa.repeat(chunk_id, len(shard_ids))
                    yield pa.record_batch(
                        {"chunk": chunk_ids, "shard": shard_ids, "keys": keys}
                    )

        def score_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for docs, levels, exact_counts in zip(
                    batch["docs"], batch["levels"], batch["exact"]
                ):
                    results = levels.values.to_numpy(), exact_counts.values.to_numpy()
                    doc_batch = pa.RecordBatch.from_struct_array(docs.values)
                    yield scorer.score(doc_batch, lambda _, results=results: results)

        packed = texts.mapInArrow(
            pack_chunks, f"docs array<{texts.schema.simpleString()}>"
        )
        chunks = materialize(
            packed.withColumn("chunk", monotonically_increasing_id()), "chunks"
        )
        sorted_results = sort_array(collect_list(struct("shard", "levels", "exact")))
        probe_results = (
            chunks.mapInArrow(
                build_probes, "chunk bigint, shard bigint, keys array<bigint>"
            )
            .unionByName(
                self.table.select("shard", *_SHARD_COLUMNS), allowMissingColumns=True
            )
            .repartition(scorer.shards, "shard")
            .sortWithinPartitions("shard", asc_nulls_first("chunk"))
            .mapInArrow(
                _probe_batches,
                "chunk long, shard long, levels array<byte>, exact array<long>",
            )
            .groupBy("chunk")
            .agg(
                *(
                    flatten(sorted_results[name]).alias(name)
                    for name in ("levels", "exact")
                )
            )
        )
        return chunks.join(probe_results, "chunk").mapInArrow(score_batches, schema)


def fit_language_model(
    docs: DataFrame,
    order: int = 2,
    novelty: float = 16.0,
    shard_bytes: int = SHARD_TEXT_BYTES,
) -> LanguageModel:
    """Fit a model on all n-grams up to `order` in the full texts of `docs`, including duplicates.

    A higher `novelty` gives less weight to long contexts. One shard is created per `shard_bytes`
    of text per n-gram order. A model fitted on no documents scores every text as 0.
    """
    texts = docs.select(clean_text().alias("text"))
    text_bytes = texts.agg(F.sum(octet_length("text") + 1)).first()[0] or 1
    num_shards = math.ceil(text_bytes * order / shard_bytes)

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slice_batches(batches):
            ngrams = _Ngrams(batch["text"], order)
            shard_ids, sizes = ngrams.by_shard(num_shards)
            keys = ngrams.keys.view(np.int64)
            counts = ngrams.counts().astype(np.int32)
            yield pa.record_batch(
                {
                    "shard": shard_ids,
                    "keys": to_list_array(keys, sizes),
                    "counts": to_list_array(counts, sizes),
                }
            )

    shard_table, size_bytes = materialize_with_metric(
        texts.mapInArrow(
            count_ngrams, "shard bigint, keys array<bigint>, counts array<int>"
        )
        .repartition(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(
            _build_shard,
            "shard long, filter binary, tokens binary, counts binary, distinct long, total long",
        ),
        "ngrams",
        F.sum(sum(map(octet_length, _SHARD_COLUMNS))),
    )
    num_tokens, vocab_size = shard_table.agg(F.sum("total"), F.sum("distinct")).first()
    return LanguageModel(
        shard_table,
        size_bytes,
        _Scorer(order, num_shards, num_tokens or 0, vocab_size or 0, novelty),
    )
