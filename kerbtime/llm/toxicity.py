"""Toxicity classification with a sentence-level string-kernel support vector machine (SVM).

The kernel of two sentences is the sum of the subsequence kernels of their distinct words. A
Nystroem approximation with a few hundred landmark words makes the SVM linear: a sentence's margin
is a sum over its words, and each distinct word is evaluated once per worker. To handle obfuscation,
non-letter characters are stripped and spaced-out letters are joined; the kernel itself tolerates
inserted letters. A text gets the maximum score of its sentences, and a long sentence gets the
maximum over a sliding window of `SENTENCE_WORDS` words.
"""

import itertools
import random
from collections import Counter
from collections.abc import Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    avg,
    broadcast,
    col,
    desc,
    exp,
    explode,
    first,
    flatten,
    row_number,
    rpad,
    size,
    sort_array,
    transform,
    xxhash64,
)

from kerbtime.llm.arrays import to_list_array, concat_ranges, run_starts
from kerbtime.llm.frames import bounded_sample
from kerbtime.llm.string_kernel import LandmarkKernel
from kerbtime.llm.texts import WordCache, TokenizedTexts, map_texts, split_words
from kerbtime.scratch import materialize, materialize_with_metric

# Longer sentences are chunked to this size for training and scored with a sliding window this wide.
SENTENCE_WORDS = 16
STEM_LENGTHS = (4, 5, 6, 7, 9)
# Minimum class-balanced fraction of a stem's documents that must be toxic for it to be predictive.
STEM_PRECISION = 0.82
MAX_CANDIDATES = 12
SENTENCE_BATCH_SIZE = 500


@dataclass(frozen=True)
class TrainingSettings:
    """Size limits and regularisation for training.

    At most `documents` labelled documents are sampled per class. From these, the SVM is trained on
    at most `sentences` sentences per class, plus up to the same number of hard negatives.
    """

    documents: int = 3000
    sentences: int = 6000
    landmarks: int = 512
    penalty: float = 1.0


class _Sentences(NamedTuple):
    """Dictionary-encoded sentences.

    Sentence `i` belongs to text `owner[i]` and holds the next `sizes[i]` words of `distinct[index]`.
    """

    distinct: pa.Array
    index: np.ndarray
    sizes: np.ndarray
    owner: np.ndarray


def _normalise_words(texts: pa.Array) -> tuple[TokenizedTexts, np.ndarray]:
    """Return lowercase, letters-only words and their sentence ids, joining spaced-out letters."""
    tokens, word_ids, text_ids = split_words(pc.replace_substring(texts, "\n", " . "))
    letters = pc.replace_substring_regex(pc.utf8_lower(tokens), r"\PL+", "")
    ends_sentence = np.asarray(pc.match_substring_regex(tokens, r"[.!?]$"))[word_ids]
    lengths = pc.utf8_length(letters).to_numpy()[word_ids]
    sentence_ids = (np.cumsum(ends_sentence) - ends_sentence + text_ids)[lengths > 0]
    word_ids = word_ids[lengths > 0]
    text_ids = text_ids[lengths > 0]
    is_single_letter = lengths[lengths > 0] == 1

    starts = run_starts(
        np.where(is_single_letter, -1 - text_ids, np.arange(len(word_ids)))
    )
    run_sizes = np.diff(starts, append=len(word_ids))
    letter_runs = to_list_array(
        letters.take(word_ids[np.repeat(run_sizes > 1, run_sizes)]),
        run_sizes[run_sizes > 1],
    )
    joined = pc.binary_join(letter_runs, pa.scalar("", letters.type))
    word_ids = word_ids[starts]
    text_ids = text_ids[starts]
    sentence_ids = sentence_ids[starts]
    word_ids[run_sizes > 1] = len(letters) + np.arange(len(joined))
    words = pa.concat_arrays([letters, joined]).dictionary_encode()
    return (
        TokenizedTexts(words.dictionary, words.indices.to_numpy()[word_ids], text_ids),
        sentence_ids,
    )


def _split_sentences(texts: pa.Array) -> _Sentences:
    """Return the distinct normalised words of each non-empty sentence, chunking long sentences."""
    words, sentence_ids = _normalise_words(texts)
    starts = run_starts(sentence_ids)
    positions = np.arange(len(sentence_ids)) - np.repeat(
        starts, np.diff(starts, append=len(sentence_ids))
    )
    is_chunk_start = positions % SENTENCE_WORDS == 0
    packed = np.sort((np.cumsum(is_chunk_start) - 1) << 32 | words.index)
    packed = packed[run_starts(packed)]
    sizes = np.bincount(packed >> 32)
    return _Sentences(
        words.distinct, packed & 0xFFFFFFFF, sizes, words.owner[is_chunk_start]
    )


def _window_sums(
    words: TokenizedTexts, sentence_ids: np.ndarray, values: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Sum `values` over the distinct words in each sliding window of each sentence.

    Return the text index and the sum for every window.
    """
    starts = run_starts(sentence_ids)
    lengths = np.diff(starts, append=len(sentence_ids))
    window_counts = (lengths - SENTENCE_WORDS).clip(0) + 1
    window_starts = concat_ranges(starts, window_counts)
    lengths = np.repeat(lengths, window_counts)

    order = np.argsort(words.index, kind="stable")
    last_seen = np.full(len(sentence_ids), -1)
    last_seen[order[1:]] = np.where(np.diff(words.index[order]) == 0, order[:-1], -1)
    values = values[words.index]
    sums = np.zeros(len(window_starts))
    for offset in range(SENTENCE_WORDS):
        idx = np.minimum(window_starts + offset, len(sentence_ids) - 1)
        sums += np.where(
            (offset < lengths) & (last_seen[idx] < window_starts), values[idx], 0
        )
    return words.owner[window_starts], sums


def _sentence_lists(texts: pa.Array) -> pa.Array:
    sentences = _split_sentences(texts)
    words = to_list_array(
        sentences.distinct.cast(pa.string()).take(sentences.index), sentences.sizes
    )
    return to_list_array(words, np.bincount(sentences.owner, minlength=len(texts)))


def extract_sentences(text: Column | str) -> Column:
    """Split a text into the SVM's input sentences, each a sorted array of distinct words."""
    sentences = map_texts(text, lambda: _sentence_lists, "array<array<string>>")
    return transform(sentences, lambda words: sort_array(words))


@dataclass(frozen=True)
class ToxicityModel:
    """An SVM with landmark weights and a bias. `slope` and `shift` map its margin to log odds."""

    kernel: LandmarkKernel
    weights: np.ndarray
    bias: float
    slope: float = 2.0
    shift: float = 0.0

    def word_margins(self, words: Sequence[str]) -> np.ndarray:
        """Return each word's contribution to a sentence's margin."""
        return np.concatenate(
            [[], *(block @ self.weights for block in self.kernel.blocks(words))]
        )

    def _margins(self, texts: pa.Array, cache: WordCache) -> pa.Array:
        normalised, sentence_ids = _normalise_words(texts)
        words = normalised.distinct.to_numpy(zero_copy_only=False)
        margin_by_word = cache.covering(
            words, lambda missing: self.word_margins(missing).tolist()
        )
        values = np.fromiter(map(margin_by_word.__getitem__, words), np.float64)
        text_ids, margins = _window_sums(normalised, sentence_ids, values)
        max_margins = np.zeros(len(texts))
        starts = run_starts(text_ids)
        max_margins[text_ids[starts]] = np.maximum.reduceat(margins, starts)
        return pa.array(max_margins + self.bias)

    def margin(self, text: Column | str = "text") -> Column:
        """Return the maximum sentence margin in the full text, or the bias if it has no letters."""
        return map_texts(
            text, lambda: partial(self._margins, cache=WordCache()), "double"
        )

    def score(self, text: Column | str = "text") -> Column:
        """Return the probability that the full text is toxic. Null is scored as an empty string."""
        return 1 / (1 + exp(-(self.margin(text) * self.slope + self.shift)))


def _build_prior_model(toxic: int, clean: int) -> ToxicityModel:
    """Build a constant model that predicts the smoothed prior of the toxic class."""
    shift = float(np.log((toxic + 1) / (clean + 1)))
    return ToxicityModel(LandmarkKernel(["none"]), np.zeros(1), 0.0, 0.0, shift)


def _fit_linear_svm(
    points: np.ndarray, targets: np.ndarray, penalty: float
) -> np.ndarray:
    """Fit linear SVM weights to +1/-1 `targets` using Newton's method on the primal problem."""

    def loss(weights: np.ndarray) -> float:
        slack = (1 - targets * (points @ weights)).clip(0)
        return weights @ weights / penalty + slack @ slack

    weights, ridge = np.zeros(points.shape[1]), np.eye(points.shape[1]) / penalty
    for _ in range(50):
        is_support = targets * (points @ weights) < 1
        support_batches = (
            points[rows] for rows in np.array_split(np.flatnonzero(is_support), 16)
        )
        hessian = sum((batch.T @ batch for batch in support_batches), ridge)
        step = np.linalg.solve(hessian, (targets * is_support) @ points) - weights
        weights = min((weights + step / 2**halvings for halvings in range(6)), key=loss)
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _fit_calibration_slope(margins: np.ndarray, labels: np.ndarray) -> float:
    """Find the slope that minimises log loss, keeping the decision boundary at margin 0."""
    slopes = np.geomspace(0.25, 4, 33)
    losses = np.logaddexp(0, np.outer(slopes, np.where(labels, -margins, margins))).sum(
        axis=1
    )
    return float(slopes[losses.argmin()])


def _rank_toxic_words(toxic: list[list[str]], clean: list[list[str]]) -> list[str]:
    """Rank words in toxic sentences by smoothed toxic-to-clean frequency ratio, highest first."""
    toxic_counts, clean_counts = (
        Counter(itertools.chain(*sentences)) for sentences in (toxic, clean)
    )
    return sorted(
        toxic_counts,
        key=lambda word: (-toxic_counts[word] / (clean_counts[word] + 2), word),
    )


def _augment_with_insertion(
    words: list[str], ranks: dict[str, int], rng: random.Random
) -> list[str]:
    """Return the sentence with a random letter inserted into its top-ranked toxic word."""
    top_word = min(words, key=ranks.get)
    position = rng.randint(1, max(len(top_word) - 1, 1))
    obfuscated = top_word[:position] + rng.choice("".join(words)) + top_word[position:]
    return [obfuscated if word == top_word else word for word in words]


def _mine_hard_negatives(
    model: ToxicityModel, clean: list[list[str]], limit: int
) -> list[str]:
    """Return the words in clean sentences that contribute most to false positives."""
    word_counts = Counter(itertools.chain(*clean))
    error_scores = model.word_margins(list(word_counts)).clip(0) ** 3 * list(
        word_counts.values()
    )
    return [word for _, word in sorted(zip(-error_scores, word_counts))[:limit]]


def _train_svm(
    toxic: list[list[str]],
    clean: list[list[str]],
    settings: TrainingSettings,
    hard_negative_words: Sequence = (),
) -> ToxicityModel:
    """Train the SVM, adding a copy of each toxic sentence augmented with an inserted letter."""
    toxic_words = _rank_toxic_words(toxic, clean)
    kernel = LandmarkKernel(
        list(dict.fromkeys([*hard_negative_words, *toxic_words]))[: settings.landmarks]
    )
    eigenvalues, eigenvectors = np.linalg.eigh(kernel.matrix(kernel.landmarks))
    projection = eigenvectors[:, eigenvalues > 1e-6] / np.sqrt(
        eigenvalues[eigenvalues > 1e-6]
    )

    ranks = dict(zip(toxic_words, range(len(toxic_words))))
    rng = random.Random(0)
    examples = [
        *clean,
        *toxic,
        *(_augment_with_insertion(words, ranks, rng) for words in toxic),
    ]
    points = np.ones((len(examples), projection.shape[1] + 1))
    for start in range(0, len(examples), SENTENCE_BATCH_SIZE):
        batch = examples[start : start + SENTENCE_BATCH_SIZE]
        kernel_matrix = kernel.matrix([word for words in batch for word in words])
        sums = [
            rows.sum(axis=0)
            for rows in np.split(kernel_matrix, np.cumsum(list(map(len, batch)))[:-1])
        ]
        points[start : start + len(batch), :-1] = sums @ projection
    targets = np.where(np.arange(len(examples)) < len(clean), -1.0, 1.0)
    weights = _fit_linear_svm(points, targets, settings.penalty)
    return ToxicityModel(kernel, projection @ weights[:-1], float(weights[-1]))


def fit_on_sentences(
    sentences: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a model on rows of `words` (see `extract_sentences`) and `label` (1 toxic, 0 clean).

    Sentences are deduplicated first. If either class is empty, every text gets the same score.
    """
    distinct_sentences = materialize(
        sentences.filter(size("words") > 0).select("words", "label").distinct(),
        "sentences",
    )
    clean, toxic = class_dfs = [
        distinct_sentences.filter(col("label") == label) for label in (0, 1)
    ]
    class_counts = [df.count() for df in class_dfs]
    if not all(class_counts):
        return _build_prior_model(toxic=class_counts[1], clean=class_counts[0])

    def collect_sentences(df: DataFrame) -> list[list[str]]:
        return df.select("words").toArrow()["words"].to_pylist()

    clean_sample, toxic_sample = (
        collect_sentences(
            bounded_sample(df, settings.sentences, xxhash64("words"), count)
        )
        for df, count in zip((clean, toxic), class_counts)
    )
    initial_model = _train_svm(toxic_sample, clean_sample, settings)
    # Filtering before the limit would compute the margin twice, in two Python workers per task.
    hard_negatives = collect_sentences(
        clean.withColumn("margin", initial_model.margin(array_join("words", " ")))
        .orderBy(desc("margin"), "words")
        .limit(settings.sentences)
        .filter("margin > -0.9")
    )
    hard_negative_words = _mine_hard_negatives(
        initial_model, hard_negatives, settings.landmarks // 2
    )
    return _train_svm(
        toxic_sample, clean_sample + hard_negatives, settings, hard_negative_words
    )


def label_sentences(examples: DataFrame) -> DataFrame:
    """Derive sentence labels from a size-limited DataFrame of documents with `text` and `label`.

    All sentences in a clean document are labelled clean. Each toxic document contributes up to
    `MAX_CANDIDATES` word stems that best separate toxic from clean documents. Sentences in toxic
    documents are labelled toxic if they contain any candidate stem and are dropped otherwise.
    """
    tokenized_docs, toxic_fraction = materialize_with_metric(
        examples.withColumn("document", xxhash64("text"))
        .dropDuplicates(["document", "label"])
        .select("label", "document", extract_sentences("text").alias("sentences")),
        "split",
        avg("label"),
    )
    sentences = tokenized_docs.select(
        "label", "document", explode("sentences").alias("words")
    )

    def explode_stems(df: DataFrame, words: Column) -> DataFrame:
        stems = transform(
            words, lambda word: array([rpad(word, n, " ") for n in STEM_LENGTHS])
        )
        return df.withColumn("stem", explode(array_distinct(flatten(stems))))

    stems = explode_stems(tokenized_docs, array_distinct(flatten("sentences")))
    toxic = F.sum("label")
    clean = F.sum(1 - col("label"))
    precision = toxic / (
        toxic + clean * toxic_fraction / max(1 - toxic_fraction, 1e-9) + 0.5
    )
    stem_scores = stems.groupBy("stem").agg(
        (toxic * F.pow(precision, 8)).alias("strength"), precision.alias("precision")
    )
    predictive_stems = stem_scores.filter(col("precision") >= STEM_PRECISION)
    rank_window = Window.partitionBy("document").orderBy(desc("strength"), "stem")
    is_near_best = 3 * col("strength") >= first("strength").over(rank_window)
    candidate_stems = (
        stems.filter("label = 1")
        .join(predictive_stems, "stem")
        .withColumn(
            "nominated",
            is_near_best & (row_number().over(rank_window) <= MAX_CANDIDATES),
        )
        .filter("nominated")
        .select("stem")
    )
    # The broadcast is bounded to at most `MAX_CANDIDATES` stems per example.
    toxic_sentences = explode_stems(sentences.filter("label = 1"), col("words")).join(
        broadcast(materialize(candidate_stems.distinct(), "stems")), "stem", "left_semi"
    )
    return (
        toxic_sentences.select(*sentences.columns)
        .union(sentences.filter("label = 0"))
        .drop("document")
    )


def fit_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: TrainingSettings = TrainingSettings()
) -> ToxicityModel:
    """Fit a model on the `docs` that have a row in `labels`, as returned by `clean_binary_labels`.

    The SVM is trained on the labelled sentences of a bounded sample, then calibrated by fitting a
    logistic curve to the sampled documents' margins. Null texts are treated as empty. Duplicate ids
    are counted once, using the lexicographically smallest text.

    If either class is empty, every text gets the smoothed prior of label 1 (0.5 with no examples).
    If no stem separates the classes, every text is classified as clean.
    """
    labels = materialize(
        labels.join(docs.select("doc_id").distinct(), "doc_id"), "labels"
    )
    class_dfs = [labels.filter(col("label") == label) for label in (0, 1)]
    class_counts = [df.count() for df in class_dfs]
    if not all(class_counts):
        return _build_prior_model(toxic=class_counts[1], clean=class_counts[0])

    clean, toxic = (
        bounded_sample(df, settings.documents, xxhash64("doc_id"), count)
        for df, count in zip(class_dfs, class_counts)
    )
    examples = materialize(
        docs.select("doc_id", "text")
        .join(broadcast(clean.union(toxic)), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text")),
        "examples",
    )
    model = fit_on_sentences(label_sentences(examples), settings)
    margins, true_labels = map(
        np.asarray, examples.select(model.margin(), "label").toArrow().columns
    )
    return replace(model, slope=_fit_calibration_slope(margins, true_labels))
