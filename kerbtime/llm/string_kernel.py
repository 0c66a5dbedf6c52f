"""A gap-weighted subsequence kernel between words and a fixed list of landmark words.

A word's features are its three-character subsequences, including start and end markers. Each
skipped character multiplies an occurrence's weight by `DECAY`, so a word with inserted letters
stays similar to the original. The kernel is normalised and raised to the power `DEGREE`.
"""

import itertools
from collections.abc import Iterator, Sequence

import numpy as np

from kerbtime.llm.arrays import chunk_by_size, concat_ranges, run_starts

DECAY = 0.7
MAX_SKIPPED = 2
DEGREE = 3
# With boundary markers, a block holds at most 2 ** 12 words, so word indices fit in 12 bits.
BLOCK_CHARACTERS = 8192

_FEATURE_BITS = 48
# Odd multipliers used to hash the three characters of a subsequence.
_HASH_MULTIPLIERS = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9)

SparseMatrix = tuple[np.ndarray, np.ndarray, np.ndarray]


def _features(words: Sequence[str]) -> SparseMatrix:
    """Return a block's L2-normalised feature vectors as sparse (row, feature, weight) arrays."""
    padded = "".join(f"^{word}$" for word in words)
    codes = np.frombuffer(padded.encode("utf-32-le"), "<u4").astype(np.uint64)
    word_ids = np.repeat(
        np.arange(len(words), dtype=np.uint64), [len(word) + 2 for word in words]
    )
    first, second, third = (codes * multiplier for multiplier in _HASH_MULTIPLIERS)
    occurrences = []
    for middle, last in itertools.combinations(range(1, MAX_SKIPPED + 3), 2):
        idx = np.flatnonzero(word_ids[:-last] == word_ids[last:])
        feature = (
            first[idx] + second[idx + middle] + third[idx + last] >> 64 - _FEATURE_BITS
        )
        occurrences.append((word_ids[idx] << _FEATURE_BITS | feature) << 4 | last - 2)
    packed = np.sort(np.concatenate(occurrences))
    starts = run_starts(packed >> 4)
    weights = np.add.reduceat((DECAY ** np.arange(16))[packed & 15], starts)
    rows, features = np.divmod((packed[starts] >> 4).view(np.int64), 1 << _FEATURE_BITS)
    return (
        rows,
        features,
        weights / np.sqrt(np.bincount(rows, np.square(weights)))[rows],
    )


def _chunk_words(words: Sequence[str]) -> Iterator[slice]:
    return chunk_by_size(np.array([len(word) + 2 for word in words]), BLOCK_CHARACTERS)


class LandmarkKernel:
    """An inverted index from subsequences to landmarks. Requires at least one landmark."""

    def __init__(self, landmarks: Sequence[str]):
        self.landmarks = list(landmarks)
        entries = []
        for block in _chunk_words(landmarks):
            rows, features, weights = _features(landmarks[block])
            entries.append((rows + block.start, features, weights))
        rows, features, weights = map(np.concatenate, zip(*entries))
        order = np.argsort(features, kind="stable")
        self._holders = rows[order]
        self._weights = weights[order]
        self._features, self._starts, self._sizes = np.unique(
            features[order], return_index=True, return_counts=True
        )

    def blocks(self, words: Sequence[str]) -> Iterator[np.ndarray]:
        """Yield the word-by-landmark kernel matrix in row blocks of bounded size."""
        num_landmarks = len(self.landmarks)
        for block in _chunk_words(words):
            rows, features, weights = _features(words[block])
            idx = np.searchsorted(self._features, features).clip(
                0, len(self._features) - 1
            )
            matched = np.flatnonzero(self._features[idx] == features)
            sizes = self._sizes[idx[matched]]
            postings = concat_ranges(self._starts[idx[matched]], sizes)
            cosines = np.bincount(
                np.repeat(rows[matched] * num_landmarks, sizes)
                + self._holders[postings],
                np.repeat(weights[matched], sizes) * self._weights[postings],
                (block.stop - block.start) * num_landmarks,
            ).reshape(-1, num_landmarks)
            yield np.einsum(",".join(["ij"] * DEGREE) + "->ij", *[cosines] * DEGREE)

    def matrix(self, words: Sequence[str]) -> np.ndarray:
        """Return the full word-by-landmark kernel matrix."""
        return np.vstack([np.empty((0, len(self.landmarks))), *self.blocks(words)])
