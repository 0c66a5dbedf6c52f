"""A log-frequency Bloom filter: approximate counts of 64-bit keys in a few bits each.

A count is quantised to its bit length and stored in unary by inserting the key once per level.
A lookup probes successive levels until the first miss. False positives can overestimate a count,
but the returned level is never below the true level.
"""

import numpy as np

BITS_PER_ENTRY = 12
# An entry sets this many bits within a single word, so a probe needs only one memory read.
NUM_HASHES = 5


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective bit mixer for unsigned 64-bit integers."""
    values = (values ^ values >> 30) * 0xBF58476D1CE4E5B9
    values = (values ^ values >> 27) * 0x94D049BB133111EB
    return values ^ values >> 31


def _bit_positions(
    keys: np.ndarray, level: int, num_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the word index and bit mask for each key at the given level."""
    hashes = mix64(keys + level)
    masks = np.zeros_like(hashes)
    for i in range(NUM_HASHES):
        masks |= 1 << (hashes >> 6 * i & 63)
    return ((hashes >> 32) * num_words >> 32).view(np.int64), masks


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given distinct keys and counts, and return its 64-bit words."""
    levels = np.frexp(counts)[1]
    words = np.zeros(int(levels.sum()) * BITS_PER_ENTRY // 64 + 8, np.uint64)
    for level in range(int(levels.max(initial=0))):
        keys = keys[levels > level]
        levels = levels[levels > level]
        np.bitwise_or.at(words, *_bit_positions(keys, level, len(words)))
    return words


def probe_levels(words: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the number of consecutive levels present in the filter for each key."""
    levels = np.zeros(len(keys), np.int8)
    active_indices = np.arange(len(keys))
    for level in range(63):
        word_indices, masks = _bit_positions(keys[active_indices], level, len(words))
        active_indices = active_indices[words[word_indices] & masks == masks]
        if not len(active_indices):
            break
        levels[active_indices] = level + 1
    return levels


def expected_counts(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range that each level represents."""
    return np.append(0, 1.5 * 2.0 ** np.arange(63) - 0.5)[levels]
