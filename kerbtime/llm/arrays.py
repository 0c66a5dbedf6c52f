"""Small NumPy helpers for the code that runs inside tasks."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges of the given starts and lengths, one after the other."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )


def chunk_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Consecutive runs of items whose sizes add up to `limit` at most; a larger item runs alone."""
    ends, start = np.cumsum(sizes), 0
    while start < len(sizes):
        fitting = np.searchsorted(
            ends, ends[start] - sizes[start] + limit, side="right"
        )
        stop = max(int(fitting), start + 1)
        yield slice(start, stop)
        start = stop


def run_starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    changes = np.ones(len(values), bool)
    changes[1:] = values[1:] != values[:-1]
    return np.flatnonzero(changes)


def to_list_array(
    values: np.ndarray | pa.Array, lengths: np.ndarray | list[int]
) -> pa.ListArray:
    """Cut `values` into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), values
    )


class UnionFind:
    """Union-find over the numbers below `size`. `root` names the smallest member of each set."""

    def __init__(self, size: int):
        self.root = np.arange(size)

    def join(self, left: np.ndarray, right: np.ndarray) -> None:
        """Unite the sets of each pair."""
        while (apart := self.root[left] != self.root[right]).any():
            left = self.root[left[apart]]
            right = self.root[right[apart]]
            np.minimum.at(self.root, np.maximum(left, right), np.minimum(left, right))
            while (self.root != (above := self.root[self.root])).any():
                self.root = above
