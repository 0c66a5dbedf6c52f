"""Word tokenization and helpers for applying Python functions to texts in size-limited batches."""

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8

from kerbtime.llm.arrays import chunk_by_size

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
SLICE_BYTES = 2 << 20
CACHE_BYTES = 120 << 20
# Approximate memory use of a cached word and its value, per entry and per character.
_ENTRY_BYTES, _CHARACTER_BYTES = 150, 6


def clean_text(column: Column | str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(column, lit("")))


def text_slices(texts: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Group whole texts into slices of at most `limit` bytes. A longer text gets its own slice."""
    return chunk_by_size(pc.binary_length(texts).to_numpy(), limit)


def map_texts(
    text: Column | str,
    mapper_factory: Callable[[], Callable[[pa.Array], pa.Array]],
    return_type: str,
) -> Column:
    """Compute one value per text by applying the mapper from `mapper_factory` to slices of texts.

    The mapper is cached in a broadcast variable, which a Python worker retains across tasks. It is
    therefore created once per worker, and anything it caches is reused for the whole stage.
    """
    mapper_cache = SparkSession.active().sparkContext.broadcast([])

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        if not mapper_cache.value:
            mapper_cache.value.append(mapper_factory())
        (mapper,) = mapper_cache.value
        for texts in batches:
            for text_slice in text_slices(texts):
                yield mapper(texts[text_slice])

    return arrow_udf(map_batches, return_type)(clean_text(text))


class WordCache:
    """A cache of per-word values, limited to approximately `limit` bytes.

    An entry limit would not bound memory: in scripts without spaces, a word is a whole paragraph.
    A full cache shrinks to half the limit. The newest entries are evicted first, because common
    words tend to appear early.
    """

    def __init__(self, limit: int = CACHE_BYTES):
        self.limit = limit
        self.values = {}
        self.characters = 0

    @property
    def size(self) -> int:
        """The estimated cache size in bytes."""
        return len(self.values) * _ENTRY_BYTES + self.characters * _CHARACTER_BYTES

    def covering(
        self, words: Iterable[str], compute: Callable[[list[str]], list]
    ) -> dict:
        """Return a mapping containing all the distinct `words`, calling `compute` on cache misses.

        The mapping is only valid until the next call, which may evict entries.
        """
        if self.size > self.limit:
            while self.size > self.limit // 2:
                self.characters -= len(self.values.popitem()[0])
        if missing := [word for word in words if word not in self.values]:
            self.values.update(zip(missing, compute(missing)))
            self.characters += sum(map(len, missing))
        return self.values


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words in order: word `i` is `distinct[index[i]]` in text `owner[i]`."""

    distinct: pa.Array
    index: np.ndarray
    owner: np.ndarray


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace. Equivalent to finding all matches of `WORD_PATTERN`."""
    word_lists = pc.ascii_split_whitespace(texts)
    encoded = word_lists.flatten().dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    non_empty = (pc.binary_length(encoded.dictionary).to_numpy() > 0)[word_ids]
    return TokenizedTexts(
        encoded.dictionary,
        word_ids[non_empty],
        pc.list_parent_indices(word_lists).to_numpy()[non_empty],
    )
