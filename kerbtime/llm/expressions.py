"""Column expression helpers for operators that use only built-in Spark functions."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    concat,
    element_at,
    flatten,
    greatest,
    lit,
    sequence,
    shiftrightunsigned,
    size,
    transform,
    xxhash64,
)

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Apply `body` to `value`, evaluating `value` only once even if `body` uses it in a loop."""
    return transform(array(value), body)[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima of a non-negative integer array, with a leading zero.

    Appending copies the array, so long arrays are scanned in blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        return aggregate(
            items,
            array(initial),
            lambda acc, x: array_append(acc, combine(element_at(acc, -1), x)),
        )

    def split_into_blocks(items: Column) -> Column:
        starts = sequence(lit(1), greatest(size(items), lit(1)), lit(_SCAN_BLOCK_SIZE))
        return transform(starts, lambda start: F.slice(items, start, _SCAN_BLOCK_SIZE))

    def scan_blocks(blocks: Column) -> Column:
        totals = transform(blocks, lambda block: aggregate(block, lit(0), combine))
        return let(
            scan(totals, lit(0)),
            lambda prefixes: flatten(
                transform(
                    blocks,
                    lambda block, i: F.slice(
                        scan(block, prefixes[i]), 2, _SCAN_BLOCK_SIZE
                    ),
                )
            ),
        )

    return concat(array(lit(0)), let(let(values, split_into_blocks), scan_blocks))


def uniform(*seeds: Column | str) -> Column:
    """Return a deterministic pseudorandom number in [0, 1) by hashing the seeds."""
    return shiftrightunsigned(xxhash64(*seeds), 11) / float(1 << 53)
