"""Array expressions that have no built-in Spark equivalent."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

_SCAN_BLOCK_SIZE = 128


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once for ``body``; Spark would recompute it at every use in a lambda."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the running sums or maxima, starting from 0, of an integer array bound by ``let``.

    Appending to an array copies it, so a naive scan is quadratic. This scans small blocks instead,
    seeding each with the combined totals of the preceding blocks.
    """

    def scan(items: Column, initial: Column) -> Column:
        return F.aggregate(
            items,
            F.array(initial),
            lambda acc, x: F.array_append(acc, combine(F.element_at(acc, -1), x)),
        )

    def reduce_block(block: Column) -> Column:
        return F.aggregate(block, F.lit(0), lambda acc, x: combine(acc, x))

    def scan_blocks(blocks: Column) -> Column:
        seeds = F.slice(
            scan(F.transform(blocks, reduce_block), F.lit(0)), 1, F.size(blocks)
        )
        block_scans = F.zip_with(blocks, seeds, scan)
        return F.flatten(
            F.transform(block_scans, lambda sums: F.slice(sums, 2, _SCAN_BLOCK_SIZE))
        )

    block_starts = F.sequence(F.lit(1), F.size(values) + 1, F.lit(_SCAN_BLOCK_SIZE))
    return let(
        F.transform(
            block_starts, lambda start: F.slice(values, start, _SCAN_BLOCK_SIZE)
        ),
        scan_blocks,
    )
