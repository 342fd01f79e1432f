"""Range filters for data skipping, limiting a large table scan to values that other rows could match."""

from collections.abc import Iterable
from heapq import nlargest
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from tapeline.functions.numbers import floor_div

# With many more ranges, Spark's generated code for the filter becomes too large for the JVM to compile.
MAX_RANGES = 16

_MAX_BLOCKS = 1 << 16
_WIDENING_FACTOR = 256
_SMALLEST, _LARGEST = -(2**63), 2**63 - 1


def _occupied_blocks(rows: DataFrame, column: str, width: int) -> list[tuple[int, int]]:
    """Return each non-empty block's min and max, increasing ``width`` until at most ``_MAX_BLOCKS`` remain."""
    while True:
        blocks = rows.filter(col(column).isNotNull()).groupBy(
            floor_div(col(column), width)
        )
        block_bounds = blocks.agg(
            F.min(column).alias("low"), F.max(column).alias("high")
        ).take(_MAX_BLOCKS + 1)
        if len(block_bounds) <= _MAX_BLOCKS:
            return sorted((block.low, block.high) for block in block_bounds)
        width = min(width * _WIDENING_FACTOR, _LARGEST)


def compute_covering_ranges(
    rows: DataFrame, column: str, width: int
) -> list[tuple[int, int]]:
    """Return at most ``MAX_RANGES`` ranges that cover every value of an integer ``column``.

    The ranges exclude the largest gaps wider than ``width``. Unlike a single min-to-max range,
    they stay selective when the data contains outliers.
    """
    blocks = _occupied_blocks(rows, column, width)
    if not blocks:
        return []
    gaps = [
        (high, low) for (_, high), (low, _) in pairwise(blocks) if low - high > width
    ]
    widest_gaps = nlargest(MAX_RANGES - 1, gaps, key=lambda gap: gap[1] - gap[0])
    bounds = sorted(
        [blocks[0][0], *[bound for gap in widest_gaps for bound in gap], blocks[-1][1]]
    )
    return list(zip(bounds[::2], bounds[1::2], strict=True))


def get_dense_range(
    low: int | None, high: int | None, num_rows: int
) -> list[tuple[int, int]] | None:
    """Return ``[(low, high)]``, or None if ``low`` is None or ``num_rows`` cannot fill half of the range."""
    return [(low, high)] if low is not None and high - low < 2 * num_rows else None


def in_ranges(column: str, ranges: Iterable[tuple[int, int]]) -> Column:
    """Build a filter for values in ``ranges``. Predicate pushdown skips non-matching Parquet row groups and pages."""
    predicates = [
        f"`{column}` >= {max(low, _SMALLEST)}L AND `{column}` <= {min(high, _LARGEST)}L"
        for low, high in ranges
    ]
    return expr(" OR ".join(predicates) or "false") & col(column).isNotNull()


def build_range_filter(
    rows: DataFrame, column: str, width: int, before: int = 0, after: int = 0
) -> Column:
    """Build a filter covering ``[value - before, value + after]`` for each value in ``rows``, with few false positives."""
    return in_ranges(
        column,
        [
            (low - before, high + after)
            for low, high in compute_covering_ranges(rows, column, width)
        ],
    )
