"""Executor-side computation of correlation matrix tiles.

A tile holds the returns of two symbol groups, ``left`` and ``right``, as one row per symbol and
time block. On the matrix diagonal the two groups are the same. Rows must be sorted by tile and
block, and only one block is held in memory at a time.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pandas as pd

# A variance below this fraction of the mean square is rounding error, so the series is treated as constant.
_EPSILON = 1e-12


class TileEdges(NamedTuple):
    """A tile's sorted symbols and, for each correlated pair, its two indexes, overlap count and correlation."""

    symbols: np.ndarray
    a: np.ndarray
    b: np.ndarray
    shared: np.ndarray
    correlation: np.ndarray


def _build_return_matrices(
    rows: list, times: np.ndarray, symbol_index: dict[str, int]
) -> np.ndarray:
    """Build a block's symbol-by-time return matrix and presence mask. Adds new symbols to ``symbol_index`` in place."""
    for row in rows:
        symbol_index.setdefault(row.symbol, len(symbol_index))
    values, mask = matrices = np.zeros((2, len(symbol_index), len(times)))
    for row in rows:
        indices = symbol_index[row.symbol], np.searchsorted(times, row.times)
        values[indices], mask[indices] = row.returns, 1
    return matrices


def _compute_tile_edges(
    tile: Iterable, min_overlap: int, threshold: float
) -> TileEdges:
    left_index = {}
    right_index = {}
    sums = np.zeros((6, 0, 0))
    for _, block in groupby(tile, attrgetter("block")):
        rows = list(block)
        times = np.unique(np.concatenate([row.times for row in rows]))
        x, mask_x = _build_return_matrices(
            [row for row in rows if row.group == row.left], times, left_index
        )
        y, mask_y = _build_return_matrices(
            [row for row in rows if row.group == row.right], times, right_index
        ).transpose(0, 2, 1)
        sums = np.pad(
            sums,
            [
                (0, 0),
                (0, len(left_index) - sums.shape[1]),
                (0, len(right_index) - sums.shape[2]),
            ],
        )
        # Multiplying by the other side's mask restricts each sum to the pair's overlapping timestamps.
        sums += [
            mask_x @ mask_y,
            x @ mask_y,
            mask_x @ y,
            x**2 @ mask_y,
            mask_x @ y**2,
            x @ y,
        ]

    overlap, sum_x, sum_y, sum_xx, sum_yy, sum_xy = sums
    scaled_var_x = overlap * sum_xx - sum_x**2
    scaled_var_y = overlap * sum_yy - sum_y**2
    has_variance = (scaled_var_x > _EPSILON * overlap * sum_xx) & (
        scaled_var_y > _EPSILON * overlap * sum_yy
    )
    correlation = (overlap * sum_xy - sum_x * sum_y) / np.sqrt(
        np.where(has_variance, scaled_var_x * scaled_var_y, 1)
    )
    is_correlated = has_variance & (overlap >= min_overlap) & (correlation >= threshold)
    a, b = np.nonzero(
        np.triu(is_correlated, 1) if left_index == right_index else is_correlated
    )
    symbols, codes = np.unique(
        np.array([*left_index, *right_index], object), return_inverse=True
    )
    return TileEdges(
        symbols,
        codes[a],
        codes[len(left_index) + b],
        overlap[a, b].astype("int64"),
        correlation[a, b].clip(-1, 1),
    )


def iter_tile_edges(
    batches: Iterable[pd.DataFrame], min_overlap: int, threshold: float
) -> Iterator[TileEdges]:
    """Yield the edges of each tile in a partition."""
    rows = (row for batch in batches for row in batch.itertuples(index=False))
    return (
        _compute_tile_edges(tile, min_overlap, threshold)
        for _, tile in groupby(rows, attrgetter("left", "right"))
    )


def linked_pairs(links: TileEdges) -> pd.DataFrame:
    """Return one row per correlated symbol pair in a tile."""
    symbols, a, b, overlap, correlation = links
    return pd.DataFrame(
        {
            "a": symbols[a],
            "b": symbols[b],
            "shared_returns": overlap,
            "correlation": correlation,
        }
    )


def local_groups(links: TileEdges) -> pd.DataFrame:
    """Return each connected symbol's degree within a tile and the smallest symbol in its local component."""
    symbols, a, b, _, _ = links
    roots = np.arange(len(symbols))
    while (roots[a] != roots[b]).any():
        np.minimum.at(
            roots, np.maximum(roots[a], roots[b]), np.minimum(roots[a], roots[b])
        )
        roots = roots[roots]
    degrees = np.bincount(np.concatenate([a, b]), minlength=len(symbols))
    return pd.DataFrame(
        {"symbol": symbols, "leader": symbols[roots], "links": degrees}
    )[degrees > 0]
