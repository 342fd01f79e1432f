"""Compute quantiles without sorting a whole column in one task."""

from fractions import Fraction
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, percentile_approx

from tapeline.functions.numbers import floor_div

# The relative rank error of an estimate is about 1 / _ACCURACY.
_ACCURACY = 10_000


def estimate_percentiles(value: Column, **quantiles: float) -> list[Column]:
    """Return one aggregate per named quantile, all computed from a single mergeable sketch."""
    percentiles = percentile_approx(
        value.cast("double"), list(quantiles.values()), _ACCURACY
    )
    return [percentiles[index].alias(name) for index, name in enumerate(quantiles)]


def exact_quantile(
    df: DataFrame, column: str, quantile: Fraction, num_bins: int = 4096
) -> int | None:
    """Return the smallest value of an integer ``column`` whose cumulative distribution is at least ``quantile``.

    Each pass builds a histogram of about ``num_bins`` bins and narrows the search to the bin containing
    the target rank, so even 64-bit values need only a few passes. Returns None if there are no values.
    """
    value = col(column)
    aggregates = [F.min(value), F.max(value), F.count(value)]
    low, high, total = df.agg(*aggregates).first()
    rank = max(ceil(quantile * total), 1)
    while low != high:
        histogram = df.filter(value.between(low, high)).groupBy(
            floor_div(value, (high - low) // num_bins + 1)
        )
        for _, bin_min, bin_max, count in sorted(histogram.agg(*aggregates).collect()):
            if rank <= count:
                low, high = bin_min, bin_max
                break
            rank -= count
    return low
