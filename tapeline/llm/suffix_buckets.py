"""Fixed-depth suffix sorting by bucket-pointer refinement.

Based on Schürmann and Stoye, "An Incomplex Algorithm for Fast Suffix Array Construction". Suffixes
with a common prefix share a bucket, and each has a pointer to its bucket's first slot in the
suffix array. A bucket is refined by sorting it on the pointers of the suffixes at a later offset.
The pointers are updated in place, so each refinement reuses the results of earlier ones, and
no byte of the text is read twice.
"""

import numpy as np

from tapeline.llm.arrays import (
    byte_eight_grams,
    is_run_start,
    stable_argsort,
    window_start_mask,
)

# Prefix length, in bytes, used to build the initial buckets.
_Q = 7


def _run_starts(values: np.ndarray) -> np.ndarray:
    """Return, for each element, the start index of its run of equal values."""
    return np.maximum.accumulate(
        is_run_start(values) * np.arange(len(values), dtype=np.int32)
    )


def _has_equal_neighbour(values: np.ndarray) -> np.ndarray:
    run_start_mask = is_run_start(values)
    return ~(run_start_mask & np.roll(run_start_mask, -1))


def _refine_buckets(
    suffixes: np.ndarray, pointers: np.ndarray, offset: int
) -> np.ndarray:
    """Split each bucket by the pointer ``offset`` bytes ahead and return the suffixes that still share a bucket."""
    keys = (
        pointers[suffixes].astype(np.int64) * len(pointers)
        + pointers[suffixes + offset]
    )
    order = stable_argsort(keys)
    suffixes, keys = suffixes[order], keys[order]
    pointers[suffixes] += _run_starts(keys) - _run_starts(pointers[suffixes])
    return suffixes[_has_equal_neighbour(keys)]


def _build_initial_buckets(text: bytes, depth: int) -> tuple[np.ndarray, np.ndarray]:
    grams = byte_eight_grams(text, 0).byteswap() >> 8 * (8 - depth)
    suffixes = stable_argsort(grams).astype(np.int32)
    grams = grams[suffixes]
    pointers = np.empty(len(text), np.int32)
    pointers[suffixes] = _run_starts(grams)
    return suffixes[_has_equal_neighbour(grams)], pointers


def find_shared_suffixes(
    text: bytes, boundaries: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted suffixes that share a ``length``-byte prefix crossing no boundary, and their buckets."""
    initial_depth = min(_Q, length)
    candidates, pointers = _build_initial_buckets(text, initial_depth)

    def refine(suffixes: np.ndarray, depth: int) -> np.ndarray:
        if depth == length:
            return suffixes
        next_depth = min(2 * depth, length)
        return refine(
            _refine_buckets(
                suffixes[window_start_mask(boundaries, next_depth)[suffixes]],
                pointers,
                next_depth - depth,
            ),
            next_depth,
        )

    shared_suffixes = refine(candidates, initial_depth)
    return shared_suffixes, pointers[shared_suffixes]
