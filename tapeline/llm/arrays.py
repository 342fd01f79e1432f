"""NumPy utilities for hashing, grouping and slicing, used within tasks on a few megabytes of data at a time."""

import numpy as np
import pyarrow as pa

# 2^64 divided by the golden ratio: an odd multiplier that mixes every input bit into the high bits.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective hash, to unsigned 64-bit values."""
    values = values ^ values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def byte_eight_grams(text: bytes, padding: int) -> np.ndarray:
    """Return the 8-byte window at each offset of ``text`` plus ``padding`` trailing zeros, as little-endian integers."""
    return np.ndarray(
        len(text) + padding, "<u8", text + bytes(padding + 7), strides=(1,)
    )


def stable_argsort(keys: np.ndarray) -> np.ndarray:
    """Return the indices that stably sort non-negative integer keys.

    NumPy uses radix sort for keys of up to 16 bits. For wider keys, packing the index into the low bits
    and sorting is three times as fast as ``argsort``. If packing truncates the keys, a second pass over
    the nearly sorted keys completes the sort.
    """
    max_key = int(keys.max(initial=0))
    index_bits = len(keys).bit_length()
    if max_key < 1 << 16:
        return np.argsort(keys.astype(np.min_scalar_type(max_key)), kind="stable")
    truncated_bits = max(0, max_key.bit_length() + index_bits - 64)
    packed = keys.astype(np.uint64, copy=False) >> truncated_bits << index_bits
    packed |= np.arange(len(keys), dtype=np.uint64)
    packed.sort()
    packed &= (1 << index_bits) - 1
    order = packed.view(np.int64)
    return order[np.argsort(keys[order], kind="stable")] if truncated_bits else order


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=mask[1:])
    return mask


def run_length_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Run-length encode ``values``, returning the n run values and the n + 1 offsets that delimit the runs."""
    starts = np.flatnonzero(is_run_start(values))
    return values[starts], np.append(starts, len(values))


def union(*arrays: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values across all arrays."""
    return run_length_encode(np.sort(np.concatenate(arrays)))[0]


def factorize(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the first index of each distinct key, in key order, and each element's code (its key's dense rank from 0)."""
    order = stable_argsort(keys)
    is_first = is_run_start(keys[order])
    codes = np.empty(len(keys), np.int32)
    codes[order] = np.cumsum(is_first, dtype=np.int32) - 1
    return order[is_first], codes.astype(np.intp)


def invert_permutation(permutation: np.ndarray) -> np.ndarray:
    """Return the inverse permutation, which restores the original order."""
    inverse = np.empty(len(permutation), np.int32)
    inverse[permutation] = np.arange(len(permutation), dtype=np.int32)
    return inverse


def sums(codes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Sum integer ``values`` by group, using the ``codes`` from ``factorize``."""
    return np.bincount(codes, values).astype(np.int64)


def lengths_to_offsets(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert the lengths of consecutive segments to their start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges ``[start, start + length)`` into one array."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def merge_spans(starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Merge overlapping or adjacent half-open spans into sorted, disjoint spans."""
    starts, ends = np.sort(starts), np.sort(ends)
    has_gap = np.ones(len(starts) + 1, bool)
    has_gap[1:-1] = starts[1:] > ends[:-1]
    return starts[has_gap[:-1]], ends[has_gap[1:]]


def span_mask(starts: np.ndarray, ends: np.ndarray, size: int) -> np.ndarray:
    """Return a mask of length ``size`` marking the positions covered by any of the half-open spans."""
    edges = np.column_stack(merge_spans(starts, ends)).ravel().clip(0, size)
    return np.repeat(
        np.arange(len(edges) + 1) % 2 == 1, np.diff(edges, prepend=0, append=size)
    )


def window_start_mask(offsets: np.ndarray, window_size: int) -> np.ndarray:
    """Return a mask of the positions where a window can start without crossing a boundary in ``offsets``."""
    return ~span_mask(offsets - window_size + 1, offsets, offsets[-1])


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from ``data``, with elements delimited by the byte ``offsets``."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data).ravel()),
    ]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)
