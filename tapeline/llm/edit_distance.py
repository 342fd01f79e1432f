"""Myers' bit-parallel edit distance ("A Fast Bit-Vector Algorithm for Approximate String Matching")."""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from typing import TypeVar

import numpy as np

Bits = TypeVar("Bits", int, np.ndarray)


def iter_edit_distances(
    match_masks: Iterable[Bits], pattern_length: Bits
) -> Iterator[Bits]:
    """For each text position, yield the minimum edit distance from the pattern to a substring ending there.

    ``match_masks`` holds a bitmask of the matching pattern positions for each text character. Python
    integers support any ``pattern_length``. With uint64 arrays, each element represents a separate
    pattern of up to 64 characters, matched against its own text.
    """
    last_bit = pattern_length - 1
    full_mask = 1 << last_bit | (1 << last_bit) - 1
    vert_pos = full_mask
    vert_neg = full_mask & 0
    distance = pattern_length
    for match_mask in match_masks:
        diag_zero = (
            ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask | vert_neg
        )
        horiz_pos = vert_neg | ~(diag_zero | vert_pos)
        horiz_neg = vert_pos & diag_zero
        distance = distance + (horiz_pos >> last_bit & 1) - (horiz_neg >> last_bit & 1)
        horiz_pos = horiz_pos << 1
        horiz_neg = horiz_neg << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & full_mask
        vert_neg = horiz_pos & diag_zero & full_mask
        yield distance


def build_position_masks(pattern: Iterable) -> defaultdict:
    """Map each character of ``pattern`` to a bitmask of the positions where it occurs."""
    masks = defaultdict(int)
    for position, character in enumerate(pattern):
        masks[character] |= 1 << position
    return masks


def substring_distance(pattern: str, text: str) -> int:
    """Return the minimum Levenshtein distance between ``pattern`` and any substring of ``text``."""
    return min(
        iter_edit_distances(
            map(build_position_masks(pattern).__getitem__, text), len(pattern)
        ),
        default=len(pattern),
    )
