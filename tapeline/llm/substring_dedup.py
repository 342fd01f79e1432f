"""Word-level substring deduplication using difference-cover anchors.

A difference cover is a set of residues such that any two positions can be shifted into the set by the
same offset, smaller than the period (Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array
Construction and Checking"). Two copies of a window therefore have an anchor at the same relative
offset regardless of alignment, so only the anchors of the corpus need to be hashed and shuffled.

Duplicate anchors are then extended left and right to every window that contains them. These windows
are grouped by fingerprint rather than compared pairwise, so the cost is linear, not quadratic, in the
number of copies of a passage.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tapeline.llm.arrays import (
    GOLDEN_GAMMA,
    span_mask,
    mix64,
    concat_ranges,
    window_start_mask,
)
from tapeline.llm.blocks import Block, Corpus, Words, decode_messages
from tapeline.llm.parcels import PACKET_SCHEMA
from tapeline.llm.repeats import SPANS_TYPE, Census, count_repeats, merge_spans_per_text

# Perfect difference sets, keyed by period. These are the smallest possible covers.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

_BYTES_PER_WORD = 5


@dataclass(frozen=True)
class _Anchors:
    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> "_Anchors":
        """Return the sparsest anchors that still span a third of the window, which keeps chance matches rare."""
        return cls(
            window,
            max(
                period
                for period in DIFFERENCE_COVERS
                if period <= math.ceil(window * 2 / 3)
            ),
        )

    @property
    def length(self) -> int:
        return self.window - self.period + 1

    @property
    def density(self) -> float:
        return len(DIFFERENCE_COVERS[self.period]) / self.period

    def positions(self, doc_offsets: np.ndarray) -> np.ndarray:
        residues = concat_ranges(0, np.diff(doc_offsets)) % self.period
        return np.flatnonzero(
            np.isin(residues, DIFFERENCE_COVERS[self.period])
            & window_start_mask(doc_offsets, self.length)
        )

    def extensions(self, anchors: np.ndarray, doc_offsets: np.ndarray) -> np.ndarray:
        """Return the start positions of the windows that contain any of ``anchors``."""
        candidate_mask = span_mask(
            anchors - self.period + 1, anchors + 1, doc_offsets[-1]
        )
        return np.flatnonzero(
            candidate_mask & window_start_mask(doc_offsets, self.window)
        )


def _rolling_hashes(
    word_hashes: np.ndarray, starts: np.ndarray, length: int
) -> np.ndarray:
    """Compute the polynomial hash of the ``length`` word hashes at each start, using prefix sums."""

    def powers(base: int) -> np.ndarray:
        return np.cumprod(np.full(len(word_hashes), base, np.uint64))

    prefix_sums = np.append(np.uint64(0), np.cumsum(word_hashes * powers(GOLDEN_GAMMA)))
    return mix64(
        (prefix_sums[starts + length] - prefix_sums[starts])
        * powers(pow(GOLDEN_GAMMA, -1, 1 << 64))[starts]
    )


def _emit_fingerprints(
    counter: Census, block: Block, words: Words, starts: np.ndarray, length: int
) -> pa.Table:
    """Emit the n-gram fingerprint at each start, weighted by row count because a block stores duplicate rows once."""
    hashes = words.hashes(block.text)
    fingerprints, routing_hashes = (
        _rolling_hashes(values, starts, length) for values in (hashes, mix64(hashes))
    )
    row_counts = block.copies[np.searchsorted(words.borders, starts, "right") - 1]
    return counter.report(block, starts, fingerprints, routing_hashes, row_counts)


def remove_repeated_passages(docs: DataFrame, window: int = 35) -> DataFrame:
    """Remove every sequence of ``window`` words that occurs more than once, within or across documents.

    All occurrences are removed, including the first. Words are split on ASCII whitespace and compared
    without normalization. Windows are matched by fingerprint, with a false positive rate of about 1 in 10^13.

    Returns one row per row of ``docs``: ``doc_id``, ``n_words``, the ``removed`` spans as word offsets,
    and the remaining ``text``. Whitespace is preserved unless it follows a removed word.

    Null text is treated as empty. Ids do not affect matching and may be null or non-unique. Identical
    rows count as duplicates of each other. Other columns are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    spark = docs.sparkSession
    corpus = Corpus.store(docs)
    anchors = _Anchors.for_window(window)
    anchor_counter = Census.of_about(
        spark, corpus.n_bytes / _BYTES_PER_WORD * anchors.density
    )

    def emit_anchors(block: Block) -> pa.Table:
        words = block.words()
        return _emit_fingerprints(
            anchor_counter,
            block,
            words,
            anchors.positions(words.borders),
            anchors.length,
        )

    repeated_anchors = anchor_counter.repeats(corpus.visit(emit_anchors, PACKET_SCHEMA))
    window_counter = Census.of_about(
        spark, count_repeats(repeated_anchors) / anchors.density
    )

    def emit_candidate_windows(block: Block, messages: pa.Table) -> pa.Table:
        words, (anchor_starts, _) = block.words(), decode_messages(messages, 2)
        window_starts = anchors.extensions(anchor_starts, words.borders)
        return _emit_fingerprints(window_counter, block, words, window_starts, window)

    def remove_repeated_windows(block: Block, messages: pa.Table) -> pa.Table:
        words, (window_starts, _) = block.words(), decode_messages(messages, 2)
        span_starts, span_ends, removed = merge_spans_per_text(
            window_starts, window_starts + window, words.borders
        )
        byte_starts = words.starts[span_starts]
        text_ends = block.borders[np.searchsorted(block.borders, byte_starts, "right")]
        deduped_texts = block.texts_without(
            byte_starts,
            np.minimum(np.append(words.starts, len(block.text))[span_ends], text_ends),
        )
        return block.rows(
            n_words=np.diff(words.borders),
            removed=removed,
            text=deduped_texts.view(pa.string()),
        )

    repeated_windows = window_counter.repeats(
        corpus.revisit(repeated_anchors, emit_candidate_windows, PACKET_SCHEMA)
    )
    return corpus.revisit(
        repeated_windows,
        remove_repeated_windows,
        f"doc_id bigint, n_words bigint, removed {SPANS_TYPE}, text string",
    )
