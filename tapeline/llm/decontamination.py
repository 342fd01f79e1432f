"""Detect benchmark contamination in training documents using approximate string matching.

An item that allows k edits is split into k + 1 pieces, at least one of which must match exactly.
An Aho-Corasick automaton finds exact matches of all pieces in one pass. Myers' algorithm then
verifies the candidates in two stages (Navarro and Baeza-Yates, "Very Fast and Simple Approximate String
Matching"). By the same pigeonhole argument, some segment of g adjacent pieces has fewer than g edits,
so each candidate is first verified against its segment, which fits in a machine word and is checked
for thousands of candidates at a time. Only then is the full item compared. There are no false negatives.

Approximate matching yields too many false positives for short items, so they must match exactly, on word boundaries.
"""

import math
import unicodedata
from collections import defaultdict
from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import islice

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_set,
    length,
    lit,
    pmod,
    size,
    sort_array,
    struct,
    xxhash64,
)

from tapeline.llm.arrays import lengths_to_offsets, merge_spans
from tapeline.llm.columns import document_key, qualified_columns, text_or_empty
from tapeline.llm.edit_distance import (
    iter_edit_distances,
    build_position_masks,
    substring_distance,
)
from tapeline.llm.staging import staged
from tapeline.operators.joins import union_all
from tapeline.shipping import ship_package

ERROR_RATE = 0.1
MIN_ITEM_CHARS = 20

# Approximate number of benchmark characters sent to the executors per pass. Larger benchmarks take multiple passes.
ITEM_BLOCK_CHARS = 1 << 20

_PIECES_PER_SEGMENT = 3
_HIT_BATCH_SIZE = 1 << 14
_TEXT_BATCH_SIZE = 256


def _normalize_text(text: str) -> str:
    return " ".join(text.casefold().split())


def _low_bytes(text: str) -> np.ndarray:
    """Return the low byte of each code point. Collisions can only reduce the edit distance."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint8)[::4]


class _ItemIndex:
    """Approximate-match index that maps pieces of benchmark items to their segments."""

    def __init__(self, items: list[tuple[int | None, str]], error_rate: float) -> None:
        self._items = [
            (item_id, text, int(error_rate * len(text))) for item_id, text in items
        ]
        segments = []
        patterns = []
        postings_by_piece = defaultdict(list)
        for item_idx, (_, text, max_edits) in enumerate(self._items):
            offsets = [
                len(text) * piece // (max_edits + 1) for piece in range(max_edits + 2)
            ]
            for pieces in np.array_split(
                np.arange(max_edits + 1), max(1, (max_edits + 1) // _PIECES_PER_SEGMENT)
            ):
                start = offsets[pieces[0]]
                for piece in pieces:
                    postings_by_piece[text[offsets[piece] : offsets[piece + 1]]].append(
                        (len(segments), offsets[piece + 1] - 1 - start)
                    )
                patterns.append(text[start : offsets[pieces[-1] + 1]][:64])
                segments.append((item_idx, start, len(patterns[-1]), len(pieces) - 1))
        self._item, self._start, self._length, self._budget = (
            np.array(segments, np.int64).reshape(-1, 4).T
        )
        self._position_bits = np.zeros((len(patterns), 256), np.uint64)
        for row, pattern in zip(self._position_bits, patterns, strict=True):
            for character, mask in build_position_masks(
                _low_bytes(pattern).tolist()
            ).items():
                row[character] = mask
        self._automaton = ahocorasick.Automaton()
        for piece, postings in postings_by_piece.items():
            self._automaton.add_word(piece, postings)
        self._automaton.make_automaton()

    def _hits(self, text: str) -> Iterator[tuple[int, int]]:
        """Yield (item index, approximate item start offset) for each verified segment match in ``text``."""
        piece_matches = self._automaton.iter(text) if self._items else ()
        hits = (
            (segment, end - end_in_segment)
            for end, postings in piece_matches
            for segment, end_in_segment in postings
        )
        characters = _low_bytes(text).copy()
        while hit_batch := list(islice(hits, _HIT_BATCH_SIZE)):
            segments, starts = np.array(hit_batch).T
            lengths, max_edits = self._length[segments], self._budget[segments]
            window_offsets = range((lengths + 2 * max_edits).max())
            columns = (
                characters.take(starts - max_edits + offset, mode="clip")
                for offset in window_offsets
            )
            match_masks = (
                self._position_bits.take(256 * segments + column) for column in columns
            )
            is_match = (
                reduce(
                    np.minimum,
                    iter_edit_distances(match_masks, lengths.astype(np.uint64)),
                )
                <= max_edits
            )
            segments, starts = segments[is_match], starts[is_match]
            yield from zip(
                self._item[segments].tolist(),
                (starts - self._start[segments]).tolist(),
                strict=True,
            )

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int | None, int]]:
        """Yield (text index, item ID, minimum edit distance) for every matching text and item."""
        text_offsets = lengths_to_offsets([len(text) + 1 for text in texts])
        starts_by_pair = defaultdict(set)
        for item_idx, start in self._hits("\n".join(texts)):
            midpoint = start + len(self._items[item_idx][1]) // 2
            text_idx = int(np.searchsorted(text_offsets[1:-1], midpoint, "right"))
            starts_by_pair[text_idx, item_idx].add(start - text_offsets[text_idx])
        for (text_idx, item_idx), candidate_starts in starts_by_pair.items():
            (item_id, pattern, max_edits), candidate_starts = self._items[
                item_idx
            ], np.array(list(candidate_starts))
            spans = merge_spans(
                (candidate_starts - max_edits).clip(min=0),
                (candidate_starts + len(pattern) + max_edits).clip(min=0),
            )
            edits = min(
                substring_distance(pattern, texts[text_idx][low:high])
                for low, high in zip(*spans, strict=True)
            )
            if edits <= max_edits:
                yield text_idx, item_id, edits


def _splits_word(text: str, offset: int) -> bool:
    """Return whether ``offset`` is inside a word. In wide scripts such as Chinese, any character may end a word."""
    return 0 < offset < len(text) and all(
        unicodedata.category(character)[0] in "LMN"
        and unicodedata.east_asian_width(character) != "W"
        for character in text[offset - 1 : offset + 1]
    )


class _ShortItemIndex:
    """Index of short benchmark items, which must match exactly on word boundaries."""

    def __init__(self, items: list[tuple[int | None, str]]) -> None:
        self._ids = defaultdict(set)
        self._automaton = ahocorasick.Automaton()
        for item_id, text in items:
            self._ids[text].add(item_id)
            self._automaton.add_word(text, text)
        self._automaton.make_automaton()

    def matches(self, texts: list[str]) -> Iterator[tuple[int, int | None, None]]:
        """Yield (text index, item ID, None) for every matching text and item. The null edit distance marks a short item."""
        for text_idx, text in enumerate(texts if self._ids else ()):
            seen = set()
            for end_idx, item in self._automaton.iter(text):
                if not (
                    item in seen
                    or _splits_word(text, end_idx + 1 - len(item))
                    or _splits_word(text, end_idx + 1)
                ):
                    seen.add(item)
                    yield from (
                        (text_idx, item_id, None) for item_id in self._ids[item]
                    )


def _iter_item_blocks(benchmark: DataFrame) -> Iterator[list[tuple[int | None, str]]]:
    items = benchmark.select(
        col("item_id").cast("bigint").alias("item_id"), text_or_empty().alias("text")
    )
    num_blocks = max(
        1,
        math.ceil(
            (items.agg(F.sum(length("text") + 1)).first()[0] or 0) / ITEM_BLOCK_CHARS
        ),
    )
    for block_id in range(num_blocks):
        block_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_blocks)) == block_id
        )
        # Duplicates hash to the same block and could skew it, so deduplicate first. A single block is already small enough.
        rows = set(
            (block_items if num_blocks == 1 else block_items.distinct()).collect()
        )
        yield [
            (item_id, text)
            for item_id, raw_text in rows
            if (text := _normalize_text(raw_text))
        ]


def _search(
    texts: DataFrame,
    items: list[tuple[int | None, str]],
    error_rate: float,
    min_chars: int,
) -> DataFrame:
    def search_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        long_item_index = _ItemIndex(
            [item for item in items if len(item[1]) >= min_chars], error_rate
        )
        short_item_index = _ShortItemIndex(
            [item for item in items if len(item[1]) < min_chars]
        )
        for batch in batches:
            for start in range(0, len(batch), _TEXT_BATCH_SIZE):
                text_batch = batch.slice(start, _TEXT_BATCH_SIZE)
                normalized = [
                    _normalize_text(text) for text in text_batch["text"].to_pylist()
                ]
                if matches := [
                    *long_item_index.matches(normalized),
                    *short_item_index.matches(normalized),
                ]:
                    row_indices, item_ids, edits = zip(*matches, strict=True)
                    columns = [
                        text_batch["key"].take(list(row_indices)),
                        pa.array(item_ids, pa.int64()),
                        pa.array(edits),
                    ]
                    yield pa.record_batch(columns, ["key", "item_id", "edits"])

    return staged(
        texts.mapInArrow(
            search_partition,
            texts.select("key").schema.add("item_id", "long").add("edits", "long"),
        )
    )


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    error_rate: float = ERROR_RATE,
    min_item_chars: int = MIN_ITEM_CHARS,
) -> DataFrame:
    """Add a ``contaminated`` flag and a ``leaks`` array of each matching ``item_id`` and its minimum ``edits``.

    An item matches if its edit distance to some substring of the document is at most ``error_rate`` times
    the item's length. Case and whitespace are normalized before matching. Null or blank items never match.

    Items shorter than ``min_item_chars`` must match exactly, on word boundaries. Because they can occur
    by chance, they are reported separately in ``short_item_ids`` and do not affect the other two columns.
    Use ``has_benchmark_item`` to check for a match of either kind.

    Null text is treated as empty. Each row is matched on its own text, so document and item IDs may be
    null or duplicated. Input columns are preserved unless an added column has the same name.
    """
    if not 0 <= error_rate < 0.5:
        raise ValueError("the error rate must be at least 0 and below 0.5")
    ship_package(docs.sparkSession)
    texts = docs.select(document_key(docs).alias("key"), text_or_empty().alias("text"))
    matches = union_all(
        [
            _search(texts, items, error_rate, min_item_chars)
            for items in _iter_item_blocks(benchmark)
        ]
    )
    matches = staged(
        matches.groupBy("key").agg(
            sort_array(collect_set(struct("item_id", "edits"))).alias("hits")
        )
    )
    hits = coalesce(matches["hits"], array())
    leaks = F.filter(hits, lambda hit: hit["edits"].isNotNull())
    return docs.join(matches, document_key(docs) == matches["key"], "left").select(
        *qualified_columns(docs, but=("contaminated", "leaks", "short_item_ids")),
        (size(leaks) > 0).alias("contaminated"),
        leaks.alias("leaks"),
        F.filter(hits, lambda hit: hit["edits"].isNull())["item_id"].alias(
            "short_item_ids"
        ),
    )


def has_benchmark_item() -> Column:
    """Return whether a row from ``find_leaks`` matched any benchmark item, long or short."""
    return col("contaminated") | (size("short_item_ids") > 0)
