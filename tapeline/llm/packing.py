"""Order-preserving packing of documents into training sequences.

The tokens of all documents are concatenated into one stream and split into windows. A cut at a document
boundary is free, a cut at a sentence boundary incurs a penalty, and unused space counts as padding.
Dynamic programming finds the minimum-cost cuts. To parallelize this, the stream is first range-partitioned
by id into runs of a few megabytes each, which adds less than one window per thousand.
"""

from collections import deque
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    coalesce,
    col,
    collect_list,
    concat,
    lit,
    octet_length,
    repeat,
    sort_array,
    struct,
    unhex,
    when,
)
from tokenizers import Tokenizer

from tapeline.llm.arrays import to_binary_array, concat_ranges, union
from tapeline.llm.columns import text_or_empty
from tapeline.llm.directory import assign_buckets
from tapeline.llm.tokens import Encoder
from tapeline.shipping import ship_package

RUN_BYTES = 4 << 20

_PIECE_SCHEMA = "sequence_id bigint, offset bigint, length bigint, doc_id bigint, start bigint, doc_tokens bigint, ids binary"


@dataclass(frozen=True)
class WindowConfig:
    """Sequence length, end-of-document token id, and cut penalties (measured in padding tokens).

    A sentence longer than 1/8 of a window could force heavy padding or not fit in a window at all, so
    it may also be cut mid-sentence, every 1/128 of a window, at a cost of ``truncation_penalty``.
    """

    length: int = 2048
    end_id: int = 1
    sentence_penalty: int = 16
    truncation_penalty: int = 64

    def possible_cuts(
        self, doc_boundaries: np.ndarray, sentence_ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the candidate cut positions, including the stream's start and end, and their penalties."""
        boundaries = union(doc_boundaries, sentence_ends)
        step = max(1, self.length // 128)
        lengths = np.diff(boundaries)
        inner_cut_counts = np.where(
            lengths > self.length // 8, (lengths - 1) // step, 0
        )
        inner_cuts = np.repeat(
            boundaries[:-1], inner_cut_counts
        ) + step * concat_ranges(1, inner_cut_counts)
        positions = np.sort(np.concatenate([boundaries, inner_cuts]))
        penalties = np.full(len(positions), self.sentence_penalty)
        penalties[np.searchsorted(positions, inner_cuts)] = self.truncation_penalty
        penalties[np.searchsorted(positions, doc_boundaries)] = 0
        return positions, penalties


def find_optimal_cuts(
    positions: list[int], penalties: list[int], length: int
) -> list[int]:
    """Return the minimum-cost subset of ``positions``, including both ends, with windows of at most ``length``.

    A window from position i to j costs ``length - (positions[j] - positions[i]) + penalties[j]``, so for any
    j the best start is the in-range i that minimizes ``cost[i] + positions[i]``. A monotonic queue keeps
    this sliding-window minimum at the front, and each position is pushed and popped at most once.
    """
    best_start = [0] * len(positions)
    queue = deque([(positions[0], 0)])
    for end in range(1, len(positions)):
        while positions[queue[0][1]] < positions[end] - length:
            queue.popleft()
        value, best_start[end] = queue[0]
        value += length + penalties[end]
        while queue and queue[-1][0] >= value:
            queue.pop()
        queue.append((value, end))
    cuts = [len(positions) - 1]
    while cuts[-1]:
        cuts.append(best_start[cuts[-1]])
    return [positions[cut] for cut in reversed(cuts)]


def _pack_run(run: pa.Table, encoder: Encoder, config: WindowConfig) -> pa.Table:
    run = run.sort_by([("doc_id", "ascending"), ("text", "ascending")])
    token_ids, doc_boundaries, sentence_ends = encoder.encode(
        run["text"].combine_chunks()
    )
    # Keep the end-of-document token attached to the document's last sentence.
    sentence_ends = sentence_ends[
        doc_boundaries[np.searchsorted(doc_boundaries, sentence_ends)] != sentence_ends
    ]
    sentence_ends += np.searchsorted(doc_boundaries, sentence_ends) - 1
    token_ids = np.insert(token_ids, doc_boundaries[1:], config.end_id)
    doc_boundaries = doc_boundaries + np.arange(len(doc_boundaries))

    positions, penalties = config.possible_cuts(doc_boundaries, sentence_ends)
    cuts = np.array(
        find_optimal_cuts(positions.tolist(), penalties.tolist(), config.length)
    )
    piece_boundaries = union(cuts, doc_boundaries)
    starts = piece_boundaries[:-1]
    seq_idx = np.searchsorted(cuts, starts, "right") - 1
    doc_idx = np.searchsorted(doc_boundaries, starts, "right") - 1
    return pa.table(
        {
            "sequence_id": (run["number"][0].as_py() << 32) + seq_idx,
            "offset": starts - cuts[seq_idx],
            "length": np.diff(piece_boundaries),
            "doc_id": run["doc_id"].take(doc_idx),
            "start": starts - doc_boundaries[doc_idx],
            "doc_tokens": np.diff(doc_boundaries)[doc_idx],
            "ids": to_binary_array(token_ids, 4 * piece_boundaries),
        }
    )


def _order_key(docs: DataFrame) -> tuple[Column, int]:
    """Return a numeric sort key for ``doc_id`` (nulls last) and its bit width, excluding the sign bit."""
    min_id, max_id = (
        bound or 0 for bound in docs.agg(F.min("doc_id"), F.max("doc_id")).first()
    )
    if (null_key := max_id - min_id + 1) >= 1 << 63:
        return coalesce("doc_id", lit((1 << 63) - 1)), 63
    return coalesce(col("doc_id") - min_id, lit(null_key)), null_key.bit_length()


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    config: WindowConfig = WindowConfig(),
    run_bytes: int = RUN_BYTES,
) -> DataFrame:
    """Tokenize and pack documents, returning one row per piece (the part of a document within one sequence).

    Each row has the ``sequence_id``, the piece's ``offset`` in that sequence and its ``length``; the
    ``doc_id``, the piece's ``start`` in that document and the document's token count (``doc_tokens``); and
    the token ``ids`` as little-endian 32-bit integers. Sorting by sequence and offset yields every token
    exactly once, in ``doc_id`` order. Sequence ids are increasing, with a gap after each run.

    Null text is treated as empty and produces only the end-of-document token. Null ids sort last, ties
    are broken by text, and duplicate rows are packed once per occurrence. If the rows for one id exceed
    a run, their order is undefined. Other columns are ignored.
    """
    ship_package(docs.sparkSession)
    encoder = docs.sparkSession.sparkContext.broadcast(
        Encoder(Tokenizer.from_file(tokenizer_path))
    )
    docs = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"), text_or_empty().alias("text")
    )
    bucketed = assign_buckets(
        docs, *_order_key(docs), octet_length("text") + 1, run_bytes, fill=True
    )
    runs = bucketed.select("number", "row.*").groupBy("number")
    return runs.applyInArrow(
        lambda run: _pack_run(run, encoder.value, config), _PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, length: int = WindowConfig.length, pad_id: int = 0
) -> DataFrame:
    """Concatenate pieces into sequences with ``n_tokens``, ``piece_offsets`` (for attention masks) and ``ids``.

    ``ids`` is padded to ``length`` with ``pad_id``, unless the token count is a power of two.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    grouped = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_pieces.alias("pieces")
    )
    pad_length = (
        when(bit_count("n_tokens") > 1, length - col("n_tokens"))
        .otherwise(0)
        .cast("int")
    )
    padding = unhex(repeat(lit(pad_id.to_bytes(4, "little").hex()), pad_length))
    token_ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    return grouped.select(
        "sequence_id",
        "n_tokens",
        col("pieces.offset").alias("piece_offsets"),
        concat(token_ids, padding).alias("ids"),
    )
