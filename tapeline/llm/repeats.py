"""Shared helpers for both passage deduplication methods: corpus-wide fingerprint counts and removed-span reporting."""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.typing import ArrayLike
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import length

from tapeline.llm.arrays import GOLDEN_GAMMA, factorize, merge_spans, sums
from tapeline.llm.blocks import MESSAGE_SCHEMA, Block, encode_messages
from tapeline.llm.parcels import Delivery, to_numpy_arrays, choose_shard_count
from tapeline.llm.staging import staged

SPANS_TYPE = "array<struct<start: bigint, end: bigint>>"


def _combine_hot_fingerprints(enough: int, records: pa.Table, here: int) -> pa.Table:
    """Avoid skew by sending only one summary record to the shard of a fingerprint seen at least ``enough`` times.

    Its occurrences are rerouted to shard ``here`` as fingerprint zero, where their weights still reach ``enough``.
    """
    shards, fingerprints, weights = to_numpy_arrays(
        records, "shard", "fingerprint", "weight"
    )
    first_indices, group_ids = factorize(
        fingerprints + shards.astype(np.uint64) * GOLDEN_GAMMA
    )
    is_hot_group = sums(group_ids, weights) >= enough
    is_hot = is_hot_group[group_ids]
    summaries = records.take(first_indices[is_hot_group])
    summaries = summaries.set_column(
        2, "weight", [np.full(len(summaries), enough, np.int32)]
    )
    records = records.set_column(0, "shard", [np.where(is_hot, here, shards)])
    return pa.concat_tables(
        [
            records.set_column(1, "fingerprint", [np.where(is_hot, 0, fingerprints)]),
            summaries,
        ]
    )


def _emit_repeat_messages(enough: int, records: pa.Table) -> pa.Table:
    fingerprints, weights, blocks, positions = to_numpy_arrays(
        records, "fingerprint", "weight", "block", "position"
    )
    _, group_ids = factorize(fingerprints)
    counts = sums(group_ids, weights).clip(max=enough).astype(np.int32)[group_ids]
    is_duplicate = counts > 1
    return encode_messages(
        blocks[is_duplicate],
        np.column_stack([positions[is_duplicate], counts[is_duplicate]]),
    )


@dataclass(frozen=True)
class Census:
    """Counts fingerprints across all blocks, capped at ``enough``, and reports the duplicates back to each block."""

    delivery: Delivery
    enough: int

    @classmethod
    def of_about(
        cls, spark: SparkSession, num_fingerprints: float, enough: int = 2
    ) -> "Census":
        return cls(
            Delivery.to(
                choose_shard_count(spark, num_fingerprints),
                partial(_combine_hot_fingerprints, enough),
            ),
            enough,
        )

    def report(
        self,
        block: Block,
        positions: np.ndarray,
        fingerprints: np.ndarray,
        shard_keys: np.ndarray,
        copies: ArrayLike = 1,
    ) -> pa.Table:
        """Build the packets for a block's fingerprints, each weighted by ``copies``. Runs within a task.

        ``shard_keys`` determines each fingerprint's shard. Using a second hash of the same content
        effectively extends the 64-bit fingerprint as the corpus grows.
        """
        records = {
            "shard": self.delivery.shard_of(shard_keys),
            "fingerprint": fingerprints,
            "weight": np.full(
                len(positions), np.minimum(copies, self.enough), np.int32
            ),
            "block": np.full(len(positions), block.number),
            "position": positions.astype(np.int32),
        }
        return self.delivery.send(pa.table(records), block.number)

    def repeats(self, packets: DataFrame) -> DataFrame:
        """Return (position, count) messages for all duplicate fingerprints. A message may appear more than once."""
        return staged(
            self.delivery.receive(
                packets, partial(_emit_repeat_messages, self.enough), MESSAGE_SCHEMA
            )
        )


def count_repeats(messages: DataFrame) -> int:
    """Count the messages written by ``Census.repeats``. Each consists of two 4-byte integers."""
    return (messages.agg(F.sum(length("notes"))).first()[0] or 0) // 8


def merge_spans_per_text(
    starts: np.ndarray, ends: np.ndarray, boundaries: np.ndarray
) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Merge spans within each text. Return block-relative starts and ends, and a ``SPANS_TYPE`` list per text."""
    # Insert a one-position gap between texts so spans don't merge across a text boundary.
    text_idx = np.searchsorted(boundaries, starts, "right") - 1
    shifted_boundaries = boundaries + np.arange(len(boundaries))
    starts, ends = merge_spans(starts + text_idx, ends + text_idx)
    text_idx = np.searchsorted(shifted_boundaries, starts, "right") - 1
    spans = pa.StructArray.from_arrays(
        [starts - shifted_boundaries[text_idx], ends - shifted_boundaries[text_idx]],
        ["start", "end"],
    )
    return (
        starts - text_idx,
        ends - text_idx,
        pa.ListArray.from_arrays(np.searchsorted(starts, shifted_boundaries), spans),
    )
