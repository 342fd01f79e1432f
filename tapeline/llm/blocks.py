"""Block storage for corpora: whole documents concatenated into blocks of a few megabytes for vectorised processing.

In a stored corpus, a block ID and an offset identify any position in any document. Passes shuffle
these references instead of documents, so they are also unaffected by null or duplicate document IDs.
"""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    element_at,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from tapeline.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    span_mask,
    byte_eight_grams,
    mix64,
    run_length_encode,
    stable_argsort,
)
from tapeline.llm.columns import text_or_empty
from tapeline.llm.staging import scratch_slices, choose_slice_count, staged
from tapeline.shipping import ship_package

BLOCK_BYTES = 1 << 22

# Per-block results of a pass: rows of integers, packed into one binary value per sender and target block.
MESSAGE_SCHEMA = "block bigint, notes binary"

_STORED_BLOCK_SCHEMA = "doc_ids array<bigint>, copies array<bigint>, borders array<bigint>, compressed binary"


@dataclass(frozen=True)
class Words:
    """Byte spans of a block's words, split on ASCII whitespace. ``borders`` counts the words before each document."""

    starts: np.ndarray
    ends: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(
        cls, data: np.ndarray, offsets: np.ndarray, *extra_breaks: np.ndarray
    ) -> "Words":
        """Tokenise the documents delimited by ``offsets``, also splitting at the positions in ``extra_breaks``."""
        in_word = np.pad((data != 0x20) & (data - 0x09 > 0x0D - 0x09), 1)
        continues_word = in_word[:-1] & in_word[1:]
        continues_word[np.concatenate([offsets, *extra_breaks])] = False
        starts = np.flatnonzero(in_word[1:] & ~continues_word)
        ends = np.flatnonzero(in_word[:-1] & ~continues_word)
        return cls(starts, ends, np.searchsorted(starts, offsets))

    def hashes(self, text: bytes) -> np.ndarray:
        """Return a 64-bit hash of each word's bytes in ``text``."""
        grams = byte_eight_grams(text, 8)
        lengths = self.ends - self.starts
        prefix_masks = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
        head = grams[self.starts] & prefix_masks[lengths.clip(0, 8)]
        tail = grams[self.starts + 8] & prefix_masks[(lengths - 8).clip(0, 8)]
        hashes = mix64(head ^ mix64(tail + lengths.astype(np.uint64) * GOLDEN_GAMMA))
        is_long = lengths > 16
        spans = zip(
            self.starts[is_long].tolist(), self.ends[is_long].tolist(), strict=True
        )
        hashes[is_long] = np.fromiter(
            (xxhash.xxh3_64_intdigest(text[start:end]) for start, end in spans),
            np.uint64,
        )
        return hashes


@dataclass(frozen=True)
class Block:
    """UTF-8 documents delimited by ``borders``, deduplicated by ID and text, with their row counts in ``copies``."""

    doc_ids: list[int | None]
    copies: np.ndarray
    borders: np.ndarray
    text: bytes
    number: int = 0

    @property
    def data(self) -> np.ndarray:
        return np.frombuffer(self.text, np.uint8)

    def words(self) -> Words:
        return Words.of(self.data, self.borders)

    def texts_without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return each text with the given spans removed. Spans must be sorted and must not cross document boundaries."""
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.borders)
        ]
        return to_binary_array(
            self.data[~span_mask(starts, ends, len(self.text))],
            self.borders - removed_before,
        )

    def rows(self, **columns: np.ndarray | pa.Array) -> pa.Table:
        """Build a table of ``doc_id`` and the per-document ``columns``, expanded to one row per original input row."""
        table = pa.table({"doc_id": pa.array(self.doc_ids, pa.int64()), **columns})
        return table.take(np.repeat(np.arange(len(self.copies)), self.copies))


def _split_into_blocks(
    batches: Iterable[pa.RecordBatch], block_bytes: int
) -> Iterator[Block]:
    def build_block(row_counts: Counter) -> Block:
        doc_ids, texts = zip(*row_counts, strict=True)
        return Block(
            list(doc_ids),
            np.array(list(row_counts.values())),
            lengths_to_offsets(list(map(len, texts))),
            b"".join(texts),
        )

    row_counts, size = Counter(), 0
    for batch in batches:
        for doc_id, text in zip(
            batch["doc_id"].to_pylist(),
            (scalar.as_py() for scalar in batch["text"]),
            strict=True,
        ):
            row_counts[doc_id, text] += 1
            size += len(text) + 32
            if size >= block_bytes:
                yield build_block(row_counts)
                row_counts, size = Counter(), 0
    if row_counts:
        yield build_block(row_counts)


def map_blocks(
    docs: DataFrame, func: Callable[[Block], pa.Table], schema: str
) -> DataFrame:
    """Apply ``func`` to the documents block by block, without a shuffle. Null text is treated as empty."""
    ship_package(docs.sparkSession)
    block_bytes = BLOCK_BYTES

    def process_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in _split_into_blocks(batches, block_bytes):
            yield from func(block).to_batches()

    texts = docs.select(
        col("doc_id").cast("bigint").alias("doc_id"),
        text_or_empty().cast("binary").alias("text"),
    )
    return texts.mapInArrow(process_partition, schema)


def count_text_bytes(docs: DataFrame) -> int:
    return docs.agg(F.sum(octet_length("text"))).first()[0] or 0


def _compress_block(block: Block) -> pa.Table:
    return pa.table(
        {
            "doc_ids": pa.array([block.doc_ids], pa.list_(pa.int64())),
            "copies": [block.copies],
            "borders": [block.borders],
            "compressed": [pa.compress(block.text, "zstd", asbytes=True)],
        }
    )


def _build_numbered_blocks(docs: DataFrame) -> DataFrame:
    return map_blocks(docs, _compress_block, _STORED_BLOCK_SCHEMA).withColumn(
        "block", monotonically_increasing_id()
    )


def _decompress_block(stored_block: pa.Table | pa.RecordBatch) -> Block:
    (row,) = stored_block.to_pylist()
    text = pa.decompress(row["compressed"], row["borders"][-1], "zstd", asbytes=True)
    return Block(
        row["doc_ids"],
        np.array(row["copies"]),
        np.array(row["borders"]),
        text,
        row["block"],
    )


def encode_messages(block_ids: np.ndarray, payloads: np.ndarray) -> pa.Table:
    """Group the rows of the ``payloads`` matrix by block ID and pack each group into one message."""
    order = stable_argsort(block_ids)
    unique_ids, offsets = run_length_encode(block_ids[order])
    return pa.table(
        {
            "block": unique_ids,
            "notes": to_binary_array(
                payloads[order], offsets * payloads.itemsize * payloads.shape[1]
            ),
        }
    )


def decode_messages(
    messages: pa.Table, num_columns: int, dtype: type = np.int32
) -> np.ndarray:
    """Decode a block's messages into ``num_columns`` column arrays."""
    return (
        np.frombuffer(b"".join(messages["notes"].to_pylist()), dtype)
        .reshape(-1, num_columns)
        .T
    )


@dataclass(frozen=True)
class Corpus:
    """Blocks materialised in the shared folder, so that block IDs remain stable if an executor is lost."""

    blocks: DataFrame
    n_bytes: int

    @classmethod
    def store(cls, docs: DataFrame) -> "Corpus":
        blocks = staged(_build_numbered_blocks(docs))
        return cls(blocks, blocks.agg(F.sum(element_at("borders", -1))).first()[0] or 0)

    @classmethod
    def map_slices(
        cls, docs: DataFrame, max_slices: int, func: Callable[["Corpus"], DataFrame]
    ) -> list[DataFrame]:
        """Stage the documents in up to ``max_slices`` slices, deleting each once ``func`` has written its result."""
        n_bytes = count_text_bytes(docs)
        num_slices = choose_slice_count(n_bytes, max_slices)
        with scratch_slices(
            docs.sparkSession, f"{_STORED_BLOCK_SCHEMA}, block bigint"
        ) as slice_store:
            slice_store.add(
                _build_numbered_blocks(docs), pmod(xxhash64("block"), lit(num_slices))
            )
            return [
                func(cls(blocks, n_bytes // num_slices))
                for blocks in slice_store.drain()
            ]

    def visit(self, func: Callable[[Block], pa.Table], schema: str) -> DataFrame:
        """Apply ``func`` to every block."""

        def process_partition(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for index in range(len(batch)):
                    yield from func(
                        _decompress_block(batch.slice(index, 1))
                    ).to_batches()

        return self.blocks.mapInArrow(process_partition, schema)

    def revisit(
        self,
        messages: DataFrame,
        func: Callable[[Block, pa.Table], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Cogroup the blocks with ``messages`` by block ID and apply ``func`` to each block and its messages."""
        cogrouped = self.blocks.groupBy("block").cogroup(messages.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda stored_block, block_messages: func(
                _decompress_block(stored_block), block_messages
            ),
            schema,
        )
