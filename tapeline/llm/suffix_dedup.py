"""Byte-level substring deduplication against earlier documents, using a bucketed suffix array.

Each suffix is assigned to a bucket by its minimizer: the q-gram in its prefix whose leading bytes have
the lowest hash. Suffixes with equal prefixes share a minimizer, and adjacent suffixes usually do too, so
about a dozen can be shuffled as one short text segment. There are three passes.

1. Count the bucket sizes. Most suffixes are in singleton buckets and need no further work.
2. Shuffle the remaining segments by bucket. Each task sorts their suffixes by bucket-pointer
   refinement and flags every match outside the earliest document.
3. Remove the flagged bytes from the texts.

Hashes are only used for partitioning. Equality is checked on the actual bytes.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, make_valid_utf8

from tapeline.llm.arrays import (
    GOLDEN_GAMMA,
    to_binary_array,
    lengths_to_offsets,
    byte_eight_grams,
    factorize,
    mix64,
    is_run_start,
    concat_ranges,
    run_length_encode,
    window_start_mask,
)
from tapeline.llm.blocks import (
    MESSAGE_SCHEMA,
    Block,
    Corpus,
    encode_messages,
    decode_messages,
)
from tapeline.llm.parcels import (
    PACKET_SCHEMA,
    Delivery,
    to_numpy_arrays,
    choose_shard_count,
)
from tapeline.llm.repeats import SPANS_TYPE, Census, count_repeats, merge_spans_per_text
from tapeline.llm.staging import staged
from tapeline.llm.suffix_buckets import find_shared_suffixes

# Skew threshold, in segments. Suffixes in a bucket this large are repartitioned individually by their full prefix.
CROWDED_BUCKET = 1 << 14

# Positions processed per chunk, sized to keep the arrays in the CPU cache.
_CHUNK_SIZE = 1 << 15

# Sorting the suffixes of a segment takes as much memory as this many ordinary records.
_RECORDS_PER_SEGMENT = 4

_NULL_ID_SENTINEL = np.iinfo(np.int64).max


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _hash_substrings(grams: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hash the ``length`` bytes at each start. ``length`` must be at least 8."""
    hashes = np.zeros(len(starts), np.uint64)
    for offset in range(0, length, 8):
        hashes = mix64(hashes ^ grams[starts + min(offset, length - 8)])
    return hashes


@dataclass(frozen=True)
class _SuffixPartitioner:
    """Assigns suffixes to buckets by the minimizer of their first ``length`` bytes."""

    length: int

    @property
    def q(self) -> int:
        """Q-gram size, about half of ``length``. Larger values shorten segments; smaller ones cause chance matches."""
        return max(8, self.length // 16 * 8)

    @property
    def choices(self) -> int:
        return self.length - self.q + 1

    def segments(self, block: Block) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, suffix count and bucket of each run of suffixes that share a minimizer."""
        grams = byte_eight_grams(block.text, self.length)
        is_valid_start = window_start_mask(block.borders, self.length)
        chunk_results = [np.empty((3, 0), np.int32)]
        for offset in range(0, len(is_valid_start), _CHUNK_SIZE):
            ranks = (
                grams[offset : offset + _CHUNK_SIZE + self.choices - 1] * GOLDEN_GAMMA
                >> 32
                << 32
            )
            window_minima = _sliding_minimum(
                ranks | np.arange(len(ranks), dtype=np.uint64), self.choices
            )
            suffixes = np.flatnonzero(is_valid_start[offset : offset + _CHUNK_SIZE])
            minimizer_starts, run_offsets = run_length_encode(
                window_minima[suffixes].astype(np.int32)
            )
            chunk_results.append(
                np.array(
                    [
                        offset + suffixes[run_offsets[:-1]],
                        np.diff(run_offsets),
                        offset + minimizer_starts,
                    ],
                    np.int32,
                )
            )
        starts, counts, minimizer_starts = np.concatenate(chunk_results, axis=1)
        return starts, counts, _hash_substrings(grams, minimizer_starts, self.q)


def _build_segment_records(
    block: Block,
    starts: np.ndarray,
    counts: np.ndarray,
    buckets: np.ndarray,
    length: int,
) -> pa.Table:
    sizes = counts + length - 1
    chunks = [
        slice(offset, offset + _CHUNK_SIZE)
        for offset in range(0, len(starts), _CHUNK_SIZE)
    ]
    texts = [
        to_binary_array(
            block.data[concat_ranges(starts[chunk], sizes[chunk])],
            lengths_to_offsets(sizes[chunk]),
        )
        for chunk in chunks
    ]
    doc_ids = np.array(
        [_NULL_ID_SENTINEL if doc_id is None else doc_id for doc_id in block.doc_ids]
    )
    return pa.table(
        {
            "segment": pa.chunked_array(texts, pa.binary()),
            "bucket": buckets,
            "doc_id": doc_ids[np.searchsorted(block.borders, starts, "right") - 1],
            "block": np.full(len(starts), block.number),
            "start": starts.astype(np.int32),
            "suffixes": counts.astype(np.int32),
        }
    )


def _group_equal_segments(records: pa.Table) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the distinct segments, each record's dictionary code, and the minimum ``doc_id`` per segment."""
    encoded = records["segment"].combine_chunks().dictionary_encode()
    codes = encoded.indices.to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), _NULL_ID_SENTINEL)
    np.minimum.at(min_doc_ids, codes, records["doc_id"].to_numpy())
    return encoded.dictionary, codes, min_doc_ids


def _is_duplicate(records: pa.Table) -> np.ndarray:
    """Flag records whose whole segment occurs in an earlier document. An empty segment marks a known duplicate."""
    _, codes, min_doc_ids = _group_equal_segments(records)
    return (min_doc_ids[codes] < records["doc_id"].to_numpy()) | (
        pc.binary_length(records["segment"]).to_numpy() == 0
    )


def _blank_fields(
    records: pa.Table, mask: np.ndarray, **fill_values: object
) -> pa.Table:
    for name, fill_value in fill_values.items():
        column = pc.if_else(
            pa.array(mask), pa.scalar(fill_value, records[name].type), records[name]
        )
        records = records.set_column(records.column_names.index(name), name, column)
    return records


def _combine_duplicates(records: pa.Table, here: int) -> pa.Table:
    """Clear the text of duplicate segments and reroute them to shard ``here`` to avoid skewing their target shard."""
    return _blank_fields(
        records, _is_duplicate(records), segment=b"", bucket=0, doc_id=0, shard=here
    )


def _explode_suffixes(block: Block, records: pa.Table, length: int) -> pa.Table:
    """Explode segments into one record per suffix, bucketed by full prefix. Duplicate segments are flagged whole."""
    duplicate_mask = _is_duplicate(records)
    suffixes = concat_ranges(
        *to_numpy_arrays(records.filter(~duplicate_mask), "start", "suffixes")
    )
    buckets = _hash_substrings(byte_eight_grams(block.text, 0), suffixes, length)
    suffix_records = _build_segment_records(
        block, suffixes, np.ones_like(suffixes), buckets, length
    )
    return pa.concat_tables(
        [
            suffix_records,
            _blank_fields(records, duplicate_mask, segment=b"").filter(duplicate_mask),
        ]
    )


def _send_segments(
    delivery: Delivery,
    choice: _SuffixPartitioner,
    crowd: int,
    block: Block,
    notes: pa.Table,
) -> pa.Table:
    starts, counts, buckets = choice.segments(block)
    bucket_sizes = np.ones(len(starts), np.int32)
    np.put(bucket_sizes, *decode_messages(notes, 2))
    regular_records, skewed_records = (
        _build_segment_records(
            block, starts[mask], counts[mask], buckets[mask], choice.length
        )
        for mask in ((bucket_sizes > 1) & (bucket_sizes < crowd), bucket_sizes >= crowd)
    )
    records = pa.concat_tables(
        [regular_records, _explode_suffixes(block, skewed_records, choice.length)]
    )
    buckets = records["bucket"].to_numpy()
    records = records.set_column(1, "bucket", [(buckets >> 40).astype(np.int32)])
    return delivery.send(
        records.append_column("shard", [delivery.shard_of(buckets)]), block.number
    )


def _find_duplicate_suffixes(
    segments: pa.Array, doc_ids: np.ndarray, length: int
) -> np.ndarray:
    """Flag each byte position whose ``length``-byte substring also occurs in a segment with a lower document id."""
    sizes = pc.binary_length(segments).to_numpy()
    suffixes, buckets = find_shared_suffixes(
        b"".join(segments.to_pylist()), lengths_to_offsets(sizes), length
    )
    suffix_doc_ids, (_, bucket_offsets) = np.repeat(doc_ids, sizes)[
        suffixes
    ], run_length_encode(buckets)
    duplicate_mask = np.zeros(sizes.sum(), bool)
    duplicate_mask[suffixes] = suffix_doc_ids > np.repeat(
        np.minimum.reduceat(suffix_doc_ids, bucket_offsets[:-1]),
        np.diff(bucket_offsets),
    )
    return duplicate_mask


def _emit_removal_spans(length: int, records: pa.Table) -> pa.Table:
    """Emit a (start, end) message for each byte span to remove from a shard's segments."""
    is_duplicate_segment = _is_duplicate(records)
    block_ids, starts, counts = to_numpy_arrays(
        records.filter(is_duplicate_segment), "block", "start", "suffixes"
    )
    full_spans = encode_messages(
        block_ids, np.column_stack([starts, starts + counts + length - 1])
    )

    # Skip buckets whose remaining records all come from one document.
    records = records.filter(~is_duplicate_segment)
    buckets, doc_ids = to_numpy_arrays(records, "bucket", "doc_id")
    first_indices, bucket_codes = factorize(buckets)
    records = records.filter(
        (
            np.bincount(bucket_codes, doc_ids != doc_ids[first_indices][bucket_codes])
            > 0
        )[bucket_codes]
    )

    segments, codes, min_doc_ids = _group_equal_segments(records)
    block_ids, starts, counts = to_numpy_arrays(records, "block", "start", "suffixes")
    offsets = lengths_to_offsets(pc.binary_length(segments).to_numpy())[codes]
    is_duplicate_suffix = _find_duplicate_suffixes(segments, min_doc_ids, length)[
        concat_ranges(offsets, counts)
    ]
    block_ids = np.repeat(block_ids, counts)[is_duplicate_suffix]
    starts = concat_ranges(starts, counts)[is_duplicate_suffix].astype(np.int32)
    is_span_start = is_run_start(block_ids) | is_run_start(
        starts - np.arange(len(starts))
    )
    partial_spans = encode_messages(
        block_ids[is_span_start],
        np.column_stack(
            [starts[is_span_start], starts[np.roll(is_span_start, -1)] + length]
        ),
    )
    return pa.concat_tables([full_spans, partial_spans])


def _remove_spans(block: Block, notes: pa.Table) -> pa.Table:
    starts, ends, removed = merge_spans_per_text(
        *decode_messages(notes, 2), block.borders
    )
    return block.rows(
        n_bytes=np.diff(block.borders),
        removed=removed,
        kept_bytes=block.texts_without(starts, ends),
    )


def remove_seen_bytes(docs: DataFrame, length: int = 50) -> DataFrame:
    """Remove every substring of ``length`` bytes that also occurs in a document with a smaller id.

    The earliest document keeps its copy, and repeats confined to one document are kept. Substrings are
    matched against the original input and never cross document boundaries.

    Returns one row per row of ``docs``: ``doc_id``, ``n_bytes``, the ``removed`` byte spans, the
    ``kept_bytes``, and their decoded ``text``, in which partially removed characters become U+FFFD.

    Null text is treated as empty, and a null id as the largest possible id. Rows with the same id are
    not deduplicated against each other. Other columns are ignored.
    """
    if length < 8:
        raise ValueError("strings must have at least 8 bytes")
    spark = docs.sparkSession
    corpus = Corpus.store(docs)
    partitioner = _SuffixPartitioner(length)
    bucket_counter = Census.of_about(
        spark, corpus.n_bytes * 2 / (partitioner.choices + 1), enough=CROWDED_BUCKET
    )

    def emit_buckets(block: Block) -> pa.Table:
        _, _, buckets = partitioner.segments(block)
        return bucket_counter.report(
            block, np.arange(len(buckets)), buckets >> 24, buckets
        )

    shared_buckets = bucket_counter.repeats(corpus.visit(emit_buckets, PACKET_SCHEMA))
    delivery = Delivery.to(
        choose_shard_count(spark, count_repeats(shared_buckets) * _RECORDS_PER_SEGMENT),
        _combine_duplicates,
    )
    segments = corpus.revisit(
        shared_buckets,
        partial(_send_segments, delivery, partitioner, bucket_counter.enough),
        PACKET_SCHEMA,
    )
    removal_spans = staged(
        delivery.receive(segments, partial(_emit_removal_spans, length), MESSAGE_SCHEMA)
    )
    result = corpus.revisit(
        removal_spans,
        _remove_spans,
        f"doc_id bigint, n_bytes bigint, removed {SPANS_TYPE}, kept_bytes binary",
    )
    return result.withColumn("text", make_valid_utf8(col("kept_bytes").cast("string")))
