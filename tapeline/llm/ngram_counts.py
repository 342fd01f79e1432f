"""Train a Kneser-Ney model by counting all n-grams in a corpus, without pruning or sampling.

The first pass assigns word ids and the second counts the highest-order n-grams. Each lower order is
aggregated from the one above it. N-grams are partitioned by their own hash and pre-aggregated before
every shuffle, so frequent words and histories do not cause skew. Each shard is written by the task
that aggregates it, and only a few totals are collected to the driver.

For a large corpus, shards are aggregated in slices. A slice's input is deleted as soon as its shards
are written, so the model replaces the raw counts on disk instead of adding to them.
"""

import zlib
from collections.abc import Iterable
from contextlib import ExitStack
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, zeroifnull

from tapeline.llm.arrays import factorize, stable_argsort, sums
from tapeline.llm.blocks import Block, map_blocks, count_text_bytes
from tapeline.llm.hash_arrays import HashArrays
from tapeline.llm.language_model import (
    FIRST_WORD_ID,
    NGRAM_FIELDS,
    START_ID,
    LanguageModel,
    Tokens,
    estimate_discounts,
    ngram_hashes,
)
from tapeline.llm.lookups import LookupTables, map_blocks_with_tables
from tapeline.llm.parcels import (
    PACKET_SCHEMA,
    Delivery,
    to_numpy_arrays,
    choose_shard_count,
)
from tapeline.llm.staging import scratch_slices, choose_slice_count
from tapeline.workspace import Folder, scratch_copy

# Conservative estimates, used only to size the shards.
_BYTES_PER_NGRAM = 6
_BYTES_PER_NEW_WORD = 24

# Enough slices to keep each slice's shuffles small relative to the model.
_MAX_SLICES = 8

# Per-shard statistics: size in bytes, entries with a nonzero count, total count, and entries with counts 1 to 4.
_TOTALS = ("n_bytes", "n_types", "n_tokens", "once", "twice", "thrice", "four_times")
_WRITE_RESULT_SCHEMA = f"{PACKET_SCHEMA}, shard bigint, " + ", ".join(
    f"{name} bigint" for name in _TOTALS
)
_EMPTY_PACKETS = pa.schema(
    {"receiver": pa.int64(), "parcel": pa.binary()}
).empty_table()


def _with_totals(
    packets: pa.Table, shard_id: int, n_bytes: int, counts: np.ndarray
) -> pa.Table:
    counts_of_counts = np.bincount(counts.clip(max=5), minlength=5)[1:5]
    stats = [
        shard_id,
        n_bytes,
        np.count_nonzero(counts),
        counts.sum(),
        *counts_of_counts,
    ]
    totals = pa.table(
        {
            name: [int(value)]
            for name, value in zip(("shard", *_TOTALS), stats, strict=True)
        }
    )
    return pa.concat_tables([packets, totals], promote_options="default")


def _sum_word_counts(records: pa.Table, _here: int = 0) -> pa.Table:
    hashes, counts = to_numpy_arrays(records, "hash", "count")
    first_indices, codes = factorize(hashes)
    return (
        records.select(["shard", "hash"])
        .take(first_indices)
        .append_column("count", [sums(codes, counts)])
    )


def _send_words(delivery: Delivery, block: Block) -> pa.Table:
    tokens = Tokens.of(block)
    counts = sums(tokens.places, np.repeat(block.copies, np.diff(tokens.borders)))
    records = pa.table(
        {
            "shard": delivery.shard_of(tokens.distinct),
            "hash": tokens.distinct,
            "count": counts,
        }
    )
    return delivery.send(records, TaskContext.get().partitionId())


def _write_words(table: HashArrays, records: pa.Table) -> pa.Table:
    """Assign word ids and write a vocabulary shard. More frequent words get smaller ids so n-grams compress well."""
    shard_ids, hashes, counts = to_numpy_arrays(
        _sum_word_counts(records), "shard", "hash", "count"
    )
    shard_id = int(shard_ids[0])
    ids = np.empty_like(counts)
    ids[stable_argsort(counts)[::-1]] = (
        FIRST_WORD_ID + shard_id + table.shards * np.arange(len(ids))
    )
    return _with_totals(
        _EMPTY_PACKETS,
        shard_id,
        table.write_shard(shard_id, hashes, np.column_stack([ids, counts])),
        counts,
    )


def _build_ngram_records(
    delivery: Delivery, word_ids: list[np.ndarray], fields: list[np.ndarray]
) -> pa.Table:
    column_names = [
        "shard",
        *(f"word{index}" for index in range(len(word_ids))),
        *NGRAM_FIELDS[: len(fields)],
    ]
    return pa.table(
        [delivery.shard_of(ngram_hashes(word_ids)), *word_ids, *fields], column_names
    )


def _split_words_and_fields(
    records: pa.Table,
) -> tuple[list[np.ndarray], list[np.ndarray]]:
    _, *columns = to_numpy_arrays(records, *records.column_names)
    n = records.column_names.index("count") - 1
    return columns[:n], columns[n:]


def _combine_ngrams(records: pa.Table, _here: int) -> pa.Table:
    """Aggregate to one record per n-gram, sorting frequent first words so that they compress well in a packet."""
    word_ids, fields = _split_words_and_fields(records)
    first_indices, codes = factorize(ngram_hashes(word_ids))
    sort_order = stable_argsort(word_ids[0][first_indices].clip(max=0xFFFF))
    first_indices = first_indices[sort_order]
    ngrams = [
        column[first_indices] for column in (records["shard"].to_numpy(), *word_ids)
    ]
    return pa.table(
        [*ngrams, *(sums(codes, field)[sort_order] for field in fields)],
        records.column_names,
    )


def _send_ngrams(
    delivery: Delivery, order: int, block: Block, tables: LookupTables
) -> pa.Table:
    tokens = Tokens.of(block)
    padded_ids, positions = tokens.with_starts(
        tables[0].find(tokens.distinct)[:, 0], order
    )
    word_ids = [padded_ids[positions - lag] for lag in reversed(range(order))]
    records = _build_ngram_records(
        delivery, word_ids, [np.repeat(block.copies, np.diff(tokens.borders))]
    )
    # Slices are materialized before the shuffle, so per-block routing is safe even if a task is retried.
    return delivery.send(
        records,
        TaskContext.get().partitionId()
        + zlib.crc32(block.text) * (delivery.slices > 1),
    )


def _derive_lower_order_ngrams(
    delivery: Delivery, word_ids: list[np.ndarray], fields: list[np.ndarray]
) -> pa.Table:
    """Compute the contributions of a shard's n-grams to the (n-1)-gram statistics.

    Each n-gram adds one to its suffix's continuation count. It also adds to the suffix's total, since any
    word that extends the n-gram extends the suffix. The prefix therefore only needs an update for counts
    of 2 or more, which are rare, or for any count if it is all start tokens and so is never a suffix.
    """
    counts, *history_fields = fields
    extension_counts = counts
    if history_fields:
        total, n2, n3_plus, n3_plus_total = history_fields
        extension_counts = total - n2 - n3_plus_total + n3_plus
    zeros = np.zeros_like(counts)
    suffix_records = _build_ngram_records(
        delivery, word_ids[1:], [zeros + 1, extension_counts, zeros, zeros, zeros]
    ).filter(counts > 0)

    is_text_start = word_ids[-2] == START_ID
    updates_prefix = (counts > 1) | is_text_start
    counts = counts[updates_prefix]
    is_text_start = is_text_start[updates_prefix]
    prefix_fields = [
        zeros[updates_prefix],
        counts * is_text_start,
        1 * (counts == 2),
        1 * (counts > 2),
        counts * (counts > 2),
    ]
    return pa.concat_tables(
        [
            suffix_records,
            _build_ngram_records(
                delivery, [ids[updates_prefix] for ids in word_ids[:-1]], prefix_fields
            ),
        ]
    )


def _write_ngrams(
    table: HashArrays, onward: Delivery | None, records: pa.Table
) -> pa.Table:
    shard_id, (word_ids, fields) = records["shard"][0].as_py(), _split_words_and_fields(
        records
    )
    first_indices, codes = factorize(hashes := ngram_hashes(word_ids))
    word_ids, fields = [ids[first_indices] for ids in word_ids], [
        sums(codes, field) for field in fields
    ]
    n_bytes = table.write_shard(
        shard_id, hashes[first_indices], np.column_stack(fields)
    )
    packets = (
        onward.send(_derive_lower_order_ngrams(onward, word_ids, fields), shard_id)
        if onward
        else _EMPTY_PACKETS
    )
    return _with_totals(packets, shard_id, n_bytes, fields[0])


def _finalize_table(table: HashArrays, results_df: DataFrame) -> Row:
    """Return a table's totals. Write empty files for shards with no records, so a missing file is always an error."""
    totals = results_df.agg(
        count("shard").alias("shards"),
        *[zeroifnull(F.sum(name)).alias(name) for name in _TOTALS],
    )
    totals = totals.first()
    if totals.shards < table.shards:
        missing_df = results_df.sparkSession.range(table.shards).subtract(
            results_df.select("shard")
        )
        for (shard_id,) in missing_df.toLocalIterator():
            table.write_shard(
                shard_id, np.empty(0, np.uint64), np.empty((0, table.width), np.int64)
            )
    return totals


def _write_ngram_tables(
    spark: SparkSession,
    uri: str,
    n: int,
    order: int,
    delivery: Delivery,
    packet_slices: Iterable[DataFrame],
    shard_counts: list[int],
) -> list[Row]:
    """Write the ``n``-gram table and all lower orders from ``packet_slices``, and return the totals per order."""
    table = LanguageModel.table(uri, n, order, shard_counts[n])
    next_delivery = (
        Delivery.to(shard_counts[n - 1], _combine_ngrams).in_slices(delivery.slices)
        if n > 1
        else None
    )
    with scratch_slices(spark, _WRITE_RESULT_SCHEMA) as staged_results:
        for packets_df in packet_slices:
            results_df = delivery.receive(
                packets_df,
                partial(_write_ngrams, table, next_delivery),
                _WRITE_RESULT_SCHEMA,
            )
            staged_results.add(
                results_df, next_delivery.slice_number() if next_delivery else lit(None)
            )
        lower_order_slices = (
            results_df.select("receiver", "parcel")
            for results_df in staged_results.drain()
        )
        totals_by_order = (
            _write_ngram_tables(
                spark,
                uri,
                n - 1,
                order,
                next_delivery,
                lower_order_slices,
                shard_counts,
            )
            if next_delivery
            else []
        )
        return [*totals_by_order, _finalize_table(table, staged_results.rest())]


def train_language_model(
    docs: DataFrame, folder: Folder, order: int = 3
) -> LanguageModel:
    """Train a model on ``docs`` and write it to ``folder``, which must be new and accessible to all executors.

    Null text is treated as empty, and duplicate rows are counted once per occurrence. Ids and other columns
    are ignored. A model trained on no documents contains only the unknown word, with probability 1.
    """
    if order < 1:
        raise ValueError("the order must be at least 1")
    if folder.exists():
        raise FileExistsError(f"{folder.path} exists; a model is never written over")
    spark, uri = docs.sparkSession, folder.uri
    n_bytes = count_text_bytes(docs)
    word_shards, ngram_shards = (
        choose_shard_count(spark, n_bytes / size)
        for size in (_BYTES_PER_NEW_WORD, _BYTES_PER_NGRAM)
    )
    shard_counts = [word_shards, word_shards, *[ngram_shards] * (order - 1)]
    with scratch_slices(
        spark, PACKET_SCHEMA
    ) as staged_packets, ExitStack() as scratch_stack:
        vocabulary, delivery = LanguageModel.table(
            uri, 0, order, shard_counts[0]
        ), Delivery.to(shard_counts[0], _sum_word_counts)
        packets_df = map_blocks(docs, partial(_send_words, delivery), PACKET_SCHEMA)
        with scratch_copy(
            delivery.receive(
                packets_df, partial(_write_words, vocabulary), _WRITE_RESULT_SCHEMA
            )
        ) as results_df:
            word_totals = _finalize_table(vocabulary, results_df)

        delivery = Delivery.to(shard_counts[order], _combine_ngrams).in_slices(
            choose_slice_count(n_bytes, _MAX_SLICES)
        )
        packets_df = map_blocks_with_tables(
            docs,
            [vocabulary],
            wanted=lambda block, _: Tokens.of(block).distinct,
            work=partial(_send_ngrams, delivery, order),
            schema=PACKET_SCHEMA,
            store=lambda df: scratch_stack.enter_context(scratch_copy(df)),
        )
        packet_slices = [packets_df]
        if delivery.slices > 1:
            staged_packets.add(packets_df, delivery.slice_number())
            scratch_stack.close()
            packet_slices = staged_packets.drain()
        totals_by_order = _write_ngram_tables(
            spark, uri, order, order, delivery, packet_slices, shard_counts
        )

    unigram_totals = totals_by_order[0]
    n3_plus = unigram_totals.n_types - unigram_totals.once - unigram_totals.twice
    n3_plus_total = (
        unigram_totals.n_tokens - unigram_totals.once - 2 * unigram_totals.twice
    )
    model = LanguageModel(
        uri,
        shard_counts,
        discounts=[
            estimate_discounts(
                totals.once, totals.twice, totals.thrice, totals.four_times
            )
            for totals in totals_by_order
        ],
        empty_history=[
            unigram_totals.n_tokens,
            unigram_totals.twice,
            n3_plus,
            n3_plus_total,
        ],
        n_tokens=word_totals.n_tokens,
        n_types=word_totals.n_types,
        n_bytes=word_totals.n_bytes + sum(totals.n_bytes for totals in totals_by_order),
    )
    model.save(folder)
    return model
