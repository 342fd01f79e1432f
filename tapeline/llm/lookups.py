"""Distributed hash lookups from corpus blocks into tables of any size."""

import math
from collections.abc import Callable, Sequence
from contextlib import ExitStack
from functools import partial, reduce
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tapeline.llm.arrays import GOLDEN_GAMMA, factorize, stable_argsort
from tapeline.llm.blocks import (
    MESSAGE_SCHEMA,
    Block,
    Corpus,
    map_blocks,
    encode_messages,
    decode_messages,
)
from tapeline.llm.hash_arrays import HashArrays, MappedTable, Shard
from tapeline.llm.parcels import (
    PACKET_SCHEMA,
    Delivery,
    to_numpy_arrays,
    choose_shard_count,
)
from tapeline.llm.staging import staged
from tapeline.workspace import scratch_copy

# The amount of data expected to fit in one machine's page cache.
MAX_MAPPED_BYTES = 8 << 30

_BYTES_PER_LOOKUP = 6

# Requests and responses are many times larger than the source text, so only one slice's are on disk at a time.
_MAX_SLICES = 16

LookupTables = Sequence[MappedTable | Shard]


def _decode_lookup_responses(
    tables: Sequence[HashArrays], messages: pa.Table
) -> list[Shard]:
    """Decode a block's lookup responses into one in-memory shard per table."""
    shards = []
    for index, table in enumerate(tables):
        entries = decode_messages(
            messages.filter(pc.field("table") == index), 1 + table.width, np.uint64
        ).T
        entries = entries[stable_argsort(entries[:, 0])]
        shards.append(Shard(entries[:, 0].copy(), 0, entries[:, 1:].astype(np.int64)))
    return shards


def _send_lookup_requests(
    delivery: Delivery,
    table: HashArrays,
    wanted: Callable,
    block: Block,
    found: LookupTables,
) -> pa.Table:
    hashes = wanted(block, found)
    hashes = hashes[factorize(hashes)[0]]
    # Every block requests the hot keys, so salt by block to spread each table shard's load.
    n_salts = math.ceil(delivery.shards / table.shards)
    salted_shards = (hashes % table.shards).astype(np.int64) * n_salts + (
        block.number * GOLDEN_GAMMA >> 40
    ) % n_salts
    # Coalesce adjacent salted shards when they get few requests, to keep packets large.
    shard_ids = salted_shards * delivery.shards // (table.shards * n_salts)
    requests = pa.table(
        {
            "shard": shard_ids,
            "hash": hashes,
            "block": np.full(len(hashes), block.number),
        }
    )
    return delivery.send(requests, block.number)


def _serve_lookup_requests(table: HashArrays, questions: pa.Table) -> pa.Table:
    hashes, block_ids = to_numpy_arrays(questions, "hash", "block")
    first_indices, codes = factorize(hashes)
    rows = table.find(hashes[first_indices]).take(codes, axis=0)
    return encode_messages(block_ids, np.column_stack([hashes, rows.view(np.uint64)]))


def _map_slice(
    mapped: LookupTables,
    asked: Sequence[HashArrays],
    wanted: Callable,
    work: Callable,
    schema: str,
    store: Callable,
    corpus: Corpus,
) -> DataFrame:
    """Apply ``work`` to one slice of the documents, store the results, and delete the temporary lookup responses."""
    spark = corpus.blocks.sparkSession
    delivery = Delivery.to(
        choose_shard_count(spark, corpus.n_bytes / _BYTES_PER_LOOKUP)
    )
    messages_df = spark.createDataFrame([], f"{MESSAGE_SCHEMA}, table int").limit(0)

    def with_lookup_tables(
        resolved_tables: Sequence[HashArrays], func: Callable
    ) -> Callable[[Block, pa.Table], pa.Table]:
        return lambda block, block_messages: func(
            block, [*mapped, *_decode_lookup_responses(resolved_tables, block_messages)]
        )

    with ExitStack() as scratch_stack:
        for index, table in enumerate(asked):
            requests_df = corpus.revisit(
                messages_df,
                with_lookup_tables(
                    asked[:index],
                    partial(_send_lookup_requests, delivery, table, wanted),
                ),
                PACKET_SCHEMA,
            )
            responses_df = scratch_stack.enter_context(
                scratch_copy(
                    delivery.receive(
                        requests_df,
                        partial(_serve_lookup_requests, table),
                        MESSAGE_SCHEMA,
                    )
                )
            )
            messages_df = messages_df.union(
                responses_df.withColumn("table", lit(index))
            )
        return store(
            corpus.revisit(messages_df, with_lookup_tables(asked, work), schema)
        )


def map_blocks_with_tables(
    docs: DataFrame,
    tables: Sequence[HashArrays],
    wanted: Callable[[Block, LookupTables], np.ndarray],
    work: Callable[[Block, LookupTables], pa.Table],
    schema: str,
    store: Callable[[DataFrame], DataFrame] = staged,
) -> DataFrame:
    """Apply ``work`` to each block of documents, passing one lookup object with a ``find`` method per table.

    Every worker memory-maps as many leading tables as fit in ``MAX_MAPPED_BYTES``. If all of them fit,
    there is no shuffle. The rest are queried in order, and no task holds more than one of their shards at
    a time: a block requests the hashes that ``wanted`` returns given the preceding tables, and receives
    only those entries. This runs on one slice of the documents at a time, and ``store`` must write each
    slice's results and read them back. Both strategies produce the same results.
    """
    n_mapped = sum(
        n_bytes <= MAX_MAPPED_BYTES
        for n_bytes in accumulate(table.size() for table in tables)
    )
    mapped_tables = [MappedTable(table) for table in tables[:n_mapped]]
    unmapped_tables = tables[n_mapped:]
    if not unmapped_tables:
        return map_blocks(docs, lambda block: work(block, mapped_tables), schema)
    results = Corpus.map_slices(
        docs,
        _MAX_SLICES,
        partial(
            _map_slice, mapped_tables, unmapped_tables, wanted, work, schema, store
        ),
    )
    return (
        reduce(DataFrame.union, results)
        if results
        else docs.sparkSession.createDataFrame([], schema)
    )
