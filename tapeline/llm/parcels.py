"""Shuffle billions of tiny records, such as n-grams, in compressed packets instead of one Spark row each.

A packet is a small Parquet file stored in a binary column. It uses a fifth of the shuffle space of
individual rows, and its records are never deserialized into JVM objects.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr

from tapeline.llm.arrays import GOLDEN_GAMMA, run_length_encode, stable_argsort

PACKET_SCHEMA = "receiver bigint, parcel binary"

# Approximate number of records a task holds in memory at once.
RECORDS_PER_SHARD = 1 << 20

# Maximum number of packets a sender splits its records into.
FAN_OUT = 256


def choose_shard_count(spark: SparkSession, num_records: float) -> int:
    """Return a shard count high enough to keep shards small and use every core."""
    return max(
        spark.sparkContext.defaultParallelism,
        math.ceil(num_records / RECORDS_PER_SHARD),
    )


def to_numpy_arrays(records: pa.Table, *columns: str) -> list[np.ndarray]:
    return [records[column].to_numpy() for column in columns]


def _serialize_records(records: pa.Table) -> bytes:
    encodings = {
        field.name: "BYTE_STREAM_SPLIT"
        for field in records.schema
        if pa.types.is_integer(field.type)
    }
    sink = pa.BufferOutputStream()
    write_options = {
        "use_dictionary": False,
        "write_statistics": False,
        "store_schema": False,
    }
    pq.write_table(
        records, sink, compression="zstd", column_encoding=encodings, **write_options
    )
    return sink.getvalue().to_pybytes()


def _deserialize_packets(packets: pa.Table) -> pa.Table:
    files = (
        pq.ParquetFile(pa.BufferReader(packet.as_buffer()))
        for packet in packets["parcel"]
    )
    return pa.concat_tables(
        [file.read(use_threads=False) for file in files]
    ).combine_chunks()


@dataclass(frozen=True)
class Delivery:
    """A multi-hop shuffle that groups records by their ``shard`` column, which must be less than ``shards``.

    If every sender wrote directly to a million shards, each packet would hold a single record. With more
    than ``fan_out`` shards, records are therefore routed in hops, each resolving one digit of the shard id.

    ``combine(records, local_shard)`` is a combiner that runs before every hop and reduces records by key,
    so hot keys are tree-aggregated. It may also reassign records that don't need to be co-located with
    others to ``local_shard``, which varies by sender.

    Every hop writes the records to disk again. To reduce disk usage, the sent packets can be received
    sequentially in up to ``slices`` parts.
    """

    shards: int
    combine: Callable[[pa.Table, int], pa.Table]
    fan_out: int
    slices: int = 1

    @classmethod
    def to(
        cls,
        num_shards: int,
        combine: Callable[[pa.Table, int], pa.Table] = lambda records, _: records,
    ) -> "Delivery":
        return cls(num_shards, combine, FAN_OUT)

    def in_slices(self, num_slices: int) -> "Delivery":
        return replace(self, slices=num_slices)

    def slice_number(self) -> Column:
        """Return the slice index of a packet produced by ``send``. All records of a shard are in the same slice."""
        return expr(f"receiver DIV {self._strides()[0]} % {self.slices}")

    def _strides(self) -> list[int]:
        """Return the number of adjacent shards that are still grouped together after each hop."""
        strides = [1]
        while strides[0] * self.fan_out < self.shards:
            strides.insert(0, strides[0] * self.fan_out)
        return [min(strides[0], math.ceil(self.shards / self.slices)), *strides[1:]]

    def _hop(self, records: pa.Table, local_shard: int, stride: int) -> pa.Table:
        records = self.combine(records, local_shard)
        receivers = (
            records["shard"].to_numpy().astype(np.int64) // stride * stride
            + local_shard % stride
        )
        order = stable_argsort(receivers)
        records = records.take(order)
        receivers, boundaries = run_length_encode(receivers[order])
        packets = [
            _serialize_records(records[start:end])
            for start, end in pairwise(boundaries)
        ]
        return pa.table(
            {"receiver": receivers, "parcel": pa.array(packets, pa.binary())}
        )

    def _forward(self, packets: DataFrame, stride: int) -> DataFrame:
        def repack(received: pa.Table) -> pa.Table:
            return self._hop(
                _deserialize_packets(received), received["receiver"][0].as_py(), stride
            )

        return packets.groupBy("receiver").applyInArrow(repack, PACKET_SCHEMA)

    def shard_of(self, hashes: np.ndarray) -> np.ndarray:
        return (hashes % self.shards).astype(np.int32)

    def send(self, records: pa.Table, sender_id: int) -> pa.Table:
        """Serialize ``records`` to ``PACKET_SCHEMA`` rows within a task. Retries must use the same ``sender_id``."""
        return self._hop(
            records, (sender_id * GOLDEN_GAMMA >> 32) % self.shards, self._strides()[0]
        )

    def receive(
        self, packets: DataFrame, func: Callable[[pa.Table], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to all records of each non-empty shard."""
        for stride in self._strides()[1:]:
            packets = self._forward(packets, stride)
        return packets.groupBy("receiver").applyInArrow(
            lambda received: func(_deserialize_packets(received)), schema
        )
