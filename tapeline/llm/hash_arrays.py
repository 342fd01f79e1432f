"""Read-only lookup tables from 64-bit hashes to integer rows, stored as sorted arrays that workers memory-map.

A table is a directory with one file per shard. Shards with many repeated rows, such as n-gram counts,
are dictionary-encoded: each distinct row is stored once, and its index replaces the low bits of the
hash, which were used to select the shard. Each entry then takes eight bytes in total.
"""

import os
import uuid
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import xxhash
from pyarrow import fs
from pyspark import SparkFiles

from tapeline.llm.arrays import (
    factorize,
    mix64,
    run_length_encode,
    stable_argsort,
    invert_permutation,
)

# The header holds the entry count and the bit width of the row index (0 if each entry has its own row).
_HEADER_LENGTH = 2


@dataclass(frozen=True)
class HashArrays:
    """A sharded table at ``uri`` with ``width`` integers per row. Hash ``h`` belongs to shard ``h % shards``."""

    uri: str
    shards: int
    width: int

    def _locate(self, shard_id: int) -> tuple[fs.FileSystem, str]:
        return fs.FileSystem.from_uri(f"{self.uri}/shard-{shard_id:07d}.bin")

    def size(self) -> int:
        """Return the total size of all shards in bytes."""
        filesystem, path = self._locate(0)
        return sum(
            file.size
            for file in filesystem.get_file_info(fs.FileSelector(os.path.dirname(path)))
        )

    def write_shard(self, shard_id: int, hashes: np.ndarray, rows: np.ndarray) -> int:
        """Write sorted, distinct ``hashes`` with their ``rows``, and return the number of bytes written.

        The write is atomic and idempotent: a retried task writes the same bytes.
        """
        row_hashes = np.zeros(len(rows), np.uint64)
        for column in rows.T:
            row_hashes = mix64(row_hashes + column.astype(np.uint64))
        first_indices, row_indices = factorize(row_hashes)
        index_bits = (
            len(first_indices).bit_length()
            if len(first_indices) * 16 < len(rows)
            else 0
        )
        if index_bits:
            hashes, rows = (
                hashes >> index_bits << index_bits | row_indices.astype(np.uint64),
                rows[first_indices],
            )
        header = np.array([len(hashes), index_bits])
        content = b"".join(
            part.astype("<u8").tobytes() for part in (header, hashes, rows)
        )
        filesystem, path = self._locate(shard_id)
        filesystem.create_dir(os.path.dirname(path))
        with filesystem.open_output_stream(
            temp_path := f"{path}.{uuid.uuid4().hex}"
        ) as stream:
            stream.write(content)
        filesystem.move(temp_path, path)
        return len(content)

    def _content(self, shard_id: int, keep: bool) -> np.ndarray:
        filesystem, path = self._locate(shard_id)
        if isinstance(filesystem, fs.LocalFileSystem):
            return np.asarray(np.memmap(path, "<u8", "r"))
        if not keep:
            with filesystem.open_input_stream(path) as stream:
                return np.frombuffer(stream.read(), "<u8")
        cache_path = os.path.join(
            SparkFiles.getRootDirectory(),
            f"{xxhash.xxh3_128_hexdigest(self.uri)}-{shard_id}.bin",
        )
        if not os.path.exists(cache_path):
            fs.copy_files(
                path,
                temp_path := f"{cache_path}.{uuid.uuid4().hex}",
                source_filesystem=filesystem,
            )
            os.replace(temp_path, cache_path)
        return np.asarray(np.memmap(cache_path, "<u8", "r"))

    def open_shard(self, shard_id: int, keep: bool = False) -> "Shard":
        """Memory-map a local shard. Read a remote shard into memory, or with ``keep`` cache it once per executor."""
        content = self._content(shard_id, keep)
        n_entries, index_bits = content[:_HEADER_LENGTH].tolist()
        hashes, rows = np.split(content[_HEADER_LENGTH:], [n_entries])
        return Shard(hashes, index_bits, rows.view(np.int64).reshape(-1, self.width))

    def find(
        self, hashes: np.ndarray, open_shard: Callable[[int], "Shard"] | None = None
    ) -> np.ndarray:
        """Look up the rows for one or more hashes, returning zeros for misses. Shards are opened one at a time."""
        shard_ids, open_shard = hashes % self.shards, open_shard or self.open_shard
        sort_order = stable_argsort(shard_ids)
        distinct_shard_ids, offsets = run_length_encode(shard_ids[sort_order])
        by_shard = zip(
            distinct_shard_ids.tolist(),
            np.split(hashes[sort_order], offsets[1:-1]),
            strict=True,
        )
        return np.concatenate(
            [
                open_shard(shard_id).find(shard_hashes)
                for shard_id, shard_hashes in by_shard
            ]
        ).take(invert_permutation(sort_order), axis=0)


@dataclass(frozen=True)
class Shard:
    hashes: np.ndarray
    number_bits: int
    rows: np.ndarray

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the row for each hash, returning zeros for misses."""
        if not len(self.hashes):
            return np.zeros((len(hashes), self.rows.shape[1]), np.int64)
        lookup_keys = hashes >> self.number_bits
        positions = np.searchsorted(self.hashes, lookup_keys << self.number_bits).clip(
            max=len(self.hashes) - 1
        )
        entries = self.hashes[positions]
        row_indices = (
            (entries & (1 << self.number_bits) - 1).view(np.int64)
            if self.number_bits
            else positions
        )
        rows = self.rows.take(row_indices, axis=0)
        rows[entries >> self.number_bits != lookup_keys] = 0
        return rows


class MappedTable:
    """A table whose shards are memory-mapped on first use. Workers on the same machine share the page cache."""

    def __init__(self, table: HashArrays) -> None:
        self._table = table
        self._open: dict[int, Shard] = {}

    def _shard(self, shard_id: int) -> Shard:
        if shard_id not in self._open:
            self._open[shard_id] = self._table.open_shard(shard_id, keep=True)
        return self._open[shard_id]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Look up the rows for one or more hashes, returning zeros for misses."""
        return self._table.find(hashes, self._shard)
