"""Test sharding against a reference implementation that splits buckets recursively."""

from collections import defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lpad, xxhash64

from tapeline.llm import jobs
from tapeline.llm.sharding import assign_shards, write_shards
from tests.llm.made_up import to_multiset, create_documents_df


def reference_bucket_prefixes(
    rows: list[tuple[str, int]], max_bytes: int, prefix: str = ""
) -> dict[str, str]:
    """Map each hash to its bucket prefix, given rows of (hash bit string, size in bytes)."""
    if (
        sum(size for _, size in rows) <= max_bytes
        or len({bits for bits, _ in rows}) == 1
    ):
        return {bits: prefix for bits, _ in rows}
    children = [
        ([row for row in rows if row[0].startswith(prefix + bit)], prefix + bit)
        for bit in "01"
    ]
    return {
        bits: leaf_prefix
        for child_rows, child_prefix in children
        for bits, leaf_prefix in reference_bucket_prefixes(
            child_rows, max_bytes, child_prefix
        ).items()
    }


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("corpus", "limit"), [("odd", 10**9), ("odd", 20_000), ("odd", 900), ("empty", 9)]
)
def test_splits_only_oversized_buckets_and_respects_size_limit(
    spark, corpora, corpus, limit
):
    rows = corpora[corpus] + corpora[corpus][:1] * 100
    sharded_df = assign_shards(create_documents_df(spark, rows), limit)
    actual = sharded_df.withColumn(
        "bits", lpad(F.bin(xxhash64("doc_id", "text")), 64, "0")
    ).collect()
    assert to_multiset((row.doc_id, row.text) for row in actual) == to_multiset(rows)
    assert all(
        row.n_bytes == len((row.text or "").encode()) + 8 and row["a.b c"] == "theirs"
        for row in actual
    )

    expected_prefixes = reference_bucket_prefixes(
        [(row.bits, row.n_bytes) for row in actual], limit
    )
    assert all(row.hash_prefix == expected_prefixes[row.bits] for row in actual)
    sizes_by_shard = defaultdict(list)
    for row in actual:
        sizes_by_shard[row.shard_id, row.hash_prefix].append(row.n_bytes)
    assert sorted(shard_id for shard_id, _ in sizes_by_shard) == list(
        range(len(sizes_by_shard))
    )
    assert all(
        sum(sizes) <= limit or len(sizes) == 1 for sizes in sizes_by_shard.values()
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize("corpus", ["sample", "empty"])
def test_writes_one_file_and_manifest_entry_per_shard(spark, folder, corpora, corpus):
    written_df = write_shards(
        create_documents_df(spark, corpora[corpus]), folder, 300_000
    )
    assert to_multiset(written_df.select("doc_id", "text")) == to_multiset(
        corpora[corpus]
    )
    manifest = spark.read.parquet((folder / "manifest").path).collect()
    assert sum(shard.n_rows for shard in manifest) == len(corpora[corpus])
    partition_dirs = sorted(
        path.parent.name for path in Path(folder.path, "shards").rglob("*.parquet")
    )
    assert partition_dirs == sorted(
        f"shard_id={shard.shard_id}" for shard in manifest if shard.n_bytes <= 300_000
    )


def test_sharding_job_lists_each_sample_document_once(spark, sample_dir, corpora):
    expected = [
        (doc_id, 0, "", len(text.encode()) + 8) for doc_id, text in corpora["sample"]
    ]
    assert to_multiset(jobs.shard_documents(spark, sample_dir)) == to_multiset(expected)
