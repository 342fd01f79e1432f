"""Test the bucket directory against a reference implementation that splits keys recursively."""

import random

import pytest
from pyspark.sql.functions import col, lit

from tapeline.llm.directory import assign_buckets
from tests.llm.made_up import to_multiset

SIZE_LIMIT = 5


def reference_pages(keys: list[int], bit: int) -> list[list[int]]:
    if len(keys) <= SIZE_LIMIT or len(set(keys)) == 1:
        return [
            keys[start : start + SIZE_LIMIT]
            for start in range(0, len(keys), SIZE_LIMIT)
        ]
    splits = (
        [key for key in keys if key >> bit & 1 == bit_value] for bit_value in (0, 1)
    )
    return [page for split in splits for page in reference_pages(split, bit - 1)]


@pytest.mark.side_by_side
@pytest.mark.parametrize("bits", [12, 20], ids=["shallow", "deep"])
def test_pages_are_numbered_in_key_order(spark, bits):
    # Otherwise AQE would coalesce this small bucket directory into a single partition.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rng = random.Random(bits)
    keys = [
        *(rng.getrandbits(bits) for _ in range(400)),
        *range(1000, 1040),
        *[77] * 23,
    ]
    bucketed_df = assign_buckets(
        spark.createDataFrame(zip(keys), "key bigint"),
        col("key"),
        bits,
        lit(1),
        SIZE_LIMIT,
    )
    expected = [
        (key, page_number)
        for page_number, page in enumerate(reference_pages(keys, bits - 1))
        for key in page
    ]
    assert to_multiset(bucketed_df.select("row.key", "number")) == to_multiset(expected)
