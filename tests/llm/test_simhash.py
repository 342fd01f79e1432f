"""Test SimHash grouping against a brute-force pairwise comparison."""

import random
from itertools import combinations

import pytest
import xxhash

from tapeline.llm import jobs
from tapeline.llm.simhash import (
    find_close_pairs,
    drop_near_duplicates,
    near_duplicate_groups,
)
from tests.llm.made_up import Documents, to_multiset, create_documents_df


def reference_fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(1, len(words) - 2))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return sum(
        (2 * bits.count("1") > len(bits)) << 63 - index
        for index, bits in enumerate(zip(*hashes, strict=True))
    )


def reference_groups(rows: Documents) -> list[tuple[int | None, int, int | None, int]]:
    """Return each row's ID and fingerprint, followed by the minimum ID and minimum fingerprint in its group."""
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = {fp: {fp} for _, fp in fingerprints}
    for left, right in combinations(groups, 2):
        if (left ^ right).bit_count() <= 2:
            groups.update(dict.fromkeys(merged := groups[left] | groups[right], merged))

    def get_min_id(group: set[int]) -> int | None:
        return min(
            (
                doc_id
                for doc_id, fp in fingerprints
                if fp in group and doc_id is not None
            ),
            default=None,
        )

    return [
        (doc_id, fp, get_min_id(groups[fp]), min(groups[fp]))
        for doc_id, fp in fingerprints
    ]


@pytest.mark.side_by_side
@pytest.mark.parametrize("corpus", ["odd", "empty"])
@pytest.mark.parametrize("dropping", [False, True])
def test_groups_are_those_of_all_pairs_and_one_row_of_each_stays(
    spark, corpora, corpus, dropping
):
    docs_df = create_documents_df(spark, corpora[corpus])
    expected = reference_groups(corpora[corpus])
    if dropping:
        deduplicated_df = drop_near_duplicates(docs_df)
        assert deduplicated_df.columns == docs_df.columns
        assert to_multiset(deduplicated_df.select("doc_id")) == to_multiset(
            (min_id,) for min_id, _ in {row[2:] for row in expected}
        )
    else:
        actual = [
            (doc_id, fp % 2**64, min_id)
            for doc_id, fp, min_id in near_duplicate_groups(docs_df).collect()
        ]
        assert to_multiset(actual) == to_multiset(row[:3] for row in expected)


def test_groups_match_when_edges_exceed_single_task_limit(spark, corpora, as_if_huge):
    test_groups_are_those_of_all_pairs_and_one_row_of_each_stays(
        spark, corpora, "odd", dropping=False
    )


def test_job_matches_brute_force_on_sample(spark, sample_dir, corpora):
    expected = [
        (doc_id, f"{fp:016x}", min_id)
        for doc_id, fp, min_id, _ in reference_groups(corpora["sample"])
    ]
    assert to_multiset(jobs.group_near_duplicates(spark, sample_dir)) == to_multiset(
        expected
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("distance", "segment_bits"), [(0, 2), (1, 2), (2, 2), (3, 4), (4, 32)]
)
def test_finds_all_pairs_within_hamming_distance(spark, distance, segment_bits):
    rng = random.Random(1)
    random_walk = [0, 2**64 - 1, 2**63]
    for _ in range(300):
        random_walk.append(
            rng.choice(random_walk)
            ^ 1 << rng.randrange(64)
            ^ 1 << rng.randrange(58, 65) & 2**64 - 1
        )
    fingerprints = sorted({fp - (fp >> 63 << 64) for fp in random_walk})
    pairs_df = find_close_pairs(
        spark.createDataFrame(zip(fingerprints), "fingerprint bigint"),
        distance,
        segment_bits,
    )
    assert to_multiset(pairs_df) == to_multiset(
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= distance
    )
