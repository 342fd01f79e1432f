"""Test byte-level and word-level passage deduplication against a brute-force comparison of all windows."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tapeline.llm import jobs
from tapeline.llm.arrays import lengths_to_offsets
from tapeline.llm.repeats import Census
from tapeline.llm.substring_dedup import DIFFERENCE_COVERS, remove_repeated_passages
from tapeline.llm.suffix_buckets import find_shared_suffixes
from tapeline.llm.suffix_dedup import remove_seen_bytes
from tests.compare import run_sql
from tests.llm.made_up import Documents, to_multiset, create_documents_df, generate_text


def remove_spans(items, starts: list[int], length: int) -> tuple[tuple, list]:
    mask = bytearray(len(items))
    for start in starts:
        mask[start : start + length] = b"x" * length
    spans = tuple(match.span() for match in re.finditer(b"x+", mask))
    return spans, [
        item for item, is_removed in zip(items, mask, strict=True) if not is_removed
    ]


def reference_remove_seen_bytes(rows: Documents, length: int = 50):
    docs = [
        (doc_id, 2**63 if doc_id is None else doc_id, (text or "").encode())
        for doc_id, text in rows
    ]
    first_seen = {}
    for doc_id, rank, text in sorted(docs, key=lambda row: row[1]):
        starts = range(len(text) - length + 1)
        seen = [
            start
            for start in starts
            if first_seen.setdefault(text[start : start + length], rank) < rank
        ]
        spans, remaining = remove_spans(text, seen, length)
        yield doc_id, len(text), spans, bytes(remaining)


def reference_remove_repeated_passages(rows: Documents, window: int):
    docs = [(doc_id, tuple((text or "").encode().split())) for doc_id, text in rows]
    counts = Counter(
        words[start : start + window]
        for _, words in docs
        for start in range(len(words) - window + 1)
    )
    for doc_id, words in docs:
        repeated_starts = [
            start
            for start in range(len(words))
            if counts[words[start : start + window]] > 1
        ]
        spans, remaining = remove_spans(words, repeated_starts, window)
        yield doc_id, len(words), spans, tuple(remaining)


def assert_dedup_matches_reference(
    spark, rows: Documents, unit: str, length: int
) -> None:
    if unit == "bytes":
        actual = remove_seen_bytes(create_documents_df(spark, rows), length).collect()
        actual = [
            (
                row.doc_id,
                row.n_bytes,
                tuple(map(tuple, row.removed)),
                bytes(row.kept_bytes),
            )
            for row in actual
        ]
        assert to_multiset(actual) == to_multiset(
            reference_remove_seen_bytes(rows, length)
        )
    else:
        actual = remove_repeated_passages(
            create_documents_df(spark, rows), length
        ).collect()
        actual = [
            (*row[:2], tuple(map(tuple, row.removed)), tuple(row.text.encode().split()))
            for row in actual
        ]
        assert to_multiset(actual) == to_multiset(
            reference_remove_repeated_passages(rows, length)
        )


@pytest.mark.side_by_side
@pytest.mark.parametrize("corpus", ["odd", "empty", "blank"])
@pytest.mark.parametrize(("unit", "length"), [("bytes", 50), ("words", 35)])
def test_dedup_matches_reference(spark, corpora, corpus, unit, length):
    assert_dedup_matches_reference(spark, corpora[corpus], unit, length)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("unit", "length"), [("bytes", 50), ("bytes", 9), ("words", 35), ("words", 4)]
)
def test_large_input_code_paths_match_reference(
    spark, corpora, as_if_huge, unit, length
):
    assert_dedup_matches_reference(spark, corpora["odd"], unit, length)


def test_removes_window_length_passages_at_every_offset_and_keeps_shorter_ones(spark):
    def make_text(shift: int, prefix_length: int, length: int) -> str:
        shared = [f"s{shift}-{length}-{i}" for i in range(length)]
        prefix = [f"l{shift}-{length}-{i}" for i in range(prefix_length)]
        return " ".join(prefix + shared) + f"\n\nown{prefix_length}\tend"

    rows = [
        (length, make_text(shift, offset, length))
        for shift in range(1, 43)
        for offset in (0, shift)
        for length in (34, 35)
    ]
    actual = remove_repeated_passages(create_documents_df(spark, rows)).collect()
    assert {
        (row.doc_id, sum(end - start for start, end in row.removed)) for row in actual
    } == {(34, 0), (35, 35)}
    assert {row.text for row in actual if row.doc_id == 34} == {
        text for length, text in rows if length == 34
    }
    assert all(row.text.endswith("\tend") for row in actual)


@pytest.mark.parametrize("doc_id", [7, None])
def test_identical_rows_in_same_block_are_duplicates(spark, doc_id):
    rows = [
        (1, ""),
        (2, generate_text(701, 40)),
        *[(doc_id, generate_text(702, 35)), (3, generate_text(703, 34))] * 2,
        (4, generate_text(704, 50)),
    ]
    actual = remove_repeated_passages(
        create_documents_df(spark, rows).coalesce(1)
    ).collect()
    actual = [(row.doc_id, tuple(map(tuple, row.removed)), row.text) for row in actual]
    assert to_multiset(actual) == to_multiset(
        (row_id, ((0, 35),), "") if row_id == doc_id else (row_id, (), text)
        for row_id, text in rows
    )


def test_dedupe_bytes_job_matches_reference_on_sample(spark, sample_dir, corpora):
    expected = [
        (
            doc_id,
            size,
            size - len(remaining),
            len(spans),
            hashlib.sha256(remaining).hexdigest(),
        )
        for doc_id, size, spans, remaining in reference_remove_seen_bytes(
            corpora["sample"]
        )
    ]
    assert to_multiset(jobs.dedupe_bytes(spark, sample_dir)) == to_multiset(expected)


def test_dedupe_passages_job_matches_sql_on_sample(spark, sample_dir):
    expected = run_sql(sample_dir, jobs.REPEATED_PASSAGES_SQL)
    actual = jobs.dedupe_passages(spark, sample_dir)
    assert actual.columns == expected.column_names
    assert to_multiset(actual) == to_multiset(
        row.values() for row in expected.to_pylist()
    )


@pytest.mark.parametrize(("period", "cover"), DIFFERENCE_COVERS.items())
def test_difference_cover_generates_all_residues(period, cover):
    assert {(first - second) % period for first in cover for second in cover} == set(
        range(period)
    )


@settings(deadline=None)
@given(
    st.lists(st.text("ab\0", max_size=40).map(str.encode), max_size=6),
    st.integers(8, 30),
)
def test_shared_suffixes_are_sorted_and_grouped(segments, length):
    segments = [
        *segments,
        *[segment[3:] * 2 for segment in segments],
        generate_text(1, 9).encode(),
    ]
    text = b"".join(segments)
    offsets = lengths_to_offsets(list(map(len, segments)))
    expected = defaultdict(set)
    for segment_start, segment_end in zip(offsets, offsets[1:], strict=False):
        for start in range(segment_start, segment_end - length + 1):
            expected[text[start : start + length]].add(start)
    actual = defaultdict(set)
    for suffix, bucket in zip(
        *find_shared_suffixes(text, offsets, length), strict=True
    ):
        actual[bucket].add(suffix)
    assert list(actual.values()) == [
        starts for _, starts in sorted(expected.items()) if len(starts) > 1
    ]


def test_map_side_combine_sends_one_record_to_hot_fingerprint_shard(spark):
    ones = np.ones(1000, np.int32)
    hot_records = {
        "shard": 5 * ones,
        "fingerprint": np.full(1000, 7, np.uint64),
        "weight": ones,
        "position": ones.cumsum(),
    }
    combined = Census.of_about(spark, 1000).delivery.combine(pa.table(hot_records), 2)
    assert Counter(combined["shard"].to_pylist()) == {5: 1, 2: 1000}
