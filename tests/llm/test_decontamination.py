"""Test benchmark decontamination against a dynamic-programming edit distance reference."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

import corpus_pipeline
from tapeline.llm import jobs
from tapeline.llm.decontamination import find_leaks
from tapeline.llm.edit_distance import substring_distance
from tests.llm.made_up import (
    to_multiset,
    create_documents_df,
    make_edge_case_documents,
    generate_text,
)

# Synthetic benchmark items.
BENCHMARK_ITEMS = [(i, generate_text(900 + i, 6 + 9 * i)) for i in range(6)]
BENCHMARK_ITEMS += [
    (6, None),
    (7, ""),
    (8, "too short"),
    (None, generate_text(910, 20)),
    BENCHMARK_ITEMS[1],
    (1, "again " * 9),
    (9, "日本語😀" * 6),
]


def reference_edit_distance(pattern: str, text: str) -> int:
    code_points = np.array(list(map(ord, text)), int)
    offsets = np.arange(len(text) + 1)
    row = np.zeros(len(text) + 1, int)
    for character in pattern:
        row = np.append(
            row[0] + 1,
            np.minimum(row[1:] + 1, row[:-1] + (code_points != ord(character))),
        )
        row = np.minimum.accumulate(row - offsets) + offsets
    return row.min()


def reference_leaks(text: str | None, items: list, error_rate: float) -> frozenset:
    text = " ".join((text or "").casefold().split())
    items = [
        (item_id, " ".join((item or "").casefold().split())) for item_id, item in items
    ]
    distances = [
        (item_id, reference_edit_distance(item, text), len(item))
        for item_id, item in items
        if len(item) >= 20
    ]
    return frozenset(
        (item_id, distance)
        for item_id, distance, length in distances
        if distance <= int(error_rate * length)
    )


def perturb_text(rng: random.Random, text: str) -> str:
    for _ in range(rng.randrange(len(text) // 6)):
        position = rng.randrange(len(text))
        text = (
            text[:position]
            + rng.choice(["", "#", "#" + text[position]])
            + text[position + 1 :]
        )
    return rng.choice([text, text.upper(), text.replace(" ", " \n")])


@pytest.fixture
def small_item_blocks(monkeypatch) -> None:
    monkeypatch.setattr("tapeline.llm.decontamination.ITEM_BLOCK_CHARS", 700)


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("items", "error_rate"),
    [(BENCHMARK_ITEMS, 0.1), (BENCHMARK_ITEMS, 0.0), (BENCHMARK_ITEMS, 0.2), ([], 0.1)],
)
def test_finds_exactly_the_items_within_edit_distance_threshold(
    spark, small_item_blocks, items, error_rate
):
    rng = random.Random(1)
    rows = make_edge_case_documents(long_words=2000)
    for i in range(150):
        item = perturb_text(
            rng, rng.choice([text for _, text in BENCHMARK_ITEMS if text])
        )
        rows.append(
            (
                1000 + i,
                generate_text(i, rng.choice([0, 30]))
                + item
                + generate_text(-i, rng.choice([0, 9])),
            )
        )
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    actual = find_leaks(
        create_documents_df(spark, rows), benchmark_df, error_rate
    ).collect()
    expected = [
        (doc_id, reference_leaks(text, items, error_rate)) for doc_id, text in rows
    ]
    assert to_multiset(
        (row.doc_id, frozenset(map(tuple, row.leaks))) for row in actual
    ) == to_multiset(expected)
    assert all(
        row.contaminated == bool(row.leaks) and row.key == "theirs" for row in actual
    )
    assert any(row.contaminated for row in actual) == bool(items)


def test_short_items_match_on_word_boundaries(spark):
    # The benchmark items and documents are synthetic.
    items = [
        (1, "Too  short"),
        (None, "too short"),
        (2, "2+2?"),
        (3, "日本語"),
        (4, " "),
        (5, None),
        (6, generate_text(1, 20)),
    ]
    expected = {
        "too short": ([None, 1], []),
        "It is (TOO\nshort), too short.": ([None, 1], []),
        "too shortly, tattoo short, too shirt, 12+2?": ([], []),
        "too shortly or too short": ([None, 1], []),
        "これは日本語です": ([3], []),
        f"2+2?Four. {generate_text(1, 20)}": ([2], [6]),
        "": ([], []),
        None: ([], []),
    }
    benchmark_df = spark.createDataFrame(items, "item_id bigint, text string")
    actual = find_leaks(
        create_documents_df(spark, [(None, text) for text in expected]), benchmark_df
    ).collect()
    assert {
        row.text: (row.short_item_ids, [leak.item_id for leak in row.leaks])
        for row in actual
    } == expected


def test_document_with_short_item_is_reported_and_removed(spark, tmp_path):
    # The benchmark item and documents are synthetic.
    docs_df = create_documents_df(
        spark, [(1, "Quiz: who is Zorblat? Guess."), (2, "Nothing here.")]
    )
    item = (8, "Who is Zorblat?")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([item], "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    assert [
        row.doc_id
        for row in corpus_pipeline.decontaminate(
            spark, docs_df, str(tmp_path)
        ).collect()
    ] == [2]
    actual = sorted(
        map(tuple, jobs.find_benchmark_leaks(spark, str(tmp_path)).collect())
    )
    assert actual == [(1, True, [], 0, [8]), (2, False, [], None, [])]


def test_empty_corpus_has_no_leaks(spark):
    assert find_leaks(
        create_documents_df(spark, []),
        spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string"),
    ).isEmpty()


def test_job_finds_all_exact_matches_with_few_extras(spark, sample_dir, corpora):
    items = pq.read_table(f"{sample_dir}/benchmark.parquet").to_pylist()
    exact_matches = {
        (doc_id, item["item_id"])
        for doc_id, text in corpora["sample"]
        for item in items
        if item["text"] in text
    }
    rows = jobs.find_benchmark_leaks(spark, sample_dir).collect()
    actual = {(row.doc_id, item_id) for row in rows for item_id in row.item_ids}
    assert (
        len(rows) == len(corpora["sample"])
        and exact_matches <= actual
        and len(actual) < 1.2 * len(exact_matches)
    )


@settings(deadline=None)
@given(st.text("abc", min_size=1, max_size=90), st.text("abcd", max_size=120))
def test_bit_parallel_edit_distance_matches_reference(pattern, text):
    assert substring_distance(pattern, text) == reference_edit_distance(pattern, text)
