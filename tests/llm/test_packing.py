"""Test sequence packing against direct tokenizer output and an exhaustive search of cut points."""

import os
import zlib
from collections import Counter
from itertools import accumulate, groupby, pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tapeline.llm import jobs
from tapeline.llm.packing import (
    WindowConfig,
    find_optimal_cuts,
    pack_documents,
    assemble_sequences,
)
from tests.llm.made_up import Documents, to_multiset, create_documents_df


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], f"{name}.json")


def token_ids(rows: Documents, name: str) -> list[tuple[int | None, list[int]]]:
    sorted_rows = sorted(
        rows, key=lambda row: (row[0] is None, row[0] or 0, (row[1] or "").encode())
    )
    tokenizer = Tokenizer.from_file(tokenizer_path(name))
    return [
        (doc_id, [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1])
        for doc_id, text in sorted_rows
    ]


def sequence_lengths(chunks: list) -> list[int]:
    """Return the length of each sequence, asserting that its chunks are contiguous and non-empty."""
    lengths = []
    for _, sequence_chunks in groupby(chunks, lambda chunk: chunk.sequence_id):
        offsets, sizes = zip(
            *[(chunk.offset, chunk.length) for chunk in sequence_chunks], strict=True
        )
        assert offsets == (0, *accumulate(sizes[:-1])) and min(sizes) > 0
        lengths.append(sum(sizes))
    return lengths


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("corpus", "name", "length", "run_bytes"),
    [
        ("odd", "word_bpe_49k", 2048, 1 << 22),
        ("odd", "word_bpe_49k", 100, 30_000),
        ("odd", "byte_bpe_50k", 512, 1 << 22),
        ("blank", "word_bpe_49k", 1, 1 << 22),
        ("empty", "word_bpe_49k", 2048, 1 << 22),
    ],
)
def test_chunks_contain_every_token_once_in_order(
    spark, corpora, corpus, name, length, run_bytes
):
    packed_df = pack_documents(
        create_documents_df(spark, corpora[corpus]),
        tokenizer_path(name),
        WindowConfig(length),
        run_bytes,
    )
    chunks = sorted(packed_df.collect())
    reconstructed = []
    for chunk in chunks:
        if chunk.start == 0:
            reconstructed.append((chunk.doc_id, []))
        assert (chunk.start, 4 * chunk.length) == (
            len(reconstructed[-1][1]),
            len(chunk.ids),
        )
        reconstructed[-1][1].extend(np.frombuffer(chunk.ids, "<u4").tolist())
    assert reconstructed == token_ids(corpora[corpus], name)
    assert max(sequence_lengths(chunks), default=0) <= length


@pytest.mark.parametrize("doc_id", [7, None])
def test_short_texts_pack_densely_when_sharing_id_with_long_text(spark, doc_id):
    rows = [(doc_id, f"Short text number {number}.") for number in range(1500)]
    rows += [
        (doc_id, "Long text. " * 1500),
        (doc_id, "Longer than a run. " * 4000),
        (1, "First."),
        (9, "Last."),
    ]
    chunks = sorted(
        pack_documents(
            create_documents_df(spark, rows),
            tokenizer_path("word_bpe_49k"),
            run_bytes=30_000,
        ).collect()
    )
    lengths = sequence_lengths(chunks)
    reconstructed = []
    for chunk in chunks:
        reconstructed += [[chunk.doc_id]] * (chunk.start == 0)
        reconstructed[-1] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert to_multiset(reconstructed) == to_multiset(
        (row_doc_id, *ids) for row_doc_id, ids in token_ids(rows, "word_bpe_49k")
    )
    # The input spans at most seven runs, each of which may leave one window partially filled.
    assert max(lengths) <= 2048 and len(lengths) <= sum(lengths) // 2048 + 7


def test_job_has_low_padding_and_prefers_sentence_boundaries(
    spark, sample_dir, corpora
):
    tokens_by_doc = dict(token_ids(corpora["sample"], "word_bpe_49k"))
    chunks = sorted(
        jobs.pack_documents(spark, sample_dir).collect(), key=lambda chunk: chunk[-2:]
    )
    for chunk in chunks:
        tokens = np.array(tokens_by_doc[chunk.doc_id], "<u4")
        assert (chunk.ids_crc32, chunk.doc_tokens) == (
            zlib.crc32(tokens[chunk.start :][: chunk.length]),
            len(tokens),
        )
    lengths = sequence_lengths(chunks)
    assert max(lengths) <= 2048 and sum(lengths) == sum(
        map(len, tokens_by_doc.values())
    ) > 0.98 * 2048 * len(lengths)
    boundary_tokens = Counter(
        tokens_by_doc[chunk.doc_id][chunk.start - 1] for chunk in chunks if chunk.start
    )
    assert (
        boundary_tokens[
            Tokenizer.from_file(tokenizer_path("word_bpe_49k")).token_to_id(".</w>")
        ]
        > 0.8 * boundary_tokens.total()
    )


def test_sequence_is_padded_unless_length_is_power_of_two(spark):
    rows = [(0, 2, 1, b"cccc"), (0, 0, 2, b"aaaabbbb"), (1, 0, 2, b"ddddeeee")]
    chunks_df = spark.createDataFrame(
        rows, "sequence_id bigint, offset bigint, length bigint, ids binary"
    )
    actual = sorted(
        map(tuple, assemble_sequences(chunks_df, length=5, pad_id=258).collect())
    )
    assert actual == [
        (0, 3, [0, 2], b"aaaabbbbcccc" + b"\2\1\0\0" * 2),
        (1, 2, [0], b"ddddeeee"),
    ]


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 10), st.integers(0, 25)), min_size=1, max_size=40)
)
def test_optimal_cuts_minimize_cost(steps):
    positions = [0, *accumulate(gap for gap, _ in steps)]
    penalties = [0, *(penalty for _, penalty in steps)]
    penalty_at = dict(zip(positions, penalties, strict=True))
    min_cost = {0: 0}
    for end in positions[1:]:
        min_cost[end] = min(
            min_cost[start] + 10 - (end - start) + penalty_at[end]
            for start in min_cost
            if end - start <= 10
        )
    windows = list(pairwise(find_optimal_cuts(positions, penalties, 10)))
    assert all(end - start <= 10 for start, end in windows)
    assert (
        sum(10 - (end - start) + penalty_at[end] for start, end in windows)
        == min_cost[positions[-1]]
    )
