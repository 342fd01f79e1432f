"""Test the Kneser-Ney model against a dictionary-based reference implementation of the textbook formulas."""

import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyarrow import fs

from tapeline.llm import jobs
from tapeline.llm.hash_arrays import HashArrays, MappedTable
from tapeline.llm.language_model import LanguageModel
from tapeline.llm.ngram_counts import train_language_model
from tapeline.llm.parcels import Delivery
from tests.llm.made_up import Documents, create_documents_df, generate_text

START, END = "start", "end"


def tokenize(text: str | None) -> list:
    return [*(text or "").encode().lower().split(), END]


class ReferenceLanguageModel:
    def __init__(self, rows: Documents, order: int):
        self.order = order
        self.words = Counter(token for _, text in rows for token in tokenize(text))
        self.followers = defaultdict(dict)
        self.discounts = {}
        counts = Counter(ngram for _, text in rows for ngram in self.ngrams(text))
        for n in range(order, 0, -1):
            self.discounts[n] = self.estimate(Counter(counts.values()))
            for ngram, count in counts.items():
                self.followers[ngram[:-1]][ngram[-1]] = count
            counts = Counter(ngram[1:] for ngram in counts)
        self.sums = {
            context: (
                sum(next_counts.values()),
                sum(
                    self.discounts[len(context) + 1][min(c, 3)]
                    for c in next_counts.values()
                ),
            )
            for context, next_counts in self.followers.items()
        }

    @staticmethod
    def estimate(count_freqs: Counter) -> list[float]:
        if all(count_freqs[count] for count in (1, 2, 3, 4)):
            y = count_freqs[1] / (count_freqs[1] + 2 * count_freqs[2])
            discounts = [
                count - (count + 1) * y * count_freqs[count + 1] / count_freqs[count]
                for count in (1, 2, 3)
            ]
            if min(discounts) > 0:
                return [0, *discounts]
        return [0, 0.5, 1, 1.5]

    def ngrams(self, text: str | None) -> list[tuple]:
        tokens = [START] * (self.order - 1) + tokenize(text)
        return list(
            zip(*(tokens[offset:] for offset in range(self.order)), strict=False)
        )

    def probability(self, ngram: tuple) -> float:
        if not ngram:
            return 1 / (len(self.words) + 1)
        lower_order_prob = self.probability(ngram[1:])
        if ngram[:-1] not in self.sums:
            return lower_order_prob
        (total, discount_mass), count = self.sums[ngram[:-1]], self.followers[
            ngram[:-1]
        ].get(ngram[-1], 0)
        return (
            count
            - self.discounts[len(ngram)][min(count, 3)]
            + discount_mass * lower_order_prob
        ) / total

    def scores(self, rows: Documents) -> list[tuple]:
        smoothed_total = self.words.total() + len(self.words) + 1
        return [
            (
                doc_id,
                len(tokenize(text)),
                sum(token in self.words for token in tokenize(text)),
                sum(
                    math.log10((self.words[token] + 1) / smoothed_total)
                    for token in tokenize(text)
                ),
                sum(math.log10(self.probability(ngram)) for ngram in self.ngrams(text)),
            )
            for doc_id, text in rows
        ]


def assert_same_scores(actual: list, expected: list) -> None:
    actual, expected = (
        sorted(rows, key=lambda row: (str(row[0]), *row[1:]))
        for rows in (actual, expected)
    )
    assert [row[:3] for row in actual] == [row[:3] for row in expected]
    assert np.array([row[3:5] for row in actual]) == pytest.approx(
        np.array([row[3:] for row in expected]), rel=1e-9
    )


@pytest.mark.side_by_side
@pytest.mark.parametrize(
    ("corpus", "order"),
    [("odd", 1), ("odd", 2), ("odd", 4), ("empty", 2), ("blank", 3)],
)
def test_scores_follow_the_formulas(spark, folder, corpora, corpus, order):
    eval_rows = [
        *corpora[corpus],
        (1, generate_text(77, 300)),
        (2, "never seen before"),
        (3, None),
    ]
    train_language_model(create_documents_df(spark, corpora[corpus]), folder, order)
    actual = (
        LanguageModel.load(folder)
        .score(create_documents_df(spark, eval_rows))
        .collect()
    )
    assert_same_scores(
        actual, ReferenceLanguageModel(corpora[corpus], order).scores(eval_rows)
    )


def test_scores_match_when_model_exceeds_mmap_limit(spark, folder, corpora, as_if_huge):
    test_scores_follow_the_formulas(spark, folder, corpora, "odd", 2)


def test_large_corpus_shuffles_in_slices_and_cleans_up_intermediate_data(
    spark, folder, as_if_huge, monkeypatch
):
    rows = [(doc_id, generate_text(doc_id, 300)) for doc_id in range(100)] + [
        (None, None),
        (7, generate_text(7, 300)),
    ]
    n_bytes = sum(len((text or "").encode()) for _, text in rows)
    monkeypatch.setattr(
        "tapeline.llm.staging.SLICE_BYTES", n_bytes // 3 + 1, raising=False
    )
    monkeypatch.setattr(
        "tapeline.workspace.shared_folder", lambda _: folder / "scratch"
    )
    shuffle_sizes = []
    original_receive = Delivery.receive

    def receive_spy(delivery, parcels, *args):
        shuffle_sizes.append(parcels.selectExpr("sum(length(parcel))").first()[0])
        return original_receive(delivery, parcels, *args)

    monkeypatch.setattr(Delivery, "receive", receive_spy)
    model = train_language_model(create_documents_df(spark, rows), folder / "model")
    _vocab_shuffle_size, *ngram_shuffle_sizes = shuffle_sizes
    assert max(ngram_shuffle_sizes) < sum(ngram_shuffle_sizes) / 3

    shuffle_sizes.clear()
    monkeypatch.setattr("tapeline.llm.lookups.MAX_MAPPED_BYTES", model.n_bytes - 1)
    assert_same_scores(
        model.score(create_documents_df(spark, rows)).collect(),
        ReferenceLanguageModel(rows, 3).scores(rows),
    )
    assert len(shuffle_sizes) == 3 and max(shuffle_sizes) < 0.6 * sum(shuffle_sizes)
    assert (folder / "scratch").size() < n_bytes / 10
    assert model.score(create_documents_df(spark, [])).collect() == []


def test_job_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, corpora
):
    rows = corpora["sample"]
    reference = ReferenceLanguageModel(
        [row for row in rows if zlib.crc32(str(row[0]).encode()) % 7 != 2], 3
    )
    actual = jobs.score_documents(spark, sample_dir).collect()
    scores = [
        (row.doc_id, row.n_tokens, row.n_known, row.base_score, row.score)
        for row in actual
    ]
    assert_same_scores(scores, reference.scores(rows))
    assert {row.train_tokens for row in actual} == {reference.words.total()}
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score for row in held_out) > sum(row.base_score for row in held_out)


def test_reference_probabilities_sum_to_one(corpora):
    reference = ReferenceLanguageModel(corpora["odd"], 3)
    for context in [
        (START, START),
        (b"again", b"again"),
        (b"new", b"again"),
        (b"new", b"new"),
    ]:
        assert sum(
            reference.probability((*context, word))
            for word in [*reference.words, b"new"]
        ) == pytest.approx(1)


def test_training_does_not_overwrite_existing_model(spark, folder):
    folder.write_text("model.json", "")
    with pytest.raises(FileExistsError):
        train_language_model(create_documents_df(spark, []), folder)


@pytest.mark.parametrize("distinct_rows", [3, 5000])
def test_remote_table_is_downloaded_once_and_memory_mapped(
    tmp_path, monkeypatch, distinct_rows
):
    (tmp_path / "executor").mkdir()
    remote_fs = fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem())
    monkeypatch.setattr(
        HashArrays, "_locate", lambda _, shard: (remote_fs, f"table/{shard}")
    )
    monkeypatch.setattr(
        "pyspark.SparkFiles.getRootDirectory", lambda: str(tmp_path / "executor")
    )
    hashes = np.sort(np.random.default_rng(1).integers(0, 2**64, 5000, np.uint64))
    rows = (np.arange(5000) % distinct_rows + 1)[:, None]
    table = HashArrays("remote://table", shards=2, width=1)
    for shard in range(2):
        table.write_shard(shard, hashes[hashes % 2 == shard], rows[hashes % 2 == shard])
    assert (MappedTable(table).find(hashes) == rows).all()
    assert not MappedTable(table).find(~hashes).any()
    assert (
        table.open_shard(1).find(hashes[hashes % 2 == 1]) == rows[hashes % 2 == 1]
    ).all()
    assert len(list((tmp_path / "executor").iterdir())) == 2
