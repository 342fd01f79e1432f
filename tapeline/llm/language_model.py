"""Score texts with an interpolated modified Kneser-Ney n-gram model.

Based on Chen and Goodman, "An Empirical Study of Smoothing Techniques for Language Modeling". Let c be
an n-gram's count or, below the highest order, its continuation count (distinct preceding words). Then

    p(w | h) = (c(hw) - D(c(hw)) + p(w | h without its first word) * sum of D(c(hv))) / sum of c(hv),

where the sums run over all words v, and each order has its own discounts D for counts of 1, 2 and
3+. The recursion ends in the uniform distribution over the vocabulary plus one unknown word.

A text is tokenized into words, with ASCII letters lowercased, followed by an end token. The history
of the first words is padded with start tokens. See ``ngram_counts`` for training.
"""

import json
from dataclasses import asdict, dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tapeline.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    factorize,
    mix64,
    concat_ranges,
)
from tapeline.llm.blocks import Block
from tapeline.llm.hash_arrays import HashArrays
from tapeline.llm.lookups import LookupTables, map_blocks_with_tables
from tapeline.workspace import Folder

UNKNOWN_ID, START_ID, FIRST_WORD_ID = 0, 1, 2

# Fields stored per word.
WORD_FIELDS = ("id", "count")

# Fields stored per n-gram: its count, then statistics of its one-word extensions: their total count, the number
# with count 2, the number with a higher count, and the total of those counts. The highest order stores only the first.
NGRAM_FIELDS = ("count", "total", "twice", "often", "often_total")

_END_HASH = 0


@dataclass(frozen=True)
class Tokens:
    """A block's dictionary-encoded tokens: ``places`` indexes ``distinct`` hashes, ``borders`` has per-text offsets."""

    distinct: np.ndarray
    places: np.ndarray
    borders: np.ndarray

    @classmethod
    def of(cls, block: Block) -> "Tokens":
        words = block.words()
        hashes = np.insert(
            words.hashes(block.text.lower()), words.borders[1:], _END_HASH
        )
        first_indices, codes = factorize(hashes)
        return cls(
            hashes[first_indices], codes, lengths_to_offsets(np.diff(words.borders) + 1)
        )

    def with_starts(self, ids: np.ndarray, order: int) -> tuple[np.ndarray, np.ndarray]:
        """Given the distinct tokens' ids, return all texts padded with start tokens and the non-padding positions."""
        padded_ids = np.insert(
            ids[self.places], np.repeat(self.borders[:-1], order - 1), START_ID
        )
        return padded_ids, concat_ranges(
            self.borders[:-1] + (order - 1) * np.arange(1, len(self.borders)),
            np.diff(self.borders),
        )


def ngram_hashes(word_ids: list[np.ndarray]) -> np.ndarray:
    """Hash n-grams, given one array of word ids per n-gram position."""
    hashes = np.uint64(GOLDEN_GAMMA)
    for ids in word_ids:
        hashes = mix64(hashes + ids.view(np.uint64))
    return hashes


def _hashes_ending_at(padded_ids: np.ndarray, n: int) -> np.ndarray:
    return ngram_hashes([np.roll(padded_ids, lag) for lag in reversed(range(n))])


def estimate_discounts(n1: int, n2: int, n3: int, n4: int) -> list[float]:
    """Estimate the discounts for counts of 0, 1, 2 and 3+ from the number of n-grams with each count from 1 to 4.

    Falls back to half of each count if the corpus is too small or too repetitive for the estimate.
    """
    if min(n1, n2, n3, n4) > 0:
        ratio = n1 / (n1 + 2 * n2)
        discounts = [
            1 - 2 * ratio * n2 / n1,
            2 - 3 * ratio * n3 / n2,
            3 - 4 * ratio * n4 / n3,
        ]
        if min(discounts) > 0:
            return [0.0, *discounts]
    return [0.0, 0.5, 1.0, 1.5]


@dataclass(frozen=True)
class LanguageModel:
    """A model stored at ``uri``. Lists follow n-gram order; ``shards`` starts with the vocabulary's shard count."""

    uri: str
    shards: list[int]
    discounts: list[list[float]]
    empty_history: list[int]
    n_tokens: int
    n_types: int
    n_bytes: int

    @classmethod
    def load(cls, folder: Folder) -> "LanguageModel":
        return cls(
            **json.loads(
                folder.spark.read.text((folder / "model.json").path).first()[0]
            )
            | {"uri": folder.uri}
        )

    def save(self, folder: Folder) -> None:
        folder.write_text("model.json", json.dumps(asdict(self)))

    @property
    def order(self) -> int:
        return len(self.discounts)

    @staticmethod
    def table(uri: str, n: int, order: int, n_shards: int) -> HashArrays:
        """Return the ``n``-gram table of a model of the given ``order``, or its vocabulary if ``n`` is 0."""
        if n == 0:
            return HashArrays(f"{uri}/words", n_shards, len(WORD_FIELDS))
        return HashArrays(
            f"{uri}/{n}-grams", n_shards, 1 if n == order else len(NGRAM_FIELDS)
        )

    def _wanted(self, block: Block, resolved_tables: LookupTables) -> np.ndarray:
        tokens = Tokens.of(block)
        if not resolved_tables:
            return tokens.distinct
        padded_ids, _ = tokens.with_starts(
            resolved_tables[0].find(tokens.distinct)[:, 0], self.order
        )
        return _hashes_ending_at(padded_ids, len(resolved_tables))

    def _probabilities(
        self, padded_ids: np.ndarray, positions: np.ndarray, tables: LookupTables
    ) -> np.ndarray:
        probabilities = np.full(len(positions), 1 / (self.n_types + 1))
        histories = np.array([[0, *self.empty_history]])
        history_indices = np.zeros(len(positions), np.int64)
        for n, (table, discounts) in enumerate(
            zip(tables, np.array(self.discounts), strict=True), start=1
        ):
            _, total, n2, n3_plus, n3_plus_total = histories.T
            backoff_mass = (
                discounts[1] * (total - 2 * n2 - n3_plus_total)
                + discounts[2] * n2
                + discounts[3] * n3_plus
            )
            # An unseen history backs off entirely to the next lower order.
            backoff_mass = backoff_mass + (total == 0)
            total = total.clip(min=1)

            hashes = _hashes_ending_at(padded_ids, n)
            first_indices, codes = factorize(hashes)
            ngrams = table.find(hashes[first_indices])
            discounted_counts = ngrams[:, 0] - discounts[ngrams[:, 0].clip(max=3)]
            probabilities = (
                discounted_counts[codes[positions]]
                + backoff_mass[history_indices] * probabilities
            ) / total[history_indices]
            histories = ngrams
            history_indices = codes[positions - 1]
        return probabilities

    def _score_block(self, block: Block, tables: LookupTables) -> pa.Table:
        tokens = Tokens.of(block)
        ids, counts = tables[0].find(tokens.distinct).T
        unigram_scores = np.log10((counts + 1) / (self.n_tokens + self.n_types + 1))
        probabilities = self._probabilities(
            *tokens.with_starts(ids, self.order), tables[1:]
        )
        return block.rows(
            n_tokens=np.diff(tokens.borders),
            n_known=np.add.reduceat(
                (counts > 0)[tokens.places], tokens.borders[:-1], dtype=np.int64
            ),
            unigram_score=np.add.reduceat(
                unigram_scores[tokens.places], tokens.borders[:-1]
            ),
            score=np.add.reduceat(np.log10(probabilities), tokens.borders[:-1]),
        )

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``score`` (the text's log10 probability) and ``perplexity`` for each row of ``docs``.

        ``n_tokens`` counts the words plus the end token, and ``n_known`` counts the tokens seen in training.
        ``unigram_score`` is a baseline from a unigram model with add-one smoothing.

        Null text is treated as empty, leaving only the end token. Ids do not affect scoring and may be
        null or duplicated. Other columns are ignored.
        """
        tables = [
            self.table(self.uri, n, self.order, n_shards)
            for n, n_shards in enumerate(self.shards)
        ]
        schema = "doc_id bigint, n_tokens bigint, n_known bigint, unigram_score double, score double"
        scores_df = map_blocks_with_tables(
            docs, tables, self._wanted, self._score_block, schema
        )
        return scores_df.withColumn(
            "perplexity", F.pow(10.0, -col("score") / col("n_tokens"))
        )
