"""Tokenization and sentence boundary detection."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from tapeline.llm.arrays import (
    to_binary_array,
    lengths_to_offsets,
    factorize,
    concat_ranges,
    stable_argsort,
    invert_permutation,
)
from tapeline.llm.blocks import Words

_SENTENCE_END_PATTERN = r"""[.!?…。！？]["')\]»”’]*$"""

# Used to detect whether tokenization depends on context across whitespace or letter-to-punctuation boundaries.
_PROBE_TEXT = (
    " One  word, it's\n\nthe 12th.\tÉtude\r\n(two) e.g.... yes!? no;x: a*b%c$d&e#f "
)

# About 100 MB.
_WORD_CACHE_SIZE = 3 << 20

_WORDS_PER_CALL = 512
_WORDS_PER_GATHER = 1 << 17

_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])
_IS_PUNCTUATION = np.isin(np.arange(256), list(b".,!?;:*%$&#"))


class EncodedBatch(NamedTuple):
    """Concatenated token ids for a batch of texts, with the offsets of text boundaries and sentence ends."""

    ids: np.ndarray
    borders: np.ndarray
    sentence_ends: np.ndarray


class _Lexicon(NamedTuple):
    """Word cache keyed by sorted ``hashes``: each word's offset into ``ids``, token count and sentence-end flag."""

    hashes: np.ndarray = np.empty(0, np.uint64)
    starts: np.ndarray = np.empty(0, np.int32)
    lengths: np.ndarray = np.empty(0, np.int32)
    closing: np.ndarray = np.empty(0, bool)
    ids: np.ndarray = np.empty(0, "<u4")

    def lacks(self, hashes: np.ndarray) -> np.ndarray:
        if not len(self.hashes):
            return np.ones(len(hashes), bool)
        return (
            self.hashes.take(np.searchsorted(self.hashes, hashes), mode="clip")
            != hashes
        )

    def merged(self, other: "_Lexicon") -> "_Lexicon":
        insert_indices, other = np.searchsorted(
            self.hashes, other.hashes
        ), other._replace(starts=other.starts + len(self.ids))
        word_columns = (
            np.insert(existing, insert_indices, added)
            for existing, added in zip(self[:-1], other[:-1], strict=True)
        )
        return _Lexicon(*word_columns, np.concatenate([self.ids, other.ids]))


class Encoder:
    """Wrapper around a ``tokenizers.Tokenizer`` with a per-word cache.

    If the tokenizer drops whitespace, encodes words independently and uses an end-of-word suffix, each
    distinct word is encoded once and cached by its 64-bit hash, which is ten times as fast as encoding
    full texts. When the encoder is broadcast, the cache persists across tasks.
    """

    def __init__(self, tokenizer: Tokenizer) -> None:
        self._tokenizer = tokenizer
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._lexicon = _Lexicon()
        suffix = getattr(tokenizer.model, "end_of_word_suffix", None)
        probe = pa.array([_PROBE_TEXT])
        vocabulary = tokenizer.get_vocab() if suffix else {}
        self._ends_word = np.zeros(max(vocabulary.values(), default=0) + 1, bool)
        self._ends_word[
            [
                token_id
                for token, token_id in vocabulary.items()
                if token.endswith(suffix)
            ]
        ] = True
        self._wordwise = bool(suffix) and np.array_equal(
            self._by_words(probe).ids, self._by_texts(probe).ids
        )

    def encode(self, texts: pa.Array) -> EncodedBatch:
        return self._by_words(texts) if self._wordwise else self._by_texts(texts)

    def _by_texts(self, texts: pa.Array) -> EncodedBatch:
        ids, sentence_end_masks = [], []
        for text in texts.to_pylist():
            encoding = self._tokenizer.encode(text, add_special_tokens=False)
            trailing_chars = [
                text[max(0, end - 4) : end] * text[end : end + 1].isspace()
                for _, end in encoding.offsets
            ]
            ids.append(np.array(encoding.ids, "<u4"))
            sentence_end_masks.append(
                pc.match_substring_regex(
                    pa.array(trailing_chars, pa.string()), _SENTENCE_END_PATTERN
                )
            )
        sentence_ends = np.flatnonzero(pa.concat_arrays(sentence_end_masks)) + 1
        return EncodedBatch(
            np.concatenate(ids), lengths_to_offsets(list(map(len, ids))), sentence_ends
        )

    def _encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of ``words`` and the token count of each word."""
        if "".join(words).isalpha():
            # Fast path: offset tracking is unnecessary when there is exactly one end-of-word token per word.
            [encoding] = self._tokenizer.encode_batch_fast(
                [" ".join(words)], add_special_tokens=False
            )
            ids = np.array(encoding.ids, "<u4")
            if len(word_ends := np.flatnonzero(self._ends_word[ids])) == len(words):
                return ids, np.diff(word_ends, prepend=-1)
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        return np.array(encoding.ids, "<u4"), np.bincount(
            np.array(encoding.word_ids, int), minlength=len(words)
        )

    def _learned(self, hashes: np.ndarray, words: pa.Array) -> _Lexicon:
        alpha_last_order = stable_argsort(
            pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        )
        ordered_words = (
            words.take(alpha_last_order).to_numpy(zero_copy_only=False).tolist()
        )
        inverse_order = invert_permutation(alpha_last_order)
        encoded_chunks = [
            self._encode_words(ordered_words[offset : offset + _WORDS_PER_CALL])
            for offset in range(0, len(ordered_words), _WORDS_PER_CALL)
        ]
        ids, lengths = map(np.concatenate, zip(*encoded_chunks, strict=True))
        is_sentence_end = pc.match_substring_regex(
            words, _SENTENCE_END_PATTERN
        ).to_numpy(zero_copy_only=False)
        return _Lexicon(
            hashes,
            lengths_to_offsets(lengths)[inverse_order],
            lengths[inverse_order],
            is_sentence_end,
            ids,
        )

    def _by_words(self, texts: pa.Array) -> EncodedBatch:
        text = b"".join(texts.cast(pa.large_binary()).to_pylist())
        data = np.frombuffer(text, np.uint8)
        before_punctuation = np.flatnonzero(_IS_PUNCTUATION[data[1:]])
        words = Words.of(
            data,
            lengths_to_offsets(pc.binary_length(texts).to_numpy()),
            before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1,
        )
        first_indices, codes = factorize(hashes := words.hashes(text))

        lexicon = self._lexicon
        if len(cache_misses := first_indices[lexicon.lacks(hashes[first_indices])]):
            sizes = words.ends[cache_misses] - words.starts[cache_misses]
            new_words = to_binary_array(
                data[concat_ranges(words.starts[cache_misses], sizes)],
                lengths_to_offsets(sizes),
            ).view(pa.string())
            lexicon = lexicon.merged(self._learned(hashes[cache_misses], new_words))
            if (
                len(lexicon.hashes) <= _WORD_CACHE_SIZE
                and len(lexicon.ids) <= 5 * _WORD_CACHE_SIZE
            ):
                self._lexicon = lexicon

        entry_indices = np.searchsorted(lexicon.hashes, hashes[first_indices])
        word_columns = lexicon.starts, lexicon.lengths, lexicon.closing
        starts, lengths, is_sentence_end = (
            column[entry_indices][codes] for column in word_columns
        )
        chunks = [
            slice(offset, offset + _WORDS_PER_GATHER)
            for offset in range(0, len(codes) + 1, _WORDS_PER_GATHER)
        ]
        ids = [
            lexicon.ids[concat_ranges(starts[chunk], lengths[chunk])]
            for chunk in chunks
        ]
        token_offsets = lengths_to_offsets(lengths)
        return EncodedBatch(
            np.concatenate(ids),
            token_offsets[words.borders],
            token_offsets[1:][is_sentence_end],
        )
