"""Word-level statistics for a batch of texts: metrics for heuristics, and hashed features for a linear model."""

from __future__ import annotations

import string
from typing import NamedTuple

import numpy as np
import pyarrow as pa

from vetferry.llm.batches import EncodedWords, unpack_bytes

# Bit flags for byte classes. Non-ASCII bytes are treated as caseless letters.
LOWER, UPPER, FOREIGN, DIGIT, STOP, PAUSE, SYMBOL = (1 << bit for bit in range(7))
LETTER = LOWER | UPPER | FOREIGN


def _build_byte_classes() -> np.ndarray:
    byte_classes = np.repeat(np.array([SYMBOL, FOREIGN], np.uint8), 128)
    characters_by_class = {
        LOWER: string.ascii_lowercase,
        UPPER: string.ascii_uppercase,
        DIGIT: string.digits,
    }
    for byte_class, characters in (
        characters_by_class | {STOP: ".!?", PAUSE: ",;:'\"()-"}
    ).items():
        byte_classes[list(characters.encode())] = byte_class
    return byte_classes


def _fibonacci_hash(keys: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits using Fibonacci hashing."""
    keys = keys.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
    return (keys ^ keys >> np.uint64(32)) * np.uint64(0x9E3779B97F4A7C15)


class TextMetrics(NamedTuple):
    """Metric arrays with one value per text. All but the first three are fractions of the text's word count."""

    words: np.ndarray
    word_bytes: np.ndarray
    variety: np.ndarray
    plain: np.ndarray
    with_symbol: np.ndarray
    shouted: np.ndarray
    ending_sentence: np.ndarray
    stuttered: np.ndarray
    top_word: np.ndarray


class SparseFeatures(NamedTuple):
    """A sparse matrix of texts by hash buckets, in coordinate (COO) format."""

    texts: np.ndarray
    buckets: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray, texts: int) -> np.ndarray:
        return np.bincount(self.texts, self.values * weights[self.buckets], texts)


class TextProfile:
    """Analyses each distinct word in a batch once, and computes its term frequency in each text."""

    def __init__(self, texts: pa.Array):
        self._words = words = EncodedWords.split(texts)
        self._data, offsets = unpack_bytes(words.distinct)
        self._starts = offsets[:-1]
        self._lengths = np.diff(offsets)
        byte_classes = _build_byte_classes()[self._data]
        self._kinds = np.bitwise_or.reduceat(byte_classes, self._starts)
        self._last = byte_classes[offsets[1:] - 1]
        self._signs = np.add.reduceat(
            byte_classes & LETTER == 0, self._starts, dtype=np.int64
        )

        self._uses = words.owners << 32 | words.codes
        pairs, counts = np.unique(self._uses, return_counts=True)
        self._text = pairs >> 32
        self._word = pairs & 0xFFFFFFFF
        self._sizes = np.maximum(words.counts, 1)
        self._shares, self._repeats = (
            counts / self._sizes[self._text],
            (counts - 1) / self._sizes[self._text],
        )

    def measures(self) -> TextMetrics:
        num_texts = len(self._sizes)

        def average_per_text(word_values: np.ndarray) -> np.ndarray:
            return np.bincount(
                self._text, self._shares * word_values[self._word], num_texts
            )

        is_plain = (
            (self._kinds & LETTER > 0)
            & (self._signs <= 1)
            & (self._kinds & SYMBOL == 0)
        )
        top_word_fraction = np.zeros(num_texts)
        np.maximum.at(top_word_fraction, self._text, self._shares)
        return TextMetrics(
            words=self._words.counts,
            word_bytes=average_per_text(self._lengths),
            variety=np.log1p(np.bincount(self._text, minlength=num_texts))
            / np.log1p(self._sizes),
            plain=average_per_text(is_plain),
            with_symbol=average_per_text(self._kinds & SYMBOL > 0),
            shouted=average_per_text(
                (self._kinds & (LOWER | UPPER) == UPPER)
                & (self._lengths - self._signs > 1)
            ),
            ending_sentence=average_per_text(is_plain & (self._last == STOP)),
            stuttered=np.bincount(
                self._uses[1:][np.diff(self._uses) == 0] >> 32, minlength=num_texts
            )
            / self._sizes,
            top_word=top_word_fraction,
        )

    def features(self, hash_bits: int) -> SparseFeatures:
        """Return five unit-norm groups of hashed features: words, word shapes, repetition, text length and bias."""
        byte_positions = np.arange(len(self._data)) - np.repeat(
            self._starts, self._lengths
        )
        word_hashes = np.add.reduceat(
            _fibonacci_hash(byte_positions << 8 | self._data), self._starts
        )
        shapes, shape_indices = np.unique(
            (np.minimum(self._signs, 3) << 8 | self._kinds) << 8 | self._last,
            return_inverse=True,
        )
        all_text_indices = np.arange(len(self._sizes))
        ones = np.ones(len(self._sizes))
        feature_groups = [
            (self._text, word_hashes[self._word], self._shares),
            self._tally(shape_indices[self._word], shapes),
            self._tally((8 * np.sqrt(self._repeats)).astype(int), np.arange(8)),
            (all_text_indices, np.log2(self._words.counts + 1).astype(int), ones),
            (all_text_indices, ones, ones),
        ]
        text_indices, keys, frequencies = zip(*feature_groups)
        hashes = np.concatenate(
            [
                _fibonacci_hash(_fibonacci_hash(group_keys) + np.uint64(group_id))
                for group_id, group_keys in enumerate(keys)
            ]
        )
        buckets = (hashes >> np.uint64(64 - hash_bits)).astype(np.intp)
        return SparseFeatures(
            np.concatenate(text_indices), buckets, np.sqrt(np.concatenate(frequencies))
        )

    def _tally(
        self, key_indices: np.ndarray, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Sum relative word frequencies by text and key, returning text indices, keys and frequencies.

        `key_indices` maps each distinct (text, word) pair to one of a small number of `keys`.
        """
        frequencies = np.bincount(self._text * len(keys) + key_indices, self._shares)
        text_indices, active_key_indices = np.divmod(
            np.flatnonzero(frequencies), max(len(keys), 1)
        )
        return text_indices, keys[active_key_indices], frequencies[frequencies > 0]
