"""Ready-made subword tokenizers, applied once per distinct word and not once per occurrence."""

from __future__ import annotations

import base64
import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from vetferry.llm.batches import (
    EncodedWords,
    lengths_to_offsets,
    slice_by_bytes,
    unpack_bytes,
)

ID_LISTS = pa.list_(pa.int32())
_BYTES_PER_CALL = 2**16
_MAX_WORD_LENGTH = 1024

# How byte-level BPE cuts a text before merging: contractions, letters, digits, other signs, white space.
_BYTE_PAIR_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_LEADING_WHITESPACE_PATTERN = r"^(?:$|[\pZ\x09-\x0D\x85])"


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, by default the one that TOKENIZER_DIR names."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


class WordCache:
    """Remembers the token IDs of words, in at most `max_bytes`."""

    def __init__(self, max_bytes: int = 2**25):
        self._max_bytes = max_bytes
        self._words = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LISTS)

    def ids_of(
        self, distinct: pa.Array, encode: Callable[[pa.Array], pa.ListArray]
    ) -> pa.ListArray:
        """The IDs of some distinct words. `encode` gets only the words that are new, a few at a time."""
        places = (
            pc.index_in(self._words, value_set=distinct.cast(pa.binary()))
            .fill_null(-1)
            .to_numpy()
        )
        slots = np.full(len(distinct), -1)
        slots[places[places >= 0]] = np.flatnonzero(places >= 0)
        new = distinct.filter(slots < 0)
        slots[slots < 0] = len(self._words) + np.arange(len(new))

        self._words = pa.concat_arrays([self._words, new.cast(pa.binary())])
        self._ids = pa.concat_arrays(
            [
                self._ids,
                *(encode(new[part]) for part in slice_by_bytes(new, _BYTES_PER_CALL)),
            ]
        )
        ids = self._ids.take(slots)
        # Frequent words turn up early, so the latest ones are the least missed.
        while self._words.nbytes + self._ids.nbytes > self._max_bytes:
            kept = len(self._words) * 3 // 4
            self._words, self._ids = self._words[:kept], self._ids[:kept]
        return ids


class JsonTokenizer:
    """A file of the `tokenizers` library. It gives the same IDs as that library does without special tokens."""

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._cache = WordCache()
        probe = " one  two,\tthree\r\n4\x0b\x0c"
        whole, *words = (
            self._tokenizer.encode(text, add_special_tokens=False).ids
            for text in [probe, *probe.split()]
        )
        self._drops_white_space = whole == sum(words, [])

    def encode(self, texts: pa.Array) -> pa.ListArray:
        if not self._drops_white_space:
            return pa.concat_arrays(
                [
                    self._encode(texts[part])
                    for part in slice_by_bytes(texts, _BYTES_PER_CALL)
                ]
            )
        words = EncodedWords.split(texts)
        return words.join(self._cache.ids_of(words.distinct, self._encode))

    def _encode(self, texts: pa.Array) -> pa.ListArray:
        # A task owns one core, whereas the library would start a thread for each core of the machine.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        encodings = self._tokenizer.encode_batch_fast(
            texts.to_pylist(), add_special_tokens=False
        )
        return pa.array([encoding.ids for encoding in encodings], ID_LISTS)


class RankTokenizer:
    """A byte-level BPE rank file of `tiktoken`, which encodes every word with one space before it."""

    def __init__(self, path: str):
        lines = map(bytes.split, Path(path).read_bytes().splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
        self.end_id = len(ranks)
        self.alphabetical_ids = np.array(
            [self.end_id, *(ranks[token] for token in sorted(ranks))]
        )
        self._token_bytes = np.array(
            [len(token) for token in sorted(ranks, key=ranks.get)]
        )
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=_BYTE_PAIR_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )
        self._cache = WordCache()

    def encode(self, words: EncodedWords) -> pa.ListArray:
        """The IDs of each text."""
        return words.join(self._cache.ids_of(words.distinct, self.encode_words))

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """The IDs of each word. Ordinary words are encoded in one call, and told apart by their lengths in bytes."""
        lengths = pc.binary_length(words).to_numpy()
        # Only a run of white space could make a token reach from one word into the next.
        if (
            lengths.max(initial=0) >= _MAX_WORD_LENGTH
            or pc.any(
                pc.match_substring_regex(words, _LEADING_WHITESPACE_PATTERN)
            ).as_py()
        ):
            return pa.array(
                [self._encode(f" {word}") for word in words.to_pylist()], ID_LISTS
            )
        data, starts = unpack_bytes(words)
        spaced = np.insert(data, starts[:-1], ord(" ")).tobytes().decode()
        ids = np.array(self._encoding.encode_ordinary(spaced), np.int32)
        offsets = np.searchsorted(
            lengths_to_offsets(self._token_bytes[ids]), lengths_to_offsets(lengths + 1)
        )
        return pa.ListArray.from_arrays(offsets, ids)

    def _encode(self, word: str) -> list[int]:
        """Merging takes quadratic time, so a very long word is encoded in parts."""
        parts = (
            word[at : at + _MAX_WORD_LENGTH]
            for at in range(0, len(word), _MAX_WORD_LENGTH)
        )
        return [
            token for part in parts for token in self._encoding.encode_ordinary(part)
        ]
