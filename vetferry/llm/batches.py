"""Helpers for operators that process Arrow batches inside Spark tasks."""

from __future__ import annotations

import pickle
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import SparkSession

SLICE_BYTES = 2**22


class _PickleByValue:
    """A wrapper that unpickles as the wrapped value, even where the value's class cannot be imported."""

    def __init__(self, value):
        self._value = value

    def __reduce__(self):
        return pickle.loads, (cloudpickle.dumps(self._value),)


def broadcast(spark: SparkSession, model) -> Broadcast:
    """Broadcast a model of bounded size to the executors. Each Python worker caches its copy across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))


def lengths_to_offsets(lengths) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_by_bytes(
    values: pa.Array, target_bytes: int = SLICE_BYTES
) -> Iterator[slice]:
    """Split a string or binary array into slices of about `target_bytes` bytes to bound memory use per step."""
    byte_offsets = lengths_to_offsets(pc.binary_length(values).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // target_bytes, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(values)]))


def split_batches_by_bytes(
    batches: Iterator[pa.RecordBatch], column: str, target_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `target_bytes` bytes of `column`."""
    return (
        batch[rows]
        for batch in batches
        for rows in slice_by_bytes(batch[column], target_bytes)
    )


def split_batches_by_rows(
    batches: Iterator[pa.RecordBatch], max_rows: int
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each has at most `max_rows` rows."""
    return (
        batch[start : start + max_rows]
        for batch in batches
        for start in range(0, len(batch), max_rows)
    )


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the segments of `data` between consecutive offsets."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


@dataclass(frozen=True)
class EncodedWords:
    """The words of a batch of texts, dictionary-encoded so that each distinct word is processed once."""

    distinct: pa.Array
    codes: np.ndarray
    offsets: np.ndarray

    @classmethod
    def coded(cls, words: pa.Array, offsets: np.ndarray) -> EncodedWords:
        encoded = words.dictionary_encode()
        return cls(encoded.dictionary, encoded.indices.to_numpy(), offsets)

    @classmethod
    def split(cls, texts: pa.Array) -> EncodedWords:
        """Split texts on ASCII whitespace and encode the non-empty words."""
        words = pc.ascii_split_whitespace(texts)
        non_empty = pc.binary_length(words.values).to_numpy() > 0
        offsets = words.offsets.to_numpy()
        return cls.coded(
            words.values.filter(non_empty),
            offsets - np.searchsorted(np.flatnonzero(~non_empty), offsets),
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.offsets)

    @property
    def owners(self) -> np.ndarray:
        """The index of each word's source text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def total(self, values: np.ndarray) -> np.ndarray:
        """Sum per-word values for each text."""
        sums = np.zeros(len(self.counts))
        non_empty = self.counts > 0
        sums[non_empty] = np.add.reduceat(
            values, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return sums

    def join(self, token_ids: pa.ListArray) -> pa.ListArray:
        """Build each text's token ID list from the token IDs of the distinct words."""
        ids_per_word = token_ids.take(self.codes)
        return pa.ListArray.from_arrays(
            ids_per_word.offsets.take(self.offsets), ids_per_word.values
        )
