"""Pack token IDs into training sequences with bounded-space best fit (Csirik and Johnson, Algorithmica 2001).

Each partition packs its documents into a fixed number of open windows (bins). A document goes into the window that
fits it most tightly; if none fits, the fullest is emitted to make room. Windows still open at the end are repacked with
those of other partitions in a tree merge with bounded fan-in. Only these leftovers are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from itertools import islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
    when,
)
from pyspark.sql.pandas.types import from_arrow_schema

from vetferry.llm.batches import broadcast, split_batches_by_bytes
from vetferry.llm.expressions import to_valid_text
from vetferry.llm.tokenizing import JsonTokenizer
from vetferry.runtime.workspace import materialize

ID_TYPE = np.dtype("<u4")

_INTEGER_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PLACEMENT_SCHEMA = pa.schema(
    [
        *((name, pa.int64()) for name in _INTEGER_COLUMNS),
        ("ids", pa.binary()),
        ("left_by", pa.int64()),
    ]
)
_SEQUENCES_PER_BATCH = 256


@dataclass(frozen=True)
class PackingRules:
    """Sequence length and limits on memory use and padding.

    A window evicted with more than `max_padding` free slots is first filled with the head of the document that did
    not fit. With `max_padding = capacity`, only documents longer than a sequence are split.
    Each merge task repacks the leftovers of `fan_in` tasks, which is at most `fan_in * open_windows` sequences.
    """

    capacity: int = 4096
    open_windows: int = 32
    max_padding: int = 32
    fan_in: int = 64

    def __post_init__(self):
        if (
            min(self.capacity, self.open_windows) < 1
            or self.max_padding < 0
            or self.fan_in < 2
        ):
            raise ValueError(f"Impossible packing rules: {self}")


class Piece(NamedTuple):
    """A contiguous slice of one document's token IDs."""

    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple[Piece, Piece]:
        return self._replace(ids=self.ids[:length]), self._replace(
            start=self.start + length, ids=self.ids[length:]
        )


class OpenWindows:
    """A best-fit packer over a fixed number of partially filled sequences."""

    def __init__(self, rules: PackingRules):
        self._rules = rules
        self._windows: list[list[Piece]] = [[] for _ in range(rules.open_windows)]
        self._free = [rules.capacity] * rules.open_windows

    def place(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Pack pieces in order, yielding each sequence as soon as it is complete."""
        for piece in pieces:
            while len(piece.ids) > self._rules.capacity:
                head, piece = piece.cut(self._rules.capacity)
                yield [head]
            if len(piece.ids) > max(self._free):
                min_free = min(self._free)
                fullest_index = self._free.index(min_free)
                if min_free > self._rules.max_padding:
                    head, piece = piece.cut(min_free)
                    self._windows[fullest_index].append(head)
                yield self._emit(fullest_index)
            best_index = self._free.index(
                min(free for free in self._free if free >= len(piece.ids))
            )
            self._windows[best_index].append(piece._replace(ids=piece.ids.copy()))
            self._free[best_index] -= len(piece.ids)
            if not self._free[best_index]:
                yield self._emit(best_index)

    def leftovers(self) -> list[list[Piece]]:
        return [window for window in self._windows if window]

    def finish(self) -> Iterator[list[Piece]]:
        """Flush windows within the padding limit, then repack the rest so that at most one sequence is underfilled."""
        for index, free in enumerate(self._free):
            if self._windows[index] and free <= self._rules.max_padding:
                yield self._emit(index)
        final_packer = OpenWindows(replace(self._rules, open_windows=1))
        yield from final_packer.place(
            piece for window in self.leftovers() for piece in window
        )
        yield from final_packer.leftovers()

    def _emit(self, index: int) -> list[Piece]:
        window, self._windows[index], self._free[index] = (
            self._windows[index],
            [],
            self._rules.capacity,
        )
        return window


def _pack_partition(
    pieces: Iterable[Piece], rules: PackingRules, level: int, task_id: int, final: bool
) -> Iterator[pa.RecordBatch]:
    """Pack one task's pieces and yield their placements. Unless `final`, open windows get `task_id` in `left_by`."""

    def generate_sequences() -> Iterator[tuple[list[Piece], int | None]]:
        packer = OpenWindows(rules)
        yield from ((window, None) for window in packer.place(pieces))
        if final:
            yield from ((window, None) for window in packer.finish())
        else:
            yield from ((window, task_id) for window in packer.leftovers())

    numbered_sequences = enumerate(
        generate_sequences(), start=level << 58 | task_id << 28
    )
    while batch := list(islice(numbered_sequences, _SEQUENCES_PER_BATCH)):
        rows = []
        for sequence_id, (window, left_by) in batch:
            offset = 0
            for doc_id, start, doc_tokens, ids in window:
                rows.append(
                    (
                        doc_id,
                        start,
                        len(ids),
                        doc_tokens,
                        sequence_id,
                        offset,
                        ids.tobytes(),
                        left_by,
                    )
                )
                offset += len(ids)
        yield pa.record_batch(list(zip(*rows)), schema=_PLACEMENT_SCHEMA)


def _merge_open_windows(
    leftovers: DataFrame, rules: PackingRules, level: int, final: bool
) -> DataFrame:
    def repack_group(key: tuple[pa.Scalar, ...], table: pa.Table) -> pa.Table:
        rows = table.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("start", "ascending")]
        ).to_pylist()
        pieces = (
            Piece(
                r["doc_id"],
                r["start"],
                r["doc_tokens"],
                np.frombuffer(r["ids"], ID_TYPE),
            )
            for r in rows
        )
        return pa.Table.from_batches(
            _pack_partition(pieces, rules, level, key[0].as_py(), final),
            _PLACEMENT_SCHEMA,
        )

    groups = leftovers.withColumn("group", expr(f"left_by div {rules.fan_in}")).groupBy(
        "group"
    )
    return groups.applyInArrow(repack_group, from_arrow_schema(_PLACEMENT_SCHEMA))


def pack_documents(
    documents: DataFrame,
    tokenizer: JsonTokenizer,
    end_id: int,
    rules: PackingRules = PackingRules(),
) -> DataFrame:
    """Pack documents and return one row per piece: `doc_id, start, length, doc_tokens, sequence_id, offset, ids`.

    Each document is tokenized and terminated with `end_id`; `ids` holds a piece's tokens as little-endian 32-bit
    integers. Every token is in exactly one piece, a sequence's pieces are contiguous from offset 0, and at most one
    sequence needs more than `max_padding` padding tokens. Sequence IDs are unique but not consecutive. Placements are
    materialized before they are returned, so executor loss cannot change them.

    A null or empty text yields only `end_id`, and a long text fills whole sequences first. Duplicate rows are each
    packed, null IDs pass through, and ties go to the first window. Other columns are ignored, and empty input
    returns an empty result.
    """
    broadcast_tokenizer = broadcast(documents.sparkSession, tokenizer)

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Piece]:
        for batch in split_batches_by_bytes(batches, "text"):
            encoded = broadcast_tokenizer.value.encode(batch["text"])
            ends = encoded.offsets.to_numpy()[1:]
            ids = np.insert(encoded.values.to_numpy().astype(ID_TYPE), ends, end_id)
            for doc_id, token_ids in zip(
                batch["doc_id"].to_pylist(),
                np.split(ids, ends + np.arange(1, len(ends) + 1)),
            ):
                yield Piece(doc_id, 0, len(token_ids), token_ids)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _pack_partition(
            tokenize_batches(batches),
            rules,
            0,
            TaskContext.get().partitionId(),
            final=False,
        )

    texts = documents.select(col("doc_id").cast("long"), to_valid_text().alias("text"))
    levels = [
        materialize(
            texts.mapInArrow(pack_partition, from_arrow_schema(_PLACEMENT_SCHEMA))
        )
    ]
    while (max_task_id := levels[-1].agg(F.max("left_by")).first()[0]) is not None:
        leftovers = levels[-1].where("left_by IS NOT NULL")
        levels.append(
            materialize(
                _merge_open_windows(
                    leftovers, rules, len(levels), final=max_task_id < rules.fan_in
                )
            )
        )

    pieces = levels[0]
    for merged in levels[1:]:
        pieces = pieces.unionByName(merged)
    return pieces.where("left_by IS NULL").drop("left_by")


def assemble_sequences(
    pieces: DataFrame, capacity: int = 4096, pad_id: int = 0
) -> DataFrame:
    """Assemble pieces into training sequences: `sequence_id, length, offsets, ids`.

    Each sequence is padded to `capacity` unless its length is a power of two. `offsets` holds the start of each piece,
    so attention can be masked across document boundaries.
    """
    sorted_pieces = sort_array(collect_list(struct("offset", "ids")))
    sequences = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), sorted_pieces.alias("pieces")
    )
    ids = aggregate("pieces.ids", lit(b""), lambda acc, piece: concat(acc, piece))
    padded = rpad(
        ids, capacity * ID_TYPE.itemsize, lit(np.array(pad_id, ID_TYPE).tobytes())
    )
    ids = when(bit_count("length") == 1, ids).otherwise(padded)
    return sequences.select(
        "sequence_id", "length", col("pieces.offset").alias("offsets"), ids.alias("ids")
    )
