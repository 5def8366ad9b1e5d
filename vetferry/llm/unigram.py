"""SentencePiece encoding and decoding with the unigram model (Kudo, ACL 2018).

Text is encoded as the sequence of pieces with the highest total log score, found by Viterbi search over the matches
of a double-array trie. Out-of-vocabulary characters fall back to one piece per byte. No normalisation is applied, so
the round trip is lossless, even for text that contains the whitespace marker itself.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator, Mapping, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from vetferry.llm.batches import (
    EncodedWords,
    broadcast,
    lengths_to_offsets,
    pack_bytes,
    split_batches_by_rows,
    split_batches_by_bytes,
    unpack_bytes,
)
from vetferry.llm.expressions import to_valid_text
from vetferry.llm.tokenizing import WordCache
from vetferry.llm.trie import DoubleArrayTrie

MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
FALLBACK_PENALTY = 10.0

_LATTICE_BYTES = 2**16
_DECODE_BATCH_ROWS = 256


class UnigramModel:
    """Unigram tokenizer. `pieces` maps IDs to `(piece, log score)`; `byte_ids` lists the IDs of the 256 byte pieces."""

    def __init__(
        self, pieces: Mapping[int, tuple[str, float]], byte_ids: Sequence[int]
    ):
        if len(byte_ids) != 256:
            raise ValueError("Byte fallback needs one piece for each of the 256 bytes")
        bytes_by_id = {
            piece_id: piece.replace(MARKER, " ").encode()
            for piece_id, (piece, _) in pieces.items()
        }
        self._trie = DoubleArrayTrie(
            {piece: piece_id for piece_id, piece in bytes_by_id.items()}
        )
        self._joined = np.zeros((256, 256), bool)
        self._joined[:, 0x80:0xC0] = True
        for left, right in {
            pair for piece in bytes_by_id.values() for pair in zip(piece, piece[1:])
        }:
            self._joined[left, right] = True

        self.byte_ids = np.array(byte_ids, np.int32)
        bytes_by_id |= {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(byte_ids)
        }
        piece_ids = range(max(bytes_by_id) + 1)
        self._spellings = pa.array(
            [*(bytes_by_id.get(piece_id, b"") for piece_id in piece_ids), b""],
            pa.binary(),
        )
        self._lengths = pc.binary_length(self._spellings).to_numpy()
        self._scores = np.array(
            [
                pieces[piece_id][1] if piece_id in pieces else 0.0
                for piece_id in piece_ids
            ]
        )
        # Apply the fallback penalty once per character, on its leading UTF-8 byte.
        self._scores[np.delete(self.byte_ids, np.s_[0x80:0xC0])] = (
            self._scores.min() - FALLBACK_PENALTY
        )
        self._cache = WordCache()

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as piece IDs. As in SentencePiece, non-empty text is prefixed with a space.

        The best path passes through every position that no piece can span. Texts are split at those positions, and
        each distinct segment is searched only once.
        """
        data, offsets = unpack_bytes(texts)
        non_empty = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][non_empty], ord(" "))
        offsets = offsets + lengths_to_offsets(non_empty)
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = ~self._joined[data[:-1], data[1:]]
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        segments = EncodedWords.coded(
            pack_bytes(data, boundaries), np.searchsorted(boundaries, offsets)
        )
        return segments.join(self._cache.ids_of(segments.distinct, self._best_paths))

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of IDs. Null, control and unknown IDs are skipped, and invalid UTF-8 becomes U+FFFD."""
        piece_ids = ids.flatten().fill_null(-1).to_numpy()
        empty_id = len(self._spellings) - 1
        piece_ids = np.where(
            (piece_ids < 0) | (piece_ids > empty_id), empty_id, piece_ids
        )
        data, offsets = unpack_bytes(self._spellings.take(piece_ids))
        texts = pack_bytes(
            data,
            offsets[
                lengths_to_offsets(pc.list_value_length(ids).fill_null(0).to_numpy())
            ],
        )
        return pa.array(
            [
                text.removeprefix(b" ").decode(errors="replace")
                for text in texts.to_pylist()
            ],
            pa.string(),
        )

    def _edges(
        self, data: np.ndarray, char_offsets: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the start and ID of each piece beginning at a character bounded by `char_offsets`, sorted by start."""
        char_starts = char_offsets[:-1]
        char_widths = np.diff(char_offsets)
        starts, ids = self._trie.prefixes(
            data, char_starts, offsets[np.searchsorted(offsets, char_starts, "right")]
        )
        char_indices = np.searchsorted(char_starts, starts)
        needs_fallback = np.ones(len(char_starts), bool)
        needs_fallback[
            char_indices[self._lengths[ids] == char_widths[char_indices]]
        ] = False
        fallback_pos = char_offsets[0] + np.flatnonzero(
            np.repeat(needs_fallback, char_widths)
        )
        starts = np.concatenate([starts, fallback_pos])
        ids = np.concatenate([ids, self.byte_ids[data[fallback_pos]]])
        order = np.argsort(starts, kind="stable")
        return starts[order], ids[order]

    def _best_paths(self, segments: pa.Array) -> pa.ListArray:
        """Run Viterbi search on each segment, breaking ties at each position by the longest last piece."""
        data, offsets = unpack_bytes(segments)
        char_offsets = np.append(np.flatnonzero(data & 0xC0 != 0x80), len(data))
        # Index 0 represents the start of every segment, and index p the position after p bytes.
        is_interior = np.ones(len(data) + 1, bool)
        is_interior[offsets] = False
        best_scores = array("d", [0.0]) + array("d", [-np.inf]) * len(data)
        last_ids = array("i", [0]) * (len(data) + 1)
        for chunk_start in range(0, len(char_offsets) - 1, _LATTICE_BYTES):
            starts, ids = self._edges(
                data,
                char_offsets[chunk_start : chunk_start + _LATTICE_BYTES + 1],
                offsets,
            )
            edges = (
                starts * is_interior[starts],
                starts + self._lengths[ids],
                self._scores[ids],
                ids,
            )
            for source, target, score, piece_id in zip(
                *(column.tolist() for column in edges)
            ):
                score += best_scores[source]
                if score > best_scores[target]:
                    best_scores[target], last_ids[target] = score, piece_id

        last_ids = np.asarray(last_ids, np.int32)
        piece_lengths = self._lengths[last_ids].tolist()
        ends = []
        position = len(data)
        while position:
            ends.append(position)
            position -= piece_lengths[position]
        ends = np.array(ends[::-1], np.int64)
        return pa.ListArray.from_arrays(
            np.searchsorted(ends, offsets, "right").astype(np.int32), last_ids[ends]
        )


def read_pieces(path: str) -> tuple[dict[int, tuple[str, float]], list[int]]:
    """Read the `UnigramModel` arguments from a SentencePiece model file with byte fallback.

    Scores in a BPE model are integers that only rank its merges. They are replaced with log
    probabilities derived from the piece order using Zipf's law.
    """
    sp = SentencePieceProcessor(model_file=path)
    special_checks = (sp.is_byte, sp.is_control, sp.is_unknown, sp.is_unused)
    piece_ids = [
        piece_id
        for piece_id in range(len(sp))
        if not any(check(piece_id) for check in special_checks)
    ]
    scores = np.array(sp.get_score(piece_ids))
    if (scores == scores.round()).all():
        weights = 1 / np.arange(1, len(piece_ids) + 1)
        scores = np.log(weights / weights.sum())
    byte_ids = [
        piece_id
        for byte in range(256)
        if sp.is_byte(piece_id := sp.piece_to_id(f"<0x{byte:02X}>"))
    ]
    return (
        dict(zip(piece_ids, zip(sp.id_to_piece(piece_ids), scores.tolist()))),
        byte_ids,
    )


def encode_documents(
    documents: DataFrame, model: UnigramModel, verify: bool = False
) -> DataFrame:
    """Encode each row as `doc_id, ids, n_byte_pieces`. `verify` adds `round_trip`: whether the IDs decode to the text.

    Null or empty text yields no IDs, and long text is encoded in full. Duplicate rows and null document IDs are kept.
    Other columns are ignored, and empty input gives an empty result.
    """
    broadcast_model = broadcast(documents.sparkSession, model)

    def encode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text"):
            ids = broadcast_model.value.encode(batch["text"])
            fallback_pos = np.flatnonzero(
                np.isin(ids.values.to_numpy(), broadcast_model.value.byte_ids)
            )
            fallback_counts = np.diff(
                np.searchsorted(fallback_pos, ids.offsets.to_numpy())
            )
            columns = {
                "doc_id": batch["doc_id"],
                "ids": ids,
                "n_byte_pieces": fallback_counts,
            }
            if verify:
                columns["round_trip"] = pc.equal(
                    broadcast_model.value.decode(ids), batch["text"]
                )
            yield pa.record_batch(columns)

    schema = "doc_id BIGINT, ids ARRAY<INT>, n_byte_pieces BIGINT" + (
        ", round_trip BOOLEAN" if verify else ""
    )
    return documents.select(
        col("doc_id").cast("long"), to_valid_text().alias("text")
    ).mapInArrow(encode_batches, schema)


def decode_documents(encoded: DataFrame, model: UnigramModel) -> DataFrame:
    """Decode each `doc_id, ids` row to `doc_id, text`. A null list decodes to an empty string."""
    broadcast_model = broadcast(encoded.sparkSession, model)

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_rows(batches, _DECODE_BATCH_ROWS):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "text": broadcast_model.value.decode(batch["ids"]),
                }
            )

    return encoded.select(col("doc_id").cast("long"), "ids").mapInArrow(
        decode_batches, "doc_id BIGINT, text STRING"
    )
