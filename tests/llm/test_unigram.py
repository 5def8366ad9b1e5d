from __future__ import annotations

import random
import struct
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import row_multiset, data_folder
from vetferry.llm.jobs import sentencepiece_ids
from vetferry.llm.tokenizing import tokenizer_file
from vetferry.llm.trie import DoubleArrayTrie
from vetferry.llm.unigram import (
    FALLBACK_PENALTY,
    MARKER,
    UnigramModel,
    decode_documents,
    encode_documents,
    read_pieces,
)


@pytest.fixture(scope="module")
def vocabulary():
    return read_pieces(tokenizer_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def model(vocabulary):
    return UnigramModel(*vocabulary)


def serialize_unigram_model(pieces: dict[int, tuple[str, float]]) -> bytes:
    """Serialize a SentencePiece unigram model to protobuf, with byte fallback and no normalisation."""

    def encode_field(field_number: int, payload: bytes) -> bytes:
        return bytes([field_number << 3 | 2, len(payload)]) + payload

    unknown_type = 2
    control_type = 3
    byte_type = 6
    normal_type = 1
    entries = [
        ("<unk>", 0, unknown_type),
        ("<s>", 0, control_type),
        ("</s>", 0, control_type),
    ]
    entries += [(f"<0x{value:02X}>", 0, byte_type) for value in range(256)] + [
        (*entry, normal_type) for entry in pieces.values()
    ]
    serialized_pieces = (
        encode_field(
            1,
            encode_field(1, piece.encode())
            + struct.pack("<BfBB", 0x15, score, 0x18, piece_type),
        )
        for piece, score, piece_type in entries
    )
    unigram_with_fallback = b"\x18\x01\x98\x02\x01"
    preserve_whitespace = b"\x20\x00"
    return (
        b"".join(serialized_pieces)
        + encode_field(2, unigram_with_fallback)
        + encode_field(3, preserve_whitespace)
    )


@settings(deadline=None)
@given(
    st.sets(st.lists(st.sampled_from(b"\x00ab\xff"), min_size=1).map(bytes)),
    st.lists(st.sampled_from(b"\x00abc\xff")),
)
def test_trie_finds_every_key_at_every_offset(keys, data):
    keys, data = list(keys), bytes(data)
    trie = DoubleArrayTrie({key: key_id for key_id, key in enumerate(keys)})
    matches = trie.prefixes(
        np.frombuffer(data, np.uint8),
        np.arange(len(data)),
        np.full(len(data), len(data)),
    )
    expected = [
        (offset, key_id)
        for offset in range(len(data))
        for key_id, key in enumerate(keys)
        if data.startswith(key, offset)
    ]
    assert sorted(zip(*matches)) == expected


@settings(deadline=None)
@given(
    st.dictionaries(
        st.text(f"abé{MARKER}", min_size=1, max_size=4), st.floats(-9, -0.1), min_size=1
    ),
    st.text("abé 🐕", min_size=1),
)
def test_segmentation_is_optimal_for_any_vocabulary(scores, text):
    fallback_score = min(scores.values()) - FALLBACK_PENALTY

    @cache
    def compute_best_score(suffix: str) -> float:
        candidates = {suffix[:1]: fallback_score} | {
            piece: score for piece, score in scores.items() if suffix.startswith(piece)
        }
        return (
            max(
                score + compute_best_score(suffix[len(piece) :])
                for piece, score in candidates.items()
            )
            if suffix
            else 0
        )

    pieces = dict(enumerate(scores.items(), start=256))
    small_model = UnigramModel(pieces, range(256))
    encoded = small_model.encode(pa.array([text]))
    total_score = sum(
        (
            pieces[token_id][1]
            if token_id in pieces
            else fallback_score * (token_id >> 6 != 2)
        )
        for token_id in encoded[0].as_py()
    )
    assert (
        total_score
        == pytest.approx(compute_best_score(f" {text}".replace(" ", MARKER)))
        and small_model.decode(encoded)[0].as_py() == text
    )


def test_sample_corpus_token_ids_match_sentencepiece_given_same_scores(
    spark, vocabulary
):
    reference_tokenizer = SentencePieceProcessor(
        model_proto=serialize_unigram_model(vocabulary[0])
    )
    texts = dict(sample_rows("documents", "doc_id", "text"))
    rows = sentencepiece_ids(spark, data_folder("sf0.001")).collect()
    assert len(rows) == len(texts) and all(
        row.round_trip and row.n_tokens == len(row.ids) for row in rows
    )

    def sum_scores(ids: list[int]) -> float:
        return sum(
            vocabulary[0][token_id][1] for token_id in ids if token_id in vocabulary[0]
        )

    # SentencePiece sums scores in single precision, so it breaks some near ties differently.
    reference_ids = reference_tokenizer.encode(
        [texts[row.doc_id] for row in rows], num_threads=1
    )
    assert all(
        -1e-6 < sum_scores(row.ids) - sum_scores(ids) < 0.05
        for row, ids in zip(rows, reference_ids)
    )
    assert [row.n_byte_pieces for row in rows] == [
        sum(map(reference_tokenizer.is_byte, ids)) for ids in reference_ids
    ]
    assert sum(row.ids == ids for row, ids in zip(rows, reference_ids)) > 0.7 * len(
        rows
    )


def test_read_pieces_preserves_unigram_model_scores(tmp_path):
    pieces = {259: (MARKER, -1.5), 260: ("a", -2.25)}
    (tmp_path / "small.model").write_bytes(serialize_unigram_model(pieces))
    assert read_pieces(str(tmp_path / "small.model")) == (pieces, list(range(3, 259)))


@settings(deadline=None)
@given(st.lists(st.text(), min_size=1))
def test_arbitrary_text_round_trips(model, texts):
    assert model.decode(model.encode(pa.array(texts, pa.string()))).to_pylist() == texts


def test_edge_case_documents_round_trip(frame, model):
    rows = [
        *enumerate(
            [
                *EDGE_CASE_TEXTS,
                generate_text(random.Random(0), 100_000, "cc"),
                "in" * 70_000,
            ]
        ),
        (4, "one"),
        (None, "x"),
    ]
    encoded_df = encode_documents(
        with_clashing_columns(frame(rows, DOCUMENTS_SCHEMA), "ids", "round_trip"), model
    )
    assert row_multiset(decode_documents(encoded_df, model)) == row_multiset(
        (doc_id, text or "") for doc_id, text in rows
    )
    assert decode_documents(
        encode_documents(frame([], DOCUMENTS_SCHEMA), model), model
    ).isEmpty()


def test_decode_skips_non_piece_ids_and_replaces_invalid_utf8(frame, model):
    letter_id, lead_byte_id = (int(model.byte_ids[byte]) for byte in b"a\xe2")
    encoded_df = frame(
        [
            (1, None),
            (2, [1, letter_id, None, -4, 10**6, 2]),
            (3, [lead_byte_id, letter_id]),
        ],
        "doc_id BIGINT, ids ARRAY<INT>",
    )
    assert row_multiset(decode_documents(encoded_df, model)) == row_multiset(
        [(1, ""), (2, "a"), (3, "\ufffda")]
    )
