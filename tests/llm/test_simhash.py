from __future__ import annotations

import random
from itertools import combinations, combinations_with_replacement

import numpy as np
import pytest
import xxhash

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    generate_text,
    sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import row_multiset, data_folder, find_connected_groups
from vetferry.llm.jobs import simhash_groups
from vetferry.llm.simhash import compute_fingerprints, links, find_near_duplicate_groups


def fingerprint(text: str | None, shingle_size: int = 3) -> int:
    tokens = words(text)
    shingles = [
        " ".join(tokens[start : start + shingle_size])
        for start in range(max(len(tokens) - shingle_size + 1, bool(tokens)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * (hashes >> np.uint64(bit) & np.uint64(1)).sum() > len(hashes)
    )


def signed(value: int) -> int:
    return value - (value >> 63 << 64)


def brute_force_groups(rows: list[tuple]) -> list[tuple]:
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in rows}
    similar_pairs = (
        pair
        for pair in combinations_with_replacement(fingerprints, 2)
        if (fingerprints[pair[0]] ^ fingerprints[pair[1]]).bit_count() <= 2
    )
    return [
        (doc_id, fingerprints[doc_id], group[0])
        for group in find_connected_groups(similar_pairs)
        for doc_id in group
    ]


def test_sample_corpus_groups_match_brute_force(spark):
    expected = brute_force_groups(sample_rows("documents", "doc_id", "text"))
    assert any(doc_id != group_id for doc_id, _, group_id in expected)
    assert row_multiset(simhash_groups(spark, data_folder("sf0.001"))) == row_multiset(
        (doc_id, f"{simhash:016x}", group_id) for doc_id, simhash, group_id in expected
    )


@pytest.mark.parametrize("length", [1, 3, 5])
def test_fingerprints_match_reference_for_edge_case_and_long_texts(frame, length):
    rows = list(
        enumerate(
            [*EDGE_CASE_TEXTS, "a b c d", generate_text(random.Random(0), 140_000)]
        )
    )
    assert row_multiset(
        compute_fingerprints(frame(rows, DOCUMENTS_SCHEMA), length)
    ) == row_multiset(
        (doc_id, signed(fingerprint(text, length))) for doc_id, text in rows
    )


@pytest.mark.parametrize("distance", range(5))
def test_links_are_within_hamming_distance_and_connect_all_similar_fingerprints(
    frame, distance
):
    rng = random.Random(distance)
    centres = [0, 2**64 - 1, *(rng.getrandbits(64) for _ in range(20))]
    bit_positions = [0, 1, 7, 31, 32, 40, 50, 62, 63]
    fingerprints = {
        centre ^ sum(1 << bit for bit in rng.sample(bit_positions, rng.randrange(6)))
        for centre in centres
        for _ in range(5)
    }
    similar_pairs = {
        tuple(sorted(map(signed, pair)))
        for pair in combinations(fingerprints, 2)
        if (pair[0] ^ pair[1]).bit_count() <= distance
    }

    edges = links(
        frame([(signed(value),) for value in fingerprints], "fingerprint BIGINT"),
        distance,
    ).collect()
    assert {
        tuple(sorted(edge)) for edge in edges
    } <= similar_pairs and find_connected_groups(edges) == find_connected_groups(
        similar_pairs
    )


def test_edit_chains_and_skewed_group_match_brute_force(frame, either_size):
    rng = random.Random(2)
    edited_words = generate_text(rng, 400).split()
    texts = [generate_text(rng, 30)] * 40 + EDGE_CASE_TEXTS
    for _ in range(40):
        edited_words[rng.randrange(400)] = "edited"
        texts.append(" ".join(edited_words))
    rows = list(zip(rng.sample(range(-50, 500), len(texts)), texts))
    documents_df = with_clashing_columns(
        frame(rows + rows[:3], DOCUMENTS_SCHEMA),
        "fingerprint",
        "w",
        "content",
        "component_id",
    )
    assert row_multiset(find_near_duplicate_groups(documents_df)) == row_multiset(
        (doc_id, signed(simhash), group_id)
        for doc_id, simhash, group_id in brute_force_groups(rows)
    )


def test_handles_null_ids_and_empty_input(frame):
    groups_df = find_near_duplicate_groups(
        frame(
            [(None, "a b c"), (4, "A B C"), (None, "quite another text")],
            DOCUMENTS_SCHEMA,
        )
    )
    assert row_multiset(groups_df.drop("fingerprint")) == row_multiset(
        [(None, 4), (4, 4), (None, None)]
    )
    assert find_near_duplicate_groups(frame([], DOCUMENTS_SCHEMA)).isEmpty()
