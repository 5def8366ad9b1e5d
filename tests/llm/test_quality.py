"""Tests for document quality scoring. The low-quality texts are deliberately corrupted."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    generate_text,
    sample_rows,
    with_clashing_columns,
)
from tests.support import row_multiset, data_folder
from vetferry.llm.jobs import document_quality
from vetferry.llm.quality import LABELLERS, train_quality_model, score_quality, vote
from vetferry.llm.text_profile import TextProfile
from vetferry.llm.weak_labels import LabelModel

TEXT_CORRUPTIONS = [
    lambda text: " | ".join(text.split()),
    lambda text: "!! ".join(text.upper().split()),
    lambda text: "### ".join(text.split()),
    lambda text: " ".join(text.split()[:5] + text.split()[6:7] * 80),
]


def make_mixed_corpus(seed: int, size: int) -> list[tuple]:
    """Generate `size` documents, corrupting every fourth one."""
    rng = random.Random(seed)
    texts = (generate_text(rng, rng.randint(40, 120)) for _ in range(size))
    return [
        (doc_id, text if doc_id % 4 else rng.choice(TEXT_CORRUPTIONS)(text))
        for doc_id, text in enumerate(texts)
    ]


def test_label_model_recovers_accuracies_without_ground_truth():
    rng = np.random.default_rng(0)
    accuracies = np.array([[0.95, 0.99, 0.75, 0.6, 0.5], [0.9, 0.6, 0.85, 0.7, 0.5]])
    y_true = np.where(rng.random((50_000, 1)) < 0.7, 1, -1)
    is_correct = rng.random((50_000, 5)) < np.where(y_true > 0, *accuracies)
    votes = np.where(is_correct, y_true, -y_true) * (rng.random((50_000, 5)) < 0.7)
    model = LabelModel.fit(*np.unique(votes, axis=0, return_counts=True))
    np.testing.assert_allclose(
        [model.prior, *model.accuracies.flat], [0.7, *accuracies.flat], atol=0.015
    )
    model_accuracy, majority_vote_accuracy = (
        np.mean(y_pred == (y_true[:, 0] > 0))
        for y_pred in (model.posterior(votes) > 0.5, votes.sum(1) >= 0)
    )
    assert model_accuracy > majority_vote_accuracy + 0.03


def test_text_metrics_match_hand_computed_values():
    metrics = TextProfile(
        pa.array(["", " The cat cat\nSAT down. #1 cat é ", "cat"])
    ).measures()
    assert {
        name: values.tolist()
        for name, values in metrics._asdict().items()
        if name != "variety"
    } == {
        "words": [0, 8, 1],
        "word_bytes": [0, 3, 3],
        "plain": [0, 7 / 8, 1],
        "with_symbol": [0, 1 / 8, 0],
        "shouted": [0, 1 / 8, 0],
        "ending_sentence": [0, 1 / 8, 0],
        "stuttered": [0, 1 / 8, 0],
        "top_word": [0, 3 / 8, 1],
    }


def test_sample_corpus_predictions_match_held_out_labels(spark):
    predictions = dict(
        document_quality(spark, data_folder("sf0.01"))
        .select("doc_id", "kept")
        .collect()
    )
    labels = sample_rows("labels", "doc_id", "quality", scale="sf0.01")
    assert (
        np.mean([predictions[doc_id] for doc_id, is_good in labels if is_good]) >= 0.98
    )
    assert (
        np.mean([not predictions[doc_id] for doc_id, is_good in labels if not is_good])
        >= 0.9
    )


def test_model_detects_random_labeller_and_classifies_unseen_documents(frame):
    labellers = {
        **LABELLERS,
        "coin": lambda m: vote(bad=np.random.default_rng(0).random(len(m.words)) < 0.5),
    }
    model = train_quality_model(
        frame(make_mixed_corpus(0, 2600), DOCUMENTS_SCHEMA),
        labellers,
        sample_documents=2200,
    )
    assert model.accuracies["coin"] == pytest.approx((0.5, 0.5), abs=0.15)
    assert model.accuracies["symbols"] == pytest.approx((1, 0.5), abs=0.05)
    assert model.good_share == pytest.approx(0.75, abs=0.02)
    scored_df = score_quality(frame(make_mixed_corpus(1, 200), DOCUMENTS_SCHEMA), model)
    assert all(row.kept == bool(row.doc_id % 4) for row in scored_df.collect())

    rng = random.Random(2)
    clean = generate_text(rng, 100_000)
    partly_corrupted = generate_text(rng, 1000) + TEXT_CORRUPTIONS[2](
        generate_text(rng, 100_000)
    )
    assert (model.score(pa.array([clean, partly_corrupted])) > 0.5).tolist() == [
        True,
        False,
    ]


def test_edge_case_rows_are_preserved_and_blank_texts_score_zero(frame):
    rows = [*enumerate(EDGE_CASE_TEXTS), (4, "one"), (None, "no id")]
    documents = with_clashing_columns(
        frame(rows, DOCUMENTS_SCHEMA), "score", "pattern", "shard"
    )
    scored_df = score_quality(documents, train_quality_model(documents))
    assert row_multiset(scored_df.drop("score", "kept")) == row_multiset(
        documents.drop("score")
    )
    assert all(
        (
            0 < row.score < 1
            if (row.text or "").strip()
            else (row.score, row.kept) == (0, False)
        )
        for row in scored_df.collect()
    )


def test_model_trained_on_empty_input_returns_neutral_score(frame):
    model = train_quality_model(frame([], DOCUMENTS_SCHEMA))
    assert score_quality(frame([], DOCUMENTS_SCHEMA), model).isEmpty()
    assert (
        score_quality(frame([(1, "Some words.")], DOCUMENTS_SCHEMA), model)
        .first()
        .score
        == 0.5
    )
