from __future__ import annotations

import math
import random
import tracemalloc
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    generate_text,
    sample_rows,
    with_clashing_columns,
    words,
)
from tests.support import data_folder
from vetferry.llm.attention import Architecture, AttentionModel, make_sliding_windows
from vetferry.llm.batches import lengths_to_offsets
from vetferry.llm.jobs import language_model_scores
from vetferry.llm.lm_scoring import TrainingSchedule, score_documents
from vetferry.llm.subword_trees import SubwordTrees
from vetferry.llm.tokenizing import RankTokenizer, tokenizer_file

TINY_ARCHITECTURE = Architecture(
    width=4, hidden=5, classes=4, embeddings=8, stride=3, overlap=2
)
VOCAB_SIZE = 10
ONE_PASS_SCHEDULE = TrainingSchedule(least_tokens=0)


@pytest.fixture(scope="module")
def tokenizer():
    return RankTokenizer(tokenizer_file("byte_bpe_multi_50k.tiktoken"))


@pytest.fixture
def tiny():
    """Return a small model with random float64 weights."""
    model = AttentionModel(
        np.arange(VOCAB_SIZE) * 3.0, np.arange(VOCAB_SIZE), 0, TINY_ARCHITECTURE
    )
    model.weights = np.random.default_rng(0).normal(0, 0.7, len(model.weights))
    return model


def log_probabilities(model: AttentionModel, texts: list[list[int]]) -> np.ndarray:
    return model.log_probabilities(
        np.array(sum(texts, []), int), lengths_to_offsets(list(map(len, texts)))
    )


def assert_baseline(actual, rows: list[tuple], is_held_out) -> None:
    tokenized_docs = [(doc_id, [*words(text), " end"]) for doc_id, text in rows]
    counts = Counter(
        token
        for doc_id, tokens in tokenized_docs
        if not is_held_out(doc_id)
        for token in tokens
    )
    total = counts.total()
    for row, (doc_id, tokens) in zip(
        sorted(actual), sorted(tokenized_docs), strict=True
    ):
        assert row[:5] == (
            doc_id,
            is_held_out(doc_id),
            len(tokens),
            sum(token in counts for token in tokens),
            total,
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((counts[t] + 1) / (total + len(counts) + 1)) for t in tokens)
        )
        assert -math.inf < row.score < 0 and row.n_subwords >= row.n_tokens


@settings(deadline=None, database=None)
@given(st.lists(st.text("abst'1.é漢😀\xa0\x85\u2028\x1c", max_size=6), max_size=6))
@example(["the", "cat's", "'s", "12", "3.", ".", "naïve", "漢字", "x\xa0", "y"])
@example(["a\xa0", "\xa0b"])
@example(["a", "ab" * 2000, "b"])
def test_word_encoding_is_independent_of_neighbouring_words(tokenizer, batch):
    assert tokenizer.encode_words(pa.array(batch, pa.string())).to_pylist() == [
        tokenizer._encode(f" {w}") for w in batch
    ]


@pytest.mark.parametrize("shift", [-500, 500])
def test_probabilities_are_stable_for_extreme_logits_in_float32(tiny, shift):
    text, tiny.weights = [3, 1, 4, 1, 5, 9, 2, 6], tiny.weights.astype(np.float32)
    expected = log_probabilities(tiny, [text])
    layers = tiny._named(tiny.weights)
    layers["position"] += shift
    layers["output"][:, -1] += shift
    np.testing.assert_allclose(log_probabilities(tiny, [text]), expected, rtol=1e-3)


def test_sliding_windows_use_each_token_as_target_once():
    inputs, targets, doc_indices = make_sliding_windows(
        np.arange(1, 9), np.array([0, 5, 5, 8]), 0, TINY_ARCHITECTURE
    )
    assert inputs.tolist() == [[0, 0, 0, 1, 2], [1, 2, 3, 4, 5], [0, 0, 0, 6, 7]]
    assert targets.tolist() == [
        [1, 2, 3],
        [4, 5, -1],
        [6, 7, 8],
    ] and doc_indices.tolist() == [0, 0, 2]


@pytest.mark.parametrize("magnitude", [1, 50])
def test_conditional_probabilities_sum_to_one_for_any_prefix(tiny, magnitude):
    text, tiny.weights = [3, 1, 4, 1, 5, 9, 2, 6], tiny.weights * magnitude
    for length in range(len(text)):
        prefix_logp = log_probabilities(tiny, [text[:length]])[0]
        joint_logps = log_probabilities(
            tiny,
            [
                [*text[:length], a, b]
                for a in range(VOCAB_SIZE)
                for b in range(VOCAB_SIZE)
            ],
        )
        assert np.exp(joint_logps - prefix_logp).sum() == pytest.approx(1)


def test_first_token_of_window_attends_only_to_overlap(tiny):
    def last_token_logp(text: list[int]) -> float:
        return float(np.diff(log_probabilities(tiny, [text[:-1], text]))[0])

    original = last_token_logp([1, 2, 3, 4, 5, 6, 7])
    assert (
        last_token_logp([9, 9, 9, 4, 5, 6, 7])
        == pytest.approx(original)
        != last_token_logp([1, 2, 3, 9, 5, 6, 7])
    )


def test_gradient_matches_finite_differences(tiny):
    texts = [[3, 1, 4, 1, 5, 9, 2], [6, 8]]
    inputs, targets, _ = make_sliding_windows(
        np.array(sum(texts, [])), np.array([0, 7, 9]), 0, TINY_ARCHITECTURE
    )
    weights, numerical_grad = tiny.weights, []
    for step in np.eye(len(weights)) * 1e-6:
        losses = []
        for tiny.weights in (weights + step, weights - step):
            losses.append(-log_probabilities(tiny, texts).sum())
        numerical_grad.append((losses[0] - losses[1]) / 2e-6)
    np.testing.assert_allclose(
        tiny.gradient(weights, inputs, targets), numerical_grad, atol=1e-6
    )


def test_model_uses_context_to_predict_subwords_within_a_class():
    model = AttentionModel(
        np.ones(VOCAB_SIZE), np.arange(VOCAB_SIZE), 0, Architecture(classes=1)
    )
    ids = np.tile(np.arange(1, VOCAB_SIZE), 40_000)
    model.weights = model.trained_on(
        [(ids, np.arange(0, len(ids) + 1, 36))], TrainingSchedule().rate
    )
    prefix_logp, correct_logp, incorrect_logp = log_probabilities(
        model, [[1, 2, 3], [1, 2, 3, 4], [1, 2, 3, 7]]
    )
    assert (
        math.exp(correct_logp - prefix_logp) > 0.9
        and math.exp(incorrect_logp - prefix_logp) < 0.01
    )


def test_sample_corpus_baseline_matches_brute_force(spark):
    actual = language_model_scores(spark, data_folder("sf0.001")).collect()
    assert_baseline(
        actual,
        sample_rows("documents", "doc_id", "text"),
        lambda i: zlib.crc32(str(i).encode()) % 7 == 2,
    )


def test_baseline_is_exact_for_edge_cases_when_most_counts_are_joined(
    frame, tokenizer, large
):
    rng = random.Random(0)
    rows = list(
        enumerate(
            [
                *EDGE_CASE_TEXTS * 2,
                generate_text(rng, 20_000),
                *(generate_text(rng, 40) for _ in range(20)),
            ]
        )
    )
    documents = with_clashing_columns(
        frame(rows + rows[:6], DOCUMENTS_SCHEMA),
        "row",
        "ids",
        "score",
        "count",
        "held_out",
    )
    scored_df = score_documents(
        documents,
        col("doc_id") % 3 == 0,
        tokenizer,
        schedule=ONE_PASS_SCHEDULE,
        max_common_words=100,
    )
    assert_baseline(
        scored_df.collect(), rows + rows[:6], lambda doc_id: doc_id % 3 == 0
    )


def test_held_out_text_with_long_range_agreement_scores_higher(frame, tokenizer):
    rng = random.Random(1)
    animals = ["cat", "dog", "fish", "horse"]

    def make_text(agreement: bool) -> str:
        pairs = [
            (animal, animal if agreement else rng.choice(animals))
            for animal in rng.choices(animals, k=30)
        ]
        return " ".join(f"the {first} is a {second}" for first, second in pairs)

    rows = list(
        enumerate(
            [make_text(agreement=False) for _ in range(10)]
            + [make_text(agreement=True) for _ in range(400)]
        )
    )
    scored = sorted(
        score_documents(
            frame(rows, DOCUMENTS_SCHEMA).repartition(2), col("doc_id") < 20, tokenizer
        ).collect()
    )
    assert max(row.score for row in scored[:10]) + 5 < min(
        row.score for row in scored[10:20]
    )
    assert all(row.score > row.base_score / 3 for row in scored[10:20])


def test_single_training_pass_beats_subword_unigram_model_on_held_out_text(
    frame, tokenizer
):
    rng = random.Random(2)
    animals = ["cat", "dog", "fish", "horse"]
    texts = [
        " ".join(f"the {animal} is a {animal}" for animal in rng.choices(animals, k=30))
        for _ in range(4000)
    ]
    documents = frame(list(enumerate(texts)), DOCUMENTS_SCHEMA).repartition(2)
    trained_rows, unigram_rows = (
        sorted(
            score_documents(
                documents, col("doc_id") < 20, tokenizer, schedule=schedule
            ).collect()
        )[:20]
        for schedule in (ONE_PASS_SCHEDULE, TrainingSchedule(phases=0))
    )
    assert all(
        trained.held_out and trained.score > unigram.score / 2
        for trained, unigram in zip(trained_rows, unigram_rows)
    )


def test_model_is_uniform_without_training_data(frame, tokenizer):
    row = score_documents(
        frame([(None, "the")], DOCUMENTS_SCHEMA), lit(True), tokenizer
    ).first()
    assert row[:6] == (None, True, 2, 0, 0, 0.0) and row.score == pytest.approx(
        -2 * math.log10(tokenizer.end_id + 1)
    )
    assert score_documents(frame([], DOCUMENTS_SCHEMA), lit(False), tokenizer).isEmpty()


@pytest.mark.parametrize("features", [4, 5])
def test_tree_gradient_sums_token_gradients_without_copying_states_per_node(features):
    rng = np.random.default_rng(0)
    trees = SubwordTrees(1 / np.arange(1, 41), np.minimum(np.arange(40), 2))
    targets = rng.integers(-1, 40, 60)
    weights, hidden = (
        rng.normal(size=size).astype(np.float32)
        for size in [(trees.forks, features), (features, 60)]
    )
    visited_nodes, d_weights, d_hidden = trees.gradient(weights, hidden, targets)
    summed_grad = np.zeros_like(weights)
    for token in range(len(targets)):
        token_nodes, token_d_weights, token_d_hidden = trees.gradient(
            weights, hidden[:, [token]], targets[[token]]
        )
        summed_grad[token_nodes] += token_d_weights
        np.testing.assert_allclose(token_d_hidden[:, 0], d_hidden[:, token], atol=1e-4)
    np.testing.assert_allclose(summed_grad[visited_nodes], d_weights, atol=1e-4)
    assert len(trees._walk(weights, hidden, targets).states) == len(targets)


def test_scoring_does_not_copy_node_weights_per_token():
    depth, features, tokens = 6, 17, 20_000
    trees = SubwordTrees(np.ones(2**depth), np.zeros(2**depth, int))
    targets = np.arange(tokens) % 2**depth
    weights = np.zeros((trees.forks, features))
    states = np.ones((tokens, features))
    tracemalloc.start()
    try:
        scores = trees.log_probabilities(weights, states.T, targets)
        peak_bytes = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    np.testing.assert_allclose(scores, -depth * math.log(2))
    assert peak_bytes < depth * states.nbytes / 2


@pytest.mark.parametrize("tokens", [1, 128, 700])
@pytest.mark.parametrize("classes", [1, 7, 300])
def test_batched_scores_and_gradients_match_per_token_results(tokens, classes):
    rng = np.random.default_rng(tokens)
    class_ids = np.append(np.arange(299) % classes, classes)
    trees = SubwordTrees(rng.random(300) ** 4, class_ids)
    targets = np.clip(rng.integers(-100, 400, tokens), -1, 299)
    targets[::3] = 5
    weights = rng.normal(size=(trees.forks, 5))
    hidden = rng.normal(size=(5, tokens))
    scores = trees.log_probabilities(weights, hidden, targets)
    visited_nodes, d_weights, d_hidden = trees.gradient(weights, hidden, targets)
    batch_grad, summed_grad = np.zeros((2, *weights.shape))
    batch_grad[visited_nodes] = d_weights
    for token in range(tokens):
        token_args = weights, hidden[:, [token]], targets[[token]]
        token_nodes, token_d_weights, token_d_hidden = trees.gradient(*token_args)
        summed_grad[token_nodes] += token_d_weights
        np.testing.assert_allclose(token_d_hidden[:, 0], d_hidden[:, token], atol=1e-10)
        np.testing.assert_allclose(
            trees.log_probabilities(*token_args), scores[token], atol=1e-10
        )
    np.testing.assert_allclose(batch_grad, summed_grad, atol=1e-10)
    assert len(set(visited_nodes)) == len(visited_nodes)


def test_large_batch_scores_match_per_text_scores(tiny):
    texts = np.random.default_rng(0).integers(0, VOCAB_SIZE, (100, 701)).tolist()
    expected = [log_probabilities(tiny, [text])[0] for text in texts]
    np.testing.assert_allclose(log_probabilities(tiny, texts), expected, rtol=1e-12)


@pytest.mark.parametrize("width", [1, 3, 8])
def test_multi_window_gradient_matches_directional_derivative(width):
    rng = np.random.default_rng(width)
    model = AttentionModel(
        np.arange(VOCAB_SIZE) * 3.0,
        np.arange(VOCAB_SIZE),
        0,
        Architecture(width=width, classes=3),
    )
    ids = rng.integers(0, VOCAB_SIZE, 985)
    offsets = np.array([0, 390, 985])
    weights, direction = rng.normal(0, 0.5, (2, len(model.weights)))
    gradient = model.gradient(
        weights, *make_sliding_windows(ids, offsets, 0, model.shape)[:2]
    )
    losses = []
    for model.weights in (weights + direction * 1e-7, weights - direction * 1e-7):
        losses.append(-model.log_probabilities(ids, offsets).sum())
    assert gradient @ direction == pytest.approx(
        (losses[0] - losses[1]) / 2e-7, rel=1e-5
    )
