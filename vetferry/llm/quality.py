"""A weakly supervised document quality classifier that needs no labelled data.

Overlapping labelling functions vote on every document, and expectation-maximisation over all votes estimates the
accuracy of each function. The posterior labels are used to train a logistic regression on hashed features. The
classifier does not use the votes as features, so it also scores documents on which the functions abstain or disagree.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit, pmod, when

from vetferry.llm.batches import broadcast, slice_by_bytes, split_batches_by_bytes
from vetferry.llm.corpus import sample_distinct
from vetferry.llm.expressions import to_valid_text
from vetferry.llm.text_profile import SparseFeatures, TextMetrics, TextProfile
from vetferry.llm.weak_labels import LabelModel, sigmoid

Labeller = Callable[[TextMetrics], np.ndarray]

# Limits the vote patterns collected to the driver to 3^12, about half a million.
MAX_LABELLERS = 12
_DOCUMENTS_PER_SHARD = 2000
_SLICE_BYTES = 2**21


def vote(bad: np.ndarray, good: np.ndarray | bool = True) -> np.ndarray:
    """Return -1 where `bad` is true, otherwise +1 where `good` is true, otherwise 0 (abstain)."""
    return np.where(bad, -1, np.where(good, 1, 0))


LABELLERS: Mapping[str, Labeller] = {
    "plain_words": lambda m: vote(good=m.plain > 0.85, bad=m.plain < 0.6),
    "sentences": lambda m: vote(
        good=(m.ending_sentence > 0.02) & (m.ending_sentence < 0.3),
        bad=(m.words >= 50) & (m.ending_sentence < 0.01),
    ),
    "dominant_word": lambda m: (m.words >= 20)
    * vote(good=m.top_word < 0.15, bad=m.top_word > 0.3),
    "symbols": lambda m: vote(bad=m.with_symbol > 0.15),
    "shouting": lambda m: vote(bad=m.shouted > 0.4),
    "stutter": lambda m: vote(bad=m.stuttered > 0.2),
    "small_vocabulary": lambda m: vote(bad=m.variety < 0.7),
    "word_length": lambda m: vote(bad=(m.word_bytes < 2.5) | (m.word_bytes > 20)),
    "scrap": lambda m: vote(bad=m.words < 5),
}


@dataclass(frozen=True)
class QualityModel:
    """Estimated labeller accuracies on good and bad documents, the good-class prior, and the classifier weights."""

    accuracies: dict[str, tuple[float, float]]
    good_share: float
    weights: np.ndarray

    def score(self, texts: pa.Array) -> np.ndarray:
        features = TextProfile(texts).features(len(self.weights).bit_length() - 1)
        return sigmoid(features.times(self.weights, len(texts)))


def _apply_labellers(
    profile: TextProfile, labellers: Mapping[str, Labeller]
) -> np.ndarray:
    metrics = profile.measures()
    return np.column_stack([labeller(metrics) for labeller in labellers.values()])


def _count_vote_patterns(
    texts: DataFrame, labellers: Mapping[str, Labeller]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct vote patterns in the corpus and the document count of each."""
    place_values = 3 ** np.arange(len(labellers))

    def encode_vote_patterns(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches, "text", _SLICE_BYTES):
            yield pa.record_batch(
                {
                    "pattern": (
                        _apply_labellers(TextProfile(batch["text"]), labellers) + 1
                    )
                    @ place_values
                }
            )

    pattern_counts = (
        texts.mapInArrow(encode_vote_patterns, "pattern BIGINT")
        .groupBy("pattern")
        .count()
        .toArrow()
        .sort_by("pattern")
    )
    return (
        pattern_counts["pattern"].to_numpy()[:, None] // place_values % 3 - 1,
        pattern_counts["count"].to_numpy(),
    )


def _fit_logistic_regression(
    features: SparseFeatures,
    targets: np.ndarray,
    hash_bits: int,
    num_steps: int = 150,
    l2_penalty: float = 1e-5,
) -> np.ndarray:
    """Fit a logistic regression to soft labels using Nesterov's accelerated gradient.

    Feature rows have bounded norm, so a fixed learning rate works for any input.
    """
    active_buckets, buckets = np.unique(features.buckets, return_inverse=True)
    features = features._replace(buckets=buckets)
    weights = lookahead = np.zeros(len(active_buckets))
    for step in range(num_steps):
        errors = (sigmoid(features.times(lookahead, len(targets))) - targets) / len(
            targets
        )
        new_weights = lookahead * (1 - l2_penalty) - np.bincount(
            buckets, features.values * errors[features.texts]
        )
        weights, lookahead = new_weights, new_weights + step / (step + 3) * (
            new_weights - weights
        )
    return np.bincount(active_buckets, weights, 2**hash_bits)


def train_quality_model(
    documents: DataFrame,
    labellers: Mapping[str, Labeller] = LABELLERS,
    sample_documents: int = 16_000,
    hash_bits: int = 18,
) -> QualityModel:
    """Estimate labeller accuracies on all documents, and fit the classifier on at most `sample_documents` of them.

    The sample is split into shards of about 2,000 distinct texts. One model is fitted per shard, and their weights
    are averaged.
    """
    if not 0 < len(labellers) <= MAX_LABELLERS:
        raise ValueError(f"There must be 1 to {MAX_LABELLERS} labellers")
    texts = documents.select(to_valid_text().alias("text"))
    patterns, counts = _count_vote_patterns(texts, labellers)
    label_model = LabelModel.fit(patterns, counts)

    def fit_shard(shard: pa.Table) -> pa.Table:
        shard_texts = shard["text"].combine_chunks().sort()
        feature_chunks = []
        targets = []
        for chunk in slice_by_bytes(shard_texts, _SLICE_BYTES):
            profile = TextProfile(shard_texts[chunk])
            features = profile.features(hash_bits)
            feature_chunks.append(features._replace(texts=features.texts + chunk.start))
            targets.append(label_model.posterior(_apply_labellers(profile, labellers)))
        weights = _fit_logistic_regression(
            SparseFeatures(*map(np.concatenate, zip(*feature_chunks))),
            np.concatenate(targets),
            hash_bits,
        )
        # An extra bucket holds the shard size, which is the shard's weight in the average.
        scaled_weights = np.append(weights, 1) * len(shard_texts)
        return pa.table(
            {
                "bucket": np.flatnonzero(scaled_weights),
                "weight": scaled_weights[scaled_weights != 0],
            }
        )

    num_shards = max(
        1, math.ceil(min(counts.sum(), sample_documents) / _DOCUMENTS_PER_SHARD)
    )
    sample = sample_distinct(texts, sample_documents).withColumn(
        "shard", pmod(F.hash("text"), lit(num_shards))
    )
    shard_weights = sample.groupBy("shard").applyInArrow(
        fit_shard, "bucket BIGINT, weight DOUBLE"
    )
    bucket_sums = shard_weights.groupBy("bucket").agg(F.sum("weight")).toArrow()
    weighted_sums = np.bincount(
        bucket_sums[0].to_numpy(), bucket_sums[1].to_numpy(), 2**hash_bits + 1
    )
    accuracies = dict(zip(labellers, zip(*label_model.accuracies.tolist())))
    return QualityModel(
        accuracies,
        float(label_model.prior),
        weighted_sums[:-1] / max(weighted_sums[-1], 1),
    )


def score_quality(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add `score`, the probability that the whole `text` is good quality, and `kept`, true if `score >= threshold`.

    Null or blank texts score 0. All rows are preserved, including duplicates. Existing `score` and `kept` columns are
    overwritten, and other columns pass through. Empty input gives empty output, and a model trained on empty input
    scores every non-blank text 0.5.
    """
    broadcast_model = broadcast(documents.sparkSession, model)

    @arrow_udf("DOUBLE")
    def predict_probability(texts: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    broadcast_model.value.score(texts[chunk])
                    for chunk in slice_by_bytes(texts, _SLICE_BYTES)
                ]
            )
        )

    score = when(
        col("text").rlike(r"\S"), predict_probability(to_valid_text())
    ).otherwise(0.0)
    return documents.withColumns({"score": score, "kept": score >= threshold})
