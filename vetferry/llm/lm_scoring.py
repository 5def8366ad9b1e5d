"""Score texts with an attention model trained on the corpus itself, and with a unigram baseline.

Training is data-parallel (McDonald, Hall and Mann, NAACL 2010): in each phase, every task updates the current weights
on its own partition and the results are averaged. Each training document is used in full in exactly one phase.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    octet_length,
    pmod,
    xxhash64,
)

from vetferry.llm.attention import Architecture, AttentionModel
from vetferry.llm.batches import (
    EncodedWords,
    broadcast,
    pack_bytes,
    split_batches_by_bytes,
    unpack_bytes,
)
from vetferry.llm.expressions import to_valid_text
from vetferry.llm.tokenizing import RankTokenizer
from vetferry.operators.joins import lookup_join
from vetferry.runtime.workspace import materialize, scratch_tables

Batches = Iterator[pa.RecordBatch]

ID_TYPE = np.dtype("<u2")
_MAX_COMMON_WORD_LENGTH = 32
_FIXED_POINT_SCALE = 2**16
_CELLS_PER_ROW = 16


@dataclass(frozen=True)
class TrainingSchedule:
    """Each phase uses four times as much data as all earlier phases combined, so early averaging limits weight drift.

    A corpus with fewer than `least_tokens` subwords is trained on for multiple passes, up to `max_passes`.
    """

    phases: int = 3
    rate: float = 0.03
    least_tokens: int = 4_000_000
    max_passes: int = 20


@dataclass(frozen=True)
class WordCounts:
    """The `word, count` table of the training texts, with its totals. The end-of-text token counts as a word."""

    table: DataFrame
    texts: int
    tokens: int
    distinct: int

    def common(self, limit: int) -> pa.Table:
        """Collect short words with a relative frequency above `1 / limit`, which yields fewer than `limit` rows."""
        is_common = (col("count") > self.tokens / limit) & (
            octet_length("word") <= _MAX_COMMON_WORD_LENGTH
        )
        return self.table.filter(is_common).toArrow().combine_chunks()


def _words(batch: pa.RecordBatch) -> EncodedWords:
    return EncodedWords.split(pc.ascii_lower(batch["text"]))


def _unpack_subword_ids(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = unpack_bytes(batch["ids"])
    return data.view(ID_TYPE), offsets // ID_TYPE.itemsize


def _count_words(
    train_df: DataFrame, persist: Callable[[DataFrame], DataFrame]
) -> WordCounts:
    def count_partition(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "text"):
            words = _words(batch)
            yield pa.record_batch(
                {"word": words.distinct, "count": np.bincount(words.codes)}
            )
            yield pa.record_batch(
                {"word": pa.array([""], words.distinct.type), "count": [len(batch)]}
            )

    partial_counts = train_df.select("text").mapInArrow(
        count_partition, "word STRING, count BIGINT"
    )
    table = persist(partial_counts.groupBy("word").agg(F.sum("count").alias("count")))
    totals = table.selectExpr(
        "nvl(sum(if(word = '', count, 0)), 0)", "nvl(sum(count), 0)", "count(*)"
    ).first()
    return WordCounts(table, *totals)


def _encode(
    texts: DataFrame, tokenizer: RankTokenizer, common_words: pa.Table
) -> DataFrame:
    """Encode each text as subword `ids`, with baseline sums over its common words and a list of its `rare` words."""
    broadcast_lookups = broadcast(texts.sparkSession, (tokenizer, common_words))

    def encode_partition(batches: Batches) -> Batches:
        tokenizer, common_words = broadcast_lookups.value
        for batch in split_batches_by_bytes(batches, "text"):
            words = _words(batch)
            encoded = tokenizer.encode(words)
            offsets = encoded.offsets.to_numpy()
            ids = np.insert(
                encoded.values.to_numpy().astype(ID_TYPE), offsets[1:], tokenizer.end_id
            )

            counts = (
                common_words["count"]
                .take(pc.index_in(words.distinct, common_words["word"]))
                .fill_null(0)
                .to_numpy()
            )
            rare_indices = np.flatnonzero((counts == 0)[words.codes])
            rare_offsets = np.searchsorted(rare_indices, words.offsets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "held_out": batch["held_out"],
                    "draw": batch["draw"],
                    "ids": pack_bytes(ids, offsets + np.arange(len(offsets))),
                    "n_words": words.counts.astype(np.int64),
                    "n_common": words.counts - np.diff(rare_offsets),
                    "common_sum": words.total(np.log10(counts + 1)[words.codes]),
                    "rare": pa.ListArray.from_arrays(
                        rare_offsets, words.distinct.take(words.codes[rare_indices])
                    ),
                }
            )

    schema = "doc_id BIGINT, held_out BOOLEAN, draw DOUBLE, ids BINARY, n_words BIGINT, n_common BIGINT"
    return texts.mapInArrow(
        encode_partition, f"{schema}, common_sum DOUBLE, rare ARRAY<STRING>"
    )


def _sum_over_tasks(
    encoded: DataFrame, compute_vector: Callable[[Batches], np.ndarray], size: int
) -> np.ndarray:
    """Sum one integer vector per task. The sum is exact, so it does not depend on task completion order."""
    cell_columns = [f"cell{i}" for i in range(_CELLS_PER_ROW)]
    num_rows = -(-size // _CELLS_PER_ROW)

    def emit_vector_rows(batches: Batches) -> Batches:
        vector = compute_vector(split_batches_by_bytes(batches, "ids"))
        matrix = np.pad(vector, (0, -size % _CELLS_PER_ROW)).reshape(num_rows, -1)
        nonzero_rows = np.flatnonzero(matrix.any(axis=1))
        yield pa.record_batch(
            [nonzero_rows, *matrix[nonzero_rows].T], ["row", *cell_columns]
        )

    vectors = encoded.select("ids").mapInArrow(
        emit_vector_rows, ", ".join(f"{name} BIGINT" for name in ["row", *cell_columns])
    )
    sums = (
        vectors.groupBy("row")
        .agg(*(expr(f"double(sum({name}::DECIMAL(20, 0)))") for name in cell_columns))
        .toArrow()
    )
    total = np.zeros((num_rows, _CELLS_PER_ROW))
    total[sums["row"].to_numpy()] = np.column_stack(
        [column.to_numpy() for column in sums.columns[1:]]
    )
    return total.ravel()[:size]


def _count_subwords(size: int, batches: Batches) -> np.ndarray:
    return sum(
        (
            np.bincount(_unpack_subword_ids(batch)[0], minlength=size)
            for batch in batches
        ),
        np.zeros(size, np.int64),
    )


def _train_locally(
    model: Broadcast, rate: float, passes: int, batches: Batches
) -> np.ndarray:
    """Return one task's fixed-point weight delta multiplied by its subword count, with that count appended."""
    subword_counts = []

    def unpack_batches() -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for ids, offsets in map(_unpack_subword_ids, batches):
            subword_counts.append(len(ids))
            yield ids, offsets

    weight_delta = (
        model.value.trained_on(unpack_batches(), rate, passes) - model.value.weights
    )
    return np.append(
        np.rint(weight_delta * _FIXED_POINT_SCALE).astype(np.int64), 1
    ) * sum(subword_counts)


def _train(
    train_df: DataFrame,
    tokenizer: RankTokenizer,
    architecture: Architecture,
    schedule: TrainingSchedule,
) -> AttentionModel:
    vocab_size = tokenizer.end_id + 1
    counts = _sum_over_tasks(train_df, partial(_count_subwords, vocab_size), vocab_size)
    model = AttentionModel(
        counts, tokenizer.alphabetical_ids, tokenizer.end_id, architecture
    )
    passes = min(
        schedule.max_passes, math.ceil(schedule.least_tokens / max(counts.sum(), 1))
    )
    lower_bound = 0.0
    for phase in range(schedule.phases):
        upper_bound = 5.0 ** (phase + 1 - schedule.phases)
        train_partition = partial(
            _train_locally,
            broadcast(train_df.sparkSession, model),
            schedule.rate,
            max(passes, 1),
        )
        sums = _sum_over_tasks(
            train_df.filter(f"draw >= {lower_bound} AND draw < {upper_bound}"),
            train_partition,
            len(model.weights) + 1,
        )
        if sums[-1]:
            model.weights = (
                model.weights + sums[:-1] / sums[-1] / _FIXED_POINT_SCALE
            ).astype(np.float32)
        lower_bound = upper_bound
    return model


def _score_with_model(encoded: DataFrame, model: AttentionModel) -> DataFrame:
    broadcast_model = broadcast(encoded.sparkSession, model)

    def score_partition(batches: Batches) -> Batches:
        for batch in split_batches_by_bytes(batches, "ids"):
            ids, offsets = _unpack_subword_ids(batch)
            scored = batch.drop_columns("ids").append_column(
                "n_subwords", pa.array(np.diff(offsets))
            )
            yield scored.append_column(
                "score",
                pa.array(
                    broadcast_model.value.log_probabilities(ids, offsets) / math.log(10)
                ),
            )

    return encoded.mapInArrow(
        score_partition,
        f"{encoded.drop('ids').schema.toDDL()}, n_subwords BIGINT, score DOUBLE",
    )


def score_documents(
    documents: DataFrame,
    held_out: Column,
    tokenizer: RankTokenizer,
    architecture: Architecture = Architecture(),
    schedule: TrainingSchedule = TrainingSchedule(),
    max_common_words: int = 2**21,
) -> DataFrame:
    """Train on the documents that are not `held_out`, then score every document.

    Each text is ASCII-lowercased, split into words and given an end-of-text token. Returns `doc_id`, `held_out`, and:

    - `score`: the model's log10 probability of the text, which is `n_subwords` long;
    - `base_score`: the log10 probability under a unigram model with add-one smoothing, over `n_tokens` tokens (words
      plus end-of-text), of which `n_known` occur among the `train_tokens`. Fewer than `max_common_words` word counts
      are broadcast; the rest are looked up with a join.

    A null or blank text is just the end-of-text token. Duplicate rows are each trained on and scored, and null IDs pass
    through. Without training data both models are uniform. Other columns are ignored, and empty input returns an
    empty result. The trained weights, and therefore `score`, depend on how the input is partitioned.
    """
    if tokenizer.end_id > np.iinfo(ID_TYPE).max:
        raise ValueError("Subword IDs must fit in 16 bits")
    texts = documents.select(
        col("doc_id").cast("long"),
        held_out.eqNullSafe(True).alias("held_out"),
        (pmod(xxhash64("doc_id"), lit(2**20)) / 2**20).alias("draw"),
        to_valid_text().alias("text"),
    )
    with scratch_tables(documents.sparkSession) as scratch:
        counts = _count_words(texts.filter("NOT held_out"), scratch)
        encoded = _encode(texts, tokenizer, counts.common(max_common_words))
        encoded = scratch(encoded.withColumn("row", monotonically_increasing_id()))
        model = _train(
            encoded.filter("NOT held_out"), tokenizer, architecture, schedule
        )

        rare_stats = lookup_join(
            encoded.select("row", explode("rare").alias("word")),
            counts.table,
            ["word"],
            "inner",
        )
        rare_stats = rare_stats.groupBy("row").agg(
            count("*").alias("n_rare"), expr("sum(log10(count + 1)) AS rare_sum")
        )
        scored = _score_with_model(encoded.drop("draw", "rare"), model).join(
            rare_stats, "row", "left"
        )
        log_end = math.log10(counts.texts + 1)
        log_total = math.log10(counts.tokens + counts.distinct + 1)
        return materialize(
            scored.selectExpr(
                "doc_id",
                "held_out",
                "n_words + 1 AS n_tokens",
                f"n_common + nvl(n_rare, 0) + {min(counts.texts, 1)} AS n_known",
                f"{counts.tokens}L AS train_tokens",
                f"common_sum + nvl(rare_sum, 0) + {log_end}D - (n_words + 1) * {log_total}D AS base_score",
                "score",
                "n_subwords",
            )
        )
