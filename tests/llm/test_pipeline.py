"""Tests for the corpus pipeline. All documents and the email address are synthetic."""

from __future__ import annotations

import random

import numpy as np
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from tests.llm.texts import EDGE_CASE_TEXTS, generate_text, with_clashing_columns
from tests.support import row_multiset
from vetferry.llm.tokenizing import tokenizer_file
from vetferry.runtime.session import run_concurrently
from vetferry.runtime.workspace import materialize

SCHEMA = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT"


def make_test_documents() -> list[tuple]:
    """Return 30 clean documents, then two with no detectable language, a duplicate, a near-duplicate and one with PII."""
    rng = random.Random(0)
    texts = [
        (generate_text(rng, 600, language), language) for language in ["aa", "bb"] * 15
    ]
    texts += [
        (None, "aa"),
        ("12345", None),
        (texts[0][0].upper(), "aa"),
        (texts[2][0].replace(" ", "\n ") + " ka", "aa"),
    ]
    texts.append((generate_text(rng, 50) + " ada@mail.test", "aa"))
    return [
        (doc_id, text, language, "web", text and len(text))
        for doc_id, (text, language) in enumerate(texts)
    ]


def test_each_stage_processes_previous_stage_output(spark, frame):
    docs = with_clashing_columns(
        frame(make_test_documents(), SCHEMA),
        "row",
        "score",
        "held_out",
        "rejected",
        "spans",
        "kept",
    )
    before, changes = row_multiset(docs), {}
    for name, stage in STAGES[:-1]:
        result_df = materialize(stage(spark, docs, ""))
        assert result_df.dtypes == docs.dtypes
        docs, after = result_df, row_multiset(result_df)
        modified = [
            (text[-8:], n_chars - len(text))
            for _, text, _, _, n_chars, *_ in after - before
        ]
        changes[name] = sorted(row[0] for row in before - after), modified
        before = after
    assert changes == {
        "language_id": ([30, 31], []),
        "exact_dedup": ([0], []),
        "simhash_near_dedup": ([33], []),
        "pii": ([34], [(" [EMAIL]", 0)]),
    }


def test_run_packs_exactly_the_cleaned_texts(spark, frame, tmp_path):
    frame(make_test_documents(), SCHEMA).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    segments = sorted(
        run(spark, str(tmp_path)).select("doc_id", "start", "ids").collect()
    )
    reference_tokenizer = Tokenizer.from_file(tokenizer_file("word_bpe_49k.json"))
    cleaned = [
        text.replace("ada@mail.test", "[EMAIL]")
        for i, text, *_ in make_test_documents()
        if i not in (0, 30, 31, 33)
    ]
    expected = [
        token
        for text in cleaned
        for token in (
            *reference_tokenizer.encode(text, add_special_tokens=False).ids,
            2,
        )
    ]
    assert (
        np.frombuffer(b"".join(segment.ids for segment in segments), "<u4").tolist()
        == expected
    )


def test_all_stages_handle_edge_cases_and_empty_input(spark, frame):
    rows = [
        (doc_id, text, "aa", None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ] * 2 + [(None,) * 5]

    def count_rows_per_stage(docs) -> list[int]:
        return run_concurrently(
            spark,
            *(
                lambda stage=stage: stage(spark, docs, "").count()
                for _, stage in STAGES
            ),
        )

    n_language_id, n_exact_dedup, n_near_dedup, n_pii, n_segments = (
        count_rows_per_stage(frame(rows, SCHEMA))
    )
    assert (
        n_language_id <= 2 * 8
        and (n_exact_dedup, n_near_dedup, n_pii) == (12, 10, len(rows))
        and n_segments >= len(rows)
    )
    assert count_rows_per_stage(frame([], SCHEMA)) == [0] * 5
