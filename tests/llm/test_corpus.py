from __future__ import annotations

import random
from itertools import accumulate
from operator import add

import pyarrow as pa
import pytest
from pyspark.sql.functions import col, greatest
from tokenizers import Tokenizer

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    generate_text,
    with_clashing_columns,
)
from tests.support import row_multiset
from vetferry.llm.corpus import (
    MAX_STRATA,
    sample_distinct,
    filter_documents_by_id,
    apply_bloom_filter,
)
from vetferry.llm.expressions import prefix_scan
from vetferry.llm.tokenizing import ID_LISTS, JsonTokenizer, WordCache, tokenizer_file


def test_prefix_scan_computes_cumulative_sum_and_max_for_any_length(frame):
    rng = random.Random(0)
    arrays = [
        [rng.randrange(50) for _ in range(length)]
        for length in (*range(10), 63, 64, 65)
    ]
    df = frame([(values,) for values in arrays], "v ARRAY<INT>")
    actual = df.select(
        prefix_scan(col("v"), add), prefix_scan(col("v"), greatest)
    ).collect()
    assert list(map(tuple, actual)) == [
        (list(accumulate(v)), list(accumulate(v, max))) for v in arrays
    ]


def test_sample_distinct_ignores_order_and_duplicates_and_preserves_rare_strata(spark):
    df = spark.range(5003).selectExpr("if(id < 3, NULL, 'common') AS kind", "id")
    sample = row_multiset(sample_distinct(df, 40, per="kind"))
    assert sorted(row_multiset((kind,) for kind, _ in sample).values()) == [3, 40]
    skewed_df = df.union(spark.range(9000).selectExpr("'common'", "7L")).repartition(5)
    assert row_multiset(sample_distinct(skewed_df, 40, per="kind")) == sample


def test_sample_distinct_raises_on_too_many_strata(spark):
    with pytest.raises(ValueError, match="different values"):
        sample_distinct(spark.range(MAX_STRATA + 1), 1, per="id")


@pytest.mark.parametrize("words, most", [(2**21, 300), (1, 5000)])
def test_bloom_filter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, words, most
):
    monkeypatch.setattr("vetferry.llm.corpus.MAX_SIEVE_WORDS", words)
    matches = row_multiset(
        apply_bloom_filter(spark.range(5000), spark.range(0, 5000, 25), "id")
    )
    assert row_multiset(zip(range(0, 5000, 25))) <= matches and matches.total() <= most


def test_filter_by_id_preserves_columns_and_deduplicates_only_identical_rows(frame):
    df = frame([(1, "a"), (1, "a"), (1, "b"), (2, "c"), (None, None)], DOCUMENTS_SCHEMA)
    df = with_clashing_columns(df, "key", "document", "repeat", "odd.name")
    filtered_df = filter_documents_by_id(
        df, frame([(1,), (1,), (None,)], "doc_id BIGINT")
    )
    assert filtered_df.columns == df.columns
    assert row_multiset(filtered_df.select("doc_id", "text")) == row_multiset(
        [(1, "a"), (1, "b"), (None, None)]
    )


def test_word_cache_encodes_each_word_once_and_stays_correct_on_overflow():
    def count_misses(cache: WordCache) -> int:
        misses = []
        for start in range(0, 200, 20):
            batch = [f"w{i}" for i in range(start, start + 40)]
            encode = lambda words: misses.extend(words) or pa.array(
                [list(w.encode()) for w in words.to_pylist()], ID_LISTS
            )
            assert cache.ids_of(pa.array(batch), encode).to_pylist() == [
                list(word.encode()) for word in batch
            ]
        return len(misses)

    assert count_misses(WordCache()) == 220 < count_misses(WordCache(max_bytes=500))


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_per_word_encoding_matches_full_text_encoding(name):
    rng = random.Random(1)
    reference_tokenizer = Tokenizer.from_file(tokenizer_file(name))
    texts = [*EDGE_CASE_TEXTS[1:], generate_text(rng, 300, "bb")]
    texts += [
        "".join(rng.choices("".join(EDGE_CASE_TEXTS[1:-1]), k=60)) for _ in range(300)
    ]
    expected = [
        reference_tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]
    assert (
        JsonTokenizer(tokenizer_file(name)).encode(pa.array(texts)).to_pylist()
        == expected
    )
