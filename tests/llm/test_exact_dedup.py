from __future__ import annotations

import os
import re
from collections import defaultdict
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import length

from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    DOCUMENTS_SCHEMA,
    lower_ascii,
    with_clashing_columns,
)
from tests.support import (
    assert_same_table,
    row_multiset,
    get_parquet_mtimes,
    data_folder,
    run_sql,
    stopping,
)
from vetferry.expected import load_expected_sql
from vetferry.llm.exact_dedup import DuplicateLedger, find_duplicate_groups
from vetferry.llm.jobs import exact_duplicates


def brute_force_groups(rows: list[tuple]):
    ids_by_text = defaultdict(list)
    for doc_id, text in rows:
        ids_by_text[lower_ascii(text)].append(doc_id)
    groups = [
        (ids, max((i for i in ids if i is not None), default=None))
        for ids in ids_by_text.values()
    ]
    return row_multiset(
        (doc_id, keep_id, len(ids), doc_id == keep_id)
        for ids, keep_id in groups
        for doc_id in ids
    )


@pytest.fixture
def land(tmp_path):
    """Return a function that writes documents to a new Parquet file in the `landing` directory."""
    landing_dir = tmp_path / "landing"
    landing_dir.mkdir()

    def write_file(rows: list[tuple]) -> Path:
        index = len(list(landing_dir.iterdir()))
        path = landing_dir / f"{index} of many.parquet"
        schema = pa.schema({"doc_id": pa.int64(), "text": pa.string()})
        pq.write_table(pa.table(list(zip(*rows)), schema=schema), path)
        os.utime(path, (2e9 + index, 2e9 + index))
        return path

    return write_file


def make_ledger(spark, base_dir: Path, **options) -> DuplicateLedger:
    return DuplicateLedger(
        spark, str(base_dir / "landing"), str(base_dir / "ledger"), **options
    )


def test_sample_corpus_matches_reference_sql(spark):
    sf_dir = data_folder("sf0.001")
    assert_same_table(
        exact_duplicates(spark, sf_dir).toArrow(),
        run_sql(sf_dir, load_expected_sql(exact_duplicates)),
    )


def test_edge_cases_and_hot_key_match_brute_force(frame, either_size):
    long_text = "Word " * 200_000
    texts = [
        *EDGE_CASE_TEXTS,
        "É",
        "é",
        "ÉA",
        "Éa",
        "a ",
        "a",
        long_text,
        long_text.upper(),
        long_text + ".",
    ] + ["Hot", "hOT"] * 15
    rows = [*enumerate(texts), (4, "one"), (None, "ONE"), (None, "nameless")]
    documents = with_clashing_columns(
        frame(rows, DOCUMENTS_SCHEMA), "digest", "file", "row", "kept", "_metadata"
    )
    assert row_multiset(
        find_duplicate_groups(documents).drop("digest")
    ) == brute_force_groups(rows)


def test_empty_input_returns_empty_result(spark, frame, land, tmp_path):
    assert find_duplicate_groups(frame([], DOCUMENTS_SCHEMA)).isEmpty()
    ledger = make_ledger(spark, tmp_path)
    ledger.start().awaitTermination()
    assert ledger.groups().isEmpty()


def test_hash_collisions_are_not_treated_as_duplicates(spark, land, tmp_path):
    batches = [
        [(5, "cat"), (6, "dog"), (7, "CAT")],
        [(1, "dog"), (2, "owl"), (3, "")],
        [(0, "Cat"), (9, None)],
    ]
    for rows in batches:
        land(rows)
    ledger = make_ledger(
        spark, tmp_path, digest=lambda content: (length(content) % 3).cast("string")
    )
    ledger.start(files_per_batch=1).awaitTermination()
    assert row_multiset(ledger.groups().drop("digest")) == brute_force_groups(
        sum(batches, [])
    )


def test_rocksdb_state_survives_restart_and_replay(spark, land, tmp_path):
    first_batch = [(1, "cat"), (2, "dog")]
    second_batch = [(3, "Cat"), (0, "dog"), (4, "owl")]
    ledger = make_ledger(spark, tmp_path)
    land(first_batch)
    ledger.start().awaitTermination()
    initial_mtimes = get_parquet_mtimes(tmp_path / "ledger")

    os.utime(land(second_batch), (1e9, 1e9))
    with stopping(DuplicateLedger, "_record", after=True):
        ledger.start().awaitTermination()
    query = ledger.start()
    query.awaitTermination()

    assert row_multiset(ledger.groups().drop("digest")) == brute_force_groups(
        first_batch + second_batch
    )
    assert initial_mtimes.items() < get_parquet_mtimes(tmp_path / "ledger").items()
    state = query.lastProgress.stateOperators[0]
    assert state.numRowsTotal == 3 and "rocksdbPutCount" in state.customMetrics
    plan = query._jsq.explainInternal(False)
    assert "ReusedExchange" in plan and not re.search(
        "Python|Arrow|Pandas|Watermark", plan
    )


def test_rereads_only_files_with_matching_digests_and_fails_if_missing(
    spark, land, tmp_path
):
    ledger = make_ledger(spark, tmp_path)
    unmatched_file = land([(1, "cat")])
    matched_file = land([(2, "dog")])
    ledger.start().awaitTermination()
    unmatched_file.write_text("deliberately corrupted for the test")
    land([(3, "dog")])
    ledger.start().awaitTermination()
    assert row_multiset(ledger.groups().select("doc_id", "keep_id")) == row_multiset(
        [(1, 1), (2, 3), (3, 3)]
    )

    land([(4, "dog")])
    matched_file.unlink()
    with pytest.raises(StreamingQueryException, match="no longer in"):
        ledger.start().awaitTermination()
