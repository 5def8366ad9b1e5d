from __future__ import annotations

import random
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import row_multiset, get_parquet_mtimes, stopping
from vetferry.model import BIGINT, columns
from vetferry.runtime import files
from vetferry.sinks import changes
from vetferry.sinks.changes import MutableTable

SCHEMA = columns(key=BIGINT, value=BIGINT)


@pytest.fixture
def table(spark, tmp_path):
    return MutableTable(spark, str(tmp_path / "table"), SCHEMA, ["key"])


@pytest.fixture(autouse=True)
def eager_folding(monkeypatch):
    monkeypatch.setattr(changes, "MIN_BATCHES_TO_FOLD", 2)
    monkeypatch.setattr(changes, "ROWS_PER_FOLDER", 1)


def test_single_row_upsert_writes_one_row_regardless_of_table_size(spark, table, frame):
    for parity in (0, 1):
        table.apply(
            spark.range(parity, 50_000, 2).selectExpr("id AS key", "0L AS value"),
            parity,
        )
    mtimes_before = get_parquet_mtimes(table.path)
    for batch_id in (2, 3, 4):
        table.apply(frame([(7, batch_id)], SCHEMA), batch_id)
    written_files = get_parquet_mtimes(table.path).items() - mtimes_before.items()
    assert (
        sum(
            pq.read_metadata(Path(table.path, name)).num_rows
            for name, _ in written_files
        )
        == 3
    )
    assert row_multiset(table.read().groupBy("value").count()) == row_multiset(
        [(0, 49_999), (4, 1)]
    )


def test_crashes_replays_and_compaction_keep_rows_correct_and_folder_count_bounded(
    table, frame, either_size
):
    rng, expected = random.Random(0), {}
    for batch_id in range(7):
        batch = {key: rng.randrange(-3, 9) for key in rng.sample(range(8), 4)}
        with stopping(files, "write_text"):
            table.apply(frame(batch.items(), SCHEMA), batch_id, adds="value >= 0")
        assert row_multiset(table.read()) == row_multiset(expected.items())
        for _ in range(2):
            table.apply(frame(batch.items(), SCHEMA), batch_id, adds="value >= 0")
        expected = {
            key: value for key, value in (expected | batch).items() if value >= 0
        }
    assert row_multiset(table.read()) == row_multiset(expected.items())
    assert {name.split("/")[0] for name in get_parquet_mtimes(table.path)} == {
        "base-0",
        "base-1",
        "changes-0",
        "changes-1",
    }


def test_truncated_manifest_falls_back_to_previous_manifest(table, frame):
    table.apply(frame([(1, 1)], SCHEMA), 0)
    Path(table.path, "_manifest-0").write_text('{"commits": 2, "last_ba')
    table.apply(frame([], SCHEMA), 1)
    assert row_multiset(table.read()) == row_multiset([(1, 1)])
