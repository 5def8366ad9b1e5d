from __future__ import annotations

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark import StorageLevel

from tests.support import SimulatedCrash, settings
from vetferry.runtime import workspace
from vetferry.runtime.session import run_concurrently, clone_session, temporary_settings


def test_materialize_writes_to_configured_checkpoint_dir(spark, tmp_path):
    allow_core_overrides = {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    with settings(spark, allow_core_overrides), settings(
        spark, {workspace.CHECKPOINT_SETTING: str(tmp_path)}
    ):
        df = workspace.materialize(spark.range(5))
    assert df.count() == 5
    assert all(str(tmp_path) in path for path in df.inputFiles())


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_explicit_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=workspace.CHECKPOINT_SETTING):
        workspace.get_app_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_temporary_table_is_deleted_on_failure(spark):
    with pytest.raises(SimulatedCrash), workspace.temporary_table(
        spark, spark.range(5)
    ) as df:
        table_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        raise SimulatedCrash
    assert table_dir.parent.exists() and not table_dir.exists()


def test_result_over_local_row_limit_is_fully_materialized_to_disk(spark):
    assert not workspace.materialize_small_result(
        spark.range(workspace.MAX_LOCAL_ROWS)
    ).inputFiles()
    large_df = workspace.materialize_small_result(
        spark.range(workspace.MAX_LOCAL_ROWS + 5)
    )
    assert large_df.inputFiles() and large_df.count() == workspace.MAX_LOCAL_ROWS + 5


def test_shared_dataframe_is_unpersisted_on_failure(spark):
    df = spark.range(7)
    with pytest.raises(SimulatedCrash), workspace.shared(df):
        assert df.storageLevel.useMemory and df.storageLevel.useDisk
        raise SimulatedCrash
    assert df.storageLevel == StorageLevel.NONE


def test_temporary_settings_are_reverted_and_do_not_override_session_config(spark):
    key = "spark.sql.files.maxRecordsPerFile"
    with temporary_settings(spark, {key: "5"}):
        assert spark.conf.get(key) == "5"
    assert spark.conf.get(key, None) is None
    with settings(spark, {key: "9"}):
        with temporary_settings(spark, {key: "5"}):
            assert spark.conf.get(key) == "9"
        assert spark.conf.get(key) == "9"


def test_cloned_session_inherits_config_without_modifying_parent(spark):
    inherited_key = "spark.sql.files.maxRecordsPerFile"
    override_key = "spark.sql.shuffle.partitions"
    with settings(spark, {inherited_key: "9"}):
        session = clone_session(spark, {override_key: 3})
    assert (
        session.conf.get(inherited_key),
        session.conf.get(override_key),
        spark.conf.get(override_key),
    ) == ("9", "3", "8")


def test_run_concurrently_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(3).count())
        )
    assert results == [3]
