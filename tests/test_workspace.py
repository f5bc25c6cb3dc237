"""Tests for checkpoint directory selection and cleanup of caches and temporary Spark settings."""

from unittest import mock

import pytest

from candlemill.workspace import cached, materialize, new_folder, setting, shared_folder


def session_without_folder(master):
    session = mock.Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert materialize(spark.range(3)).count() == 3
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()
    assert new_folder(spark, "x").startswith(f"{checkpoint_dir}/x-")
    assert new_folder(spark, "x") != new_folder(spark, "x")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_session_requires_checkpoint_dir(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_folder(session_without_folder(master))


def test_local_session_falls_back_to_temp_dir():
    session = session_without_folder("local[2]")
    checkpoint_dir = shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with(checkpoint_dir)


def test_only_outermost_cached_context_unpersists(spark):
    with cached(spark.range(3)) as df:
        with cached(df):
            pass
        assert df.storageLevel.useMemory
    assert not df.storageLevel.useMemory


def test_setting_is_restored_on_exit_and_does_not_override_user_config(spark):
    unset_key = "spark.sql.files.maxRecordsPerFile"
    user_set_key = "spark.sql.shuffle.partitions"
    with setting(spark, unset_key, "7"), setting(spark, user_set_key, "999"):
        assert spark.conf.get(unset_key) == "7"
        assert spark.conf.get(user_set_key) != "999"
    assert spark.conf.get(unset_key) == "0"
