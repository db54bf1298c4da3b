"""Tests for staging and caching intermediate results, and for session settings."""

from unittest.mock import Mock

import pytest

from filmloom.session import get_unset_defaults, temporary_settings
from filmloom.workspace import SHARED_FOLDER_SETTING, cached, shared_folder, stage


def make_session(master, settings):
    session = Mock(conf=settings)
    session.sparkContext.master = master
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_configured_shared_folder_is_used_as_checkpoint_dir():
    session = make_session("yarn", {SHARED_FOLDER_SETTING: "hdfs:///shared"})
    shared_folder(session)
    session.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared")


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_shared_folder_setting(master):
    with pytest.raises(ValueError, match=SHARED_FOLDER_SETTING):
        shared_folder(make_session(master, {}))


def test_stage_writes_to_shared_folder(spark):
    staged_df = stage(spark.range(3), "numbers")
    application_folder = shared_folder(spark).rpartition("/")[2]
    assert staged_df.count() == 3
    assert all(application_folder in file for file in staged_df.inputFiles())


def test_cached_unpersists_on_exit(spark):
    with cached(spark.range(3)) as df:
        assert df.storageLevel.useDisk
    assert not df.storageLevel.useDisk


def test_defaults_skip_configured_keys_and_temporary_settings_are_reverted(
    spark, configure
):
    configure({"spark.example.chosen": "mine"})
    settings = {"spark.example.chosen": "other", "spark.example.open": "set"}
    assert get_unset_defaults(spark, settings) == {"spark.example.open": "set"}
    with temporary_settings(spark, settings):
        assert [spark.conf.get(name) for name in settings] == ["other", "set"]
    assert [spark.conf.get(name, None) for name in settings] == ["mine", None]
