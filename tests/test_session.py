"""Intermediate results use the shared checkpoint directory, and jobs preserve session config."""

from unittest import mock

import pytest

from tickloom.plans import live
from tickloom.session import CHECKPOINT_SETTING, new_work_dir


def _mock_cluster_session(settings: dict[str, str]) -> mock.Mock:
    session = mock.Mock(conf=settings)
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_work_dirs_are_unique_and_under_configured_checkpoint_dir():
    session = _mock_cluster_session({CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_work_dir(session).startswith("hdfs:///shared/tickloom-")
    assert new_work_dir(session) != new_work_dir(session)


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_work_dir(_mock_cluster_session({}))


def test_streaming_job_restores_session_config(spark, awkward_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "3")
    original_conf = session.conf.getAll
    live.stream_latest_quotes(session, awkward_dir)
    assert session.conf.getAll == original_conf
