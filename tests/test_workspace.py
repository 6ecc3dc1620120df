"""Where jobs write: the shared folder from the session, never a machine-local one on a cluster."""

import pytest

from hoopframe import workspace


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)

    def set(self, key, value):
        self[key] = value


class _Context:
    def __init__(self, master, conf):
        self.master = master
        self._conf = conf
        self.checkpoint_dir = None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self.checkpoint_dir

    def setCheckpointDir(self, path):
        self.checkpoint_dir = path


class _Session:
    """A stand-in for a session on a given master, made up for the test."""

    def __init__(self, master, settings=None):
        self.sparkContext = _Context(master, _Conf(settings or {}))
        self.conf = _Conf()


def test_cluster_without_checkpoint_dir_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        workspace.shared_dir(_Session("yarn"))


def test_cluster_uses_the_configured_shared_folder():
    session = _Session("yarn", {"spark.checkpoint.dir": "hdfs://shared/checkpoints/"})
    assert workspace.shared_dir(session) == "hdfs://shared/checkpoints"
    assert session.sparkContext.checkpoint_dir == "hdfs://shared/checkpoints/"
    first, second = workspace.run_dir(session, "job"), workspace.run_dir(session, "job")
    assert first.startswith("hdfs://shared/checkpoints/hoopframe/job/") and first != second


def test_local_session_without_setting_gets_a_private_folder():
    session = _Session("local[2]")
    path = workspace.shared_dir(session)
    assert path and session.conf["spark.checkpoint.dir"] == path
