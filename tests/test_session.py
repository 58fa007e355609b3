"""Where job runs write: the configured shared folder, or in local mode
without one a private folder that stays the same for the application."""

import pytest

from adrank import session


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, conf, app="app-1"):
        self.master, self._conf, self.applicationId, self._dir = master, _Conf(conf), app, None

    def getConf(self):
        return self._conf

    def getCheckpointDir(self):
        return self._dir

    def setCheckpointDir(self, path):
        self._dir = path + "/0000-run"


class _Session:
    def __init__(self, master, conf=None, app="app-1"):
        self.sparkContext = _Context(master, conf or {}, app)


def test_configured_folder_wins():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/adrank"})
    assert session.shared_folder(s) == "hdfs:///shared/adrank"


def test_local_session_without_setting_keeps_one_private_folder():
    s = _Session("local[2]", app="app-local-test")
    first = session.shared_folder(s)
    assert session.shared_folder(s) == first
    assert session.new_run_folder(s, "x").startswith(first + "/adrank-runs/x-")


def test_cluster_without_shared_folder_refuses():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.shared_folder(_Session("yarn", app="app-cluster-test"))
