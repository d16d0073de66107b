"""Where stored intermediate tables go when the checkpoint folder is or is not configured."""

from __future__ import annotations

import pytest

from riderisk.session import checkpoint_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master, folder=None):
        self.master, self.folder = master, folder

    def getCheckpointDir(self):
        return self.folder

    def setCheckpointDir(self, folder):
        self.folder = folder


class _Session:
    def __init__(self, master, configured=None):
        self.conf, self.sparkContext = _Conf(configured), _Context(master)


def test_configured_folder_is_used():
    s = _Session("yarn", "hdfs://cluster/checkpoints/")
    assert checkpoint_root(s) == "hdfs://cluster/checkpoints"
    assert s.sparkContext.getCheckpointDir() == "hdfs://cluster/checkpoints/"


def test_cluster_without_folder_fails():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        checkpoint_root(_Session("yarn"))


def test_single_machine_gets_a_fresh_folder():
    s = _Session("local[4]")
    root = checkpoint_root(s)
    assert root and s.sparkContext.getCheckpointDir() == root
