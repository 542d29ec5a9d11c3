"""Where jobs write: the shared work folder rule."""

from __future__ import annotations

import pytest

from keelson.session import work_root


class _Conf(dict):
    def get(self, key, default=None):
        return super().get(key, default)

    def set(self, key, value):
        self[key] = value


class _Context:
    def __init__(self, master, checkpoint=None):
        self.master = master
        self._checkpoint = checkpoint

    def getCheckpointDir(self):
        return self._checkpoint

    def setCheckpointDir(self, path):
        self._checkpoint = path


class _Session:
    def __init__(self, master, conf=None, checkpoint=None):
        self.conf = _Conf(conf or {})
        self.sparkContext = _Context(master, checkpoint)


def test_cluster_without_shared_folder_is_refused():
    with pytest.raises(RuntimeError):
        work_root(_Session("spark://cluster:7077"))


def test_cluster_setting_is_used():
    s = _Session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/ck/"})
    assert work_root(s) == "hdfs:///shared/ck"
    assert s.sparkContext.getCheckpointDir() == "hdfs:///shared/ck/_checkpoints"


def test_own_setting_wins():
    s = _Session("yarn", {"keelson.work.dir": "s3a://bucket/work", "spark.checkpoint.dir": "hdfs:///ck"}, checkpoint="hdfs:///ck/x")
    assert work_root(s) == "s3a://bucket/work"


def test_local_session_gets_private_folder():
    s = _Session("local[4]")
    root = work_root(s)
    assert root and s.conf.get("keelson.work.dir") == root
