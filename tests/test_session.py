"""Where jobs keep lineage-cutting copies: the cluster's shared folder, never a local one."""

import pytest

from fareline.session import ensure_checkpoint_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    """A stand-in for a SparkContext of a given master and settings."""

    def __init__(self, master, conf):
        self.master = master
        self.conf = _Conf(conf)
        self.dir = None

    def getCheckpointDir(self):
        return self.dir

    def getConf(self):
        return self.conf

    def setCheckpointDir(self, path):
        self.dir = path


class _Session:
    def __init__(self, master, conf):
        self.sparkContext = _Context(master, conf)


def test_cluster_session_without_shared_folder_is_refused():
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(_Session("yarn", {}))


def test_cluster_session_uses_its_shared_folder():
    session = _Session("spark://master:7077", {"spark.checkpoint.dir": "hdfs:///shared/checkpoints"})
    assert ensure_checkpoint_dir(session) == "hdfs:///shared/checkpoints"


def test_local_session_gets_a_folder(spark):
    assert ensure_checkpoint_dir(spark)
