import pytest

from tessera.session import checkpoint_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" and self.value else default


class _Context:
    def __init__(self, master, current=None):
        self.master = master
        self.current = current

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.current = f"{path}/0123-context"


class _Session:
    """A stand-in with only the parts checkpoint_root reads."""

    def __init__(self, master, value=None, current=None):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master, current)


def test_named_folder_is_used():
    s = _Session("yarn", "hdfs:///shared/ck")
    assert checkpoint_root(s) == "hdfs:///shared/ck"
    assert s.sparkContext.current.startswith("hdfs:///shared/ck")


def test_context_folder_is_reused():
    s = _Session("yarn", None, "hdfs:///shared/ck/abcd")
    assert checkpoint_root(s) == "hdfs:///shared/ck"


def test_local_fallback_is_stable():
    s = _Session("local[2]")
    first = checkpoint_root(s)
    assert checkpoint_root(s) == first and s.sparkContext.current.startswith(first)


def test_cluster_without_folder_fails():
    with pytest.raises(RuntimeError):
        checkpoint_root(_Session("yarn"))
