"""Where jobs put their tables: the configured shared folder, else one registered folder."""

from __future__ import annotations

from gaugeflow.session import new_run_dir, shared_root


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)

    def set(self, key, value):
        raise AssertionError("the checkpoint setting cannot change while the session runs")


class _Context:
    def __init__(self):
        self.dir = None
        self.master = "local[4]"
        self.registered = None

    def getCheckpointDir(self):
        return self.dir

    def setCheckpointDir(self, path):
        # Spark makes a subfolder below the given path and reports it with a scheme.
        self.registered = path
        self.dir = f"file:{path}/ctx"


class _Session:
    # A stand-in for a session: only the calls shared_root makes.
    def __init__(self, values):
        self.conf = _Conf(values)
        self.sparkContext = _Context()


def test_configured_folder_is_used_and_registered():
    s = _Session({"spark.checkpoint.dir": "hdfs://nn/shared/ckpt/"})
    assert shared_root(s) == "hdfs://nn/shared/ckpt"
    assert s.sparkContext.registered == "hdfs://nn/shared/ckpt/"


def test_without_a_setting_one_folder_is_registered_and_kept():
    s = _Session({})
    first = shared_root(s)
    assert first.startswith("file:") and first.endswith("/ctx")
    assert shared_root(s) == first
    a, b = new_run_dir(s, "job"), new_run_dir(s, "job")
    assert a != b and a.startswith(f"{first}/gaugeflow/job-")
