"""The shared work folder comes from the session and is never invented on a cluster."""

from __future__ import annotations

import pytest

from crease import session as S


def test_work_dirs_are_new_folders_under_the_checkpoint_root(spark):
    root = S.checkpoint_root(spark)
    current = spark.sparkContext.getCheckpointDir()
    configured = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)

    def plain(path: str) -> str:
        return path.removeprefix("file:").rstrip("/")

    assert plain(root) == plain(configured) if configured else plain(current).startswith(plain(root))
    first, second = S.work_dir(spark, "job"), S.work_dir(spark, "job")
    assert first != second and first.startswith(root + "/job-") and second.startswith(root + "/job-")


def test_cluster_session_without_a_shared_folder_is_an_error(monkeypatch):
    class Conf:
        def get(self, key, default=None):
            return default

    class Context:
        master = "yarn"

        def getConf(self):
            return Conf()

        def getCheckpointDir(self):
            return None

    class Session:
        sparkContext = Context()
        conf = Conf()

    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        S.checkpoint_root(Session())
