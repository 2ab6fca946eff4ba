from __future__ import annotations

from retailscope.session import checkpoint_root, work_path


def test_work_paths_live_under_the_shared_checkpoint_folder(spark):
    root = checkpoint_root(spark)
    assert root == spark.conf.get("spark.checkpoint.dir").rstrip("/")
    a, b = work_path(spark, "x"), work_path(spark, "x")
    assert a != b and a.startswith(root + "/") and b.startswith(root + "/")
