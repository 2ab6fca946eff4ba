"""Session helpers: building a session and finding shared working storage."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

_OWN_DIRS: dict[str, str] = {}


def build_session(master: str = "local[*]", app_name: str = "retailscope",
                  shuffle_partitions: int = 8) -> SparkSession:
    """A session with adaptive execution on and the web UI off."""
    return (
        SparkSession.builder.master(master)
        .appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .getOrCreate()
    )


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    Only when the setting is absent and the session runs in local mode (one
    machine, as in tests) is a fresh folder of our own created and set.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # Spark Connect sessions have no SparkContext
            root = None
    if root:
        return str(root).rstrip("/")
    master = spark.conf.get("spark.master", "")
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; jobs need a shared folder for "
            "intermediate tables and checkpoints")
    key = spark.sparkContext.applicationId
    if key not in _OWN_DIRS:
        _OWN_DIRS[key] = tempfile.mkdtemp(prefix="retailscope-ckpt-")
        spark.sparkContext.setCheckpointDir(_OWN_DIRS[key])
    return _OWN_DIRS[key]


def work_path(spark: SparkSession, name: str) -> str:
    """A new, unique folder under the shared checkpoint root for ``name``."""
    return f"{checkpoint_root(spark)}/retailscope-work/{name}-{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` usable: set the SparkContext's folder
    from the session setting when it has none yet."""
    root = checkpoint_root(spark)
    try:
        if spark.sparkContext.getCheckpointDir() is None:
            spark.sparkContext.setCheckpointDir(root)
    except Exception:
        pass
