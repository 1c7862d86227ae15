"""Session helpers: a local session for tests and scripts, and shared scratch folders.

Jobs never change session settings; they read them.  Folders that must survive
the loss of an executor (stream checkpoints, staged files, written tables) are
taken under the cluster's shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "corvid") -> SparkSession:
    """A local session sized for tests and single-machine runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def checkpoint_root(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, or None when unset."""
    configured = spark.sparkContext.getCheckpointDir()
    if configured:
        return configured
    return spark.conf.get("spark.checkpoint.dir", None) or None


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, creating a private one only for local runs.

    On a cluster the folder must be shared by every executor, so an unset
    ``spark.checkpoint.dir`` is an error there.  A local-mode run without it (a
    test, a laptop) gets a fresh folder of its own.
    """
    root = checkpoint_root(spark)
    if root is None:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        root = tempfile.mkdtemp(prefix="corvid-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
        root = spark.sparkContext.getCheckpointDir() or root
    return root


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared checkpoint folder.

    The folder is not created; writers create it.  Each call returns a path no
    earlier run used, so nothing has to be cleared before writing.
    """
    root = ensure_checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex[:12]}"


def table_path(data_dir: str, name: str) -> str:
    """Path of table ``name`` stored as ``<data_dir>/<name>.parquet``."""
    return os.path.join(data_dir, f"{name}.parquet")
