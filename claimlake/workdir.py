"""Shared folders for lineage cuts, stream checkpoints and staged deliveries.

On a cluster every executor must reach these folders, so they live under the
folder the cluster names in ``spark.checkpoint.dir``.  Only when that setting
is unset on a local-mode session (tests, a laptop) is a private temporary
folder taken instead.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def shared_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    For a local-mode session without the setting, a new temporary folder is
    created and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    root = sc.getConf().get("spark.checkpoint.dir", None) or spark.conf.get(
        "spark.checkpoint.dir", None
    )
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    root = tempfile.mkdtemp(prefix="claimlake-")
    sc.setCheckpointDir(root)
    return root


def new_work_dir(spark: SparkSession, label: str) -> str:
    """A fresh, never reused folder path under the shared root for one run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"
