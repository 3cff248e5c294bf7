"""Folders for checkpoints, sinks and quarantine output.

Everything a job writes for itself lives under the cluster's shared checkpoint folder,
``spark.checkpoint.dir``, so that it survives the loss of any executor.  Only a local
session with no such setting gets a private scratch folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    A ``local`` master without the setting (a developer laptop or a test) gets a fresh
    scratch folder; on a cluster the setting is required.
    """
    sc = spark.sparkContext
    root = None
    try:
        root = spark.conf.get("spark.checkpoint.dir", None)
    except Exception:  # the key may be unknown to an older runtime config
        root = None
    if not root:
        root = sc.getConf().get("spark.checkpoint.dir", None)
    if not root:
        root = sc.getCheckpointDir()
    if not root:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="weftlog-"))
        root = sc.getCheckpointDir()
    elif sc.getCheckpointDir() is None:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/weftlog/{name}-{uuid.uuid4().hex[:12]}"


def remove_made(spark: SparkSession, path: str) -> None:
    """Delete a folder that the calling object has written itself during this run."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    target.getFileSystem(spark._jsc.hadoopConfiguration()).delete(target, True)
