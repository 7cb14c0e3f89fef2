"""Shared scratch folders for jobs that write intermediate or demonstration tables.

The folder comes from the session's ``spark.checkpoint.dir``, which on a cluster names shared
storage every executor can reach. Only a local-mode session without that setting gets a fresh
local folder, set as its checkpoint directory.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a fresh local folder only in local mode."""
    context = spark.sparkContext
    root = context.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        return root.rstrip("/")
    if not context.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to a folder on storage shared by the cluster")
    root = tempfile.mkdtemp(prefix="creditmart-")
    context.setCheckpointDir(root)
    return root


def scratch_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder; nothing is created yet."""
    return f"{checkpoint_root(spark)}/creditmart/{name}-{uuid.uuid4().hex}"
