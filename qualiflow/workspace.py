"""Shared working folders.

Checkpoints and run outputs that a job creates for itself live under the folder the
cluster names in ``spark.checkpoint.dir`` (a shared file system on a cluster). Only a
local session without that setting gets a new local folder, and it is then registered as
the session's checkpoint folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; set to a new local folder only for local sessions."""
    sc = spark.sparkContext
    root = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if root:
        if not sc.getCheckpointDir():
            sc.setCheckpointDir(root)
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError("spark.checkpoint.dir is not set; point it at a shared folder")
    root = tempfile.mkdtemp(prefix="qualiflow-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def new_folder(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the checkpoint root (not created yet)."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{label}-{uuid.uuid4().hex[:12]}"


def local_path(uri: str) -> str:
    """The local path of a ``file:`` URI; other strings are returned unchanged."""
    if uri.startswith("file:"):
        rest = uri[len("file:"):]
        while rest.startswith("//"):
            rest = rest[1:]
        return rest
    return uri
