"""Session settings and the shared scratch folder."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder, from the session's ``spark.checkpoint.dir``.

    Streaming checkpoints, per-batch outputs and materialized intermediate tables go below it, so
    that every executor, and a restarted driver, sees them.  The caller must set it.
    """
    root = spark.conf.get(CHECKPOINT_DIR_CONF, None) or spark.sparkContext.getConf().get(
        CHECKPOINT_DIR_CONF, None
    )
    if not root:
        raise RuntimeError(f"set {CHECKPOINT_DIR_CONF} to a folder shared by the cluster")
    return root.rstrip("/")


def new_run_folder(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder path below the checkpoint root for one run of ``name``."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"
