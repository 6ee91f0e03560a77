"""Where a job keeps what it writes: checkpoints, state and result tables.

Everything goes under the shared folder the cluster names in
``spark.checkpoint.dir``; a job never falls back to a machine-local folder.
Each run takes a fresh sub-folder, so nothing a run writes overwrites another.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, also registered for ``DataFrame.checkpoint``."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get("spark.checkpoint.dir")
    current = sc.getCheckpointDir()
    if not root and current:
        return current
    if not root:
        raise RuntimeError("spark.checkpoint.dir is not set: name a folder that every executor can reach")
    if not current:
        sc.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, job: str) -> str:
    """A new folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/pvstream/{job}-{uuid.uuid4().hex[:12]}"
