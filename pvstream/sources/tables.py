"""Batch access to the Parquet tables a job works on."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<base_dir>/<name>.parquet``.

    Only the columns and rows a query uses are read: Spark prunes the Parquet
    schema and pushes filters into the scan.  Spark splits large files between
    tasks by their row groups.
    """
    return spark.read.parquet(os.path.join(base_dir, f"{name}.parquet"))
