"""Where jobs keep their intermediate tables, checkpoints and saved models.

Jobs that must write something before they can return a result (a Parquet table that a later job reads,
a streaming checkpoint, a saved model) put it under the shared folder the cluster names in
``spark.checkpoint.dir``.  That folder is read from the session; it is never a machine-local default.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import SparkSession


def work_root(spark: SparkSession) -> str:
    """The shared folder for job outputs, taken from the session's ``spark.checkpoint.dir``.

    Read through the session's configuration first (which also works for remote sessions), then from
    the SparkContext's checkpoint folder when one was set in code.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        try:
            root = spark.sparkContext.getCheckpointDir()
        except Exception:  # a remote session has no SparkContext
            root = None
    if not root:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: point it at a folder every executor can reach "
            "(for example an object-store or HDFS path) before running jobs that write state"
        )
    return root.rstrip("/")


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder under the work root for one run of the job ``name``."""
    return f"{work_root(spark)}/marketlens/{name}/run-{uuid.uuid4().hex[:12]}"


def stable_dir(spark: SparkSession, name: str, key: str) -> str:
    """A folder that is the same for every run with the same ``key`` (used for saved models)."""
    return f"{work_root(spark)}/marketlens/{name}/{key}"


def tables_dir_key(tables_dir: str) -> str:
    """A short name for a folder of tables, for state that all runs over it share."""
    return hashlib.sha1(tables_dir.rstrip("/").encode()).hexdigest()[:16]
