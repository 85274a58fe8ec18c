"""Shared folders for checkpoints and written tables.

On a cluster, written intermediate tables must live on shared storage that
survives the loss of an executor. The checkpoint folder the cluster names in
`spark.checkpoint.dir` is such a place, so everything the jobs materialise
goes below it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The session's checkpoint folder; fails when none is configured."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        sc.setCheckpointDir(configured)
        return sc.getCheckpointDir() or configured
    raise RuntimeError(
        "No checkpoint folder: set spark.checkpoint.dir to a shared folder "
        "before running jobs that number rows or write work tables."
    )


def work_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder below the checkpoint folder for one run."""
    return f"{checkpoint_dir(spark).rstrip('/')}/ledgerfix/{purpose}-{uuid.uuid4().hex}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in any store that Spark reads."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).exists(hadoop)


def remove_folder(spark: SparkSession, path: str) -> None:
    """Deletes a work folder that the running job made itself and reads no more."""
    hadoop = spark._jvm.org.apache.hadoop.fs.Path(path)
    hadoop.getFileSystem(spark._jsc.hadoopConfiguration()).delete(hadoop, True)
