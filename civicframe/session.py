"""Session-level helpers: shared folders for checkpoints and job outputs."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

WORK_DIR_CONF = "civicframe.work.dir"


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint folder, setting it on the context if needed.

    The cluster names its shared folder in ``spark.checkpoint.dir``. A local
    session without that setting gets a fresh folder under the system temp
    directory; a cluster session without it is an error, because a
    machine-local folder would not survive the loss of an executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        configured = tempfile.mkdtemp(prefix="civicframe-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir() or configured


def work_dir(spark: SparkSession, job: str, run_id: str | None = None) -> str:
    """Folder for a job's persistent outputs (tables, fitted models, stream state).

    Taken from ``civicframe.work.dir`` when set, else from the shared checkpoint
    folder. The same ``job`` and ``run_id`` give the same folder, so a rerun
    after a stop overwrites its own outputs instead of adding new ones.
    """
    base = spark.conf.get(WORK_DIR_CONF, None)
    if not base:
        base = checkpoint_dir(spark)
    path = f"{base.rstrip('/')}/{job}"
    if run_id:
        path = f"{path}/{run_id}"
    return path


def fresh_run_id() -> str:
    return uuid.uuid4().hex[:12]


def local_path(path: str) -> str:
    """Strip a ``file:`` scheme so Python file APIs can use a local path."""
    if path.startswith("file:"):
        path = path[len("file:"):]
        while path.startswith("//"):
            path = path[1:]
    return os.path.abspath(path)


def materialize(df, name: str):
    """Write an intermediate table to the shared work folder and read it back.

    Used where a job reads an intermediate result more than once: the result
    is computed once (a reliable RDD checkpoint would compute it twice unless
    cached), the lineage is cut, and the files live in the folder the cluster
    shares, so losing an executor does not lose them. Each call writes its own
    folder, so a table read by an earlier job is never overwritten.
    """
    spark = df.sparkSession
    path = work_dir(spark, "materialized", f"{name}-{fresh_run_id()}")
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
