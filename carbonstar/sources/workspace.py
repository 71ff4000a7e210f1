"""Shared storage for jobs that write tables, checkpoints or stream state.

On a cluster, this is the shared folder named by `spark.checkpoint.dir`. Only
when that setting is absent and Spark runs in local mode does a private
temporary folder stand in for it.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    base = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not base:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        base = tempfile.mkdtemp(prefix="carbonstar-")
        sc.setCheckpointDir(base)
    elif not sc.getCheckpointDir():
        sc.setCheckpointDir(base)
    return base.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of a job, inside the shared folder."""
    return f"{shared_dir(spark)}/carbonstar/{job}/{uuid.uuid4().hex}"


@contextmanager
def session_setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Inside, the session has this setting; afterwards it has its former one."""
    before = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


def shuffles_freed(spark: SparkSession) -> AbstractContextManager[None]:
    """Inside, every job removes its shuffle files when it ends, not only when the driver collects garbage.

    For steps that write their result. A DataFrame that is used again afterwards is computed anew.
    """
    return session_setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
