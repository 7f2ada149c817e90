"""Where jobs keep their outputs and checkpoints.

On a cluster every executor must see the same folder, so jobs use the folder the
cluster names in ``spark.checkpoint.dir``. Only a local session without that
setting (a laptop or a test run) gets a fresh private folder, created once per
session.
"""

from __future__ import annotations

import posixpath
import tempfile
import time
import uuid

from pyspark.sql import SparkSession

_LOCAL_KEY = "cuenca.local.scratch.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared work folder; also makes it the RDD checkpoint folder."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured.rstrip("/")
    existing = spark.conf.get(_LOCAL_KEY, None)
    if existing:
        return existing
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    local = tempfile.mkdtemp(prefix="cuenca-")
    spark.conf.set(_LOCAL_KEY, local)
    spark.sparkContext.setCheckpointDir(posixpath.join(local, "checkpoints"))
    return local


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path below the shared work folder."""
    return posixpath.join(shared_dir(spark), "cuenca", *parts)


def fresh_path(spark: SparkSession, *parts: str) -> str:
    """A new folder below the shared work folder, unique to this call.

    Jobs write each run into a fresh folder and then point their table at it, so
    a rerun replaces what readers see without deleting earlier files.
    """
    stamp = time.strftime("%Y%m%dT%H%M%S", time.gmtime())
    return work_path(spark, *parts, f"run-{stamp}-{uuid.uuid4().hex[:10]}")


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make sure ``DataFrame.checkpoint`` has a reliable folder to write to."""
    shared_dir(spark)


def materialize(df, *parts: str):
    """Write ``df`` as Parquet to a new folder below the shared work folder and read it back.

    Cuts lineage like a checkpoint, and the result's size estimate is the real
    size of the written files, so loops that join their own output do not
    compound estimated sizes from round to round.
    """
    path = fresh_path(df.sparkSession, *parts)
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)
