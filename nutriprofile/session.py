"""Where jobs keep their tables, models and streaming checkpoints.

Jobs write under a shared folder named by the session: the setting
``nutriprofile.warehouse`` if present, otherwise a folder inside the
cluster's ``spark.checkpoint.dir``. On a cluster every executor and the
driver must see the same files, so a cluster session without either setting
is an error. Only a local-mode session (one machine, where a local folder is
shared by construction) gets a fresh temporary checkpoint folder when it has
none.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WAREHOUSE_CONF = "nutriprofile.warehouse"


def checkpoint_dir(spark: SparkSession) -> str | None:
    d = spark.conf.get("spark.checkpoint.dir", None)
    if d:
        return d
    return spark.sparkContext.getCheckpointDir()


def ensure_checkpoint_dir(spark: SparkSession) -> str | None:
    """The session's checkpoint folder; a local-mode session without one gets a fresh one."""
    d = checkpoint_dir(spark)
    master = spark.sparkContext.master
    if d or not (master == "local" or master.startswith("local[")):
        return d
    d = os.path.join(tempfile.mkdtemp(prefix="nutriprofile-"), "checkpoints")
    spark.conf.set("spark.checkpoint.dir", d)
    spark.sparkContext.setCheckpointDir(d)
    return d


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, written to the cluster's checkpoint folder and read from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def warehouse(spark: SparkSession) -> str:
    w = spark.conf.get(WAREHOUSE_CONF, None)
    if w:
        return w.rstrip("/")
    d = ensure_checkpoint_dir(spark)
    if not d:
        raise RuntimeError(
            f"set {WAREHOUSE_CONF} or spark.checkpoint.dir to a folder shared by the cluster"
        )
    return f"{d.rstrip('/')}/nutriprofile"


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the warehouse."""
    return f"{warehouse(spark)}/{job}/run-{uuid.uuid4().hex[:12]}"
