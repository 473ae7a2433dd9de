"""Intermediate results that survive lost executors."""

from __future__ import annotations

from pyspark.sql import DataFrame

from nutriprofile.session import ensure_checkpoint_dir


def checkpointed(df: DataFrame) -> DataFrame:
    """The rows, written to the cluster's checkpoint folder and read from there."""
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint()
