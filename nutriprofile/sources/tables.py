"""Reading the input tables of a data folder, one Parquet dataset per table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Read table ``name`` of ``data_dir``; select ``columns`` so the scan prunes."""
    df = spark.read.parquet(table_path(data_dir, name))
    return df.select(*columns) if columns else df
