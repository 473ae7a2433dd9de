"""How far the nutrient values of each delivered file are from those delivered before.

A file is read once. What stays of it is a summary for each feature: a thousand quantiles,
however long the file is. Summaries of earlier files are merged to compare with the next. Files
are merged in blocks, so that no task holds the summaries of all deliveries.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutriprofile.operators.joins import join_small
from nutriprofile.plans.exports import MAX_BROADCAST_FILES, read_if_written
from nutriprofile.schema import FEATURES
from nutriprofile.session import checkpointed, new_run_dir
from nutriprofile.sources import export_feed as X
from nutriprofile.sources.tables import read_table

SUMMARY_SCHEMA = "file_id bigint, feature string, records bigint, quantiles array<double>"
#: Quantiles kept of a file, each standing for an equal part of its values.
STEPS = 1000
#: Ranks of the quantiles kept of many files together.
MERGED_RANKS = (np.arange(4000) + 0.5) / 4000
#: Successive files that are compared in one task.
BLOCK_FILES = 30

_DRIFT_SCHEMA = "file_id bigint, feature string, records bigint, median double, earlier_median double, drift double"


def summarise(records: DataFrame) -> DataFrame:
    """Quantiles of the finite values of each feature in each file of ``records``."""
    parts = ", ".join(f"'{c}', {c}" for c in FEATURES)
    values = records.selectExpr("file_id", f"stack({len(FEATURES)}, {parts}) AS (feature, value)")
    finite = values.where(F.col("value").isNotNull() & ~F.isnan("value") & (F.abs("value") != float("inf")))
    ranks = [i / STEPS for i in range(1, STEPS + 1)]
    return finite.groupBy("file_id", "feature").agg(
        F.count("*").alias("records"), F.percentile_approx("value", ranks, 10 * STEPS).alias("quantiles"))


def summarise_new_files(spark: SparkSession, data_dir: str, path: str) -> DataFrame:
    """All summaries at ``path`` after adding those of files whose lines have arrived since.

    Summaries and the list of summarised files are one table, so a run that stops half-way
    leaves nothing behind: a file without values has a row without a feature.
    """
    known = read_if_written(spark, path, SUMMARY_SCHEMA)
    present = read_table(spark, data_dir, "feed_lines", ["file_id"]).distinct()
    new = checkpointed(present.join(known.select("file_id"), "file_id", "left_anti"))
    if not new.isEmpty():
        records = X.accepted(join_small(X.parse_feed(spark, data_dir), new, "file_id", MAX_BROADCAST_FILES, "left_semi"))
        rows = summarise(records).unionByName(new.select("file_id"), allowMissingColumns=True)
        rows.write.mode("append").parquet(path)
    return read_if_written(spark, path, SUMMARY_SCHEMA).where("feature is not null")


class _Values:
    """Weighted values in order, to which further quantiles are added."""

    def __init__(self) -> None:
        self.values, self.weights = np.empty(0), np.empty(0)

    def add(self, quantiles: np.ndarray, weights: np.ndarray | float) -> None:
        values = np.concatenate([self.values, quantiles])
        weights = np.concatenate([self.weights, np.broadcast_to(weights, len(quantiles))])
        order = np.argsort(values, kind="stable")
        self.values, self.weights = values[order], weights[order]

    def quantiles(self, ranks: np.ndarray) -> np.ndarray:
        upto = np.cumsum(self.weights)
        # A little less than the rank, so that rounded sums don't lead to the next value.
        return self.values[np.searchsorted(upto, ranks * upto[-1] * (1 - 1e-9))]

    def drift(self, quantiles: np.ndarray) -> float:
        """The greatest difference of the two shares up to any value.

        Between two quantiles of the file its own share stays the same, so the difference is
        greatest at a quantile or just below one.
        """
        upto = np.concatenate([[0.0], np.cumsum(self.weights)])
        return float(max(
            np.abs(upto[np.searchsorted(self.values, quantiles, side)] / upto[-1] - np.searchsorted(quantiles, quantiles, side) / len(quantiles)).max()
            for side in ("left", "right")))


def _merged_block(files: pd.DataFrame) -> pd.DataFrame:
    """One summary of a block's files."""
    values = _Values()
    values.add(np.concatenate(list(files["quantiles"])), np.repeat(files["records"].to_numpy(), STEPS) / STEPS)
    row = (files["feature"].iloc[0], files["block"].iloc[0], files["records"].sum(), values.quantiles(MERGED_RANKS))
    return pd.DataFrame([row], columns=["feature", "block", "records", "quantiles"])


def _before_blocks(blocks: pd.DataFrame) -> pd.DataFrame:
    """For each block of a feature but the first, one summary of all blocks before it."""
    values, records, rows = _Values(), 0, []
    for b in blocks.sort_values("block").itertuples():
        if records:
            rows.append((b.feature, b.block, records, values.quantiles(MERGED_RANKS)))
        values.add(b.quantiles, b.records / len(b.quantiles))
        records += b.records
    return pd.DataFrame(rows, columns=["feature", "block", "records", "quantiles"])


def _compared(files: pd.DataFrame, before: pd.DataFrame) -> pd.DataFrame:
    """Compare each file of a block with the files before the block and those before it in the block."""
    earlier, rows = _Values(), []
    for b in before.itertuples():
        earlier.add(b.quantiles, b.records / len(b.quantiles))
    half = np.array([0.5])
    for f in files.sort_values("number").itertuples():
        known = (earlier.quantiles(half)[0], earlier.drift(f.quantiles)) if len(earlier.values) else (None, None)
        rows.append((f.file_id, f.feature, f.records, f.quantiles[STEPS // 2 - 1], *known))
        earlier.add(f.quantiles, f.records / STEPS)
    return pd.DataFrame(rows, columns=["file_id", "feature", "records", "median", "earlier_median", "drift"])


def drift_between(summaries: DataFrame, files: DataFrame) -> DataFrame:
    """Compare each file's summaries with the merged ones of all files delivered before it.

    ``drift`` is the greatest difference between the two shares of values up to any x.
    """
    order = Window.partitionBy("feature").orderBy("delivered_at", "file_id")
    places = summaries.select("file_id", "feature").join(files.select("file_id", "delivered_at"), "file_id").select(
        "file_id", "feature", F.row_number().over(order).alias("number"))
    numbered = summaries.join(places, ["file_id", "feature"]).withColumn("block", F.floor(F.col("number") / BLOCK_FILES))
    merged = "feature string, block bigint, records bigint, quantiles array<double>"
    blocks = numbered.groupBy("feature", "block").applyInPandas(_merged_block, merged)
    before = blocks.groupBy("feature").applyInPandas(_before_blocks, merged)
    return numbered.groupBy("feature", "block").cogroup(before.groupBy("feature", "block")).applyInPandas(_compared, _DRIFT_SCHEMA)


def nutrient_drift_per_delivery(spark: SparkSession, data_dir: str) -> DataFrame:
    """How far have the nutrient values of each delivered file drifted from all earlier deliveries?"""
    summaries = summarise_new_files(spark, data_dir, f"{new_run_dir(spark, 'nutrient_drift_per_delivery')}/summaries")
    return drift_between(summaries, read_table(spark, data_dir, "export_files"))
