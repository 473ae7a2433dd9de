"""Sets of items that are frequent within the groups of a table, and how typical they are of a group."""

from __future__ import annotations

import math

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def frequent_sets(rows: DataFrame, group: str, items: str, least_rows: int, least_share: float) -> DataFrame:
    """Rows (group, items, rows, share, lift) for sets that enough of a group's rows hold whole.

    ``items`` is an array of distinct strings, and ``group`` has few values, such as the labels of a model:
    patterns are grown for one after the other. ``share`` is the part of the group's rows
    with the set; ``lift`` is that share divided by the one among all rows.
    """
    rows = rows.select(F.col(group).alias("group"), F.col(items).alias("items")).persist()
    sizes = {r["group"]: r["count"] for r in rows.groupBy("group").count().orderBy("group").collect()}
    found = rows.sparkSession.createDataFrame([], f"group {rows.schema['group'].dataType.simpleString()}, items array<string>, rows bigint, share double")
    parts = []
    for label, size in sizes.items():
        least = max(least_rows, math.ceil(least_share * size - 1e-9))
        if least <= size:
            # Patterns are grown in several passes, for which FPGrowth would otherwise keep a copy row by row.
            parts.append(rows.where(F.col("group") == label).persist())
            # Half a row less, so that rounding of the share can't lose a set.
            sets = FPGrowth(itemsCol="items", minSupport=(least - 0.5) / size).fit(parts[-1]).freqItemsets
            found = found.unionByName(sets.select(
                F.lit(label).cast(found.schema["group"].dataType).alias("group"), F.array_sort("items").alias("items"),
                F.col("freq").alias("rows"), (F.col("freq") / size).alias("share")))
    found = found.persist()
    found.count()  # Its size is known from now on, so that rows needn't be shuffled to meet a few sets.
    for part in parts:
        part.unpersist()
    return found.join(_holders(rows, found), "items").select(
        F.col("group").alias(group), F.col("items").alias(items), "rows", "share", (F.col("share") / (F.col("holders") / sum(sizes.values()))).alias("lift"))


def _holders(rows: DataFrame, found: DataFrame) -> DataFrame:
    """(items, holders): how many rows hold each set. Rows meet a set only at its rarest item."""
    # Each item of a frequent set is a frequent set as well.
    alone = F.when(F.size("set") == 1, F.col("rows"))
    rarest = found.select(F.col("items").alias("set"), "rows", F.explode("items").alias("item")).withColumn(
        "n", F.sum(alone).over(Window.partitionBy("item"))).groupBy("set").agg(F.min(F.struct("n", "item"))["item"].alias("item"))
    return rows.select("items", F.explode("items").alias("item")).join(rarest, "item").where(
        (F.size("set") == 1) | (F.size(F.array_except("set", "items")) == 0)).groupBy(F.col("set").alias("items")).agg(F.count("*").alias("holders"))
