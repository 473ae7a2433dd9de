"""Nearest-centroid assignment with exact squared Euclidean distances.

The centroids are model-sized state (k small vectors) and enter the plan as
literals, so assignment is a narrow projection: no join, no shuffle, no
Python. Up to ``UNROLLED`` centroids have a distance expression each, which
Spark compiles; more are one array literal that a lambda runs over. Both do
the same arithmetic in the same order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriprofile.functions.nutrients import as_column

UNROLLED = 64


def check_centroids(centroids: Sequence[Sequence[float]]) -> list[list[float]]:
    cs = [[float(v) for v in c] for c in centroids]
    if not cs:
        raise ValueError("at least one centroid is needed")
    dims = {len(c) for c in cs}
    if len(dims) != 1:
        raise ValueError("centroids differ in dimension")
    return cs


def vectors_literal(vectors: Sequence[Sequence[float]]) -> Column:
    """An array of vectors as one constant, whatever their number."""
    rows = F.split(F.lit(";".join(",".join(map(repr, v)) for v in vectors)), ";")
    return F.transform(rows, lambda r: F.split(r, ",").cast("array<double>"))


def squared_distance(x: Sequence[Column], c: Sequence[float | Column]) -> Column:
    terms = [(xi - F.lit(ci)) * (xi - F.lit(ci)) for xi, ci in zip(x, c)]
    out = terms[0]
    for t in terms[1:]:
        out = out + t
    return out


def distances(x: Sequence[str | Column], centroids: Sequence[Sequence[float]]) -> Column:
    """ARRAY<DOUBLE> of squared distances from x to each centroid."""
    cs = check_centroids(centroids)
    xs = [as_column(v).cast("double") for v in x]
    if len(xs) != len(cs[0]):
        raise ValueError("point and centroid dimensions differ")
    if len(cs) <= UNROLLED:
        return F.array(*[squared_distance(xs, c) for c in cs])
    return F.transform(vectors_literal(cs), lambda c: squared_distance(xs, [c[i] for i in range(len(xs))]))


def nearest(x: Sequence[str | Column], centroids: Sequence[Sequence[float]]) -> tuple[Column, Column]:
    """(prediction, distance): index of the nearest centroid, lower on ties, and its squared distance."""
    d = distances(x, centroids)
    best = F.array_min(d)
    prediction = (F.array_position(d, best) - 1).cast("int")
    return prediction, best


def assign(
    df: DataFrame,
    x: Sequence[str | Column],
    centroids: Sequence[Sequence[float]],
    prediction_col: str = "prediction",
    distance_col: str | None = "distance",
) -> DataFrame:
    pred, dist = nearest(x, centroids)
    out = df.withColumn(prediction_col, pred)
    if distance_col:
        out = out.withColumn(distance_col, dist)
    return out


def cluster_sizes_and_costs(
    df: DataFrame,
    x: Sequence[str | Column],
    centroids: Sequence[Sequence[float]],
) -> DataFrame:
    """(cluster, size, cost) for every centroid index, empty clusters included.

    The per-cluster sums are a grouped aggregate with map-side partial
    aggregation, so a cluster holding most rows does not skew one task.
    """
    cs = check_centroids(centroids)
    spark = df.sparkSession
    pred, dist = nearest(x, cs)
    stats = df.select(pred.alias("cluster"), dist.alias("d")).groupBy("cluster").agg(
        F.count(F.lit(1)).alias("size"), F.sum("d").alias("cost")
    )
    ids = spark.range(len(cs)).select(F.col("id").cast("int").alias("cluster"))
    return (
        ids.join(F.broadcast(stats), "cluster", "left")
        .select(
            "cluster",
            F.coalesce("size", F.lit(0)).cast("long").alias("size"),
            F.coalesce("cost", F.lit(0.0)).alias("cost"),
        )
    )
