"""Assignments, silhouettes and percentiles where there are very many clusters or no values."""

import math

import pytest
from pyspark.sql import functions as F

from nutriprofile.operators import centroids, silhouette
from nutriprofile.operators.profiling import approx_quantiles


def test_hundreds_of_centroids_and_labels(spark):
    points = [(float(i), float(i * i % 97)) for i in range(900)]
    cents = [[3.0 * i, float(i * 31 % 97)] for i in range(300)]
    df = spark.createDataFrame(points, "x double, y double")
    got = {(r.x, r.y): (r.prediction, r.distance) for r in centroids.assign(df, ["x", "y"], cents).collect()}
    for p in points:
        distances = [math.dist(p, c) ** 2 for c in cents]
        assert got[p][1] == pytest.approx(min(distances))
        assert distances[got[p][0]] == pytest.approx(min(distances))

    labelled = [(i % 300, *p) for i, p in enumerate(points)]
    members = {}
    for label, *p in labelled:
        members.setdefault(label, []).append(p)
    total = 0.0
    for label, *p in labelled:
        means = {c: sum(math.dist(p, q) ** 2 for q in m) / (len(m) - (c == label)) for c, m in members.items()}
        a, b = means.pop(label), min(means.values())
        total += (b - a) / max(a, b)
    mean, rows, clusters = silhouette.mean_silhouette(spark.createDataFrame(labelled, "c int, x double, y double"), "c", ["x", "y"])
    assert (mean, rows, clusters) == (pytest.approx(total / 900), 900, 300)


def test_percentiles_of_a_column_without_finite_values(spark):
    df = spark.range(5).select(F.col("id").cast("double").alias("x"), F.lit(float("nan")).alias("y"))
    assert [tuple(r) for r in approx_quantiles(df, ["x", "y"], [0.5]).collect()] == [("x", 5, 2.0), ("y", 0, None)]
