"""Silhouette of a cluster assignment with squared Euclidean distance.

For a point x in cluster A: a = mean distance to the other members of A,
b = the smallest mean distance to the members of another cluster, and
s = (b - a) / max(a, b), 0 when a = b or x is alone in A.

No pairwise join is needed. For a cluster C with n members, mean m and
per-slot population variance v, the summed squared distance from x to all
members is n * (|x - m|^2 + sum(v)). One grouped aggregate (partially
aggregated map-side, so a hot cluster does not skew a task) yields those
statistics; the per-point scores are then a narrow projection with the
cluster statistics as literals. Centring on cluster means keeps the sums
numerically stable.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriprofile.functions.nutrients import as_column
from nutriprofile.operators.centroids import UNROLLED, vectors_literal


@dataclass
class ClusterStats:
    label: int
    n: int
    mean: list[float]
    spread: float  # sum over slots of the population variance


def cluster_stats(df: DataFrame, label: str, x: Sequence[str | Column]) -> list[ClusterStats]:
    dim = len(x)
    rows = (
        df.select(F.col(label).alias("_label"), *[as_column(c).cast("double").alias(f"_x{i}") for i, c in enumerate(x)])
        .groupBy("_label")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.avg(f"_x{i}").alias(f"m{i}") for i in range(dim)],
            *[F.var_pop(f"_x{i}").alias(f"v{i}") for i in range(dim)],
        )
        .collect()
    )
    return [
        ClusterStats(
            r["_label"],
            int(r["n"]),
            [float(r[f"m{i}"]) for i in range(dim)],
            float(sum(r[f"v{i}"] for i in range(dim))),
        )
        for r in sorted(rows, key=lambda r: r["_label"])
    ]


def _mean_distance(xs: Sequence[Column], c: ClusterStats) -> Column:
    """Mean squared distance from x to the members of c (x not among them)."""
    out = F.lit(c.spread)
    for xi, mi in zip(xs, c.mean):
        out = out + (xi - F.lit(mi)) * (xi - F.lit(mi))
    return out


def silhouette_columns(
    label: str | Column, x: Sequence[str | Column], stats: Sequence[ClusterStats]
) -> tuple[Column, Column, Column]:
    """(a, b, s) for each point; a is null for a singleton, b null with one cluster."""
    lab = as_column(label)
    xs = [as_column(c).cast("double") for c in x]
    if len(stats) > UNROLLED:
        return _scores(*_distances_over_array(lab, xs, stats))
    a = None
    for c in stats:
        d = _mean_distance(xs, c)
        own = (d * F.lit(float(c.n)) / F.lit(float(c.n - 1))) if c.n > 1 else F.lit(None).cast("double")
        a = F.when(lab == F.lit(c.label), own) if a is None else a.when(lab == F.lit(c.label), own)
    a = a if a is not None else F.lit(None).cast("double")
    others = [F.when(lab != F.lit(c.label), _mean_distance(xs, c)) for c in stats]
    if len(others) >= 2:
        b = F.least(*others)
    elif others:
        b = others[0]
    else:
        b = F.lit(None).cast("double")
    return _scores(a, b)


def _distances_over_array(lab: Column, xs: Sequence[Column], stats: Sequence[ClusterStats]) -> tuple[Column, Column]:
    """(a, b) with the statistics in one array literal: label, n, spread, then the mean."""
    clusters = vectors_literal([[float(c.label), float(c.n), c.spread, *c.mean] for c in stats])

    def distance(c: Column) -> Column:
        out = c[2]
        for i, xi in enumerate(xs):
            out = out + (xi - c[i + 3]) * (xi - c[i + 3])
        return out

    own = F.filter(clusters, lambda c: c[0] == lab)
    a = F.get(F.transform(own, lambda c: F.when(c[1] > 1, distance(c) * c[1] / (c[1] - 1))), F.lit(0))
    b = F.array_min(F.transform(F.filter(clusters, lambda c: c[0] != lab), distance))
    return a, b


def _scores(a: Column, b: Column) -> tuple[Column, Column, Column]:
    s = (
        F.when(a.isNull() | b.isNull(), F.lit(0.0))
        .when(a == b, F.lit(0.0))
        .otherwise((b - a) / F.greatest(a, b))
    )
    return a, b, s


def with_silhouette(df: DataFrame, label: str, x: Sequence[str | Column]) -> tuple[DataFrame, list[ClusterStats]]:
    """The rows with a, b and silhouette columns added, and the cluster statistics."""
    stats = cluster_stats(df, label, x)
    a, b, s = silhouette_columns(label, x, stats)
    return df.withColumns({"a": a, "b": b, "silhouette": s}), stats


def mean_silhouette(df: DataFrame, label: str, x: Sequence[str | Column]) -> tuple[float | None, int, int]:
    """(mean silhouette or None with fewer than two clusters, rows, clusters)."""
    scored, stats = with_silhouette(df, label, x)
    rows = sum(c.n for c in stats)
    if len(stats) < 2:
        return None, rows, len(stats)
    r = scored.agg(F.avg("silhouette").alias("s")).collect()[0]
    return (float(r["s"]) if r["s"] is not None else None), rows, len(stats)
