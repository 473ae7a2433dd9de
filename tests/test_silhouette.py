import numpy as np
import pytest
from pyspark.ml.evaluation import ClusteringEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F

from nutriprofile.operators.silhouette import mean_silhouette, with_silhouette


def brute(pts, lab):
    n = len(pts)
    d = ((pts[:, None, :] - pts[None, :, :]) ** 2).sum(-1)
    out = []
    for i in range(n):
        own = lab == lab[i]
        if own.sum() == 1:
            out.append(0.0)
            continue
        a = d[i, own].sum() / (own.sum() - 1)
        bs = [d[i, lab == c].mean() for c in set(lab) if c != lab[i]]
        if not bs:
            out.append(0.0)
            continue
        b = min(bs)
        out.append(0.0 if a == b else (b - a) / max(a, b))
    return np.array(out)


@pytest.mark.parametrize(
    "points,labels,want",
    [
        ([0, 2, 10, 12], [0, 0, 1, 1], ((1 - 4 / 122) + (1 - 4 / 82)) / 2),
        ([0, 2, 10], [0, 0, 1], ((1 - 4 / 100) + (1 - 4 / 64) + 0) / 3),
        ([1, 1, 1, 1], [0, 0, 1, 1], 0.0),
    ],
)
def test_hand_computed(spark, points, labels, want):
    df = spark.createDataFrame(list(zip(map(float, points), labels)), "x double, label int")
    got, rows, clusters = mean_silhouette(df, "label", ["x"])
    assert got == pytest.approx(want)
    assert rows == len(points) and clusters == 2


def test_single_cluster_is_undefined(spark):
    df = spark.createDataFrame([(0.0, 0), (2.0, 0)], "x double, label int")
    assert mean_silhouette(df, "label", ["x"])[0] is None
    scored, _ = with_silhouette(df, "label", ["x"])
    assert [r.silhouette for r in scored.collect()] == [0.0, 0.0]
    assert all(r.b is None for r in scored.collect())


def test_matches_brute_force_and_mllib(spark):
    rng = np.random.default_rng(11)
    pts = np.concatenate([rng.normal(loc=m, scale=s, size=(n, 3)) for m, s, n in ((0, 1, 40), (4, 2, 30), (9, 0.5, 20))])
    pts = np.concatenate([pts, [[50.0, 50.0, 50.0]]])  # a singleton cluster
    lab = np.array([0] * 40 + [1] * 30 + [2] * 20 + [3])
    rows = [tuple(map(float, p)) + (int(l),) for p, l in zip(pts, lab)]
    df = spark.createDataFrame(rows, "a double, b double, c double, label int")
    scored, _ = with_silhouette(df, "label", ["a", "b", "c"])
    got = np.array([r.silhouette for r in scored.collect()])
    assert np.allclose(got, brute(pts, lab), atol=1e-9)
    vec = df.withColumn("features", array_to_vector(F.array("a", "b", "c"))).withColumn("prediction", F.col("label").cast("double"))
    mllib = ClusteringEvaluator(distanceMeasure="squaredEuclidean").evaluate(vec)
    assert mean_silhouette(df, "label", ["a", "b", "c"])[0] == pytest.approx(mllib, abs=1e-9)
