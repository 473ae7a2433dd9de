import numpy as np
import pytest

from nutriprofile.operators import centroids as C
from nutriprofile.operators.kmeans import ProfileModel, fit_kmeans, refine_centroids


def test_ties_go_to_lower_index(spark):
    df = spark.createDataFrame([(1.0,), (0.0,), (2.0,)], "x double")
    pred, dist = C.nearest(["x"], [[0.0], [2.0]])
    got = df.select(pred.alias("p"), dist.alias("d")).collect()
    assert [(r.p, r.d) for r in got] == [(0, 1.0), (0, 0.0), (1, 0.0)]


def test_matches_numpy_and_costs(spark):
    rng = np.random.default_rng(3)
    pts = rng.normal(size=(300, 4)) * [3, 1, 2, 5]
    cents = rng.normal(size=(5, 4)) * 3
    cents[4] = [1e6, 1e6, 1e6, 1e6]  # far away: stays empty
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "a double, b double, c double, d double")
    d2 = ((pts[:, None, :] - cents[None, :, :]) ** 2).sum(-1)
    want = d2.argmin(1)
    pred, dist = C.nearest(["a", "b", "c", "d"], cents.tolist())
    got = df.select(pred.alias("p"), dist.alias("d")).collect()
    assert [r.p for r in got] == list(want)
    assert [r.d for r in got] == pytest.approx(list(d2.min(1)))
    costs = {r.cluster: (r.size, r.cost) for r in C.cluster_sizes_and_costs(df, ["a", "b", "c", "d"], cents.tolist()).collect()}
    assert set(costs) == {0, 1, 2, 3, 4}
    assert costs[4] == (0, 0.0)
    for j in range(4):
        assert costs[j][0] == int((want == j).sum())
        assert costs[j][1] == pytest.approx(float(d2.min(1)[want == j].sum()))


def numpy_lloyd(pts, start, rounds=20, tol=1e-4):
    c = np.array(start, dtype=float)
    for r in range(1, rounds + 1):
        lab = ((pts[:, None, :] - c[None]) ** 2).sum(-1).argmin(1)
        new = c.copy()
        for j in range(len(c)):
            if (lab == j).any():
                new[j] = pts[lab == j].mean(0)
        moved = np.sqrt(((new - c) ** 2).sum(1)).max()
        c = new
        if moved <= tol:
            break
    return c, np.bincount(lab, minlength=len(c)), r


def test_refine_matches_lloyd(spark):
    rng = np.random.default_rng(7)
    pts = np.concatenate([rng.normal(loc=m, size=(50, 2)) for m in (0, 5, 10)])
    start = [[0.0, 0.0], [1.0, 1.0], [9.0, 9.0], [100.0, 100.0]]
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "x double, y double")
    res = refine_centroids(df, ["x", "y"], start)
    want_c, want_n, want_r = numpy_lloyd(pts, start)
    assert res.rounds == want_r
    assert res.sizes == list(want_n)
    assert np.allclose(res.centroids, want_c)
    assert res.centroids[3] == [100.0, 100.0]


def test_kmeans_rules(spark):
    df = spark.createDataFrame([(0.0,), (0.0,), (2.0,)], "x double")
    assert len(fit_kmeans(df, ["x"], k=5)) == 2
    with pytest.raises(ValueError):
        fit_kmeans(df, ["x"], k=1)


def test_model_save_load(spark, tmp_path):
    m = ProfileModel(["a", "b"], [2.0, 0.0], [[0.0, 0.0], [1.0, 1.0]], {"k": 2})
    m.save(spark, str(tmp_path / "m"))
    back = ProfileModel.load(spark, str(tmp_path / "m"))
    assert back == m
    df = spark.createDataFrame([(2.2, 5.0)], "a double, b double")
    pred, _ = back.predict()
    assert df.select(pred).collect()[0][0] == 1


def test_assignment_matches_mllib_transform(spark):
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.functions import array_to_vector
    from pyspark.sql import functions as F

    rng = np.random.default_rng(5)
    pts = np.concatenate([rng.normal(loc=m, size=(80, 3)) for m in (0, 4, 8, 12)])
    df = spark.createDataFrame([tuple(map(float, p)) for p in pts], "a double, b double, c double")
    vec = df.withColumn("v", array_to_vector(F.array("a", "b", "c")))
    model = KMeans(k=4, seed=42, featuresCol="v").fit(vec)
    cents = [list(map(float, c)) for c in model.clusterCenters()]
    pred, _ = C.nearest(["a", "b", "c"], cents)
    both = model.transform(vec).select(F.col("prediction").alias("mllib"), pred.alias("ours"))
    assert both.where(F.col("mllib") != F.col("ours")).count() == 0
