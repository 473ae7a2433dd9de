"""Fits deal their rows out to partitions of bounded size."""

from nutriprofile.operators import kmeans
from nutriprofile.plans import clustering
from tests.conftest import data_root


def test_partitions_follow_the_rows(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "PARTITION_ROWS", 50)
    rows = spark.range(0, 2000, 1, 2)
    parts = kmeans.spread(rows).rdd.glom().map(len).collect()
    assert sum(parts) == 2000 and max(parts) <= 55
    assert kmeans.spread(rows.limit(100)).rdd.getNumPartitions() == kmeans.FIT_PARTITIONS


def test_layouts_keep_their_proportions(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "PARTITION_ROWS", 200)
    report = clustering.cluster_stability(spark, f"{data_root()}/sf0.001", seeds=(42,), layouts=(None, 3, 6)).collect()
    assert [r.partitions for r in report] == [None, 9, 18]


def test_large_tables_are_fitted_one_at_a_time(spark, monkeypatch):
    monkeypatch.setattr(clustering, "CONCURRENT_ROWS", 100)
    assert [clustering._fits_at_once(spark.range(n)) for n in (0, 10, 40, 500)] == [3, 3, 2, 1]
