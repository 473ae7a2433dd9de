"""Fitting, applying and judging k-means nutrition profiles on the product export.

Used rows are products rows with an id and no infinite feature, repeats
included; null and NaN features count as 0; each feature is divided by its
sample deviation over the used rows. The used rows are persisted once per job
(memory, spilling to disk) because the scaler fit, the k-means iterations and
the final assignment all read them.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from concurrent.futures import ThreadPoolExecutor

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutriprofile.operators import centroids as C
from nutriprofile.operators import preparation as P
from nutriprofile.operators.kmeans import (
    DEFAULT_K,
    DEFAULT_SEED,
    ProfileModel,
    fit_kmeans,
    fit_kmeans_vectors,
    fit_with_rounds,
    parts_factor,
    refine_centroids,
    vector_frame,
)
from nutriprofile.operators.scaling import fit_deviations, scaled
from nutriprofile.operators.silhouette import cluster_stats, silhouette_columns
from nutriprofile.plans.saved_model import SAVED_CENTROIDS
from nutriprofile.schema import FEATURES
from nutriprofile.session import new_run_dir
from nutriprofile.sources.tables import read_table

SCALED = [f"z{i}" for i in range(len(FEATURES))]

# Independent fits submitted at once; Spark interleaves their jobs.
CONCURRENT_FITS = 3
# Each fit keeps its own copy of the rows in memory, so large tables are fitted one at a time.
CONCURRENT_ROWS = 30_000_000


def _fits_at_once(rows: DataFrame) -> int:
    return max(1, min(CONCURRENT_FITS, CONCURRENT_ROWS // max(1, rows.count())))


def used_products(spark: SparkSession, data_dir: str, extra: Sequence[str] = ()) -> DataFrame:
    """Used rows with zero-filled features (only the needed columns are read)."""
    cols = ["id", *FEATURES, *[c for c in extra if c not in FEATURES and c != "id"]]
    df = read_table(spark, data_dir, "products", cols)
    return P.with_filled_features(P.usable(df))


def scaled_frame(used: DataFrame, features: Sequence[str] = FEATURES) -> tuple[DataFrame, list[float]]:
    """The used rows with scaled features z0.. added, and the deviations."""
    if len(features) > len(SCALED):
        raise ValueError(f"at most {len(SCALED)} features are supported")
    devs = fit_deviations(used, list(features))
    return used.withColumns({z: scaled(c, d) for z, c, d in zip(SCALED, features, devs)}), devs


def fit_profiles(
    used: DataFrame, k: int = DEFAULT_K, seed: int = DEFAULT_SEED, features: Sequence[str] = FEATURES
) -> tuple[DataFrame, ProfileModel]:
    """Scale, fit k-means; return the scaled rows and the model."""
    scaled_rows, devs = scaled_frame(used, features)
    cents = fit_kmeans(scaled_rows, SCALED[: len(features)], k=k, seed=seed)
    return scaled_rows, ProfileModel(list(features), devs, cents, {"k": k, "seed": seed})


def _centroid_rows(spark: SparkSession, cents: Sequence[Sequence[float]]) -> DataFrame:
    schema = T.StructType(
        [T.StructField("cluster", T.IntegerType()), T.StructField("centroid", T.ArrayType(T.DoubleType()))]
    )
    return spark.createDataFrame([(i, [float(v) for v in c]) for i, c in enumerate(cents)], schema)


def train_clusters(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Fit k-means on the scaled used rows and save scaler and centroids as one model.

    One row per returned centroid: its index, position, exact size and cost.
    """
    used = used_products(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    scaled_rows, model = fit_profiles(used, k, seed)
    model_path = f"{new_run_dir(spark, 'train_clusters')}/model"
    model.save(spark, model_path)
    costs = C.cluster_sizes_and_costs(scaled_rows, SCALED, model.centroids).collect()
    used.unpersist()
    cents = _centroid_rows(spark, model.centroids)
    cost_rows = spark.createDataFrame(
        [(r["cluster"], r["size"], r["cost"]) for r in costs], "cluster int, size bigint, cost double"
    )
    return cents.join(cost_rows, "cluster").select("cluster", "centroid", "size", "cost")


def assign_nearest_centroid(
    spark: SparkSession, data_dir: str, centroids: Sequence[Sequence[float]] = SAVED_CENTROIDS
) -> DataFrame:
    """Every used row's nearest given centroid (in scaled space) and squared distance."""
    scaled_rows, _ = scaled_frame(used_products(spark, data_dir))
    pred, dist = C.nearest(SCALED, centroids)
    return scaled_rows.select("id", pred.alias("prediction"), dist.alias("distance"))


def clustering_cost(
    spark: SparkSession, data_dir: str, centroids: Sequence[Sequence[float]] = SAVED_CENTROIDS
) -> DataFrame:
    """Size and within-cluster squared distance per given centroid, empty ones included."""
    scaled_rows, _ = scaled_frame(used_products(spark, data_dir))
    return C.cluster_sizes_and_costs(scaled_rows, SCALED, centroids)


def refine_given_centroids(
    spark: SparkSession, data_dir: str, start: Sequence[Sequence[float]] = SAVED_CENTROIDS
) -> DataFrame:
    """Lloyd rounds from given centroids until none moves more than 1e-4, at most 20."""
    used = used_products(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    scaled_rows, _ = scaled_frame(used)
    res = refine_centroids(scaled_rows, SCALED, start)
    used.unpersist()
    return spark.createDataFrame(
        [(i, c, res.sizes[i], res.rounds) for i, c in enumerate(res.centroids)],
        "cluster int, centroid array<double>, size bigint, rounds int",
    )


def cluster_outliers(
    spark: SparkSession, data_dir: str, centroids: Sequence[Sequence[float]] = SAVED_CENTROIDS, n: int = 100
) -> DataFrame:
    """The n ids farthest from their nearest given centroid, with the raw filled features.

    Per id the farthest of its rows counts (a grouped max over a struct,
    partially aggregated); the top n is a TakeOrderedAndProject, which keeps n
    rows per partition instead of sorting the table.
    """
    scaled_rows, _ = scaled_frame(used_products(spark, data_dir))
    pred, dist = C.nearest(SCALED, centroids)
    rows = scaled_rows.select(
        "id", dist.alias("distance"), pred.alias("prediction"), F.array(*FEATURES).alias("features")
    )
    per_id = rows.groupBy("id").agg(F.max(F.struct("distance", "prediction", "features")).alias("w"))
    top = per_id.select("id", "w.distance", "w.prediction", "w.features").orderBy(
        F.col("distance").desc(), F.col("id").asc()
    ).limit(n)
    w = Window.orderBy(F.col("distance").desc(), F.col("id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", "prediction", "distance", "features")


def profile_summary(
    rows: DataFrame,
    features: Sequence[str],
    names: Sequence[str],
    size_name: str = "size",
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Fit k-means on the scaled, zero-filled features of ``rows``; size and raw means per cluster.

    ``rows`` is read several times (scaler fit, k-means iterations,
    assignment), so its filled features are persisted for the job. The
    result is computed eagerly and comes back as a small frame of k rows.
    """
    used = P.with_filled_features(rows.select(*features), features).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        scaled_rows, model = fit_profiles(used, k, seed, features)
        pred, _ = C.nearest(SCALED[: len(features)], model.centroids)
        out = (
            scaled_rows.select(pred.alias("prediction"), *features)
            .groupBy("prediction")
            .agg(F.count(F.lit(1)).alias(size_name), *[F.avg(c).alias(n) for c, n in zip(features, names)])
            .collect()
        )
    finally:
        used.unpersist()
    schema = T.StructType(
        [T.StructField("prediction", T.IntegerType()), T.StructField(size_name, T.LongType())]
        + [T.StructField(n, T.DoubleType()) for n in names]
    )
    return rows.sparkSession.createDataFrame([tuple(r) for r in out], schema)


def nutrition_cluster_summary(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Size and mean raw nutrients of each fitted cluster."""
    return profile_summary(
        used_products(spark, data_dir),
        FEATURES,
        ["avg_energy_kcal", "avg_fat", "avg_proteins", "avg_carbohydrates"],
        "products",
        k,
        seed,
    )


def silhouette_of_fit(spark: SparkSession, data_dir: str, k: int = DEFAULT_K, seed: int = DEFAULT_SEED) -> DataFrame:
    """Silhouette of a fresh k-means fit on raw and on scaled features."""
    used = used_products(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    scaled_rows, model = fit_profiles(used, k, seed)
    pred, _ = C.nearest(SCALED, model.centroids)
    labelled = scaled_rows.withColumn("prediction", pred).persist(StorageLevel.MEMORY_AND_DISK)
    raw_stats = cluster_stats(labelled, "prediction", list(FEATURES))
    scaled_stats = cluster_stats(labelled, "prediction", SCALED)
    _, _, s_raw = silhouette_columns("prediction", list(FEATURES), raw_stats)
    _, _, s_scaled = silhouette_columns("prediction", SCALED, scaled_stats)
    raw, sc = labelled.agg(F.avg(s_raw), F.avg(s_scaled)).collect()[0]
    rows = sum(c.n for c in raw_stats)
    if len(raw_stats) < 2:
        raw, sc = None, None
    labelled.unpersist()
    used.unpersist()
    return spark.createDataFrame(
        [(len(model.centroids), rows, raw, sc)],
        "clusters int, rows bigint, silhouette_raw double, silhouette_scaled double",
    )


def choose_cluster_count(
    spark: SparkSession, data_dir: str, ks: Sequence[int] = tuple(range(2, 11)), seed: int = DEFAULT_SEED
) -> DataFrame:
    """Per k: centroids returned, cost and scaled silhouette of a fresh fit."""
    used = used_products(spark, data_dir)
    scaled_rows, _ = scaled_frame(used)
    # one cached copy of the scaled rows and their vectors, shared by every fit
    scaled_rows = vector_frame(scaled_rows, SCALED, keep=SCALED).persist(StorageLevel.MEMORY_AND_DISK)

    def one(k: int) -> tuple:
        cents = fit_kmeans_vectors(scaled_rows, k=k, seed=seed)
        pred, dist = C.nearest(SCALED, cents)
        labelled = scaled_rows.select(*SCALED, pred.alias("prediction"), dist.alias("d"))
        stats = cluster_stats(labelled, "prediction", SCALED)
        _, _, s = silhouette_columns("prediction", SCALED, stats)
        cost, sil = labelled.agg(F.sum("d"), F.avg(s)).collect()[0]
        return (k, len(cents), float(cost or 0.0), sil if len(stats) >= 2 else None)

    try:
        with ThreadPoolExecutor(max_workers=_fits_at_once(scaled_rows)) as pool:
            out = list(pool.map(one, ks))
    finally:
        scaled_rows.unpersist()
    return spark.createDataFrame(out, "k int, clusters int, cost double, silhouette double")


def _match_labels(pairs: dict[tuple[int, int], int], size: int) -> list[int]:
    """For each base label its partner, so that most rows have matching labels."""
    return best_matching([[pairs.get((a, b), 0) for b in range(size)] for a in range(size)])


def best_matching(gains: list[list[int]]) -> list[int]:
    """For each row of a square table its column, so that the sum of the chosen gains is largest.

    Rows join one at a time, each along the path that costs least by the prices
    of rows and columns so far (the Hungarian method, cubic in the size).
    """
    size = len(gains)
    row_price, column_price = [0] * size, [0] * (size + 1)
    row_of = [-1] * (size + 1)  # the last column is where a new row starts
    for new in range(size):
        row_of[size], column = new, size
        slack, before, seen = [float("inf")] * size, [size] * size, [False] * (size + 1)
        while row_of[column] >= 0:
            seen[column] = True
            row = row_of[column]
            for j in range(size):
                if not seen[j] and (cost := -gains[row][j] - row_price[row] - column_price[j]) < slack[j]:
                    slack[j], before[j] = cost, column
            column = min((j for j in range(size) if not seen[j]), key=slack.__getitem__)
            step = slack[column]
            for j in range(size + 1):
                if seen[j]:
                    row_price[row_of[j]] += step
                    column_price[j] -= step
                elif j < size:
                    slack[j] -= step
        while column != size:
            row_of[column] = row_of[before[column]]
            column = before[column]
        row_of[size] = -1
    chosen = [0] * size
    for j in range(size):
        chosen[row_of[j]] = j
    return chosen


def cluster_stability(
    spark: SparkSession,
    data_dir: str,
    k: int = DEFAULT_K,
    seeds: Sequence[int] = (DEFAULT_SEED, 7, 2024),
    layouts: Sequence[int | None] = (None, 3, 16),
) -> DataFrame:
    """Refit the profiles under other seeds and partition layouts and compare with the base fit.

    Per variant: seed, partitions (null = as read), centroids returned, cost,
    the largest distance from a variant centroid to its matched base centroid,
    and agreement = share of rows that stay together under the best one-to-one
    matching of labels. Label agreement comes from one grouped count of
    (base label, variant label) pairs per variant; only k x k counts reach the
    driver. Tables too large for the smallest layout multiply all layouts by the same number.
    """
    used = used_products(spark, data_dir)
    scaled_rows, _ = scaled_frame(used)
    base_rows = vector_frame(scaled_rows, SCALED, keep=SCALED).persist(StorageLevel.MEMORY_AND_DISK)
    base = fit_kmeans_vectors(base_rows, k=k, seed=seeds[0])
    base_pred, _ = C.nearest(SCALED, base)
    factor = parts_factor(base_rows, min((p for p in layouts if p is not None), default=1))
    variants = [(s, None) for s in seeds] + [(seeds[0], p) for p in layouts if p is not None]

    def one(variant: tuple) -> tuple:
        seed, parts = variant
        data = base_rows if parts is None else base_rows.repartition(parts * factor).persist(StorageLevel.MEMORY_AND_DISK)
        cents = fit_kmeans_vectors(data, k=k, seed=seed)
        pred, dist = C.nearest(SCALED, cents)
        counts = (
            base_rows.select(base_pred.alias("a"), pred.alias("b"), dist.alias("d"))
            .groupBy("a", "b")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("d").alias("cost"))
            .collect()
        )
        if parts is not None:
            data.unpersist()
        pairs = {(r["a"], r["b"]): int(r["n"]) for r in counts}
        total = sum(pairs.values())
        cost = float(sum(r["cost"] for r in counts))
        matched = list(enumerate(_match_labels(pairs, max(len(base), len(cents)))))
        shift = max(math.dist(base[a], cents[b]) for a, b in matched if a < len(base) and b < len(cents))
        agreement = sum(pairs.get(m, 0) for m in matched) / total if total else 1.0
        return (seed, parts and parts * factor, len(cents), cost, shift, agreement)

    try:
        with ThreadPoolExecutor(max_workers=_fits_at_once(base_rows)) as pool:
            out = list(pool.map(one, variants))
    finally:
        base_rows.unpersist()
    return spark.createDataFrame(
        out,
        "seed int, partitions int, clusters int, cost double, max_centroid_shift double, agreement double",
    )


def kmeans_initialisation_report(
    spark: SparkSession,
    data_dir: str,
    layouts: Sequence[int] = (4, 8, 16),
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Where fits of the same rows start and end when the rows are divided into other parts.

    The seed draws the first centroids part by part, so another division starts
    from other rows and may end in other clusters. Tables too large for the smallest number of
    parts multiply all numbers by the same one.
    """
    scaled_rows, _ = scaled_frame(used_products(spark, data_dir))
    vectors = vector_frame(scaled_rows, SCALED).persist(StorageLevel.MEMORY_AND_DISK)
    factor = parts_factor(vectors, min(layouts))

    def one(parts: int) -> list[tuple]:
        data = vectors.repartition(parts * factor).persist(StorageLevel.MEMORY_AND_DISK)
        first, _ = fit_with_rounds(data, k=k, seed=seed, max_iter=0)
        last, rounds = fit_with_rounds(data, k=k, seed=seed)
        data.unpersist()
        return [(parts * factor, i, a, b, rounds) for i, (a, b) in enumerate(zip(first, last, strict=True))]

    try:
        with ThreadPoolExecutor(max_workers=_fits_at_once(vectors)) as pool:
            out = [row for rows in pool.map(one, layouts) for row in rows]
    finally:
        vectors.unpersist()
    return spark.createDataFrame(
        out, "parts int, cluster int, initial_centroid array<double>, centroid array<double>, iterations int"
    )
