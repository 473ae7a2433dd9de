"""K-means nutrition profiles: MLlib fit, Lloyd refinement and the saved model.

Training uses Spark MLlib's distributed k-means (k-means|| initialisation,
Euclidean distance) on the scaled features. Assignment and costs are then
computed with exact squared distances against the returned centroids
(see ``operators.centroids``), so sizes and costs are exact for the model.
"""

from __future__ import annotations

import json
import math
from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark import StorageLevel
from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from nutriprofile.functions.nutrients import as_column
from nutriprofile.operators import centroids as C
from nutriprofile.operators.scaling import scaled

DEFAULT_K = 5
DEFAULT_SEED = 42
DEFAULT_MAX_ITER = 20
DEFAULT_TOL = 1e-4
#: Partitions that a small input is dealt out to for a fit.
FIT_PARTITIONS = 16
#: Rows that a task may hold in a fit; larger inputs are dealt out to more partitions.
PARTITION_ROWS = 1_000_000


def fit_kmeans(
    df: DataFrame,
    x: Sequence[str | Column],
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
) -> list[list[float]]:
    """Fit k-means on the vectors made of columns ``x``; return the centroids.

    k below 2 is an error. With fewer distinct points than k, MLlib returns
    fewer centroids. The vectors are persisted (memory, spilling to disk) for
    the iterations and released afterwards.
    """
    return fit_kmeans_vectors(vector_frame(df, x), VECTOR, k, seed, max_iter, tol)


VECTOR = "_v"


def vector_frame(df: DataFrame, x: Sequence[str | Column], keep: Sequence[str] = ()) -> DataFrame:
    """``keep`` columns plus an ML vector column ``_v`` of ``x``, spread for iterative reads."""
    vec = array_to_vector(F.array(*[as_column(c).cast("double") for c in x])).alias(VECTOR)
    return spread(df.select(*keep, vec))


def fit_kmeans_vectors(
    vectors: DataFrame,
    column: str = VECTOR,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
) -> list[list[float]]:
    """Fit k-means on an ML vector column; return the centroids.

    MLlib keeps its own copy of the vectors for the iterations. A persisted frame saves
    several fits from computing them again.
    """
    return fit_with_rounds(vectors, column, k, seed, max_iter, tol)[0]


def fit_with_rounds(
    vectors: DataFrame,
    column: str = VECTOR,
    k: int = DEFAULT_K,
    seed: int = DEFAULT_SEED,
    max_iter: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
) -> tuple[list[list[float]], int]:
    """The centroids and the rounds run; with ``max_iter`` 0, the centroids that a fit starts from."""
    if k < 2:
        raise ValueError(f"k must be at least 2, got {k}")
    # The selection isn't persisted itself, so MLlib keeps vectors and doesn't decode cached rows in each round.
    own = vectors.select(F.col(column).alias("_x"))
    model = KMeans(k=k, seed=seed, maxIter=max_iter, tol=tol, featuresCol="_x", predictionCol="_p").fit(own)
    return [[float(v) for v in c] for c in model.clusterCenters()], model.summary.numIter


def spread(df: DataFrame, partitions: int = FIT_PARTITIONS) -> DataFrame:
    """Round-robin the rows over ``partitions``, or a multiple for large inputs, unless there are as many.

    Iterative fits read their input many times; a small table stored as one
    file would otherwise run every iteration in one task, and a few large files would
    make large tasks. Inputs that already have enough partitions are left as they
    are. Round-robin placement is deterministic for a given input layout, and the number
    comes from the rows and not from the session, so the centroids don't depend on its cores.
    """
    partitions *= parts_factor(df, partitions)
    return df.repartition(partitions) if df.rdd.getNumPartitions() < partitions else df


def parts_factor(df: DataFrame, partitions: int) -> int:
    """How many times ``partitions`` it takes to hold at most PARTITION_ROWS rows in each."""
    return max(1, math.ceil(df.count() / (partitions * PARTITION_ROWS)))


@dataclass
class RefineResult:
    centroids: list[list[float]]
    sizes: list[int]
    rounds: int


def refine_centroids(
    df: DataFrame,
    x: Sequence[str | Column],
    start: Sequence[Sequence[float]],
    max_rounds: int = DEFAULT_MAX_ITER,
    tol: float = DEFAULT_TOL,
) -> RefineResult:
    """Lloyd rounds from given starting centroids.

    A round assigns every row to its nearest centroid (lower index on ties) and
    moves each centroid with rows to their mean; an empty centroid stays. The
    loop stops after the first round in which no centroid moves more than
    ``tol`` (Euclidean), or after ``max_rounds``. Each round is one distributed
    grouped aggregate; only k means come back to the driver.
    """
    cents = C.check_centroids(start)
    dim = len(cents[0])
    points = spread(df.select(*[as_column(c).cast("double").alias(f"x{i}") for i, c in enumerate(x)]))
    points = points.persist(StorageLevel.MEMORY_AND_DISK)
    xs = [F.col(f"x{i}") for i in range(dim)]
    sizes = [0] * len(cents)
    rounds = 0
    try:
        while rounds < max_rounds:
            rounds += 1
            pred, _ = C.nearest(xs, cents)
            rows = (
                points.select(pred.alias("c"), *xs)
                .groupBy("c")
                .agg(F.count(F.lit(1)).alias("n"), *[F.avg(f"x{i}").alias(f"m{i}") for i in range(dim)])
                .collect()
            )
            moved = 0.0
            new = [list(c) for c in cents]
            sizes = [0] * len(cents)
            for r in rows:
                j = r["c"]
                sizes[j] = int(r["n"])
                m = [float(r[f"m{i}"]) for i in range(dim)]
                shift = sum((a - b) ** 2 for a, b in zip(m, cents[j])) ** 0.5
                moved = max(moved, shift)
                new[j] = m
            cents = new
            if moved <= tol:
                break
    finally:
        points.unpersist()
    return RefineResult(cents, sizes, rounds)


MODEL_SCHEMA = T.StructType(
    [
        T.StructField("features", T.ArrayType(T.StringType())),
        T.StructField("deviations", T.ArrayType(T.DoubleType())),
        T.StructField("centroids", T.ArrayType(T.ArrayType(T.DoubleType()))),
        T.StructField("params", T.StringType()),
    ]
)


@dataclass
class ProfileModel:
    """A fitted scaler and k-means centroids, saved and applied together.

    ``deviations`` are the per-feature sample deviations the scaler divides
    by; ``centroids`` live in the scaled space.
    """

    features: list[str]
    deviations: list[float]
    centroids: list[list[float]]
    params: dict = field(default_factory=dict)

    def scaled_columns(self, cols: Sequence[str | Column] | None = None) -> list[Column]:
        names = cols if cols is not None else self.features
        return [scaled(c, d) for c, d in zip(names, self.deviations)]

    def predict(self, cols: Sequence[str | Column] | None = None) -> tuple[Column, Column]:
        """(prediction, squared distance) of the scaled columns to the nearest centroid."""
        return C.nearest(self.scaled_columns(cols), self.centroids)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as one Parquet row; fails if ``path`` exists."""
        row = (self.features, self.deviations, self.centroids, json.dumps(self.params, sort_keys=True))
        spark.createDataFrame([row], MODEL_SCHEMA).coalesce(1).write.mode("errorifexists").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ProfileModel":
        rows = spark.read.schema(MODEL_SCHEMA).parquet(path).collect()
        if len(rows) != 1:
            raise ValueError(f"{path} does not hold exactly one model")
        r = rows[0]
        return cls(list(r["features"]), list(r["deviations"]), [list(c) for c in r["centroids"]],
                   json.loads(r["params"] or "{}"))
