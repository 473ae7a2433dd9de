"""Reports over the keyed predictions table as earlier runs stored it.

Stored features are vector text; they are decoded with built-in expressions
(``functions.vector_text``), never with Python.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutriprofile.functions.nutrients import any_infinite
from nutriprofile.functions.staging import computed_once
from nutriprofile.functions.text import distinct_items, first_item
from nutriprofile.functions.vector_text import parse_vector_text, vector_text
from nutriprofile.operators import centroids as C
from nutriprofile.operators import preparation as P
from nutriprofile.operators.item_sets import frequent_sets
from nutriprofile.operators.scaling import fit_deviations, scaled
from nutriprofile.operators.silhouette import mean_silhouette, with_silhouette
from nutriprofile.operators.versions import current_versions
from nutriprofile.plans.saved_model import SAVED_CENTROIDS
from nutriprofile.schema import FEATURES, PREDICTIONS_SCHEMA
from nutriprofile.sources.keyed_table import conformed
from nutriprofile.sources.tables import read_table

RAW = [f"x{i}" for i in range(len(FEATURES))]


def read_stored_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole stored predictions table cast to its declared schema."""
    return conformed(read_table(spark, data_dir, "stored_predictions"), PREDICTIONS_SCHEMA)


def decode_feature_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored row's vector text decoded to four numbers, with a validity flag."""
    df = read_table(spark, data_dir, "stored_predictions", ["id", "features"])
    vec = parse_vector_text("features")
    return df.select("id", vec.alias("features")).withColumn("valid", F.col("features").isNotNull())


def stored_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored rows with decodable features and a label: id, prediction, timestamp, x0..x3."""
    df = read_table(spark, data_dir, "stored_predictions", ["id", "features", "prediction", "timestamp"])
    vec = parse_vector_text("features")
    decoded = computed_once(df.select("id", "prediction", "timestamp", vec.alias("v")), ["v"])
    pts = decoded.where(F.col("v").isNotNull() & F.col("prediction").isNotNull())
    return pts.select("id", "prediction", "timestamp", *[F.col("v")[i].alias(x) for i, x in enumerate(RAW)])


def _scaled_points(points: DataFrame) -> tuple[DataFrame, list[str]]:
    devs = fit_deviations(points, RAW)
    names = [f"z{i}" for i in range(len(RAW))]
    return points.withColumns({z: scaled(x, d) for z, x, d in zip(names, RAW, devs)}), names


def stored_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean silhouette of the stored assignment on raw and on scaled features."""
    points = stored_points(spark, data_dir).persist(StorageLevel.MEMORY_AND_DISK)
    raw, rows, clusters = mean_silhouette(points, "prediction", RAW)
    if rows > 0:
        sp, zs = _scaled_points(points)
        sc, _, _ = mean_silhouette(sp, "prediction", zs)
    else:
        sc = None
    points.unpersist()
    return spark.createDataFrame(
        [(rows, clusters, raw, sc)], "rows bigint, clusters int, silhouette_raw double, silhouette_scaled double"
    )


def row_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each stored point's a, b and silhouette on raw features."""
    scored, _ = with_silhouette(stored_points(spark, data_dir), "prediction", RAW)
    return scored.select("id", "prediction", "a", "b", "silhouette")


def cluster_silhouettes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored label: size, mean silhouette (null with a single label) and singletons."""
    scored, stats = with_silhouette(stored_points(spark, data_dir), "prediction", RAW)
    single = len(stats) < 2
    return scored.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("size"),
        (F.lit(None).cast("double") if single else F.avg("silhouette")).alias("mean_silhouette"),
        F.count_if(F.col("a").isNull()).alias("singletons"),
    )


def stored_cluster_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per stored label: products, mean raw nutrients and the last write time."""
    pts = stored_points(spark, data_dir)
    return pts.groupBy("prediction").agg(
        F.count(F.lit(1)).alias("products"),
        F.avg("x0").alias("avg_energy_kcal"),
        F.avg("x1").alias("avg_fat"),
        F.avg("x2").alias("avg_proteins"),
        F.avg("x3").alias("avg_carbohydrates"),
        F.max("timestamp").alias("last_written"),
    )


def _current_with_stored(spark: SparkSession, data_dir: str, columns: list[str]) -> DataFrame:
    cur = current_versions(read_table(spark, data_dir, "products"), kept=["id", *columns])
    stored = read_table(spark, data_dir, "stored_predictions", ["id", "prediction"])
    return cur.select("id", *columns).join(stored, "id", "inner")


def brand_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of each brand's current products over the stored clusters.

    The share divides by a window over the brand's (brand, prediction) counts,
    at most one row per cluster per brand, so a dominant brand stays cheap.
    """
    joined = _current_with_stored(spark, data_dir, ["brands"]).withColumn("brand", first_item("brands"))
    counts = joined.groupBy("brand", "prediction").agg(F.count(F.lit(1)).alias("products"))
    w = Window.partitionBy("brand")
    return counts.withColumn("share", F.col("products") / F.sum("products").over(w))


def category_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of the products carrying each category tag over the stored clusters."""
    joined = _current_with_stored(spark, data_dir, ["categories"])
    tags = joined.select("id", "prediction", F.explode(distinct_items("categories")).alias("tag"))
    counts = tags.groupBy("tag", "prediction").agg(F.count(F.lit(1)).alias("products"))
    w = Window.partitionBy("tag")
    return counts.withColumn("share", F.col("products") / F.sum("products").over(w))


def current_feature_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current version per id with its zero-filled features and their vector text."""
    cur = current_versions(read_table(spark, data_dir, "products"))
    filled = P.with_filled_features(cur.select("id", *FEATURES))
    return filled.withColumn("text", vector_text(FEATURES)).withColumn("infinite", any_infinite(list(FEATURES)))


def changed_since_last_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids that are new, changed or gone since the predictions were stored."""
    cur = current_feature_text(spark, data_dir).select("id", F.col("text").alias("cur"))
    stored = read_table(spark, data_dir, "stored_predictions", ["id", "features"]).withColumnRenamed("features", "old")
    cur_f = cur.withColumn("c_flag", F.lit(True))
    old_f = stored.withColumn("s_flag", F.lit(True))
    both = cur_f.join(old_f, "id", "full_outer")
    status = (
        F.when(F.col("s_flag").isNull(), F.lit("new"))
        .when(F.col("c_flag").isNull(), F.lit("gone"))
        .when(~F.col("cur").eqNullSafe(F.col("old")), F.lit("changed"))
    )
    return both.select("id", status.alias("status")).where(F.col("status").isNotNull())


def reassignment_matrix(spark: SparkSession, data_dir: str, centroids=SAVED_CENTROIDS) -> DataFrame:
    """Stored label against a rescoring of current products with given centroids."""
    cur = current_feature_text(spark, data_dir).where(~F.col("infinite"))
    devs = fit_deviations(cur, list(FEATURES))
    pred, _ = C.nearest([scaled(c, d) for c, d in zip(FEATURES, devs)], centroids)
    scored = cur.select("id", pred.alias("new_prediction"))
    stored = read_table(spark, data_dir, "stored_predictions", ["id", "prediction"])
    joined = scored.join(stored, "id", "inner")
    return joined.groupBy(F.col("prediction").alias("old_prediction"), "new_prediction").agg(
        F.count(F.lit(1)).alias("products")
    )


def nutriscore_cluster_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the stored nutrition clusters line up with the exported Nutri-Score grade.

    Current products joined to stored predictions; per (grade, prediction):
    products and the share of the grade's joined products.
    """
    joined = _current_with_stored(spark, data_dir, ["nutriscore_grade"])
    counts = joined.groupBy("nutriscore_grade", "prediction").agg(F.count(F.lit(1)).alias("products"))
    w = Window.partitionBy("nutriscore_grade")
    return counts.withColumn("share", F.col("products") / F.sum("products").over(w))


def _named_items(name: str, column: str) -> Column:
    return F.transform(distinct_items(column), lambda item: F.concat(F.lit(name), item))


def typical_profile_traits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which combinations of categories and countries are typical of each stored profile?

    Listed are those of at least ten products and a twentieth of the profile's products.
    """
    joined = _current_with_stored(spark, data_dir, ["categories", "countries"]).where("prediction is not null")
    traits = F.concat(_named_items("category=", "categories"), _named_items("country=", "countries"))
    found = frequent_sets(joined.select("prediction", traits.alias("traits")), "prediction", "traits", least_rows=10, least_share=0.05)
    return found.withColumnRenamed("rows", "products")
