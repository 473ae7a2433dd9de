"""Preparation and quality reports over the product export.

These follow the project's preparation chain: zero fill of numeric columns,
the four-nutrient vector, and scaling by sample deviation without centring.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nutriprofile.functions.nutrients import fill_numeric, filled_vector, is_missing
from nutriprofile.functions.text import first_item
from nutriprofile.functions.vector_text import vector_text
from nutriprofile.operators import preparation as P
from nutriprofile.operators.profiling import ENERGY_LIMIT_KCAL, GRAM_LIMIT, approx_quantiles, validation_counts
from nutriprofile.operators.scaling import fit_deviations, scaled_vector
from nutriprofile.operators.versions import current_versions, repeated_ids
from nutriprofile.schema import FEATURES, NUTRIENTS
from nutriprofile.session import new_run_dir
from nutriprofile.sources.tables import read_table


def products(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "products")


def fill_missing_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every products row with null and NaN replaced by 0 in each numeric column."""
    return fill_numeric(products(spark, data_dir))


def drop_incomplete_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, unfilled, whose four features are all present and not NaN."""
    df = products(spark, data_dir)
    cond = F.lit(True)
    for c in FEATURES:
        cond = cond & ~is_missing(c)
    return df.where(cond)


def assemble_nutrient_vectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id with null as 0, the four zero-filled features as an array) per row."""
    df = products(spark, data_dir)
    return df.select(F.coalesce("id", F.lit(0)).cast("long").alias("id"), filled_vector(FEATURES).alias("features"))


def nutrient_deviations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per feature slot: row count and sample deviation after the zero fill."""
    df = products(spark, data_dir).select(*FEATURES)
    filled = P.with_filled_features(df)
    wide = filled.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.coalesce(F.stddev_samp(c), F.lit(0.0)).alias(f"s{i}") for i, c in enumerate(FEATURES)],
    )
    parts = ", ".join(f"{i}, '{c}', rows, s{i}" for i, c in enumerate(FEATURES))
    return wide.selectExpr(f"stack({len(FEATURES)}, {parts}) as (slot, feature, rows, deviation)").select(
        F.col("slot").cast("int"), "feature", F.col("rows").cast("long"), "deviation"
    )


def scale_nutrients(spark: SparkSession, data_dir: str) -> DataFrame:
    """(id with null as 0, the filled features divided by their sample deviations)."""
    df = P.with_filled_features(products(spark, data_dir).select("id", *FEATURES))
    devs = fit_deviations(df, list(FEATURES))
    return df.select(F.coalesce("id", F.lit(0)).cast("long").alias("id"), scaled_vector(FEATURES, devs).alias("scaled_features"))


def prepare_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """All columns zero filled, then the feature vector and its scaled form."""
    df = fill_numeric(products(spark, data_dir))
    devs = fit_deviations(df, list(FEATURES))
    return df.withColumn("features", F.array(*[F.col(c) for c in FEATURES])).withColumn(
        "scaled_features", scaled_vector(FEATURES, devs)
    )


def dedupe_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current version of every product id."""
    return current_versions(products(spark, data_dir))


def duplicate_id_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ids exported more than once, with distinct versions and modification range."""
    return repeated_ids(products(spark, data_dir))


def nutrient_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per nutrient column: missing, NaN, infinite, negative and impossible values."""
    limits = {c: (ENERGY_LIMIT_KCAL if c == "energy_kcal_100g" else GRAM_LIMIT) for c in NUTRIENTS}
    return validation_counts(products(spark, data_dir).select(*NUTRIENTS), limits)


def reject_unscorable_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows the clustering job sets aside (null id or infinite feature), written to a quarantine table."""
    path = f"{new_run_dir(spark, 'reject_unscorable_products')}/quarantine"
    P.unscorable(products(spark, data_dir)).write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def preview_products(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """The first n prepared products by id, then by vector text: filled features and text.

    A top-n over a global order: Spark plans it as TakeOrderedAndProject, which
    keeps n rows per partition and merges them, never sorting the whole table.
    """
    df = P.with_filled_features(products(spark, data_dir).select("id", *FEATURES).where(F.col("id").isNotNull()))
    df = df.withColumn("features", vector_text(FEATURES))
    top = df.orderBy(F.col("id").asc(), F.col("features").asc()).limit(n)
    w = Window.orderBy(F.col("id").asc(), F.col("features").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "id", *FEATURES, "features")


def approx_nutrient_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact count and approximate 1st, 25th, 50th, 75th and 99th percentiles per feature."""
    return approx_quantiles(products(spark, data_dir).select(*FEATURES), FEATURES, [0.01, 0.25, 0.5, 0.75, 0.99])


def brand_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spellings of each brand: per normalised first brand, its rows and number of distinct raw texts.

    A brand holding a large share of rows is aggregated map-side first, so it
    costs no more than any other key.
    """
    df = products(spark, data_dir).select("brands").withColumn("brand", first_item("brands"))
    return df.where(F.col("brand").isNotNull()).groupBy("brand").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("brands").alias("variants"),
    )
