"""Column names and declared schemas shared by every job."""

from __future__ import annotations

from pyspark.sql import types as T

# The four clustering features, in vector slot order (slot 0 to 3).
FEATURES: tuple[str, ...] = (
    "energy_kcal_100g",
    "fat_100g",
    "proteins_100g",
    "carbohydrates_100g",
)

# The same features as product exports and submissions spell them.
EXPORT_FEATURES: tuple[str, ...] = (
    "energy-kcal_100g",
    "fat_100g",
    "proteins_100g",
    "carbohydrates_100g",
)

# Every numeric nutrient column of the product export.
NUTRIENTS: tuple[str, ...] = FEATURES + ("sugars_100g", "salt_100g")

PRODUCT_COLUMNS: tuple[str, ...] = (
    "id",
    "code",
    "product_name",
    "brands",
    "categories",
    "countries",
    *NUTRIENTS,
    "nutriscore_grade",
    "created_t",
    "last_modified_t",
)

KEY = "id"

# Declared schema of the keyed predictions table.
PREDICTIONS_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("features", T.StringType()),
        T.StructField("prediction", T.IntegerType()),
        T.StructField("timestamp", T.TimestampType()),
    ]
)

# Declared schema of the keyed features table.
FEATURES_TABLE_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType()),
        T.StructField("features", T.StringType()),
    ]
)
