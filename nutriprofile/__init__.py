"""Nutrition-profile clustering on Spark.

Prepares food product records (zero fill, four-nutrient vectors, scaling by
sample deviation), fits and applies k-means nutrition profiles, scores the
assignment with the silhouette measure, and keeps features and predictions in
keyed Parquet tables with overwrite and upsert writes.
"""

from nutriprofile.schema import FEATURES, PRODUCT_COLUMNS

__all__ = ["FEATURES", "PRODUCT_COLUMNS"]
