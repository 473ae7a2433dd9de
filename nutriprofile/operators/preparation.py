"""Selecting and preparing product rows for clustering.

A product row is usable for clustering when it has an id and none of the four
features is infinite. Null and NaN features count as 0, as the job's zero
fill makes them.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriprofile.functions.nutrients import any_infinite, zero_filled
from nutriprofile.schema import FEATURES

REASON_NULL_ID = "null_id"
REASON_INFINITE = "infinite_feature"


def unscorable_reason(key: str = "id", features: Sequence[str] = FEATURES) -> Column:
    """Why a row cannot be scored (null key first, then an infinite feature), or null."""
    return (
        F.when(F.col(key).isNull(), F.lit(REASON_NULL_ID))
        .when(any_infinite(list(features)), F.lit(REASON_INFINITE))
    )


def usable(df: DataFrame, key: str = "id", features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows with a key and no infinite feature (repeats kept)."""
    return df.where(F.col(key).isNotNull() & ~any_infinite(list(features)))


def unscorable(df: DataFrame, key: str = "id", features: Sequence[str] = FEATURES) -> DataFrame:
    """Rows the clustering job sets aside, with a reason column."""
    return df.withColumn("reason", unscorable_reason(key, features)).where(F.col("reason").isNotNull())


def with_filled_features(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Replace each feature column by its zero-filled value."""
    return df.withColumns({c: zero_filled(c) for c in features})
