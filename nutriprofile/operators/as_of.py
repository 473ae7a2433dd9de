"""Joining events to the version of their key that was in force at the time.

Events and versions of a key are laid out in time, where the last version before an event
is the one wanted. For a key with very many events or versions, time is cut into slices that
are worked on separately, so it doesn't end up in one task. What a slice inherits from those
before it is found from one row per slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nutriprofile.operators.versions import deciding_columns


def with_version_in_force(
    events: DataFrame,
    versions: DataFrame,
    key: str,
    at: str,
    since: str,
    kept: Sequence[str] | None = None,
    slice_seconds: int = 3600,
    crowd: int = 10_000,
) -> DataFrame:
    """Adds ``version`` to events: the row of ``versions`` with the same key and the latest ``since`` up to ``at``.

    Of versions with the same ``since``, the greatest by its other columns in order counts.
    ``version`` is a struct of ``since`` and the columns ``kept``, or all; it is null where no version was in
    force yet, and for events without key or time. Keys with more than ``crowd`` events and versions are cut into slices.
    """
    others = [c for c in versions.columns if c not in (key, since)]
    one = versions.where(F.col(key).isNotNull() & F.col(since).isNotNull()).groupBy(key, since).agg(F.max(F.struct(*deciding_columns(others, kept))).alias("rest")).select(
        F.col(key).alias("key"), F.col(since).alias("t"), F.struct(since, *[F.col("rest")[c].alias(c) for c in kept or others]).alias("version"))
    rows = events.select(F.col(key).alias("key"), F.col(at).alias("t"), F.struct(*events.columns).alias("event"))
    crowded = _frequent(events.select(key).union(versions.select(key)), key, crowd)
    sliced = F.col("key").isNull() | F.col("key").isin(crowded)
    timeline = one.unionByName(rows, allowMissingColumns=True).withColumn("slice", F.when(sliced, F.floor(F.unix_micros("t") / (slice_seconds * 1_000_000))))
    # At the same time the version comes first.
    before = Window.partitionBy("key", "slice").orderBy("t", F.col("event").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = timeline.withColumn("own", F.last("version", ignorenulls=True).over(before)).where("event is not null")
    version = F.col("own")
    if crowded:
        earlier = Window.partitionBy("of_key").orderBy("of_slice").rowsBetween(Window.unboundedPreceding, -1)
        inherited = timeline.where(F.col("key").isin(crowded) & F.col("t").isNotNull()).groupBy(F.col("key").alias("of_key"), F.col("slice").alias("of_slice")).agg(
            F.max("version").alias("last")).withColumn("inherited", F.last("last", ignorenulls=True).over(earlier))
        found = found.join(inherited, (F.col("key") == F.col("of_key")) & (F.col("slice") == F.col("of_slice")), "left")
        version = F.coalesce("own", "inherited")
    return found.select("event.*", F.when(F.col("key").isNotNull() & F.col("t").isNotNull(), version).alias("version"))


def _frequent(rows: DataFrame, column: str, least: int) -> list:
    """The most frequent values of a column, a thousand at most, that more than about ``least`` rows have."""
    top = rows.where(F.col(column).isNotNull()).agg(F.expr(f"approx_top_k(`{column}`, 1000)").alias("top")).first()["top"]
    return [x["item"] for x in top or [] if x["count"] > least]
