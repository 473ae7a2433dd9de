"""Data-quality counts and distribution profiles of nutrient columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Physical upper bound per 100 g: energy in kcal, every other nutrient in grams.
ENERGY_LIMIT_KCAL = 900.0
GRAM_LIMIT = 100.0


def validation_counts(df: DataFrame, limits: Mapping[str, float]) -> DataFrame:
    """Per column: rows, nulls, NaN, infinite, negative (finite) and over the limit (finite).

    All counts come from one pass with one global aggregate, then the wide row
    is turned into one row per column with ``stack``.
    """
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, (c, lim) in enumerate(limits.items()):
        x = F.col(c).cast("double")
        finite = x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))
        aggs += [
            F.count_if(x.isNull()).alias(f"n{i}"),
            F.count_if(F.isnan(x)).alias(f"nan{i}"),
            F.count_if(F.abs(x) == F.lit(float("inf"))).alias(f"inf{i}"),
            F.count_if(finite & (x < 0)).alias(f"neg{i}"),
            F.count_if(finite & (x > F.lit(float(lim)))).alias(f"over{i}"),
        ]
    wide = df.agg(*aggs)
    parts = ", ".join(
        f"'{c}', rows, n{i}, nan{i}, inf{i}, neg{i}, over{i}" for i, c in enumerate(limits)
    )
    return wide.selectExpr(
        f"stack({len(limits)}, {parts}) as (column_name, rows, nulls, nans, infinite, negative, over_limit)"
    )


def approx_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float], accuracy: int = 10000
) -> DataFrame:
    """Per column over finite values: exact count and approximate percentiles.

    One global aggregate with a sketch per column, so a column without finite
    values has a row too, with count 0 and null percentiles. Sketches are merged
    partially before the shuffle, so their size does not grow with the rows; with
    ``accuracy`` 10000 the rank error is at most 1/10000 of the count.
    """

    def finite(name: str) -> Column:
        x = F.col(name).cast("double")
        return F.when(~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))), x)

    wide = df.agg(*[
        F.struct(
            F.lit(c).alias("feature"),
            F.count(finite(c)).alias("n"),
            F.percentile_approx(finite(c), list(probabilities), accuracy).alias("q"),
        ).alias(f"s{i}")
        for i, c in enumerate(columns)
    ])
    return wide.select(F.inline(F.array(*[f"s{i}" for i in range(len(columns))]))).select(
        "feature",
        "n",
        *[F.col("q")[i].alias(f"p{int(round(p * 100)):02d}") for i, p in enumerate(probabilities)],
    )
