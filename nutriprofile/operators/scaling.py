"""Scaling by sample standard deviation without centring.

The scaler is the project's: each feature is divided by its sample standard
deviation (divisor n - 1) over the rows it is fitted on. The mean is not
subtracted. A deviation of 0, or a table of one row, scales the slot to 0; an
infinite value makes the deviation, and so every scaled value, NaN.

Fitting is one global aggregate with map-side partial aggregation; only the
per-feature deviations (one double per feature) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriprofile.functions.nutrients import as_column


def fit_deviations(df: DataFrame, cols: Sequence[str | Column]) -> list[float]:
    """Sample standard deviation of each column, 0.0 for fewer than two rows.

    Raises ValueError on an empty input, which has no scale to fit.
    """
    aggs = [F.count(F.lit(1)).alias("n")] + [
        F.stddev_samp(as_column(c).cast("double")).alias(f"s{i}") for i, c in enumerate(cols)
    ]
    row = df.agg(*aggs).collect()[0]
    if row["n"] == 0:
        raise ValueError("cannot fit the scaler on an empty input")
    out = []
    for i in range(len(cols)):
        s = row[f"s{i}"]
        out.append(0.0 if s is None else float(s))
    return out


def scaled(c: str | Column, deviation: float) -> Column:
    """c / deviation; 0.0 when the deviation is 0; NaN when it is NaN."""
    col = as_column(c).cast("double")
    if deviation != deviation:
        return F.lit(float("nan"))
    if deviation == 0.0:
        return F.lit(0.0)
    return col / F.lit(float(deviation))


def scaled_vector(cols: Sequence[str | Column], deviations: Sequence[float]) -> Column:
    return F.array(*[scaled(c, d) for c, d in zip(cols, deviations)])
