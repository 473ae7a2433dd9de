"""Expressions over nutrient columns: zero fill, vectors and validity tests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (
    T.ByteType,
    T.ShortType,
    T.IntegerType,
    T.LongType,
    T.FloatType,
    T.DoubleType,
    T.DecimalType,
)


def as_column(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def zero_filled(c: str | Column) -> Column:
    """The value with null and NaN replaced by 0.0; infinities stay."""
    return F.coalesce(F.nanvl(as_column(c).cast("double"), F.lit(None).cast("double")), F.lit(0.0))


def is_infinite(c: str | Column) -> Column:
    """True for +Infinity or -Infinity, false otherwise (null counts as finite)."""
    col = as_column(c).cast("double")
    return F.coalesce(F.abs(col) == F.lit(float("inf")), F.lit(False))


def any_infinite(cols: Sequence[str | Column]) -> Column:
    out = F.lit(False)
    for c in cols:
        out = out | is_infinite(c)
    return out


def is_missing(c: str | Column) -> Column:
    """True for null or NaN."""
    col = as_column(c).cast("double")
    return col.isNull() | F.isnan(col)


def numeric_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]


def fill_numeric(df: DataFrame) -> DataFrame:
    """Replace null and NaN by zero in every numeric column, keeping types.

    Strings, booleans, timestamps and infinite values are left as they are.
    """
    return df.na.fill(0.0, subset=numeric_columns(df))


def filled_vector(cols: Sequence[str | Column]) -> Column:
    """An ARRAY<DOUBLE> of the columns in order, each zero filled."""
    return F.array(*[zero_filled(c) for c in cols])
