"""The text form of a four-slot feature vector, written and read back.

The stored form is the one Spark gives a compressed ML vector cast to text:
dense ``[a,b,c,d]``, or sparse ``(4,[i],[v])`` / ``(4,[],[])`` when at most one
slot is non-zero. Numbers print as Java doubles do (``100.0``, ``1.2E7``,
``1.0E-4``, ``Infinity``). Everything here is a built-in Spark expression.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from nutriprofile.functions.nutrients import as_column

# A number as the text form may hold it: sign, digits, fraction, exponent E,
# or the special values NaN and Infinity.
NUMBER_PATTERN = r"[+-]?(?:NaN|Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:E[+-]?[0-9]+)?)"


def _number_text(c: Column) -> Column:
    return c.cast("double").cast("string")


def vector_text(values: Sequence[str | Column]) -> Column:
    """Text of the vector: sparse when at most one slot is non-zero, else dense.

    -0.0 counts as zero; NaN counts as non-zero.
    """
    cols = [as_column(v).cast("double") for v in values]
    size = len(cols)
    nonzero = [F.when(c != F.lit(0.0), F.lit(1)).otherwise(F.lit(0)) for c in cols]
    nnz = nonzero[0]
    for n in nonzero[1:]:
        nnz = nnz + n
    dense = F.concat(F.lit("["), F.concat_ws(",", *[_number_text(c) for c in cols]), F.lit("]"))
    index = F.coalesce(*[F.when(c != F.lit(0.0), F.lit(i)) for i, c in enumerate(cols)])
    value = F.coalesce(*[F.when(c != F.lit(0.0), c) for c in cols])
    one = F.concat(
        F.lit(f"({size},["), index.cast("string"), F.lit("],["), _number_text(value), F.lit("])")
    )
    return (
        F.when(F.exists(F.array(*cols), lambda x: x.isNull()), F.lit(None).cast("string"))
        .when(nnz == 0, F.lit(f"({size},[],[])"))
        .when(nnz == 1, one)
        .otherwise(dense)
    )


def array_text(arr: str | Column, size: int = 4) -> Column:
    """vector_text of an ARRAY<DOUBLE> column with ``size`` slots."""
    a = as_column(arr)
    return vector_text([a[i] for i in range(size)])


def _at_slot(pairs: Column, j: int) -> Column:
    # One-argument lambda: Spark would bind a second parameter to the element index.
    return F.filter(pairs, lambda p: p["i"] == F.lit(j))


def parse_vector_text(text: str | Column, size: int = 4) -> Column:
    """ARRAY<DOUBLE> of ``size`` slots from either text form, null when malformed.

    Dense text must hold exactly ``size`` numbers. Sparse text must declare
    ``size``, list strictly increasing slot indices below ``size`` and as many
    values as indices; unlisted slots are 0.
    """
    t = as_column(text)
    num = NUMBER_PATTERN
    dense_re = r"^\[" + ",".join([f"({num})"] * size) + r"\]$"
    sparse_re = rf"^\({size},\[((?:[0-9]+(?:,[0-9]+)*)?)\],\[((?:{num}(?:,{num})*)?)\]\)$"

    # Once the dense pattern has matched, the numbers are the comma-separated body.
    body = F.split(t.substr(F.lit(2), F.length(t) - F.lit(2)), ",")
    dense = F.transform(body, lambda x: x.try_cast("double"))

    idx_text = F.regexp_extract(t, sparse_re, 1)
    val_text = F.regexp_extract(t, sparse_re, 2)
    idx = F.when(idx_text == "", F.array().cast("array<int>")).otherwise(
        F.transform(F.split(idx_text, ","), lambda s: s.try_cast("int"))
    )
    vals = F.when(val_text == "", F.array().cast("array<double>")).otherwise(
        F.transform(F.split(val_text, ","), lambda s: s.try_cast("double"))
    )
    pairs = F.arrays_zip(idx.alias("i"), vals.alias("v"))
    sparse = F.array(*[F.coalesce(F.get(_at_slot(pairs, j), 0)["v"], F.lit(0.0)) for j in range(size)])
    sparse_ok = (
        (F.size(idx) == F.size(vals))
        & ~F.exists(idx, lambda i: i.isNull())
        & (F.array_sort(F.array_distinct(idx)) == idx)
        & F.coalesce(F.array_max(idx) < size, F.lit(True))
    )
    return (
        F.when(t.rlike(dense_re), dense)
        .when(t.rlike(sparse_re) & sparse_ok, sparse)
        .otherwise(F.lit(None).cast("array<double>"))
    )
