"""Keeping an expensive computation from being repeated by predicate pushdown.

Catalyst pushes a filter below a projection by substituting the projected
expressions into the filter condition. For a column derived from a costly
expression (parsing JSON or a delimited line) the condition then repeats the
computation, once per reference. Columns produced by a generator are not
substituted, so emitting the computed columns through ``inline`` of a
one-element array keeps such filters above the computation, while filters on
the passed-through input columns still reach the scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def computed_once(df: DataFrame, computed: Sequence[str]) -> DataFrame:
    """The same rows and columns, with ``computed`` columns fenced off from filter pushdown."""
    passed = [c for c in df.columns if c not in computed]
    out = df.select(*passed, F.inline(F.array(F.struct(*computed))))
    return out.select(*df.columns)
