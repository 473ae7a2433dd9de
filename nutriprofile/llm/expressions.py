"""Column expressions shared by the corpus operators; all of them run in the JVM."""

from __future__ import annotations

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A run of characters other than ASCII white space.
SPACED_WORD = r"[^\x20\x09-\x0D]+"
#: A run of ASCII letters, ASCII digits and all characters beyond ASCII.
PLAIN_WORD = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once a row, even where lambdas inside use it.

    A plain column reference may be replaced by its expression, which a lambda would
    then compute anew for every element.
    """
    return F.transform(F.array(value), body)[0]


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case and every other character as it is; null gives an empty text."""
    text = F.coalesce(text.cast("string"), F.lit(""))
    plain = F.octet_length(text) == F.char_length(text)
    return F.when(plain, F.lower(text)).otherwise(F.translate(text, ascii_uppercase, ascii_lowercase))


def plain_words(text: Column) -> Column:
    """The words of a text in lower case, without ASCII punctuation and white space."""
    return F.regexp_extract_all(ascii_lower(text), F.lit(PLAIN_WORD), F.lit(0))


def sliding_min(values: Column, width: int) -> Column:
    """The least element of each window of ``width`` neighbours; empty if there are fewer."""
    reach = 1
    while reach < width:
        step = min(reach, width - reach)
        values = let(values, _least_with(step))
        reach += step
    return values


def _least_with(step: int) -> Callable[[Column], Column]:
    """Each value or the one ``step`` places on, whichever is less."""
    return lambda v: F.when(
        F.size(v) > step,
        F.zip_with(F.slice(v, 1, F.size(v) - step), F.slice(v, step + 1, F.size(v)), lambda a, b: F.least(a, b)),
    ).otherwise(F.slice(v, 1, 0))


def content_key(*columns: Column) -> Column:
    """A key that is equal for rows with equal columns, nulls included, and never null."""
    return F.struct(F.xxhash64(*columns), F.hash(*columns))
