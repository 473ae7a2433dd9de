"""Text normalisation for brand names and category tags."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from nutriprofile.functions.nutrients import as_column

# Surrounding white space in the Unicode sense (includes no-break spaces).
_SURROUNDING_SPACE = r"(?U)^\s+|\s+$"


def strip_unicode(c: str | Column) -> Column:
    return F.regexp_replace(as_column(c), _SURROUNDING_SPACE, "")


def normalised_item(c: str | Column) -> Column:
    """Trimmed and lower-cased, with empty results as null."""
    s = F.lower(strip_unicode(c))
    return F.when(s != "", s)


def first_item(c: str | Column, sep: str = ",") -> Column:
    """Normalised first item of a separated list; null for null, empty or blank text."""
    return normalised_item(F.substring_index(as_column(c), sep, 1))


def distinct_items(c: str | Column, sep: str = ",") -> Column:
    """Distinct non-empty normalised items of a separated list (empty array for null)."""
    items = F.transform(F.split(F.coalesce(as_column(c), F.lit("")), sep), lambda s: normalised_item(s))
    return F.array_distinct(F.filter(items, lambda s: s.isNotNull()))


def distinct_words(c: str | Column) -> Column:
    """Distinct lower-cased parts between white space (empty array for null)."""
    words = F.split(F.lower(F.coalesce(as_column(c), F.lit(""))), r"(?U)\s+")
    return F.array_distinct(F.filter(words, lambda w: w != ""))
