"""Mixing sources to target weights.

Each document gets a random key from a hash, and the documents of a source are laid out
in the order of their keys. Prefix sums of their sizes then tell where in that layout a
document begins, and a source contributes exactly the words before its target; where the
target is larger than the source, the layout starts over for another epoch.

The prefix sums are distributed: the leading bits of the keys cut each source into
ranges, each range is summed on its own, and the sums of the ranges before it are added.
A source's share of the rows therefore doesn't matter.

Null and empty texts have size 0 and contribute nothing; documents without a source form
a source of their own, the last one. Rows that repeat id and text follow each other.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriprofile.llm.expressions import SPACED_WORD
from nutriprofile.llm.lineage import checkpointed

#: Key ranges of each source, as a power of two.
RANGE_BITS = 10


def source_targets(sizes: DataFrame, weights: Sequence[float], share: float, epochs: float) -> DataFrame:
    """Words wanted from each source, for rows (source, source_size), one row a source.

    Sources take the weights in turn by code point, null last, and share ``share`` times all
    words. No source gives more than ``epochs`` times its size; what it can't give goes to
    the others by weight. With the sources in the order of limit / weight, those before a
    certain place reach their limit, so running sums find the level of the others.
    """
    turn = F.row_number().over(Window.orderBy(F.col("source").isNull(), "source")) - 1
    weight = F.element_at(F.array(*map(F.lit, map(float, weights))), (turn % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * F.lit(float(epochs))
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("limit") / F.col("weight"), "weight", F.col("source").isNull(), "source").rowsBetween(
        Window.unboundedPreceding, -1)
    level = (F.col("total") - F.coalesce(F.sum("limit").over(before), F.lit(0.0))) / (
        F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0.0)))
    return (
        sizes.withColumns({"weight": weight, "limit": limit})
        .withColumn("total", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("level", level)
        .withColumn("full", F.col("level") * F.col("weight") >= F.col("limit"))
        # The first source below its limit has the level of all that are.
        .withColumn("level", F.min(F.when(~F.col("full"), F.struct(F.col("limit") / F.col("weight"), "level"))).over(everything)["level"])
        .select("source", "source_size", F.when(F.col("full"), F.col("limit")).otherwise(F.col("level") * F.col("weight")).alias("target"))
    )


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3, 1, 2),
    share: float = 1.5,
    epochs: int = 2,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """One row per document: id, key, size, source_size, target of its source, and words taken.

    ``taken`` counts repeats, so it reaches ``epochs`` times the size. ``row_key`` tells
    documents apart where ids repeat.
    """
    key = F.xxhash64(F.lit(seed), docs[id_col], docs[text_col])
    sized = docs.select(
        docs[id_col].alias("id"), docs[source_col].cast("string").alias("source"), key.alias("row_key"),
        F.coalesce(F.regexp_count(docs[text_col], F.lit(SPACED_WORD)), F.lit(0)).cast("long").alias("size"),
    ).withColumns({
        # Without nulls, so that joins and windows deal out rows alike.
        "group": F.coalesce(F.concat(F.lit("="), "source"), F.lit("")),
        "range": F.shiftright("row_key", 64 - RANGE_BITS),
    })
    sized = checkpointed(sized)
    ranges = sized.groupBy("group", "range").agg(F.first("source").alias("source"), F.sum("size").alias("range_size"))
    targets = source_targets(
        ranges.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, share, epochs)
    earlier = Window.partitionBy("group").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = ranges.select("group", "range", F.coalesce(F.sum("range_size").over(earlier), F.lit(0)).alias("offset"))
    targets = targets.select(
        F.coalesce(F.concat(F.lit("="), "source"), F.lit("")).alias("group"), "source_size", "target")
    inside = Window.partitionBy("group", "range").orderBy("row_key", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    placed = sized.withColumn("start", F.coalesce(F.sum("size").over(inside), F.lit(0)))
    return (
        placed.join(offsets, ["group", "range"]).join(targets, "group")
        .withColumn("start", F.col("start") + F.col("offset"))
        .select(F.col("id").alias(id_col), "row_key", "size", "source_size", "target", _taken(epochs).alias("taken"))
    )


def _taken(epochs: int) -> Column:
    """Words of a document before the target, over all epochs."""
    budget = F.round("target").cast("long")
    parts = [
        F.greatest(F.lit(0), F.least(F.col("size"), budget - F.col("start") - F.lit(e) * F.col("source_size")))
        for e in range(epochs)
    ]
    return sum(parts[1:], parts[0]).cast("long")


def mixed_documents(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The documents of the mix with all their columns, a row for each time that one is taken.

    Where a source's budget ends inside a document, that row's text ends there too. Rows
    that repeat id and text are all taken as often as the one taken most.
    """
    seed = options.get("seed", 0)
    mix = mix_sources(docs, id_col=id_col, text_col=text_col, **options).where("taken > 0").groupBy(
        F.col("row_key").alias("key")).agg(F.max("size").alias("size"), F.max("taken").alias("taken"))
    names = docs.columns
    rows = docs.select(
        F.xxhash64(F.lit(seed), docs[id_col], docs[text_col]).alias("key"), docs[text_col].alias("text"),
        F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(names)]).alias("row"))
    # Words that this time gives: all, or the rest of what is taken.
    words = F.explode(F.transform(
        F.sequence(F.lit(0), F.ceil(F.col("taken") / F.col("size")) - 1),
        lambda e: F.least(F.col("size"), F.col("taken") - e * F.col("size"))))
    start = F.array_join(F.slice(F.regexp_extract_all("text", F.lit(r"[\x20\x09-\x0D]*" + SPACED_WORD), F.lit(0)), 1, F.col("words").cast("int")), "")
    text = F.when(F.col("words") == F.col("size"), F.col("text")).otherwise(start)
    return rows.join(mix, "key").withColumn("words", words).select(
        *[text.alias(c) if c == text_col else F.col(f"row.c{i}").alias(c) for i, c in enumerate(names)])
