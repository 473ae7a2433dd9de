"""All pairs of word sets that have most of their words in common.

Two sets whose similarity reaches the threshold share one of their rarest words: of n
words, the n - ceil(threshold * n) + 1 rarest are enough to look at. Only sets that meet on
such a word are compared, each pair once. Words that no other set has count for the size of a
set, but needn't be compared. Equal sets enter the join as one.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def similar_pairs(items: DataFrame, threshold: float) -> DataFrame:
    """Pairs (id, other_id, similarity) of items (id, group, words) of one group, ``id`` being the smaller.

    Similarity is the number of shared words over the number of words that either has.
    ``words`` holds distinct words; items without any, or without a group, have no pairs. Ids are unique.
    """
    equal = Window.partitionBy("group", "words")
    items = items.where((F.size("words") > 0) & F.col("group").isNotNull()).withColumn("words", F.array_sort("words")).withColumns(
        {"set": F.min("id").over(equal), "members": F.count("*").over(equal)})
    pairs = _similar_sets(items.where("id = set").select("group", "set", "words"), threshold).alias("p")
    # The only member of a set is the id that the set is named by.
    members = items.where("members > 1").select("set", "id")
    a, b = members.alias("a"), members.alias("b")
    first, second = F.coalesce("a.id", "p.set"), F.coalesce("b.id", "p.other_set")
    across = pairs.join(a, F.col("p.set") == F.col("a.set"), "left").join(b, F.col("p.other_set") == F.col("b.set"), "left").select(
        F.least(first, second).alias("id"), F.greatest(first, second).alias("other_id"), "similarity")
    within = a.join(b, (F.col("a.set") == F.col("b.set")) & (F.col("a.id") < F.col("b.id"))).select(
        F.col("a.id").alias("id"), F.col("b.id").alias("other_id"), F.lit(1.0).alias("similarity"))
    return across.unionByName(within)


def _similar_sets(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs (set, other_set, similarity) of different sets (group, set, words) of one group."""
    # No set is empty. A plain explode would add a filter for that below the shuffle of the items, which then couldn't be shared.
    words = sets.select("group", "set", F.size("words").alias("size"), F.explode_outer("words").alias("word"))
    frequency = words.groupBy("group", "word").agg(F.count("*").alias("n")).where("n > 1")
    common = words.join(frequency, ["group", "word"]).groupBy("group", "set", "size").agg(
        F.array_sort(F.collect_list(F.struct("n", "word"))).alias("w")).select("group", "set", "size", F.col("w.word").alias("words"))
    # Words of this set alone are its rarest ones.
    rare = F.size("words") - F.ceil(F.col("size") * threshold).cast("int") + 1
    met = common.select("group", "set", "size", "words", F.posexplode(F.slice("words", F.lit(1), F.greatest(rare, F.lit(0)))).alias("at", "word"))
    a, b = met.alias("a"), met.alias("b")

    def similarity(shared: Column) -> Column:
        return shared / (F.col("a.size") + F.col("b.size") - shared)

    shared = F.array_intersect("a.words", "b.words")
    most = F.least(F.size("a.words") - F.col("a.at"), F.size("b.words") - F.col("b.at"))
    # Conditions are checked in this order, so words are only compared where positions leave enough of them.
    return a.join(b, (F.col("a.group") == F.col("b.group")) & (F.col("a.word") == F.col("b.word")) & (F.col("a.set") < F.col("b.set"))
                  & (similarity(most) >= threshold)
                  # Sets may meet on several words; the first of them counts.
                  & (shared[0] == F.col("a.word")) & (similarity(F.size(shared)) >= threshold)).select(
        F.col("a.set").alias("set"), F.col("b.set").alias("other_set"), similarity(F.size(shared)).alias("similarity"))
