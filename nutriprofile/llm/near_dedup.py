"""Near duplicates by SimHash fingerprints that differ in a few bits.

Fingerprints are cut into more blocks than bits may differ, so a close pair agrees in all
blocks but that many. A join on every such choice of blocks finds all close pairs, and
counting the differing bits verifies each. Documents with equal fingerprints enter the
join as one, so copies cost nothing there. Links chain: a group is a connected component.

Null and empty texts have fingerprint 0 and are linked like any other. Documents without
id belong to groups but don't name them. An empty table gives an empty result.
"""

from __future__ import annotations

import math
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriprofile.llm.components import connected_components
from nutriprofile.llm.expressions import content_key
from nutriprofile.llm.lineage import checkpointed
from nutriprofile.llm.simhash import fingerprint


def _blocks(bits: int, parts: int) -> list[int]:
    """Masks that cut ``bits`` bits into ``parts`` blocks of nearly equal length."""
    cuts = [bits * i // parts for i in range(parts + 1)]
    return [(1 << b) - (1 << a) for a, b in zip(cuts, cuts[1:], strict=False)]


def _signed(mask: int) -> Column:
    return F.lit(mask - (1 << 64) if mask >> 63 else mask)


def close_pairs(prints: DataFrame, distance: int) -> DataFrame:
    """Pairs (a, b) of the distinct numbers in ``fingerprint`` that differ in 1 to ``distance`` bits.

    A pair may come more than once. The number of blocks follows the number of rows, so that
    few rows agree by chance; the result doesn't depend on it.
    """
    wanted = math.log2(max(2, prints.count())) + 6
    parts = next((p for p in range(distance + 1, 16) if 64 * (p - distance) / p >= wanted), 16)
    masks = [sum(choice) for choice in combinations(_blocks(64, parts), parts - distance)]
    keyed = prints.select("fingerprint", F.posexplode(F.array(*[
        F.col("fingerprint").bitwiseAND(_signed(m)) for m in masks])).alias("choice", "key"))
    a, b = keyed.alias("a"), keyed.alias("b")
    return a.join(b, (F.col("a.choice") == F.col("b.choice")) & (F.col("a.key") == F.col("b.key"))
                  & (F.col("a.fingerprint") < F.col("b.fingerprint"))
                  & (F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance)
                  ).select(F.col("a.fingerprint").alias("a"), F.col("b.fingerprint").alias("b"))


def near_duplicate_groups(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, fingerprint, the group's least id, and whether the document is that one.

    ``row_key`` is the content key of id and text. In a group without any id the document
    with the least key stays; rows that repeat id and text are one document.
    """
    marked = checkpointed(docs.select(
        docs[id_col].alias("id"), content_key(docs[id_col], docs[text_col]).alias("row_key"),
        fingerprint(docs[text_col], shingle).alias("fingerprint")))
    prints = checkpointed(marked.groupBy("fingerprint").agg(
        F.min(F.struct(F.col("id").isNull().alias("no_id"), "id", "row_key")).alias("first")))
    roots = connected_components(close_pairs(prints, distance))
    grouped = prints.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root"))
    firsts = grouped.groupBy(F.col("root").alias("group")).agg(F.min("first").alias("group_first"))
    # Written, so that the join below reads plain tables and can split a frequent fingerprint.
    named = checkpointed(grouped.join(firsts, F.col("root") == F.col("group")).select(
        F.col("fingerprint").alias("print"), "group_first"))
    return marked.join(named, F.col("fingerprint") == F.col("print")).select(
        F.col("id").alias(id_col), "row_key", "fingerprint", F.col("group_first.id").alias("component_id"),
        (F.col("row_key") == F.col("group_first.row_key")).alias("kept"))


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The documents that stay, one of each group, with all their columns."""
    kept = near_duplicate_groups(docs, shingle, distance, id_col, text_col).where("kept").select(F.col("row_key").alias("kept_key"))
    return docs.join(kept, content_key(docs[id_col], docs[text_col]) == kept["kept_key"], "left_semi")
