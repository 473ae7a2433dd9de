"""Connected components of a graph held in a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nutriprofile.llm.lineage import checkpointed


def connected_components(links: DataFrame) -> DataFrame:
    """Rows (node, root) for each node of ``links`` (a, b); root is the component's least node.

    Links are rewired until each component is a star around its least node: a node's larger
    neighbours move to its least neighbour, then its smaller ones do. This takes about as
    many rounds as the logarithm of the longest path. No node's neighbours are gathered.
    """
    stars = checkpointed(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
                         .where("node != root").distinct())
    state = _state(stars)
    while True:
        stars = checkpointed(_join_smaller(_join_larger(stars)))
        if (now := _state(stars)) == state:
            return stars.unionByName(stars.select(F.col("root").alias("node"), "root").distinct())
        state = now


def _state(stars: DataFrame) -> tuple:
    """Equal for equal sets of links."""
    h = F.xxhash64("node", "root").cast("decimal(38,0)")
    return tuple(stars.agg(F.count("*"), F.sum(h), F.bit_xor(F.xxhash64("root", "node"))).first())


def _join_larger(stars: DataFrame) -> DataFrame:
    """Each node's larger neighbours, linked to the least of the node and its neighbours."""
    both = stars.unionByName(stars.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy(F.col("node").alias("at")).agg(F.min("root").alias("least"))
    return (
        both.where("root > node").join(least, F.col("node") == F.col("at"))
        .select(F.col("root").alias("node"), F.least("node", "least").alias("root")).distinct()
    )


def _join_smaller(stars: DataFrame) -> DataFrame:
    """Each node and its smaller neighbours, linked to the least of them."""
    least = stars.groupBy(F.col("node").alias("at")).agg(F.min("root").alias("least"))
    moved = stars.join(least, F.col("node") == F.col("at")).where("root != least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return moved.unionByName(least.select(F.col("at").alias("node"), F.col("least").alias("root"))).distinct()
