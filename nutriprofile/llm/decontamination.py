"""Benchmark passages in training documents, found by winnowing.

A fingerprint is the least hash among the k-word grams of a sliding window of grams. Two
texts that share a long enough span share a whole window and therefore its fingerprint,
so joining the fingerprints of documents and items misses no such span. Each match is
extended word by word over both texts, which also removes chance matches of hashes.

A span counts when it is ``span`` words long, or a whole item that is shorter. Null and
empty texts have no words, neither hit nor are hit. The benchmark may be of any size: its
fingerprints are broadcast in blocks of bounded size, each over all documents.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriprofile.llm.expressions import content_key, let, plain_words, sliding_min
from nutriprofile.llm.lineage import checkpointed

#: Most fingerprints in one broadcast; a row holds the words around it, about 300 bytes.
BLOCK_ROWS = 100_000
#: New words of a piece. Texts are cut up, so that no row holds more words than a piece.
PIECE = 256
#: Bits of a fingerprint that hold its place in the piece.
PLACE_BITS = 16


def _cut(words: Column, span: int) -> Column:
    """Array of pieces (at, words), one at least; each word stands in one with all words near it."""
    step = max(PIECE, 2 * span)
    last = F.greatest(F.lit(0), F.floor((F.size(words) - 1) / step)).cast("int")

    def piece(at: Column) -> Column:
        return F.struct(at.alias("at"), F.slice(words, at + 1, step + 3 * span).alias("words"))

    return F.transform(F.sequence(F.lit(0), last), lambda k: piece(F.greatest(F.lit(0), k * step - span)))


def fingerprints(words: Column, length: int) -> Column:
    """Array of fingerprints: the hash of a gram above ``PLACE_BITS``, and its first word's place.

    Each window of ``length`` words has one. Of equal hashes in a window the first counts,
    so equal windows choose the same gram. Other lengths give other hashes.
    """
    gram = min(5, length)
    hashes = F.transform(words, lambda w: F.xxhash64(w))
    grams = let(hashes, lambda h: F.when(F.size(h) >= gram, F.transform(
        F.sequence(F.lit(0), F.size(h) - gram),
        lambda i: F.shiftleft(F.shiftright(F.xxhash64(F.lit(length), *[h[i + j] for j in range(gram)]), PLACE_BITS), PLACE_BITS).bitwiseOR(i.cast("long")),
    )).otherwise(F.array().cast("array<bigint>")))
    return F.array_distinct(sliding_min(grams, length - gram + 1))


def _place(fingerprint: Column) -> Column:
    return fingerprint.bitwiseAND(F.lit((1 << PLACE_BITS) - 1)).cast("int")


def benchmark_index(items: DataFrame, span: int, item_col: str, text_col: str) -> tuple[DataFrame, list[int]]:
    """Fingerprints of the items with the words around them, and the lengths that have to be in a text.

    An item below ``span`` words has to be there as a whole. It is listed under its own
    length, so that short items don't bring the fingerprints of longer ones closer together.
    """
    words = checkpointed(items.select(items[item_col].alias("item"), plain_words(items[text_col]).alias("words")).where(
        F.size("words") > 0).withColumn("need", F.least(F.lit(span), F.size("words"))))
    lengths = sorted(r["need"] for r in words.select("need").distinct().collect())
    pieces = words.select("item", "need", F.explode(_cut(F.col("words"), span)).alias("piece")).select("item", "need", "piece.words")
    found = F.array().cast("array<bigint>")
    for length in lengths:
        found = F.when(F.col("need") == length, fingerprints(F.col("words"), length)).otherwise(found)
    place = _place(F.col("f"))
    index = pieces.select("item", "need", "words", F.explode(found).alias("f")).select(
        F.shiftright("f", PLACE_BITS).alias("item_hash"), "item", "need", F.least(place, F.lit(span)).alias("left"),
        F.slice("words", F.greatest(place - span, F.lit(0)) + 1, 2 * span).alias("around")).distinct()
    return checkpointed(index), lengths


def contamination(
    docs: DataFrame,
    items: DataFrame,
    span: int = 10,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
) -> DataFrame:
    """One row per document: id, key, words, words inside benchmark spans, and the items they belong to.

    ``item_ids`` holds distinct ids as strings in order; an item without id hits words but
    isn't listed. ``row_key`` is the content key of id and text.
    """
    index, lengths = benchmark_index(items, span, item_col, item_text_col)
    blocks = max(1, math.ceil(index.count() / BLOCK_ROWS))
    pieces = docs.select(
        docs[id_col].alias("id"), content_key(docs[id_col], docs[text_col]).alias("row_key"), plain_words(docs[text_col]).alias("all"),
    ).select("id", "row_key", F.size("all").alias("size"), F.explode(let(F.col("all"), lambda w: _cut(w, span))).alias("piece")).select("id", "row_key", "size", "piece.*")
    # The null in front of the first piece stands for the document itself, hit or not.
    itself = F.when(F.col("at") == 0, F.array(F.lit(None).cast("bigint"))).otherwise(F.array().cast("array<bigint>"))
    marked = pieces.select("id", "row_key", "size", "at", "words", F.explode(F.concat(
        itself, *[fingerprints(F.col("words"), length) for length in lengths])).alias("f"))
    found = None
    for block in range(blocks):
        part = index.where(F.pmod(F.hash("item", "around"), F.lit(blocks)) == block)
        hits = marked.join(F.broadcast(part), F.shiftright("f", PLACE_BITS) == F.col("item_hash"), "left").where(
            F.col("item_hash").isNotNull() | (F.col("f").isNull() if block == 0 else F.lit(False)))
        found = hits if found is None else found.unionByName(hits)
    near = F.least("left", _place(F.col("f")))
    first = _place(F.col("f")) - near
    pairs = found.select(
        "id", "row_key", "item", "need", (F.col("at") + first).alias("first"), near.alias("near"),
        F.when(F.col("f").isNull(), F.col("size")).alias("n_words"),
        F.when(F.col("f").isNotNull(), F.slice("words", first + 1, near + span)).alias("mine"),
        F.slice("around", F.col("left") - near + 1, near + span).alias("theirs"),
    )
    same = F.zip_with("mine", "theirs", lambda a, b: F.coalesce(a == b, F.lit(False)))
    before = let(same, lambda s: F.array_position(F.reverse(F.slice(s, 1, F.col("near"))), False))
    after = let(same, lambda s: F.array_position(F.slice(s, F.col("near") + 1, span), False))
    spans = (
        pairs.withColumns({"before": before, "after": after, "length": F.size(same)})
        .withColumns({
            "start": F.col("first") + F.when(F.col("before") > 0, F.col("near") - F.col("before") + 1).otherwise(0),
            "end": F.col("first") + F.when(F.col("after") > 0, F.col("near") + F.col("after") - 1).otherwise(F.col("length")),
        })
        .where(F.col("n_words").isNotNull() | (F.col("end") - F.col("start") >= F.col("need")))
    )
    hit = F.col("n_words").isNull()
    documents = spans.groupBy("row_key").agg(
        F.first("id").alias("id"), F.max("n_words").alias("n_words"), F.count("n_words").alias("rows"),
        F.collect_set(F.when(hit, F.struct("start", "end"))).alias("spans"),
        F.collect_set(F.when(hit, F.col("item").cast("string"))).alias("items"),
    )
    covered = F.aggregate(
        F.array_sort("spans"), F.struct(F.lit(0).cast("long").alias("n"), F.lit(0).cast("long").alias("end")),
        lambda a, s: F.struct(
            (a["n"] + F.greatest(F.lit(0), s["end"] - F.greatest(s["start"], a["end"]))).alias("n"),
            F.greatest(a["end"], s["end"]).cast("long").alias("end")),
        lambda a: a["n"])
    # Repeated rows were counted as one document; each gets its row again.
    return documents.select(
        F.col("id").alias(id_col), "row_key", F.col("n_words").cast("long").alias("n_words"), covered.alias("n_hit"),
        F.array_sort("items").alias("item_ids"), F.explode(F.array_repeat(F.lit(0), F.col("rows").cast("int"))).alias("copy"),
    ).drop("copy")


def clean_documents(docs: DataFrame, items: DataFrame, span: int = 10, id_col: str = "doc_id", text_col: str = "text", **columns) -> DataFrame:
    """The documents without any benchmark span, with all their columns."""
    hit = contamination(docs, items, span, id_col, text_col, **columns).where("n_hit > 0").select(F.col("row_key").alias("hit_key")).distinct()
    return docs.join(hit, content_key(docs[id_col], docs[text_col]) == hit["hit_key"], "left_anti")
