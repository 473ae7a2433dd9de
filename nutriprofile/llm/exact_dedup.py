"""Exact duplicates, found without gathering a text's copies in one task.

Copies are combined three times: inside each input partition, then by digest and salt,
then by digest over the salts' winners. The whole text is part of the grouping key each
time, so a digest only decides where a text goes, never whether two texts are equal.

Null texts count as empty. Among equal texts the row with the largest id stays; a null id
is smaller than any other. An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Ways in which the copies of one text are dealt out before they meet.
SALTS = 16


def _text(docs: DataFrame, text_col: str) -> Column:
    return F.coalesce(docs[text_col], F.lit(""))


def _salt(docs: DataFrame, id_col: str) -> Column:
    return F.pmod(F.hash(docs[id_col]), F.lit(SALTS))


def duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, the id that stays, copies of its text, and whether it stays.

    Rows that repeat both id and text are one document and share ``kept``.
    """
    text = _text(docs, text_col)
    classes = (
        docs.select(docs[id_col].alias("id"), text.alias("text"), F.sha2(text, 256).alias("digest"),
                    _salt(docs, id_col).alias("salt"))
        .groupBy("digest", "salt", "text").agg(F.max("id").alias("keep"), F.count("*").alias("n"))
        .groupBy("digest", "text").agg(F.max("keep").alias("keep"), F.sum("n").alias("n"))
        .select(F.col("digest").alias("class_digest"), F.xxhash64("text").alias("class_hash"), "keep", "n")
    )
    # One row of each text meets all its copies in a plain join, which can be split.
    members = docs.select(docs[id_col].alias("id"), F.sha2(text, 256).alias("digest"), F.xxhash64(text).alias("hash"))
    return members.join(classes, (F.col("digest") == F.col("class_digest")) & (F.col("hash") == F.col("class_hash"))).select(
        F.col("id").alias(id_col),
        F.col("keep").alias("keep_id"),
        F.col("n").alias("group_size"),
        F.col("id").eqNullSafe(F.col("keep")).alias("kept"),
        F.col("digest").alias("text_sha256"),
    )


def drop_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows that stay, exactly one for each text, with all their columns.

    Rows that repeat both id and text are told apart by a hash of their other columns.
    """
    names = docs.columns
    hashed = [docs[c] for c, t in docs.dtypes if "map<" not in t and c != text_col]
    text = _text(docs, text_col)
    rows = docs.select(
        F.sha2(text, 256).alias("digest"), _salt(docs, id_col).alias("salt"), text.alias("text"),
        F.struct(docs[id_col].alias("id"), F.xxhash64(*hashed).alias("rest")).alias("rank"),
        docs[text_col].isNull().alias("null_text"),
        F.struct(*[docs[c].alias(f"c{i}") for i, c in enumerate(names) if c != text_col]).alias("row"),
    )
    best = F.max(F.struct("rank", "null_text", "row")) if not any("map<" in t for _, t in docs.dtypes) else \
        F.max_by(F.struct("rank", "null_text", "row"), "rank")
    kept = (
        rows.groupBy("digest", "salt", "text").agg(best.alias("best"))
        .select("digest", "text", "best.*")
        .groupBy("digest", "text").agg(best.alias("best"))
    )
    whole = F.when(~F.col("best.null_text"), F.col("text"))
    return kept.select(*[whole.alias(c) if c == text_col else F.col(f"best.row.c{i}").alias(c) for i, c in enumerate(names)])
