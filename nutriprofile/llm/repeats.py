"""Long strings that stand more than once in a corpus, found with sparse suffix arrays.

All strings of the wanted length are grouped by their anchor, a short gram inside each that
equal strings choose alike. Runs of strings that are equal as a whole need no more than
their hashes. Where runs with the same anchor differ, their bytes are compared: the
suffixes that begin at the anchors are sorted, and a scan with a stack over the common
prefixes of neighbours gives the tree of common-prefix intervals. Each interval is a group
of all places that go on alike for so many bytes; how far their left sides agree as well
tells which of them repeat a long enough string.

Texts are bytes in UTF-8; null and short texts have no such strings. Strings never cross
texts, and a text may repeat its own.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriprofile.llm.anchors import PIECE, anchored_runs
from nutriprofile.session import new_run_dir

GRAM = 100
#: Runs of one anchor that are compared in one go. More are cut into parts, and each pair
#: of parts is compared on its own.
PART = 5_000


def _digest(text: Column) -> Column:
    """The first half of a text's SHA-256, which names it in all tables between."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def _common(a: bytes, b: bytes) -> int:
    """Length of the common prefix."""
    n = min(len(a), len(b))
    differ = int.from_bytes(a[:n], "big") ^ int.from_bytes(b[:n], "big")
    return n - (differ.bit_length() + 7) // 8


def prefix_intervals(suffixes: list[bytes]) -> Iterator[tuple[int, int, int]]:
    """Intervals (common bytes, first, last) of sorted suffixes; each is as wide as it can be."""
    stack: list[tuple[int, int]] = []
    for i in range(1, len(suffixes) + 1):
        common = _common(suffixes[i - 1], suffixes[i]) if i < len(suffixes) else 0
        first = i - 1
        while stack and stack[-1][0] > common:
            length, first = stack.pop()
            yield length, first, i - 1
        if common and (not stack or stack[-1][0] < common):
            stack.append((common, first))


def repeats_at_anchor(sides: list[tuple[bytes, bytes]], length: int) -> Iterator[tuple[int, int, int]]:
    """Which places repeat a string of ``length`` bytes, and how far: (index, bytes to the left, to the right).

    ``sides`` has for each place the bytes before the anchor, reversed, and those from it on.
    """
    order = sorted(range(len(sides)), key=lambda i: sides[i][1])
    for right, first, last in prefix_intervals([sides[i][1] for i in order]):
        members = sorted(order[first : last + 1], key=lambda i: sides[i][0])
        shared = [0, *(_common(sides[a][0], sides[b][0]) for a, b in zip(members, members[1:], strict=False)), 0]
        for i, before, after in zip(members, shared, shared[1:], strict=False):
            if (left := max(before, after)) + right >= length:
                yield i, left, right


def _runs(text: Column, length: int) -> Column:
    step = PIECE

    @F.pandas_udf("array<struct<anchor: bigint, run: bigint, first: int, last: int, place: int>>")
    def runs(texts: pd.Series) -> pd.Series:
        names = ("anchor", "run", "first", "last", "place")
        return pd.Series([[dict(zip(names, row, strict=True)) for row in anchored_runs((t or "").encode(), GRAM, length, step).T.tolist()] for t in texts])

    return runs(text)


def _cut(length: int):
    """Rows of text and wanted runs, to the bytes on both sides of each anchor."""

    def cut(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for digest, text, wanted in zip(frame["digest"], frame["text"], frame["wanted"], strict=True):
                data = text.encode()
                yield pd.DataFrame([
                    (r["anchor"], r["parts"], digest, r["place"], data[r["first"] : r["place"]][::-1], data[r["place"] : r["last"] + length])
                    for r in wanted], columns=["anchor", "parts", "digest", "place", "before", "after"])

    return cut


def _compare(length: int):
    """Rows sorted by anchor and pair of parts, to spans; a group may span batches."""

    def spans(group: list[tuple]) -> list[tuple]:
        # Rows that repeat id and text were cut twice. Two runs of a long text may share
        # their place; they have fewer than ``length`` bytes in common.
        group = list({(g[1], g[2], len(g[3]), len(g[4])): g for g in group}.values())
        found = repeats_at_anchor([(g[3], g[4]) for g in group], length)
        return [(group[i][1], group[i][2] - left, group[i][2] + right) for i, left, right in found]

    def compare(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group, key = [], None
        for frame in frames:
            out = []
            for row in zip(zip(frame["anchor"], frame["pair"], strict=True), frame["digest"], frame["place"], frame["before"], frame["after"], strict=True):
                if row[0] != key:
                    out += spans(group)
                    group, key = [], row[0]
                group.append(row)
            yield pd.DataFrame(out, columns=["digest", "start", "end"])
        yield pd.DataFrame(spans(group), columns=["digest", "start", "end"])

    return compare


def repeated_spans(docs: DataFrame, length: int, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Spans (digest, start, end) that cover every string of ``length`` bytes standing more than once.

    ``digest`` names a text with such strings. Spans may overlap.
    """
    spark = docs.sparkSession
    out = new_run_dir(spark, "repeats")
    texts = docs.select(docs[id_col].alias("id"), _digest(docs[text_col]).alias("digest"), docs[text_col].alias("text")).where(
        F.octet_length("text") >= length)
    texts.select("id", "digest", F.explode(_runs(F.col("text"), length)).alias("r")).select("id", "digest", "r.*").write.parquet(f"{out}/runs")
    runs = spark.read.parquet(f"{out}/runs")
    counts = runs.groupBy("anchor", "run").agg(F.count("*").alias("n"))
    counts.join(counts.groupBy("anchor").agg(F.count("*").alias("kinds")), "anchor").where("n > 1 or kinds > 1").write.parquet(f"{out}/shared")
    # Both sides are plain tables, so that a frequent run's rows can be split.
    runs.join(spark.read.parquet(f"{out}/shared"), ["anchor", "run"]).write.parquet(f"{out}/repeated")
    repeated = spark.read.parquet(f"{out}/repeated")
    whole = repeated.where("n > 1").select("digest", F.col("first").alias("start"), (F.col("last") + length).alias("end"))
    # One run of each kind, where an anchor has several kinds.
    wanted = repeated.where("kinds > 1").groupBy("anchor", "run").agg(
        F.min(F.struct("digest", "id", "first", "last", "place", "kinds")).alias("one")).select(
        "one.digest", "one.id", F.struct("anchor", F.ceil(F.col("one.kinds") / PART).cast("int").alias("parts"), "one.first", "one.last", "one.place").alias("run")
    ).groupBy(F.col("digest").alias("of"), F.col("id").alias("of_id")).agg(F.collect_list("run").alias("wanted"))
    sides = texts.join(wanted, (F.col("digest") == F.col("of")) & F.col("id").eqNullSafe(F.col("of_id"))).select("digest", "text", "wanted").mapInPandas(
        _cut(length), "anchor bigint, parts int, digest binary, place int, before binary, after binary")
    part = F.pmod(F.hash("digest", "place"), F.col("parts"))
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda other: F.struct(F.least(part, other).alias("a"), F.greatest(part, other).alias("b")))
    compared = (
        sides.withColumn("pair", F.explode(pairs)).withColumn("pair", F.col("pair.a") * F.col("parts") + F.col("pair.b"))
        .repartition("anchor", "pair").sortWithinPartitions("anchor", "pair")
        .select("anchor", "pair", "digest", "place", "before", "after")
        .mapInPandas(_compare(length), "digest binary, start int, end int")
    )
    return whole.unionByName(compared)


def remove_repeats(docs: DataFrame, length: int = 400, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, n_bytes, n_removed, n_spans and the digest of the bytes that stay.

    Every byte goes that is covered by a string of ``length`` bytes standing anywhere else
    too; the first of several places goes like the others.
    """
    out = new_run_dir(docs.sparkSession, "repeats")
    repeated_spans(docs, length, id_col, text_col).groupBy("digest").agg(
        F.collect_set(F.struct("start", "end")).alias("spans")).write.parquet(f"{out}/spans")
    spans = docs.sparkSession.read.parquet(f"{out}/spans").withColumnRenamed("digest", "of")

    @F.pandas_udf("n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string")
    def removed(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([_without(t.encode(), s) for t, s in zip(texts, found, strict=True)],
                            columns=["n_bytes", "n_removed", "n_spans", "kept_sha256"])

    texts = docs.select(docs[id_col].alias("id"), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    return texts.join(spans, _digest(F.col("text")) == F.col("of"), "left").select(
        F.col("id").alias(id_col), removed("text", "spans").alias("r")).select(id_col, "r.*")


def _without(data: bytes, spans: Iterable | None) -> tuple[int, int, int, str]:
    kept, at, runs = hashlib.sha256(), 0, 0
    removed = 0
    for start, end in sorted((s["start"], s["end"]) for s in (spans if spans is not None else ())):
        if start > at or not runs:
            kept.update(data[at:start])
            runs += 1
            at = start
        removed += max(0, end - at)
        at = max(at, end)
    kept.update(data[at:])
    return len(data), removed, runs, kept.hexdigest()
