"""Drawing documents that resemble a target, by importance of their word sequences.

Every run of up to ``gram`` words is a feature, and the CRC-32 of its bytes names its
bucket. The distinct words of a few texts form an Aho-Corasick automaton, each between
two delimiters and with the CRC and length of its bytes as payload. One scan of a text
emits the payloads of its words in order, and those of neighbours are composed into the
payload of the whole run, so no run of words is ever put together as text.

A bucket gains by how much more frequent it is in the target than in the documents, and a
document weighs the sum over its features. Seeded Gumbel noise on top of the weights makes
the highest scores a random draw without replacement, likelier for heavier documents.

Null and empty texts have no features and weigh 0. Documents with few words aren't drawn.
"""

from __future__ import annotations

import zlib
from functools import cache

import ahocorasick
import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriprofile.llm.expressions import ascii_lower, content_key
from nutriprofile.llm.lineage import checkpointed
from nutriprofile.session import new_run_dir

#: What stands between words: ASCII characters other than letters and digits.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
#: Characters of text that share an automaton, which bounds its size beside a single text.
TOGETHER = 1 << 21
_SPACE = np.uint64(zlib.crc32(b" "))
#: CRC-32's polynomial, lowest power in the highest bit.
_POLYNOMIAL = np.uint64(0xEDB88320)


def _product(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Products of polynomials over two elements, modulo CRC-32's."""
    total, one = np.zeros_like(a), np.uint64(1)
    for power in range(32):
        total ^= b * (a >> np.uint64(31 - power) & one)
        b = (b >> one) ^ (_POLYNOMIAL * (b & one))
    return total


@cache
def _moved(length: int) -> int:
    """What a CRC is multiplied by when ``length`` more bytes follow."""
    if length < 2:
        return 1 << 31 - 8 * length
    half = np.full(1, _moved(length // 2), np.uint64)
    return int(_product(_product(half, half), np.full(1, _moved(length % 2), np.uint64))[0])


def run_payloads(crcs: np.ndarray, moves: np.ndarray, gram: int) -> np.ndarray:
    """CRCs of all runs of 1 to ``gram`` neighbouring words, with a space between words."""
    found, longer = [crcs], crcs
    for size in range(2, gram + 1):
        longer = _product(_product(longer[:-1], np.full(max(0, len(longer) - 1), _moved(1), np.uint64)) ^ _SPACE, moves[size - 1 :]) ^ crcs[size - 1 :]
        found.append(longer)
    return np.concatenate(found)


def word_buckets(texts: list[str], gram: int, buckets: int) -> list[tuple[int, np.ndarray]]:
    """Words and feature buckets of each text, whose words stand between single spaces."""
    words = sorted(set().union(*(t.split(" ") for t in texts)) - {""})
    if not words:
        return [(0, np.zeros(0, np.int32)) for _ in texts]
    automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
    for number, word in enumerate(words):
        automaton.add_word(f" {word} ", number)
    automaton.make_automaton()
    encoded = [w.encode() for w in words]
    crcs = np.array([zlib.crc32(w) for w in encoded], np.uint64)
    moves = np.array([_moved(len(w)) for w in encoded], np.uint64) if gram > 1 else crcs
    found = []
    for text in texts:
        seen = np.fromiter((number for _, number in automaton.iter(text)), np.int64)
        found.append((len(seen), (run_payloads(crcs[seen], moves[seen], gram) % np.uint64(buckets)).astype(np.int32)))
    return found


def features(text: Column, gram: int, buckets: int) -> Column:
    """Struct of a text's ``n_words`` and the ``buckets`` of its features."""

    @F.pandas_udf("n_words bigint, buckets array<int>")
    def found(texts: pd.Series) -> pd.DataFrame:
        part = texts.str.len().cumsum() // TOGETHER
        rows = [row for _, group in texts.groupby(part) for row in word_buckets(group.tolist(), gram, buckets)]
        return pd.DataFrame(rows, columns=["n_words", "buckets"])

    return found(F.concat(F.lit(" "), F.regexp_replace(ascii_lower(text), BETWEEN_WORDS, " "), F.lit(" ")))


def _counts(found: DataFrame, buckets: int) -> np.ndarray:
    counts = np.zeros(buckets, np.int64)
    for r in found.select(F.explode("buckets").alias("bucket")).groupBy("bucket").count().collect():
        counts[r["bucket"]] = r["count"]
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of a bucket's shares in the target and the documents."""
    n = len(documents)
    ratio = (target + 1) * float(documents.sum() + n) / ((documents + 1) * float(target.sum() + n))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def _ranked(scored: DataFrame, percent: int) -> DataFrame:
    """Adds ``rank`` to the highest ``percent`` of the rows, by score and then by id.

    Ranges of the order are numbered each on their own, behind the rows of those before.
    """
    order = [F.desc("score"), F.asc_nulls_last("id"), F.asc("row_key")]
    ranges = checkpointed(scored.repartitionByRange(*order).withColumn("range", F.spark_partition_id()))
    before = Window.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranges.groupBy("range").count().select(
        F.col("range").alias("of"), F.coalesce(F.sum("count").over(before), F.lit(0)).alias("offset"), F.sum("count").over(Window.partitionBy()).alias("total"))
    rank = F.col("offset") + F.row_number().over(Window.partitionBy("range").orderBy(*order))
    return ranges.join(F.broadcast(sizes), F.col("range") == F.col("of")).withColumn("rank", rank).withColumn(
        "rank", F.when(F.col("rank") <= F.floor(F.col("total") * percent / 100), F.col("rank"))).drop("range", "of", "offset", "total")


def importance_ranks(
    docs: DataFrame,
    target: DataFrame,
    percent: int = 10,
    gram: int = 1,
    buckets: int = 10_000,
    least_words: int = 20,
    seed: int = 2024,
    id_col: str = "doc_id",
    text_col: str = "text",
    target_text_col: str = "text",
) -> DataFrame:
    """One row per document: id, ``row_key``, n_features, weight, score, and ``rank`` if it is drawn.

    Drawn are ``percent`` of the documents with ``least_words`` words or more. ``row_key`` is
    the content key of id and text.
    """
    spark = docs.sparkSession
    out = new_run_dir(spark, "resampling")
    docs.select(docs[id_col].alias("id"), content_key(docs[id_col], docs[text_col]).alias("row_key"),
                features(docs[text_col], gram, buckets).alias("f")).select("id", "row_key", "f.*").write.parquet(f"{out}/features")
    found = spark.read.parquet(f"{out}/features")
    wanted = target.select(features(target[target_text_col], gram, buckets).alias("f")).select("f.buckets")
    gains = bucket_gains(_counts(found, buckets), _counts(wanted, buckets))

    @F.pandas_udf("bigint")
    def weights(rows: pd.Series) -> pd.Series:
        return pd.Series([int(gains[r].sum()) for r in rows], dtype="int64")

    drawn = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    noise = F.floor(-1000 * F.log(-F.log((drawn.cast("double") + 0.5) / float(1 << 32))))
    scored = checkpointed(found.select("id", "row_key", "n_words", F.size("buckets").cast("bigint").alias("n_features"), weights("buckets").alias("weight")).withColumn(
        "score", F.col("weight") + noise))
    few = scored.where(F.col("n_words") < least_words).withColumn("rank", F.lit(None).cast("bigint"))
    return _ranked(scored.where(F.col("n_words") >= least_words), percent).unionByName(few).select(
        F.col("id").alias(id_col), "row_key", "n_features", "weight", "score", F.col("rank").cast("bigint").alias("rank"))


def draw_documents(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", **options) -> DataFrame:
    """The drawn documents with all their columns; rows that repeat id and text come together."""
    drawn = importance_ranks(docs, target, id_col=id_col, text_col=text_col, **options).where("rank is not null")
    return docs.join(drawn.select(F.col("row_key").alias("drawn_key")), content_key(docs[id_col], docs[text_col]) == F.col("drawn_key"), "left_semi")
