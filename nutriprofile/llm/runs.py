"""Stretches of a text that repeat the same few words at least three times over.

A text is cut into overlapping tiles, once for each octave of periods and the wider the
longer these are; the octaves below ``LOW`` share their tiles. Each tile is solved on its
own. Its words are compared from boundaries that lie one period apart: the Z-functions of
a boundary, forwards and backwards, say for each period of the octave how far the words
on both sides go on repeating. What the tiles find of one run overlaps, so the parts meet
by text and period and are joined there.

A run is a stretch of at least ``LEAST`` words and three periods whose words recur one
period on, with the smallest such period, and as long as it can be. Words are told apart
by 64-bit hashes. Null and empty texts have no runs.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from nutriprofile.llm.expressions import SPACED_WORD, content_key, let
from nutriprofile.llm.lineage import checkpointed

#: Fewest words of a run.
LEAST = 24
#: Periods below this share their tiles; each octave above has its own.
LOW = 512
#: New words of a tile, in multiples of the longest period that it looks for.
STRIDE = 8
#: Words compared at once, which bounds the memory beside a single tile.
TOGETHER = 1 << 19
_BASE = 0x9E3779B97F4A7C15


def _tiles(hashes: Column) -> Column:
    """Array of tiles (longest, start, words) of an array of hashes; periods are below ``longest``."""
    n = F.size(hashes)

    def tile(longest: Column, number: Column) -> Column:
        # Neighbours share two periods of places and one more of words to compare with.
        start = number * longest * STRIDE
        return F.struct(longest.alias("longest"), start.alias("start"), F.slice(hashes, start + 1, longest * (STRIDE + 3)).alias("words"))

    octaves = F.when(n < 3 * LOW, 0).otherwise(F.floor(F.log2(n / (3 * LOW))) + 1).cast("int")
    longest = F.transform(F.sequence(F.lit(0), octaves), lambda k: (F.lit(LOW) * F.pow(F.lit(2), k)).cast("int"))
    return F.flatten(F.transform(longest, lambda p: F.transform(
        F.sequence(F.lit(0), F.greatest(F.lit(0), F.ceil((n - 2 * p) / (p * STRIDE)) - 1).cast("int")), lambda t: tile(p, t))))


@cache
def _least_factors(below: int) -> np.ndarray:
    """The least prime factor of each number; 1 of 0 and 1."""
    least = np.ones(below, np.int64)
    for p in range(2, below):
        if least[p] == 1:
            if p * p >= below:
                rest = np.flatnonzero(least == 1)[2:]
                least[rest] = rest
                break
            multiples = least[p::p]
            multiples[multiples == 1] = p
    return least


class _Comparison:
    """Tells whether stretches of words are equal, by running sums of hashes."""

    def __init__(self, words: np.ndarray):
        steps = np.full(len(words) + 1, _BASE, np.uint64)
        steps[0] = 1
        self.powers = np.multiply.accumulate(steps)
        self.sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(words * self.powers[:-1])])

    def blocks(self, length: int) -> np.ndarray:
        """One number for each block of ``length`` words, in rows of ``length``; equal for equal blocks."""
        found = (self.sums[length:] - self.sums[:-length]) * self.powers[length:][::-1]
        return np.pad(found, (0, -len(found) % length)).reshape(-1, length)

    def same(self, a: np.ndarray, b: np.ndarray, length: np.ndarray) -> np.ndarray:
        """Whether the ``length`` words from ``a`` on equal those from ``b`` on, which comes later."""
        return (self.sums[a + length] - self.sums[a]) * self.powers[b - a] == self.sums[b + length] - self.sums[b]

    def reach(self, at: np.ndarray, period: np.ndarray, forwards: bool) -> np.ndarray:
        """Values of the Z-functions at ``at``: for how many words to one side the next period repeats them."""
        low = np.zeros(len(at), np.int64)
        high = len(self.sums) - 1 - at - period if forwards else at.copy()
        while (open_ := low < high).any():
            middle = (low + high + 1) // 2
            start = at if forwards else at - middle
            equal = self.same(start, start + period, middle)
            low = np.where(open_ & equal, middle, low)
            high = np.where(open_ & ~equal, middle - 1, high)
        return low


def repeating_stretches(words: np.ndarray, longest: int) -> np.ndarray:
    """Rows (start, stop, period): each word of a stretch equals the one ``period`` later.

    Stretches are two periods long at least, as long as they can be, and ``period`` is the
    smallest. Periods run up to ``longest``, from half of it if it is above ``LOW``.
    """
    compared = _Comparison(words)
    found = [np.zeros((0, 3), np.int64)]
    octave = longest // 2 if longest > LOW else 4
    while octave < longest:
        block = max(8, octave)
        if len(words) < 2 * block:
            break
        blocks = compared.blocks(block)
        # A long enough stretch holds a whole block from one boundary to the next.
        equal = blocks[:-1, :1] == blocks[1:] if octave >= 8 else blocks[:, :1] == blocks[:, 1:]
        row, column = np.nonzero(equal)
        at, period = row * block, column + (block if octave >= 8 else 1)
        fits = at + period + block <= len(words)
        at, period = at[fits], period[fits]
        start = at - compared.reach(at, period, forwards=False)
        stop = at + compared.reach(at, period, forwards=True)
        whole = stop - start >= np.maximum(2 * period, LEAST - period)
        found.append(np.unique(np.stack([start, stop, period], axis=1)[whole], axis=0))
        octave *= 2
    return _with_least_period(np.concatenate(found), compared, longest)


def _with_least_period(found: np.ndarray, compared: _Comparison, longest: int) -> np.ndarray:
    """Leaves out stretches whose first period itself repeats something shorter."""
    start, _, period = found.T
    least, factors, rest = np.ones(len(found), bool), _least_factors(longest), period
    while (rest > 1).any():
        factor = factors[rest]
        shorter = period // factor
        least &= (factor == 1) | ~compared.same(start, start + shorter, period - shorter)
        rest = rest // factor
    return found[least]


def _solve(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Tiles to the parts of runs in them: (row_key, period, start, stop) in the text's own places."""
    random = np.random.default_rng(0)
    for batch in batches:
        tiles = batch.column("words")
        offsets, words = tiles.offsets.to_numpy(), tiles.values.to_numpy(zero_copy_only=False).view(np.uint64)
        longest, starts = batch.column("longest").to_numpy(), batch.column("start").to_numpy()
        for size in np.unique(longest):
            rows = np.flatnonzero(longest == size)
            weight = np.cumsum(offsets[rows + 1] - offsets[rows]) // TOGETHER
            for part in np.split(rows, np.flatnonzero(np.diff(weight)) + 1):
                # A word of its own after each tile keeps stretches inside.
                ends = random.integers(0, 1 << 63, (len(part), 1), np.uint64)
                joined = np.concatenate([x for i, end in zip(part, ends, strict=True) for x in (words[offsets[i] : offsets[i + 1]], end)])
                begins = np.concatenate([[0], np.cumsum(offsets[part + 1] - offsets[part] + 1)])
                found = repeating_stretches(joined, int(size))
                tile = np.searchsorted(begins, found[:, 0], side="right") - 1
                shift = starts[part[tile]] - begins[tile]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("row_key").take(pa.array(part[tile])), pa.array(found[:, 2]), pa.array(found[:, 0] + shift), pa.array(found[:, 1] + shift)],
                    names=["row_key", "period", "start", "stop"])


def _joined(parts: DataFrame, keys: list[str], start: str, stop: str) -> DataFrame:
    """Adds ``stretch``, a number shared by the rows of ``keys`` that overlap or touch."""
    order = Window.partitionBy(*keys).orderBy(start, stop)
    before = F.max(stop).over(order.rowsBetween(Window.unboundedPreceding, -1))
    return parts.withColumn("apart", F.coalesce(F.col(start) > before, F.lit(True)).cast("int")).withColumn(
        "stretch", F.sum("apart").over(order.rowsBetween(Window.unboundedPreceding, 0))).drop("apart")


def find_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per run: ``row_key`` (the content key of id and text), start, length and period in words."""
    hashes = F.transform(F.regexp_extract_all(docs[text_col], F.lit(SPACED_WORD), F.lit(0)), lambda w: F.xxhash64(w))
    tiles = let(hashes, lambda h: F.when(F.size(h) >= LEAST, _tiles(h)))
    parts = docs.select(content_key(docs[id_col], docs[text_col]).alias("row_key"), F.explode(tiles).alias("tile")).select(
        "row_key", "tile.*").mapInArrow(_solve, "row_key struct<col1: bigint, col2: int>, period bigint, start bigint, stop bigint")
    return _joined(parts, ["row_key", "period"], "start", "stop").groupBy("row_key", "period", "stretch").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop")).select(
        "row_key", "start", (F.col("stop") - F.col("start") + F.col("period")).alias("length"), "period")


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, ``runs`` (start, length, period) in order, and the text without repetition.

    Of each run the first period stays; a word that another run repeats goes all the same.
    The words that stay are joined by single spaces. A document without id is kept too.
    """
    runs = find_runs(docs, id_col, text_col).withColumns({
        "gone": F.col("start") + F.col("period"), "back": F.col("start") + F.col("length")})
    gaps = _joined(runs, ["row_key"], "gone", "back").groupBy("row_key", "stretch").agg(
        F.struct(F.min("gone").alias("gone"), F.max("back").alias("back")).alias("gap"), F.collect_list(F.struct("start", "length", "period")).alias("runs"))
    # Written, so that the join below reads plain tables.
    found = checkpointed(gaps.groupBy(F.col("row_key").alias("of")).agg(
        F.array_sort(F.collect_list("gap")).alias("gaps"), F.array_sort(F.flatten(F.collect_list("runs"))).alias("runs")))
    texts = docs.select(docs[id_col].alias("id"), content_key(docs[id_col], docs[text_col]).alias("row_key"), docs[text_col].alias("text"))
    words = F.regexp_extract_all(F.coalesce("text", F.lit("")), F.lit(SPACED_WORD), F.lit(0))
    last = F.struct(F.lit((1 << 31) - 1).cast("bigint").alias("gone"), F.lit(0).cast("bigint").alias("back"))

    def kept(w: Column) -> Column:
        """The words before each gap, from the end of the one before it."""
        return F.flatten(F.transform(F.concat("gaps", F.array(last)), lambda gap, i: let(
            F.coalesce(F.get("gaps", i - 1)["back"], F.lit(0)).cast("int"), lambda at: F.slice(w, at + 1, gap["gone"].cast("int") - at))))

    return texts.join(found, F.col("row_key") == F.col("of"), "left").select(
        F.col("id").alias(id_col),
        F.coalesce("runs", F.array().cast("array<struct<start: bigint, length: bigint, period: bigint>>")).alias("runs"),
        F.array_join(let(words, lambda w: F.when(F.col("gaps").isNull(), w).otherwise(kept(w))), " ").alias(text_col))
