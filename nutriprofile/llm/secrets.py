"""Secrets in texts: known forms, and strings that look random.

Known forms are patterns. For the rest, two Markov models of characters are trained from
labelled samples, one of random strings and one of ordinary identifiers. A long token is
reported if the first makes it likelier than the second does by enough for each of its
characters.

Spans are (start, end, kind) in characters, the end exclusive. Matches of a kind don't
overlap; a secret may be reported by several kinds. Null and empty texts have none.
"""

from __future__ import annotations

import math
from string import ascii_letters, digits

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nutriprofile.functions.staging import computed_once
from nutriprofile.llm.expressions import let

#: Kind, pattern, group that has to be long enough, and its least length.
FORMS = [
    ("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    ("access", r"AKIA[A-Z0-9]+", 0, 20),
    # The same runs as [0-9a-f]+ would give, without every single letter in between.
    ("hex", r"[0-9a-f]{24,}", 0, 24),
]
RANDOM = "random"
KINDS = [kind for kind, *_ in FORMS] + [RANDOM]

TOKEN = r"[A-Za-z0-9+/_-]{20,}"
IDENTIFIER = r"[A-Za-z0-9_-]{8,}"
ALPHABET = ascii_letters + digits + "+/_-"
#: Characters outside the alphabet share place 0.
WIDTH = len(ALPHABET) + 1
RUN = 64


def running_sums(values: Column) -> Column:
    """For each element of an array of integers, the sum of it and all before it.

    Sums are taken within runs of ``RUN`` elements and over the runs before, so that long
    arrays stay cheap.
    """
    def total(part: Column) -> Column:
        return F.aggregate(part, F.lit(0), lambda a, x: a + x)

    def over_runs(v: Column) -> Column:
        runs = F.transform(F.sequence(F.lit(0), F.floor((F.size(v) - 1) / RUN).cast("int")), lambda r: total(F.slice(v, r * RUN + 1, RUN)))
        before = let(runs, lambda t: F.transform(t, lambda _, r: total(F.slice(t, 1, r))))
        return let(before, lambda b: F.transform(v, lambda _, i: b[F.floor(i / RUN).cast("int")] + total(
            F.slice(v, i - i % RUN + 1, i % RUN + 1))))

    return let(values, over_runs)


def pattern_spans(text: Column, pattern: str, kind: str, long_enough: Column) -> Column:
    """Spans of all matches from the left; ``long_enough`` is an array of booleans, one a match.

    The texts between matches tell where each begins.
    """
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    between = F.split(text, pattern, -1)
    none = F.array().cast("array<struct<start: int, order: int, end: int, kind: string>>")

    def spans(matches: Column) -> Column:
        lengths = F.zip_with(F.slice(between, 1, F.size(matches)), matches, lambda gap, m: F.char_length(gap) + F.char_length(m))
        made = F.zip_with(running_sums(lengths), matches, lambda end, m: F.struct(
            (end - F.char_length(m)).alias("start"), F.lit(KINDS.index(kind)).alias("order"), end.alias("end"), F.lit(kind).alias("kind")))
        kept = F.filter(F.arrays_zip(made.alias("span"), long_enough.alias("keep")), lambda x: x["keep"])
        return F.when(F.size(matches) > 0, F.transform(kept, lambda x: x["span"])).otherwise(none)

    return let(found, spans)


def form_spans(text: Column) -> Column:
    """Spans of the known forms."""
    return F.concat(*[
        pattern_spans(text, pattern, kind, F.transform(
            F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), _at_least(length)))
        for kind, pattern, group, length in FORMS])


def _at_least(length: int):
    return lambda m: F.char_length(m) >= length


def _places(token: Column) -> Column:
    """Each character's place in the alphabet, from 1."""
    return F.transform(F.split(token, ""), lambda c: F.position(c, F.lit(ALPHABET)))


def labelled_strings(docs: DataFrame, texts: int = 20_000, text_col: str = "text") -> DataFrame:
    """Samples (value, secret) from about ``texts`` texts, chosen by a hash.

    Values of the known forms are secrets; other words of eight characters or more are
    ordinary identifiers.
    """
    share = min(1.0, texts / max(1, docs.count()))
    text = F.coalesce(docs[text_col], F.lit(""))
    chosen = docs.select(text.alias("text")).where(F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share * 1_000_000)
    rest = F.col("text")
    for _, pattern, _, _ in FORMS:
        rest = F.regexp_replace(rest, pattern, " ")
    secrets = F.filter(F.flatten(F.array(*[
        F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) for _, pattern, group, _ in FORMS])), _at_least(20))
    return chosen.select(F.explode(F.concat(
        F.transform(secrets, lambda s: F.struct(s.alias("value"), F.lit(True).alias("secret"))),
        F.transform(F.regexp_extract_all(rest, F.lit(IDENTIFIER), F.lit(0)), lambda s: F.struct(s.alias("value"), F.lit(False).alias("secret"))),
    )).alias("sample")).select("sample.*")


def train_ratios(samples: DataFrame) -> list[float]:
    """For each pair of neighbouring characters, how much likelier it is in random strings.

    Logarithms of the ratio of the two models' transition probabilities, for the pair
    (a, b) at a * WIDTH + b. Only pair counts reach the driver.
    """
    pairs = samples.select("secret", _places(F.col("value")).alias("p")).select("secret", F.explode(
        F.zip_with(F.slice("p", 1, F.size("p") - 1), F.slice("p", 2, F.size("p")), lambda a, b: a * WIDTH + b)).alias("pair"))
    counts = {True: [1.0] * WIDTH**2, False: [1.0] * WIDTH**2}
    for row in pairs.groupBy("secret", "pair").count().collect():
        counts[row["secret"]][row["pair"]] += row["count"]
    logs = {}
    for secret, c in counts.items():
        totals = [sum(c[a * WIDTH : (a + 1) * WIDTH]) for a in range(WIDTH)]
        logs[secret] = [math.log(n / totals[i // WIDTH]) for i, n in enumerate(c)]
    return [r - o for r, o in zip(logs[True], logs[False], strict=True)]


def randomness(token: Column, ratios: list[float]) -> Column:
    """Mean log-likelihood ratio of a token's characters; above 0 it is likelier random."""
    # One literal, which the optimizer parses once.
    table = F.split(F.lit(" ".join(f"{x:.4f}" for x in ratios)), " ").cast("array<double>")
    return let(_places(token), lambda p: F.aggregate(
        F.zip_with(F.slice(p, 1, F.size(p) - 1), F.slice(p, 2, F.size(p)), lambda a, b: table[a * WIDTH + b]),
        F.lit(0.0), lambda total, x: total + x) / (F.size(p) - 1))


def scan_secrets(docs: DataFrame, ratios: list[float], least: float = 0.5, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: id, and spans in order of start, then kind."""
    text = docs.select(docs[id_col].alias(id_col), F.coalesce(docs[text_col], F.lit("")).alias("text"))
    tokens = F.regexp_extract_all("text", F.lit(TOKEN), F.lit(0))
    random = pattern_spans(F.col("text"), TOKEN, RANDOM, F.transform(tokens, lambda t: randomness(t, ratios) >= least))
    found = text.select(id_col, F.array_sort(F.concat(form_spans(F.col("text")), random)).alias("spans"))
    return computed_once(found, ["spans"])
