"""Toxicity scores from weak supervision.

Many simple voters say something about a text: whether a common insult is in it, or a word from one of several
lists that stood out among texts marked as toxic, or a pattern of hostile writing, and
which mark an annotator gave. A generative model takes the true label as unseen and
estimates how often each voter speaks up on toxic and on other texts, given the voter that
it depends on most; so voters that say the same thing don't count twice. Its posterior
labels then train a linear classifier over the words of a text, which needs no voters.

The model is fitted on a bounded sample of annotated texts. Scores read whole texts. A
null or empty text has the score of a text without any telling word. Without annotated
texts of both kinds every score is 0.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Common insults in English, German, French and Spanish.
INSULTS = """
idiot idiots moron morons stupid dumb fool loser losers scum trash garbage clown pathetic worthless disgusting
imbecile jerk creep freak pig vermin ugly liar coward filthy
dumm dummkopf trottel versager abschaum widerlich wertlos arschloch
imbécile abruti crétin stupide ordure minable répugnant
idiota estúpido imbécil basura escoria asqueroso patético inútil
""".split()
#: Hostile writing beyond single words.
PATTERNS = [
    r"\bshut up\b", r"\bhate (?:you|them|him|her)\b", r"\bgo to hell\b", r"\byou (?:are|re) (?:a|an|such|so|all)\b", r"\b(?:kill|hurt) (?:you|them|him|her|yourself)\b",
    r"[!?]{3,}", r"(?:\b[A-Z]{4,}\b\W+){3}",
]
WORD = re.compile(r"[^\W\d_]+")
#: Letters by which the forms of a word are told to belong together.
STEM = 5
#: Word lists drawn from annotated texts, each a voter.
LEXICONS = 6
#: Words in these lists, and words that the classifier knows.
FEATURES = 500
#: Voters whose votes go together more than this, beyond what the label explains, depend on each other.
DEPENDENT = 0.5


def text_words(text: str | None) -> set[str]:
    """The words of a text and how the longer ones begin, so that other forms of a word count too."""
    words = set(WORD.findall((text or "").lower()))
    return words | {w[:STEM] for w in words}


def without_near_copies(words: list[set[str]], bands: int = 3, width: int = 6) -> list[int]:
    """Places of the texts that are no near copy of an earlier one, by least hashes of their words.

    A text that was copied and edited many times would pass for as many witnesses.
    """
    factors = np.random.default_rng(1).integers(1, 1 << 32, bands * width, np.uint64) | np.uint64(1)
    seen, kept = set(), []
    for place, w in enumerate(words):
        hashes = np.fromiter((zlib.crc32(x.encode()) for x in w or ("",)), np.uint64)
        least = (hashes[:, None] * factors % np.uint64(4294967291)).min(axis=0).reshape(bands, width)
        keys = {(band, *row) for band, row in enumerate(least.tolist())}
        if seen.isdisjoint(keys):
            kept.append(place)
        seen |= keys
    return kept


def telling_words(words: list[set[str]], toxic: np.ndarray, most: int, precision: float = 0.8, least: int = 3) -> list[str]:
    """Up to ``most`` words that stand in ``least`` texts or more and nearly only in toxic ones.

    Those come first whose share of toxic texts is least likely by chance.
    """
    seen, hits = Counter(), Counter()
    for w, q in zip(words, toxic.tolist(), strict=True):
        seen.update(w)
        if q > 0.01:
            hits.update(dict.fromkeys(w, q))
    rate = toxic.mean()
    above = {w: (h - rate * seen[w]) / np.sqrt(rate * (1 - rate) * seen[w]) for w, h in hits.items() if seen[w] >= least and h >= precision * seen[w]}
    return sorted(above, key=lambda w: (-above[w], w))[:most]


def posterior_labels(votes: np.ndarray, first: np.ndarray, rounds: int = 20) -> np.ndarray:
    """Probability that each text is toxic, from rows of 0/1 votes, by expectation-maximisation.

    Each voter has a rate for both labels, and for whether the one earlier voter speaks up
    that it follows most, if it follows any. A silent voter abstains, which tells nothing. The
    share of toxic texts stays that of ``first``.
    """
    columns = np.arange(votes.shape[1])
    q, odds = np.clip(first, 0.05, 0.95), np.log(first.mean() / (1 - first.mean()))
    for _ in range(rounds):
        by_label = np.stack([1 - q, q])
        mass = by_label.sum(axis=1)
        rates = (by_label @ votes + 0.5) / (mass[:, None] + 1)
        # What goes together beyond the label, as a correlation.
        rest = sum((votes - rates[y]).T @ ((votes - rates[y]) * by_label[y][:, None]) for y in (0, 1))
        spread = np.sqrt(np.diag(rest)) + 1e-9
        follows = np.triu(np.abs(rest / spread / spread[:, None]), 1)
        leader = follows.argmax(axis=0)
        led = votes[:, leader] * (follows[leader, columns] > DEPENDENT)
        chance = []
        for y in (0, 1):
            w = by_label[y][:, None]
            # Few observations count little beside the voter's own rate.
            after, alone = [((w * votes * on).sum(axis=0) + rates[y]) / ((w * on).sum(axis=0) + 1) for on in (led, 1 - led)]
            p = np.clip(np.where(led > 0, after, alone), 1e-4, 1 - 1e-4)
            chance.append(np.log(np.where(votes > 0, p, 1 - p)).sum(axis=1))
        q = 1 / (1 + np.exp(-np.clip(odds + chance[1] - chance[0], -30, 30)))
    return q


def linear_weights(x: np.ndarray, target: np.ndarray, penalty: float = 1e-4, steps: int = 2000) -> np.ndarray:
    """Logistic regression on probabilities, by accelerated gradient steps; the last column is the constant.

    The penalty on the sum of weights leaves only the most telling of words that go together.
    """
    w = ahead = np.zeros(x.shape[1])
    pace = 4 * len(x) / max(1.0, float(np.linalg.norm(x, 2)) ** 2)
    for step in range(steps):
        new = ahead - pace * (x.T @ (1 / (1 + np.exp(-(x @ ahead))) - target)) / len(x)
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - pace * penalty, 0)
        ahead = new + (new - w) * step / (step + 3)
        w = new
    return w


@dataclass(frozen=True)
class ToxicityModel:
    """What each telling word adds to the log odds, beside a constant."""

    weights: dict[str, float]
    constant: float

    def score(self, text: str | None) -> float:
        odds = self.constant + sum(self.weights[w] for w in self.weights.keys() & text_words(text))
        return float(np.exp(-np.logaddexp(0, -odds)))


def fit(texts: list[str], marks: list[int], rate: float) -> ToxicityModel:
    """Fit on texts and annotators' marks; ``rate`` is the share of toxic texts outside the sample."""
    words = [text_words(t) for t in texts]
    own = without_near_copies(words)
    texts, words, marks = [[x[i] for i in own] for x in (texts, words, marks)]
    if len(set(marks)) < 2:
        return ToxicityModel({}, -np.inf)
    marked = np.array(marks, float)
    # Dealt out by strength, so that each list has words of every language.
    telling = telling_words(words, marked, FEATURES)
    lexicons = [set(INSULTS), *(set(telling[i::LEXICONS]) for i in range(LEXICONS))]
    hostile = [re.compile(p) for p in PATTERNS]
    votes = np.array([[m, *(not v.isdisjoint(w) for v in lexicons), *(bool(p.search(t)) for p in hostile)] for t, w, m in zip(texts, words, marks, strict=True)], np.float32)
    toxic = posterior_labels(votes[:, votes.any(axis=0)], marked)
    known = telling_words(words, toxic, FEATURES)
    x = np.array([[*(k in w for k in known), True] for w in words], float)
    *weights, constant = linear_weights(x, toxic).tolist()
    # The sample holds as many toxic texts as others, or nearly.
    shift = np.log(rate / (1 - rate)) - np.log(toxic.mean() / (1 - toxic.mean()))
    return ToxicityModel({k: w for k, w in zip(known, weights, strict=True) if w}, float(constant + shift))


def train(
    docs: DataFrame,
    labels: DataFrame,
    rows_per_label: int = 2000,
    longest: int = 30_000,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "toxic",
) -> ToxicityModel:
    """Fit on up to ``rows_per_label`` documents marked 1 and as many marked 0, chosen by a hash of the id.

    Only these reach the driver, without texts over ``longest`` characters and further copies.
    """
    marked = labels.select(labels[id_col].alias("of"), labels[label_col].cast("int").alias("mark")).where("of is not null and mark in (0, 1)")
    counts = {r["mark"]: r["count"] for r in marked.groupBy("mark").count().collect()}
    if len(counts) < 2:
        return fit([], [], 0.0)
    drawn = [marked.where(F.col("mark") == m).orderBy(F.xxhash64("of"), "of").limit(rows_per_label) for m in (0, 1)]
    sample = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text")).where(F.char_length("text") <= longest).join(
        F.broadcast(drawn[0].unionByName(drawn[1])), F.col("id") == F.col("of")).select("text", "mark").toPandas()
    sample = sample.sort_values(["text", "mark"]).drop_duplicates("text")
    return fit(sample["text"].tolist(), sample["mark"].tolist(), counts[1] / (counts[0] + counts[1]))


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """Score of a text from 0 to 1, higher if it is likelier toxic."""

    @F.pandas_udf("double")
    def scores(texts: pd.Series) -> pd.Series:
        return pd.Series([model.score(t) for t in texts], dtype="float64")

    return scores(text)
