"""Language identification with averaged embeddings of hashed subwords.

Each pair and triple of neighbouring letters has an embedding; a text is the mean of its
embeddings, and a linear softmax over that mean gives a probability for each language.
Embeddings and weights are fitted together by stochastic gradient descent on a bounded
sample of labelled texts. Part of the sample calibrates the model: it sets the temperature
of the softmax, and the score below which a prediction is rejected.

Predictions read whole texts, in pieces of bounded size. A null text or one without any
letter is ``und`` with score 0, and so is every text if nothing was labelled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
BUCKET_BITS = 14
DIMENSIONS = 16
PIECE = 1 << 20
#: Share of a label that training spreads over all languages, so that scores stay honest.
SMOOTHING = 0.05
_FACTORS = np.array([2654435761, 2246822519, 3266489917], np.uint32)


@cache
def _letters() -> np.ndarray:
    """For each code point, whether it is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def subwords(piece: str) -> np.ndarray:
    """Buckets of all letter pairs and triples; anything between words counts as one space."""
    codes = np.frombuffer(f" {piece.lower()} ".encode("utf-32-le"), np.uint32)
    letter = _letters()[codes]
    if not letter.any():
        return np.zeros(0, np.uint32)
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    keep[0] = True
    codes = np.where(letter, codes, np.uint32(32))[keep]
    pairs = codes[:-1] * _FACTORS[0] ^ codes[1:] * _FACTORS[1]
    triples = pairs[:-1] * _FACTORS[2] + codes[2:] * _FACTORS[0]
    return np.concatenate([pairs, triples]) >> np.uint32(32 - BUCKET_BITS)


@dataclass(frozen=True)
class LanguageModel:
    """Languages, the logits that each bucket adds to their mean, and the least score accepted."""

    languages: tuple[str, ...]
    logits: np.ndarray
    threshold: float

    def predict(self, text: str | None) -> tuple[str, float]:
        total, count = np.zeros(len(self.languages)), 0
        for at in range(0, len(text or ""), PIECE):
            found = subwords(text[at : at + PIECE])
            # As counts, where a text has more subwords than there are buckets.
            total += (np.bincount(found, minlength=len(self.logits)) @ self.logits if len(found) > len(self.logits)
                      else self.logits[found].sum(axis=0))
            count += len(found)
        if not count or not self.languages:
            return UNKNOWN, 0.0
        p = _softmax(total / count)
        return self.languages[int(p.argmax())], float(p.max())


def _softmax(x: np.ndarray) -> np.ndarray:
    e = np.exp(x - x.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def fit(texts: list[str], labels: list[str], epochs: int = 8, rate: float = 2.0, rejected: float = 0.001, seed: int = 7) -> LanguageModel:
    """Fit on four fifths of the texts and calibrate on the rest.

    The threshold rejects at most the share ``rejected`` of the texts that were predicted
    rightly. It is no higher than a fifth of the way from chance to certainty, so that texts
    in two of the languages stay.
    """
    languages = tuple(sorted(set(labels)))
    known = [(np.unique(s, return_counts=True), languages.index(y)) for t, y in zip(texts, labels, strict=True) if len(s := subwords(t))]
    if not known:
        return LanguageModel((), np.zeros((1 << BUCKET_BITS, 0)), 0.0)
    random = np.random.default_rng(seed)
    known = [known[i] for i in random.permutation(len(known))]
    held, learnt = known[: len(known) // 5], known[len(known) // 5 :]
    embeddings = random.normal(0, 0.1, (1 << BUCKET_BITS, DIMENSIONS))
    weights = np.zeros((DIMENSIONS, len(languages)))
    steps, step = epochs * len(learnt), 0
    for _ in range(epochs):
        for i in random.permutation(len(learnt)):
            (buckets, counts), y = learnt[i]
            share = counts / counts.sum()
            mean = share @ embeddings[buckets]
            error = _softmax(mean @ weights)
            error -= SMOOTHING / len(languages)
            error[y] -= 1 - SMOOTHING
            slope = weights @ error
            pace = rate * (1 - step / steps)
            weights -= pace * np.outer(mean, error)
            embeddings[buckets] -= pace * np.outer(share, slope)
            step += 1
    logits = embeddings @ weights
    held = held or learnt
    means = np.array([c @ logits[b] / c.sum() for (b, c), _ in held])
    truth = np.array([y for _, y in held])
    rows = np.arange(len(truth))
    # Never sharper than trained, else texts unlike any learnt one score high too.
    scale = min((0.1, 0.25, 0.5, 0.75, 1), key=lambda s: -np.log(_softmax(means * s)[rows, truth] + 1e-12).mean())
    p = _softmax(means * scale)
    right = p.max(axis=1)[p.argmax(axis=1) == truth]
    chance = 1 / len(languages)
    highest = chance + (1 - chance) / 5
    return LanguageModel(languages, logits * scale, min(highest, float(np.quantile(right, rejected))) if len(right) else 0.0)


def train(docs: DataFrame, text_col: str = "text", label_col: str = "lang", rows_per_language: int = 1500, longest: int = 30_000) -> LanguageModel:
    """Fit on about ``rows_per_language`` different labelled texts of each language.

    Only these reach the driver, each once however many copies there are. They are chosen by
    a hash of the text, among texts of up to ``longest`` characters.
    """
    labelled = docs.select(docs[text_col].alias("text"), docs[label_col].cast("string").alias("label")).where("label is not null")
    counts = {r["label"]: r["count"] for r in labelled.select("label", F.xxhash64("text")).distinct().groupBy("label").count().collect()}
    if not counts:
        return fit([], [])
    share = F.create_map(*[F.lit(x) for k, n in counts.items() for x in (k, min(1.0, rows_per_language / n))])
    drawn = F.pmod(F.xxhash64("text"), F.lit(1_000_000)) < share[F.col("label")] * 1_000_000
    sample = labelled.where((F.char_length("text") <= longest) & drawn).distinct().toPandas().sort_values(["label", "text"])
    return fit(sample["text"].tolist(), sample["label"].tolist())


def identify(text: Column, model: LanguageModel) -> Column:
    """Struct of the predicted ``lang``, its ``score`` from 0 to 1, and whether it is ``rejected``."""

    @F.pandas_udf("lang string, score double, rejected boolean")
    def predictions(texts: pd.Series) -> pd.DataFrame:
        found = pd.DataFrame([model.predict(t) for t in texts], columns=["lang", "score"])
        return found.assign(rejected=(found["lang"] == UNKNOWN) | (found["score"] < model.threshold))

    return predictions(text)


def keep_identified(docs: DataFrame, model: LanguageModel, text_col: str = "text") -> DataFrame:
    """The documents whose language the model is sure of, with all their columns."""
    return docs.where(~identify(docs[text_col], model)["rejected"])
