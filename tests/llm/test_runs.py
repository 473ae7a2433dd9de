"""Runs of repeated words against a search over every period."""

import random
import re
from collections import Counter

import numpy as np
import pytest

from nutriprofile.llm import runs
from tests.llm.conftest import NAMES, SCHEMA


def runs_by_hand(words):
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    codes = np.array([numbers[w] for w in words], np.int64)
    found = {}
    for period in range(1, len(words) // 3 + 1):
        equal = np.concatenate([[0], codes[:-period] == codes[period:], [0]]).astype(np.int8)
        change = np.diff(equal)
        for start, stop in zip(np.flatnonzero(change == 1), np.flatnonzero(change == -1), strict=True):
            if (length := int(stop - start) + period) >= max(24, 3 * period):
                found.setdefault((int(start), length), period)
    return sorted((start, length, period) for (start, length), period in found.items())


def collapsed_by_hand(words):
    gone = {i for start, length, period in runs_by_hand(words) for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


@pytest.fixture(scope="module")
def repetitive():
    draw = random.Random(3)
    few = [draw.choice("ab") for _ in range(3000)]
    chapter = [f"w{draw.randrange(500)}" for _ in range(1300)]
    nested = (["x", "y"] * 13 + ["z"]) * 9
    return [
        "a " * 23, "a " * 24, "a b c " * 8, "a b c " * 7 + "a b", "la " * 7000,
        " ".join(few), " ".join(chapter * 5 + few[:40]), " ".join(["start", *chapter[:600] * 9, "end"] + ["again", "and"] * 40),
        " ".join(nested), " ".join(nested * 30), "one\ttwo\n\x0bthree " * 12 + "one  two   three",
    ]


def test_runs_are_all_found_and_removed(spark, docs, texts, repetitive):
    made = spark.createDataFrame([(i, t, "en", "a", "d", 0, "s", [1], (1,), 0.5) for i, t in enumerate(repetitive, 100)], SCHEMA)
    found = Counter((r["doc_id"], tuple(map(tuple, r["runs"])), r["text"]) for r in runs.collapse_runs(docs.unionByName(made)).collect())
    expected = Counter()
    for i, text in [(i, t) for i, t, *_ in texts] + list(enumerate(repetitive, 100)):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        expected[i, tuple(runs_by_hand(words)), collapsed_by_hand(words)] += 1
    assert found == expected


def test_no_documents_give_no_runs(no_docs):
    assert no_docs.columns == NAMES
    assert runs.collapse_runs(no_docs).collect() == []
