"""Importance resampling against features put together as text."""

import hashlib
import math
import re
import zlib
from collections import Counter

import numpy as np
import pytest

from nutriprofile.llm import resampling
from tests.llm.conftest import NAMES, PASSAGE


def features_by_hand(text, gram, buckets):
    lowered = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return len(words), Counter(
        zlib.crc32(" ".join(words[i : i + n]).encode()) % buckets for n in range(1, gram + 1) for i in range(len(words) - n + 1))


@pytest.mark.parametrize("gram", [1, 3])
def test_draw_follows_weights_and_noise(spark, docs, texts, gram):
    items = [PASSAGE, "six seven eight", None, "", "word3x3 and more Éa B"]
    target = spark.createDataFrame([(t,) for t in items], "text string")
    found = resampling.importance_ranks(docs, target, percent=50, gram=gram, buckets=500, least_words=3, seed=7).collect()
    mine = [(i, *features_by_hand(t, gram, 500)) for i, t, *_ in texts]
    s, t = sum((f for *_, f in mine), Counter()), sum((features_by_hand(x, gram, 500)[1] for x in items), Counter())
    gain = [math.floor(1000 * math.log((t[b] + 1) * (s.total() + 500) / ((s[b] + 1) * (t.total() + 500)))) for b in range(500)]
    expected = []
    for i, n, f in mine:
        h = int(hashlib.sha256(f"7:{i if i is not None else ''}".encode()).hexdigest()[:8], 16)
        weight = sum(gain[b] * k for b, k in f.items())
        expected.append((i, f.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n))
    assert Counter((r["doc_id"], r["n_features"], r["weight"], r["score"]) for r in found) == Counter(e[:4] for e in expected)
    order = sorted((e for e in expected if e[4] >= 3), key=lambda e: (-e[3], e[0] is None, e[0]))
    drawn = sorted((r["rank"], r["doc_id"]) for r in found if r["rank"] is not None)
    assert drawn == [(n, e[0]) for n, e in enumerate(order[: len(order) // 2], 1)]


def test_runs_of_words_have_the_crc_of_their_text():
    words = ["a", "Éa", "x" * 300, "\U0001f600", "end"]
    crcs = np.array([zlib.crc32(w.encode()) for w in words], np.uint64)
    moves = np.array([resampling._moved(len(w.encode())) for w in words], np.uint64)
    found = resampling.run_payloads(crcs, moves, 5).tolist()
    assert found == [zlib.crc32(" ".join(words[i : i + n]).encode()) for n in range(1, 6) for i in range(6 - n)]
    assert resampling.run_payloads(crcs[:2], moves[:2], 4).tolist() == [*crcs[:2].tolist(), zlib.crc32(" ".join(words[:2]).encode())]


def test_drawn_documents_keep_their_columns(spark, docs, no_docs):
    target = spark.createDataFrame([(PASSAGE,)], "text string")
    drawn = resampling.draw_documents(docs, target, percent=100, least_words=2)
    assert drawn.columns == NAMES
    assert drawn.where("text = 'same row'").count() == 2
    assert resampling.draw_documents(no_docs, target).collect() == []
