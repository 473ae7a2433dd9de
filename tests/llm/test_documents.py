"""Operators over documents, against plain Python over the same small rows."""

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from nutriprofile.llm import decontamination, exact_dedup, licenses, mixing, near_dedup, repeats, secrets
from nutriprofile.llm.components import connected_components
from tests.llm.conftest import NAMES, PASSAGE


def lower(text):
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def plain_words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(text))


def test_exact_duplicates_name_the_largest_id(docs, texts):
    groups = defaultdict(list)
    for i, text, *_ in texts:
        groups[text or ""].append(i)
    expected = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        expected.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert Counter(map(tuple, exact_dedup.duplicate_groups(docs).collect())) == expected


def test_exact_dedup_keeps_one_whole_row_of_each_text(docs, texts):
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == NAMES
    rows = kept.collect()
    assert len(rows) == len({t or "" for _, t, *_ in texts})
    assert {r["doc_id"] for r in rows} == {2, 1, 5, 6, 8, 9, 10, 11, None, 12, 13}
    assert {r["text"] for r in rows if r["doc_id"] == 5} == {""}


def simhash_by_hand(text, shingle=3):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[i : i + shingle]) for i in range(max(1, len(words) - shingle + 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicates_are_components_of_close_fingerprints(docs, texts):
    prints = [(i, simhash_by_hand(t)) for i, t, *_ in texts]
    group = list(range(len(prints)))
    for _ in prints:
        for a, (_, x) in enumerate(prints):
            for b, (_, y) in enumerate(prints):
                if (x ^ y).bit_count() <= 3:
                    group[a] = group[b] = min(group[a], group[b])
    least = {g: min((i for (i, _), h in zip(prints, group, strict=True) if h == g and i is not None), default=None) for g in group}
    expected = Counter((i, p, least[g]) for (i, p), g in zip(prints, group, strict=True))
    rows = near_dedup.near_duplicate_groups(docs).collect()
    assert Counter((r["doc_id"], r["fingerprint"] % (1 << 64), r["component_id"]) for r in rows) == expected
    kept = near_dedup.drop_near_duplicates(exact_dedup.drop_duplicates(docs))
    assert kept.columns == NAMES
    assert kept.count() == len(set(group))


def test_chains_of_close_fingerprints_are_one_group(spark):
    chain = [0, 0b111, 0b111111, 0b111111111 | 1 << 63, 1 << 40 | 1 << 41 | 1 << 42 | 1 << 43]
    signed = [x - (1 << 64) if x >> 63 else x for x in chain]
    pairs = near_dedup.close_pairs(spark.createDataFrame([(x,) for x in signed], "fingerprint bigint"), 3).distinct().collect()
    assert {frozenset(map(tuple, [(p["a"],), (p["b"],)])) for p in pairs} == {
        frozenset([(a,), (b,)]) for a in signed for b in signed if 0 < ((a ^ b) % (1 << 64)).bit_count() <= 3}


def test_components_of_paths_and_stars(spark):
    path = [(i, i + 1) for i in range(-20, 20)]
    star = [(1000, 100 + i) for i in range(30)] + [(100, 1000), (1000, 1000)]
    links = spark.createDataFrame([*path, *star, (500, 400)], "a bigint, b bigint")
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    assert roots == {i: -20 for i in range(-20, 21)} | {i: 100 for i in [*range(100, 130), 1000]} | {400: 400, 500: 400}


@pytest.mark.parametrize("items", [
    [(1, PASSAGE), (2, "eight nine ten eleven"), (2, "eight nine ten eleven"), (None, "same row"), (3, None), (4, "")],
    [(1, PASSAGE + " " + PASSAGE), (5, "word0x0 " + PASSAGE)],
    [(1, " ".join(f"word{i % 977}x{i % 31}" for i in range(240, 1300))), (2, "word5x5"), (3, "a b"), (4, "more"), (5, "six seven eight nine ten eleven"),
     (6, "word255x7 word256x8 word257x9"), (7, "word976x0 word0x1 word1x2 word2x3 word3x4")],
    [],
])
def test_contamination_covers_every_window(spark, docs, texts, items):
    windows = defaultdict(set)
    for item, text in items:
        words = plain_words(text)
        n = min(10, len(words))
        for j in range(len(words) - n + 1 if n else 0):
            windows[tuple(words[j : j + n])].add(item)
    expected = Counter()
    clean = Counter()
    for i, text, *_ in texts:
        words, hit, found = plain_words(text), set(), set()
        for n in {len(w) for w in windows}:
            for j in range(len(words) - n + 1):
                if (w := tuple(words[j : j + n])) in windows:
                    hit.update(range(j, j + n))
                    found |= windows[w]
        expected[i, len(words), len(hit), tuple(sorted(str(f) for f in found if f is not None))] += 1
        clean[i] += not hit
    benchmark = spark.createDataFrame(items, "item_id bigint, text string")
    rows = decontamination.contamination(docs, benchmark).collect()
    assert Counter((r["doc_id"], r["n_words"], r["n_hit"], tuple(r["item_ids"])) for r in rows) == expected
    kept = decontamination.clean_documents(docs, benchmark)
    assert kept.columns == NAMES
    assert Counter(r["doc_id"] for r in kept.collect()) == +clean


def test_sources_reach_their_targets(docs, texts):
    sizes = Counter()
    for _, text, _, source in texts:
        sizes[source] += len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = dict(zip(order, [3, 1, 2, 3, 1], strict=True))
    targets, wanted, full = {}, 1.5 * sizes.total(), set()
    while True:
        level = (wanted - sum(2 * sizes[s] for s in full)) / sum(weights[s] for s in order if s not in full)
        targets = {s: 2 * sizes[s] if s in full else level * weights[s] for s in order}
        if not (over := {s for s in order if targets[s] > 2 * sizes[s]}):
            break
        full |= over
    rows = mixing.mix_sources(docs).collect()
    assert len(rows) == len(texts)
    source_of = {i: s for i, _, _, s in texts}
    taken = Counter()
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        assert r["target"] == pytest.approx(targets[source_of[r["doc_id"]]])
        taken[source_of[r["doc_id"]]] += r["taken"]
    assert all(abs(taken[s] - targets[s]) <= 1 for s in order)
    mixed = mixing.mixed_documents(docs)
    assert mixed.columns == NAMES
    words = mixed.where("doc_id is not null and doc_id != 11").agg(F.sum(F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+")))).first()[0]
    assert words == sum(r["taken"] for r in rows if r["doc_id"] not in (None, 11))


def test_repeated_strings_go_wherever_they_stand(spark):
    passage = "".join(chr(97 + i * i % 23) for i in range(130))
    texts = [passage * 3, "x" + passage, passage[:60], "é" * 70, None, "", "ab" * 90, passage[20:] + "ab" * 40, "y" + passage[5:] + "z"]
    length = 110
    data = [(t or "").encode() for t in texts]
    strings = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    expected = set()
    for n, d in enumerate(data):
        gone = {j for i in range(len(d) - length + 1) if strings[d[i : i + length]] > 1 for j in range(i, i + length)}
        spans = sum(j - 1 not in gone for j in gone)
        expected.add((n, len(d), len(gone), spans, hashlib.sha256(bytes(x for j, x in enumerate(d) if j not in gone)).hexdigest()))
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert set(map(tuple, repeats.remove_repeats(table, length).collect())) == expected


def test_repeats_across_the_pieces_of_a_long_text(spark, monkeypatch):
    length, step = 150, 256
    monkeypatch.setattr(repeats, "PIECE", step)
    random = np.random.default_rng(5)
    long = "".join(map(chr, random.integers(97, 123, 40 * step)))
    # Other texts hold passages that begin or end close to where the long one is cut.
    passages = [long[n * step + shift : n * step + shift + 170] for n, shift in zip(range(1, 38, 2), range(-171, 19, 10), strict=True)]
    texts = [long, *(f"{i:03d}{p}{i:03d}" for i, p in enumerate(passages))]
    found = repeats.remove_repeats(spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string"), length)
    assert {r["doc_id"]: r["n_removed"] for r in found.collect()} == {i: _repeated_bytes(texts, i, length) for i in range(len(texts))}


def _repeated_bytes(texts, which, length):
    counts = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    text = texts[which]
    return len({j for i in range(len(text) - length + 1) if counts[text[i : i + length]] > 1 for j in range(i, i + length)})


def test_parts_of_a_frequent_anchor_meet(spark, monkeypatch):
    monkeypatch.setattr(repeats, "PART", 2)
    common = "".join(chr(97 + i * 7 % 25) for i in range(150)) + "common"
    texts = [chr(65 + n) * n + common + chr(75 + n) * n for n in range(9)]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    assert {r["n_removed"] for r in repeats.remove_repeats(table, 150).collect()} == {len(common)}


def test_licences_by_phrase_and_by_notice(docs, spark):
    mit = next(t for t in licenses.templates() if t.label == "mit" and t.key_length < len(t.words))
    rows = [(1, "The MIT License; mit-license, (cc BY) GNU general public license"), (2, " ".join(mit.words).replace("charge", "charge,").replace("person", "one")),
            (3, "mit"), (4, None), (5, "license " * 5000 + "apache license")]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert [(m["start"], m["label"]) for m in found[1]["matches"]] == [(1, "mit"), (3, "mit"), (5, "cc-by"), (7, "gpl")]
    assert [(m["label"], m["is_base"]) for m in found[2]["matches"]] == [("mit", False)]
    assert 0.7 <= found[2]["matches"][0]["score"] < 1
    assert not found[3]["matches"] and not found[4]["matches"] and found[4]["n_words"] == 0
    assert [m["start"] for m in found[5]["matches"]] == [5000]
    assert licenses.scan_licenses(docs).count() == docs.count()


def test_base_phrases_are_found_wherever_their_words_follow_each_other(spark, docs, texts):
    draw = random.Random(8)
    pool = "gnu general public license apache cc by mit the of software mozilla lesser".split()
    rows = [(i, draw.choice([" ", "-", ", "]).join(draw.choices(pool, k=draw.randint(0, 400)))) for i in range(300)]
    found = {r["doc_id"]: r for r in licenses.scan_licenses(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    for i, text in rows:
        words = plain_words(text)
        expected = sorted((at, label) for phrase, label in licenses.KEY_PHRASES.items() for at in range(len(words))
                          if words[at : at + len(phrase.split())] == phrase.split())
        assert [(m["start"], m["label"]) for m in found[i]["matches"] if m["is_base"]] == expected


@pytest.mark.parametrize(("text", "label"), [
    ("Licensed under the GNU Lesser General Public License, version 3.", "lgpl"),
    ("See the GNU Affero General Public License for details", "agpl"),
    ("under the Mozilla Public License 2.0", "mpl"),
    ("THE ABOVE COPYRIGHT NOTICE AND THIS PERMISSION NOTICE SHALL BE INCLUDED IN ALL COPIES OR PARTS OF THE SOFTWARE", "mit"),
    ("shall be included in all copies", None), ("public license of the gnu", None),
])
def test_named_and_quoted_licences(spark, text, label):
    found = licenses.scan_licenses(spark.createDataFrame([(1, text)], "doc_id bigint, text string")).first()
    assert {m["label"] for m in found["matches"]} == ({label} if label else set())


def test_secrets_of_known_forms_and_random_strings(spark):
    # All made up for this test.
    random = [hashlib.sha256(str(i).encode()).hexdigest()[:30].upper().replace("A", "q").replace("7", "Z") for i in range(400)]
    ordinary = [f"{a}_{b}_{c}" for a in ("read", "write", "merge", "sorted") for b in ("table", "column", "partition") for c in ("names", "values", "options", "statistics")]
    train = [(v, True) for v in random[:300]] + [(v, False) for v in ordinary[::2]]
    ratios = secrets.train_ratios(spark.createDataFrame(train, "value string, secret boolean"))
    held_out = spark.createDataFrame([(v, True) for v in random[300:]] + [(v, False) for v in ordinary[1::2]], "value string, secret boolean")
    right = held_out.agg(F.avg(((secrets.randomness(F.col("value"), ratios) >= 0.5) == F.col("secret")).cast("int"))).first()[0]
    assert right > 0.97
    text = f"é\U0001f600 Password = 'hunter2-x' token:abc api_key={'a' * 3} " + "0af" * 8 + " AKIA" + "Z9" * 8 + f" {random[-1]}"
    rows = spark.createDataFrame([(1, text), (2, None), (3, ""), (4, "beef " * 3000 + ("0123456789abcdef" * 2 + " ") * 300)], "doc_id bigint, text string")
    found = {r["doc_id"]: [(s["kind"], text[s["start"] : s["end"]] if r["doc_id"] == 1 else (s["start"], s["end"])) for s in r["spans"]] for r in secrets.scan_secrets(rows, ratios).collect()}
    assert [f for f in found[1] if f[0] != "random"] == [("assign", "Password = 'hunter2-x"), ("hex", "0af" * 8), ("access", "AKIA" + "Z9" * 8)]
    assert ("random", random[-1]) in found[1]
    assert found[2] == found[3] == []
    assert [f[1] for f in found[4] if f[0] == "hex"] == [(15000 + 33 * i, 15032 + 33 * i) for i in range(300)]


def test_empty_tables(spark, no_docs):
    benchmark = spark.createDataFrame([(1, PASSAGE)], "item_id bigint, text string")
    ratios = secrets.train_ratios(secrets.labelled_strings(no_docs))
    for result in (
        exact_dedup.duplicate_groups(no_docs), exact_dedup.drop_duplicates(no_docs), near_dedup.near_duplicate_groups(no_docs),
        near_dedup.drop_near_duplicates(no_docs), decontamination.contamination(no_docs, benchmark), decontamination.clean_documents(no_docs, benchmark),
        mixing.mix_sources(no_docs), mixing.mixed_documents(no_docs), repeats.remove_repeats(no_docs), licenses.scan_licenses(no_docs),
        secrets.scan_secrets(no_docs, ratios),
    ):
        assert result.count() == 0
