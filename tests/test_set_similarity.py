"""Similar word sets against a comparison of all pairs."""

import os
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from nutriprofile.operators.set_similarity import similar_pairs


def pairs_by_hand(items, threshold):
    groups = defaultdict(list)
    for i, group, words in items:
        if words:
            groups[group].append((i, set(words)))
    found = Counter()
    for group in groups.values():
        for (i, a), (j, b) in combinations(sorted(group, key=lambda x: x[0]), 2):
            if len(a & b) >= threshold * len(a | b):
                found[i, j, round(len(a & b) / len(a | b), 9)] += 1
    return found


@pytest.mark.parametrize("threshold", [0.5, 0.75, 1.0])
def test_every_close_pair_is_found_once(spark, threshold):
    draw = random.Random(4)
    items = [(i * 3 % 401, draw.choice("xxxy"), draw.sample("abcdefgh", draw.randint(0, 8))) for i in range(400)]
    found = similar_pairs(spark.createDataFrame(items, "id bigint, group string, words array<string>"), threshold)
    assert Counter((r["id"], r["other_id"], round(r["similarity"], 9)) for r in found.collect()) == pairs_by_hand(items, threshold)


def test_items_without_group_or_words_have_no_pairs(spark):
    items = [(4, "x", ["a", "b"]), (2, "x", ["b", "a"]), (9, "x", ["a", "b"]), (1, None, ["a", "b"]), (3, None, ["a", "b"]), (5, "x", []), (6, "x", []), (7, "x", None), (8, "y", ["a", "b"])]
    found = similar_pairs(spark.createDataFrame(items, "id bigint, group string, words array<string>"), 0.75)
    assert sorted(map(tuple, found.collect())) == [(2, 4, 1.0), (2, 9, 1.0), (4, 9, 1.0)]
