"""Frequent sets against counts of every subset."""

import os
from collections import Counter
from itertools import combinations

import pytest

from nutriprofile.operators.item_sets import frequent_sets
from nutriprofile.plans.stored import typical_profile_traits
from tests.conftest import data_root


def expected(rows, least_rows, least_share):
    """{(group, set): (rows, share, lift)} for rows (group, items)."""
    subsets = [(g, s) for g, items in rows for n in range(1, len(items) + 1) for s in combinations(sorted(items), n)]
    in_group, in_all, sizes = Counter(subsets), Counter(s for _, s in subsets), Counter(g for g, _ in rows)
    return {(g, s): (n, n / sizes[g], n / sizes[g] / (in_all[s] / len(rows)))
            for (g, s), n in in_group.items() if n >= least_rows and n >= least_share * sizes[g]}


def test_sets_of_every_size(spark):
    rows = [(i % 3, [w for j, w in enumerate(("a", "b", "ä", "Z", "e")) if (i * 7 + j * j) % (j + 2) < 1 + i % 3]) for i in range(90)]
    rows += [(7, ["a"]), (1, [])]
    found = frequent_sets(spark.createDataFrame(rows, "g int, items array<string>"), "g", "items", least_rows=3, least_share=0.1)
    got = {(r["g"], tuple(r["items"])): (r["rows"], r["share"], r["lift"]) for r in found.collect()}
    want = expected(rows, 3, 0.1)
    assert got.keys() == want.keys() and max(len(s) for _, s in got) >= 3
    for key, values in want.items():
        assert got[key] == pytest.approx(values)


def test_rows_without_group_or_items_count_as_rows(spark):
    rows = [(1, ["a", "b"]), (1, ["b", "a"]), (1, ["b"]), (1, None), (2, ["b", "a"]), (2, []), (None, ["a", "b"]), (None, None)]
    found = frequent_sets(spark.createDataFrame(rows, "g int, items array<string>"), "g", "items", least_rows=2, least_share=0.1).collect()
    got = {(r["g"], tuple(r["items"])): (r["rows"], r["share"], r["lift"]) for r in found}
    assert got == {(1, ("a",)): (2, 0.5, 1.0), (1, ("b",)): (3, 0.75, pytest.approx(1.2)), (1, ("a", "b")): (2, 0.5, 1.0)}


def test_only_columns_up_to_the_traits_are_shuffled(spark):
    plan = typical_profile_traits(spark, os.path.join(data_root(), "sf0.001"))._jdf.queryExecution().executedPlan().toString()
    assert "countries" in plan and "energy_kcal_100g" not in plan


def test_no_rows(spark):
    assert frequent_sets(spark.createDataFrame([], "g int, items array<string>"), "g", "items", 1, 0.1).collect() == []


def test_typical_profile_traits(spark):
    folder = os.path.join(data_root(), "sf0.001")
    products = spark.read.parquet(f"{folder}/products.parquet").where("id is not null").toPandas()
    products = products.sort_values("last_modified_t", kind="stable")
    stored = {r["id"]: r["prediction"] for r in spark.read.parquet(f"{folder}/stored_predictions.parquet").collect()}
    rows = {}
    for r in products.itertuples():
        if stored.get(r.id) is not None:
            rows[r.id] = (stored[r.id], sorted({f"{name}={part.strip().lower()}" for name, text in (("category", r.categories), ("country", r.countries))
                                                if isinstance(text, str) for part in text.split(",") if part.strip()}))
    got = {(r["prediction"], tuple(r["traits"])): (r["products"], r["share"], r["lift"]) for r in typical_profile_traits(spark, folder).collect()}
    want = expected(list(rows.values()), 10, 0.05)
    assert got and got.keys() == want.keys()
    for key, values in want.items():
        assert got[key] == pytest.approx(values)
