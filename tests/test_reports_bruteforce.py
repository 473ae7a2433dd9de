"""Reports checked against straightforward pandas / Python computations on the odd tables."""

import json
import math
import os
import re

import duckdb
import numpy as np
import pandas as pd
import pytest

from nutriprofile.plans import product_sql, products, stored
from nutriprofile.plans.saved_model import SAVED_CENTROIDS
from tests.conftest import data_root
from tests.oracle import run_sql, same_rows

F4 = ["energy_kcal_100g", "fat_100g", "proteins_100g", "carbohydrates_100g"]


@pytest.fixture(scope="module")
def odd():
    return os.path.join(data_root(), "odd")


@pytest.fixture(scope="module")
def current(odd):
    cols, rows = run_sql(odd, product_sql.DEDUPE_PRODUCTS_SQL)
    return pd.DataFrame(rows, columns=cols)


@pytest.fixture(scope="module")
def stored_df(odd):
    return duckdb.sql(f"SELECT * FROM read_parquet('{odd}/stored_predictions.parquet')").df()


def java_double(x: float) -> str:
    if math.isnan(x):
        return "NaN"
    if math.isinf(x):
        return "Infinity" if x > 0 else "-Infinity"
    if x == 0:
        return "-0.0" if math.copysign(1, x) < 0 else "0.0"
    if 1e-3 <= abs(x) < 1e7:
        r = repr(x)
        return r if "." in r else r + ".0"
    r = repr(x)
    if "e" in r:
        mant, exp = r.split("e")
    else:
        e = int(math.floor(math.log10(abs(x))))
        mant, exp = repr(x / 10**e), str(e)
    if "." not in mant:
        mant += ".0"
    return f"{mant}E{int(exp)}"


def vector_text(vals):
    nz = [i for i, v in enumerate(vals) if v != 0 or (isinstance(v, float) and math.isnan(v))]
    if not nz:
        return "(4,[],[])"
    if len(nz) == 1:
        return f"(4,[{nz[0]}],[{java_double(vals[nz[0]])}])"
    return "[" + ",".join(java_double(v) for v in vals) + "]"


def filled(v):
    return 0.0 if v is None or (isinstance(v, float) and math.isnan(v)) else float(v)


def first_brand(b):
    if b is None:
        return None
    s = b.split(",")[0].strip().lower()
    return s or None


def test_brand_mix(spark, odd, current, stored_df):
    j = current[["id", "brands"]].merge(stored_df[["id", "prediction"]], on="id")
    j["brand"] = j["brands"].map(first_brand)
    g = j.groupby(["brand", "prediction"], dropna=False).size().rename("products").reset_index()
    g["share"] = g["products"] / g.groupby("brand", dropna=False)["products"].transform("sum")
    want = [(None if pd.isna(r.brand) else r.brand, None if pd.isna(r.prediction) else int(r.prediction), int(r.products), r.share) for r in g.itertuples()]
    got = [tuple(r) for r in stored.brand_cluster_mix(spark, odd).collect()]
    assert same_rows(got, want)


def test_category_mix(spark, odd, current, stored_df):
    j = current[["id", "categories"]].merge(stored_df[["id", "prediction"]], on="id")
    rows = []
    for r in j.itertuples():
        tags = {t.strip().lower() for t in (r.categories or "").split(",")} - {""}
        rows += [(t, r.prediction) for t in tags]
    t = pd.DataFrame(rows, columns=["tag", "prediction"])
    g = t.groupby(["tag", "prediction"], dropna=False).size().rename("products").reset_index()
    g["share"] = g["products"] / g.groupby("tag")["products"].transform("sum")
    want = [(r.tag, None if pd.isna(r.prediction) else int(r.prediction), int(r.products), r.share) for r in g.itertuples()]
    got = [tuple(r) for r in stored.category_cluster_mix(spark, odd).collect()]
    assert same_rows(got, want)


def parse_text(t):
    if t is None:
        return None
    num = r"[+-]?(?:NaN|Infinity|(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:E[+-]?[0-9]+)?)"
    m = re.fullmatch(rf"\[({num}),({num}),({num}),({num})\]", t)
    if m:
        return [float(x) for x in m.groups()]
    m = re.fullmatch(rf"\(4,\[([0-9,]*)\],\[([^\]]*)\]\)", t)
    if m:
        idx = [int(i) for i in m.group(1).split(",")] if m.group(1) else []
        val = [float(v) for v in m.group(2).split(",")] if m.group(2) else []
        if len(idx) != len(val) or idx != sorted(set(idx)) or any(i > 3 for i in idx):
            return None
        out = [0.0] * 4
        for i, v in zip(idx, val):
            out[i] = v
        return out
    return None


def test_stored_profiles(spark, odd, stored_df):
    s = stored_df.copy()
    s["v"] = s["features"].map(parse_text)
    s = s[s["v"].notna() & s["prediction"].notna()]
    want = []
    for p, g in s.groupby("prediction"):
        m = np.array(g["v"].tolist()).mean(0)
        want.append((int(p), len(g), *m, g["timestamp"].max().to_pydatetime()))
    got = [tuple(r) for r in stored.stored_cluster_profiles(spark, odd).collect()]
    assert same_rows(got, want)


def test_changed_since(spark, odd, current, stored_df):
    cur = {r.id: vector_text([filled(getattr(r, c)) for c in F4]) for r in current.itertuples()}
    old = dict(zip(stored_df["id"], stored_df["features"]))
    want = []
    for i in set(cur) | set(old):
        if i not in old:
            want.append((i, "new"))
        elif i not in cur:
            want.append((i, "gone"))
        elif cur[i] != old[i]:
            want.append((i, "changed"))
    got = [tuple(r) for r in stored.changed_since_last_run(spark, odd).collect()]
    assert sorted(got) == sorted(want)


def test_reassignment(spark, odd, current, stored_df):
    x = np.array([[filled(getattr(r, c)) for c in F4] for r in current.itertuples()])
    keep = ~np.isinf(x).any(1)
    ids = current["id"].to_numpy()[keep]
    x = x[keep]
    sd = x.std(0, ddof=1)
    z = np.where(sd == 0, 0.0, x / np.where(sd == 0, 1, sd))
    d = ((z[:, None, :] - np.array(SAVED_CENTROIDS)[None]) ** 2).sum(-1)
    new = pd.DataFrame({"id": ids, "new_prediction": d.argmin(1)})
    j = new.merge(stored_df[["id", "prediction"]], on="id")
    g = j.groupby(["prediction", "new_prediction"], dropna=False).size().reset_index()
    want = [(None if pd.isna(a) else int(a), int(b), int(n)) for a, b, n in g.itertuples(index=False)]
    got = [tuple(r) for r in stored.reassignment_matrix(spark, odd).collect()]
    assert sorted(got, key=repr) == sorted(want, key=repr)


def conform_py(payload):
    try:
        o = json.loads(payload, parse_constant=lambda c: (_ for _ in ()).throw(ValueError(c)))
    except ValueError:
        return None
    if not isinstance(o, dict):
        return None

    def num(v):
        if isinstance(v, bool) or v is None:
            return None
        if isinstance(v, (int, float)):
            return float(v)
        if isinstance(v, str) and (
            re.fullmatch(r"[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?", v)
            or re.fullmatch(r"[+-]?(?:NaN|Infinity)", v)
        ):
            return float(v)
        return None

    i = o.get("id")
    if isinstance(i, bool):
        i = None
    elif isinstance(i, str):
        i = int(i) if re.fullmatch(r"[0-9]+", i) and int(i) < 2**63 else None
    elif not isinstance(i, int):
        i = None
    text = lambda v: v if isinstance(v, str) else None
    return (i, text(o.get("product_name")), text(o.get("brands")),
            num(o.get("energy-kcal_100g")), num(o.get("fat_100g")), num(o.get("proteins_100g")), num(o.get("carbohydrates_100g")))


def sample_deviation(values):
    """As a plain two-pass sum; not a number where a value is infinite."""
    if any(math.isinf(v) for v in values):
        return math.nan
    if len(values) < 2:
        return 0.0
    mean = math.fsum(values) / len(values)
    return math.sqrt(math.fsum((v - mean) ** 2 for v in values) / (len(values) - 1))


def zero_filled(value):
    return 0.0 if value is None or math.isnan(value) else value


def sort_key(row):
    return tuple(repr(v) for v in row)


def test_prepared_products(spark, odd):
    source = duckdb.sql(f"SELECT id, code, {', '.join(F4)}, sugars_100g, salt_100g FROM read_parquet('{odd}/products.parquet')").fetchall()
    rows = [(i or 0, code, *map(zero_filled, numbers)) for i, code, *numbers in source]
    deviations = [sample_deviation([r[2 + slot] for r in rows]) for slot in range(4)]
    prepared = products.prepare_products(spark, odd)
    assert prepared.columns[-2:] == ["features", "scaled_features"]
    got = prepared.select("id", "code", *F4, "sugars_100g", "salt_100g", "features", "scaled_features").collect()
    assert sorted((tuple(r)[:8] for r in got), key=sort_key) == sorted(rows, key=sort_key)
    for r in got:
        assert r.features == [r[c] for c in F4]
        expected = [0.0 if d == 0 else x / d for x, d in zip(r.features, deviations, strict=True)]
        assert r.scaled_features == pytest.approx(expected, rel=1e-9, nan_ok=True)


def test_quantiles_lie_at_their_ranks(spark, odd):
    source = duckdb.sql(f"SELECT {', '.join(F4)} FROM read_parquet('{odd}/products.parquet')").fetchall()
    got = {r.feature: r for r in products.approx_nutrient_quantiles(spark, odd).collect()}
    assert set(got) == set(F4)
    for slot, name in enumerate(F4):
        finite = sorted(r[slot] for r in source if r[slot] is not None and math.isfinite(r[slot]))
        assert got[name].n == len(finite)
        for share in (0.01, 0.25, 0.5, 0.75, 0.99):
            value, slack = got[name][f"p{round(share * 100):02d}"], 1 + len(finite) / 10_000
            below, up_to = sum(v < value for v in finite), sum(v <= value for v in finite)
            assert below - slack <= share * len(finite) <= up_to + slack
