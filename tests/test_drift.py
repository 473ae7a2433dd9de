"""Drift between deliveries against exact shares of all values."""

import math
import os
import time

import numpy as np
import pandas as pd

from nutriprofile.plans import drift
from nutriprofile.schema import FEATURES


def check(rows, records, files):
    """Compare ``rows`` with the values in ``records``, file by file in order of delivery."""
    found = {(r["file_id"], r["feature"]): r for r in rows}
    for feature in FEATURES:
        earlier = np.array([])
        for file_id in files:
            values = records.loc[records["file_id"] == file_id, feature].astype(float).to_numpy()
            values = np.sort(values[np.isfinite(values)])
            if not len(values):
                assert (file_id, feature) not in found
                continue
            row = found.pop((file_id, feature))
            assert row["records"] == len(values)
            is_median(row["median"], values)
            if len(earlier):
                is_median(row["earlier_median"], earlier)
                at = np.concatenate([values, earlier])
                exact = np.abs(np.searchsorted(values, at, "right") / len(values) - np.searchsorted(earlier, at, "right") / len(earlier)).max()
                assert abs(row["drift"] - exact) <= 0.01
            else:
                assert row["earlier_median"] is None and row["drift"] is None
            earlier = np.sort(np.concatenate([earlier, values]))
    assert not found


def is_median(q, values):
    assert q in values
    assert (values <= q).sum() >= math.floor(0.49 * len(values)) and (values < q).sum() <= math.ceil(0.51 * len(values))


def test_many_deliveries_over_several_blocks(spark, monkeypatch):
    monkeypatch.setattr(drift, "BLOCK_FILES", 7)
    random = np.random.default_rng(3)
    # Values made up for the test; one delivery in ten has other units.
    records = pd.concat([
        pd.DataFrame(random.gamma(2, 4.2 if i % 10 == 3 else 1, (random.integers(1, 400), len(FEATURES))).round(1), columns=list(FEATURES)).assign(file_id=i)
        for i in range(60)])
    files = spark.range(60).selectExpr("id AS file_id", "timestamp_seconds(id DIV 2) AS delivered_at")
    began = time.monotonic()
    rows = drift.drift_between(drift.summarise(spark.createDataFrame(records)), files).collect()
    assert time.monotonic() - began < 60
    check(rows, records, range(60))
