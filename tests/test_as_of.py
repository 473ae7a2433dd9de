"""Versions in force against a search through all versions."""

import datetime as dt
import os
import random

import pytest

from nutriprofile.operators.as_of import with_version_in_force


@pytest.mark.parametrize("crowd", [0, 200, 10_000])
def test_each_event_meets_the_last_version_before_it(spark, crowd):
    draw = random.Random(2)

    def moment():
        return dt.datetime(2024, 1, 1) + dt.timedelta(minutes=draw.choice([0, 1, 59, 60, 61, *range(0, 60 * 24 * 9, 97)]))

    versions = [(draw.choice([1, 1, 1, 2, 3, None]), draw.choice([None, 1, 2]), moment(), draw.choice(["a", "b", None])) for _ in range(300)]
    events = [(n, draw.choice([1, 1, 2, 4, None]), moment() if n % 50 else None) for n in range(400)]
    found = with_version_in_force(
        spark.createDataFrame(events, "event int, id int, at timestamp"),
        spark.createDataFrame(versions, "id int, x int, since timestamp, y string"), "id", "at", "since", crowd=crowd)
    assert found.columns == ["event", "id", "at", "version"]

    def order(v):
        return v[2], v[1] is not None, v[1] or 0, v[3] is not None, v[3] or ""

    for r in found.collect():
        earlier = [v for v in versions if r["id"] is not None and r["at"] and v[0] == r["id"] and v[2] <= r["at"]]
        best = max(earlier, key=order, default=None)
        assert (r["version"] and tuple(r["version"])) == (best and (best[2], best[1], best[3]))
    assert found.count() == len(events)


def test_no_versions_or_events(spark):
    events, versions = spark.createDataFrame([(1, dt.datetime(2024, 1, 1))], "id int, at timestamp"), spark.createDataFrame([], "id int, x int, since timestamp")
    assert [r["version"] for r in with_version_in_force(events, versions, "id", "at", "since").collect()] == [None]
    assert with_version_in_force(events.limit(0), versions, "id", "at", "since").collect() == []
