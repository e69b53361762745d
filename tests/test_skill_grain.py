"""Repeated skills of a posting-day are found from one row per posting-day."""

from __future__ import annotations

import datetime as dt

from boardloom.operators.quality import grain, skill_grain

DAY = dt.date(2026, 10, 1)
KEYS = ["posting_key", "skill", "snapshot_date"]


def test_skill_grain_equals_grain(spark):
    rows = [("a:1", "SQL", DAY), ("a:1", "SQL", DAY), ("a:1", "Python", DAY), ("a:1", None, DAY), ("a:1", None, DAY),
            ("a:2", "SQL", DAY), ("a:2", "SQL", dt.date(2026, 10, 2)), (None, "SQL", DAY), (None, "SQL", DAY), (None, "Go", DAY)]
    bridge = spark.createDataFrame(rows, "posting_key string, skill string, snapshot_date date")
    found = skill_grain(bridge)
    assert found.dtypes == grain(bridge, KEYS).dtypes
    assert set(map(tuple, found.collect())) == set(map(tuple, grain(bridge, KEYS).collect())) and found.count() == 3
