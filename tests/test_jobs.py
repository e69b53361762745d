"""Whole jobs: build, publish, site data, export and sketches, on sf0.01."""

from __future__ import annotations

import math
import os

import pytest

from boardloom.plans import queries as Q


@pytest.fixture(scope="module")
def path(data_dir):
    p = os.path.join(data_dir, "sf0.01")
    if not os.path.isdir(p):
        pytest.skip("no sf0.01 tables")
    return p


def test_days_open_quantiles_rank_error(spark, path):
    closed = {}
    for r in Q.dim_posting(spark, path).filter("NOT is_open").collect():
        closed.setdefault(r["job_family"], []).append(r["days_observed_open"])
    for r in Q.days_open_quantiles(spark, path).collect():
        values = sorted(closed[r["job_family"]])
        n = len(values)
        assert r["closed_postings"] == n and r["p50"] <= r["p90"]
        for q, got in ((0.5, r["p50"]), (0.9, r["p90"])):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, v in enumerate(values) if v == got]
            assert ranks and min(abs(k - target) for k in ranks) <= max(1, 0.01 * n)
