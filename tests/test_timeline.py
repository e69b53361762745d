"""The three-day timeline through the whole warehouse, against hand answers."""

from __future__ import annotations

import pytest
from boardloom.plans.warehouse import Warehouse
from boardloom.sources.history import reconcile_store
from tests import timeline as T

D1, D2, D3 = T.DAYS


@pytest.fixture(scope="module")
def wh(spark):
    snaps, pays, skills = T.frames(spark)
    return Warehouse(snaps, pays, skills)


def by_key(df, key="posting_key"):
    return {r[key]: r.asDict() for r in df.collect()}


def test_dim_posting_lifecycle(wh):
    dim = by_key(wh.dim_posting)
    expected = {
        "acme:1": (D1, D3, 3, True, 10, None),
        "acme:2": (D1, D2, 2, False, 5, 1),
        "acme:3": (D1, D3, 2, True, None, None),
        "birch:a": (D2, D3, 2, True, 2, None),
        "birch:b": (D1, D1, 1, False, 2, 0),
    }
    got = {k: (v["first_seen_date"], v["last_seen_date"], v["snapshots_observed"], v["is_open"],
               v["days_since_published"], v["days_observed_open"]) for k, v in dim.items()}
    assert got == expected
    assert dim["acme:3"]["title"] == "Data Analyst II"
    assert dim["acme:3"]["seniority_band"] == "mid"
    assert dim["acme:1"]["is_remote"] and dim["birch:a"]["is_remote"]
    assert not dim["acme:2"]["is_remote"] and not dim["birch:b"]["is_remote"]
    assert [k for k, v in dim.items() if v["has_disclosed_pay"]] == ["birch:a"]
    assert dim["acme:1"]["requisition_key"] == dim["acme:2"]["requisition_key"]


def test_snapshot_fact_weights(wh):
    fact = wh.fct_posting_snapshot.collect()
    assert len(fact) == 10
    assert sum(r["requisition_weight"] for r in fact) == pytest.approx(8.0)
    halves = {(r["posting_key"], r["snapshot_date"]) for r in fact if r["requisition_weight"] == 0.5}
    assert halves == {("acme:1", D1), ("acme:2", D1), ("acme:1", D2), ("acme:2", D2)}


def test_clean_build_passes_checks(wh):
    cols = wh.check_columns().collect()
    assert len(cols) == 28
    assert [r.asDict() for r in cols if r["violations"]] == []
    assert {r["rule"]: r["violations"] for r in wh.check_invariants().collect()} == {
        "posting_grain": 0, "skill_grain": 0, "requisition_weight_sum": 0}
    rec = reconcile_store(wh.snapshots, wh.payloads).first()
    assert rec["passed"] and rec["snapshot_rows"] == 10 == rec["joined_rows"]
