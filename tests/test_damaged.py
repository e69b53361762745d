"""Each quality rule fires on the damage it exists to catch."""

from __future__ import annotations

import copy

from pyspark.sql import functions as F

from boardloom.operators import quality
from boardloom.plans.warehouse import Warehouse
from boardloom.sources.history import reconcile_store
from boardloom.sources.landing import board_coverage
from boardloom.sources.tables import BOARDS, ENVELOPES
from tests import timeline as T

D1, D2, D3 = T.DAYS


def violations(wh):
    cols = {(r["target"], r["column"], r["rule"]): r["violations"] for r in wh.check_columns().collect()}
    inv = {r["rule"]: r["violations"] for r in wh.check_invariants().collect()}
    return {k: v for k, v in cols.items() if v}, {k: v for k, v in inv.items() if v}


def test_missing_payload_is_an_orphan(spark):
    snaps, pays, _ = T.frames(spark)
    pays = pays.filter(~((F.col("posting_key") == "birch:b")))
    rec = reconcile_store(snaps, pays).first()
    assert (rec["orphan_rows"], rec["duplicate_pairs"], rec["passed"]) == (1, 0, False)
    assert rec["joined_rows"] == 9


def test_duplicate_payload_pair_is_reported(spark):
    snaps, pays, _ = T.frames(spark)
    rec = reconcile_store(snaps, pays.unionByName(pays.limit(1))).first()
    assert rec["duplicate_pairs"] == 1 and rec["orphan_rows"] == 0 and not rec["passed"]


def test_listing_twice_breaks_grains(spark):
    listings = copy.deepcopy(T.LISTINGS)
    listings[D2].append(("acme", T.ACME_1))
    snaps, pays, skills = T.frames(spark, listings)
    _, inv = violations(Warehouse(snaps, pays, skills))
    assert inv["posting_grain"] == 1 and inv["skill_grain"] == 2
    assert "requisition_weight_sum" not in inv


def test_null_title_on_last_day(spark):
    listings = copy.deepcopy(T.LISTINGS)
    untitled = dict(T.ACME_1, title=None)
    listings[D3] = [("acme", untitled) if p == T.ACME_1 else (t, p) for t, p in listings[D3]]
    snaps, pays, skills = T.frames(spark, listings)
    wh = Warehouse(snaps, pays, skills)
    cols, _ = violations(wh)
    assert cols == {("dim_posting", "title", "not_null"): 1}
    assert wh.fct_posting_snapshot.count() == 9
    assert quality.not_null(wh.dim_posting, "title").first()["posting_key"] == "acme:1"


def test_skipped_board_breaks_relationship(spark):
    listings = copy.deepcopy(T.LISTINGS)
    listings[D3] = [(t, p) for t, p in listings[D3] if t != "birch"]
    snaps, pays, skills = T.frames(spark, listings)
    cols, _ = violations(Warehouse(snaps, pays, skills))
    assert cols == {("dim_posting", "company_token", "relationships"): 2}
    boards = spark.createDataFrame([(k, n, a, s) for k, (n, a, s) in T.BOARDS.items()], BOARDS)
    env = spark.createDataFrame(T.envelope_rows(listings), ENVELOPES)
    day3 = board_coverage(boards, env).filter(F.col("snapshot_date") == D3).first()
    assert (day3["boards"], day3["boards_landed"], day3["majority_failed"]) == (2, 1, False)
    assert board_coverage(boards, env, only="ashby").filter(
        F.col("snapshot_date") == D3).first()["majority_failed"]


def test_all_boards_skipped_is_a_majority(spark):
    boards = spark.createDataFrame([(k, n, a, s) for k, (n, a, s) in T.BOARDS.items()]
                                   + [("lever-co", "Lever Co", "lever", None)], BOARDS)
    env = spark.createDataFrame(T.envelope_rows({D1: T.LISTINGS[D1]}), ENVELOPES)
    row = board_coverage(boards, env).first()
    assert (row["boards"], row["boards_landed"], row["boards_skipped"], row["postings"],
            row["majority_failed"]) == (3, 2, 1, 4, False)
    empty_day = env.withColumn("company_token", F.lit("unknown"))
    row = board_coverage(boards, empty_day).first()
    assert (row["boards_landed"], row["majority_failed"]) == (0, True)


def test_taxonomy_damage(spark):
    taxonomy = T.TAXONOMY + [T.TAXONOMY[0], ("Go", "language", r"\bgolang\b", "certain")]
    snaps, pays, skills = T.frames(spark, taxonomy=taxonomy)
    cols, inv = violations(Warehouse(snaps, pays, skills))
    assert cols == {("skills", "skill", "unique"): 1, ("skills", "confidence", "accepted_values"): 1}
    assert inv == {"skill_grain": 3}
    assert quality.unique(skills, "skill").first()["rows"] == 2
    assert quality.accepted_values(skills, "confidence", quality.ACCEPTED_CONFIDENCE).first()[
        "confidence"] == "certain"


def test_dropped_half_weight(spark):
    snaps, pays, skills = T.frames(spark)
    fact = Warehouse(snaps, pays, skills).fct_posting_snapshot
    damaged = fact.filter(~((F.col("posting_key") == "acme:2") & (F.col("snapshot_date") == D1)))
    bad = quality.requisition_weights(damaged).collect()
    assert len(bad) == 1 and bad[0]["weight_sum"] == 0.5


def test_load_stops_when_store_does_not_reconcile(spark):
    import pytest
    from boardloom.sources.history import StoreMismatch, require_reconciled
    snaps, pays, _ = T.frames(spark)
    assert require_reconciled(snaps, pays)["passed"]
    with pytest.raises(StoreMismatch):
        require_reconciled(snaps, pays.filter(F.col("posting_key") != "acme:1"))
