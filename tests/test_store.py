"""Store round trips: persist, rerun, edit, revert, backfill, empty days."""

from __future__ import annotations

import copy
import datetime as dt
import uuid

from pyspark.sql import functions as F

from boardloom.session import checkpoint_root
from boardloom.sources import store as S
from boardloom.sources.history import rehydrate
from boardloom.sources.landing import explode_postings, read_envelopes, write_envelopes
from boardloom.sources.tables import ENVELOPES
from tests import timeline as T

D1, D2, D3 = T.DAYS
D4 = dt.date(2026, 3, 4)


def fresh(spark):
    return f"{checkpoint_root(spark)}/store-test-{uuid.uuid4().hex[:8]}"


def envelopes(spark, listings):
    return spark.createDataFrame(T.envelope_rows(listings), ENVELOPES)


def stats(df):
    return {r["snapshot_date"]: (r["postings"], r["new_payloads"]) for r in df.collect()}


def test_round_trip_and_rerun(spark):
    store = fresh(spark)
    env = envelopes(spark, T.LISTINGS)
    assert stats(S.persist_history(env, store)) == {D1: (4, 4), D2: (3, 1), D3: (3, 1)}
    snaps, pays = S.read_store_snapshots(spark, store), S.read_store_payloads(spark, store)
    want = sorted(T.snapshot_rows(), key=str)
    got = sorted((tuple(r) for r in snaps.collect()), key=str)
    assert [g[2:] for g in got] == [w[2:] for w in want]
    assert rehydrate(snaps, pays).count() == 10
    assert stats(S.persist_history(env, store)) == {D1: (4, 0), D2: (3, 0), D3: (3, 0)}
    assert S.read_store_payloads(spark, store).count() == 6
    assert S.read_store_snapshots(spark, store).count() == 10


def test_edit_revert_and_backfill(spark):
    store = fresh(spark)
    S.persist_history(envelopes(spark, {D2: T.LISTINGS[D2], D3: T.LISTINGS[D3]}), store)
    # Day 4 reverts acme:3 to its first text; day 1 arrives late.
    later = {D4: [("acme", T.ACME_3A)], D1: T.LISTINGS[D1]}
    got = stats(S.persist_history(envelopes(spark, later), store))
    assert got == {D1: (4, 2), D4: (1, 0)}
    pays = S.read_store_payloads(spark, store)
    assert pays.count() == 6
    assert pays.filter(F.col("posting_key") == "acme:3").count() == 2


def test_rerun_replaces_day_and_empty_day(spark):
    store = fresh(spark)
    S.persist_history(envelopes(spark, T.LISTINGS), store)
    # A rerun of day 3 lists one posting fewer; the day is replaced as a whole.
    rerun = copy.deepcopy(T.LISTINGS)
    rerun = {D3: [x for x in rerun[D3] if x[0] == "acme"]}
    S.write_snapshot(envelopes(spark, rerun), store)
    snaps = S.read_store_snapshots(spark, store)
    assert snaps.filter(F.col("snapshot_date") == D3).count() == 2
    assert snaps.count() == 9
    empty = spark.createDataFrame([("Acme", "acme", "greenhouse", None, D2, dt.datetime(2026, 3, 2), 0, [])],
                                  ENVELOPES)
    S.write_snapshot(empty, store)
    snaps = S.read_store_snapshots(spark, store)
    assert snaps.filter(F.col("snapshot_date") == D2).count() == 0
    assert snaps.count() == 6


def test_envelope_files_keep_posting_text(spark):
    path = f"{fresh(spark)}/landing"
    env = envelopes(spark, T.LISTINGS)
    write_envelopes(env, path)
    back = read_envelopes(spark, path)
    assert sorted(r["payload_hash"] for r in explode_postings(back).collect()) == \
        sorted(r["payload_hash"] for r in explode_postings(env).collect())
