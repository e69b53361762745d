"""Jobs that change the store or the published marts: what they commit, and what they leave alone."""

from __future__ import annotations

import datetime as dt
import hashlib
import json
import os
from collections import Counter

import pytest
from boardloom.plans.capture import recapture_boards
from boardloom.plans.repair import repair_store
from boardloom.plans.warehouse import MART_NAMES, Warehouse, build_warehouse, mart_catalog
from boardloom.sources.store import import_store, read_store_payloads, read_store_snapshots
from boardloom.sources.tables import BOARDS, ENVELOPES, PAYLOADS, RESPONSES, SNAPSHOTS, read_table
from tests import timeline as T

D1, D2, D3 = T.DAYS
D4 = dt.date(2026, 3, 4)
BAD_TAXONOMY = T.TAXONOMY + [("Scala", "language", r"\bscala\b", "certain")]


def rows(df):
    return Counter(map(str, df.collect()))


def test_marts_are_published_when_all_is_well_and_kept_otherwise(spark, tmp_path):
    snaps, pays, skills = T.frames(spark)
    built = build_warehouse(spark, snaps, pays, skills, str(tmp_path / "one"), "build_test")
    assert {r["mart"]: r["failed_checks"] for r in built.collect()} == dict.fromkeys(MART_NAMES, 0)
    other = spark.newSession()
    published = {name: rows(other.table(f"build_test.{name}")) for name in MART_NAMES}
    assert {r["mart"]: r["rows"] for r in built.collect()} == {n: sum(p.values()) for n, p in published.items()}

    # A taxonomy with a fault, and a store with a lost payload version.
    bad = spark.createDataFrame(BAD_TAXONOMY, skills.schema)
    early = snaps.filter(snaps.snapshot_date < D3)
    refused = build_warehouse(spark, early, pays, bad, str(tmp_path / "two"), "build_test")
    assert {r["failed_checks"] for r in refused.collect()} == {1}
    orphaned = build_warehouse(spark, snaps, pays.filter("posting_key != 'acme:2'"), skills,
                               str(tmp_path / "three"), "build_test")
    assert {r["failed_checks"] for r in orphaned.collect()} == {0}
    assert {name: rows(spark.newSession().table(f"build_test.{name}")) for name in MART_NAMES} == published


def test_catalog_counts_each_column(spark, tmp_path):
    snaps, pays, skills = T.frames(spark)
    build_warehouse(spark, snaps, pays, skills, str(tmp_path), "catalog_test")
    got = {(r["table_name"], r["column_name"]): tuple(r)[2:] for r in mart_catalog(spark, "catalog_test").collect()}
    want = {}
    for name in MART_NAMES:
        table = spark.table(f"catalog_test.{name}")
        found = table.collect()
        for column, kind in table.dtypes:
            values = [r[column] for r in found]
            want[name, column] = (kind, len(values), values.count(None), len(set(values) - {None}))
    assert got == want and len(got) == 61


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_repair_recovers_or_quarantines(spark, data_dir, tmp_path, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    snaps, pays, envelopes = (read_table(spark, folder, t) for t in ("snapshots", "payloads", "envelopes"))
    # Versions that landed envelopes hold are lost, so that there is something to recover.
    lost = {(f"{r['company_token']}:{json.loads(j).get('id')}", hashlib.md5(j.encode()).hexdigest())
            for r in envelopes.collect() for j in r["jobs"] if j and j.startswith("{") and '"id"' in j}
    kept = [r for r in pays.collect() if (r["posting_key"], r["payload_hash"]) not in lost or r["payload_hash"] < "8"]
    kept += kept[:3]
    pays = spark.createDataFrame(kept, PAYLOADS)
    known = {(r["posting_key"], r["payload_hash"]) for r in kept if r["posting_key"] is not None}
    want = {}
    for r in snaps.collect():
        pair = r["posting_key"], r["payload_hash"]
        state = 0 if pair in known else 1 if pair in lost else 2
        want.setdefault(r["snapshot_date"], [0, 0, 0])[state] += 1

    first = repair_store(snaps, pays, envelopes, str(tmp_path / "one"))
    assert {r[0]: tuple(r)[1:] for r in first.collect()} == {
        day: (sum(n), n[1], n[2], n[0] + n[1]) for day, n in want.items()}
    assert sum(n[1] for n in want.values()) and sum(n[2] for n in want.values())
    assert spark.read.parquet(str(tmp_path / "one/quarantine")).count() == sum(n[2] for n in want.values())

    store = str(tmp_path / "one/store")
    again = repair_store(read_store_snapshots(spark, store), read_store_payloads(spark, store), envelopes,
                         str(tmp_path / "two"))
    assert {(r["recovered"], r["quarantined"]) for r in again.collect()} == {(0, 0)}
    other = str(tmp_path / "two/store")
    assert rows(read_store_payloads(spark, store)) == rows(read_store_payloads(spark, other))
    assert rows(read_store_snapshots(spark, store)) == rows(read_store_snapshots(spark, other))


def test_recapture_changes_only_what_was_fetched(spark, tmp_path):
    # Boards and fetches made up for the test.
    from boardloom.sources.landing import write_envelopes
    boards = spark.createDataFrame([("a", "A", "greenhouse", None), ("b", "B", "greenhouse", None),
                                    ("c", "C", "ashby", None)], "company_token string, company_name string, ats string, segment string")
    at = dt.datetime(2026, 3, 9)
    envelopes = spark.createDataFrame(
        [(t.upper(), t, "greenhouse", None, day, at, 1, ['{"id":1}']) for t in "abc" for day in (D1, D2)], ENVELOPES)
    snaps = spark.createDataFrame([(day, at, "greenhouse", "A", t, None, "1", f"{t}:1", "h") for t in "abc"
                                   for day in (D1, D2)], SNAPSHOTS)
    store, landing = str(tmp_path / "store"), str(tmp_path / "landing")
    import_store(snaps, spark.createDataFrame([], PAYLOADS), store)
    write_envelopes(envelopes, landing)
    body = json.dumps({"jobs": [{"id": 2}, {"id": 2}, {"id": 3}]})
    responses = spark.createDataFrame([("a", D4, 200, body, at), ("b", D4, 500, None, at), ("c", D4, 200, body, at)],
                                      RESPONSES)
    for _ in range(2):
        day = recapture_boards(spark, responses, boards, store, landing, D2, "greenhouse")
        assert sorted(r["posting_key"] for r in day.collect()) == ["a:2", "a:2", "a:3", "b:1", "c:1"]
        assert read_store_snapshots(spark, store).filter(f"snapshot_date = '{D1}'").count() == 3
        assert read_store_payloads(spark, store).count() == 4
    assert recapture_boards(spark, responses, boards, store, landing, D2, "c").count() == 7
