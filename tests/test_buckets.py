"""The bucketed store: the same rows as the plain one, joined without moving either table."""

from __future__ import annotations

from collections import Counter

from boardloom.operators import normalize
from boardloom.plans import queries as Q
from boardloom.session import settings
from boardloom.sources.buckets import BucketedStore
from boardloom.sources.history import rehydrate
from tests import timeline as T

#: No side is small enough to be sent to every task, as with a large store.
LARGE = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def rows(df):
    return Counter(map(tuple, df.collect()))


def plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_days_are_added_once_and_joined_in_place(spark, tmp_path):
    snaps, pays, _ = T.frames(spark)
    store = BucketedStore(spark, "buckets_test", str(tmp_path), 4)
    early = T.DAYS[0]
    store.add(snaps.filter(snaps.snapshot_date <= early), pays.filter(pays.first_seen_date <= early))
    assert rows(rehydrate(store.snapshots, store.payloads)) == rows(rehydrate(snaps, pays, early))
    for _ in range(2):  # the second time, nothing is new
        store.add(snaps, pays)
        assert rows(store.snapshots) == rows(snaps) and rows(store.payloads) == rows(pays)
    with settings(spark, LARGE):
        joined = rehydrate(store.snapshots, store.payloads)
        assert rows(joined) == rows(rehydrate(snaps, pays))
        assert "SortMergeJoin" in plan(joined) and "Exchange" not in plan(joined)
        assert "Exchange" in plan(rehydrate(snaps, pays))


def test_enrichment_needs_no_shuffle_either(spark, tmp_path):
    snaps, pays, _ = T.frames(spark)
    store = BucketedStore(spark, "buckets_enriched", str(tmp_path), 4)
    store.add(snaps, pays)
    # The vendor is a further key of this join; the buckets of the first two will do.
    with settings(spark, {**LARGE, "spark.sql.requireAllClusterKeysForCoPartition": "false"}):
        enriched = normalize.enrich_postings(store.snapshots, store.payloads)
        assert "Exchange" not in plan(enriched)
        assert rows(enriched) == rows(normalize.enrich_postings(snaps, pays))


def test_rows_without_a_key_and_empty_tables(spark, tmp_path):
    snaps, pays, _ = T.frames(spark)
    store = BucketedStore(spark, "buckets_odd", str(tmp_path), 4)
    store.add(snaps.limit(0), pays.limit(0))
    assert store.snapshots.count() == store.payloads.count() == 0
    unkeyed = pays.selectExpr("CAST(NULL AS string) AS posting_key", "payload_hash", "first_seen_date", "payload")
    for _ in range(2):
        store.add(snaps, pays.unionByName(unkeyed))
        assert rows(store.payloads) == rows(pays.unionByName(unkeyed)) and rows(store.snapshots) == rows(snaps)


def test_given_tables(spark, data_dir):
    folder = f"{data_dir}/sf0.001"
    assert rows(Q.rehydrate_in_place(spark, folder)) == rows(Q.rehydrate(spark, folder))
