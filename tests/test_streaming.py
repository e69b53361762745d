"""Streaming jobs over input split into files, with a restart in between."""

from __future__ import annotations

import uuid

from pyspark.sql import functions as F

from boardloom.session import checkpoint_root
from boardloom.sources.store import import_store, read_store_snapshots
from boardloom.sources.tables import ENVELOPES, SNAPSHOTS
from boardloom.streaming import jobs as streams
from tests import timeline as T


def scratch(spark, name):
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:8]}"


def land(df, folder, part):
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={part}")


def test_running_counts_survive_restart(spark):
    snaps, _, _ = T.frames(spark)
    # Made-up repeats and a late row for an old day.
    late = snaps.filter(F.col("snapshot_date") == T.DAYS[0]).limit(1)
    src, work = scratch(spark, "snap-src"), scratch(spark, "snap-work")
    land(snaps.filter(F.col("snapshot_date") <= T.DAYS[1]), src, 1)
    streams.count_snapshot_stream(spark, streams.file_stream(spark, src, SNAPSHOTS), work)
    land(snaps.filter(F.col("snapshot_date") == T.DAYS[2]), src, 2)
    land(late, src, 3)
    streams.count_snapshot_stream(spark, streams.file_stream(spark, src, SNAPSHOTS), work)
    streams.count_snapshot_stream(spark, streams.file_stream(spark, src, SNAPSHOTS), work)
    got = {(r["snapshot_date"], r["company_token"]): (r["listings"], r["postings"])
           for r in streams.open_postings_by_company(spark, work).collect()}
    everything = snaps.unionByName(late)
    want = {(r["snapshot_date"], r["company_token"]): (r["l"], r["p"]) for r in
            everything.groupBy("snapshot_date", "company_token")
            .agg(F.count("*").alias("l"), F.count_distinct("posting_key").alias("p")).collect()}
    assert got == want
    assert got[(T.DAYS[0], "acme")] == (4, 3)


def test_envelope_stream_persists_exactly_once(spark):
    store, src, work = scratch(spark, "st"), scratch(spark, "env-src"), scratch(spark, "env-work")
    snaps, pays, _ = T.frames(spark, {T.DAYS[0]: T.LISTINGS[T.DAYS[0]]})
    import_store(snaps, pays, store)
    env = spark.createDataFrame(T.envelope_rows(), ENVELOPES)
    land(env.filter(F.col("snapshot_date") == T.DAYS[1]), src, 1)
    streams.persist_envelope_stream(spark, streams.file_stream(spark, src, ENVELOPES), store, work)
    # Day 3 arrives, and day 1 is landed again with one posting fewer.
    land(env.filter(F.col("snapshot_date") == T.DAYS[2]), src, 2)
    relanded = spark.createDataFrame(T.envelope_rows({T.DAYS[0]: T.LISTINGS[T.DAYS[0]][:3]}), ENVELOPES)
    land(relanded, src, 3)
    for _ in range(2):
        streams.persist_envelope_stream(spark, streams.file_stream(spark, src, ENVELOPES), store, work)
    snaps_after = read_store_snapshots(spark, store)
    per_day = {r["snapshot_date"]: r["count"] for r in snaps_after.groupBy("snapshot_date").count().collect()}
    assert per_day == {T.DAYS[0]: 3, T.DAYS[1]: 3, T.DAYS[2]: 3}
    streamed = streams.streamed_snapshot_rows(spark, store, work)
    assert streamed.count() == 9
    assert spark.read.parquet(f"{store}/payloads").count() == 6


def test_tables_stream_from_one_file_or_a_folder_of_files(spark, tmp_path):
    snaps, _, _ = T.frames(spark)
    envelopes = spark.createDataFrame(T.envelope_rows(), ENVELOPES)
    single, many = tmp_path / "single", tmp_path / "many"
    for name, rows in {"snapshots": snaps, "envelopes": envelopes}.items():
        rows.repartition(3).write.parquet(str(many / f"{name}.parquet"))
        rows.coalesce(1).write.parquet(str(tmp_path / name))
        single.mkdir(exist_ok=True)
        next((tmp_path / name).glob("*.parquet")).rename(single / f"{name}.parquet")
    for folder in (single, many):
        work, store = scratch(spark, "counts"), scratch(spark, "persisted")
        streams.count_snapshot_stream(spark, streams.snapshot_stream(spark, str(folder)), work)
        assert streams.open_postings_by_company(spark, work).agg(F.sum("listings")).first()[0] == snaps.count()
        streams.persist_envelope_stream(spark, streams.envelope_stream(spark, str(folder)), store, store)
        assert sorted(streams.streamed_snapshot_rows(spark, store, store).collect()) == sorted(snaps.collect())
