"""The raw postings of a repaired store."""

from __future__ import annotations

from boardloom.plans.repair import repair_store
from boardloom.sources.history import rehydrate
from boardloom.sources.tables import ENVELOPES
from tests import timeline as T


def test_texts_are_not_moved_for_each_day(spark, tmp_path):
    snaps, pays, _ = T.frames(spark)
    repair_store(snaps, pays, spark.createDataFrame(T.envelope_rows(), ENVELOPES), str(tmp_path))
    raw, want = spark.read.parquet(str(tmp_path / "raw_postings")), rehydrate(snaps, pays)
    assert sorted(raw.select(*want.columns).collect()) == sorted(want.collect())
    assert not list((tmp_path / "raw_postings").glob("snapshot_date=*"))
