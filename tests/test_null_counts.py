"""NULLs counted while a table is written, and raw postings that lack a value."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from boardloom.operators import quality
from boardloom.plans.warehouse import Warehouse, write_marts
from boardloom.sources.history import incomplete_postings, rehydrate
from boardloom.sources.sinks import write_table
from boardloom.sources.tables import Store


@pytest.mark.parametrize("part", [None, "day"])
def test_counts_equal_those_of_the_written_table(spark, tmp_path, part):
    rows = spark.range(3000).selectExpr("if(id % 7 = 0, null, id) AS n", "if(id % 5 = 0, null, 'x') AS s", "id % 3 AS day")
    counts = write_table(rows, str(tmp_path / "t"), part, ["n", "s", "day"])
    assert counts == {"n": 429, "s": 600, "day": 0}
    assert spark.read.parquet(str(tmp_path / "t")).filter("n is null").count() == 429


def test_an_empty_table_has_no_nulls(spark, tmp_path):
    rows = spark.range(10).filter("id > 10")
    assert write_table(rows, str(tmp_path / "a"), required=["id"]) == {"id": 0}
    assert write_table(spark.createDataFrame([], "a int, b int"), str(tmp_path / "b"), "b", ["a"]) == {"a": 0}
    assert write_table(rows, str(tmp_path / "c")) == {}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_checks_with_and_without_known_counts_agree(spark, data_dir, tmp_path, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    store = Store(spark, folder)
    wh = Warehouse(store.snapshots, store.payloads, store.skills)
    built, nulls = write_marts(wh, str(tmp_path))
    known, read = wh.check_columns(built, nulls), wh.check_columns(built)
    assert sorted(known.collect()) == sorted(read.collect()) and known.count() == 28
    assert {t: set(c) for t, c in nulls.items()} == {t: set(quality.REQUIRED[t]) for t in built}

    raw = rehydrate(store.snapshots, store.payloads)
    found = incomplete_postings(store.snapshots, store.payloads)
    assert {c: df.count() for c, df in found.items()} == {
        c: raw.filter(F.col(c).isNull()).count() for c in ["posting_id", "snapshot_date", "payload"]}


def test_text_is_searched_in_the_files(spark, data_dir):
    store = Store(spark, os.path.join(data_dir, "sf0.001"))
    found = incomplete_postings(store.snapshots, store.payloads)
    assert "IsNull(payload)" in found["payload"]._jdf.queryExecution().executedPlan().toString()
    for column in ("posting_id", "snapshot_date"):
        plan = found[column].groupBy().count()._jdf.queryExecution().executedPlan().toString()
        assert f"IsNull({column})" in plan and "payload:string" not in plan
