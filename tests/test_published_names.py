"""Names of published tables: readers find them at any time, also while they move to new files."""

from __future__ import annotations

import threading

from boardloom.sources.sinks import register_tables, write_table


def write(spark, folder, rows):
    write_table(spark.range(rows).selectExpr("id", "id % 3 AS part"), str(folder), "part")
    return str(folder)


def test_name_never_vanishes_while_it_moves(spark, tmp_path):
    # A folder name may hold a quote.
    versions = {rows: write(spark, tmp_path / f"it's {rows}", rows) for rows in (6, 9)}
    register_tables(spark, {"t": versions[6]}, "moving")
    seen, faults, done = set(), [], threading.Event()

    def read():
        while not done.is_set():
            try:
                seen.add(spark.newSession().table("moving.t").count())
            except Exception as fault:
                faults.append(fault)

    reader = threading.Thread(target=read)
    reader.start()
    for _ in range(8):
        for rows, path in versions.items():
            register_tables(spark, {"t": path}, "moving")
            assert spark.table("moving.t").count() == rows
    done.set()
    reader.join()
    assert not faults and seen and seen <= {6, 9}
    assert spark.newSession().table("moving.t").filter("part = 1").count() == 3


def test_other_columns_and_listed_partitions(spark, tmp_path):
    first = write(spark, tmp_path / "first", 6)
    spark.sql("CREATE SCHEMA IF NOT EXISTS changing")
    spark.catalog.createTable("changing.t", path=first, source="parquet")
    spark.catalog.recoverPartitions("changing.t")
    assert spark.table("changing.t").count() == 6
    register_tables(spark, {"t": write(spark, tmp_path / "second", 9)}, "changing")
    assert spark.table("changing.t").count() == 9
    write_table(spark.range(4).toDF("other"), str(tmp_path / "third"))
    register_tables(spark, {"t": str(tmp_path / "third")}, "changing")
    assert spark.table("changing.t").columns == ["other"] and spark.table("changing.t").count() == 4
