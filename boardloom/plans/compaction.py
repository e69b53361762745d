"""Few files per day in place of the many that frequent small writes leave."""

from __future__ import annotations

import json
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardloom.sources.releases import Release, Releases

#: The column by whose days each table of the store is divided.
STORE_TABLES = {"snapshots": "snapshot_date", "payloads": "first_seen_date"}
#: A day that fills several files gets one for each so many bytes, which leaves each over 128 MB.
FILE_BYTES = 192 << 20


def compact_store(releases: Releases, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite the closed days of a released store in few files each, in one step.

    Days before the latest snapshot day are closed; later ones may still be
    written to. Days that are compact already stay as they are. Nothing is
    released until all new files are written, and old files remain for whoever
    is reading them. If another job releases changes meanwhile, this one ends
    with ``Conflict`` and can be run again. Returns rows and files per table
    and closed day.
    """
    spark, release = releases.spark, releases.latest()
    latest = max(release.parts("snapshots"), default="")
    closed = {t: sorted(d for d in release.parts(t) if d < latest) for t in STORE_TABLES}
    changed = reduce(lambda r, t: _compacted(releases, r, t, closed[t], file_bytes), STORE_TABLES, release)
    if changed is not release:
        release = releases.commit(changed)

    counts = [release.read(spark, table, closed[table]).groupBy(F.col(column).alias("day")).agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("table_name", F.lit(table)) for table, column in STORE_TABLES.items() if closed[table]]
    files = spark.createDataFrame(
        [(table, day, len(releases.file_sizes(release.parts(table)[day]))) for table in closed for day in closed[table]],
        "table_name string, day string, files long").withColumn("day", F.col("day").cast("date"))
    if not counts:
        return files.selectExpr("table_name", "day", "0L AS rows", "files")
    return reduce(DataFrame.unionByName, counts).join(files, ["table_name", "day"]).select("table_name", "day", "rows", "files")


def _compacted(releases: Releases, release: Release, table: str, days: list[str], file_bytes: int) -> Release:
    held = release.parts(table)
    sizes = {day: releases.file_sizes(held[day]) for day in days}
    wanted = {day: max(1, sum(s) // file_bytes) for day, s in sizes.items()}
    scattered = [day for day in days if len(sizes[day]) > wanted[day]]
    if not scattered:
        return release
    rows, day = release.read(releases.spark, table, scattered), F.col(STORE_TABLES[table])
    share = F.lit(0)
    for large in (d for d in scattered if wanted[d] > 1):
        share = F.when(day == F.lit(large).cast("date"), F.pmod(F.xxhash64(*rows.columns), F.lit(wanted[large]))).otherwise(share)
    parts = releases.write(rows.repartition(day, share), table, day, rebalance=False)

    # To the marts, these days are the ones that they were built from.
    notes = dict(release.notes)
    if table == "snapshots" and "built" in notes:
        built = json.loads(notes["built"])
        notes["built"] = json.dumps(built | {d: parts[d] for d in scattered if built.get(d) == held[d]})
    if table == "payloads" and "payloads" in notes:
        seen = json.loads(notes["payloads"])
        notes["payloads"] = json.dumps(seen + [f for d in scattered if set(held[d]) <= set(seen) for f in parts[d]])
    return release.with_parts(table, rows.schema, parts).with_notes(**notes)
