"""The daily landing job: responses to envelopes to the versioned store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardloom.sources.landing import pack_envelopes, read_envelopes, write_envelopes
from boardloom.sources.store import clear_snapshot_days, persist_history, read_store_snapshots


class CaptureFailed(RuntimeError):
    """Raised after landing when more than half of the boards were skipped."""


def daily_capture(spark: SparkSession, responses: DataFrame, boards: DataFrame, store: str,
                  landing: str, fail_on_majority: bool = True, day: dt.date | None = None,
                  only: list[str] | None = None, stored_elsewhere: DataFrame | None = None) -> DataFrame:
    """Land the responses of one fetch day, or of all, and persist them into ``store``.

    ``only`` names the boards to capture. Running a day again replaces what
    the boards fetched then; a board whose fetch now fails keeps its earlier
    files, and other days are not read.

    Failed fetches are dropped board by board, so one bad board never stops
    the day. Envelopes are written as JSON and read back, and the hashes
    are those of the text written. Returns one row per fetch day; raises
    ``CaptureFailed`` (after persisting) when most boards were skipped.
    """
    if day is not None:
        responses = responses.filter(F.col("snapshot_date") == F.lit(day))
    if only is not None:
        responses = responses.filter(F.col("company_token").isin(only))
        boards = boards.filter(F.col("company_token").isin(only))
    days = {r["snapshot_date"] for r in responses.select("snapshot_date").distinct().collect()}
    write_envelopes(pack_envelopes(responses, boards), landing)
    landed = read_envelopes(spark, landing).filter(F.col("snapshot_date").isin(*days))
    persisted = persist_history(landed, store, stored_elsewhere).collect()
    total = boards.count()
    per_day = (landed.groupBy("snapshot_date")
               .agg(F.count_distinct("company_token").alias("boards_landed"),
                    F.sum(F.size("jobs")).cast("long").alias("postings")).collect())
    new = {r["snapshot_date"]: r["new_payloads"] for r in persisted}
    rows = []
    for day in sorted(days):
        stats = next((r for r in per_day if r["snapshot_date"] == day), None)
        landed_n = stats["boards_landed"] if stats else 0
        postings = stats["postings"] if stats else 0
        skipped = total - landed_n
        rows.append((day, total, landed_n, skipped, postings or 0, new.get(day, 0),
                     skipped * 2 > total))
    result = spark.createDataFrame(
        rows, "snapshot_date date, boards long, boards_landed long, boards_skipped long, "
              "postings long, new_payloads long, majority_failed boolean")
    if fail_on_majority and any(r[-1] for r in rows):
        raise CaptureFailed(f"most boards failed on {[r[0] for r in rows if r[-1]]}")
    return result


def recapture_boards(spark: SparkSession, responses: DataFrame, boards: DataFrame, store: str, landing: str,
                     day: dt.date, only: str | None = None, stored_elsewhere: DataFrame | None = None) -> DataFrame:
    """Land chosen boards again for one ``day``, as after an outage, and store that day anew.

    ``only`` is a vendor or a board; without it, all boards are in scope. A
    board whose fetch failed again keeps what it landed before, as do boards
    out of scope and other days. Returns the day's rows of the store.
    """
    if only is not None:
        boards = boards.filter((F.col("ats") == only) | (F.col("company_token") == only))
    write_envelopes(pack_envelopes(responses, boards).withColumn("snapshot_date", F.lit(day)), landing)
    landed = read_envelopes(spark, landing).filter(F.col("snapshot_date") == F.lit(day))
    if landed.isEmpty():
        clear_snapshot_days(spark, store, [day])
    else:
        persist_history(landed, store, stored_elsewhere)
    return read_store_snapshots(spark, store).filter(F.col("snapshot_date") == F.lit(day))
