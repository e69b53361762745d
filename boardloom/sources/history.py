"""Reading the versioned store: rehydration, reconciliation and summaries.

The store has two tables. ``snapshots`` is thin: one row per posting
listed per board-day, naming the payload version live that day by its
content hash. ``payloads`` is heavy: one row per (posting, hash) version,
written once. Joining the two rebuilds every posting-day in full.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from boardloom.sources.sinks import stored
from boardloom.sources.tables import PAYLOAD_COLUMNS, SNAPSHOT_COLUMNS

RAW_POSTING_COLUMNS = ["snapshot_date", "fetched_at", "ats", "company_name", "company_token",
                       "segment", "posting_id", "payload"]
VERSION_KEY = ["posting_key", "payload_hash"]


def rehydrate(snapshots: DataFrame, payloads: DataFrame, as_of=None) -> DataFrame:
    """Raw postings: each snapshot row with the payload version it names.

    An inner join on (posting_key, payload_hash); a NULL key never joins.
    ``as_of`` keeps only snapshot rows on or before that date, which
    reproduces the store as it was on that day.
    """
    snap = snapshots
    if as_of is not None:
        snap = snap.filter(F.col("snapshot_date") <= F.lit(as_of).cast("date"))
    snap = snap.filter(F.col("posting_key").isNotNull())
    pay = payloads.filter(F.col("posting_key").isNotNull()).select(*VERSION_KEY, "payload")
    return snap.join(pay, VERSION_KEY, "inner").select(*RAW_POSTING_COLUMNS)


def incomplete_postings(snapshots: DataFrame, payloads: DataFrame, as_of=None) -> dict[str, DataFrame]:
    """The rows of ``rehydrate`` that lack a posting id, a date or a payload, by the column that is NULL.

    Each table is searched before the join. Parquet files say where they hold
    a NULL, so text is read only where a payload is missing. The keys of such
    versions are written apart first: they are few, so the snapshot rows that
    name them are found in place and only those are joined.
    """
    missing = payloads.filter(F.col("payload").isNull())
    named = snapshots.join(stored(missing.select(*VERSION_KEY), "missing-payloads"), VERSION_KEY, "left_semi")
    keys = payloads.withColumn("payload", F.lit(""))
    found = {c: rehydrate(snapshots.filter(F.col(c).isNull()), keys, as_of) for c in ("posting_id", "snapshot_date")}
    return found | {"payload": rehydrate(named, missing, as_of)}


def _payload_counts(payloads: DataFrame) -> DataFrame:
    return (payloads.filter(F.col("posting_key").isNotNull())
            .groupBy(*VERSION_KEY).agg(F.count(F.lit(1)).alias("_versions")))


def reconcile_store(snapshots: DataFrame, payloads: DataFrame) -> DataFrame:
    """One row checking that every snapshot row finds exactly one version.

    Counts orphans (snapshot rows with no payload of equal key and hash,
    NULL keys included) and duplicate pairs (pairs stored more than once)
    separately, so one cannot hide the other. ``passed`` is true only when
    both are zero. The payload text is never read.
    """
    counts = _payload_counts(payloads)
    per_row = snapshots.select(*VERSION_KEY).join(counts, VERSION_KEY, "left")
    snap_stats = per_row.agg(
        F.count(F.lit(1)).alias("snapshot_rows"),
        F.coalesce(F.sum("_versions"), F.lit(0)).cast("long").alias("joined_rows"),
        F.count_if(F.col("_versions").isNull()).alias("orphan_rows"))
    dup = counts.agg(F.count_if(F.col("_versions") > 1)).scalar()
    return snap_stats.withColumn("duplicate_pairs", dup).select(
        "snapshot_rows", "joined_rows", "orphan_rows", "duplicate_pairs",
        ((F.col("orphan_rows") == 0) & (F.col("duplicate_pairs") == 0)).alias("passed"))


def single_versions(payloads: DataFrame) -> DataFrame:
    """``payloads`` with one row, the earliest, for each version stored more than once.

    Unkeyed rows stay as they are. Only the text of repeated versions is shuffled.
    """
    repeated = (payloads.filter(F.col("posting_key").isNotNull()).groupBy(*VERSION_KEY)
                .count().filter("count > 1").select(*VERSION_KEY))
    first = (payloads.join(repeated, VERSION_KEY, "left_semi").groupBy(*VERSION_KEY)
             .agg(F.min(F.struct("first_seen_date", "payload")).alias("first"))
             .select(*VERSION_KEY, "first.first_seen_date", "first.payload"))
    return payloads.join(repeated, VERSION_KEY, "left_anti").select(*PAYLOAD_COLUMNS).unionByName(first)


class StoreMismatch(RuntimeError):
    """Raised when snapshot rows and payload versions do not reconcile."""


def require_reconciled(snapshots: DataFrame, payloads: DataFrame) -> dict:
    """Run ``reconcile_store`` and stop the load when it does not pass."""
    result = reconcile_store(snapshots, payloads).first().asDict()
    if not result["passed"]:
        raise StoreMismatch(f"store does not reconcile: {result}")
    return result


def orphan_snapshots(snapshots: DataFrame, payloads: DataFrame) -> DataFrame:
    """Snapshot rows, repeats kept, that name no stored payload version."""
    keys = payloads.filter(F.col("posting_key").isNotNull()).select(*VERSION_KEY)
    return snapshots.join(keys, VERSION_KEY, "left_anti").select(*SNAPSHOT_COLUMNS)


def store_summary(raw: DataFrame) -> DataFrame:
    """Rows, distinct companies and days, first and last day of raw postings."""
    return raw.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("company_token").alias("companies"),
        F.count_distinct("snapshot_date").alias("days"),
        F.min("snapshot_date").alias("first_day"),
        F.max("snapshot_date").alias("last_day"))


def daily_store_stats(snapshots: DataFrame, payloads: DataFrame) -> DataFrame:
    """Per stored day: postings listed and payload versions first stored."""
    listed = snapshots.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("postings"))
    new = (payloads.groupBy(F.col("first_seen_date").alias("snapshot_date"))
           .agg(F.count(F.lit(1)).alias("new_payloads")))
    return (listed.join(new, "snapshot_date", "left")
            .select("snapshot_date", "postings",
                    F.coalesce("new_payloads", F.lit(0)).cast("long").alias("new_payloads")))


def posting_versions(snapshots: DataFrame) -> DataFrame:
    """When each content version of each posting was live, in order.

    One row per (posting_key, payload_hash) seen in snapshots. The per-pair
    aggregation runs first (map-side combined), so the numbering window
    only sees one row per version of a posting.
    """
    pairs = (snapshots.filter(F.col("posting_key").isNotNull())
             .groupBy(*VERSION_KEY)
             .agg(F.min("snapshot_date").alias("first_live_date"),
                  F.max("snapshot_date").alias("last_live_date"),
                  F.count_distinct("snapshot_date").alias("days_live")))
    by_posting = Window.partitionBy("posting_key")
    ordered = by_posting.orderBy("first_live_date", "payload_hash")
    return pairs.select(
        "posting_key", "payload_hash",
        F.row_number().over(ordered).cast("int").alias("version_no"),
        F.count(F.lit(1)).over(by_posting).cast("int").alias("versions"),
        "first_live_date", "last_live_date", "days_live")


def duplicate_listings(snapshots: DataFrame) -> DataFrame:
    """(day, posting) pairs a board listed more than once."""
    return (snapshots.filter(F.col("posting_key").isNotNull())
            .groupBy("snapshot_date", "posting_key")
            .agg(F.first("company_token").alias("company_token"),
                 F.count(F.lit(1)).alias("listings"))
            .filter(F.col("listings") > 1))


def content_churn_by_company(snapshots: DataFrame) -> DataFrame:
    """Per company: postings, postings edited at least once, and versions."""
    versions = (snapshots.filter(F.col("posting_key").isNotNull())
                .select("posting_key", "payload_hash").distinct()
                .groupBy("posting_key").agg(F.count(F.lit(1)).alias("versions")))
    return (versions
            .withColumn("company_token", F.substring_index("posting_key", ":", 1))
            .groupBy("company_token")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.count_if(F.col("versions") > 1).alias("edited_postings"),
                 F.sum("versions").cast("long").alias("versions")))
