"""Writing the versioned store.

Layout under a store folder::

    snapshots/snapshot_date=YYYY-MM-DD/   thin rows, replaced a day at a time
    payloads/first_seen_date=YYYY-MM-DD/  heavy rows, append-only

Payloads are appended before snapshots are replaced, so a crash between the
two leaves only unused versions, and a rerun appends nothing new because
every pair it sees is already stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardloom.session import path_exists
from boardloom.sources.history import VERSION_KEY
from boardloom.sources.landing import explode_postings
from boardloom.sources.tables import PAYLOAD_COLUMNS, PAYLOADS, SNAPSHOT_COLUMNS, SNAPSHOTS


def snapshots_path(store: str) -> str:
    return f"{store.rstrip('/')}/snapshots"


def payloads_path(store: str) -> str:
    return f"{store.rstrip('/')}/payloads"


def read_store_snapshots(spark: SparkSession, store: str) -> DataFrame:
    return spark.read.schema(SNAPSHOTS).parquet(snapshots_path(store)).select(*SNAPSHOT_COLUMNS)


def read_store_payloads(spark: SparkSession, store: str) -> DataFrame:
    """Stored payload versions; a store with none yet reads as empty."""
    if not path_exists(spark, payloads_path(store)):
        return spark.createDataFrame([], PAYLOADS)
    return spark.read.schema(PAYLOADS).parquet(payloads_path(store)).select(*PAYLOAD_COLUMNS)


def write_snapshot_days(rows: DataFrame, store: str) -> None:
    (rows.select(*SNAPSHOT_COLUMNS)
     .repartitionByRange("snapshot_date", "company_token", "posting_id")
     .sortWithinPartitions("snapshot_date", "company_token", "posting_id")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("compression", "zstd").partitionBy("snapshot_date")
     .parquet(snapshots_path(store)))


def append_payloads(rows: DataFrame, store: str) -> None:
    (rows.select(*PAYLOAD_COLUMNS)
     .hint("rebalance", "first_seen_date")
     .write.mode("append").option("compression", "zstd").partitionBy("first_seen_date")
     .parquet(payloads_path(store)))


def import_store(snapshots: DataFrame, payloads: DataFrame, store: str) -> None:
    """Write existing snapshot and payload tables into the store layout."""
    append_payloads(payloads, store)
    write_snapshot_days(snapshots, store)


def clear_snapshot_days(spark: SparkSession, store: str, days: list) -> None:
    """Replace the given days' snapshot partitions by empty ones."""
    empty = spark.createDataFrame([], SNAPSHOTS).drop("snapshot_date")
    for day in days:
        (empty.write.mode("overwrite").option("compression", "zstd")
         .parquet(f"{snapshots_path(store)}/snapshot_date={day.isoformat()}"))


def write_snapshot(envelopes: DataFrame, store: str) -> None:
    """Replace the snapshot rows of every date landed in ``envelopes``.

    Dates with observations are replaced by one dynamic-overwrite write,
    sorted by board and posting id within a day. A landed date whose
    envelopes list no postings becomes an empty day, so a rerun of a day
    always gives the same store as running it once.
    """
    spark = envelopes.sparkSession
    observations = explode_postings(envelopes)
    write_snapshot_days(observations, store)
    landed = {r[0] for r in envelopes.select("snapshot_date").distinct().collect()}
    with_rows = {r[0] for r in observations.select("snapshot_date").distinct().collect()}
    clear_snapshot_days(spark, store, sorted(landed - with_rows))


def new_payloads(observations: DataFrame, known: DataFrame) -> DataFrame:
    """Payload versions among ``observations`` that ``known`` does not hold.

    Keyed versions: one row per (posting_key, payload_hash) not in
    ``known``, stamped with the earliest date it was observed. Versions are
    grouped before the anti join, so the join reuses the grouping's
    partitioning and only the thin known keys are shuffled. Observations
    without a key are never known: one row per (hash, day).
    """
    keyed = (observations.filter(F.col("posting_key").isNotNull())
             .groupBy(*VERSION_KEY)
             .agg(F.min("snapshot_date").alias("first_seen_date"),
                  F.any_value("payload").alias("payload")))
    known_keys = known.filter(F.col("posting_key").isNotNull()).select(*VERSION_KEY)
    fresh = keyed.join(known_keys, VERSION_KEY, "left_anti")
    unkeyed = (observations.filter(F.col("posting_key").isNull())
               .groupBy("payload_hash", F.col("snapshot_date").alias("first_seen_date"))
               .agg(F.any_value("payload").alias("payload"))
               .withColumn("posting_key", F.lit(None).cast("string")))
    return fresh.unionByName(unkeyed).select(*PAYLOAD_COLUMNS)


def unstored_payloads(observations: DataFrame, known: DataFrame) -> DataFrame:
    """``new_payloads`` less the unkeyed versions that ``known`` holds for the same day."""
    stored_unkeyed = known.filter(F.col("posting_key").isNull()).select("payload_hash", "first_seen_date")
    return (new_payloads(observations, known)
            .join(stored_unkeyed, ["payload_hash", "first_seen_date"], "left_anti").select(*PAYLOAD_COLUMNS))


def persist_history(envelopes: DataFrame, store: str, stored_elsewhere: DataFrame | None = None) -> DataFrame:
    """Persist every landed day into the store; report postings and new versions.

    All landed days are processed in one pass; taking each version's
    earliest landed date gives the same store as persisting the days
    oldest first. Unkeyed versions already stored for a day are not
    appended again, so a rerun leaves the store unchanged. Payload versions
    in ``stored_elsewhere``, an older part of the store, are not new either.
    Returns one row per landed date with ``postings`` and ``new_payloads``.
    """
    spark = envelopes.sparkSession
    observations = explode_postings(envelopes)
    known = read_store_payloads(spark, store)
    if stored_elsewhere is not None:
        known = known.unionByName(stored_elsewhere.select(*PAYLOAD_COLUMNS))
    fresh = unstored_payloads(observations, known)
    # Materialise before appending: evaluated afterwards, the anti join
    # would find every new version already stored.
    fresh = fresh.checkpoint(eager=True)
    appended = fresh.groupBy("first_seen_date").agg(F.count(F.lit(1)).alias("new_payloads")) \
        .collect()
    append_payloads(fresh, store)
    write_snapshot(envelopes, store)
    stats = observations.groupBy("snapshot_date").agg(F.count(F.lit(1)).alias("postings"))
    days = envelopes.select("snapshot_date").distinct()
    added = spark.createDataFrame([(r[0], r[1]) for r in appended],
                                  "snapshot_date date, new_payloads long")
    return (days.join(stats, "snapshot_date", "left").join(added, "snapshot_date", "left")
            .select("snapshot_date",
                    F.coalesce("postings", F.lit(0)).cast("long").alias("postings"),
                    F.coalesce("new_payloads", F.lit(0)).cast("long").alias("new_payloads")))
