"""Streaming persistence and running counts, exactly once across restarts.

Both jobs read files as they arrive with a fixed schema and process each
micro-batch with ``foreachBatch``. Progress lives in the query's checkpoint
folder; every batch writes its output under its own batch id with
overwrite, so a batch replayed after a crash replaces, never duplicates,
what it wrote before.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.types import StructType

from boardloom.operators.normalize import payload_versions
from boardloom.session import settings
from boardloom.sources.landing import explode_postings
from boardloom.sources.store import (append_payloads, clear_snapshot_days, read_store_payloads, read_store_snapshots,
                                     unstored_payloads, write_snapshot_days)
from boardloom.sources.tables import ENVELOPES, SNAPSHOT_COLUMNS, SNAPSHOTS


ON_DISK_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",  # no disk reserved ahead of need
}

# Observation log rows: snapshot columns, the posting text and the batch id.
LOG_SCHEMA = T.StructType(SNAPSHOTS.fields + [T.StructField("payload", T.StringType()),
                                              T.StructField("batch_id", T.LongType())])


def _read_log(spark: SparkSession, log: str) -> DataFrame:
    return spark.read.schema(LOG_SCHEMA).parquet(log)


def file_stream(spark: SparkSession, folder: str, schema: StructType, files_per_batch: int | None = None) -> DataFrame:
    """Parquet files arriving in ``folder`` as a stream, with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def table_stream(spark: SparkSession, folder: str, name: str, schema: StructType) -> DataFrame:
    """The table ``folder/name.parquet`` as a stream, be it one file or a folder of files."""
    # A stream takes a plain path for a folder; a pattern, as in the braces, may also find a file.
    return file_stream(spark, f"{folder.rstrip('/')}/{{{name}.parquet}}", schema)


def _run(stream: DataFrame, handler, checkpoint: str) -> None:
    query = (stream.writeStream.foreachBatch(handler)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def persist_envelope_stream(spark: SparkSession, envelopes: DataFrame, store: str,
                            work: str, stored_elsewhere: DataFrame | None = None) -> None:
    """Persist a stream of envelopes into ``store`` until the input is drained.

    Payload versions in ``stored_elsewhere``, an older part of the store, are
    not new.

    Per batch: observations are logged under the batch id; new payload
    versions are appended after an anti join with the store (a replayed
    batch finds its own versions stored and appends nothing); and every
    date the batch touches is rewritten from the log, so a re-landed date
    replaces the stored day while pages of one day spread over several
    batches all remain.
    """
    log = f"{work}/observation_log"

    def handle(batch: DataFrame, batch_id: int) -> None:
        obs = explode_postings(batch)
        # The log is partitioned by day and batch: a replayed batch overwrites
        # exactly its own partitions, and rewriting a day reads only that day.
        (obs.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("snapshot_date", "batch_id")
         .parquet(log))
        logged = _read_log(spark, log).filter(F.col("batch_id") <= batch_id)
        this_batch = logged.filter(F.col("batch_id") == batch_id)
        known = read_store_payloads(spark, store)
        if stored_elsewhere is not None:
            known = known.unionByName(stored_elsewhere)
        fresh = unstored_payloads(this_batch, known).checkpoint(eager=True)
        append_payloads(fresh, store)
        days = [r[0] for r in batch.select("snapshot_date").distinct().collect()]
        day_rows = logged.filter(F.col("snapshot_date").isin(days)).select(*SNAPSHOT_COLUMNS)
        write_snapshot_days(day_rows.checkpoint(eager=True), store)
        # A day landed again without any posting keeps none of its old rows.
        kept = {r[0] for r in day_rows.select("snapshot_date").distinct().collect()}
        clear_snapshot_days(spark, store, [d for d in days if d not in kept])

    _run(envelopes, handle, f"{work}/checkpoint")


def streamed_snapshot_rows(spark: SparkSession, store: str, work: str) -> DataFrame:
    """Store snapshot rows of every date the envelope stream touched."""
    days = _read_log(spark, f"{work}/observation_log").select("snapshot_date").distinct()
    return read_store_snapshots(spark, store).join(days, "snapshot_date", "left_semi")


def count_snapshot_stream(spark: SparkSession, snapshots: DataFrame, work: str) -> None:
    """Fold a stream of snapshot rows into per-(day, company, posting) counts."""
    state = f"{work}/listing_counts"

    def handle(batch: DataFrame, batch_id: int) -> None:
        (batch.groupBy("snapshot_date", "company_token", "posting_key")
         .agg(F.count(F.lit(1)).alias("listings"))
         .withColumn("batch_id", F.lit(batch_id))
         .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(state))

    _run(snapshots, handle, f"{work}/checkpoint")


def open_postings_by_company(spark: SparkSession, work: str) -> DataFrame:
    """Listings and distinct postings per day and company, from the folded counts."""
    return (spark.read.parquet(f"{work}/listing_counts")
            .groupBy("snapshot_date", "company_token")
            .agg(F.sum("listings").cast("long").alias("listings"),
                 F.count_distinct("posting_key").alias("postings")))


def snapshot_stream(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "snapshots", SNAPSHOTS)


def envelope_stream(spark: SparkSession, folder: str) -> DataFrame:
    return table_stream(spark, folder, "envelopes", ENVELOPES)


def alert_stream(spark: SparkSession, envelopes: DataFrame, snapshots: DataFrame, families: list[str],
                 work: str) -> DataFrame:
    """Postings in some job families that are newer than the store, each alerted once; all alerts so far.

    ``envelopes`` is a stream. A listing counts if it is dated after the last
    stored day and its posting is not in ``snapshots``. Which postings have
    been alerted is kept as state below ``work``, without expiry and on disk,
    and the alerts are written exactly once. So a restart goes on where the
    last run ended.
    """
    latest = snapshots.agg(F.max("snapshot_date")).first()[0]
    known = snapshots.filter(F.col("posting_key").isNotNull()).select("posting_key").distinct()
    listed = explode_postings(envelopes).filter(F.col("posting_key").isNotNull())
    if latest is not None:
        listed = listed.filter(F.col("snapshot_date") > F.lit(latest))
    titled = payload_versions(listed, with_text=False, keep=["company_token", F.col("ats").alias("vendor")])
    alerts = (titled.filter((F.col("ats") == F.col("vendor")) & F.col("job_family").isin(*families))
              .join(known, "posting_key", "left_anti")
              .select("posting_key", "company_token", "title", "job_family", "job_url").dropDuplicates(["posting_key"]))
    with settings(spark, ON_DISK_STATE):
        (alerts.writeStream.format("parquet").option("path", f"{work}/alerts")
         .option("checkpointLocation", f"{work}/alert-progress").trigger(availableNow=True).start().awaitTermination())
    return spark.read.schema(alerts.schema).parquet(f"{work}/alerts")
