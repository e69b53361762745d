"""The store laid out for joins: both tables in buckets of the version key.

A version's snapshot rows and its payload lie in buckets of the same number.
Spark then joins bucket with bucket, and moves neither table over the network,
however often all history is read. The text is moved once, when it is stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from boardloom.sources.history import VERSION_KEY
from boardloom.sources.store import unstored_payloads
from boardloom.sources.tables import PAYLOAD_COLUMNS, SNAPSHOT_COLUMNS


class BucketedStore:
    """The tables ``snapshots`` and ``payloads`` of a catalog schema; their files lie under ``folder``."""

    def __init__(self, spark: SparkSession, schema: str, folder: str, buckets: int | None = None):
        """Both tables take the same number of ``buckets``, which stays for good.

        One task joins one bucket, so a bucket should hold what a task can
        sort: a few GB of text at most. By default there are as many as the
        session's shuffle partitions.
        """
        self.spark, self.schema, self.folder = spark, schema, folder.rstrip("/")
        self.buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")

    def _append(self, name: str, rows: DataFrame) -> None:
        # Divided as the buckets are, so each task writes one file.
        (rows.repartition(self.buckets, *VERSION_KEY).write.mode("append").format("parquet")
         .option("compression", "zstd").option("path", f"{self.folder}/{name}")
         .bucketBy(self.buckets, *VERSION_KEY).sortBy(*VERSION_KEY).saveAsTable(f"{self.schema}.{name}"))

    @property
    def snapshots(self) -> DataFrame:
        return self.spark.table(f"{self.schema}.snapshots")

    @property
    def payloads(self) -> DataFrame:
        return self.spark.table(f"{self.schema}.payloads")

    def add(self, snapshots: DataFrame, payloads: DataFrame) -> None:
        """Add the days and payload versions that the store does not hold yet.

        Days and versions that it holds stay as they are, so adding them again
        changes nothing. Payloads come first: no snapshot row ever waits for
        its version. A stop while Spark puts finished files in place may leave
        part of a day, and then the store has to be laid out anew.
        """
        snapshots, payloads = snapshots.select(*SNAPSHOT_COLUMNS), payloads.select(*PAYLOAD_COLUMNS)
        if self.spark.catalog.tableExists(f"{self.schema}.payloads"):
            observed = payloads.withColumnRenamed("first_seen_date", "snapshot_date")
            payloads = unstored_payloads(observed, self.payloads)
        self._append("payloads", payloads)
        if self.spark.catalog.tableExists(f"{self.schema}.snapshots"):
            held = self.snapshots.select("snapshot_date").distinct()
            snapshots = snapshots.join(held, "snapshot_date", "left_anti").select(*SNAPSHOT_COLUMNS)
        self._append("snapshots", snapshots)
