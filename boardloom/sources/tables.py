"""Schemas and readers for the store and its inputs.

Every read names its schema, so a table that drifts fails loudly instead of
being re-inferred. Tables live as Parquet under one folder, either as a
single ``NAME.parquet`` file/folder or partitioned by a date column.
"""

from __future__ import annotations

import csv
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from boardloom.session import path_exists

S = T.StringType()

BOARDS = T.StructType([
    T.StructField("company_token", S), T.StructField("company_name", S),
    T.StructField("ats", S), T.StructField("segment", S)])

RESPONSES = T.StructType([
    T.StructField("company_token", S), T.StructField("snapshot_date", T.DateType()),
    T.StructField("http_status", T.IntegerType()), T.StructField("body", S),
    T.StructField("fetched_at", T.TimestampType())])

ENVELOPES = T.StructType([
    T.StructField("company_name", S), T.StructField("company_token", S),
    T.StructField("ats", S), T.StructField("segment", S),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("posting_count", T.LongType()),
    T.StructField("jobs", T.ArrayType(S))])

# The fixed envelope schema used when landing files are read back:
# posting_count is written by landing but never read.
ENVELOPE_READ = T.StructType([f for f in ENVELOPES.fields if f.name != "posting_count"])

SNAPSHOTS = T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("fetched_at", T.TimestampType()),
    T.StructField("ats", S), T.StructField("company_name", S),
    T.StructField("company_token", S), T.StructField("segment", S),
    T.StructField("posting_id", S), T.StructField("posting_key", S),
    T.StructField("payload_hash", S)])

SNAPSHOT_COLUMNS = [f.name for f in SNAPSHOTS.fields]

PAYLOADS = T.StructType([
    T.StructField("posting_key", S), T.StructField("payload_hash", S),
    T.StructField("first_seen_date", T.DateType()), T.StructField("payload", S)])

PAYLOAD_COLUMNS = [f.name for f in PAYLOADS.fields]

SKILLS = T.StructType([
    T.StructField("skill", S), T.StructField("category", S),
    T.StructField("pattern", S), T.StructField("confidence", S)])

# Timestamps in JSON files keep microseconds and their offset.
JSON_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"

SCHEMAS = {
    "boards": BOARDS, "responses": RESPONSES, "envelopes": ENVELOPES,
    "snapshots": SNAPSHOTS, "payloads": PAYLOADS, "skills": SKILLS,
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``folder/name.parquet`` with its declared schema and column order."""
    schema = SCHEMAS[name]
    df = spark.read.schema(schema).parquet(f"{folder.rstrip('/')}/{name}.parquet")
    return df.select(*[f.name for f in schema.fields])


def default_skills(spark: SparkSession) -> DataFrame:
    """The skill taxonomy that comes with this package."""
    with Path(__file__).with_name("default_skills.csv").open(newline="") as rows:
        return spark.createDataFrame([tuple(r) for r in csv.reader(rows)][1:], SKILLS)


class Store:
    """The tables of one folder, read lazily by name.

    Every job computes in UTC: times without an offset are UTC, and a
    posting's publish day is its UTC date. The session's zone is set to
    UTC here so results do not depend on where the session runs.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder.rstrip("/")
        spark.conf.set("spark.sql.session.timeZone", "UTC")

    def table(self, name: str) -> DataFrame:
        return read_table(self.spark, self.folder, name)

    @property
    def boards(self) -> DataFrame:
        return self.table("boards")

    @property
    def responses(self) -> DataFrame:
        return self.table("responses")

    @property
    def envelopes(self) -> DataFrame:
        return self.table("envelopes")

    @property
    def snapshots(self) -> DataFrame:
        return self.table("snapshots")

    @property
    def payloads(self) -> DataFrame:
        return self.table("payloads")

    @property
    def skills(self) -> DataFrame:
        """The folder's taxonomy, or the default one if it has none."""
        if path_exists(self.spark, f"{self.folder}/skills.parquet"):
            return self.table("skills")
        return default_skills(self.spark)
