"""Exact deduplication with a keyed state that can go on from day to day.

Documents arrive as a stream of digests. Structured Streaming keeps one
state entry per digest in RocksDB, on disk, without expiry: how many
documents had it, the identifier of the one to keep and a locator that leads
to its text. Documents that hit a digest, of the same day or an earlier one,
are compared byte by byte, so that a digest shared by different texts merges
nothing.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardloom.llm.common import row_key, written
from boardloom.session import new_work_dir, path_exists

WHITE_SPACE = " \t\n\x0b\x0c\r"
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    # Each partition of the state would reserve 4 MB on its executor's disk ahead of need.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def normalised(text: Column) -> Column:
    """The text without white space; a null text counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), WHITE_SPACE, "")


def sha256(text: Column) -> Column:
    return F.sha2(text.cast("binary"), 256)


def keep_state(feed: DataFrame, work: str) -> DataFrame:
    """Fold a stream of ``digest, doc_id, n_chars, locator`` into one entry per digest.

    The state lives below ``work``: a later call with the same folder adds
    to it. Each micro-batch writes the entries that it changed under its own
    number, so a repeated batch replaces its output. An entry's newest
    version is the one with the highest count.
    """
    spark = feed.sparkSession
    best = F.struct("n_chars", (-F.col("doc_id")).alias("minus_id"), "locator")
    entries = feed.groupBy("digest").agg(F.count(F.lit(1)).alias("n"), F.max(best).alias("best"))

    def write(batch: DataFrame, number: int) -> None:
        batch.write.mode("overwrite").parquet(f"{work}/entries/batch={number}")

    before = {name: spark.conf.get(name, None) for name in STATE_SETTINGS}
    for name, value in STATE_SETTINGS.items():
        spark.conf.set(name, value)
    try:
        (entries.writeStream.outputMode("update").foreachBatch(write)
         .option("checkpointLocation", f"{work}/state").trigger(availableNow=True)
         .start().awaitTermination())
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    return read_state(spark, work)


def read_state(spark: SparkSession, work: str) -> DataFrame:
    """The newest entry of each digest; none before the first call of ``keep_state``."""
    if not path_exists(spark, f"{work}/entries"):
        return spark.createDataFrame([], "digest string, group_size long, keep_id long, keep_locator string")
    newest = F.max(F.struct("n", "best")).alias("entry")
    return (spark.read.parquet(f"{work}/entries/*").groupBy("digest").agg(newest)
            .select("digest", F.col("entry.n").alias("group_size"), (-F.col("entry.best.minus_id")).alias("keep_id"),
                    F.col("entry.best.locator").alias("keep_locator")))


def exact_dedup(docs: DataFrame, digest=sha256, state: str | None = None, earlier: DataFrame | None = None) -> DataFrame:
    """One row per row of ``docs``: which document stands for its text.

    Texts are equal if they agree after their white space is deleted. The
    longest original text stays, then the smallest ``doc_id``; a row without
    ``doc_id`` stays only where no other has one. Of rows repeated with one
    ``doc_id``, one is kept. Null texts count as empty, and all empty texts
    are equal. An empty table gives an empty result. ``row_key`` names the row
    by its id and text.

    With a ``state`` folder, documents also meet those of earlier calls with
    that folder, which ``earlier`` holds (``doc_id, text``). ``keep_id`` may
    then name an earlier document, and ``group_size`` counts all days.

    ``digest`` maps a text to a string. Results don't depend on it: digests
    found to cover several texts are split by the texts themselves.
    """
    spark = docs.sparkSession
    work = state or new_work_dir(spark, "exact-dedup")
    texts = docs.select("doc_id", "text", normalised(F.col("text")).alias("content"))
    texts = texts.withColumn("digest", digest(F.col("content")))
    known = None
    if state is not None and earlier is not None:
        known = _known_texts(texts, read_state(spark, work), earlier)
    covered = texts.select("digest", "content") if known is None else texts.select("digest", "content").unionByName(known)
    clashes = written(clashing(covered), "digest-clashes")
    if not clashes.isEmpty():
        # One text of each such digest keeps it: the one that has it already, or the first.
        owner = covered.join(clashes, "digest").groupBy("digest").agg(F.min("content").alias("owner"))
        if known is not None:
            held = known.select("digest", F.col("content").alias("held"))
            owner = owner.join(held, "digest", "left").select("digest", F.coalesce("held", "owner").alias("owner"))
        other = F.when(F.col("content") != F.col("owner"), F.concat("digest", F.lit(":"), "content"))
        texts = texts.join(owner, "digest", "left").withColumn("digest", F.coalesce(other, "digest"))

    feed = texts.select(
        "doc_id", "digest", sha256(F.col("content")).alias("text_sha256"),
        F.coalesce(F.char_length("text"), F.lit(0)).alias("n_chars"), row_key().alias("row_key"),
        F.concat_ws(":", row_key(), F.monotonically_increasing_id()).alias("locator"))
    today = new_work_dir(spark, "feed").rsplit("/", 1)[-1]
    feed.write.parquet(f"{work}/feed/{today}")
    # Written first: Spark splits a digest with countless copies only where both sides of a join are plain tables.
    kept = written(keep_state(spark.readStream.schema(feed.schema).parquet(f"{work}/feed/*"), work), "kept-digests")
    return (spark.read.schema(feed.schema).parquet(f"{work}/feed/{today}").join(kept, "digest")
            .select("doc_id", "keep_id", "group_size",
                    (F.col("locator") == F.col("keep_locator")).alias("kept"), "text_sha256", "row_key"))


def _known_texts(texts: DataFrame, state: DataFrame, earlier: DataFrame) -> DataFrame:
    """``digest, content`` of earlier documents whose digest ``texts`` hit, found through their locators."""
    hits = state.join(texts.select("digest").distinct(), "digest", "left_semi").select(
        "digest", F.substring_index("keep_locator", ":", 1).alias("row_key"))
    stored = earlier.select(row_key().alias("row_key"), normalised(F.col("text")).alias("content"))
    return written(hits.join(stored, "row_key").select("digest", "content").distinct(), "known-texts")


def clashing(texts: DataFrame) -> DataFrame:
    """The digests that cover more than one content, byte for byte.

    Copies meet in their own task first, so a text with countless copies is
    shuffled a few times only.
    """
    return (texts.select("digest", "content").distinct()
            .groupBy("digest").count().filter("count > 1").select("digest"))
