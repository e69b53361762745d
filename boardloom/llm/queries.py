"""Every corpus operator applied to the tables of a folder.

``documents`` holds ``doc_id, text, lang, source``, ``labels`` marks some of
them (``doc_id, quality``), and ``conversations`` holds ``conv_id, turn,
role, text``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardloom.llm import (chat_format, exact_dedup as exact, language_id, license_scan, mixing, packing,
                           quality_classifier, quality_rules, secret_scan, sharding, simhash)
from boardloom.llm.common import fold_of, read_documents, written

#: A document with a lower quality score is rejected.
LEAST_QUALITY = 0.3


def read_labels(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/labels.parquet")


def exact_duplicates(spark, folder):
    """Which document stands for each text, white space aside."""
    return exact.exact_dedup(read_documents(spark, folder))


def quality_scores(spark, folder):
    """The quality of every document, learned from four fifths of the labels."""
    docs, fold = read_documents(spark, folder), fold_of(F.col("doc_id"), 5)
    trees = quality_classifier.learn(docs, read_labels(spark, folder).filter(fold != 0))
    score = quality_classifier.scorer(spark, trees)
    scored = docs.select("doc_id", (fold == 0).alias("held_out"), score(F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= LEAST_QUALITY).cast("int"))


def balanced_shards(spark, folder):
    """All documents in 16 shards of nearly equal size."""
    return sharding.shard(read_documents(spark, folder), 16).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))


def license_notices(spark, folder):
    """What every document says about licences."""
    return license_scan.scan_licenses(read_documents(spark, folder)).drop("matches")


def packed_sequences(spark, folder):
    """The place of every document, or piece of one, in sequences of 4096 tokens."""
    pieces = packing.tokenise(read_documents(spark, folder), packing.default_tokenizer(), keep_ids=False)
    return packing.pack(pieces)


def near_duplicates(spark, folder):
    """Documents grouped by fingerprints that differ in two bits or fewer."""
    return simhash.simhash_groups(read_documents(spark, folder))


def document_languages(spark, folder):
    """The language of every document, learned from two thirds of them."""
    docs, fold = read_documents(spark, folder), fold_of(F.col("doc_id"), 3)
    known = language_id.learn(docs.filter(fold != 1))
    return language_id.identify(docs, known).select(
        "doc_id", (fold == 1).alias("held_out"), "lang_pred", "score", "sure")


def rule_verdicts(spark, folder):
    """Text statistics of every document and whether quality rules keep it."""
    measured = written(quality_rules.measured(read_documents(spark, folder)), "text-statistics")
    chosen = quality_rules.cutoffs(measured, read_labels(spark, folder))
    judged = quality_rules.judge(measured, chosen)
    first = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept"]
    return judged.select(*first, *[c for c in judged.columns if c not in first])


def source_mix(spark, folder):
    """All documents in an order that follows each source's target weight throughout."""
    return mixing.mix(read_documents(spark, folder))


def leaked_secrets(spark, folder):
    """Credentials in every document, and whether they look live or are copied examples."""
    return secret_scan.digests(secret_scan.scan_secrets(read_documents(spark, folder)))
