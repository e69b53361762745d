"""From raw documents to packed training sequences, in five stages.

Each stage takes the documents that the one before it kept. Its result is
written and read again, so a stage can be repeated by itself.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardloom.llm import exact_dedup, mixing, packing, quality_classifier, simhash
from boardloom.llm.common import read_documents, rows_with_keys, written
from boardloom.llm.queries import LEAST_QUALITY, read_labels


def good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that the classifier, learned from all labels, does not reject."""
    trees = quality_classifier.learn(docs, read_labels(spark, folder))
    score = quality_classifier.scorer(spark, trees)
    return docs.filter(score(F.col("text")) >= LEAST_QUALITY)


def distinct_texts(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document for each text, white space aside."""
    return rows_with_keys(docs, exact_dedup.exact_dedup(docs).filter("kept"))


def distinct_contents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document, the one with the smallest id, for each group of near duplicates."""
    return rows_with_keys(docs, simhash.simhash_groups(docs).filter("kept"))


def weighted_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents by source in proportion to target weights; those of small sources are repeated.

    A document stands as many times in the result as the mix serves it.
    """
    served = mixing.mix(docs).groupBy(F.col("doc_id").alias("_id")).agg((F.max("epoch") + 1).alias("_times"))
    again = F.explode(F.sequence(F.lit(1), F.col("_times")))
    return (docs.join(served, F.col("doc_id").eqNullSafe(F.col("_id")))
            .select(*docs.columns, again.alias("_time")).drop("_time"))


def training_sequences(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The place of every document, or piece of one, in sequences of 4096 tokens."""
    return packing.pack(packing.tokenise(docs, packing.default_tokenizer(), keep_ids=False))


STAGES = [
    ("quality classifier", good_quality),
    ("exact dedup", distinct_texts),
    ("near dedup", distinct_contents),
    ("source mix", weighted_sources),
    ("best-fit packing", training_sequences),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply every stage to the documents of ``folder``."""
    docs = read_documents(spark, folder)
    for name, stage in STAGES[:-1]:
        docs = written(stage(spark, docs, folder), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, folder)
