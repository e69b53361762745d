"""Near-duplicate detection by SimHash fingerprints.

Two fingerprints that differ in at most ``2 * radius`` bits have a
fingerprint between them that is within ``radius`` bits of both. So each
fingerprint emits everything within ``radius`` bits of itself, and the ones
that emit the same value are candidates: an equality join finds every pair,
at a cost that grows with the number of fingerprints and not with its
square.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardloom.llm.common import map_texts, row_key, written
from boardloom.llm.components import connect

SEED = 42
#: Shingles hashed at once, which bounds the memory that a very long text takes.
BLOCK = 100_000
#: Row b holds the eight bits of byte b, lowest first.
BITS = (np.arange(256)[:, None] >> np.arange(8)) & 1


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The SimHash of a text's word shingles, as a signed 64-bit number; without words, zero."""
    words = (text or "").encode().lower().split()  # on bytes, both know ASCII only
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros(64, dtype=np.int64)
    for start in range(0, total, BLOCK):
        part = words[start:min(start + BLOCK, total) + shingle_words - 1]
        shingles = zip(*(part[i:] for i in range(shingle_words))) if len(words) > shingle_words else [part]
        hashes = np.array([xxhash.xxh64_intdigest(b" ".join(s), SEED) for s in shingles], dtype="<u8")
        lanes = hashes.view(np.uint8).reshape(-1, 8)
        ones += np.concatenate([np.bincount(lane, minlength=256) @ BITS for lane in lanes.T])
    bits = np.packbits(2 * ones > total, bitorder="little")
    return int(bits.view("<i8")[0])


def fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id, row_key, fingerprint`` for each row."""
    def rows(batch: dict[str, list]) -> dict[str, list]:
        return batch | {"fingerprint": [fingerprint(t, shingle_words) for t in batch["text"]]}

    return map_texts(docs.select(F.col("doc_id").cast("long"), row_key().alias("row_key"), "text"), rows,
                     "doc_id long, row_key string, fingerprint long")


def flips(radius: int) -> list[int]:
    """Signed 64-bit masks with at most ``radius`` bits set."""
    masks = [sum(1 << b for b in bits) for n in range(radius + 1) for bits in combinations(range(64), n)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def links(prints: DataFrame, radius: int = 1) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``2 * radius`` bits of each other.

    ``prints`` holds distinct fingerprints. Whatever emits the same value is
    linked to the smallest that does, not pair by pair.
    """
    masks = F.array(*[F.lit(m).cast("long") for m in flips(radius)])
    balls = prints.select("fingerprint", F.explode(masks).alias("mask")).select(
        "fingerprint", F.col("fingerprint").bitwiseXOR(F.col("mask")).alias("middle"))
    least = F.min("fingerprint").over(Window.partitionBy("middle"))
    return (balls.select(least.alias("a"), F.col("fingerprint").alias("b")).filter("a < b")
            .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= 2 * radius).distinct())


def simhash_groups(docs: DataFrame, shingle_words: int = 3, radius: int = 1) -> DataFrame:
    """``doc_id, fingerprint, component_id, kept, row_key`` for each row.

    Documents belong to one component if a chain of fingerprints connects
    them, each within ``2 * radius`` bits of the next; its number is the
    smallest ``doc_id`` in it. Upper-case ASCII letters count as lower-case
    ones, words end at ASCII white space, and a shorter text than
    ``shingle_words`` words is one shingle. Null, empty and blank texts have
    the fingerprint zero and are linked like any other. Rows without
    ``doc_id`` take part; a component of such rows alone has a null number.
    ``kept`` marks the row that stands for its component: the one with the
    smallest ``doc_id``, or any of those without one; repeated rows share it.
    """
    prints = written(fingerprints(docs, shingle_words), "fingerprints")
    first = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "row_key")
    distinct = written(prints.groupBy("fingerprint").agg(F.min(first).alias("first")), "distinct-fingerprints")
    groups = connect(links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    labelled = distinct.join(groups, "fingerprint", "left").withColumn(
        "component", F.coalesce("component", "fingerprint"))
    firsts = written(labelled.groupBy("component").agg(F.min("first").alias("first")), "component-firsts")
    by_print = written(labelled.select("fingerprint", "component").join(firsts, "component")
                       .select("fingerprint", F.col("first.doc_id").alias("component_id"), F.col("first.row_key").alias("_first")),
                       "component-numbers")
    return (prints.join(by_print, "fingerprint")
            .select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id",
                    (F.col("row_key") == F.col("_first")).alias("kept"), "row_key"))
