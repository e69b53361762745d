"""Groups of words that are spelled almost alike.

Words one edit apart are found through q-chunks. The longer word of a pair
(either one, if they are equally long) is cut into two halves that don't
overlap. One edit damages at most one of them, so the other stands in the
shorter word, moved by one place at most. The shorter word therefore offers
all its grams of that length with their positions, and an equality join
brings both together. What it finds is then compared letter by letter.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardloom.llm.common import written

#: In Latin-1: letters stay, A-Z as a-z, and everything else becomes a space.
LETTERS = bytes(c + 32 if 65 <= c <= 90 else c if 97 <= c <= 122 or c >= 0xC0 else 32 for c in range(256))
#: Different words that a task counts before it passes the counts on.
HELD_WORDS = 200_000
#: A form has at least twice the count of its word, so a chain of forms is shorter than 64 words: 2 to this power.
DOUBLINGS = 6


def runs(text: str | None) -> list[bytes]:
    """The runs of the letters A-Z, a-z and U+00C0 to U+00FF, in Latin-1; A-Z in lower case."""
    return (text or "").encode("latin-1", "replace").translate(LETTERS).split()


def count_words(docs: DataFrame, least_letters: int, least_count: int) -> DataFrame:
    """``word, n`` for each word of whole texts; counts are combined in each task before they are shuffled."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: Counter[bytes] = Counter()

        def passed_on() -> pa.RecordBatch:
            words = [w for w in held if len(w) >= least_letters]
            return pa.RecordBatch.from_arrays(
                [pa.array([w.decode("latin-1") for w in words], pa.string()),
                 pa.array([held[w] for w in words], pa.int64())], ["word", "n"])

        for batch in batches:
            for text in batch.column(0):
                held.update(runs(text.as_py()))
                if len(held) >= HELD_WORDS:
                    yield passed_on()
                    held.clear()
        yield passed_on()

    return (docs.select("text").mapInArrow(count, "word string, n long")
            .groupBy("word").agg(F.sum("n").alias("n")).filter(F.col("n") >= least_count))


def near_pairs(words: DataFrame) -> DataFrame:
    """``longer, shorter`` and their counts ``longer_n, shorter_n`` for each two distinct words one edit apart.

    Of words of equal length, either may be the longer one, but each pair
    appears once. ``words`` holds distinct words of two letters or more with
    their count ``n``.
    """
    half = F.floor(F.col("size") / 2).cast("int")

    def placed(missing: int, at: Column, gram: Column) -> Column:
        return F.struct(F.lit(missing).alias("missing"), at.alias("at"), gram.alias("gram"))

    first, second = F.substring("longer", F.lit(1), half), F.substring("longer", half + 1, F.col("size"))
    chunks = words.select(F.col("word").alias("longer"), F.col("n").alias("longer_n"), F.char_length("word").alias("size"))
    # A letter missing from the first half moves the second half one place to the left.
    chunks = chunks.select("*", F.inline(F.array(
        placed(0, F.lit(0), first), placed(0, half, second), placed(1, F.lit(0), first), placed(1, half - 1, second))))

    grams = (words.select(F.col("word").alias("shorter"), F.col("n").alias("shorter_n"),
                          F.explode(F.array(F.lit(0), F.lit(1))).alias("missing"))
             .withColumn("size", F.char_length("shorter") + F.col("missing"))
             .withColumn("length", F.explode(F.array_distinct(F.array(half, F.col("size") - half))))
             .withColumn("at", F.explode(F.sequence(F.lit(0), F.char_length("shorter") - F.col("length"))))
             .filter((F.col("at") == 0) | (F.col("at") == half - F.col("missing")))  # elsewhere no half can stand
             .withColumn("gram", F.substring("shorter", F.col("at") + 1, F.col("length"))).drop("length"))

    once = (F.col("missing") == 1) | (F.col("longer") < F.col("shorter"))
    return (chunks.join(grams, ["size", "missing", "at", "gram"])
            .filter(once & (F.levenshtein("longer", "shorter", 1) == 1))
            .select("longer", "longer_n", "shorter", "shorter_n").distinct())


def spelling_variants(docs: DataFrame, least_letters: int = 5, least_count: int = 3) -> DataFrame:
    """``word, form, root, n, n_near, form_n`` for each word of ``docs`` that is long and common enough.

    Words are runs of the letters A-Z, a-z and U+00C0 to U+00FF in whole
    texts; only A-Z is put in lower case. ``n`` is how often a word occurs and
    ``n_near`` how many others are one inserted, deleted or replaced letter
    away. ``form``, the commonest of those (the first in code-point order
    among equals), is the usual spelling if it occurs at least twice as
    often; otherwise it is null. ``root`` is where the chain of forms ends,
    the word itself if it has none. Null and empty texts hold no words, and
    repeated rows count each time. An empty table gives no rows.
    """
    words = written(count_words(docs, least_letters, least_count), "words")
    pairs = written(near_pairs(words), "near-words")
    both = pairs.select(F.col("longer").alias("word"), F.col("shorter").alias("near"), F.col("shorter_n").alias("near_n")) \
        .unionByName(pairs.select(F.col("shorter").alias("word"), F.col("longer").alias("near"),
                                  F.col("longer_n").alias("near_n")))
    best = F.min(F.struct((-F.col("near_n")).alias("minus_n"), "near"))
    nearest = both.groupBy("word").agg(F.count(F.lit(1)).alias("n_near"), best.alias("best"))
    usual = -F.col("best.minus_n") >= 2 * F.col("n")
    variants = written(words.join(nearest, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, F.col("best.near")).alias("form"),
        F.when(usual, -F.col("best.minus_n")).alias("form_n")), "variants")
    return variants.join(roots(variants), "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def roots(variants: DataFrame) -> DataFrame:
    """``word, root`` for each word with a form; every pass doubles how far its chain is followed."""
    ahead = variants.filter("form is not null").select("word", F.col("form").alias("root"))
    for _ in range(DOUBLINGS):
        further = ahead.select(F.col("word").alias("root"), F.col("root").alias("next"))
        moved = written(ahead.join(further, "root", "left").select("word", "root", "next"), "roots")
        ahead = moved.select("word", F.coalesce("next", "root").alias("root"))
        if moved.filter("next is not null").isEmpty():
            break
    return ahead
