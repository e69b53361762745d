"""Language identification by compression.

A text is compressed once with a dictionary of each language. The language
whose passages save the most bytes wins, by a margin that tells how sure the
answer is. Letter case plays no part.
"""

from __future__ import annotations

from functools import lru_cache

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardloom.llm.common import map_texts

#: Passages per language that a dictionary is made of, and the characters taken of each, from anywhere in a text.
PASSAGES, PASSAGE_CHARS = 128, 2000
#: Texts are compressed in blocks of so many bytes; in longer ones, a text's own words replace the dictionary's.
BLOCK = 4096
LEVEL = 6
UNKNOWN = "und"


def learn(docs: DataFrame, passages: int = PASSAGES) -> dict[str, bytes]:
    """A dictionary for each non-null ``lang`` of ``docs``, of at most ``passages`` passages, commonest first.

    The documents are chosen by the hash of their id, one for each of
    ``passages`` ranges, so the sample has the same bound at every size and
    needs neither a sort nor a shuffle of texts. The hash also chooses the
    place in the whole text that a passage is taken from, so what many
    documents open with, such as a notice in another language, weighs no more
    than its share.
    """
    known = docs.filter("lang is not null and doc_id is not null")
    at = F.xxhash64("doc_id")
    ids = (known.groupBy("lang", F.pmod(at, F.lit(passages)).alias("range"))
           .agg(F.min(F.struct(at.alias("hash"), "doc_id")).alias("first"), F.count(F.lit(1)).alias("n"))
           .select("range", "n", F.col("first.doc_id").alias("doc_id")))
    places = F.greatest(F.lit(1), F.char_length("text") - PASSAGE_CHARS + 1)
    start = F.pmod(F.xxhash64("doc_id", F.lit("place")), places).cast("int") + 1
    passage = F.coalesce(F.substring("text", start, F.lit(PASSAGE_CHARS)), F.lit(""))
    chosen = known.select("doc_id", "lang", passage.alias("passage"))
    found = chosen.join(F.broadcast(ids), "doc_id").select("lang", "range", "n", "passage").collect()
    texts: dict[str, list[str]] = {}
    for row in sorted(found):
        texts.setdefault(row["lang"], []).append(row["passage"])
    rows = {lang: sum(r["n"] for r in found if r["lang"] == lang) for lang in texts}
    common = sorted(texts, key=lambda lang: (-rows[lang], lang))
    return {lang: "\n".join(texts[lang]).lower().encode() for lang in common}


@lru_cache(maxsize=2)
def _compressors(dictionaries: tuple[tuple[str, bytes], ...]) -> list[zstandard.ZstdCompressor]:
    made = []
    for _, content in dictionaries:
        own = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
        own.precompute_compress(level=LEVEL)
        made.append(zstandard.ZstdCompressor(dict_data=own, level=LEVEL, write_content_size=False))
    return made


def classify(text: str | None, dictionaries: tuple[tuple[str, bytes], ...]) -> tuple[str, float, float]:
    """The language, a score from 0 to 1 and the margin over the runner-up as a share of its size."""
    if not dictionaries or not any(map(str.isalpha, text or "")):
        return UNKNOWN, 0.0, 0.0
    data = text.lower().encode()
    blocks = [data[i:i + BLOCK] for i in range(0, len(data), BLOCK)]
    sizes = [sum(len(c.compress(b)) for b in blocks) for c in _compressors(dictionaries)]
    least = min(sizes)
    best = sizes.index(least)
    others = sizes[:best] + sizes[best + 1:]
    margin = (min(others) - least) / min(others) if others else 1.0
    return dictionaries[best][0], 1 / sum(2.0 ** (least - size) for size in sizes), margin


def identify(docs: DataFrame, dictionaries: dict[str, bytes], least_margin: float = 0.01) -> DataFrame:
    """``doc_id, lang_pred, score, sure`` for each row.

    A text that is null or has no letter is ``und`` with score 0, and so is
    every text if no language was learned. ``sure`` is false where the two
    best languages are closer than ``least_margin``; such an answer is
    better rejected. Of equal sizes, the first of
    ``dictionaries`` wins.
    """
    known = tuple(dictionaries.items())

    def rows(batch: dict[str, list]) -> dict[str, list]:
        found = [classify(t, known) for t in batch["text"]]
        return {"doc_id": batch["doc_id"], "lang_pred": [x[0] for x in found], "score": [x[1] for x in found],
                "sure": [x[2] >= least_margin for x in found]}

    return map_texts(docs.select(F.col("doc_id").cast("long"), "text"), rows,
                     "doc_id long, lang_pred string, score double, sure boolean")
