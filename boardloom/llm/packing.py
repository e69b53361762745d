"""Pack tokenised documents into as few training sequences as possible.

Only the number of pieces of each length matters for how they are combined,
and there are no more lengths than a sequence has tokens. So the plan is
made from that small table, and each piece finds its place from its rank
among the pieces of its length.
"""

from __future__ import annotations

import os
import re
import zlib
from array import array
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from boardloom.llm.bin_plan import plan_bins
from boardloom.llm.common import map_texts, numbered, written

SEQUENCE_TOKENS = 4096
#: Id 1 ends each document.
END = (1).to_bytes(4, "little")
#: Words whose ids a worker remembers before it starts afresh.
REMEMBERED = 1_000_000
MARK_AT_END = re.compile(r"[,.](?=\s)(?<=[0-9A-Za-z\u00c0-\u00d6\u00d8-\u00f6\u00f8-\u00ff].)")


def default_tokenizer() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


class WordIds(dict):
    """The ids of each word between blanks as 32-bit little-endian numbers, looked up once.

    The vocabulary's tokens never span white space, so a text's ids are
    those of its words in turn. Letter case and a comma or full stop after a
    word are set apart first, where that changes no id: more words are then
    known already. The vocabulary's control tokens count only as written, so
    a text that spells one in any case keeps its case.
    """

    def __init__(self, path: str):
        super().__init__()
        self.tokenizer = Tokenizer.from_file(path)
        self.controls = [t.content.lower() for t in self.tokenizer.get_added_tokens_decoder().values()]

    def __missing__(self, word: str) -> bytes:
        ids = array("I", self.tokenizer.encode(word, add_special_tokens=False).ids).tobytes()
        if len(word) < 64:
            self[word] = ids
        return ids

    def of(self, text: str | None) -> bytes:
        if len(self) > REMEMBERED:
            self.clear()
        text = text or ""
        if text.isascii() or max(text) < "\u0100":  # beyond, lower case may depend on a letter's place
            lower = text.lower()
            if not any(control in lower for control in self.controls):
                text = lower
        words = MARK_AT_END.sub(r" \g<0>", text).replace("\n", " ").split(" ")
        return b"".join(map(self.__getitem__, words)) + END


@lru_cache(maxsize=2)
def word_ids(path: str) -> WordIds:
    """A worker's own memory for a tokenizer file."""
    return WordIds(path)


def tokenise(docs: DataFrame, tokenizer: str, limit: int = SEQUENCE_TOKENS, keep_ids: bool = True) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32`` and, if wanted, ``ids``.

    A document is its ids and an end mark. Only one longer than ``limit`` is
    cut, into full pieces and a last one. Null and empty texts are an end
    mark alone.
    """
    def rows(batch: dict[str, list]) -> dict[str, list]:
        words = word_ids(tokenizer)
        out: dict[str, list] = {k: [] for k in ("doc_id", "piece", "start", "length", "ids_crc32", "ids")}
        for doc_id, text in zip(batch["doc_id"], batch["text"]):
            ids = words.of(text)
            for start in range(0, len(ids) // 4, limit):
                part = ids[4 * start:4 * (start + limit)]
                for key, value in zip(out, (doc_id, start // limit, start, len(part) // 4, zlib.crc32(part),
                                            np.frombuffer(part, "<u4").tolist() if keep_ids else None)):
                    out[key].append(value)
        return out

    return map_texts(
        docs.select(F.col("doc_id").cast("long"), "text"), rows,
        "doc_id long, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids)


def pack(pieces: DataFrame, limit: int = SEQUENCE_TOKENS) -> DataFrame:
    """Every row and column of ``pieces`` with its ``sequence_id`` and its ``offset`` there.

    ``length`` is from 1 to ``limit``. Sequences are filled from offset 0
    without gaps. Equal lengths are dealt out in a fixed order, repeated
    rows take a place each, and an empty table gives no rows.
    """
    pieces = written(pieces.withColumn("_row", F.monotonically_increasing_id()), "pieces")
    counts = np.zeros(limit + 1, dtype=np.int64)
    for row in pieces.groupBy("length").count().collect():
        counts[row["length"]] = row["count"]
    runs = plan_bins(counts, limit)
    spans = np.array([r.first_rank for r in runs]) + np.array([r.length for r in runs]) * 2 ** 40
    order = np.argsort(spans)
    spans, table = spans[order], np.array([r[2:] for r in runs], dtype=np.int64).reshape(-1, 3)[order]

    @F.pandas_udf("sequence_id long, offset long")
    def place(length: pd.Series, rank: pd.Series) -> pd.DataFrame:
        at = length.to_numpy() * 2 ** 40 + rank.to_numpy()
        run = np.searchsorted(spans, at, "right") - 1
        first_bin, each, offset = table[run].T
        nth = at - spans[run]
        return pd.DataFrame({"sequence_id": first_bin + nth // each,
                             "offset": offset + nth % each * length.to_numpy()})

    ranked = numbered(pieces, "length", ["_row"], "_rank")
    return (ranked.withColumn("_place", place("length", "_rank"))
            .select(*[c for c in pieces.columns if c != "_row"], "_place.sequence_id", "_place.offset"))


def sequences(packed: DataFrame) -> DataFrame:
    """``sequence_id, ids``: the packed pieces' ids in their order; one row holds a sequence at most."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))
