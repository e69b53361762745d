"""A quality score from statistics of whole documents.

Gradient-boosted trees learn from labelled documents which shapes of text
people reject: shouting, lists, repeated words and lines, symbols. Scores
depend on the text alone.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Callable

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from boardloom.llm.boosted_trees import Trees, fit
from boardloom.llm.common import TEXT_ROWS_PER_BATCH, map_texts

#: Labelled documents to learn from, at most; chosen by the hash of their id.
SAMPLE_ROWS = 20_000
SYMBOLS = b"#*$%&|<>{}[]()=_~^+\\/@"
#: Texts are compressed in blocks of so many bytes, so that long ones compare with short ones.
BLOCK = 4096


def statistics(text: str | None) -> list[float]:
    """Shares and means that describe the shape of a text; a null text counts as empty."""
    data = (text or "").encode()
    words, lines = data.split(), [x for x in data.split(b"\n") if x.strip()]
    n, size, n_lines = max(1, len(words)), max(1, len(data)), max(1, len(lines))
    counts = Counter(words)
    lengths = np.fromiter(map(len, counts), np.float64, len(counts))
    times = np.fromiter(counts.values(), np.float64, len(counts))
    packed = sum(len(zlib.compress(data[i:i + BLOCK], 1)) for i in range(0, len(data), BLOCK))
    upper = size - len(data.translate(None, b"ABCDEFGHIJKLMNOPQRSTUVWXYZ"))
    distinct_lines = set(lines)
    return [
        np.log1p(len(words)), float(lengths @ times) / n if words else 0.0,
        len(counts) / n, max(times, default=0.0) / n,
        sum(map(bytes.__eq__, words, words[1:])) / n,
        (size - len(data.translate(None, SYMBOLS))) / size, upper / size,
        (size - len(data.translate(None, b"0123456789"))) / size,
        data.count(b".") / n, data.count(b",") / n, data.count(b"!") / n, data.count(b"?") / n,
        np.log1p(len(lines)), len(words) / n_lines,
        1 - len(distinct_lines) / n_lines,
        1 - sum(map(len, distinct_lines)) / max(1, sum(map(len, lines))),
        packed / size, float(np.sqrt(max(0.0, lengths ** 2 @ times / n - (lengths @ times / n) ** 2))) if words else 0.0,
    ]


def learn(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> Trees:
    """Learn from at most ``sample_rows`` documents that ``labels`` (``doc_id, quality``) marks 0 or 1.

    The sample is the same on each run. Its ids are few enough to be sent to
    every task, so no text is shuffled. A document labelled twice counts twice.
    """
    sample = (labels.select("doc_id", "quality").filter("doc_id is not null and quality in (0, 1)")
              .orderBy(F.xxhash64("doc_id"), "doc_id", "quality").limit(sample_rows))
    texts = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "quality", "text")
    rows = map_texts(texts, lambda b: {
        "doc_id": b["doc_id"], "quality": b["quality"], "statistics": [statistics(t) for t in b["text"]],
    }, "doc_id long, quality int, statistics array<double>").toPandas()
    rows = rows.sort_values(["doc_id", "quality"])
    x = np.array(rows["statistics"].tolist(), dtype=np.float64)
    return fit(x, rows["quality"].to_numpy(dtype=np.float64))


def scorer(spark: SparkSession, trees: Trees) -> Callable[[Column], Column]:
    """A function from a text column to its score: 0 to 1, higher for better texts.

    Null and empty texts are scored like any text without words.
    """
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_ROWS_PER_BATCH)

    @F.pandas_udf("double")
    def score(texts: pd.Series) -> pd.Series:
        return pd.Series(trees.score(np.array([statistics(t) for t in texts], dtype=np.float64)))

    return score
