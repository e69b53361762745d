"""Rewritten taxonomy patterns agree with a reference engine on generated texts.

Spark evaluates the Java rewrite of each pattern; Python's engine, with
ASCII word characters and ``$`` as the end of the text, states the common
dialect. Texts are random mixes of skill words, accented letters,
punctuation and line breaks, made up for the test.
"""

from __future__ import annotations

import os
import random
import re

import pytest
from pyspark.sql import functions as F

from boardloom.functions.regex import guard_literals, to_java

PIECES = ["python", "python3", "sql", "sql server", "mssql", "java", "javascript", "java script",
          "c++", "c#", ".net", "r", "r&d", "(r)", "etl", "elt", "excel", "excel.", "excel,",
          "go", "golang", "go developer", "go (golang)", "k8s", "kubernetes", "pyspark", "spark",
          "power bi", "powerbi", "big query", "bigquery", "a/b test", "pub/sub", "pubsub",
          "data modelling", "data modeling", "llms", "llm", "rag", "retrieval-augmented",
          "stitch data", "segment.io", "mode analytics", "hex notebooks", "sigma workbooks",
          "postgres", "postgresql", "elastic search", "dbt", "_dbt", "dbt_", "é", "ñpython",
          "pythonñ", "dax", "DAX", "stakeholders", "financial modelling"]
SEPARATORS = [" ", " ", ", ", ". ", "/", "\n", "\r\n", "\t", "-", "", "(", ")", " "]


def texts(n: int, seed: int = 11) -> list[str]:
    rng = random.Random(seed)
    out = []
    for _ in range(n):
        parts = []
        for _ in range(rng.randrange(1, 7)):
            parts.append(rng.choice(PIECES))
            parts.append(rng.choice(SEPARATORS))
        if rng.random() < 0.5:
            parts.pop()
        out.append("".join(parts))
    return out


def python_pattern(pattern: str) -> re.Pattern:
    p = re.sub(r"(?<!\\)\$", r"\\Z", pattern)
    p = p.replace(r"\s", "[ \t\n\f\r]")
    return re.compile(p, re.ASCII)


@pytest.fixture(scope="module")
def patterns(spark, data_dir):
    path = os.path.join(data_dir, "sf0.001", "skills.parquet")
    if not os.path.exists(path):
        pytest.skip("no taxonomy table")
    return sorted({r["pattern"] for r in spark.read.parquet(path).collect() if r["pattern"]})


def test_java_rewrite_matches_reference_engine(spark, patterns):
    sample = texts(400)
    df = spark.createDataFrame([(i, t) for i, t in enumerate(sample)], "id int, t string")
    cols = [F.col("t").rlike(to_java(p)).alias(f"p{k}") for k, p in enumerate(patterns)]
    rows = df.select("id", *cols).collect()
    compiled = [python_pattern(p) for p in patterns]
    for r in rows:
        text = sample[r["id"]]
        for k, rx in enumerate(compiled):
            assert r[f"p{k}"] == bool(rx.search(text)), (patterns[k], text)


def test_guards_hold_on_every_match(patterns):
    sample = texts(2000, seed=5)
    for p in patterns:
        guards = guard_literals(p)
        if guards is None:
            continue
        rx = python_pattern(p)
        for text in sample:
            if rx.search(text):
                assert any(g in text for g in guards), (p, text)


def test_escapes_and_ampersands(spark):
    """An escape's last digit is no letter before a boundary, and && in a class is two ampersands."""
    patterns = [r"r[&&]d", r"[a-z&&b]x", r"c\x2b\x2b\b", r"\x63\b", r"café\b", r"(a)\1\b", r"a\b", r"[\x26&]d"]
    sample = ["r&d", "rd", "r&&d", "c++ dev", "c++x", "c", "cx", "café", "caféx", "aa", "aab", "&x", "ax", "bx", "&d"]
    df = spark.createDataFrame([(t,) for t in sample], "t string")
    found = df.select("t", *[F.col("t").rlike(to_java(p)).alias(str(i)) for i, p in enumerate(patterns)]).collect()
    for row in found:
        for i, p in enumerate(patterns):
            assert row[str(i)] == bool(re.search(p, row["t"], re.ASCII)), (p, row["t"])
