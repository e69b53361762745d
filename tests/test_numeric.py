"""Exact rounding of count ratios against rational arithmetic."""

from __future__ import annotations

import random
from fractions import Fraction

from pyspark.sql import functions as F

from boardloom.functions.numeric import pct, round_ratio


def half_away(value: Fraction, digits: int) -> float:
    m = 10 ** digits
    scaled = value * m
    whole = scaled.numerator // scaled.denominator
    if scaled - whole >= Fraction(1, 2):
        whole += 1
    return whole / m


def test_round_ratio_is_exact(spark):
    rng = random.Random(7)
    pairs = [(rng.randrange(0, 5000), rng.randrange(1, 5000)) for _ in range(3000)]
    # Exact ties at the rounding digit, where double arithmetic can go either way.
    pairs += [(201, 200), (1, 8), (3, 8), (5, 8), (1, 16), (1, 2000), (2675, 1000), (0, 7)]
    df = spark.createDataFrame(pairs, "n long, d long")
    rows = df.select("n", "d", pct(F.col("n"), F.col("d")).alias("p1"),
                     pct(F.col("n"), F.col("d"), 0).alias("p0"),
                     round_ratio(F.col("n"), F.col("d"), 1.0, 2).alias("r2")).collect()
    for r in rows:
        ratio = Fraction(r["n"], r["d"])
        assert r["p1"] == half_away(ratio * 100, 1), (r["n"], r["d"])
        assert r["p0"] == half_away(ratio * 100, 0), (r["n"], r["d"])
        assert r["r2"] == half_away(ratio, 2), (r["n"], r["d"])


def test_zero_denominator_is_null(spark):
    df = spark.createDataFrame([(3, 0), (None, 4)], "n long, d long")
    assert [r[0] for r in df.select(pct(F.col("n"), F.col("d"))).collect()] == [None, None]
