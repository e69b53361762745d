"""Rule-based quality filtering with guaranteed limits on false rejection.

Each rule compares one statistic of a text with a cutoff. Cutoffs are chosen
on labelled documents, per stratum (such as a language), so that with high
confidence no more than a stated share of good documents is rejected there.
A stratum with too few labels to prove that keeps all but what the fixed
rules reject.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardloom.llm.common import map_texts

SYMBOLS = b"#*$%&|<>"
#: Shares from 0 to 1 that rise with junk; each is a rule, cut at multiples of 1 / STEPS.
RULES = ("symbol_share", "dup_line_share", "repeat_share", "upper_share")
STEPS = 100
#: Good documents that all rules together may reject in a stratum, and the chance that a guarantee fails anywhere.
FALSE_REJECTION, RISK = 0.05, 0.05

COUNTS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """Words that lie in a run of ``width`` words which occurs twice or more."""
    total = len(words) - width + 1
    if total < 2:
        return 0
    numbers = {w: i for i, w in enumerate(dict.fromkeys(words))}
    ids = np.fromiter(map(numbers.__getitem__, words), np.int64, len(words))
    runs = ids[:total]
    for i in range(1, width):
        if i > 1:
            runs = np.unique(runs, return_inverse=True)[1]
        runs = runs * len(numbers) + ids[i:i + total]
    _, at, times = np.unique(runs, return_inverse=True, return_counts=True)
    twice = times[at] > 1
    covered = np.zeros(len(words), dtype=bool)
    for i in range(width):
        covered[i:i + total] |= twice
    return int(covered.sum())


def measure(text: str | None) -> tuple[int, ...]:
    """The columns of ``COUNTS`` and the number of upper-case ASCII letters."""
    data = (text or "").encode()
    words = data.split()
    lines = [x for x in data.split(b"\n") if x.strip()]
    white = len(data) - sum(map(len, words))
    return (len(words), len(text or "") - white, len(data) - len(data.translate(None, SYMBOLS)),
            len(lines) - len(set(lines)), repeated_words(words), sum(map(data.count, UPPER)))


UPPER = [bytes([c]) for c in range(ord("A"), ord("Z") + 1)]


def measured(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """``doc_id``, ``stratum``, the columns of ``COUNTS`` and the statistics of ``RULES`` for each row."""
    columns = ["doc_id", "stratum", *(c.split()[0] for c in COUNTS.split(", ")), "n_upper", "n_lines"]

    def rows(batch: dict[str, list]) -> dict[str, list]:
        found = [(*measure(t), (t or "").count("\n") + 1) for t in batch["text"]]
        return dict(zip(columns, (batch["doc_id"], batch["stratum"], *map(list, zip(*found)))))

    counts = map_texts(
        docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col(stratum).cast("string"), F.lit("")).alias("stratum"),
                    "text"), rows, f"doc_id long, stratum string, {COUNTS}, n_upper long, n_lines long")
    share = lambda part, whole: F.least(F.lit(1.0), F.col(part) / F.greatest(F.lit(1), F.col(whole)))
    return counts.select("*", share("n_symbols", "word_chars").alias("symbol_share"),
                         share("n_dup_lines", "n_lines").alias("dup_line_share"),
                         share("n_repeat_words", "n_words").alias("repeat_share"),
                         share("n_upper", "word_chars").alias("upper_share")).drop("n_upper", "n_lines")


def most_likely_share(rejected: int, total: int, risk: float) -> float:
    """The exact (Clopper-Pearson) upper bound on a share of which ``rejected`` of ``total`` were seen."""
    if rejected >= total:
        return 1.0
    logs = [math.lgamma(total + 1) - math.lgamma(k + 1) - math.lgamma(total - k + 1) for k in range(rejected + 1)]

    def chance(p: float) -> float:
        return sum(math.exp(c + k * math.log(p) + (total - k) * math.log1p(-p)) for k, c in enumerate(logs))

    low, high = 0.0, 1.0
    for _ in range(40):
        middle = (low + high) / 2
        low, high = (middle, high) if chance(middle) > risk else (low, middle)
    return high


def cutoffs(statistics: DataFrame, labels: DataFrame, false_rejection: float = FALSE_REJECTION,
            risk: float = RISK) -> dict[tuple[str, str], float]:
    """The cutoff per stratum and rule; a text is rejected above it.

    Each rule gets an equal part of ``false_rejection``, and each rule and
    stratum an equal part of ``risk``. The cutoffs on its grid share that part
    undivided: they count as tested from the loosest on until one fails, and
    a stricter one rejects no fewer good documents, so it fails too. Of those
    that pass, the one that best tells bad documents from good ones is taken,
    and none if it rejects more good ones.
    ``labels`` holds ``doc_id, quality``; rows other than 0 and 1 are ignored.
    """
    marked = labels.select("doc_id", "quality").filter("quality in (0, 1)")
    step = F.stack(F.lit(len(RULES)), *[x for rule in RULES for x in (F.lit(rule), F.ceil(F.col(rule) * STEPS).cast("int"))])
    seen = (statistics.join(marked, "doc_id").select("stratum", "quality", step.alias("rule", "step"))
            .groupBy("stratum", "rule", "step", "quality").count().collect())
    tables: dict[tuple[str, str], np.ndarray] = {}
    for row in seen:
        tables.setdefault((row["stratum"], row["rule"]), np.zeros((2, STEPS + 1), dtype=np.int64))[
            row["quality"], row["step"]] += row["count"]

    found = {}
    for key, table in tables.items():
        bad, good = table.sum(1)[:, None] - table.cumsum(1)  # rejected if the cutoff is step / STEPS
        each = risk / len(tables)
        order = np.argsort(good - bad, kind="stable")
        for step in order[(bad > good)[order]]:
            if good[step] <= false_rejection / len(RULES) * table[1].sum() and most_likely_share(
                    int(good[step]), int(table[1].sum()), each) <= false_rejection / len(RULES):
                found[key] = int(step) / STEPS
                break
    return found


def base_failed() -> Column:
    """Too short a text, or one that mostly repeats itself."""
    return (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))


def judge(statistics: DataFrame, chosen: dict[tuple[str, str], float]) -> DataFrame:
    """``statistics`` with ``base_failed`` and ``kept``: false if a fixed rule or a cutoff rejects the text."""
    above = F.lit(False)
    for (stratum, rule), cutoff in sorted(chosen.items()):
        above = above | ((F.col("stratum") == stratum) & (F.col(rule) > cutoff))
    return statistics.withColumn("base_failed", base_failed()).withColumn("kept", ~F.col("base_failed") & ~above)
