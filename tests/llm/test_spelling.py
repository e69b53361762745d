"""Spelling variants against a comparison of every word with every other."""

from __future__ import annotations

import random
import re
from collections import Counter

from boardloom.llm.spelling import spelling_variants

SCHEMA = "doc_id long, text string, word string, n string"  # extra columns share names with the result


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def expected(texts, least_letters=5, least_count=3):
    low = {c: c + 32 for c in range(65, 91)}
    counts = Counter(w.translate(low) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    counts = {w: n for w, n in counts.items() if len(w) >= least_letters and n >= least_count}
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, found in near.items():
        best = min(found, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= 2 * counts[w] else None
    rows = set()
    for w, n in counts.items():
        root = w
        while form[root]:
            root = form[root]
        rows.add((w, form[w], root, n, len(near[w]), counts.get(form[w])))
    return rows


def test_variants_equal_brute_force(spark):
    rng = random.Random(3)
    words = [rng.choice("abé") + "".join(rng.choice("ab") for _ in range(rng.randint(3, 8))) for _ in range(150)]
    texts = [" ".join(rng.choice(words) for _ in range(60)) for _ in range(40)]
    texts += [None, "", "  ", "a-b", "Straße STRAßE straße ÉCOLE école 世界abcde" * 3, "abababab " * 20_000]
    docs = spark.createDataFrame([(i, t, "w", "n") for i, t in enumerate(texts)], SCHEMA)
    found = [tuple(r) for r in spelling_variants(docs).collect()]
    assert len(found) == len(set(found)) and set(found) == expected(texts)
    assert any(r[1] for r in found) and any(r[1] != r[2] for r in found if r[1])


def test_long_chain_of_forms_ends_at_its_root(spark):
    chain = ["b" * i + "a" * (12 - i) for i in range(13)]
    texts = [" ".join([word] * (3 * 2 ** i)) for i, word in enumerate(chain)]
    docs = spark.createDataFrame([(i, t, "", "") for i, t in enumerate(texts)], SCHEMA)
    assert {r["word"]: r["root"] for r in spelling_variants(docs).collect()} == dict.fromkeys(chain, chain[-1])


def test_no_rows_without_documents(spark):
    docs = spark.createDataFrame([], SCHEMA)
    assert spelling_variants(docs).count() == 0
