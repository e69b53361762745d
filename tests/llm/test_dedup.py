"""Exact and near deduplication against plain Python on small made-up texts."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

import xxhash
from pyspark.sql import functions as F

from boardloom.llm.common import rows_with_keys
from boardloom.llm.components import connect
from boardloom.llm.exact_dedup import exact_dedup, keep_state
from boardloom.llm.simhash import links, simhash_groups
from boardloom.session import new_work_dir

SCHEMA = "doc_id long, text string, digest string, fingerprint long, kept string"  # extra columns share names
TEXTS = ["a b", "ab", " a\tb\n", None, "", "   ", "Straße 1", "straße 1", "x" * 200_000, "x" * 200_000 + "\n",
         "a b", "one two three four", "One  two three\nfour", "one two three", "one two"]


def table(spark, texts):
    return spark.createDataFrame([(i, t, "d", 7, "k") for i, t in enumerate(texts)], SCHEMA)


def test_exact_dedup(spark):
    groups = defaultdict(list)
    for i, text in enumerate(TEXTS):
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append(i)
    want = {}
    for content, ids in groups.items():
        keep = min(ids, key=lambda i: (-len(TEXTS[i] or ""), i))
        for i in ids:
            want[i] = (keep, len(ids), i == keep, hashlib.sha256(content.encode()).hexdigest())
    for digest in (None, lambda text: F.char_length(text).cast("string")):  # the second one collides
        made = exact_dedup(table(spark, TEXTS), **({"digest": digest} if digest else {}))
        assert {r[0]: tuple(r)[1:5] for r in made.collect()} == want


def test_exact_dedup_odd_rows(spark):
    docs = spark.createDataFrame([(1, "a"), (1, "a"), (None, "a"), (None, "b"), (None, "b")], "doc_id long, text string")
    rows = exact_dedup(docs).collect()
    assert len(rows) == 5 and sum(r["kept"] for r in rows) == 2
    assert {r["keep_id"] for r in rows} == {1, None}
    assert exact_dedup(docs.limit(0)).count() == 0
    assert sorted(map(str, rows_with_keys(docs, exact_dedup(docs).filter("kept")).collect())) == [
        "Row(doc_id=1, text='a')", "Row(doc_id=None, text='b')"]


def test_rows_without_id_or_with_a_shared_id_stay_apart(spark):
    docs = spark.createDataFrame([(None, "a"), (None, "a "), (None, " a"), (None, "c"), (3, "d"), (3, "e"), (2, "e")],
                                 "doc_id long, text string")
    kept = rows_with_keys(docs, exact_dedup(docs).filter("kept")).collect()
    assert sorted(((r[0] or 0), r[1].strip()) for r in kept) == [(0, "a"), (0, "c"), (2, "e"), (3, "d")]
    far = "one two three four five six seven eight nine"
    docs = spark.createDataFrame([(None, far), (None, far), (None, far.upper()), (5, "x"), (5, "y y y"), (4, "X")],
                                 "doc_id long, text string")
    kept = rows_with_keys(docs, simhash_groups(docs).filter("kept")).collect()
    assert sorted(((r[0] or 0), r[1].lower()) for r in kept) == [(0, far), (4, "x"), (5, "y y y")]


def test_later_documents_meet_earlier_texts(spark):
    """The second digest, a text's length, covers many texts; each must still meet only its own copies."""
    first = [(1, "a b"), (2, "cd"), (3, "cd "), (4, "xyz")]
    second = [(5, "ab"), (6, "dc"), (7, "c  d "), (8, "new text"), (9, None), (2, "cd")]
    schema = "doc_id long, text string"
    groups = defaultdict(list)
    for i, text in first + second:
        groups[re.sub(r"\s", "", text or "")].append((-len(text or ""), i))
    for extra in ({}, {"digest": lambda text: F.char_length(text).cast("string")}):
        state = new_work_dir(spark, "days")
        days = [spark.createDataFrame(rows, schema) for rows in (first, second)]
        exact_dedup(days[0], state=state, earlier=days[0].limit(0), **extra).collect()
        found = exact_dedup(days[1], state=state, earlier=days[0], **extra).collect()
        assert {(r["doc_id"], r["keep_id"], r["group_size"]) for r in found} == {
            (i, min(groups[re.sub(r"\s", "", t or "")])[1], len(groups[re.sub(r"\s", "", t or "")])) for i, t in second}
        assert {r["doc_id"] for r in found if r["kept"]} == {6, 7, 8, 9}


def test_state_goes_on_from_day_to_day(spark):
    work = new_work_dir(spark, "two-days")
    schema = "digest string, doc_id long, n_chars int, locator string"
    days = [[("x", 5, 3, "0"), ("x", 4, 3, "1"), ("y", 6, 1, "2")], [("x", 9, 8, "3"), ("x", 2, 3, "4"), ("z", 1, 1, "5")]]
    want = [{("x", 2, 4, "1"), ("y", 1, 6, "2")}, {("x", 4, 9, "3"), ("y", 1, 6, "2"), ("z", 1, 1, "5")}]
    for rows, kept in zip(days, want):
        spark.createDataFrame(rows, schema).write.mode("append").parquet(f"{work}/feed")
        state = keep_state(spark.readStream.schema(schema).parquet(f"{work}/feed"), work)
        assert {tuple(r) for r in state.collect()} == kept


def simhash(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", "".join(c.lower() if c.isascii() else c for c in text or ""))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def components(n, pairs):
    """The smallest member of each of ``n`` nodes' component."""
    names = list(range(n))
    for a, b in pairs:
        low, high = sorted((names[a], names[b]))
        names = [low if x == high else x for x in names]
    return names


def test_simhash_groups(spark):
    rng = random.Random(5)
    base = [rng.choice("abcdefghij") * rng.randint(1, 5) for _ in range(400)]
    texts = TEXTS + [" ".join(base[:k] + ["new"] + base[k:]) for k in range(0, 400, 20)]
    prints = [simhash(t) for t in texts]
    near = [(a, b) for b in range(len(texts)) for a in range(b) if (prints[a] ^ prints[b]).bit_count() <= 2]
    want = {i: (f"{p:016x}", c) for i, (p, c) in enumerate(zip(prints, components(len(texts), near)))}
    assert {r[0]: (r[1], r[2]) for r in simhash_groups(table(spark, texts)).collect()} == want
    assert simhash_groups(table(spark, [None]).limit(0)).count() == 0


def test_links_find_every_pair_within_two_bits(spark):
    rng = random.Random(1)
    start = [rng.getrandbits(64) for _ in range(20)]
    prints = sorted({x ^ (1 << rng.randrange(64)) ^ (1 << rng.randrange(64)) for x in start for _ in range(6)})
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    near = [(a, b) for b in range(len(prints)) for a in range(b) if (prints[a] ^ prints[b]).bit_count() <= 2]
    at = {p: i for i, p in enumerate(signed)}
    found = links(spark.createDataFrame([(p,) for p in signed], "fingerprint long")).collect()
    pairs = [(at[r["a"]], at[r["b"]]) for r in found]
    assert set(map(tuple, map(sorted, pairs))) <= set(near)
    assert components(len(prints), pairs) == components(len(prints), near)


def test_connect_long_chain_and_hub(spark):
    edges = [(i, i + 1) for i in range(1, 200)] + [(1000, 1000 + i) for i in range(1, 300)]
    found = {r[0]: r[1] for r in connect(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert found == {n: 1 if n < 1000 else 1000 for e in edges for n in e}
    assert connect(spark.createDataFrame([], "a long, b long")).count() == 0
