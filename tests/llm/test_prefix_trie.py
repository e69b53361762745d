"""The prefix tree against one built from plain lists of turns; all conversations are made up for the test."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import pytest

from boardloom.llm import prefix_trie as trie

SCHEMA = "conv_id long, turn int, role string, text string, depth string, opening string"  # the last two clash


def sha(text):
    return hashlib.sha256(text.encode()).hexdigest()


def expected(chats):
    members = defaultdict(list)
    for c, turns in chats.items():
        for d in range(len(turns) + 1):
            members[tuple(turns[:d])].append(c)
    inside = {n: [m for m in members if m[:len(n)] == n] for n in members}
    leaf = {n for n in members if len(inside[n]) == 1}
    return sorted(
        (min(ids), len(n), min(members[n[:-1]]) if n else None, len(ids),
         sum(len(m) == len(n) + 1 for m in inside[n]), sum(m in leaf for m in inside[n]),
         sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in inside[n] if m),
         sha(",".join(str(c) for c in sorted(ids) if len(chats[c]) == len(n))))
        for n, ids in members.items())


@pytest.mark.parametrize("width", [1 << 16, 2])  # with two counters nearly every opening may be shared
def test_tree_equals_plain_lists(spark, width, monkeypatch):
    monkeypatch.setattr(trie, "IDS_PER_ROW", 3)
    rng = random.Random(2)
    texts = ["", "hi", "höflich", "a" * 30_000]
    chats = {c: [(rng.choice(["user", "assistant"]), rng.choice(texts)) for _ in range(rng.randint(1, 6))] for c in range(60)}
    chats |= {100 + i: [("user", "same"), ("assistant", "same")] for i in range(40)} | {7: [], 999: []}
    rows = [(c, None if i == 0 else i, r or None, t or None, "x", "y") for c, turns in chats.items()
            for i, (r, t) in enumerate(turns)]
    rng.shuffle(rows)
    turns = spark.createDataFrame(rows + [(None, 1, "user", "nobody's", "x", "y")], SCHEMA)
    found = trie.prefix_trie(turns, spark.createDataFrame([(c,) for c in chats], "conv_id long"), width)
    key = lambda r: tuple(-1 if x is None else x for x in r)
    assert sorted(map(tuple, found.collect()), key=key) == sorted(expected(chats), key=key)


def test_no_conversations(spark):
    assert trie.prefix_trie(spark.createDataFrame([], SCHEMA)).count() == 0
