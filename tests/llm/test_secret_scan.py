"""The secret scan against plain Python; every credential here is made up for the test."""

from __future__ import annotations

import hashlib
import re

from boardloom.llm.secret_scan import digests, scan_secrets

SCHEMA = "doc_id long, text string, source string, secret string, spans int"  # the last two clash
KEY = "AKIA" + "EXAMPLE0" * 2
HEX = "0123456789abcdef" * 2
MIXED = "Zx9" * 12
TEXTS = [
    f'token = "{HEX}"', "PassWord:abcdef", "passwd: abcde", "token=token:abcdefgh", "api_key=x api-key=abcdefg APIKEY = 'a.b-c/d+'",
    f"é\U0001F600 {KEY} {KEY}x {KEY[:-1]}", f"deadbeef {HEX}g{HEX}", "\x01\x02 secret=\x01abcdefg secret='a-b_c=d'", None, "", "   ",
    f"word {MIXED} end", f"secret = {MIXED}", "ſecret=abcdefgh toKen=abcdefgh", "many words " * 20_000 + f"token={HEX}",
    "sk_live_" + "z1" * 12, "secret=\n" + HEX, "token==abcde token= =abcdef", HEX.upper(),
]
BASE = [("assign", r"""(?ia:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
        ("access", "(AKIA[A-Z0-9]+)"), ("hex", "([0-9a-f]+)")]


def base_spans(text):
    least = {"assign": 6, "access": 20, "hex": 24}
    # In Python, ignoring case makes ſ an s and the Kelvin sign a k even with ASCII set.
    text = (text or "").replace("ſ", "?").replace("K", "?")
    return [(m.start(), i, m.end()) for i, (kind, p) in enumerate(BASE) for m in re.finditer(p, text)
            if len(m[1]) >= least[kind]]


def test_base_spans_equal_plain_python(spark):
    docs = spark.createDataFrame([(i, t, "me", "s", 1) for i, t in enumerate(TEXTS)], SCHEMA)
    found = {r["doc_id"]: r for r in digests(scan_secrets(docs)).collect()}
    assert set(found) == set(range(len(TEXTS)))
    for i, text in enumerate(TEXTS):
        want = sorted(base_spans(text))
        told = [f"{BASE[k][0]}:{a}:{b}" for a, k, b in want]
        row = found[i]
        assert row["base_sha256"] == hashlib.sha256(",".join(told).encode()).hexdigest(), (i, told, row["spans"])
        assert [row["n_assign"], row["n_access"], row["n_hex"]] == [sum(k == j for _, j, _ in want) for k in range(3)]
        assert set(told) <= set(row["spans"].split(",")) or not told
    assert found[11]["spans"] == "mixed:5:41" and found[12]["spans"] == "assign:0:45"
    assert found[15]["spans"] == "issued:0:32"


def test_widely_copied_keys_are_examples(spark):
    copied, own = "Ab1" * 12, "Cd2" * 12
    rows = [(i, f"see {copied}", f"owner{i}", "", 0) for i in range(4)]
    rows += [(10 + i, f"see {own}", "one owner", "", 0) for i in range(4)]
    rows += [(20 + i, f"token={'ef3' * 9}", f"owner{i}", "", 0) for i in range(4)]  # stands, but as an example
    rows += [(30, f"see {'Gh4' * 12}", None, "", 0), (30, f"see {'Gh4' * 12}", None, "", 0), (None, None, None, None, None)]
    found = [(r["doc_id"], r["spans"], r["n_live"], r["n_copied"])
             for r in digests(scan_secrets(spark.createDataFrame(rows, SCHEMA))).collect()]
    want = [(i, "", 0, 0) for i in range(4)] + [(10 + i, "mixed:4:40", 1, 0) for i in range(4)]
    want += [(20 + i, "assign:0:33,hex:6:33", 0, 2) for i in range(4)] + [(30, "mixed:4:40", 1, 0)] * 2 + [(None, "", 0, 0)]
    assert sorted(found, key=str) == sorted(want, key=str)


def test_no_documents(spark):
    assert digests(scan_secrets(spark.createDataFrame([], SCHEMA))).count() == 0
