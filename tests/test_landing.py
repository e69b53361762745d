"""Landing jobs on the given tables against a brute force in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os
from collections import Counter

import pytest

from boardloom.plans import queries as Q
from boardloom.sources import landing
from boardloom.sources.landing import VENDOR_FIELDS
from boardloom.sources.tables import BOARDS, ENVELOPES, RESPONSES


def folder(data_dir, name="sf0.01"):
    path = os.path.join(data_dir, name)
    if not os.path.isdir(path):
        pytest.skip(f"no {name} tables")
    return path


def parse_object(text):
    try:
        value = json.loads(text)
    except (TypeError, ValueError):
        return None
    return value if isinstance(value, dict) else None


def expected_envelopes(spark, path):
    boards = {r["company_token"]: r for r in spark.read.parquet(f"{path}/boards.parquet").collect()}
    out = []
    for r in spark.read.parquet(f"{path}/responses.parquet").collect():
        body = parse_object(r["body"]) if r["http_status"] == 200 else None
        board = boards.get(r["company_token"])
        if body is None or board is None:
            continue
        jobs = body.get("jobs")
        if not isinstance(jobs, list):
            if board["ats"] != "ashby":
                continue
            jobs = []
        out.append((board["company_name"], r["company_token"], board["ats"], board["segment"],
                    r["snapshot_date"], r["fetched_at"], len(jobs),
                    tuple(json.dumps(j, sort_keys=True) for j in jobs)))
    return Counter(out)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_pack_envelopes(spark, data_dir, name):
    path = folder(data_dir, name)
    got = Counter((r["company_name"], r["company_token"], r["ats"], r["segment"], r["snapshot_date"],
                   r["fetched_at"], r["posting_count"],
                   tuple(json.dumps(json.loads(j), sort_keys=True) for j in r["jobs"]))
                  for r in Q.pack_envelopes(spark, path).collect())
    assert got == expected_envelopes(spark, path)


def test_payload_field_coverage(spark, data_dir):
    path = folder(data_dir, "odd") if os.path.isdir(os.path.join(data_dir, "odd")) else folder(data_dir)
    want = Counter()
    for r in spark.read.parquet(f"{path}/envelopes.parquet").collect():
        if r["ats"] not in VENDOR_FIELDS:
            continue
        for job in r["jobs"]:
            obj = parse_object(job)
            for field in VENDOR_FIELDS[r["ats"]]:
                value = obj
                for part in field.replace("[0]", ".0").split("."):
                    if isinstance(value, dict):
                        value = value.get(part)
                    elif isinstance(value, list) and part == "0":
                        value = value[0] if value else None
                    else:
                        value = None
                want[(r["ats"], field, "postings")] += 1
                want[(r["ats"], field, "missing")] += value is None
    got = {}
    for r in Q.payload_field_coverage(spark, path).collect():
        got[(r["ats"], r["field"], "postings")] = r["postings"]
        got[(r["ats"], r["field"], "missing")] = r["missing"]
    assert got == dict(want)


@pytest.mark.parametrize("name", ["sf0.01", "odd"])
def test_persist_and_capture(spark, data_dir, name):
    path = folder(data_dir, name)
    env = spark.read.parquet(f"{path}/envelopes.parquet").collect()
    stored = spark.read.parquet(f"{path}/payloads.parquet").collect()
    known = {(p["posting_key"], p["payload_hash"]) for p in stored if p["posting_key"] is not None}
    known_unkeyed = {(p["payload_hash"], p["first_seen_date"]) for p in stored if p["posting_key"] is None}
    import hashlib
    postings, first = Counter(), {}
    unkeyed = set()
    for r in env:
        for job in r["jobs"]:
            postings[r["snapshot_date"]] += 1
            obj = parse_object(job)
            pid = obj.get("id") if obj else None
            h = hashlib.md5(job.encode()).hexdigest()
            if pid is None:
                unkeyed.add((h, r["snapshot_date"]))
                continue
            key = (f"{r['company_token']}:{pid}", h)
            if key not in known:
                first[key] = min(first.get(key, r["snapshot_date"]), r["snapshot_date"])
    new = Counter(first.values()) + Counter(d for h, d in unkeyed - known_unkeyed)
    want = {d: (postings[d], new[d]) for d in {r["snapshot_date"] for r in env}}
    got = {r["snapshot_date"]: (r["postings"], r["new_payloads"])
           for r in Q.persist_history(spark, path).collect()}
    assert got == want

    cap = Q.daily_capture(spark, path).collect()
    packed = expected_envelopes(spark, path)
    boards = spark.read.parquet(f"{path}/boards.parquet").count()
    landed = {e[1] for e in packed}
    assert len(cap) == 1
    row = cap[0]
    assert (row["boards"], row["boards_landed"], row["boards_skipped"]) == \
        (boards, len(landed), boards - len(landed))
    assert row["postings"] == sum(e[6] * n for e, n in packed.items())
    assert row["majority_failed"] == ((boards - len(landed)) * 2 > boards)
    assert 0 <= row["new_payloads"] <= row["postings"]


# Boards and fetches made up for the test.
def fetched(spark, day, bodies):
    from boardloom.sources.tables import RESPONSES
    rows = [(token, day, 200 if body else 500, body, dt.datetime(2026, 1, 9)) for token, body in bodies.items()]
    return spark.createDataFrame(rows, RESPONSES)


def test_capture_again_and_on_the_next_day(spark, tmp_path):
    from boardloom.plans.capture import CaptureFailed, daily_capture
    from boardloom.sources.store import read_store_snapshots
    from boardloom.sources.tables import BOARDS
    boards = spark.createDataFrame([(t, t, "greenhouse", None) for t in "ab"], BOARDS)
    store, landing = str(tmp_path / "store"), str(tmp_path / "landing")
    jobs = lambda *ids: json.dumps({"jobs": [{"id": i, "title": "t"} for i in ids]})
    day, after = dt.date(2026, 1, 5), dt.date(2026, 1, 6)

    def capture(when, **bodies):
        return daily_capture(spark, fetched(spark, when, bodies), boards, store, landing).collect()

    def stored():
        rows = read_store_snapshots(spark, store).collect()
        return sorted((str(r["snapshot_date"]), r["posting_key"]) for r in rows)

    capture(day, a=jobs(1, 2), b=jobs(7))
    assert stored() == [("2026-01-05", "a:1"), ("2026-01-05", "a:2"), ("2026-01-05", "b:7")]
    capture(day, a=jobs(1), b=None)  # b keeps what it landed before
    assert stored() == [("2026-01-05", "a:1"), ("2026-01-05", "b:7")]
    rows = capture(after, a=jobs(1), b=jobs(7, 8))
    assert [(r["snapshot_date"], r["postings"], r["new_payloads"]) for r in rows] == [(after, 3, 1)]
    with pytest.raises(CaptureFailed):
        capture(dt.date(2026, 1, 7), a=None, b=None)


def test_text_beyond_one_json_object_is_refused(spark):
    """Bodies and postings that are cut or padded, made up for the test."""
    bad = ['{"id": 5} xyz', '{"id": 5}{"id": 6}', "{'id': 5}", '{"id": 5', '{"id": 5}}', "[5]", "",
           '{"id": 5}, "id": 6', '{"id": 5},{"id": 6}', '{"id": 5}]', '{"id": 5},"text ended":true} xyz']
    good = ['{"id": 5}', ' {"id": 5, "title": "a }{ b"}\n']
    day = dt.date(2026, 3, 1)
    envelope = spark.createDataFrame([("Acme", "acme", "greenhouse", None, day, None, 9, bad + good)], ENVELOPES)
    assert [r["posting_id"] for r in landing.explode_postings(envelope).collect()] == [None] * len(bad) + ["5"] * 2
    assert {r["payload"]: r["reason"] for r in landing.payload_quarantine(envelope).collect()} == dict.fromkeys(bad, "unparsable")

    bodies = ['{"jobs": [{"id":1}]} <html>', "{'jobs': []}", '{"jobs": [{"id":1}]', '{"jobs": {"id": 1}}', '{"jobs": [{"id":1}]}', "{}"]
    responses = spark.createDataFrame([(f"b{i}", day, 200, b, None) for i, b in enumerate(bodies)], RESPONSES)
    boards = spark.createDataFrame([(f"b{i}", "B", "ashby", None) for i in range(len(bodies))], BOARDS)
    assert {r["company_token"]: r["jobs"] for r in landing.pack_envelopes(responses, boards).collect()} == {
        "b4": ['{"id":1}'], "b5": []}
