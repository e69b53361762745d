"""A three-day store of two boards, with answers worked out by hand.

All postings, companies and texts here are made up for the tests.
Days 1 to 3 are 2026-03-01 to 2026-03-03; ``acme`` uses Greenhouse and
``birch`` uses Ashby.
"""

from __future__ import annotations

import datetime as dt
import hashlib
import json

from boardloom.sources.tables import PAYLOADS, SKILLS, SNAPSHOTS

DAYS = [dt.date(2026, 3, 1), dt.date(2026, 3, 2), dt.date(2026, 3, 3)]
BOARDS = {"acme": ("Acme", "greenhouse", "devtools"), "birch": ("Birch", "ashby", None)}


def greenhouse(pid, title, published, content, location):
    return {"id": pid, "title": title, "location": {"name": location},
            "departments": [{"name": "Data"}], "absolute_url": f"https://example.com/acme/{pid}",
            "first_published": published, "updated_at": "2026-02-22T09:00:00-05:00",
            "content": content}


def ashby(pid, title, published, text, remote, pay):
    out = {"id": pid, "title": title, "location": "Denver", "department": "Engineering",
           "team": "Core", "employmentType": "FullTime", "jobUrl": f"https://example.com/birch/{pid}",
           "publishedAt": published, "isRemote": remote, "descriptionPlain": text}
    if pay is not None:
        out["compensation"] = {"compensationTierSummary": pay}
    return out


ACME_1 = greenhouse(1, "Senior Data Engineer", "2026-02-20T23:30:00-05:00",
                    "&lt;p&gt;Python and SQL&lt;/p&gt;", "Remote - US")
ACME_2 = greenhouse(2, "senior data engineer ", "2026-02-25T12:00:00Z", "&lt;p&gt;Spark&lt;/p&gt;",
                    "New York")
ACME_3A = greenhouse(3, "Data Analyst I", "soon", "", "Austin")
ACME_3B = greenhouse(3, "Data Analyst II", "soon", "", "Austin")
BIRCH_A = ashby("a", "Engineering Manager", "2026-03-01T00:00:00Z", "R&D team; we excel at Kafka",
                True, "$200K")
BIRCH_B = ashby("b", "Account Executive", "2026-02-27T08:00:00Z", "Salesforce", False, None)

# (posting key, payload) listed on each day.
LISTINGS = {
    DAYS[0]: [("acme", ACME_1), ("acme", ACME_2), ("acme", ACME_3A), ("birch", BIRCH_B)],
    DAYS[1]: [("acme", ACME_1), ("acme", ACME_2), ("birch", BIRCH_A)],
    DAYS[2]: [("acme", ACME_1), ("acme", ACME_3B), ("birch", BIRCH_A)],
}

# A taxonomy covering the skills the texts mention, plus R, which must not
# match "R&D".
TAXONOMY = [
    ("Python", "language", r"\bpython\d?\b", "high"),
    ("SQL", "language", r"\bsql\b", "high"),
    ("R", "language", r"(^|[ ,/(])r([ ,/).]|$)", "medium"),
    ("Spark", "transformation", r"\b(py)?spark\b", "high"),
    ("Kafka", "streaming", r"\bkafka\b", "high"),
    ("Salesforce", "business", r"\bsalesforce\b", "high"),
    ("Excel", "bi", r"\bexcel[.,]", "high"),
]


def text(payload: dict) -> str:
    return json.dumps(payload)


def md5(s: str) -> str:
    return hashlib.md5(s.encode("utf-8")).hexdigest()


def snapshot_rows(listings=None):
    rows = []
    for day, items in (listings or LISTINGS).items():
        fetched = dt.datetime(day.year, day.month, day.day, 6, 20)
        for token, payload in items:
            name, ats, segment = BOARDS[token]
            pid = str(payload["id"])
            rows.append((day, fetched, ats, name, token, segment, pid, f"{token}:{pid}",
                         md5(text(payload))))
    return rows


def payload_rows(listings=None):
    seen, rows = set(), []
    for day in sorted((listings or LISTINGS)):
        for token, payload in (listings or LISTINGS)[day]:
            key = (f"{token}:{payload['id']}", md5(text(payload)))
            if key not in seen:
                seen.add(key)
                rows.append((key[0], key[1], day, text(payload)))
    return rows


def envelope_rows(listings=None):
    rows = []
    for day, items in (listings or LISTINGS).items():
        fetched = dt.datetime(day.year, day.month, day.day, 6, 20)
        for token, (name, ats, segment) in BOARDS.items():
            jobs = [text(p) for t, p in items if t == token]
            if jobs:
                rows.append((name, token, ats, segment, day, fetched, len(jobs), jobs))
    return rows


def frames(spark, listings=None, taxonomy=None):
    snaps = spark.createDataFrame(snapshot_rows(listings), SNAPSHOTS)
    pays = spark.createDataFrame(payload_rows(listings), PAYLOADS)
    skills = spark.createDataFrame(taxonomy or TAXONOMY, SKILLS)
    return snaps, pays, skills
