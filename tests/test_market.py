"""Change feed and pay ranges against plain Python."""

from __future__ import annotations

import datetime as dt
import os
from collections import defaultdict
from statistics import median

import pytest

from boardloom.operators.analytics import pay_by_role, posting_events
from boardloom.sources.tables import read_table


def expected_events(rows):
    """Events of ``(company, key, day, hash)`` rows, walking each board's days in order."""
    listed, board_days = defaultdict(lambda: defaultdict(set)), defaultdict(set)
    for company, key, day, version in rows:
        board_days[company].add(day)
        if key is not None:
            listed[company, key][day].add(version)
    events = []
    for (company, key), days in listed.items():
        last, was_listed = None, False
        for day in sorted(board_days[company]):
            if day in days:
                if last is None:
                    events.append((company, key, day, "opened", None))
                elif not was_listed:
                    events.append((company, key, day, "reopened", last))
                if last is not None and days[day] != days[last]:
                    events.append((company, key, day, "edited", last))
                last = day
            elif was_listed:
                events.append((company, key, day, "closed", last))
            was_listed = day in days
    return sorted(events, key=str)


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_events_of_the_store(spark, data_dir, name):
    folder = os.path.join(data_dir, name)
    if not os.path.isdir(folder):
        pytest.skip(f"no {name} tables")
    snapshots = read_table(spark, folder, "snapshots")
    rows = snapshots.select("company_token", "posting_key", "snapshot_date", "payload_hash").collect()
    got = sorted((tuple(r) for r in posting_events(snapshots).collect()), key=str)
    assert got == expected_events(rows) and len({e[3] for e in got}) == 4


def test_skipped_board_closes_nothing(spark):
    day = [dt.date(2026, 5, d) for d in range(1, 6)]
    rows = [("a", "a:1", day[0], "x"), ("a", "a:1", day[2], "y"), ("a", None, day[3], "z"), ("a", "a:1", day[4], "y"),
            ("b", "b:1", day[1], "x"), ("b", "b:1", day[1], "x")]
    snapshots = spark.createDataFrame(rows, "company_token string, posting_key string, snapshot_date date, payload_hash string")
    got = sorted((tuple(r) for r in posting_events(snapshots).collect()), key=str)
    assert got == sorted([
        ("a", "a:1", day[0], "opened", None), ("a", "a:1", day[2], "edited", day[0]),
        ("a", "a:1", day[3], "closed", day[2]), ("a", "a:1", day[4], "reopened", day[2]),
        ("b", "b:1", day[1], "opened", None)], key=str)


# Pay summaries made up for this test.
SUMMARIES = {
    "$120K – $150K": ("$", "year", 120000.0, 150000.0),
    "Base $90,000-$110,500.50 • Equity": ("$", "year", 90000.0, 110500.5),
    "£55.3k - £70K": ("£", "year", 55300.0, 70000.0),
    "$55 – $70 per HOUR": ("$", "hour", 55.0, 70.0),
    "€1K – $2K, then €3K–€4K and €5K–€6K": ("€", "year", 3000.0, 4000.0),
    "$120K – 150K": None, "$120K – €150K": None, "$120M – $150M": None, "$10 – $150Kx": None,
    "$120 to $150": None, "Competitive": None, "": None, None: None,
}


@pytest.mark.parametrize("text", SUMMARIES)
def test_pay_range(spark, text):
    rows = spark.createDataFrame([("Data", "Senior", text, True), ("Data", "Senior", "$1 - $2", False)],
                                 "job_family string, seniority_band string, compensation_summary string, is_open boolean")
    got = [tuple(r) for r in pay_by_role(rows).collect()]
    want = SUMMARIES[text]
    assert got == ([("Data", "Senior", *want[:2], 1, *want[2:])] if want else [])


def test_pay_medians(spark):
    low = [100, 300, 200, 1000]
    rows = spark.createDataFrame([("Data", "Mid", f"${n} - ${2 * n}K", True) for n in low],
                                 "job_family string, seniority_band string, compensation_summary string, is_open boolean")
    row = pay_by_role(rows).first()
    assert (row["postings"], row["median_low"], row["median_high"]) == (4, median(low), 2000 * median(low))
