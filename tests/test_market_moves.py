"""Reports on how the market moves, against plain Python over the enriched rows of the given tables."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import pytest

from boardloom.functions.text import fold_case
from boardloom.operators import market
from boardloom.operators.normalize import keyed_snapshots
from boardloom.operators.skills import match_skills, tag_skills
from boardloom.plans import queries as Q
from boardloom.plans.warehouse import Warehouse
from boardloom.sources.tables import Store, default_skills
from boardloom.streaming import jobs as streams
from tests import timeline as T


@pytest.fixture(scope="module")
def path(data_dir):
    p = os.path.join(data_dir, "sf0.001")
    if not os.path.isdir(p):
        pytest.skip("no sf0.001 tables")
    return p


@pytest.fixture(scope="module")
def enriched(spark, path):
    return Warehouse.from_folder(spark, path).enriched.checkpoint()


@pytest.fixture(scope="module")
def rows(enriched):
    return enriched.collect()


def tags(enriched, taxonomy):
    """The skills of each row's own text, one row at a time, by (posting, day, text)."""
    return tag_skills(enriched, taxonomy).collect()


def close(found, want):
    assert found.keys() == want.keys()
    for key, values in want.items():
        assert found[key] == pytest.approx(values), key


def test_posting_survival(spark, path):
    postings = Q.dim_posting(spark, path).collect()
    by_family = defaultdict(list)
    for p in postings:
        by_family[p["job_family"]].append(((p["last_seen_date"] - p["first_seen_date"]).days, not p["is_open"]))
    want = {}
    for family, seen in by_family.items():
        left = 1.0
        for day in sorted({d for d, closed in seen if closed}):
            at_risk, closed = sum(d >= day for d, _ in seen), seen.count((day, True))
            left *= 1 - closed / at_risk
            want[family, day] = (at_risk, closed, left)
    close({tuple(r)[:2]: tuple(r)[2:] for r in Q.posting_survival(spark, path).collect()}, want)


def test_company_tech_stack(spark, path, enriched, rows):
    latest, want = {}, defaultdict(list)
    for r in rows:
        latest[r["company_token"]] = max(r["snapshot_date"], latest.get(r["company_token"], r["snapshot_date"]))
    for r in tags(enriched, Store(spark, path).skills):
        want[r["company_token"], r["skill"]].append((r["snapshot_date"], r["posting_key"]))
    want = {k: (min(v)[0], max(d for d, _ in v), len({p for _, p in v} - {None}), max(d for d, _ in v) == latest[k[0]])
            for k, v in want.items()}
    assert {tuple(r)[:2]: tuple(r)[2:] for r in Q.company_tech_stack(spark, path).collect()} == want


def test_market_shift(spark, path, enriched, rows):
    days = sorted({r["snapshot_date"] for r in rows})
    before, after = days[0], days[-1]
    found = match_skills(enriched.select("company_token", "snapshot_date", "requisition_key", "description_text"),
                         Store(spark, path).skills).collect()
    both = set.intersection(*({r["company_token"] for r in rows if r["snapshot_date"] == d} for d in (before, after)))
    roles = {before: defaultdict(set), after: defaultdict(set)}
    for r in rows + found:
        if r["snapshot_date"] in roles and r["company_token"] in both and r["requisition_key"]:
            for measure in ("job_family", "seniority_band", "skill"):
                if measure in r:
                    roles[r["snapshot_date"]][measure, r[measure]].add(r["requisition_key"])
    total = {d: len(set().union(*seen.values())) for d, seen in roles.items()}
    want = {}
    for key in roles[before].keys() | roles[after].keys():
        a, b = len(roles[before][key]), len(roles[after][key])
        want[key] = (a, b, a / total[before], b / total[after], b / total[after] - a / total[before])
    close({tuple(r)[:2]: tuple(r)[2:] for r in Q.market_shift(spark, path).collect()}, want)
    back = {tuple(r)[:2]: r["change"] for r in Q.market_shift(spark, path, after, before).collect()}
    assert back == {k: pytest.approx(-v[-1]) for k, v in want.items()}


def test_taxonomy_gaps(spark):
    texts = [("data science", "We love C++, Zig and Zig! naïve 42 #1"), ("data science", None),
             ("sales", "zig zag python"), (None, "C++"), ("research", "PYTHON; ça va, résumé")]
    postings = spark.createDataFrame(texts, "job_family string, description_text string")
    held = [(family in market.DATA_FAMILIES, set(re.findall(r"[\w#+́]+", (text or "").lower()))) for family, text in texts]
    want = {}
    for term in set().union(*(t for _, t in held)) - {"python", "42", "#1"}:
        a, b = (sum(term in t for data, t in held if data == side) for side in (True, False))
        if a:
            want[term] = (a, b, a / 3 - b / 2)
    close({r[0]: tuple(r)[1:] for r in market.taxonomy_gaps(postings, [dict(zip(
        ("skill", "category", "pattern", "confidence"), T.TAXONOMY[0]))]).collect()}, want)


def test_default_taxonomy(spark):
    cases = {"Python, R, SQL": {"Python", "R", "SQL"}, "R&D; excel at writing": set(), "SQL Server": {"SQL", "SQL Server"},
             "JavaScript and PostgreSQL": {"JavaScript", "PostgreSQL"}, "go far with k8s": {"Kubernetes"},
             "see example.net": {"C#"}, "a new segment, in agile mode": {"Agile"}, "Golang or C++": {"Golang", "C++"},
             "stakeholders; Excel, pyspark": {"Stakeholder management", "Excel", "Spark"}}
    taxonomy = default_skills(spark)
    assert taxonomy.count() == 99 == taxonomy.select("skill").distinct().count()
    assert Counter(r["confidence"] for r in taxonomy.collect()) == {"high": 95, "medium": 4}
    texts = spark.createDataFrame([(t, t) for t in cases], "t string, description_text string")
    found = defaultdict(set)
    for r in match_skills(texts, taxonomy).collect():
        found[r["t"]].add(r["skill"])
    assert {t: found[t] for t in cases} == cases


def test_default_taxonomy_is_used_without_a_table(spark, tmp_path):
    assert Store(spark, str(tmp_path)).skills.count() == 99


def test_compare_taxonomies(spark, path, enriched):
    default, given = default_skills(spark), Store(spark, path).skills
    held = [defaultdict(set), defaultdict(set)]
    for side, taxonomy in zip(held, (default, given)):
        for r in tags(enriched, taxonomy):
            side[r["skill"]].add(r["posting_key"])
    ours, theirs = {r["skill"]: r for r in default.collect()}, {r["skill"] for r in given.collect()}
    want = {s: (s in ours, s in theirs, ours[s]["category"] if s in ours else None, ours[s]["confidence"] if s in ours else None,
                len(held[0][s] - {None}), len(held[1][s] - {None}), len((held[0][s] & held[1][s]) - {None}))
            for s in ours.keys() | theirs}
    assert {r[0]: tuple(r)[1:] for r in Q.compare_taxonomies(spark, path).collect()} == want


def test_texts_are_lower_cased_once_for_all_patterns(spark):
    snaps, pays, taxonomy = T.frames(spark)
    plan = lambda df: df._jdf.queryExecution().optimizedPlan().toString()
    step = plan(pays.select(fold_case("payload")))
    folding = re.search(r"lower\(|translate\(|replace\(", step).group()
    compared = plan(market.compare_taxonomies(keyed_snapshots(snaps), pays, taxonomy, taxonomy))
    # Titles and places are lower-cased, too, but no text once for each of the patterns.
    assert compared.count(folding) < 6 * step.count(folding)


def test_market_shift_reads_texts_once_for_all_counts(spark):
    snaps, pays, taxonomy = T.frames(spark)
    shift = market.market_shift(keyed_snapshots(snaps), pays, taxonomy, T.DAYS[0], T.DAYS[2])
    assert "json_tuple" not in shift._jdf.queryExecution().optimizedPlan().toString()  # they have been read by then


def test_board_health(spark, path):
    st = Store(spark, path)
    jobs, last = defaultdict(list), {}
    for r in Q.pack_envelopes(spark, path).collect():
        jobs[r["company_token"]].append(len(r["jobs"]))
    seen = st.snapshots.select("company_token", "snapshot_date").distinct().collect()
    for r in seen:
        last[r["company_token"]] = max(r["snapshot_date"], last.get(r["company_token"], r["snapshot_date"]))
    days = {r["snapshot_date"] for r in seen}
    want = {}
    for b in st.boards.collect():
        token, n = b["company_token"], sum(jobs[b["company_token"]]) if b["ats"] != "lever" else 0
        status = "--" if b["ats"] == "lever" or not jobs[token] else "OK" if n else "EMPTY"
        want[token] = (b["ats"], status, n, last.get(token), sum(token not in last or d > last[token] for d in days))
    assert {r[0]: tuple(r)[1:] for r in Q.board_health(spark, path).collect()} == want


def test_latest_attributes_join_text_last(spark, path, enriched, rows):
    latest = {}
    for r in rows:
        if r["posting_key"] and (r["posting_key"] not in latest or r["snapshot_date"] > latest[r["posting_key"]]["snapshot_date"]):
            latest[r["posting_key"]] = r
    found = Q.latest_attributes(spark, path)
    assert {r["posting_key"]: r for r in found.collect()} == latest
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.index("max_by") > plan.index("Join")  # listings are chosen below the join that brings the text


def test_alerts_come_once_across_restarts(spark, tmp_path):
    """Days arrive one by one, the last one twice; the store knows the first day."""
    snaps, _, _ = T.frames(spark, {T.DAYS[0]: T.LISTINGS[T.DAYS[0]]})
    envelopes, found = str(tmp_path / "in"), []
    later = {T.DAYS[1]: T.LISTINGS[T.DAYS[1]] + [("acme", T.greenhouse(9, "Data Analyst", None, "", "Oslo"))]}
    more = {T.DAYS[2]: later[T.DAYS[1]] + [("acme", T.greenhouse(10, "Data Scientist", None, "", "Oslo"))]}
    from boardloom.sources.tables import ENVELOPES
    for listings in ({T.DAYS[0]: [("acme", T.greenhouse(8, "Data Analyst", None, "", "Oslo"))]}, later, more, more):
        spark.createDataFrame(T.envelope_rows(listings), ENVELOPES).write.mode("append").parquet(envelopes)
        stream = streams.file_stream(spark, envelopes, ENVELOPES)
        alerts = streams.alert_stream(spark, stream, snaps, market.DATA_FAMILIES, str(tmp_path / "work"))
        found.append(sorted(r["posting_key"] for r in alerts.collect()))
    assert found == [[], ["acme:9"], ["acme:10", "acme:9"], ["acme:10", "acme:9"]]
