"""Skill tagging of descriptions against a regex taxonomy.

The taxonomy is a table of ``skill``, ``category``, ``pattern`` and
``confidence``. It is small by nature (a curated list of the same size however
many postings there are), so it is compiled on the driver into one
projection: for every pattern a
``when(guard AND rlike)`` that yields the skill's row, gathered with
``array_compact`` and exploded. The text is lower-cased once per row and
each regex runs only when one of its guard literals occurs in the text.

Descriptions are matched once per payload version (``version_skills``)
and the narrow matches are joined to the posting-days that list them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardloom.functions.regex import guard_literals, to_java
from boardloom.functions.text import fold_case
from boardloom.operators.normalize import VERSION_KEYS, keyed_snapshots, payload_versions, staging_key

# Patterns per array; the arrays of one text are joined, so text is read once at any number of patterns.
PATTERNS_PER_ARRAY = 100

SKILL_FACT_COLUMNS = ["posting_key", "snapshot_date", "company_token", "job_family",
                      "seniority_band", "is_remote", "skill", "skill_category",
                      "match_confidence", "mention_count"]
_MATCH_FIELDS = ["skill", "skill_category", "match_confidence"]


def load_taxonomy(taxonomy: DataFrame) -> list[dict]:
    """The taxonomy's rows, a curated lookup table, on the driver."""
    rows = taxonomy.select("skill", "category", "pattern", "confidence").collect()
    return [r.asDict() for r in rows]


def _match_expr(text: Column, entry: dict) -> Column | None:
    pattern = entry["pattern"]
    if pattern is None:
        return None
    cond = text.rlike(to_java(pattern))
    guards = guard_literals(pattern)
    if guards:
        hit = None
        for lit in guards:
            c = text.contains(lit)
            hit = c if hit is None else hit | c
        cond = hit & cond
    value = F.struct(F.lit(entry["skill"]).cast("string").alias("skill"),
                     F.lit(entry["category"]).cast("string").alias("skill_category"),
                     F.lit(entry["confidence"]).cast("string").alias("match_confidence"))
    return F.when(cond, value)


def skills_in(text: Column, entries: list[dict]) -> Column:
    """The taxonomy rows whose pattern occurs in a lower-cased text, as an array; empty for a NULL text."""
    exprs = [e for e in (_match_expr(text, x) for x in entries) if e is not None]
    none = F.array().cast("array<struct<skill:string,skill_category:string,match_confidence:string>>")
    arrays = [F.array_compact(F.array(*exprs[i:i + PATTERNS_PER_ARRAY]))
              for i in range(0, len(exprs), PATTERNS_PER_ARRAY)]
    return F.concat(none, *arrays)


def match_skills(texts: DataFrame, taxonomy: DataFrame | list[dict],
                 text_col: str = "description_text") -> DataFrame:
    """One row per (text row, taxonomy row) whose pattern occurs in the text.

    The text is lower-cased first; patterns are applied as written, so a
    pattern with upper-case letters never matches. NULL texts match
    nothing. Every other column of ``texts`` is carried through.
    """
    entries = taxonomy if isinstance(taxonomy, list) else load_taxonomy(taxonomy)
    keep = [c for c in texts.columns if c != text_col]
    lowered = texts.filter(F.col(text_col).isNotNull()) \
        .select(*keep, fold_case(text_col).alias("_text"))
    return (lowered.select(*keep, F.explode(skills_in(F.col("_text"), entries)).alias("_m"))
            .select(*keep, *[F.col(f"_m.{f}").alias(f) for f in _MATCH_FIELDS]))


def tag_skills(enriched: DataFrame, taxonomy: DataFrame | list[dict]) -> DataFrame:
    """The skill bridge by matching every posting-day's own description."""
    rows = enriched.select("posting_key", "snapshot_date", "company_token", "job_family",
                           "seniority_band", "is_remote", "description_text")
    return match_skills(rows, taxonomy).select(
        *SKILL_FACT_COLUMNS[:-1], F.lit(1).cast("int").alias("mention_count"))


def version_skills(payloads: DataFrame, taxonomy: DataFrame | list[dict]) -> DataFrame:
    """Skills found in each payload version, per vendor reading."""
    versions = payload_versions(payloads, with_text=True).select(
        "posting_key", "payload_hash", "ats", "job_family", "seniority_band", "is_remote",
        "description_text")
    return match_skills(versions, taxonomy)


def tagged_versions(payloads: DataFrame, taxonomy: DataFrame | list[dict]) -> DataFrame:
    """``payload_versions`` with the array ``skills`` in place of the description.

    Whatever a build needs of payload text is here, so text is read once.
    """
    entries = taxonomy if isinstance(taxonomy, list) else load_taxonomy(taxonomy)
    versions = payload_versions(payloads, with_text=True)
    rest = [c for c in versions.columns if c != "description_text"]
    return (versions.select(*rest, fold_case("description_text").alias("_text"))
            .select(*rest, skills_in(F.col("_text"), entries).alias("skills")))


def skill_bridge(snap: DataFrame, matches: DataFrame) -> DataFrame:
    """The skill bridge of ``keyed_snapshots`` rows and ``version_skills`` matches."""
    return (snap.select(*VERSION_KEYS, "snapshot_date", "company_token", "posting_id")
            .join(matches, VERSION_KEYS, "inner")
            .select(staging_key().alias("posting_key"), "snapshot_date", "company_token",
                    "job_family", "seniority_band", "is_remote", *_MATCH_FIELDS,
                    F.lit(1).cast("int").alias("mention_count")))


def bridge_of_postings(enriched: DataFrame) -> DataFrame:
    """The skill bridge of enriched rows that carry the array ``skills`` of their version; no row is moved."""
    return enriched.select("*", F.inline("skills")).select(*SKILL_FACT_COLUMNS[:-1], F.lit(1).cast("int").alias("mention_count"))


def skill_days(bridge: DataFrame) -> DataFrame:
    """How often each skill is asked for on each day: ``snapshot_date, skill, mention_count``."""
    return bridge.groupBy("snapshot_date", "skill").agg(F.sum("mention_count").alias("mention_count"))


def listed_totals() -> Column:
    """How often each skill of a ``listed_versions`` row is named over its days: an array at most as long as the taxonomy."""
    listings = F.size("days").cast("long")
    return F.transform("skills", lambda s: F.struct(s["skill"].alias("skill"), listings.alias("mention_count")))


def added_totals(totals: Column) -> Column:
    """One array of skill totals from an array of such arrays; a skill that several hold is added up."""
    found = F.flatten(totals)

    def total(skill: Column) -> Column:
        same = F.filter(found, lambda f: f["skill"].eqNullSafe(skill))
        count = F.aggregate(same, F.lit(0).cast("long"), lambda n, f: n + f["mention_count"])
        return F.struct(skill.alias("skill"), count.alias("mention_count"))

    return F.transform(F.array_distinct(F.transform(found, lambda f: f["skill"])), total)


def fct_posting_skill(snapshots: DataFrame, payloads: DataFrame,
                      taxonomy: DataFrame | list[dict], as_of=None) -> DataFrame:
    """Skill bridge: one row per posting-day and skill found in its text.

    Equal to ``tag_skills(enrich_postings(...), taxonomy)``; each payload
    version is matched once and the matches are joined to its days.
    """
    return skill_bridge(keyed_snapshots(snapshots, as_of), version_skills(payloads, taxonomy))
