"""Data-quality rules: column rules, table invariants and their violations.

Each rule is a function returning its violating rows (no rows means it
passes) and a count of violations. ``check_columns`` and
``check_invariants`` evaluate the declared rule set; any violation blocks
publishing the day.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardloom.operators.classify import FAMILY_LABELS, SENIORITY_LADDER

ACCEPTED_CONFIDENCE = ["high", "medium", "low"]
#: Columns that hold no NULL, by table.
REQUIRED = {
    "skills": ["skill", "category", "pattern"],
    "dim_company": ["company_token"],
    "dim_posting": ["posting_key", "company_token", "title", "is_open", "first_seen_date"],
    "fct_posting_snapshot": ["posting_key", "snapshot_date", "requisition_weight"],
    "fct_posting_skill": ["posting_key", "skill"],
}
WEIGHT_TOLERANCE = 1e-6
RESULT_COLUMNS = ["target", "column", "rule", "violations"]


class QualityError(RuntimeError):
    """Raised when a check that gates publishing finds violations."""


# ---- rules returning violating rows ----

def not_null(df: DataFrame, column: str) -> DataFrame:
    return df.filter(F.col(column).isNull())


def unique(df: DataFrame, column: str) -> DataFrame:
    """Non-NULL values held by more than one row, with ``rows``."""
    return (df.filter(F.col(column).isNotNull()).groupBy(column)
            .agg(F.count(F.lit(1)).alias("rows")).filter(F.col("rows") > 1))


def accepted_values(df: DataFrame, column: str, values: list[str], *by: str) -> DataFrame:
    """Non-NULL values outside ``values`` (exact match), with ``rows``; for each group if ``by`` is given."""
    return (df.filter(F.col(column).isNotNull() & ~F.col(column).isin(*values))
            .groupBy(column, *by).agg(F.count(F.lit(1)).alias("rows")))


def relationships(child: DataFrame, column: str, parent: DataFrame,
                  parent_column: str | None = None) -> DataFrame:
    """Child rows whose non-NULL key matches no parent key."""
    parent_column = parent_column or column
    keys = parent.select(F.col(parent_column).alias(column)).filter(F.col(column).isNotNull()).distinct()
    return child.filter(F.col(column).isNotNull()).join(keys, column, "left_anti")


def grain(df: DataFrame, keys: list[str]) -> DataFrame:
    """Key groups (NULLs a group of their own) with more than one row."""
    return (df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows"))
            .filter(F.col("rows") > 1))


def skill_grain(skill_fact: DataFrame) -> DataFrame:
    """``grain`` of the skill bridge by posting, skill and day.

    The skills of a posting-day are gathered before the shuffle, so its key is
    moved once and not once per skill. Rows without a posting could fill a day,
    so they are grouped skill by skill.
    """
    keys = ["posting_key", "skill", "snapshot_date"]
    named = skill_fact.filter(F.col("posting_key").isNotNull()).groupBy("posting_key", "snapshot_date").agg(
        F.collect_list(F.struct("skill")).alias("_named"))
    counts = F.transform(F.array_distinct("_named"), lambda n: F.struct(
        n["skill"].alias("skill"), F.size(F.filter("_named", lambda m: m["skill"].eqNullSafe(n["skill"]))).cast("long").alias("rows")))
    repeated = (named.filter(F.size(F.array_distinct("_named")) < F.size("_named"))
                .select("posting_key", "snapshot_date", F.inline(counts)).filter("rows > 1").select(*keys, "rows"))
    return repeated.unionByName(grain(skill_fact.filter(F.col("posting_key").isNull()), keys))


def requisition_weights(snapshot_fact: DataFrame) -> DataFrame:
    """(day, role) groups whose weights do not sum to one."""
    return (snapshot_fact.groupBy("snapshot_date", "requisition_key")
            .agg(F.sum("requisition_weight").alias("weight_sum"))
            .filter(F.abs(F.col("weight_sum") - 1.0) > WEIGHT_TOLERANCE))


# ---- counted rule sets ----

class Rule(NamedTuple):
    """A rule and the rows or groups that break it."""

    target: str
    column: str
    rule: str
    violations: DataFrame


def _fact_columns(marts: Mapping[str, DataFrame], skills: DataFrame, *by: str) -> list[Rule]:
    """The column rules of the daily facts, apart from NULLs."""
    snapshot_fact, skill_fact, dim_posting = (marts[n] for n in ("fct_posting_snapshot", "fct_posting_skill", "dim_posting"))
    return [
        Rule("fct_posting_skill", "match_confidence", "accepted_values",
             accepted_values(skill_fact, "match_confidence", ACCEPTED_CONFIDENCE, *by)),
        Rule("fct_posting_snapshot", "posting_key", "relationships",
             relationships(snapshot_fact, "posting_key", dim_posting)),
        Rule("fct_posting_skill", "posting_key", "relationships", relationships(skill_fact, "posting_key", dim_posting)),
        Rule("fct_posting_skill", "skill", "relationships", relationships(skill_fact, "skill", skills)),
    ]


def fact_rules(marts: Mapping[str, DataFrame], skills: DataFrame) -> list[Rule]:
    """Every rule of the daily facts, with what breaks it by ``snapshot_date``."""
    snapshot_fact, skill_fact = marts["fct_posting_snapshot"], marts["fct_posting_skill"]
    return [
        *[Rule(name, column, "not_null", not_null(marts[name], column))
          for name in ("fct_posting_snapshot", "fct_posting_skill") for column in REQUIRED[name]],
        *_fact_columns(marts, skills, "snapshot_date"),
        Rule("fct_posting_snapshot", "", "posting_grain", grain(snapshot_fact, ["posting_key", "snapshot_date"])),
        Rule("fct_posting_skill", "", "skill_grain", skill_grain(skill_fact)),
        Rule("fct_posting_snapshot", "", "requisition_weight_sum", requisition_weights(snapshot_fact)),
    ]


def findings(rules: list[Rule]) -> DataFrame:
    """How often each rule is broken on each day; days that keep a rule have no row.

    ``value`` names a value that is not accepted, since several days may hold the same one.
    """
    found = [r.violations.select(
        "snapshot_date", F.lit(r.target).alias("target"), F.lit(r.column).alias("column"), F.lit(r.rule).alias("rule"),
        (F.col(r.column) if r.rule == "accepted_values" else F.lit(None)).cast("string").alias("value")) for r in rules]
    return (reduce(DataFrame.unionByName, found).groupBy("snapshot_date", "target", "column", "rule", "value")
            .agg(F.count(F.lit(1)).alias("violations")))


def total_findings(rules: list[Rule], found: DataFrame) -> DataFrame:
    """One row for each rule, with its violations on all days together."""
    names = found.sparkSession.createDataFrame([r[:3] for r in rules], "target string, column string, rule string")
    totals = found.groupBy("target", "column", "rule").agg(
        F.when(F.col("rule") == "accepted_values", F.count_distinct("value")).otherwise(F.sum("violations")).alias("violations"))
    return names.join(totals, ["target", "column", "rule"], "left").fillna(0, ["violations"]).select(*RESULT_COLUMNS)


def _row(target: str, column: str, rule: str, violations: DataFrame) -> DataFrame:
    return violations.agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit(target).alias("target"), F.lit(column).alias("column"), F.lit(rule).alias("rule"),
        "violations")


def _not_null_rows(target: str, df: DataFrame, known: Mapping[str, int] | None) -> DataFrame:
    """All not-null counts of one table: those ``known``, or else from one pass over it."""
    columns = REQUIRED[target]
    if known is None:
        counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in columns])
        stack = ", ".join(f"'{c}', `{c}`" for c in columns)
        counts = counts.select(F.expr(f"stack({len(columns)}, {stack}) as (column, violations)"))
    else:
        counts = df.sparkSession.createDataFrame([(c, known[c]) for c in columns], "column string, violations long")
    return counts.select(F.lit(target).alias("target"), "column", F.lit("not_null").alias("rule"),
                         F.col("violations").cast("long"))


def check_columns(incomplete: Mapping[str, DataFrame], skills: DataFrame, marts: Mapping[str, DataFrame],
                  nulls: Mapping[str, Mapping[str, int]] | None = None) -> DataFrame:
    """Violation counts of the 28 declared column rules.

    ``incomplete`` holds raw postings that lack a value, by its column, and
    ``nulls`` the NULLs of marts in which they were counted on writing.
    """
    facts = [_not_null_rows(name, marts[name], (nulls or {}).get(name)) for name in ("fct_posting_snapshot", "fct_posting_skill")]
    facts += [_row(*rule) for rule in _fact_columns(marts, skills)]
    return reduce(DataFrame.unionByName, facts, check_dimensions(incomplete, skills, marts, nulls))


def check_dimensions(incomplete: Mapping[str, DataFrame], skills: DataFrame, marts: Mapping[str, DataFrame],
                     nulls: Mapping[str, Mapping[str, int]] | None = None) -> DataFrame:
    """The column rules that ``check_columns`` has for tables other than the daily facts."""
    dim_company, dim_posting = marts["dim_company"], marts["dim_posting"]
    parts = [_row("raw_postings", column, "not_null", rows) for column, rows in incomplete.items()]
    parts += [_not_null_rows(name, df, (nulls or {}).get(name)) for name, df in
              {"skills": skills, "dim_company": dim_company, "dim_posting": dim_posting}.items()]
    parts.append(_row("skills", "skill", "unique", unique(skills, "skill")))
    parts.append(_row("dim_company", "company_token", "unique", unique(dim_company, "company_token")))
    parts.append(_row("dim_posting", "posting_key", "unique", unique(dim_posting, "posting_key")))
    parts.append(_row("skills", "confidence", "accepted_values",
                      accepted_values(skills, "confidence", ACCEPTED_CONFIDENCE)))
    parts.append(_row("dim_posting", "job_family", "accepted_values",
                      accepted_values(dim_posting, "job_family", FAMILY_LABELS)))
    parts.append(_row("dim_posting", "seniority_band", "accepted_values",
                      accepted_values(dim_posting, "seniority_band", SENIORITY_LADDER)))
    parts.append(_row("dim_posting", "company_token", "relationships",
                      relationships(dim_posting, "company_token", dim_company)))
    return reduce(DataFrame.unionByName, parts).select(*RESULT_COLUMNS)


def check_invariants(snapshot_fact: DataFrame, skill_fact: DataFrame) -> DataFrame:
    """Violation counts of the three table rules, as groups."""
    def count(rule: str, df: DataFrame) -> DataFrame:
        return df.agg(F.count(F.lit(1)).alias("violations")).select(F.lit(rule).alias("rule"),
                                                                    "violations")
    return reduce(DataFrame.unionByName, [
        count("posting_grain", grain(snapshot_fact, ["posting_key", "snapshot_date"])),
        count("skill_grain", grain(skill_fact, ["posting_key", "skill", "snapshot_date"])),
        count("requisition_weight_sum", requisition_weights(snapshot_fact)),
    ])


def failed_checks(*results: DataFrame) -> int:
    """Number of check rows with violations; runs the checks."""
    return sum(r.filter(F.col("violations") > 0).count() for r in results)
