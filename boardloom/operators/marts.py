"""The star schema: posting and company dimensions, daily facts.

All marts read the enriched posting-day table. Per-posting work is one
aggregation keyed by ``posting_key`` (map-side combined, no sort). The
latest day of the whole table is a scalar subquery, so it is computed once
and reaches every filter as a constant.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardloom.functions.numeric import pct, round_ratio
from boardloom.operators.normalize import ENRICHED_COLUMNS, by_day
from boardloom.sources.sinks import stored

DIM_POSTING_COLUMNS = [
    "posting_key", "requisition_key", "posting_id", "ats", "company_token", "company_name",
    "segment", "title", "job_family", "seniority_band", "is_people_leadership", "department",
    "team", "employment_type", "location_raw", "is_remote", "job_url", "compensation_summary",
    "has_disclosed_pay", "published_at", "first_seen_date", "last_seen_date",
    "snapshots_observed", "is_open", "days_since_published", "days_observed_open",
]
# Latest-row attributes carried into the posting dimension (no description).
_DIM_ATTRIBUTES = [
    "requisition_key", "posting_id", "ats", "company_token", "company_name", "segment", "title",
    "job_family", "seniority_band", "is_people_leadership", "department", "team",
    "employment_type", "location_raw", "is_remote", "job_url", "compensation_summary",
    "published_at",
]
DIM_COMPANY_COLUMNS = [
    "company_token", "company_name", "segment", "ats", "open_postings", "open_requisitions",
    "job_families", "remote_postings", "pct_remote", "pct_with_pay_disclosed",
    "postings_per_requisition", "oldest_posting_at", "newest_posting_at", "as_of_date",
]
SNAPSHOT_FACT_COLUMNS = [
    "posting_key", "requisition_key", "snapshot_date", "company_token", "job_family",
    "seniority_band", "is_people_leadership", "is_remote", "has_disclosed_pay",
    "posting_count", "requisition_weight",
]


def latest_date(df: DataFrame, column: str = "snapshot_date") -> Column:
    """The greatest date of a table, as a scalar subquery column."""
    return df.agg(F.max(column)).scalar()


def latest_attributes(enriched: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each posting's row on its latest snapshot date (any one of ties).

    Rows without a key identify no posting and are left out: their latest
    row would be an arbitrary one of many postings.
    """
    columns = columns or ENRICHED_COLUMNS
    rest = [c for c in columns if c != "posting_key"]
    return (enriched.filter(F.col("posting_key").isNotNull()).groupBy("posting_key")
            .agg(F.max_by(F.struct(*rest), F.col("snapshot_date")).alias("_row"))
            .select("posting_key", *[F.col(f"_row.{c}").alias(c) for c in rest]))


def latest_listings(snap: DataFrame, payloads: DataFrame) -> DataFrame:
    """Of ``keyed_snapshots`` rows that name one of ``payloads``, each posting's latest (any one of ties).

    Only keys of payloads are read. Joining the text afterwards moves it once
    per posting instead of once per day.
    """
    key = F.concat(F.col("company_token"), F.lit(":"), F.col("posting_id"))
    listed = snap.join(payloads.select("posting_key", "payload_hash"), ["posting_key", "payload_hash"], "left_semi")
    row = F.max_by(F.struct(*snap.columns), F.col("snapshot_date")).alias("row")
    return listed.filter(key.isNotNull()).groupBy(key.alias("key")).agg(row).select("row.*")


def posting_lifecycle(enriched: DataFrame) -> DataFrame:
    """First and last day seen and the number of distinct days per posting; rows without a key are left out."""
    return enriched.filter(F.col("posting_key").isNotNull()).groupBy("posting_key").agg(
        F.min("snapshot_date").alias("first_seen_date"),
        F.max("snapshot_date").alias("last_seen_date"),
        F.count_distinct("snapshot_date").alias("snapshots_observed"))


def _day_span(end: Column, start: Column) -> Column:
    return F.datediff(end, start).cast("long")


def finish_dim_posting(per_posting: DataFrame, as_of: Column) -> DataFrame:
    """Open status, pay flag, age and time to close against a latest day."""
    is_open = F.col("last_seen_date") == as_of
    return per_posting.select(
        *[c for c in DIM_POSTING_COLUMNS[:18]],
        F.col("compensation_summary").isNotNull().alias("has_disclosed_pay"),
        "published_at", "first_seen_date", "last_seen_date", "snapshots_observed",
        is_open.alias("is_open"),
        _day_span(F.col("last_seen_date"), F.to_date("published_at")).alias("days_since_published"),
        F.when(~is_open, _day_span(F.col("last_seen_date"), F.col("first_seen_date")))
        .alias("days_observed_open"))


def posting_states(enriched: DataFrame) -> DataFrame:
    """What is known of each posting: its latest attributes, first and last day and number of days.

    All of it comes from one aggregation by ``posting_key``; descriptions
    never enter its shuffle. Rows without a key identify no posting and are
    left out.
    """
    return (enriched.filter(F.col("posting_key").isNotNull()).groupBy("posting_key").agg(
        F.max_by(F.struct(*_DIM_ATTRIBUTES), F.col("snapshot_date")).alias("_row"),
        F.min("snapshot_date").alias("first_seen_date"),
        F.max("snapshot_date").alias("last_seen_date"),
        F.count_distinct("snapshot_date").alias("snapshots_observed"))
        .select("posting_key", *[F.col(f"_row.{c}").alias(c) for c in _DIM_ATTRIBUTES],
                "first_seen_date", "last_seen_date", "snapshots_observed"))


def listed_states(listed: DataFrame, **more: Column) -> DataFrame:
    """``posting_states`` of enriched ``listed_versions``, which have a row per version and not per day.

    ``more`` names further values to gather for each posting in the same pass.
    """
    days = F.col("days.snapshot_date")
    return (listed.filter(F.col("posting_key").isNotNull()).groupBy("posting_key").agg(
        F.max_by(F.struct(*_DIM_ATTRIBUTES), F.array_max(days)).alias("_row"),
        F.min(F.array_min(days)).alias("first_seen_date"), F.max(F.array_max(days)).alias("last_seen_date"),
        F.size(F.array_distinct(F.flatten(F.collect_list(days)))).cast("long").alias("snapshots_observed"),
        *[value.alias(name) for name, value in more.items()])
        .select("posting_key", *[F.col(f"_row.{c}").alias(c) for c in _DIM_ATTRIBUTES],
                "first_seen_date", "last_seen_date", "snapshots_observed", *more))


def joined_states(*states: DataFrame, **more: Column) -> DataFrame:
    """``posting_states`` of several tables of postings, no day of which occurs in two of them; ``more`` as above."""
    return (reduce(DataFrame.unionByName, states).groupBy("posting_key").agg(
        F.max_by(F.struct(*_DIM_ATTRIBUTES), F.col("last_seen_date")).alias("_row"),
        F.min("first_seen_date").alias("first_seen_date"), F.max("last_seen_date").alias("last_seen_date"),
        F.sum("snapshots_observed").alias("snapshots_observed"), *[value.alias(name) for name, value in more.items()])
        .select("posting_key", *[F.col(f"_row.{c}").alias(c) for c in _DIM_ATTRIBUTES],
                "first_seen_date", "last_seen_date", "snapshots_observed", *more))


def dim_posting(enriched: DataFrame) -> DataFrame:
    """Every posting ever seen: latest attributes, lifecycle and status."""
    return finish_dim_posting(posting_states(enriched), latest_date(enriched))


def company_profile(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Hiring profile measures of enriched rows grouped by ``keys``."""
    n = F.count(F.lit(1))
    reqs = F.count_distinct("requisition_key")
    return rows.groupBy(*keys).agg(
        F.any_value("ats").alias("ats"),
        n.alias("open_postings"),
        reqs.alias("open_requisitions"),
        F.count_distinct("job_family").alias("job_families"),
        F.count_if(F.col("is_remote")).alias("remote_postings"),
        pct(F.count_if(F.col("is_remote")), n).alias("pct_remote"),
        pct(F.count("compensation_summary"), n).alias("pct_with_pay_disclosed"),
        round_ratio(n, reqs, 1.0, 2).alias("postings_per_requisition"),
        F.min("published_at").alias("oldest_posting_at"),
        F.max("published_at").alias("newest_posting_at"))


def dim_company(enriched: DataFrame) -> DataFrame:
    """Hiring profile per company on the latest snapshot day of the table."""
    as_of = latest_date(enriched)
    today = enriched.filter(F.col("snapshot_date") == as_of)
    return (company_profile(today, ["company_token", "company_name", "segment"])
            .withColumn("as_of_date", as_of)
            .select(*DIM_COMPANY_COLUMNS))


def company_history(enriched: DataFrame) -> DataFrame:
    """The company profile for every stored day, to follow hiring trends."""
    keys = ["snapshot_date", "company_token", "company_name", "segment"]
    return company_profile(enriched, keys).select(
        *keys, "open_postings", "open_requisitions", "job_families", "remote_postings",
        "pct_remote", "pct_with_pay_disclosed", "postings_per_requisition")


def _snapshot_fact_rows(enriched: DataFrame, *keep: str) -> DataFrame:
    return enriched.filter(F.col("requisition_key").isNotNull()).select(
        "posting_key", "requisition_key", *keep, "company_token", "job_family", "seniority_band",
        "is_people_leadership", "is_remote", F.col("compensation_summary").isNotNull().alias("has_disclosed_pay"))


def listed_snapshot_fact(listed: DataFrame) -> DataFrame:
    """``fct_posting_snapshot`` of enriched ``listed_versions``, which have a row per version and not per day.

    A role's sizes on all its days are one row, so neither side of the join
    has a row per day. They are written first, for the reason given below.
    """
    rows = _snapshot_fact_rows(listed, "days")
    daily = (rows.select("requisition_key", "days").repartition("requisition_key")
             .select("requisition_key", F.inline("days")).filter("snapshot_date is not null")
             .groupBy("requisition_key", "snapshot_date").agg(F.count(F.lit(1)).alias("rows")))
    sizes = stored(daily.groupBy("requisition_key").agg(
        F.map_from_entries(F.collect_list(F.struct("snapshot_date", "rows"))).alias("_sizes")), "role-sizes")
    weight = F.lit(1.0) / F.col("_sizes")[F.col("snapshot_date")]
    return (by_day(rows.join(sizes, "requisition_key")).filter("snapshot_date is not null")
            .withColumns({"posting_count": F.lit(1).cast("int"), "requisition_weight": weight})
            .select(*SNAPSHOT_FACT_COLUMNS))


def fct_posting_snapshot(enriched: DataFrame) -> DataFrame:
    """Daily posting fact; each role's weights on a day sum to one.

    The role size per day is a grouped count joined back on (day, role), so a
    role posted thousands of times is combined before the shuffle. The counts
    are written first: Spark splits a hot role only where both sides of the
    join come straight from tables.
    """
    rows = _snapshot_fact_rows(enriched, "snapshot_date")
    sizes = stored(rows.groupBy("snapshot_date", "requisition_key").agg(
        F.count(F.lit(1)).alias("_role_rows")), "role-sizes")
    return (rows.join(sizes, ["snapshot_date", "requisition_key"], "inner")
            .select(*rows.columns,
                    F.lit(1).cast("int").alias("posting_count"),
                    (F.lit(1.0) / F.col("_role_rows")).alias("requisition_weight")))
