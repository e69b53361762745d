"""Hiring-demand analytics over the marts and the enriched table."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardloom.functions.numeric import pct
from boardloom.operators.classify import SENIORITY_LADDER, title_norm
from boardloom.operators.marts import latest_date

# Accuracy of the percentile sketch: rank error about n / 10,000.
PERCENTILE_ACCURACY = 10_000
# Relative standard deviation of the distinct-count sketch.
DISTINCT_RSD = 0.01
# A pay range: two amounts of one currency, such as "$120K - $150K" or "€1,200.50–€1,400".
_AMOUNT = r"((?:\d{1,3}(?:,\d{3})+|\d+)(?:\.\d+)?+)([Kk]?+)(?![\p{L}\d])"
PAY_RANGE = rf"([$€£]){_AMOUNT}[\s\u00a0]*[-–][\s\u00a0]*\1{_AMOUNT}"


def skill_demand_by_day(skill_fact: DataFrame) -> DataFrame:
    """Distinct postings and companies asking for each skill, per day."""
    return skill_fact.groupBy("snapshot_date", "skill").agg(
        F.count_distinct("posting_key").alias("postings"),
        F.count_distinct("company_token").alias("companies"))


def requisition_demand_by_day(snapshot_fact: DataFrame) -> DataFrame:
    """Postings and roles (summed weights) per day, company and family."""
    return snapshot_fact.groupBy("snapshot_date", "company_token", "job_family").agg(
        F.sum("posting_count").cast("long").alias("postings"),
        F.sum("requisition_weight").alias("roles"))


def postings_opened_closed_by_day(enriched: DataFrame, lifecycle: DataFrame) -> DataFrame:
    """Per day: postings listed, first seen that day, and last seen the day before."""
    listed = enriched.groupBy("snapshot_date").agg(
        F.count_distinct("posting_key").alias("open_postings"))
    days = listed.select("snapshot_date", F.lag("snapshot_date").over(
        Window.orderBy("snapshot_date")).alias("_previous"))
    opened = lifecycle.groupBy(F.col("first_seen_date").alias("snapshot_date")) \
        .agg(F.count(F.lit(1)).alias("opened"))
    closed = lifecycle.groupBy(F.col("last_seen_date").alias("_previous")) \
        .agg(F.count(F.lit(1)).alias("closed"))
    return (listed.join(days, "snapshot_date")
            .join(opened, "snapshot_date", "left")
            .join(closed, "_previous", "left")
            .select("snapshot_date", "open_postings",
                    F.coalesce("opened", F.lit(0)).cast("long").alias("opened"),
                    F.coalesce("closed", F.lit(0)).cast("long").alias("closed")))


def reopened_postings(lifecycle: DataFrame) -> DataFrame:
    """Postings missing on some calendar days between first and last sighting."""
    span = F.datediff("last_seen_date", "first_seen_date").cast("long") + 1
    return (lifecycle.withColumn("missing_days", span - F.col("snapshots_observed"))
            .filter(F.col("missing_days") > 0)
            .select("posting_key", "first_seen_date", "last_seen_date", "snapshots_observed",
                    "missing_days"))


def family_seniority_matrix(dim_posting: DataFrame) -> DataFrame:
    """Open postings per job family, one column per seniority band."""
    columns = {band: band.replace("+", "_plus") for band in SENIORITY_LADDER}
    pivot = (dim_posting.filter(F.col("is_open")).groupBy("job_family")
             .pivot("seniority_band", SENIORITY_LADDER).agg(F.count(F.lit(1))))
    counts = [F.coalesce(F.col(f"`{b}`"), F.lit(0)).cast("long").alias(c) for b, c in columns.items()]
    out = pivot.select("job_family", *counts)
    return out.withColumn("total", sum(F.col(c) for c in columns.values()))


def skill_cooccurrence(skill_fact: DataFrame) -> DataFrame:
    """Pairs of skills asked for together in postings on the latest day.

    Each posting's distinct skills form a set bounded by the taxonomy.
    Postings with equal sets are counted together first, and pairs are
    expanded once per distinct set, weighted by its posting count. Rows
    without a posting key identify no posting and are left out.
    """
    today = skill_fact.filter((F.col("snapshot_date") == latest_date(skill_fact))
                              & F.col("posting_key").isNotNull())
    sets = (today.groupBy("posting_key").agg(F.array_sort(F.collect_set("skill")).alias("_set"))
            .groupBy("_set").agg(F.count(F.lit(1)).alias("_postings")))
    idx = F.sequence(F.lit(0), F.size("_set") - 1)
    pairs = sets.filter(F.size("_set") > 1).select(
        "_postings",
        F.explode(F.flatten(F.transform(
            idx, lambda i: F.transform(
                F.slice("_set", i + 2, F.size("_set")),
                lambda b: F.struct(F.element_at("_set", i + 1).alias("skill_a"),
                                   b.alias("skill_b")))))).alias("_p"))
    return (pairs.groupBy(F.col("_p.skill_a").alias("skill_a"), F.col("_p.skill_b").alias("skill_b"))
            .agg(F.sum("_postings").cast("long").alias("postings")))


def skill_share_by_family(skill_fact: DataFrame, snapshot_fact: DataFrame) -> DataFrame:
    """Share of a family's open postings asking for each skill, latest day."""
    as_of = latest_date(skill_fact)
    asked = (skill_fact.filter(F.col("snapshot_date") == as_of)
             .groupBy("job_family", "skill").agg(F.count_distinct("posting_key").alias("postings")))
    family = (snapshot_fact.filter(F.col("snapshot_date") == as_of)
              .groupBy("job_family").agg(F.count_distinct("posting_key").alias("family_postings")))
    return (asked.join(family, "job_family", "left")
            .select("job_family", "skill", "postings", "family_postings",
                    (F.col("postings") / F.col("family_postings")).alias("share")))


def pay_disclosure_by_segment(dim_posting: DataFrame) -> DataFrame:
    """Open postings disclosing pay, by company segment and vendor."""
    n = F.count(F.lit(1))
    paid = F.count_if(F.col("has_disclosed_pay"))
    return dim_posting.filter(F.col("is_open")).groupBy("segment", "ats").agg(
        n.alias("open_postings"), paid.alias("with_pay"), pct(paid, n).alias("pct_pay"))


def remote_share_by_family(dim_posting: DataFrame) -> DataFrame:
    """Remote share of open postings per job family."""
    n = F.count(F.lit(1))
    remote = F.count_if(F.col("is_remote"))
    return dim_posting.filter(F.col("is_open")).groupBy("job_family").agg(
        n.alias("open_postings"), remote.alias("remote_postings"), pct(remote, n).alias("pct_remote"))


def title_changes(enriched: DataFrame) -> DataFrame:
    """Days on which a posting's title differs from its previous observed day.

    Rows without a posting key identify no posting and are left out.
    """
    daily = (enriched.filter(F.col("posting_key").isNotNull())
             .groupBy("posting_key", "snapshot_date").agg(F.first("title").alias("title")))
    w = Window.partitionBy("posting_key").orderBy("snapshot_date")
    steps = daily.select("posting_key", F.col("snapshot_date").alias("change_date"),
                         F.lag("snapshot_date").over(w).alias("previous_date"),
                         F.lag("title").over(w).alias("old_title"),
                         F.col("title").alias("new_title"))
    return steps.filter(F.col("previous_date").isNotNull()
                        & ~F.col("old_title").eqNullSafe(F.col("new_title")))


def requisition_fanout(enriched: DataFrame) -> DataFrame:
    """Postings and locations per role on the latest day of the table."""
    today = enriched.filter((F.col("snapshot_date") == latest_date(enriched))
                            & F.col("requisition_key").isNotNull())
    return today.groupBy("requisition_key").agg(
        F.any_value("company_token").alias("company_token"),
        F.any_value(title_norm("title")).alias("title_norm"),
        F.count(F.lit(1)).alias("postings"),
        F.count_distinct("location_raw").alias("locations"))


def time_to_close_by_family(dim_posting: DataFrame) -> DataFrame:
    """Closed postings, mean, lower median and longest time open per family.

    The median is exact without gathering a family's values in one task:
    postings are counted per (family, days) value first, and the median is
    the first value whose running count reaches ceil(n / 2).
    """
    closed = dim_posting.filter(~F.col("is_open") & F.col("days_observed_open").isNotNull())
    hist = closed.groupBy("job_family", F.col("days_observed_open").alias("days")) \
        .agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("job_family")
    running = hist.select(
        "job_family", "days", "_n",
        F.sum("_n").over(w.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)).alias("_upto"),
        F.sum("_n").over(w).alias("_total"))
    return running.groupBy("job_family").agg(
        F.first("_total").cast("long").alias("closed_postings"),
        (F.sum(F.col("days") * F.col("_n")) / F.first("_total")).alias("mean_days"),
        F.min(F.when(F.col("_upto") * 2 >= F.col("_total"), F.col("days"))).cast("long")
        .alias("median_days"),
        F.max("days").cast("long").alias("max_days"))


def days_open_quantiles(dim_posting: DataFrame) -> DataFrame:
    """Sketch-based 50th and 90th percentiles of time to close per family."""
    closed = dim_posting.filter(~F.col("is_open") & F.col("days_observed_open").isNotNull())
    q = F.percentile_approx("days_observed_open", [0.5, 0.9], PERCENTILE_ACCURACY)
    return closed.groupBy("job_family").agg(F.count(F.lit(1)).alias("closed_postings"),
                                           q.alias("_q")) \
        .select("job_family", "closed_postings", F.col("_q")[0].cast("long").alias("p50"),
                F.col("_q")[1].cast("long").alias("p90"))


def approx_distinct_postings_per_skill(skill_fact: DataFrame) -> DataFrame:
    """Sketch estimate of the distinct postings that ever asked for each skill."""
    return skill_fact.groupBy("skill").agg(
        F.approx_count_distinct("posting_key", DISTINCT_RSD).cast("double").alias("postings_est"))


def board_listing_changes(snapshots: DataFrame) -> DataFrame:
    """Per board and landed day: rows listed and the change since its last landed day.

    A sharp drop on a day a board did land is the sign of a partial fetch,
    which coverage counts (landed or not) cannot show. Only landed
    board-days appear; the window runs per board over its landed days.
    """
    daily = snapshots.groupBy("company_token", "snapshot_date").agg(
        F.count(F.lit(1)).alias("listings"),
        F.count_distinct("posting_key").alias("postings"))
    w = Window.partitionBy("company_token").orderBy("snapshot_date")
    return daily.select(
        "company_token", "snapshot_date", "listings", "postings",
        F.lag("snapshot_date").over(w).alias("previous_date"),
        F.lag("postings").over(w).alias("previous_postings"),
    ).withColumn("change", F.col("postings") - F.col("previous_postings"))


def skill_trend_by_week(skill_fact: DataFrame) -> DataFrame:
    """Distinct postings per skill and ISO week, with the change on the week before."""
    weekly = (skill_fact.filter(F.col("posting_key").isNotNull())
              .groupBy(F.date_trunc("week", "snapshot_date").cast("date").alias("week"), "skill")
              .agg(F.count_distinct("posting_key").alias("postings")))
    w = Window.partitionBy("skill").orderBy("week")
    prev_week = F.lag("week").over(w)
    prev = F.lag("postings").over(w)
    return weekly.select(
        "week", "skill", "postings",
        F.when(prev_week == F.date_sub("week", 7), prev).otherwise(F.lit(0)).cast("long")
        .alias("previous_postings"),
    ).withColumn("change", F.col("postings") - F.col("previous_postings"))


def relisted_postings(enriched: DataFrame, within_days: int = 30) -> DataFrame:
    """Postings that closed and came back under a new id, for the same role at the same company.

    A posting is relisted by another whose first day is 1 to ``within_days``
    days after its own last day, where both had the same role on those days.
    Of several, the earliest is named, then the smallest key. Only the first
    and last days of postings are joined, by role and by stretches of
    ``within_days`` days, so a role posted again and again stays cheap.
    """
    roles = enriched.filter(F.col("posting_key").isNotNull()).select(
        "posting_key", "company_token", "requisition_key", "snapshot_date")
    spans = roles.groupBy("posting_key").agg(
        F.min("snapshot_date").alias("first_day"), F.max("snapshot_date").alias("last_day"))
    ends = roles.join(spans, "posting_key").filter(F.col("requisition_key").isNotNull())
    stretch = lambda day: F.floor(F.unix_date(day) / within_days)
    closed = (ends.filter("snapshot_date = last_day").distinct()
              .withColumn("stretch", F.explode(F.array(stretch("last_day"), stretch("last_day") + 1))))
    opened = (ends.filter("snapshot_date = first_day")
              .groupBy("requisition_key", stretch("first_day").alias("stretch"), "first_day")
              .agg(F.min("posting_key").alias("relisted_key")))
    days = F.date_diff("first_day", "last_day")
    return (closed.drop("first_day").join(opened, ["requisition_key", "stretch"])
            .filter(days.between(1, within_days))
            .groupBy("posting_key", "company_token", F.col("last_day").alias("last_seen_date"))
            .agg(F.min(F.struct("first_day", "relisted_key")).alias("next"))
            .select("posting_key", "company_token", "last_seen_date", F.col("next.relisted_key"),
                    F.col("next.first_day").alias("relisted_date"),
                    F.date_diff("next.first_day", "last_seen_date").alias("days_between")))


def posting_events(snapshots: DataFrame) -> DataFrame:
    """When each posting opened, was edited, closed and reopened.

    Days are compared within a board's own stored days, so a day on which
    the board was skipped closes nothing. A posting is edited when its set
    of content versions differs from that of the day it was last listed.
    """
    by_board = Window.partitionBy("company_token").orderBy("snapshot_date")
    days = snapshots.select("company_token", "snapshot_date").distinct().select(
        "company_token", "snapshot_date",
        F.lag("snapshot_date").over(by_board).alias("board_before"),
        F.lead("snapshot_date").over(by_board).alias("board_next"))
    listed = (snapshots.filter(F.col("posting_key").isNotNull())
              .groupBy("company_token", "posting_key", "snapshot_date")
              .agg(F.array_sort(F.collect_set("payload_hash")).alias("versions")))
    by_posting = Window.partitionBy("company_token", "posting_key").orderBy("snapshot_date")
    steps = listed.join(days, ["company_token", "snapshot_date"]).select(
        "*", F.lag("snapshot_date").over(by_posting).alias("before"),
        F.lag("versions").over(by_posting).alias("versions_before"),
        F.lead("snapshot_date").over(by_posting).alias("next"))

    day, before = F.col("snapshot_date"), F.col("before")

    def event(name: str, happened: Column, date: Column, previous: Column) -> Column:
        return F.when(happened, F.struct(date.alias("event_date"), F.lit(name).alias("event"),
                                         previous.alias("previous_date")))

    events = F.array_compact(F.array(
        event("opened", before.isNull(), day, before),
        event("reopened", before < F.col("board_before"), day, before),
        event("edited", F.col("versions") != F.col("versions_before"), day, before),
        event("closed", F.col("board_next").isNotNull() & ~F.col("next").eqNullSafe(F.col("board_next")),
              F.col("board_next"), day)))
    return steps.select("company_token", "posting_key", F.inline(events))


def pay_by_role(dim_posting: DataFrame) -> DataFrame:
    """Median pay range of open postings by job family, seniority, currency and period.

    The first range in a pay summary counts; postings without one are left
    out. Amounts are yearly unless the text speaks of hours.
    """
    pay = F.col("compensation_summary")

    def amount(digits: int) -> Column:
        """The exact number that the digits and an optional K for thousands state."""
        number = F.replace(F.regexp_extract(pay, PAY_RANGE, digits), F.lit(","), F.lit(""))
        thousands = F.when(F.regexp_extract(pay, PAY_RANGE, digits + 1) != "", "e3").otherwise("")
        return F.concat(number, thousands).cast("double")

    offers = dim_posting.filter(F.col("is_open") & pay.rlike(PAY_RANGE)).select(
        "job_family", "seniority_band", F.regexp_extract(pay, PAY_RANGE, 1).alias("currency"),
        F.when(F.lower(pay).contains("hour"), "hour").otherwise("year").alias("period"),
        amount(2).alias("low"), amount(4).alias("high"))
    return offers.groupBy("job_family", "seniority_band", "currency", "period").agg(
        F.count(F.lit(1)).alias("postings"), F.median("low").alias("median_low"),
        F.median("high").alias("median_high"))
