"""How the market for skills and roles moves, over days, companies and taxonomies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from boardloom.functions.text import fold_case
from boardloom.operators.normalize import VERSION_KEYS, payload_versions, role_key, staging_key
from boardloom.operators.skills import load_taxonomy, skills_in, tagged_versions
from boardloom.sources.sinks import stored

DATA_FAMILIES = ["analytics", "analytics engineering", "data engineering", "data science", "ml engineering", "research"]
#: Letters, marks, numbers, + and #, as in "c++" and "c#".
TERM = r"[\p{L}\p{M}\p{N}+#]+"


def posting_survival(dim_posting: DataFrame) -> DataFrame:
    """Per job family and number of days: the share of postings that stay up longer.

    A product-limit estimate. Postings still open count among those at risk
    for as long as they have been seen, so slow-to-fill roles are not left
    out. Postings are counted per duration first, which leaves a few rows per
    family however many postings there are.
    """
    days = F.datediff("last_seen_date", "first_seen_date").cast("long")
    counts = dim_posting.groupBy("job_family", days.alias("days")).agg(
        F.count(F.lit(1)).alias("postings"), F.count_if(~F.col("is_open")).alias("closed"))
    family = Window.partitionBy("job_family")
    longer = family.orderBy(F.desc("days")).rowsBetween(Window.unboundedPreceding, 0)
    so_far = family.orderBy("days").rowsBetween(Window.unboundedPreceding, 0)
    steps = counts.withColumn("at_risk", F.sum("postings").over(longer)).filter("closed > 0")
    left = F.aggregate(F.collect_list(1 - F.col("closed") / F.col("at_risk")).over(so_far), F.lit(1.0), lambda a, b: a * b)
    return steps.select("job_family", "days", "at_risk", "closed", left.alias("share_still_open"))


def company_tech_stack(skill_fact: DataFrame, enriched: DataFrame) -> DataFrame:
    """Which skills each company hires for, since when, and whether it did on its own latest day."""
    latest = enriched.groupBy(F.col("company_token").alias("_token")).agg(F.max("snapshot_date").alias("_latest"))
    asked = skill_fact.groupBy("company_token", "skill").agg(
        F.min("snapshot_date").alias("first_asked_date"), F.max("snapshot_date").alias("last_asked_date"),
        F.count_distinct("posting_key").alias("postings"))
    return asked.join(latest, F.col("company_token").eqNullSafe(F.col("_token"))).select(
        *asked.columns, (F.col("last_asked_date") == F.col("_latest")).alias("is_current"))


def market_shift(snap: DataFrame, payloads: DataFrame, taxonomy: DataFrame | list[dict], before, after) -> DataFrame:
    """Each job family's, seniority band's and skill's share of open roles on two days, compared like for like.

    ``snap`` holds ``keyed_snapshots``. Only companies with postings on both
    days count, and a role counts once for each value that any of its postings
    holds. What the payload versions of both days say is written first, so
    their text is read once for all the counts.
    """
    snap = snap.filter(F.col("snapshot_date").isin(before, after))
    texts = payloads.join(snap.select("posting_key", "payload_hash"), ["posting_key", "payload_hash"], "left_semi")
    versions = stored(tagged_versions(texts, taxonomy).select(*VERSION_KEYS, "title_norm", "job_family", "seniority_band", "skills"),
                      "versions-of-two-days")
    values = [F.struct(F.lit(c).alias("measure"), F.col(c).alias("value")) for c in ("job_family", "seniority_band")]
    named = F.transform("skills", lambda s: F.struct(F.lit("skill").alias("measure"), s["skill"].alias("value")))
    listed = snap.join(versions, VERSION_KEYS).select(
        "company_token", (F.col("snapshot_date") == F.lit(after)).alias("later"),
        (F.col("snapshot_date") == F.lit(before)).alias("earlier"), role_key().alias("role"),
        F.concat(F.array(*values), named).alias("held"))
    both = listed.groupBy("company_token").agg(F.max("earlier").alias("a"), F.max("later").alias("b")).filter("a and b")
    roles = (listed.join(both.select("company_token"), "company_token", "left_semi").filter("role is not null")
             .select("role", "earlier", "later", F.inline("held")).filter("value is not null")
             .groupBy("measure", "value", "role").agg(F.max("earlier").alias("earlier"), F.max("later").alias("later")))
    # Every role has a job family, so that measure holds all roles of both days.
    total = roles.filter("measure = 'job_family'").groupBy("role").agg(
        F.max("earlier").alias("earlier"), F.max("later").alias("later")).agg(
        F.count_if("earlier").alias("_before"), F.count_if("later").alias("_after"))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    counts = roles.groupBy("measure", "value").agg(F.count_if("earlier").alias("roles_before"),
                                                   F.count_if("later").alias("roles_after"))
    return (counts.join(F.broadcast(total)).withColumn("share_before", share("roles_before", "_before"))
            .withColumn("share_after", share("roles_after", "_after")).drop("_before", "_after")
            .withColumn("change", F.col("share_after") - F.col("share_before")))


def taxonomy_gaps(open_postings: DataFrame, taxonomy: DataFrame | list[dict],
                  families: list[str] = DATA_FAMILIES) -> DataFrame:
    """Terms that postings of some job families ask for and no pattern of the taxonomy finds.

    ``open_postings`` holds ``job_family, description_text``. ``lead`` is how
    much larger a share of these postings holds the term than of all others.
    """
    entries = taxonomy if isinstance(taxonomy, list) else load_taxonomy(taxonomy)
    chosen = F.coalesce(F.col("job_family").isin(*families), F.lit(False))
    words = F.array_distinct(F.regexp_extract_all(fold_case("description_text"), F.lit(f"({TERM})"), F.lit(1)))
    held = (open_postings.select(chosen.alias("chosen"), F.explode(words).alias("term"))
            .groupBy("term").agg(F.count_if("chosen").alias("data_postings"), F.count_if(~F.col("chosen")).alias("other_postings"))
            .filter(F.col("term").rlike(r"\p{L}") & (F.col("data_postings") > 0)))
    total = open_postings.agg(F.count_if(chosen).alias("_data"), F.count_if(~chosen).alias("_other"))
    share = lambda part, whole: F.when(F.col(whole) > 0, F.col(part) / F.col(whole)).otherwise(0.0)
    return (held.filter(F.size(skills_in(fold_case("term"), entries)) == 0).join(F.broadcast(total))
            .select("term", "data_postings", "other_postings",
                    (share("data_postings", "_data") - share("other_postings", "_other")).alias("lead")))


def compare_taxonomies(snap: DataFrame, payloads: DataFrame, default: DataFrame, given: DataFrame) -> DataFrame:
    """Postings that each of two taxonomies tags with each skill, over all days.

    Each text is read once for both. Rows of one skill act as one.
    """
    def names(taxonomy: DataFrame) -> Column:
        return F.array_distinct(F.transform(skills_in(F.col("_text"), load_taxonomy(taxonomy)), lambda s: s["skill"]))

    # Lower-cased in a step of its own, or else each pattern would do it again.
    texts = payload_versions(payloads).select(*VERSION_KEYS, fold_case("description_text").alias("_text"))
    versions = texts.select(*VERSION_KEYS, names(default).alias("a"), names(given).alias("b"))
    versions = versions.select(*VERSION_KEYS, "a", "b", F.explode(F.array_union("a", "b")).alias("skill")).select(
        *VERSION_KEYS, "skill", F.array_contains("a", F.col("skill")).alias("by_default"),
        F.array_contains("b", F.col("skill")).alias("by_given"))
    found = (snap.select(*VERSION_KEYS, staging_key().alias("posting")).distinct().join(versions, VERSION_KEYS)
             .filter("posting is not null").groupBy("skill", "posting")
             .agg(F.max("by_default").alias("by_default"), F.max("by_given").alias("by_given"))
             .groupBy("skill").agg(F.count_if("by_default").alias("default_postings"), F.count_if("by_given").alias("given_postings"),
                                   F.count_if(F.col("by_default") & F.col("by_given")).alias("both_postings")))
    ours = default.groupBy("skill").agg(F.min("category").alias("category"), F.min("confidence").alias("confidence")) \
        .withColumn("in_default", F.lit(True))
    known = ours.join(given.select("skill").distinct().withColumn("in_given", F.lit(True)), "skill", "full_outer")
    counts = ["default_postings", "given_postings", "both_postings"]
    return (known.join(found, "skill", "left").fillna(0, counts).fillna(False, ["in_default", "in_given"])
            .select("skill", "in_default", "in_given", "category", "confidence", *counts))
