"""Vendor payloads to one staging shape, and the enriched posting-day table.

Payloads are schema-on-read JSON. One ``json_tuple`` pass reads every
top-level field either vendor uses; nested paths are read from the small
sub-objects it returns. A missing path gives NULL.

The enriched table is built version-first: payload versions are parsed,
cleaned and classified once each, and the narrow result is joined to the
posting-days that point at them. Text work therefore grows with the number
of payload versions, not with days of history.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from boardloom.functions.text import fold_case, html_to_text, iso_timestamp, strip_unicode_spaces
from boardloom.operators import classify

GREENHOUSE = "greenhouse"
ASHBY = "ashby"
VENDORS = [GREENHOUSE, ASHBY]

STAGING_COLUMNS = [
    "posting_key", "snapshot_date", "ats", "company_token", "company_name", "segment",
    "posting_id", "title", "location_raw", "department", "team", "employment_type",
    "job_url", "published_at", "updated_at", "compensation_summary", "is_remote",
    "description_text",
]
RAW_COLUMNS = ["snapshot_date", "fetched_at", "ats", "company_name", "company_token",
               "segment", "posting_id"]
# What names a payload version and the vendor whose reading of it applies.
VERSION_KEYS = ["posting_key", "payload_hash", "ats"]
# Columns that come from the payload rather than the snapshot row.
PAYLOAD_ATTRIBUTES = STAGING_COLUMNS[7:]
LABEL_COLUMNS = ["requisition_key", "seniority_band", "is_people_leadership", "job_family"]
ENRICHED_COLUMNS = STAGING_COLUMNS + LABEL_COLUMNS

# Top-level payload fields either vendor's staging reads.
_FIELDS = ["title", "location", "departments", "absolute_url", "first_published",
           "updated_at", "content", "department", "team", "employmentType", "jobUrl",
           "publishedAt", "isRemote", "descriptionPlain", "compensation"]


def _j(name: str) -> Column:
    return F.col(f"_j_{name}")


def _with_fields(df: DataFrame, payload: str = "payload") -> DataFrame:
    """Append one text column per top-level field, parsing the JSON once."""
    return df.select("*", F.json_tuple(F.col(payload), *_FIELDS).alias(*[f"_j_{f}" for f in _FIELDS]))


def _null(kind: str) -> Column:
    return F.lit(None).cast(kind)


def greenhouse_attributes() -> dict[str, Column]:
    """Staging attributes of a Greenhouse payload, over ``_with_fields``."""
    location = F.get_json_object(_j("location"), "$.name")
    return {
        "title": _j("title"),
        "location_raw": location,
        "department": F.get_json_object(_j("departments"), "$[0].name"),
        "team": _null("string"),
        "employment_type": _null("string"),
        "job_url": _j("absolute_url"),
        "published_at": iso_timestamp(_j("first_published")),
        "updated_at": iso_timestamp(_j("updated_at")),
        "compensation_summary": _null("string"),
        "is_remote": F.coalesce(fold_case(location).contains("remote"), F.lit(False)),
        "description_text": html_to_text(_j("content")),
    }


def ashby_attributes() -> dict[str, Column]:
    """Staging attributes of an Ashby payload, over ``_with_fields``."""
    return {
        "title": _j("title"),
        "location_raw": _j("location"),
        "department": _j("department"),
        "team": _j("team"),
        "employment_type": _j("employmentType"),
        "job_url": _j("jobUrl"),
        "published_at": iso_timestamp(_j("publishedAt")),
        "updated_at": _null("timestamp"),
        "compensation_summary": F.get_json_object(_j("compensation"), "$.compensationTierSummary"),
        "is_remote": F.coalesce(_j("isRemote") == F.lit("true"), F.lit(False)),
        "description_text": F.nullif(strip_unicode_spaces(_j("descriptionPlain")), F.lit("")),
    }


VENDOR_ATTRIBUTES = {GREENHOUSE: greenhouse_attributes, ASHBY: ashby_attributes}


def staging_key() -> Column:
    return F.concat(F.col("company_token"), F.lit(":"), F.col("posting_id"))


def role_key() -> Column:
    """The role of a snapshot row joined to its payload version."""
    return F.md5(F.concat(F.col("company_token"), F.lit("|"), F.col("title_norm")))


def _normalize(raw: DataFrame, vendor: str) -> DataFrame:
    parsed = _with_fields(raw.filter(F.col("ats") == vendor))
    attrs = VENDOR_ATTRIBUTES[vendor]()
    cols = {"posting_key": staging_key(), **{c: F.col(c) for c in RAW_COLUMNS if c != "fetched_at"},
            **attrs}
    return parsed.select(*[cols[c].alias(c) for c in STAGING_COLUMNS])


def normalize_greenhouse(raw: DataFrame) -> DataFrame:
    """Greenhouse raw postings in the 18-column staging shape."""
    return _normalize(raw, GREENHOUSE)


def normalize_ashby(raw: DataFrame) -> DataFrame:
    """Ashby raw postings in the 18-column staging shape."""
    return _normalize(raw, ASHBY)


def union_sources(*staging: DataFrame) -> DataFrame:
    """Both vendors' staging rows in one table, duplicates kept."""
    out = staging[0]
    for df in staging[1:]:
        out = out.unionByName(df)
    return out


def enrich(staging: DataFrame) -> DataFrame:
    """Staging rows plus role key, seniority, leadership and family."""
    return staging.select(
        *STAGING_COLUMNS,
        classify.requisition_key().alias("requisition_key"),
        classify.seniority_band().alias("seniority_band"),
        classify.is_people_leadership().alias("is_people_leadership"),
        classify.job_family().alias("job_family"))


def payload_versions(payloads: DataFrame, with_text: bool = True, keep: Sequence[str | Column] = ()) -> DataFrame:
    """Each stored payload row read both ways, one row per vendor reading.

    Columns: ``posting_key``, ``payload_hash``, ``ats``, the payload
    attributes of staging (``description_text`` only when ``with_text``),
    ``title_norm`` and the three title labels. Rows with a NULL key are
    left out: no snapshot row can point at them. The snapshot row's vendor
    picks which reading applies, so a join on ``ats`` selects it. ``keep``
    names columns of ``payloads`` to carry along.
    """
    parsed = _with_fields(payloads.filter(F.col("posting_key").isNotNull())
                          .select("posting_key", "payload_hash", "payload", *keep))
    kept = [c for c in parsed.columns if not c.startswith("_j_") and c not in ("posting_key", "payload_hash", "payload")]
    folded = parsed.withColumn("_title_folded", fold_case(_j("title")))
    t = F.col("_title_folded")
    labelled = folded.select(
        "*",
        classify.title_norm(_j("title")).alias("title_norm"),
        classify.seniority_band(t, lowered=True).alias("seniority_band"),
        classify.is_people_leadership(t, lowered=True).alias("is_people_leadership"),
        classify.job_family(t, lowered=True).alias("job_family"))
    attrs = [c for c in PAYLOAD_ATTRIBUTES if with_text or c != "description_text"]
    readings = []
    for vendor, make in VENDOR_ATTRIBUTES.items():
        values = make()
        readings.append(F.struct(F.lit(vendor).alias("ats"),
                                 *[values[c].alias(c) for c in attrs]))
    return labelled.select(
        "posting_key", "payload_hash", "title_norm", "seniority_band",
        "is_people_leadership", "job_family", *kept,
        F.inline(F.array(*readings)))


def enrich_postings(snapshots: DataFrame, payloads: DataFrame, as_of=None,
                    with_text: bool = True) -> DataFrame:
    """The enriched posting-day table straight from the store.

    Equal to ``enrich(union_sources(normalize_greenhouse(raw),
    normalize_ashby(raw)))`` over ``raw = rehydrate(snapshots, payloads,
    as_of)``, but payload text is parsed, cleaned and classified once per
    version. Set ``with_text=False`` to leave ``description_text`` NULL
    and keep the text out of the join entirely.
    """
    return postings_of_versions(keyed_snapshots(snapshots, as_of), payload_versions(payloads, with_text=with_text))


def keyed_snapshots(snapshots: DataFrame, as_of=None) -> DataFrame:
    """Snapshot rows that staging reads: of a known vendor and with a key, up to ``as_of``."""
    snap = snapshots.filter(F.col("ats").isin(*VENDORS) & F.col("posting_key").isNotNull())
    return snap if as_of is None else snap.filter(F.col("snapshot_date") <= F.lit(as_of).cast("date"))


def day_range(snap: DataFrame, versions: DataFrame) -> tuple:
    """The first and last day on which ``snap`` lists one of ``versions``, found from keys alone."""
    keys = [c for c in VERSION_KEYS if c in versions.columns]
    listed = snap.join(versions.select(*keys), keys, "left_semi")
    return tuple(listed.agg(F.min("snapshot_date"), F.max("snapshot_date")).first())


def latest_day(snap: DataFrame, versions: DataFrame):
    """The last day on which ``snap`` lists one of ``versions``."""
    return day_range(snap, versions)[1]


def listed_versions(snap: DataFrame) -> DataFrame:
    """``keyed_snapshots`` rows with one row for each payload version a board listed, and an array of its ``days``.

    A version is mostly listed on many days. What is joined to it or follows
    from it is then moved once instead of once per day; ``by_day`` gives the
    posting-days again, repeated listings included. Rows are dealt out by
    version first, so the join with versions moves them no further.
    """
    same = [*VERSION_KEYS, "company_name", "company_token", "segment", "posting_id"]
    return (snap.select(*same, "snapshot_date").repartition(*VERSION_KEYS).groupBy(*same)
            .agg(F.collect_list(F.struct("snapshot_date")).alias("days")))


def by_day(listed: DataFrame) -> DataFrame:
    """One row for each of the ``days`` of ``listed_versions``, ready to be written by day.

    Rows are brought together by week and only then repeated for each day, so
    a version is moved once a week.
    """
    def week(day: Column) -> Column:
        return F.trunc(day["snapshot_date"], "week")

    weeks = listed.select("*", F.explode(F.array_distinct(F.transform("days", week))).alias("_week"))
    days = F.filter("days", lambda day: week(day).eqNullSafe(F.col("_week")))
    return weeks.withColumn("days", days).hint("rebalance", "_week").select("*", F.inline("days")).drop("days", "_week")


def postings_of_versions(snap: DataFrame, versions: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """The enriched table of ``keyed_snapshots`` rows and ``payload_versions``; NULL descriptions if those lack them.

    Of ``listed_versions``, it has no ``snapshot_date``. ``keep`` names further columns of either to carry along.
    """
    joined = snap.select(*VERSION_KEYS, *[c for c in [*RAW_COLUMNS, *keep] if c != "ats" and c in snap.columns]) \
        .join(versions, VERSION_KEYS, "inner")
    cols = {c: F.col(c) for c in STAGING_COLUMNS if c != "posting_key" and c in joined.columns}
    if "description_text" not in versions.columns:
        cols["description_text"] = _null("string")
    return joined.select(
        staging_key().alias("posting_key"),
        *[cols[c].alias(c) for c in STAGING_COLUMNS[1:] if c in cols],
        role_key().alias("requisition_key"),
        "seniority_band", "is_people_leadership", "job_family", *keep)
