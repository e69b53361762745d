"""Every query as a function of a session and a folder of input tables.

The folder holds the store (``snapshots``, ``payloads``), the landing
inputs (``boards``, ``responses``, ``envelopes``) and the taxonomy
(``skills``) as Parquet. Queries that write (stores, marts, exports,
streams) do so in a fresh folder under the session's checkpoint root and
return what they read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardloom.functions.text import html_to_text as clean_html
from boardloom.operators import analytics, classify, market, marts as M, quality
from boardloom.operators import skills as K
from boardloom.plans import capture, refresh, repair, warehouse as W
from boardloom.session import new_work_dir
from boardloom.sources import history, landing, store as S
from boardloom.sources.buckets import BucketedStore
from boardloom.sources.sinks import write_table
from boardloom.sources.tables import ENVELOPES, JSON_TIMESTAMP_FORMAT, Store, default_skills
from boardloom.streaming import jobs as streams

AS_OF_DEFAULT = dt.date(2026, 11, 15)
UPSERT_START = dt.date(2026, 11, 20)
RECAPTURE_DAY = dt.date(2026, 12, 1)
# Most boards failed on this day.
FAILED_DAY = dt.date(2026, 11, 3)


def _wh(spark: SparkSession, folder: str, as_of=None) -> W.Warehouse:
    return W.Warehouse.from_folder(spark, folder, as_of, materialize=True)


def _written(df: DataFrame, spark: SparkSession, name: str, partition_by: str | None = None) -> DataFrame:
    path = f"{new_work_dir(spark, name)}/{name}"
    write_table(df, path, partition_by)
    return spark.read.parquet(path).select(*df.columns)


# ---- landing and store ----

def pack_envelopes(spark, folder):
    """Envelopes from the fetched responses, landed as JSON files and read back."""
    st = Store(spark, folder)
    path = f"{new_work_dir(spark, 'envelopes')}/landing"
    landing.write_envelopes(landing.pack_envelopes(st.responses, st.boards), path)
    return (spark.read.schema(ENVELOPES).option("timestampFormat", JSON_TIMESTAMP_FORMAT)
            .json(path).select(*landing.ENVELOPE_COLUMNS))


def board_health(spark, folder):
    """Which boards of the registry still answer, and for how long silent ones have been missing."""
    st = Store(spark, folder)
    return landing.board_health(st.boards, landing.pack_envelopes(st.responses, st.boards), st.snapshots)


def board_coverage(spark, folder):
    """Per landed day: registry boards, boards landed and skipped, postings, majority flag."""
    st = Store(spark, folder)
    return landing.board_coverage(st.boards, st.envelopes)


def read_envelopes(spark, folder):
    """The envelope table scanned with the fixed seven-column schema."""
    return landing.read_envelopes(spark, f"{folder.rstrip('/')}/envelopes.parquet", "parquet")


def explode_postings(spark, folder):
    """One observation per listed posting, with its key and content hash."""
    return landing.explode_postings(Store(spark, folder).envelopes)


def payload_quarantine(spark, folder):
    """Landed postings that cannot be keyed, written apart from the store."""
    rows = landing.payload_quarantine(Store(spark, folder).envelopes)
    return _written(rows, spark, "quarantine")


def payload_field_coverage(spark, folder):
    """Per vendor and staged field: postings and how many lack the field."""
    return landing.payload_field_coverage(Store(spark, folder).envelopes)


def write_snapshot(spark, folder):
    """The store after replacing the snapshot days landed in the envelopes."""
    st, store = Store(spark, folder), f"{new_work_dir(spark, 'write-snapshot')}/store"
    S.write_snapshot_days(st.snapshots, store)
    S.write_snapshot(st.envelopes, store)
    return S.read_store_snapshots(spark, store)


def new_payloads(spark, folder):
    """Landed payload versions the store does not hold yet."""
    st = Store(spark, folder)
    return S.new_payloads(landing.explode_postings(st.envelopes), st.payloads)


def persist_history(spark, folder):
    """Persist all landed days beside the stored ones; postings and new versions per day."""
    st = Store(spark, folder)
    return S.persist_history(st.envelopes, f"{new_work_dir(spark, 'persist')}/store", st.payloads)


def daily_capture(spark, folder):
    """Land one fetch day's responses and persist them; the day's landing statistics."""
    work, st = new_work_dir(spark, "capture"), Store(spark, folder)
    return capture.daily_capture(spark, st.responses, st.boards, f"{work}/store", f"{work}/landing",
                                 stored_elsewhere=st.payloads)


def recapture_boards(spark, folder, only="greenhouse", day=RECAPTURE_DAY):
    """Land chosen boards again for one day and store it anew; the day's stored rows."""
    work, st = new_work_dir(spark, "recapture"), Store(spark, folder)
    today = F.col("snapshot_date") == F.lit(day)
    S.write_snapshot_days(st.snapshots.filter(today), f"{work}/store")
    landing.write_envelopes(st.envelopes.filter(today), f"{work}/landing")
    rows = capture.recapture_boards(spark, st.responses, st.boards, f"{work}/store", f"{work}/landing", day, only,
                                    st.payloads)
    return rows.drop("payload_hash")


def repair_store(spark, folder):
    """Recover lost payload versions and quarantine snapshot rows beyond recovery; rows per day."""
    st = Store(spark, folder)
    return repair.repair_store(st.snapshots, st.payloads, st.envelopes, new_work_dir(spark, "repair"))


def stream_persist_envelopes(spark, folder):
    """Stream the envelopes into the store, beside the days it has; the snapshot rows of streamed days."""
    work = new_work_dir(spark, "stream-persist")
    store = f"{work}/store"
    streams.persist_envelope_stream(spark, streams.envelope_stream(spark, folder), store, work,
                                    Store(spark, folder).payloads)
    return streams.streamed_snapshot_rows(spark, store, work)


def stream_open_postings_by_company(spark, folder):
    """Stream the snapshot rows; listings and distinct postings per day and company."""
    work = new_work_dir(spark, "stream-counts")
    streams.count_snapshot_stream(spark, streams.snapshot_stream(spark, folder), work)
    return streams.open_postings_by_company(spark, work)


def stream_new_posting_alerts(spark, folder, families=market.DATA_FAMILIES):
    """Stream the envelopes; postings in data roles that the store does not know, each once."""
    return streams.alert_stream(spark, streams.envelope_stream(spark, folder), Store(spark, folder).snapshots, families,
                                new_work_dir(spark, "alerts"))


def rehydrate(spark, folder):
    """Raw postings: each snapshot row with the payload version it names."""
    return _wh(spark, folder).raw


def rehydrate_in_place(spark, folder, stored_to=UPSERT_START):
    """Raw postings from a store in buckets that later days were added to; no text moves to its snapshot rows."""
    st, path = Store(spark, folder), new_work_dir(spark, "buckets")
    store = BucketedStore(spark, path.rsplit("/", 1)[-1].replace("-", "_"), path)
    store.add(st.snapshots.filter(F.col("snapshot_date") <= F.lit(stored_to)), st.payloads)
    store.add(st.snapshots, st.payloads)
    return history.rehydrate(store.snapshots, store.payloads)


def reconcile_store(spark, folder):
    """One row checking that every snapshot row finds exactly one payload version."""
    st = Store(spark, folder)
    return history.reconcile_store(st.snapshots, st.payloads)


def store_summary(spark, folder):
    """Rows, companies, days, first and last day of the raw postings."""
    return history.store_summary(_wh(spark, folder).raw)


def daily_store_stats(spark, folder):
    """Per stored day: postings listed and payload versions first stored."""
    st = Store(spark, folder)
    return history.daily_store_stats(st.snapshots, st.payloads)


def posting_versions(spark, folder):
    """When each content version of each posting was live, numbered in order."""
    return history.posting_versions(Store(spark, folder).snapshots)


def duplicate_listings(spark, folder):
    """(day, posting) pairs a board listed more than once."""
    return history.duplicate_listings(Store(spark, folder).snapshots)


def orphan_snapshots(spark, folder):
    """Snapshot rows that name no stored payload version."""
    st = Store(spark, folder)
    return history.orphan_snapshots(st.snapshots, st.payloads)


def content_churn_by_company(spark, folder):
    """Per company: postings, edited postings and content versions."""
    return history.content_churn_by_company(Store(spark, folder).snapshots)


# ---- staging and enrichment ----

def normalize_greenhouse(spark, folder):
    """Greenhouse raw postings in the staging shape."""
    return _wh(spark, folder).stg_greenhouse


def normalize_ashby(spark, folder):
    """Ashby raw postings in the staging shape."""
    return _wh(spark, folder).stg_ashby


def html_to_text(spark, folder):
    """Cleaned description text of every payload with a content field."""
    payloads = Store(spark, folder).payloads
    has_content = F.array_contains(F.json_object_keys("payload"), "content")
    return (payloads.filter(F.coalesce(has_content, F.lit(False)))
            .select("posting_key", "payload_hash",
                    clean_html(F.get_json_object("payload", "$.content")).alias("description_text")))


def union_sources(spark, folder):
    """Both vendors' staging rows in one table."""
    return _wh(spark, folder).union


def assign_requisitions(spark, folder):
    """Role key of every staged posting-day."""
    return _wh(spark, folder).union.select(
        "posting_key", "snapshot_date", "company_token", "title",
        classify.requisition_key().alias("requisition_key"))


def _titles(spark, folder) -> DataFrame:
    return _wh(spark, folder).union.select("title").distinct()


def classify_seniority(spark, folder):
    """Seniority band of every distinct staged title."""
    return classify.classify_seniority(_titles(spark, folder))


def flag_leadership(spark, folder):
    """People-leadership flag of every distinct staged title."""
    return classify.flag_leadership(_titles(spark, folder))


def classify_job_family(spark, folder):
    """Job family of every distinct staged title."""
    return classify.classify_job_family(_titles(spark, folder))


def enrich_postings(spark, folder):
    """Staging rows with role key, seniority, leadership flag and job family."""
    return _wh(spark, folder).enriched


def title_changes(spark, folder):
    """Days on which a posting's title changed, with old and new title."""
    return analytics.title_changes(_wh(spark, folder).enriched_thin)


# ---- marts ----

def latest_attributes(spark, folder):
    """Each posting's row on its latest snapshot day."""
    return _wh(spark, folder).latest


def posting_lifecycle(spark, folder):
    """First and last day seen and days observed per posting."""
    return _wh(spark, folder).lifecycle


def dim_posting(spark, folder):
    """The posting dimension, written as a table and read back."""
    return _written(M.dim_posting(_wh(spark, folder).enriched_thin), spark, "dim_posting")


def dim_company(spark, folder):
    """The company dimension of the latest day, written as a table and read back."""
    return _written(M.dim_company(_wh(spark, folder).enriched_latest), spark, "dim_company")


def fct_posting_snapshot(spark, folder):
    """The daily posting fact with role weights, written by day and read back."""
    return _written(M.fct_posting_snapshot(_wh(spark, folder).enriched_thin), spark,
                    "fct_posting_snapshot", "snapshot_date")


def fct_posting_skill(spark, folder):
    """The skill bridge, written by day and read back."""
    wh = _wh(spark, folder)
    bridge = K.fct_posting_skill(wh.snapshots, wh.payloads, wh.taxonomy_rows)
    return _written(bridge, spark, "fct_posting_skill", "snapshot_date")


def company_history(spark, folder):
    """The company hiring profile for every stored day."""
    return M.company_history(_wh(spark, folder).enriched_thin)


def warehouse_build(spark, folder):
    """The daily warehouse job: build, check and (if clean) publish the marts."""
    st = Store(spark, folder)
    return W.build_warehouse(spark, st.snapshots, st.payloads, st.skills,
                             new_work_dir(spark, "warehouse"))


def publish_marts(spark, folder):
    """Write the marts as tables and register marts and staging by name."""
    return W.publish(spark, _wh(spark, folder), f"{new_work_dir(spark, 'published')}/marts")


def mart_catalog(spark, folder):
    """Publish the marts as lasting tables; type, missing and distinct values of each column."""
    W.publish(spark, _wh(spark, folder), f"{new_work_dir(spark, 'published')}/marts")
    columns = W.mart_catalog(spark.newSession())  # sees lasting tables only
    return spark.createDataFrame(columns.collect(), columns.schema)


def rebuild_as_of(spark, folder, as_of=AS_OF_DEFAULT):
    """The posting dimension of the warehouse as it was on a past day."""
    built, _ = W.write_marts(_wh(spark, folder, as_of), f"{new_work_dir(spark, 'as-of')}/{as_of}")
    return built["dim_posting"].select(*M.DIM_POSTING_COLUMNS)


# ---- checks ----

def check_columns(spark, folder):
    """Violation counts of the declared column rules."""
    wh = W.Warehouse.from_folder(spark, folder)
    return wh.check_columns(*W.write_marts(wh, new_work_dir(spark, "checked")))


def check_invariants(spark, folder):
    """Violation counts of the three table rules."""
    return _wh(spark, folder).check_invariants()


def check_not_null(spark, folder):
    """Posting dimension rows without a title."""
    return quality.not_null(_wh(spark, folder).dim_posting, "title") \
        .select("posting_key", "company_token", "last_seen_date")


def check_unique(spark, folder):
    """Taxonomy skill names held by more than one row."""
    return quality.unique(Store(spark, folder).skills, "skill")


def check_accepted_values(spark, folder):
    """Taxonomy confidence values outside the accepted list."""
    return quality.accepted_values(Store(spark, folder).skills, "confidence",
                                   quality.ACCEPTED_CONFIDENCE)


def check_relationships(spark, folder):
    """Postings whose company is missing from the company dimension."""
    wh = _wh(spark, folder)
    return quality.relationships(wh.dim_posting, "company_token", wh.dim_company) \
        .select("posting_key", "company_token")


def check_posting_grain(spark, folder):
    """(posting, day) pairs repeated in the daily fact."""
    return quality.grain(_wh(spark, folder).fct_posting_snapshot, ["posting_key", "snapshot_date"])


def check_skill_grain(spark, folder):
    """(posting, skill, day) triples repeated in the skill bridge."""
    return quality.grain(_wh(spark, folder).fct_posting_skill,
                         ["posting_key", "skill", "snapshot_date"])


def check_requisition_weights(spark, folder):
    """(day, role) groups whose weights do not sum to one."""
    return quality.requisition_weights(_wh(spark, folder).fct_posting_snapshot)


# ---- reports ----


# ---- analytics ----

def skill_demand_by_day(spark, folder):
    """Distinct postings and companies asking for each skill, per day."""
    return analytics.skill_demand_by_day(_wh(spark, folder).fct_posting_skill)


def requisition_demand_by_day(spark, folder):
    """Postings and roles per day, company and job family."""
    return analytics.requisition_demand_by_day(_wh(spark, folder).fct_posting_snapshot)


def postings_opened_closed_by_day(spark, folder):
    """Per day: postings listed, newly opened and closed."""
    wh = _wh(spark, folder)
    return analytics.postings_opened_closed_by_day(wh.enriched_thin, wh.lifecycle)


def reopened_postings(spark, folder):
    """Postings missing on some days between first and last sighting."""
    return analytics.reopened_postings(_wh(spark, folder).lifecycle)


def family_seniority_matrix(spark, folder):
    """Open postings per job family, one column per seniority band."""
    return analytics.family_seniority_matrix(_wh(spark, folder).dim_posting)


def skill_cooccurrence(spark, folder):
    """Skill pairs asked for together in postings of the latest day."""
    return analytics.skill_cooccurrence(_wh(spark, folder).skills_latest)


def skill_share_by_family(spark, folder):
    """Share of each family's open postings asking for each skill."""
    wh = _wh(spark, folder)
    return analytics.skill_share_by_family(wh.fct_posting_skill, wh.fct_posting_snapshot)


def pay_disclosure_by_segment(spark, folder):
    """Open postings disclosing pay, by segment and vendor."""
    return analytics.pay_disclosure_by_segment(_wh(spark, folder).dim_posting)


def remote_share_by_family(spark, folder):
    """Remote share of open postings per job family."""
    return analytics.remote_share_by_family(_wh(spark, folder).dim_posting)


def requisition_fanout(spark, folder):
    """Postings and locations per role on the latest day."""
    return analytics.requisition_fanout(_wh(spark, folder).enriched_latest)


def time_to_close_by_family(spark, folder):
    """Closed postings, mean, lower median and longest time open per family."""
    return analytics.time_to_close_by_family(_wh(spark, folder).dim_posting)


def days_open_quantiles(spark, folder):
    """Sketch-based 50th and 90th percentile of time open per family."""
    return analytics.days_open_quantiles(_wh(spark, folder).dim_posting)


def approx_distinct_postings_per_skill(spark, folder):
    """Sketch estimate of distinct postings per skill over all days."""
    return analytics.approx_distinct_postings_per_skill(_wh(spark, folder).fct_posting_skill)


def board_listing_changes(spark, folder):
    """Per board and landed day: listings and the change since its last landed day."""
    return analytics.board_listing_changes(Store(spark, folder).snapshots)


def skill_trend_by_week(spark, folder):
    """Distinct postings per skill and week, with the change on the week before."""
    return analytics.skill_trend_by_week(_wh(spark, folder).fct_posting_skill)


def relisted_postings(spark, folder, within_days=30):
    """Postings that closed and came back under a new id within so many days."""
    return analytics.relisted_postings(_wh(spark, folder).enriched_thin, within_days)


def posting_events(spark, folder):
    """Change feed: when each posting opened, was edited, closed and reopened."""
    return analytics.posting_events(Store(spark, folder).snapshots)


def pay_by_role(spark, folder):
    """Median pay ranges of open postings, by job family and seniority."""
    return analytics.pay_by_role(_wh(spark, folder).dim_posting)


def posting_survival(spark, folder):
    """Share of each job family's postings that stay up longer than so many days."""
    return market.posting_survival(_wh(spark, folder).dim_posting)


def company_tech_stack(spark, folder):
    """Skills each company has asked for, since when, and whether it still does."""
    wh = _wh(spark, folder)
    return market.company_tech_stack(wh.fct_posting_skill, wh.enriched_thin)


def market_shift(spark, folder, before=None, after=None):
    """Shares of open roles by family, seniority and skill on two days, by default the first and the last."""
    wh = _wh(spark, folder)
    first, last = wh.first_and_last_day()
    return market.market_shift(wh.snap, wh.payloads, wh.taxonomy_rows, before or first, after or last)


def taxonomy_gaps(spark, folder):
    """Terms that open data roles ask for and the taxonomy misses."""
    wh = _wh(spark, folder)
    last = wh.first_and_last_day()[1]
    return market.taxonomy_gaps(wh.latest.filter(F.col("snapshot_date") == F.lit(last)), wh.taxonomy_rows)


def compare_taxonomies(spark, folder):
    """What switching between the default taxonomy and the folder's would change, per skill."""
    wh = _wh(spark, folder)
    return market.compare_taxonomies(wh.snap, wh.payloads, default_skills(spark), wh.taxonomy)
