"""The whole daily run: capture, store, build and test, then release all of it or nothing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardloom.operators import quality
from boardloom.plans.day_checks import checked_days
from boardloom.plans.growing import GrowingWarehouse, put_days, put_payloads
from boardloom.sources import history
from boardloom.sources.landing import explode_postings, pack_envelopes, read_envelopes, write_envelopes
from boardloom.sources.sinks import stored
from boardloom.sources.store import unstored_payloads
from boardloom.sources.tables import ENVELOPE_READ


def failed_days(responses: DataFrame, packed: DataFrame, boards: DataFrame) -> DataFrame:
    """Fetch days on which more than half of the boards gave no envelope."""
    landed = packed.groupBy("snapshot_date").agg(F.count_distinct("company_token").alias("landed"))
    total = boards.agg(F.count(F.lit(1))).scalar()
    return (responses.select("snapshot_date").distinct().join(landed, "snapshot_date", "left")
            .filter((total - F.coalesce("landed", F.lit(0))) * 2 > total))


def daily_refresh(warehouse: GrowingWarehouse, responses: DataFrame, boards: DataFrame, envelopes: DataFrame,
                  taxonomy: DataFrame, landing: str) -> DataFrame:
    """Store the landed days and bring the marts up to date, if the outcome passes every test.

    ``envelopes`` holds what has landed besides ``responses``, whose
    envelopes are written to ``landing``. The store and the marts as they
    would become are written beside the old ones and tested. Only if no test
    fails are they released, all in one step; otherwise, or if the job stops
    before, readers keep both as they were.

    Returns the violations of every test, with ``committed``, the same in each row.
    """
    releases, spark = warehouse.releases, warehouse.spark
    release = releases.latest()
    write_envelopes(pack_envelopes(responses, boards), landing)
    fetched = read_envelopes(spark, landing)
    landed = envelopes.select(*[f.name for f in ENVELOPE_READ.fields]).unionByName(fetched)
    observations = stored(explode_postings(landed), "observations")
    days = {r[0] for r in landed.select("snapshot_date").distinct().collect()}
    with_rows = {r[0] for r in observations.select("snapshot_date").distinct().collect()}

    release = put_payloads(releases, release, unstored_payloads(observations, release.read(spark, "payloads")))
    release = warehouse.refreshed(put_days(releases, release, observations, days - with_rows))
    built = {name: warehouse.mart(release, name) for name in ("dim_posting", "dim_company")}
    snapshots, payloads = release.read(spark, "snapshots"), release.read(spark, "payloads")

    others = quality.check_dimensions(history.incomplete_postings(snapshots, payloads), taxonomy, built)
    release, facts = checked_days(warehouse, release, taxonomy)
    unsound = history.reconcile_store(snapshots, payloads).select(
        F.lit("store").alias("target"), F.lit("").alias("column"), F.lit("reconciled").alias("rule"),
        (F.col("orphan_rows") + F.col("duplicate_pairs")).alias("violations"))
    missed = failed_days(responses, fetched, boards).agg(F.count(F.lit(1)).alias("violations")).select(
        F.lit("responses").alias("target"), F.lit("").alias("column"), F.lit("majority_failed").alias("rule"),
        "violations")
    results = stored(others.unionByName(facts).unionByName(unsound).unionByName(missed), "test-results")

    passed = results.filter("violations > 0").isEmpty()
    if passed:
        releases.commit(release)
    return results.withColumn("committed", F.lit(passed))
