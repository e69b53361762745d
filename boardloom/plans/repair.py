"""Making an inconsistent store loadable again."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardloom.sources.history import VERSION_KEY, rehydrate, require_reconciled, single_versions
from boardloom.sources.landing import explode_postings
from boardloom.sources.sinks import stored, write_table
from boardloom.sources.store import import_store, read_store_payloads, read_store_snapshots
from boardloom.sources.tables import PAYLOAD_COLUMNS, SNAPSHOT_COLUMNS


def repair_store(snapshots: DataFrame, payloads: DataFrame, envelopes: DataFrame, folder: str) -> DataFrame:
    """Write a sound store and its raw postings under ``folder``; what became of each day's rows.

    A snapshot row without a stored payload version is recovered if any
    landed envelope holds that version, which then joins the store. The rest
    go to ``folder/quarantine`` unchanged. The repaired store must reconcile,
    or the load stops before ``folder/raw_postings`` is written. Repairing a
    repaired store changes nothing.
    """
    spark = snapshots.sparkSession
    keyed = F.col("posting_key").isNotNull()
    known = payloads.filter(keyed).select(*VERSION_KEY).distinct().withColumn("_stored", F.lit(True))
    landed = explode_postings(envelopes).filter(keyed)
    found = landed.select(*VERSION_KEY).distinct().withColumn("_landed", F.lit(True))
    state = F.when(F.col("_stored"), "sound").when(F.col("_landed"), "recovered").otherwise("quarantined")
    rows = stored(snapshots.join(known, VERSION_KEY, "left").join(found, VERSION_KEY, "left")
                  .select(*SNAPSHOT_COLUMNS, state.alias("state")), "judged-snapshots")

    lost = (rows.filter("state = 'recovered'").groupBy(*VERSION_KEY)
            .agg(F.min("snapshot_date").alias("first_seen_date")))
    recovered = (landed.join(lost.select(*VERSION_KEY), VERSION_KEY, "left_semi").groupBy(*VERSION_KEY)
                 .agg(F.any_value("payload").alias("payload")).join(lost, VERSION_KEY).select(*PAYLOAD_COLUMNS))
    write_table(rows.filter("state = 'quarantined'").select(*SNAPSHOT_COLUMNS), f"{folder}/quarantine")
    import_store(rows.filter("state != 'quarantined'"), single_versions(payloads).unionByName(recovered),
                 f"{folder}/store")

    repaired = read_store_snapshots(spark, f"{folder}/store"), read_store_payloads(spark, f"{folder}/store")
    require_reconciled(*repaired)
    # Divided as the join leaves them; by day, a text would be moved again for each day that lists it.
    write_table(rehydrate(*repaired), f"{folder}/raw_postings")
    loaded = (spark.read.parquet(f"{folder}/raw_postings").groupBy("snapshot_date")
              .agg(F.count(F.lit(1)).alias("loaded")))
    return (rows.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("snapshot_rows"), F.count_if(F.col("state") == "recovered").alias("recovered"),
        F.count_if(F.col("state") == "quarantined").alias("quarantined"))
        .join(loaded, "snapshot_date", "left")
        .select("snapshot_date", "snapshot_rows", "recovered", "quarantined",
                F.coalesce("loaded", F.lit(0)).alias("loaded")))
