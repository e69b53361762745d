"""A role that holds most rows of a day is split over several tasks."""

from __future__ import annotations

from pyspark.sql import functions as F

from boardloom.operators.marts import fct_posting_snapshot
from boardloom.sources.sinks import stored

SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20KB",
}


def test_hot_role_is_split(spark):
    n = F.col("id")
    role = F.when(n % 4 > 0, "hot").otherwise(F.concat(F.lit("role "), n % 1000))
    rows = stored(spark.range(0, 100_000, 1, 16).select(
        F.concat(F.lit("a:"), n).alias("posting_key"), role.alias("requisition_key"),
        F.lit("2026-03-01").cast("date").alias("snapshot_date"), F.lit("a").alias("company_token"),
        F.sha1(n.cast("string")).alias("job_family"), F.lit("Mid").alias("seniority_band"),
        F.lit(False).alias("is_people_leadership"), F.lit(False).alias("is_remote"),
        F.lit(None).cast("string").alias("compensation_summary")), "hot-role")
    before = {name: spark.conf.get(name, None) for name in SETTINGS}
    for name, value in SETTINGS.items():
        spark.conf.set(name, value)
    try:
        fact = fct_posting_snapshot(rows)
        found = fact.collect()
        plan = fact._jdf.queryExecution().executedPlan().toString()
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    assert "skew=true" in plan
    hot = [r["requisition_weight"] for r in found if r["requisition_key"] == "hot"]
    assert len(found) == 100_000 and set(hot) == {1 / 75_000} and len(hot) == 75_000
