"""Tests of a growing warehouse in which days that have been tested are not read again."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardloom.operators import quality
from boardloom.plans.growing import GrowingWarehouse
from boardloom.plans.warehouse import MART_NAMES
from boardloom.sources.releases import Release

FINDINGS = "findings"


def checked_days(warehouse: GrowingWarehouse, release: Release, taxonomy: DataFrame) -> tuple[Release, DataFrame]:
    """Test the daily facts of ``release`` on each day on which they are new.

    What breaks a rule is kept by day in the table ``findings`` of the
    release that is returned, not committed. A day is tested once: later days
    only add postings to the dimension. If a tested day has changed or gone,
    the dimension has been built anew, and all days are tested again. The
    second value has one row for each rule, with its violations on all days.
    """
    facts = [name for name in MART_NAMES if name.startswith("fct_")]
    days = {day for name in facts for day in release.parts(name)}
    now = {day: [release.parts(name).get(day, []) for name in facts] for day in days}
    tested = json.loads(release.notes.get("tested", "{}"))
    due = {day for day in days if now[day] != tested.get(day)}
    if tested.keys() - days or due & tested.keys():
        due = days

    marts = {name: release.read(warehouse.spark, name, due) for name in facts}
    rules = quality.fact_rules({**marts, "dim_posting": warehouse.mart(release, "dim_posting")}, taxonomy)
    if due or tested.keys() - days or FINDINGS not in release.schemas:
        found = quality.findings(rules)
        added = warehouse.releases.write(found, FINDINGS, F.col("snapshot_date"))
        release = release.with_parts(FINDINGS, found.schema, added, due | (tested.keys() - days))
    release = release.with_notes(tested=json.dumps(now, sort_keys=True))
    return release, quality.total_findings(rules, release.read(warehouse.spark, FINDINGS))
