"""The warehouse of one store: staging, enrichment, marts, checks, publishing.

``Warehouse`` builds every table lazily from the store's two tables and
the taxonomy and shares them between reports. ``build_warehouse`` is the
daily job: reconcile the store, materialise the enriched table once,
write the four marts, run every check, and publish only a clean build.
"""

from __future__ import annotations

from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from boardloom.operators import marts, normalize, quality, skills
from boardloom.plans.concurrent import run_all
from boardloom.sources import history
from boardloom.sources.sinks import publish_marts, register_tables, stored, write_table
from boardloom.sources.tables import Store

MART_NAMES = ["dim_posting", "dim_company", "fct_posting_snapshot", "fct_posting_skill"]
VIEW_NAMES = ["stg_greenhouse__postings", "stg_ashby__postings", "int_postings__unioned"]
MART_PARTITIONS = {"fct_posting_snapshot": "snapshot_date", "fct_posting_skill": "snapshot_date"}
#: The catalog schema in which published marts are found by name.
MART_SCHEMA = "marts"
#: NULLs by mart and column.
NullCounts = dict[str, dict[str, int]]


class Warehouse:
    """Tables of one store, optionally as of a past date.

    Tables are built on first use. With ``materialize`` each shared table
    (the thin enriched table and the marts) is checkpointed to the
    session's reliable checkpoint folder when first built, so reports that
    read a mart several times, or take its latest day as a scalar, do not
    recompute it, and lineage stays short.
    """

    def __init__(self, snapshots: DataFrame, payloads: DataFrame, taxonomy: DataFrame,
                 as_of=None, materialize: bool = False):
        self.snapshots = snapshots
        self.payloads = payloads
        self.taxonomy = taxonomy
        self.as_of = as_of
        self.materialize = materialize

    @classmethod
    def from_folder(cls, spark: SparkSession, folder: str, as_of=None,
                    materialize: bool = False) -> "Warehouse":
        st = Store(spark, folder)
        return cls(st.snapshots, st.payloads, st.skills, as_of, materialize)

    def _keep(self, df: DataFrame) -> DataFrame:
        return df.checkpoint(eager=True) if self.materialize else df

    @cached_property
    def raw(self) -> DataFrame:
        return history.rehydrate(self.snapshots, self.payloads, self.as_of)

    @cached_property
    def stg_greenhouse(self) -> DataFrame:
        return normalize.normalize_greenhouse(self.raw)

    @cached_property
    def stg_ashby(self) -> DataFrame:
        return normalize.normalize_ashby(self.raw)

    @cached_property
    def union(self) -> DataFrame:
        return normalize.enrich_postings(self.snapshots, self.payloads, self.as_of) \
            .select(*normalize.STAGING_COLUMNS)

    @cached_property
    def enriched(self) -> DataFrame:
        return normalize.enrich_postings(self.snapshots, self.payloads, self.as_of)

    @cached_property
    def enriched_thin(self) -> DataFrame:
        """The enriched table without descriptions, which every mart reads."""
        return self._keep(normalize.enrich_postings(self.snapshots, self.payloads, self.as_of,
                                                    with_text=False))

    @cached_property
    def snap(self) -> DataFrame:
        return normalize.keyed_snapshots(self.snapshots, self.as_of)

    @cached_property
    def enriched_latest(self) -> DataFrame:
        """The rows of ``enriched_thin`` on its latest day; other days are not read with their attributes."""
        day = normalize.latest_day(self.snap, self.payloads)
        return normalize.enrich_postings(self.snap.filter(F.col("snapshot_date") == F.lit(day)), self.payloads,
                                         with_text=False)

    @cached_property
    def latest(self) -> DataFrame:
        """Each posting's enriched row on its latest day; its text is joined once that row is chosen."""
        rows = marts.latest_listings(self.snap, self.payloads)
        versions = normalize.payload_versions(history.single_versions(self.payloads))
        return normalize.postings_of_versions(rows, versions)

    def first_and_last_day(self) -> tuple:
        """The first and the last day with an enriched row, found from keys alone."""
        return normalize.day_range(self.snap, self.payloads)

    @cached_property
    def skills_latest(self) -> DataFrame:
        """The rows of the skill bridge on its latest day."""
        matches = skills.version_skills(self.payloads, self.taxonomy_rows)
        matches = stored(matches, "version-skills") if self.materialize else matches
        day = normalize.latest_day(self.snap, matches)
        return self._keep(skills.skill_bridge(self.snap.filter(F.col("snapshot_date") == F.lit(day)), matches))

    @cached_property
    def taxonomy_rows(self) -> list[dict]:
        return skills.load_taxonomy(self.taxonomy)

    @cached_property
    def lifecycle(self) -> DataFrame:
        return marts.posting_lifecycle(self.enriched_thin)

    @cached_property
    def dim_posting(self) -> DataFrame:
        return self._keep(marts.dim_posting(self.enriched_thin))

    @cached_property
    def dim_company(self) -> DataFrame:
        return self._keep(marts.dim_company(self.enriched_latest))

    @cached_property
    def fct_posting_snapshot(self) -> DataFrame:
        return self._keep(marts.fct_posting_snapshot(self.enriched_thin))

    @cached_property
    def fct_posting_skill(self) -> DataFrame:
        return self._keep(skills.fct_posting_skill(self.snapshots, self.payloads,
                                                   self.taxonomy_rows, self.as_of))

    def marts(self) -> dict[str, DataFrame]:
        return {name: getattr(self, name) for name in MART_NAMES}

    def views(self) -> dict[str, DataFrame]:
        return {"stg_greenhouse__postings": self.stg_greenhouse,
                "stg_ashby__postings": self.stg_ashby,
                "int_postings__unioned": self.enriched}

    def check_columns(self, built: dict[str, DataFrame] | None = None, nulls: NullCounts | None = None) -> DataFrame:
        """The column rules on these marts, or on those that ``write_marts`` has ``built``."""
        incomplete = history.incomplete_postings(self.snapshots, self.payloads, self.as_of)
        return quality.check_columns(incomplete, self.taxonomy, built or self.marts(), nulls)

    def check_invariants(self) -> DataFrame:
        return quality.check_invariants(self.fct_posting_snapshot, self.fct_posting_skill)


def write_marts(wh: Warehouse, folder: str) -> tuple[dict[str, DataFrame], NullCounts]:
    """Write the four marts under ``folder``; return them read back, and the NULLs in their required columns.

    Payload text is parsed, classified and matched once, into a table of
    versions. The enriched table without descriptions is written from it, and
    all three posting marts read that.
    """
    spark = wh.snapshots.sparkSession

    def kept(df: DataFrame, name: str) -> DataFrame:
        write_table(df, f"{folder}/{name}")
        return spark.read.schema(df.schema).parquet(f"{folder}/{name}")

    versions = kept(skills.tagged_versions(wh.payloads, wh.taxonomy_rows), "_versions")
    thin = kept(normalize.postings_of_versions(wh.snap, versions.drop("skills")), "_enriched")
    matches = versions.select("*", F.inline("skills")).drop("skills")
    built = {"dim_posting": marts.dim_posting(thin), "dim_company": marts.dim_company(thin),
             "fct_posting_snapshot": marts.fct_posting_snapshot(thin),
             "fct_posting_skill": skills.skill_bridge(wh.snap, matches)}

    def write(name: str, df: DataFrame):
        def job() -> tuple[DataFrame, dict[str, int]]:
            path = f"{folder}/{name}"
            nulls = write_table(df, path, MART_PARTITIONS.get(name), quality.REQUIRED[name])
            return spark.read.parquet(path), nulls
        return job

    written = run_all({name: write(name, df) for name, df in built.items()})
    return {name: df for name, (df, _) in written.items()}, {name: nulls for name, (_, nulls) in written.items()}


def publish_build(spark: SparkSession, folder: str, wh: Warehouse, schema: str) -> None:
    """Name the marts that ``write_marts`` wrote under ``folder``, and their staging, for SQL."""
    register_tables(spark, {name: f"{folder}/{name}" for name in MART_NAMES}, schema)
    for name, df in wh.views().items():
        df.createOrReplaceTempView(name)


def build_warehouse(spark: SparkSession, snapshots: DataFrame, payloads: DataFrame,
                    taxonomy: DataFrame, folder: str, schema: str = MART_SCHEMA) -> DataFrame:
    """The daily warehouse job; the store is only read.

    Returns one row per mart with its row count and ``failed_checks``, the
    number of column and table checks with violations. The build is
    published only when the store reconciles and no check fails: its marts
    then replace the tables in the catalog's ``schema``, and staging and
    enrichment become views. Otherwise earlier marts stay as they were.
    """
    rec = history.reconcile_store(snapshots, payloads).first()
    wh = Warehouse(snapshots, payloads, taxonomy)
    built, nulls = write_marts(wh, f"{folder}/build")
    cols = wh.check_columns(built, nulls)
    inv = quality.check_invariants(built["fct_posting_snapshot"], built["fct_posting_skill"])
    failed = quality.failed_checks(cols, inv)
    counts = run_all({name: df.count for name, df in built.items()})
    if failed == 0 and rec["passed"]:
        publish_build(spark, f"{folder}/build", wh, schema)
    return spark.createDataFrame([(n, counts[n], failed) for n in MART_NAMES],
                                 "mart string, rows long, failed_checks long")


def mart_catalog(spark: SparkSession, schema: str = MART_SCHEMA) -> DataFrame:
    """Every column of the published marts: type, rows, missing and distinct values.

    All columns of a table are counted in one pass. Equal values are counted
    together before they are shuffled, so a value that fills a column costs
    no more than a rare one.
    """
    parts = []
    for name in MART_NAMES:
        table = spark.table(f"{schema}.{name}")
        types = dict(table.dtypes)
        values = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("value"))
                                     for c in types]))
        seen = table.select(values.alias("v")).groupBy("v.column_name", "v.value").agg(F.count(F.lit(1)).alias("n"))
        counts = seen.groupBy("column_name").agg(
            F.sum("n").alias("rows"), F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
            F.count("value").alias("distinct_values"))
        columns = spark.createDataFrame([(name, *c) for c in types.items()],
                                        "table_name string, column_name string, data_type string")
        none = lambda c: F.coalesce(c, F.lit(0)).alias(c)
        parts.append(columns.join(counts, "column_name", "left").select(
            "table_name", "column_name", "data_type", none("rows"), none("nulls"), none("distinct_values")))
    return reduce(DataFrame.unionByName, parts)


def publish(spark: SparkSession, wh: Warehouse, folder: str) -> DataFrame:
    """Write the four marts as tables and register staging and enrichment as views."""
    return publish_marts(spark, wh.marts(), wh.views(), folder, MART_PARTITIONS, MART_SCHEMA)
