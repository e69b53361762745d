"""Sinks: published marts queryable by name, and file exports."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from boardloom.session import new_work_dir, settings
from boardloom.sources.tables import JSON_TIMESTAMP_FORMAT


def write_table(df: DataFrame, path: str, partition_by: str | None = None,
                required: Iterable[str] = ()) -> dict[str, int]:
    """Write a table as compressed Parquet, replacing what was there.

    Returns how many rows hold NULL in each of the ``required`` columns. They
    are counted as they are written, after the last shuffle, so a lost
    executor's rows count once and the table need not be read again.
    """
    if partition_by:
        df = df.hint("rebalance", partition_by)
    nulls, counts = Observation(), [F.count_if(F.col(c).isNull()).alias(c) for c in required]
    writer = (df.observe(nulls, *counts) if counts else df).write.mode("overwrite").option("compression", "zstd")
    (writer.partitionBy(partition_by) if partition_by else writer).parquet(path)
    return nulls.get if counts else {}


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a fresh folder below the shared checkpoint root and read back."""
    path = f"{new_work_dir(df.sparkSession, name)}/{name}"
    write_table(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def register_tables(spark: SparkSession, paths: dict[str, str], schema: str) -> None:
    """Name written Parquet tables in the catalog, as ``schema.name``, in place of earlier ones.

    The names last as long as the session's catalog does: beyond the session,
    and with a metastore beyond the application. The files stay where they are.
    A name that exists moves to the new files in one step, so a reader always
    finds it. Only if its columns have changed, or if the catalog lists its
    partitions, is it dropped and made anew.
    """
    spark.sql(f"CREATE SCHEMA IF NOT EXISTS {schema}")
    for name, path in paths.items():
        table = f"{schema}.{name}"
        columns = spark.read.parquet(path).dtypes
        if spark.catalog.tableExists(table):
            listed = spark.sql(f"DESCRIBE EXTENDED {table}").filter("col_name = 'Partition Provider' AND data_type = 'Catalog'")
            if spark.table(table).dtypes == columns and listed.isEmpty():
                quoted = path.replace("'", "\\'")
                spark.sql(f"ALTER TABLE {table} SET LOCATION '{quoted}'")
                continue
            spark.sql(f"DROP TABLE {table}")
        # Partitions listed in the catalog would keep their old places; without a list, they are found in the folder.
        with settings(spark, {"spark.sql.hive.manageFilesourcePartitions": "false"}):
            spark.catalog.createTable(table, path=path, source="parquet")


def publish_marts(spark: SparkSession, tables: dict[str, DataFrame], views: dict[str, DataFrame],
                  folder: str, partition_by: dict[str, str] | None = None, schema: str = "marts") -> DataFrame:
    """Write ``tables`` under ``folder``, register them and ``views`` by name.

    Tables last in the catalog as ``schema.name``; within this session the
    bare name will do. Views stay lazy. Returns one row per name with its
    kind and the row count of ``SELECT *`` on that name.
    """
    from concurrent.futures import ThreadPoolExecutor

    partition_by = partition_by or {}

    def write(name: str) -> None:
        write_table(tables[name], f"{folder.rstrip('/')}/{name}", partition_by.get(name))

    # The tables are independent jobs; run them side by side.
    with ThreadPoolExecutor(max_workers=4) as pool:
        list(pool.map(write, tables))
    register_tables(spark, {name: f"{folder.rstrip('/')}/{name}" for name in tables}, schema)
    for name in tables:
        spark.table(f"{schema}.{name}").createOrReplaceTempView(name)
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    rows = [(name, "table") for name in tables] + [(name, "view") for name in views]
    counts = [spark.sql(f"SELECT '{n}' AS name, '{k}' AS kind, count(*) AS rows FROM {n}")
              for n, k in rows]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def export(df: DataFrame, path: str, fmt: str) -> None:
    """Write a result as JSON records (NULLs kept) or as CSV with a header.

    CSV cannot hold arrays, so array columns are joined with ``|``.
    """
    if fmt == "json":
        (df.write.mode("overwrite").option("ignoreNullFields", "false")
         .option("timestampFormat", JSON_TIMESTAMP_FORMAT).json(path))
    elif fmt == "csv":
        flat = df.select(*[F.array_join(F.col(f.name), "|").alias(f.name)
                           if f.dataType.typeName() == "array" else F.col(f.name)
                           for f in df.schema.fields])
        flat.write.mode("overwrite").option("header", "true").option("escape", '"').csv(path)
    else:
        raise ValueError(f"unknown export format {fmt!r}")
