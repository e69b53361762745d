"""Helpers that several corpus operators share."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from boardloom.session import new_work_dir

#: Rows per Arrow batch sent to Python: whole texts of any length must fit in memory.
TEXT_ROWS_PER_BATCH = 256


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder.rstrip('/')}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the cluster's shared folder and read back, which cuts its lineage."""
    path = f"{new_work_dir(df.sparkSession, name)}/{name}"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def map_texts(df: DataFrame, rows: Callable[[dict[str, list]], dict[str, list]],
              schema: str) -> DataFrame:
    """Apply ``rows`` to batches of ``df``, given and returned as lists by column name."""
    df.sparkSession.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", TEXT_ROWS_PER_BATCH)
    out = df.sparkSession.createDataFrame([], schema).schema
    from pyspark.sql.pandas.types import to_arrow_schema
    arrow = to_arrow_schema(out)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            made = rows(batch.to_pydict())
            yield pa.RecordBatch.from_arrays(
                [pa.array(made[f.name], f.type) for f in arrow], schema=arrow)

    return df.mapInArrow(run, out)


def fold_of(doc_id: Column, folds: int) -> Column:
    """The fold, 0 to ``folds`` - 1, in which a document always falls."""
    return F.crc32(F.coalesce(doc_id.cast("string"), F.lit("")).cast("binary")) % folds


def numbered(df: DataFrame, key: str, order: list[str], name: str, chunks: int = 1024) -> DataFrame:
    """Number the rows of each ``key`` 0, 1, 2, ... without gathering a key in one task.

    Rows are dealt by the hash of ``order`` into ``chunks`` parts of their
    key. Each part is numbered by itself and starts where the parts before
    it end. ``df`` is read twice, so it should be a written table; ``key``
    holds no nulls.
    """
    df = df.withColumn("_chunk", F.pmod(F.xxhash64(*order), F.lit(chunks)).cast("int"))
    before = Window.partitionBy(key).orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    first = (df.groupBy(key, "_chunk").agg(F.count(F.lit(1)).alias("_rows"))
             .select(key, "_chunk", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_first")))
    rank = F.row_number().over(Window.partitionBy(key, "_chunk").orderBy(*order))
    return (df.join(first, [key, "_chunk"])
            .withColumn(name, F.col("_first") + rank - 1)
            .drop("_chunk", "_first"))


def row_key() -> Column:
    """A digest of a document's id and whole text, which only repeated rows share."""
    return F.md5(F.concat_ws(":", F.coalesce(F.col("doc_id").cast("string"), F.lit("none")), "text").cast("binary"))


def rows_with_keys(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose ``row_key`` is in ``keys``; a row repeated word for word stays once."""
    once = Window.partitionBy("row_key").orderBy(F.lit(1))
    return (docs.withColumn("row_key", row_key()).join(keys.select("row_key"), "row_key", "left_semi")
            .withColumn("_copy", F.row_number().over(once)).filter("_copy = 1").select(*docs.columns))
