"""The prefix tree of conversations: which openings are shared, and by how many.

Every opening of a conversation has a digest that its turns chain up. Most
openings belong to one conversation alone, and a count-min sketch of all
digests proves it for nearly all of these: it never counts too few. They need
no grouping. Only openings that may be shared are shuffled and counted
exactly.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from boardloom.llm.common import written

#: Rows of the sketch, and counters in each. A counter is one byte, so tasks are sent 16 MB whatever the input.
ROWS, WIDTH = 4, 1 << 22
#: The sketch is added up in blocks of so many counters, over groups of so many tasks.
BLOCK, TASKS = 1 << 16, 64
#: Conversation numbers that one row holds on their way to a digest of all of them.
IDS_PER_ROW = 4096
ROOT = b""


def chains(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """``conv_id, openings, sizes``: for each turn, the digest of all turns up to it and the bytes of its text."""
    empty = F.lit("")
    said = turns.filter("conv_id is not null").select(
        F.col("conv_id").cast("long").alias("conv_id"), "turn", F.coalesce("role", empty).alias("role"),
        F.coalesce("text", empty).cast("binary").alias("text"))
    said = said.select("conv_id", F.struct("turn", "role", F.sha2("text", 256).alias("text"),
                                           F.octet_length("text").cast("long").alias("size")).alias("said"))
    told = said.groupBy("conv_id").agg(F.sort_array(F.collect_list("said")).alias("said"))
    silent = conversations.select(F.col("conv_id").cast("long").alias("conv_id")).filter("conv_id is not null").distinct()
    told = silent.join(told, "conv_id", "full_outer").select(
        "conv_id", F.transform("said", lambda t: F.sha2(F.concat_ws("\n", t["text"], t["role"]).cast("binary"), 256)).alias("turns"),
        F.col("said.size").alias("sizes"))

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            openings = []
            for said in batch.column(1).to_pylist():
                opening, found = ROOT, []
                for turn in said or []:
                    opening = hashlib.sha256(opening + turn.encode()).digest()
                    found.append(opening)
                openings.append(found)
            sizes = [x or [] for x in batch.column(2).to_pylist()]
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(openings, pa.list_(pa.binary())), pa.array(sizes, pa.list_(pa.int64()))],
                ["conv_id", "openings", "sizes"])

    return told.mapInArrow(chain, "conv_id long, openings array<binary>, sizes array<long>")


def slots(digests: list[bytes], width: int) -> np.ndarray:
    """The counter of each digest in each row of the sketch."""
    parts = np.frombuffer(b"".join(digests), dtype="<u4").reshape(len(digests), -1)[:, :ROWS]
    return parts.T % np.uint32(width) + np.arange(ROWS, dtype=np.int64)[:, None] * width


def sketch(openings: DataFrame, width: int) -> np.ndarray:
    """Count-min counters of all ``openings`` (arrays of digests), which stop at two: more makes no difference."""
    block = min(BLOCK, width)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counters = np.zeros(ROWS * width, dtype=np.uint8)
        for batch in batches:
            digests = batch.column(0).flatten().to_pylist()
            if digests:
                for row in slots(digests, width):
                    at, times = np.unique(row, return_counts=True)
                    counters[at] = np.minimum(2, counters[at] + np.minimum(times, 2))
        blocks = counters.reshape(-1, block)
        used = np.flatnonzero(blocks.any(axis=1))
        for i in used:
            yield pa.RecordBatch.from_arrays([pa.array([i], pa.int32()), pa.array([zlib.compress(blocks[i], 1)])],
                                             ["block", "counters"])

    def add(table: pa.Table) -> pa.Table:
        total = np.zeros(block, dtype=np.uint8)
        for part in table["counters"]:
            total = np.minimum(2, total + np.frombuffer(zlib.decompress(part.as_py()), dtype=np.uint8))
        return pa.table({"block": pa.array([table["block"][0].as_py()], pa.int32()),
                         "counters": pa.array([zlib.compress(total, 1)], pa.binary())})

    kind = "block int, counters binary"
    parts = openings.mapInArrow(count, kind).withColumn("part", F.spark_partition_id() / TASKS)
    some = parts.groupBy("block", F.floor("part")).applyInArrow(lambda t: add(t.select(["block", "counters"])), kind)
    counters = np.zeros((ROWS * width // block, block), dtype=np.uint8)
    for row in some.groupBy("block").applyInArrow(add, kind).toLocalIterator():
        counters[row["block"]] = np.frombuffer(zlib.decompress(row["counters"]), dtype=np.uint8)
    return counters.reshape(-1)


def maybe_shared(chained: DataFrame, width: int) -> DataFrame:
    """``chained`` with ``shared``, the number of openings of each conversation that others may have too."""
    spark = chained.sparkSession
    counters = spark.sparkContext.broadcast(sketch(chained.select("openings"), width))

    def screen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("openings")
            digests = lists.flatten().to_pylist()
            several = (counters.value[slots(digests, width)].min(axis=0) > 1) if digests else np.zeros(0, bool)
            # All openings after one that is not shared are not shared either.
            ends = np.cumsum([0, *(len(x) for x in lists)])
            shared = [int(np.argmin(np.append(several[a:b], False))) for a, b in zip(ends, ends[1:])]
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(shared, pa.int32())],
                                             [*batch.schema.names, "shared"])

    return chained.mapInArrow(screen, "conv_id long, openings array<binary>, sizes array<long>, shared int")


def member_digests(ended: DataFrame) -> DataFrame:
    """``opening, ends_sha256`` from ``opening, conv_id``: a digest of the ascending numbers, joined by commas.

    Numbers are first joined in sorted stretches, in many tasks even for one
    opening; its digest then takes a few long strings, one at a time.
    """
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening, ids = None, []

        def stretch() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array([opening], pa.binary()), pa.array([ids[0]], pa.int64()), pa.array([",".join(map(str, ids))])],
                ["opening", "first", "ids"])

        for batch in batches:
            for now, number in zip(*(c.to_pylist() for c in batch.columns)):
                if ids and (now != opening or len(ids) == IDS_PER_ROW):
                    yield stretch()
                    ids = []
                opening = now
                ids.append(number)
        if ids:
            yield stretch()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opening, state = None, None
        kept: tuple[list, list] = [], []

        def done() -> pa.RecordBatch:
            out = pa.RecordBatch.from_arrays([pa.array(kept[0], pa.binary()), pa.array(kept[1], pa.string())],
                                             ["opening", "ends_sha256"])
            kept[0].clear(), kept[1].clear()
            return out

        for batch in batches:
            for now, ids in zip(batch.column("opening").to_pylist(), batch.column("ids").to_pylist()):
                if now != opening or state is None:
                    if state is not None:
                        kept[0].append(opening), kept[1].append(state.hexdigest())
                    opening, state = now, hashlib.sha256(ids.encode())
                else:
                    state.update(b"," + ids.encode())
            yield done()
        if state is not None:
            kept[0].append(opening), kept[1].append(state.hexdigest())
        yield done()

    stretches = (ended.select("opening", "conv_id").repartitionByRange("opening", "conv_id")
                 .sortWithinPartitions("opening", "conv_id").mapInArrow(join, "opening binary, first long, ids string"))
    return (stretches.repartition("opening").sortWithinPartitions("opening", "first")
            .mapInArrow(digest, "opening binary, ends_sha256 string"))


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None, width: int = WIDTH) -> DataFrame:
    """One row for each different opening of the conversations in ``turns`` (``conv_id, turn, role, text``).

    An opening is the first ``depth`` turns of a conversation, and with it a
    node of the tree whose root is the opening without turns. Columns:
    ``conv_id``, the smallest of the ``n_convs`` conversations that begin so,
    and ``parent_conv_id``, the parent's (null for the root); ``n_children``;
    ``n_leaves``, nodes without children at or below this one;
    ``saved_tokens``, the bytes of text at or below this node that need not be
    repeated if each node is kept once; and ``ends_sha256``, a digest of the
    numbers of the conversations that end here, ascending and joined by commas.

    ``conversations`` (``conv_id``) may name further ones that have no turns.
    Turns are sorted by number, nulls first, then by role and a digest of the
    text; repeated rows remain. Null roles and texts count as empty, and rows
    without ``conv_id`` are left out. Without conversations there are no rows.
    ``width`` only affects speed.
    """
    silent = turns.select("conv_id").limit(0) if conversations is None else conversations
    chained = written(chains(turns, silent), "openings")
    known = written(maybe_shared(chained, width), "screened-openings")
    length = F.size("openings")

    # Openings that may be shared, the root included, one row for each conversation.
    opening = lambda depth: F.when(depth == 0, F.lit(ROOT)).otherwise(F.get(F.col("openings"), depth - 1))
    heads = known.select("conv_id", "openings", "sizes", F.explode(F.sequence(F.lit(0), F.col("shared"))).alias("depth")).select(
        "conv_id", "depth", opening(F.col("depth")).alias("opening"),
        F.when(F.col("depth") > 0, opening(F.col("depth") - 1)).alias("parent"),
        F.coalesce(F.get(F.col("sizes"), F.col("depth") - 1), F.lit(0)).alias("size"))
    grouped = written(heads.groupBy("opening").agg(
        F.min("conv_id").alias("conv_id"), F.any_value("depth").alias("depth"), F.any_value("parent").alias("parent"),
        F.any_value("size").alias("size"), F.count(F.lit(1)).alias("n_convs")), "shared-openings")

    # The turns after a conversation's last shared opening are a branch of its own, with one leaf.
    alone = known.filter(F.col("shared") < length)
    branches = alone.select("conv_id", "shared", length.alias("length"), opening(F.col("shared")).alias("parent"))
    children = (grouped.filter("parent is not null").select("parent").unionByName(branches.select("parent"))
                .groupBy(F.col("parent").alias("opening")).agg(F.count(F.lit(1)).alias("n_children")))
    nodes = written(grouped.join(children, "opening", "left").fillna(0, ["n_children"]), "shared-nodes")

    # A node counts once in each opening of its smallest conversation that is no longer than itself.
    counted = nodes.select(
        "conv_id", "depth", F.lit(None).cast("binary").alias("opening"),
        (F.col("n_children") == 0).cast("long").alias("leaves"), ((F.col("n_convs") - 1) * F.col("size")).alias("saved"))
    own = branches.select("conv_id", F.col("shared").alias("depth"), F.lit(None).cast("binary").alias("opening"),
                          F.lit(1).cast("long").alias("leaves"), F.lit(0).cast("long").alias("saved"))
    begins = heads.select("conv_id", "depth", "opening", F.lit(0).cast("long").alias("leaves"),
                          F.lit(0).cast("long").alias("saved"))
    below = Window.partitionBy("conv_id").orderBy(F.desc("depth")).rangeBetween(Window.unboundedPreceding, 0)
    sums = (begins.unionByName(counted).unionByName(own)
            .select("opening", F.sum("leaves").over(below).alias("leaves"), F.sum("saved").over(below).alias("saved"))
            .filter("opening is not null and (leaves > 0 or saved > 0)")
            .groupBy("opening").agg(F.sum("leaves").alias("n_leaves"), F.sum("saved").alias("saved_tokens")))

    ended = known.filter(F.col("shared") == length).select(opening(F.col("shared")).alias("opening"), "conv_id")
    parents = nodes.select(F.col("opening").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nobody = F.sha2(F.lit("").cast("binary"), 256)
    columns = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]
    shared = (nodes.join(sums, "opening", "left").join(member_digests(ended), "opening", "left")
              .join(parents, "parent", "left").withColumn("ends_sha256", F.coalesce("ends_sha256", nobody)))
    zero, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    last = F.col("depth") == F.col("length")
    single = (branches.join(parents, "parent")
              .withColumn("depth", F.explode(F.sequence(F.col("shared") + 1, F.col("length"))))
              .withColumn("parent_conv_id", F.when(F.col("depth") == F.col("shared") + 1, F.col("parent_conv_id"))
                          .otherwise(F.col("conv_id")))
              .select("*", one.alias("n_convs"), F.when(last, zero).otherwise(one).alias("n_children"),
                      one.alias("n_leaves"), zero.alias("saved_tokens"),
                      F.when(last, F.sha2(F.col("conv_id").cast("string").cast("binary"), 256)).otherwise(nobody)
                      .alias("ends_sha256")))
    return (shared.select(columns).unionByName(single.select(columns))
            .withColumn("depth", F.col("depth").cast("long")))
