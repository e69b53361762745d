"""Interleave sources so that every stretch of the mix follows target weights.

Each source is cut into blocks of equal size. A source of weight w must have
started its k-th block no earlier than slot k / w and finished it by slot
(k + 1) / w. Serving the earliest deadline among the blocks released keeps
every source within one block of its share at all times.

The slots are planned in stretches. How many blocks of each source are
served by the end of a stretch follows from its exact share of all slots so
far, so rounding never adds up, and a small source has no block in most
stretches. With these counts known, each stretch is planned by itself.
"""

from __future__ import annotations

from heapq import heappop, heappush

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardloom.llm.common import numbered, written

#: Weights are rounded to multiples of its inverse: less than one block in as many slots.
RESOLUTION = 1 << 30
#: Slots in a stretch, at least; a long mix has about ``STRETCHES`` longer ones.
STRETCH, STRETCHES = 1000, 10_000


def shares(weights: list[float]) -> np.ndarray:
    """Whole numbers in proportion to ``weights``."""
    total = sum(weights)
    return np.array([max(1, round(w / total * RESOLUTION)) for w in weights], dtype=np.int64)


def served_by(end: int, share: np.ndarray, start: int, done: np.ndarray) -> np.ndarray:
    """Blocks of each source served by slot ``end``, if ``done`` were by slot ``start``.

    Blocks with a deadline up to ``end`` are served. Of those released before
    and due later, the most urgent ones take the slots left over, as far as
    the blocks released late in the stretch find room behind their release.
    """
    total = share.sum()
    whole = share * end // total
    goal = np.maximum(whole, done)
    count = goal - done
    source = np.repeat(np.arange(len(share)), count)
    block = np.arange(len(source)) + np.repeat(done - count.cumsum() + count, count)
    release = np.maximum(block * total // share[source], start) - start
    room = np.arange(end - start, 0, -1) - np.bincount(release, minlength=end - start)[::-1].cumsum()[::-1]
    deadline = -(-(whole + 1) * total // share)
    begun = np.flatnonzero((done <= whole) & (share * end % total > 0))
    for s in begun[np.argsort(deadline[begun], kind="stable")]:
        before = room[:max(whole[s] * total // share[s] - start, 0) + 1]
        if before.min() > 0:
            before -= 1
            goal[s] += 1
    return goal


def schedule(share: list[int], start: int, done: list[int], goal: list[int]) -> list[tuple[int, int]]:
    """The source and its block served in each slot from ``start`` until ``goal`` is reached."""
    total, end = sum(share), start + sum(goal) - sum(done)
    blocks = sorted((max(k * total // n, start), min(-(-(k + 1) * total // n), end), s, k)
                    for s, n in enumerate(share) for k in range(done[s], goal[s]))
    released, served, at = [], [], 0
    for now in range(start, end):
        while at < len(blocks) and blocks[at][0] <= now:
            heappush(released, blocks[at][1:])
            at += 1
        served.append(heappop(released)[1:])
    return served


def stretches(share: np.ndarray, needed: np.ndarray) -> list[tuple[int, list[int], list[int]]]:
    """``start, done, goal`` of each stretch until every source has had its ``needed`` blocks."""
    longest = max((int(n) * int(share.sum()) // int(s) for n, s in zip(needed, share)), default=0)
    length = max(STRETCH, longest // STRETCHES)
    start, done, found = 0, np.zeros(len(share), dtype=np.int64), []
    while (done < needed).any():
        goal = served_by(start + length, share, start, done)
        found.append((start, done.tolist(), goal.tolist()))
        start, done = start + length, goal
    return found


def even_weights(rows: dict[str, int], power: float = 0.9) -> dict[str, float]:
    """Weights that lift small sources: each source's rows to a power below one."""
    return {s: n ** power for s, n in rows.items()}


def mix(docs: DataFrame, weights: dict[str, float] | None = None, block_rows: int = 4) -> DataFrame:
    """``doc_id, source, epoch, block, position`` in the order of the mix.

    Every row of ``docs`` appears in epoch 0. The mix ends when the source
    that is largest for its weight has been served once; the others start
    again meanwhile, with epoch 1, 2 and so on, so the weights hold to the
    end. ``position`` runs from 0 without gaps. Within a source, the order is
    a fixed shuffle. Without ``weights``, they come from ``even_weights``.

    A null source is named ``unknown``. Each source present needs a weight
    above zero; weights of absent ones are ignored. Repeated rows take a
    place each. An empty table gives an empty mix.
    """
    rows = written(docs.select("doc_id", F.coalesce(F.col("source").cast("string"), F.lit("unknown")).alias("source"))
                   .withColumn("row", F.monotonically_increasing_id()), "mix-rows")
    sizes = {r["source"]: r["n"] for r in rows.groupBy("source").agg(F.count(F.lit(1)).alias("n")).collect()}
    weights = weights or even_weights(sizes)
    if missing := [s for s in sizes if weights.get(s, 0) <= 0]:
        raise ValueError(f"sources without a weight: {sorted(missing)}")
    names = sorted(sizes)
    share = shares([weights[s] for s in names])
    needed = np.array([-(-sizes[s] // block_rows) for s in names], dtype=np.int64)
    parts, blocks = stretches(share, needed), dict.fromkeys(names, 0)
    if parts:  # the mix ends within the last stretch, with the last block that some source needs
        start, done, _ = parts[-1]
        served = schedule(share.tolist(), *parts[-1])
        length = 1 + max(i for i, (s, block) in enumerate(served) if block == needed[s] - 1)
        goal = np.array(done) + np.bincount([s for s, _ in served[:length]], minlength=len(names))
        parts[-1], blocks = (start, done, goal.tolist()), dict(zip(names, goal.tolist()))

    spark, each = docs.sparkSession, share.tolist()
    plan = F.udf(lambda start, done, goal: [(names[s], block) for s, block in schedule(each, start, done, goal)],
                 "array<struct<source:string,block:long>>")
    slots = (spark.createDataFrame(parts, "start long, done array<long>, goal array<long>")
             .select("start", F.posexplode(plan("start", "done", "goal")).alias("at", "served"))
             .select("served.*", (F.col("start") + F.col("at")).alias("slot")))
    wanted = spark.createDataFrame([(s, sizes[s], blocks[s] * block_rows) for s in names],
                                   "source string, size long, wanted long")

    order = numbered(rows, "source", ["row"], "rank").join(F.broadcast(wanted), "source")
    copies = order.select("*", F.explode(F.sequence("rank", F.col("wanted") - 1, "size")).alias("turn"))
    return (copies.withColumn("block", F.floor(F.col("turn") / block_rows)).join(slots, ["source", "block"])
            .select("doc_id", "source", F.floor(F.col("turn") / F.col("size")).alias("epoch"), "block",
                    (F.col("slot") * block_rows + F.col("turn") % block_rows).alias("position")))
