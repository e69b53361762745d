"""Cut a corpus into shards of nearly equal size that keep equal texts together.

Texts are ordered by hash, in many small ranges whose sizes are summed on
the cluster. The smallest capacity at which the ranges, in their order, fit
the shards is found by binary search.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from boardloom.llm.common import numbered, written

#: Ranges of text hashes; one is never cut, so all copies of a text share a shard.
RANGES = 65_536


def cuts(sizes: np.ndarray, shards: int) -> np.ndarray:
    """Where shards 1, 2, ... begin, so that the largest run of ``sizes`` is as small as can be.

    Among the ways to reach that capacity, each cut is as near to an even
    split of the rest as the capacity allows.
    """
    ends = np.concatenate([[0], np.cumsum(sizes)])
    n = len(sizes)

    def needed(capacity: int) -> int:
        at, used = 0, 0
        while at < n and used <= shards:
            at, used = int(np.searchsorted(ends, ends[at] + capacity, "right")) - 1, used + 1
        return used

    low, high = max(int(sizes.max(initial=0)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle = (low + high) // 2
        low, high = (low, middle) if needed(middle) <= shards else (middle + 1, high)

    # From how far on the rest fits into so many shards.
    start = [n]
    for _ in range(shards):
        start.append(int(np.searchsorted(ends, ends[start[-1]] - low, "left")))
    begin, found = 0, []
    for left in range(shards - 1, 0, -1):
        even = ends[begin] + (ends[-1] - ends[begin]) / (left + 1)
        near = int(np.searchsorted(ends, even))
        near -= near > begin and even - ends[near - 1] < ends[min(near, n)] - even
        most = int(np.searchsorted(ends, ends[begin] + low, "right")) - 1
        begin = min(max(near, start[left], begin), most)
        found.append(begin)
    return np.array(found, dtype=np.int64)


def shard(docs: DataFrame, shards: int = 16, ranges: int = RANGES) -> DataFrame:
    """``doc_id, size, text_crc32, shard, slot`` for each row.

    ``size`` is the text's UTF-8 length plus 1, and ``slot`` numbers a
    shard's rows from 0 without gaps. Null texts count as empty; copies and
    repeated rows lie in one shard. With fewer different texts than shards,
    some shards stay empty, and an empty table gives no rows.
    """
    text = F.coalesce("text", F.lit(""))
    rows = written(docs.select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.pmod(F.xxhash64(text), F.lit(ranges)).cast("int").alias("range"),
        F.monotonically_increasing_id().alias("row")), "sized-texts")
    sizes = np.zeros(ranges, dtype=np.int64)
    for r in rows.groupBy("range").agg(F.sum("size").alias("size")).collect():
        sizes[r["range"]] = r["size"]
    number = sum(((F.col("range") >= int(c)).cast("int") for c in cuts(sizes, shards)), F.lit(0))
    return numbered(rows.withColumn("shard", number), "shard", ["row"], "slot").select(
        "doc_id", "size", "text_crc32", "shard", "slot")
