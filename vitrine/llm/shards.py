"""Cutting a corpus into shards of nearly equal size that keep equal texts together.

Texts are ordered by hash and gathered into a fixed number of atomic groups;
equal texts always share one. Shards are contiguous ranges of groups. The
smallest capacity with which they fit is found by binary search.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window, functions as F

from vitrine.sinks.intermediate import stored

# Group sizes are gathered on the driver: this many numbers for a corpus of any size.
GROUP_BITS = 16
ROW_BYTES = 8


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """The least capacity with which ``shards`` contiguous ranges hold all groups."""
    ends = np.cumsum(sizes)
    low, high = max(int(sizes.max(initial=0)), -(-int(ends[-1]) // shards)), int(ends[-1])
    while low < high:
        middle, filled = (low + high) // 2, 0
        for _ in range(shards):
            at = int(np.searchsorted(ends, filled + middle, side="right"))
            filled = int(ends[at - 1]) if at else 0
        low, high = (low, middle) if filled == ends[-1] else (middle + 1, high)
    return low


def cut_groups(sizes: np.ndarray, shards: int) -> list[int]:
    """First group of each shard but the first.

    No shard exceeds the smallest feasible capacity. Within that, each cut is
    made where it leaves the shards before and after it most equal, instead of
    filling the first shards and leaving the last ones empty.
    """
    capacity = smallest_capacity(sizes, shards)
    ends = np.concatenate([[0], np.cumsum(sizes)])
    reach = np.searchsorted(ends, ends + capacity, side="right") - 1
    needed = np.zeros(len(ends), np.int64)                     # shards for the groups from here on
    for k in range(len(sizes) - 1, -1, -1):
        needed[k] = needed[reach[k]] + 1
    cuts, at = [], 0
    for left in range(shards - 1, 0, -1):
        goal = ends[at] + (ends[-1] - ends[at]) / (left + 1)
        first = at + int(np.argmax(needed[at:] <= left))       # earliest cut that the rest can follow
        near = int(np.searchsorted(ends, goal))
        if near > at and goal - ends[near - 1] < ends[min(near, len(sizes))] - goal:
            near -= 1
        at = min(max(near, first, at), int(reach[at]))
        cuts.append(at)
    return cuts


def assign_shards(docs: DataFrame, shards: int = 24, id_column: str = "doc_id",
                  text_column: str = "text") -> DataFrame:
    """Give each document a shard and a place in it.

    Returns one row per row of ``docs``: the id, ``size`` (UTF-8 bytes of the text
    plus 8; a null text has none), ``text_crc32``, ``shard`` from 0 and ``slot``,
    gapless from 0 in each shard. Equal texts get the same shard. Places are
    counted per input partition and then shifted, so that no task holds a whole
    shard. An empty table gives an empty result.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    group = F.shiftrightunsigned(F.xxhash64(text), 64 - GROUP_BITS).cast("int")
    rows = stored(docs.select(
        F.col(id_column), (F.octet_length(text) + ROW_BYTES).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"), group.alias("group"),
        F.spark_partition_id().alias("part")), "shard-rows")
    sizes = np.zeros(1 << GROUP_BITS, np.int64)
    for group, size in rows.groupBy("group").agg(F.sum("size")).collect():
        sizes[group] = size
    cuts = F.array(*[F.lit(c) for c in cut_groups(sizes, shards)]).cast("array<int>")
    shard = F.size(F.filter(cuts, lambda c: c <= F.col("group")))
    rows = rows.withColumn("shard", shard)

    before = Window.partitionBy("shard").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    shifts = (rows.groupBy("shard", "part").count()
              .select("shard", "part", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("shift")))
    place = F.row_number().over(Window.partitionBy("shard", "part").orderBy("group", id_column)) - 1
    return (rows.withColumn("place", place).join(shifts, ["shard", "part"])
            .select(id_column, "size", "text_crc32", "shard",
                    (F.col("shift") + F.col("place")).cast("long").alias("slot")))
