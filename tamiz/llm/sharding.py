"""Contiguous sharding with the smallest possible largest shard.

Equal texts form atomic groups; groups are ordered by hash, and the shards are runs of that
order. The smallest feasible capacity is found by binary search with a greedy check."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tamiz.llm.texts import quoted
from tamiz.session import cut_lineage

#: Groups are ordered by a hash of so many bits; each refinement splits a range into 2**STEP.
PLACE_BITS, STEP = 63, 8


def greedy_cuts(sizes: np.ndarray, shards: int, capacity: int) -> list[int] | None:
    """Fill shards from left to right up to ``capacity``; the index at which each shard ends,
    or None when ``shards`` are not enough."""
    totals = np.cumsum(sizes)
    cuts, done = [], 0
    for _ in range(shards):
        end = int(np.searchsorted(totals, done + capacity, side="right"))
        cuts.append(end)
        if end == len(sizes):
            return cuts + [end] * (shards - len(cuts))
        done = int(totals[end - 1]) if end else 0
    return None


def smallest_capacity(sizes: np.ndarray, shards: int) -> int:
    """Binary search for the least capacity with which the greedy filling succeeds."""
    if not len(sizes):
        return 0
    low, high = max(int(sizes.max()), -(-int(sizes.sum()) // shards)), int(sizes.sum())
    while low < high:
        middle = (low + high) // 2
        if greedy_cuts(sizes, shards, middle) is None:
            low = middle + 1
        else:
            high = middle
    return low


def _cut_places(groups: DataFrame, shards: int) -> list[int]:
    """The places at which shards begin after the first, exact to the single group.

    The order of groups is read at rising resolution: first the bytes of 256 equal ranges of
    places, then the insides of those ranges in which a cut may fall, and so on, until only
    single groups are left there. For any capacity between the lower bound (mean shard, largest
    known group) and the best one at this resolution, the j-th cut of the greedy filling lies
    between ``near`` and ``far``. The driver holds some thousand ranges at a time, whatever the
    number of groups."""
    def load(level: int, parents: list[int]) -> list[tuple]:
        shift = max(PLACE_BITS - STEP * level, 0)
        rows = groups
        if parents:
            rows = rows.where(F.shiftright("place", PLACE_BITS - STEP * (level - 1)).isin(parents))
        rows = rows.groupBy(F.shiftright("place", shift).alias("prefix")).agg(
            F.min("place").alias("first"), F.sum("bytes").alias("bytes"), F.count(F.lit(1)).alias("n"))
        return [(r["first"], r["bytes"], r["n"] > 1 and shift > 0, r["prefix"]) for r in rows.collect()]

    level, ranges = 1, load(1, [])
    while ranges:
        ranges.sort()
        sizes = np.array([r[1] for r in ranges], np.int64)
        divisible = np.array([r[2] for r in ranges])
        totals = np.cumsum(sizes)
        high = smallest_capacity(sizes, shards)
        low = max(-(-int(totals[-1]) // shards), int(sizes[~divisible].max(initial=0)))
        begins, near, far, refine = totals - sizes, 0, 0, np.zeros(len(ranges), bool)
        for _ in range(shards):
            i = int(np.searchsorted(totals, near + low, side="right"))
            near, far = int(totals[i - 1]) if i else 0, far + high
            refine |= divisible & (totals > near) & (begins <= far)
        if not refine.any():
            return [ranges[c][0] for c in greedy_cuts(sizes, shards, high)[:-1] if c < len(ranges)]
        level += 1
        inside = load(level, [r[3] for r, x in zip(ranges, refine) if x])
        ranges = [r[:2] + (r[2], None) if r[2] else r for r, x in zip(ranges, refine) if not x] + inside
    return []


def assign_shards(docs: DataFrame, shards: int = 8, id_col: str = "doc_id", text: str = "text") -> DataFrame:
    """(id, size, text_crc32, shard, slot) for every row, shards holding nearly equal bytes.

    ``size`` is the text's UTF-8 bytes plus one for its end; a NULL text counts as empty. Equal
    texts share a shard, so a text that fills a third of the corpus makes one shard that large.
    ``slot`` numbers the rows of a shard from 0 without gaps."""
    body = F.coalesce(F.col(quoted(text)), F.lit(""))
    rows = docs.select(F.col(quoted(id_col)).alias("id"), (F.octet_length(body) + 1).cast("long").alias("size"),
                       F.crc32(body.cast("binary")).alias("text_crc32"),
                       F.shiftrightunsigned(F.xxhash64(body), 1).alias("place"),
                       F.spark_partition_id().alias("task"), F.monotonically_increasing_id().alias("position"))
    rows = cut_lineage(rows)
    groups = cut_lineage(rows.groupBy("place").agg(F.sum("size").alias("bytes")))
    shard = F.lit(0)
    for first in _cut_places(groups, shards):
        shard = shard + (F.col("place") >= F.lit(first)).cast("int")
    placed = rows.withColumn("shard", shard.cast("int"))
    # Number rows within (shard, task), then shift by what earlier tasks put into the shard.
    counts = placed.groupBy("shard", "task").agg(F.count(F.lit(1)).alias("n"))
    before = counts.select("shard", "task", (F.sum("n").over(Window.partitionBy("shard").orderBy("task")) - F.col("n")).alias("before"))
    local = F.row_number().over(Window.partitionBy("shard", "task").orderBy("position")) - 1
    return (placed.withColumn("local", local).join(before, ["shard", "task"])
            .select("id", "size", "text_crc32", "shard", (F.col("before") + F.col("local")).alias("slot")))
