"""Order-dependent operators that stay distributed.

A window without ``partitionBy`` runs in one task. These operators instead sort with a range
partitioner, total each partition, and add the totals of earlier partitions, so every task
handles only its own slice.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.session import cut_lineage

_PART = "__part"
_POS = "__pos"


def _sorted_with_positions(df: DataFrame, order: Sequence[Column]) -> DataFrame:
    """Sort globally, then tag each row with its partition and position inside it.

    The sorted result is checkpointed so a recomputation cannot reorder rows. Without an ``order``
    the rows stay as they come.
    """
    ranked = (df.orderBy(*order) if order else df).withColumn("__mid", F.monotonically_increasing_id())
    ranked = cut_lineage(ranked)
    return (ranked
            .withColumn(_PART, F.shiftright("__mid", 33))
            .withColumn(_POS, F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1)))
            .drop("__mid"))


def _partition_offsets(tagged: DataFrame, sums: dict[str, Column],
                       group: Sequence[str] = ()) -> DataFrame:
    """Per partition (and group), the totals of all earlier partitions: one row per
    (partition, group), a table bounded by partitions x groups, not by the data."""
    per_part = tagged.groupBy(_PART, *group).agg(*[e.alias(k) for k, e in sums.items()])
    w = Window.partitionBy(*group).orderBy(_PART).rowsBetween(Window.unboundedPreceding, -1)
    return per_part.select(_PART, *group, *[F.coalesce(F.sum(k).over(w), F.lit(0)).alias(f"__off_{k}")
                                            for k in sums])


def sequence_number(df: DataFrame, order: Sequence[Column], name: str = "seq",
                    start: int = 1) -> DataFrame:
    """Number rows ``start, start+1, ...`` without gaps in the given global order, or as they come
    when ``order`` is empty. A global sort sends a sample of the rows to the driver; that does not."""
    tagged = _sorted_with_positions(df, order)
    offsets = _partition_offsets(tagged, {"n": F.count(F.lit(1))})
    out = tagged.join(F.broadcast(offsets), _PART, "left")
    return out.withColumn(name, (F.col("__off_n") + F.col(_POS) + F.lit(start)).cast("long")) \
              .drop(_PART, _POS, "__off_n")


def running_totals(df: DataFrame, order: Sequence[Column], cols: Sequence[str],
                   suffix: str = "_cum", group: Sequence[str] = ()) -> DataFrame:
    """Inclusive running sums of ``cols`` in the given order, restarting per ``group``."""
    tagged = _sorted_with_positions(df, [*[F.col(g) for g in group], *order])
    offsets = _partition_offsets(tagged, {c: F.sum(c) for c in cols}, group)
    w = Window.partitionBy(_PART, *group).orderBy(_POS).rowsBetween(Window.unboundedPreceding, 0)
    out = tagged.join(F.broadcast(offsets), [_PART, *group], "left")
    out = out.withColumns({f"{c}{suffix}": F.col(f"__off_{c}") + F.sum(c).over(w) for c in cols})
    return out.drop(_PART, _POS, *[f"__off_{c}" for c in cols])


def top_k_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], k: int,
                    rank_col: str = "rank", buckets: int = 64) -> DataFrame:
    """Exact top ``k`` rows per group with ranks 1..k, in two rounds.

    Round one keeps the top ``k`` inside each (group, hash bucket), so a group with a huge
    number of rows is spread over ``buckets`` tasks; round two ranks the survivors, at most
    ``k * buckets`` per group. ``order`` must be a total order within a group.
    """
    spread = [c for c in df.columns if c not in group]
    bucket = F.pmod(F.xxhash64(*spread), F.lit(buckets))
    pre = df.withColumn("__b", bucket).withColumn("__r", F.row_number().over(
        Window.partitionBy(*group, "__b").orderBy(*order))).where(F.col("__r") <= k)
    w2 = Window.partitionBy(*group).orderBy(*order)
    return (pre.withColumn(rank_col, F.row_number().over(w2))
               .where(F.col(rank_col) <= k).drop("__b", "__r"))
