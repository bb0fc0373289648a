"""Exact quantiles, by linear interpolation between order statistics.

Rows are counted per distinct value, the values are range-sorted with running totals, and the
order statistics are those whose totals enclose a wanted rank. So no task holds a whole group,
and columns with few distinct values shrink to a small table before anything is sorted."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tamiz.operators.ordering import running_totals
from tamiz.operators.profile import stack_rows


def exact_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float], by: Sequence[str] = ()) -> DataFrame:
    """(by..., column_name, p, value) for every column and probability. NULL values are ignored;
    rows with a NULL in ``by`` are a group like any other. A group without values has no rows."""
    # One struct holds the group, so that NULLs in it compare equal.
    group = F.struct(F.lit(0).alias("__all"), *[F.col(b) for b in by]).alias("__group")
    long = df.select(group, stack_rows([(c, F.col(c).cast("double")) for c in cols], ["column_name", "v"]))
    counts = long.where(F.col("v").isNotNull()).groupBy("__group", "column_name", "v").agg(F.count(F.lit(1)).alias("cnt"))
    keys = ["__group", "column_name"]
    sorted_values = running_totals(counts, [F.col("v")], ["cnt"], group=keys)
    sizes = sorted_values.groupBy(*keys).agg(F.max("cnt_cum").alias("n"))
    wanted = F.array(*[F.struct(F.lit(float(p)).alias("p"), (F.lit(float(p)) * (F.col("n") - 1)).alias("place")) for p in probs])
    # A value is an order statistic of the ranks from the total before it to its own total.
    held = sorted_values.join(sizes, keys).select(*keys, "v", F.inline(F.filter(wanted, lambda w: (
        (F.ceil(w["place"]) >= F.col("cnt_cum") - F.col("cnt")) & (F.floor(w["place"]) < F.col("cnt_cum"))))))
    ends = held.groupBy(*keys, "p", "place").agg(F.min("v").alias("low"), F.max("v").alias("high"))
    value = F.col("low") + (F.col("place") - F.floor("place")) * (F.col("high") - F.col("low"))
    return ends.select(*[F.col(f"__group.`{b}`").alias(b) for b in by], "column_name", "p", value.alias("value"))


def quantile_row(df: DataFrame, cols: Sequence[str], probs: Sequence[float]) -> dict:
    """Fit step: {column: [value per probability]} collected (columns x probs numbers)."""
    out = {c: [None] * len(probs) for c in cols}
    index = {float(p): j for j, p in enumerate(probs)}
    for r in exact_quantiles(df, cols, probs).collect():
        out[r["column_name"]][index[r["p"]]] = r["value"]
    return out
