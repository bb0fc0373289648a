"""Profiling and audit operators. Each returns a report DataFrame in a fixed number of scans,
whatever the column count: per-column work is spread as (column, value) rows, not as one job
per column."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tamiz.operators.ordering import top_k_per_group

NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType,
           T.DecimalType)


def numeric_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NUMERIC) and f.name not in exclude]


def string_columns(df: DataFrame, exclude: Sequence[str] = ()) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.StringType) and f.name not in exclude]


def stack_rows(pairs: Sequence[tuple[str, Column | list[Column]]], names: Sequence[str]) -> Column:
    """Generator turning one row of per-column values into one row per column.

    ``pairs`` holds (label, value or list of values); ``names`` names the label and values.
    """
    structs = []
    for label, value in pairs:
        values = list(value) if isinstance(value, (list, tuple)) else [value]
        fields = [F.lit(label)] + values
        structs.append(F.struct(*[e.alias(n) for e, n in zip(fields, names)]))
    return F.inline(F.array(*structs))


def long_text(df: DataFrame, cols: Sequence[str], name_col: str = "column_name",
              value_col: str = "value") -> DataFrame:
    """One row per (input row, column) with the value rendered as text (NULL kept)."""
    return df.select(stack_rows([(c, F.col(c).cast("string")) for c in cols], [name_col, value_col]))


def schema_profile(df: DataFrame) -> DataFrame:
    """Type, non-null and null counts of every column, and the row count, in one scan."""
    fields = df.schema.fields
    counts = df.agg(F.count(F.lit(1)).alias("__rows"),
                    *[F.count(F.col(f.name)).alias(f"__nn{i}") for i, f in enumerate(fields)])
    rows = [(f.name, [F.lit(i + 1).cast("int"), F.lit(f.dataType.simpleString()),
                      F.col("__rows"), F.col(f"__nn{i}")]) for i, f in enumerate(fields)]
    out = counts.select(stack_rows(rows, ["column_name", "position", "data_type", "row_count",
                                      "non_null"]))
    return out.select("position", "column_name", "data_type", "row_count", "non_null",
                      (F.col("row_count") - F.col("non_null")).alias("nulls"))


def value_counts(df: DataFrame, cols: Sequence[str], keep_null: bool = True) -> DataFrame:
    """(column_name, value, cases) for every value of every listed column, as text."""
    long = long_text(df, cols)
    if not keep_null:
        long = long.where(F.col("value").isNotNull())
    return long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("cases"))


def frequency_table(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Count and percent of all rows per stored value, NULL as its own level."""
    counts = value_counts(df, cols, keep_null=True)
    # Every column's counts add up to the row count: one scalar, fitted first.
    total = df.count()
    return counts.select("column_name", "value", "cases",
                         F.bround(F.col("cases") * 100.0 / F.lit(total), 2).alias("percent"))


def top_values(df: DataFrame, cols: Sequence[str], k: int) -> DataFrame:
    """The ``k`` most frequent non-null values per column; ties by ascending value text."""
    counts = value_counts(df, cols, keep_null=False)
    return top_k_per_group(counts, ["column_name"], [F.desc("cases"), F.asc("value")], k) \
        .select("column_name", F.col("rank").cast("int"), "value", "cases")


def distinct_profile(df: DataFrame, cols: Sequence[str], list_limit: int = 50,
                     sample: int = 5) -> DataFrame:
    """Distinct non-null count per column and its values: all of them when there are at
    most ``list_limit``, else the ``sample`` most frequent; by frequency, then value."""
    every = value_counts(df, cols, keep_null=True)
    # Counting values (not rows) per column skips the NULL level but keeps all-NULL columns.
    distinct = every.groupBy("column_name").agg(F.count("value").alias("distinct_values"))
    counts = every.where(F.col("value").isNotNull())
    top = top_k_per_group(counts, ["column_name"], [F.desc("cases"), F.asc("value")], list_limit)
    top = top.join(distinct, "column_name").where(
        (F.col("distinct_values") <= list_limit) | (F.col("rank") <= sample))
    listed = top.groupBy("column_name").agg(
        F.sort_array(F.collect_list(F.struct("rank", "value"))).alias("__s"))
    out = distinct.join(listed, "column_name", "left")
    return out.select("column_name", "distinct_values",
                      F.coalesce(F.transform("__s", lambda s: s["value"]),
                                 F.array().cast("array<string>")).alias("sample"))
