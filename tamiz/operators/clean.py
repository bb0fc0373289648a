"""Row- and table-level cleaning operators: imputation, deduplication, incomplete rows."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F



def exact_median(df: DataFrame, col: str) -> float | None:
    """Fit step: the exact median of the non-null values (mean of the two middle ones)."""
    from tamiz.operators.quantiles import quantile_row
    return quantile_row(df, [col], [0.5])[col][0]


def impute_median(df: DataFrame, col: str, as_int: bool = False,
                  median: float | None = None) -> DataFrame:
    """Fill NULLs with the exact column median (fitted unless given), optionally truncating
    to an integer afterwards."""
    m = exact_median(df, col) if median is None else median
    filled = F.coalesce(F.col(col), F.lit(m).cast("double"))
    if as_int:
        filled = filled.try_cast("int")
    return df.withColumn(col, filled)


def group_medians(df: DataFrame, col: str, by: str) -> DataFrame:
    """Fit step: the exact median of ``col`` per non-null ``by`` value."""
    from tamiz.operators.quantiles import exact_quantiles
    q = exact_quantiles(df.where(F.col(by).isNotNull()), [col], [0.5], by=[by])
    return q.select(by, F.col("value").alias("__median"))


def impute_group_median(df: DataFrame, col: str, by: str,
                        medians: DataFrame | None = None) -> DataFrame:
    """Fill NULLs of ``col`` with the exact median of its ``by`` group. A group without any
    value stays NULL, and rows whose group key is NULL keep their value."""
    medians = group_medians(df, col, by) if medians is None else medians
    joined = df.join(medians, by, "left")
    return joined.withColumn(col, F.coalesce(F.col(col), F.col("__median"))).drop("__median") \
        .select(*df.columns)


def null_safe_equal(left: DataFrame, right: DataFrame, cols: Sequence[str]) -> Column:
    return reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in cols])


def repeated_rows(df: DataFrame, key: str, first_name: str = "first_key") -> DataFrame:
    """Rows whose content (every column except ``key``, NULLs equal) repeats a row with a
    smaller key: (key, smallest key of the group). Each group's first row is not listed.

    Groups are found with a partial aggregate, so a group holding a large share of all rows
    is combined map-side rather than collected into one task.
    """
    content = [c for c in df.columns if c != key]
    hashed = df.withColumn("__h", F.xxhash64(*content))
    groups = (hashed.groupBy("__h", *content)
              .agg(F.min(key).alias(first_name), F.count(F.lit(1)).alias("__n"))
              .where(F.col("__n") > 1).drop("__n"))
    g = groups.alias("g")
    r = hashed.alias("r")
    cond = (F.col("r.__h") == F.col("g.__h")) & reduce(
        lambda a, b: a & b, [F.col(f"r.`{c}`").eqNullSafe(F.col(f"g.`{c}`")) for c in content])
    joined = r.join(g, cond, "inner")
    return joined.where(F.col(f"r.{key}") != F.col(f"g.{first_name}")) \
        .select(F.col(f"r.{key}").alias(key), F.col(f"g.{first_name}").alias(first_name))


def duplicate_counts(df: DataFrame, ignore: Sequence[str] = ()) -> DataFrame:
    """One row: rows, rows beyond the first copy over all columns (``duplicates_all``) and
    over all columns but ``ignore`` (``duplicates_without``). NULLs compare equal."""
    cols = df.columns
    rest = [c for c in cols if c not in ignore]
    full = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__n"))
    part = full.groupBy(*rest).agg(F.sum("__n").alias("__n"), F.count(F.lit(1)).alias("__full"))
    return part.agg(F.sum("__n").alias("rows"), F.sum("__full").alias("__distinct_all"),
                    F.count(F.lit(1)).alias("__distinct_rest")).select(
        F.coalesce(F.col("rows"), F.lit(0)).alias("rows"),
        F.coalesce(F.col("rows") - F.col("__distinct_all"), F.lit(0)).alias("duplicates_all"),
        F.coalesce(F.col("rows") - F.col("__distinct_rest"), F.lit(0)).alias("duplicates_without"))


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a NULL in any listed column (all columns by default)."""
    return df.na.drop("any", subset=list(cols) if cols else None)


def missing_columns(df: DataFrame, key: str) -> DataFrame:
    """Rows with at least one NULL: key and the names of its NULL columns in schema order."""
    cols = [c for c in df.columns if c != key]
    names = F.filter(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in cols]),
                     lambda x: x.isNotNull())
    return df.select(key, names.alias("missing_columns")).where(F.size("missing_columns") > 0)
