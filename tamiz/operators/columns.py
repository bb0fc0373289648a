"""General column and row operators: selection by type or prefix, renaming, casting,
deduplication by key, rule ladders, row sums, long form, crosstabs and pivots."""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


def select_where(df: DataFrame, dtype: type | tuple | None = None, prefix: str | None = None) -> DataFrame:
    """Columns of a Spark type (or types) and/or with a name prefix, in schema order."""
    keep = [f.name for f in df.schema.fields
            if (dtype is None or isinstance(f.dataType, dtype))
            and (prefix is None or f.name.startswith(prefix))]
    return df.select(*[F.col(f"`{c}`") for c in keep])


def drop_columns(df: DataFrame, names: Sequence[str] = (), positions: Sequence[int] = ()) -> DataFrame:
    """Drop by name (absent names ignored) and by 0-based position."""
    by_pos = [df.columns[i] for i in positions]
    return df.drop(*[c for c in [*names, *by_pos] if c in df.columns])


def snake_case_columns(df: DataFrame, overrides: Mapping[str, str] | None = None) -> DataFrame:
    """Lower-case names, spaces to '_', then explicit renames; colliding names are rejected."""
    names = [re.sub(r"\s", "_", c.strip().lower()) for c in df.columns]
    names = [(overrides or {}).get(n, n) for n in names]
    if len({n.lower() for n in names}) != len(names):
        raise ValueError(f"renamed columns collide: {names}")
    return df.toDF(*names)


def cast_columns(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns; numbers to integers truncate, booleans become 0/1 with ``'int'``.
    Values that cannot be represented become NULL instead of failing the job."""
    return df.withColumns({c: F.col(c).try_cast(t) for c, t in types.items()})


def dedupe_by(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column]) -> DataFrame:
    """First row per key (NULL keys equal) in ``order_by``. The winner is chosen by a partial
    aggregate, so a key holding a large share of the rows is combined map-side."""
    rest = [c for c in df.columns if c not in keys]
    order = F.struct(*[o.alias(f"__o{i}") for i, o in enumerate(order_by)])
    best = df.groupBy(*keys).agg(F.min_by(F.struct(*rest), order).alias("__row"))
    return best.select(*keys, *[F.col(f"__row.`{c}`").alias(c) for c in rest]).select(*df.columns)


def head(df: DataFrame, n: int, order_by: Sequence[Column]) -> DataFrame:
    """First ``n`` rows in an order (a top-n report: each task keeps n, then one merge)."""
    return df.orderBy(*order_by).limit(n)


def sort_levels(df: DataFrame, col: str, order: Sequence[str] | None = None) -> DataFrame:
    """Sort by value, or by a given level order (unknown levels last, then by value)."""
    if order is None:
        return df.orderBy(col)
    pos = F.array_position(F.array(*[F.lit(v) for v in order]), F.col(col))
    return df.orderBy(F.when(pos > 0, pos).otherwise(F.lit(len(order) + 1)), col)


def replace_when_contains(c: str | Column, needles: Sequence[str], value) -> Column:
    """``value`` where the text contains every needle, else the text."""
    col = F.col(c) if isinstance(c, str) else c
    hit = None
    for n in needles:
        hit = col.contains(n) if hit is None else hit & col.contains(n)
    return F.when(hit, F.lit(value)).otherwise(col)


def null_outside(c: str | Column, lo=None, hi=None) -> Column:
    """NULL where the value is below ``lo`` or above ``hi``; the row is kept."""
    col = F.col(c) if isinstance(c, str) else c
    ok = F.lit(True)
    if lo is not None:
        ok = ok & (col >= lo)
    if hi is not None:
        ok = ok & (col <= hi)
    return F.when(ok, col)


def categorize(rules: Sequence[tuple[Column, object]], default=None) -> Column:
    """Ordered rules (predicate, label); the first that holds wins, else ``default``.
    A predicate that is NULL does not hold."""
    expr = None
    for pred, label in rules:
        p = F.coalesce(pred, F.lit(False))
        expr = F.when(p, F.lit(label)) if expr is None else expr.when(p, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def binarize(c: str | Column, value, yes=1, no=0) -> Column:
    """``yes`` where equal to ``value``, ``no`` otherwise (NULL included)."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(F.coalesce(col == value, F.lit(False)), F.lit(yes)).otherwise(F.lit(no))


def row_sum(cols: Sequence[str]) -> Column:
    """Sum across columns with NULL counted as 0."""
    return sum((F.coalesce(F.col(c), F.lit(0)) for c in cols), F.lit(0))


def to_long(df: DataFrame, ids: Sequence[str], values: Sequence[str] | None = None,
            name: str = "variable", value: str = "valor") -> DataFrame:
    """One row per id row and value column (all non-id columns by default), as double,
    NULLs kept."""
    values = [c for c in df.columns if c not in ids] if values is None else list(values)
    src = df.select(*ids, *[F.col(c).cast("double") for c in values])
    return src.unpivot(list(ids), values, name, value)


def crosstab_pct(df: DataFrame, row: str, col: str, levels: Sequence[str]) -> DataFrame:
    """Row percentages of ``col`` levels within each ``row`` value; NULL keys dropped,
    empty cells 0. Values outside ``levels`` still count in the row total."""
    df = df.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    return df.groupBy(row).agg(*[
        (F.avg((F.col(col) == lv).cast("double")) * 100).alias(f"pct_{re.sub(r'\\W+', '_', lv)}")
        for lv in levels])


def pivot_mean(df: DataFrame, index: str, columns: str, value: str, levels: Sequence[str]) -> DataFrame:
    """Mean of ``value`` by ``index`` (rows) and fixed ``columns`` levels; empty cells NULL."""
    return df.groupBy(index).pivot(columns, list(levels)).avg(value)


def density_histogram(df: DataFrame, col: str, width: float, by: str | None = None) -> DataFrame:
    """Left-closed bins of ``width`` from 0; density = rows / (N * width) with N the overall
    non-null total (also when split ``by`` a column)."""
    keys = [by] if by else []
    src = df.where(F.col(col).isNotNull() & (F.col(by).isNotNull() if by else F.lit(True)))
    binned = src.select(*keys, (F.floor(F.col(col) / width) * width).alias("bin_start"))
    counts = binned.groupBy(*keys, "bin_start").agg(F.count(F.lit(1)).alias("rows"))
    total = src.agg(F.count(F.lit(1)).alias("n")).first()["n"]
    return counts.withColumn("density", F.col("rows") / F.lit(float(total * width)))


def append_rows(table: DataFrame, rows: DataFrame) -> DataFrame:
    """Plain insert: the table with ``rows`` added (columns matched by name)."""
    return table.unionByName(rows)


def update_where(table: DataFrame, predicate: Column, assignments: Mapping[str, Column]) -> DataFrame:
    """``UPDATE ... SET ... WHERE``: assignments apply only where the predicate holds."""
    hit = F.coalesce(predicate, F.lit(False))
    return table.withColumns({c: F.when(hit, e).otherwise(F.col(c)) for c, e in assignments.items()})




def filter_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Keep rows where the predicate holds; a NULL predicate does not hold, so negations
    of NULL comparisons never keep a row by accident."""
    return df.where(F.coalesce(predicate, F.lit(False)))


def drop_rows(df: DataFrame, predicate: Column) -> DataFrame:
    """Drop the rows where the predicate holds. Rows for which it is NULL stay, so excluding
    listed values keeps rows without a value."""
    return df.where(~F.coalesce(predicate, F.lit(False)))


def dedupe(df: DataFrame) -> DataFrame:
    """Drop exact repeats over all columns (NULLs equal)."""
    return df.distinct()


def fill_constant(df: DataFrame, values: Mapping[str, object]) -> DataFrame:
    return df.na.fill(dict(values))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values per column and in total, in one scan."""
    from tamiz.operators.profile import schema_profile
    per = schema_profile(df).select("column_name", "nulls")
    total = per.agg(F.sum("nulls").alias("nulls")).select(F.lit("__total__").alias("column_name"), "nulls")
    return per.unionByName(total)


def qcut(df: DataFrame, col: str, q: int, labels: Sequence[str] | None = None, out: str | None = None
         ) -> DataFrame:
    """Quantile bins: edges at exact interpolated quantiles, right-closed bins with the first
    closed; duplicate edges are rejected as with ``pandas.qcut``."""
    from tamiz.functions.bands import cut
    from tamiz.operators.quantiles import quantile_row
    edges = quantile_row(df, [col], [i / q for i in range(q + 1)])[col]
    if len(set(edges)) != len(edges):
        raise ValueError(f"{col}: duplicate quantile edges {edges}")
    labels = list(labels) if labels is not None else list(range(1, q + 1))
    return df.withColumn(out or f"{col}_bin", cut(col, edges, labels))
