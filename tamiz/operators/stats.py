"""Descriptive statistics in one scan per report: summaries, exact and approximate
quantiles, correlation matrices, histograms, box statistics, trend lines."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.operators.profile import stack_rows


def describe_numeric(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """count, mean, sample sd (NULL below two values), min, exact quartiles, max per column.

    Moments come from one aggregate; quartiles (linear interpolation at p (n - 1)) from
    ``exact_quantiles``, which stays exact and distributed for high-cardinality columns.
    """
    from tamiz.operators.quantiles import exact_quantiles
    aggs: list[Column] = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.avg(x).alias(f"mean{i}"),
                 F.stddev_samp(x).alias(f"sd{i}"), F.min(x).alias(f"min{i}"), F.max(x).alias(f"max{i}")]
    rows = [(c, [F.col(f"n{i}"), F.col(f"mean{i}"), F.col(f"sd{i}"), F.col(f"min{i}"), F.col(f"max{i}")])
            for i, c in enumerate(cols)]
    moments = df.agg(*aggs).select(stack_rows(rows, ["column_name", "count", "mean", "std", "min", "max"]))
    q = exact_quantiles(df, cols, [0.25, 0.5, 0.75]).groupBy("column_name").agg(
        *[F.max(F.when(F.col("p") == p, F.col("value"))).alias(n)
          for p, n in ((0.25, "q1"), (0.5, "median"), (0.75, "q3"))])
    # Both sides hold one row per column.
    out = moments.join(F.broadcast(q), "column_name", "left")
    return out.select("column_name", "count", "mean", "std", "min", "q1", "median", "q3", "max")


def approx_quantiles(df: DataFrame, cols: Sequence[str], probs: Sequence[float],
                     rank_error: float = 0.001) -> DataFrame:
    """Approximate quantiles in one pass with a bounded rank error (Greenwald-Khanna
    summaries merged across partitions). Each value is an actual value of the column."""
    accuracy = int(round(1.0 / rank_error))
    arr = F.array(*[F.lit(float(p)) for p in probs])
    one = df.agg(*[F.percentile_approx(F.col(c).cast("double"), arr, accuracy).alias(f"a{i}")
                   for i, c in enumerate(cols)])
    rows = [(c, [F.lit(float(p)), F.col(f"a{i}")[j]])
            for i, c in enumerate(cols) for j, p in enumerate(probs)]
    return one.select(stack_rows(rows, ["column_name", "p", "value"]))


def _pair_moments(names: list[str], by: str | None):
    """Per-partition moments for every ordered pair, computed with NumPy on Arrow batches.

    For columns a, b over rows where both are present: n, sum of a*b, and the sum, sum of
    squares, minimum and maximum of either. Values arrive centred on their global means, which
    keeps the sums of squares free of cancellation.
    """
    k = len(names)

    def moments(batches):
        import numpy as np
        import pandas as pd
        acc: dict = {}
        for pdf in batches:
            groups = pdf.groupby(by, dropna=False, sort=False) if by else [(None, pdf)]
            for g, part in groups:
                x = part[names].to_numpy(dtype=float, na_value=np.nan)
                m = ~np.isnan(x)
                z = np.where(m, x, 0.0)
                mf = m.astype(float)
                stats = [mf.T @ mf, z.T @ mf, (z * z).T @ mf, z.T @ z]
                lo = np.full((k, k), np.inf)
                hi = np.full((k, k), -np.inf)
                for j in range(k):
                    sel = m[:, j]
                    if sel.any():
                        xs = np.where(m[sel], x[sel], np.nan)
                        with np.errstate(all="ignore"):
                            lo[:, j] = np.fmin(lo[:, j], np.nanmin(np.where(np.isnan(xs), np.inf, xs), axis=0))
                            hi[:, j] = np.fmax(hi[:, j], np.nanmax(np.where(np.isnan(xs), -np.inf, xs), axis=0))
                key = g if by else None
                if key in acc:
                    prev = acc[key]
                    acc[key] = [prev[0] + stats[0], prev[1] + stats[1], prev[2] + stats[2],
                                prev[3] + stats[3], np.fmin(prev[4], lo), np.fmax(prev[5], hi)]
                else:
                    acc[key] = stats + [lo, hi]
        for key, (n, sa, saa, sab, lo, hi) in acc.items():
            ii, jj = np.meshgrid(np.arange(k), np.arange(k), indexing="ij")
            out = {"i": ii.ravel(), "j": jj.ravel(), "n": n.ravel(), "sab": sab.ravel()}
            for name, m in {"s": sa, "ss": saa, "lo": lo, "hi": hi}.items():
                out |= {f"{name}_a": m.ravel(), f"{name}_b": m.T.ravel()}
            frame = pd.DataFrame(out)
            if by:
                frame.insert(0, by, key)
            yield frame

    return moments


def correlation_pairs(df: DataFrame, exprs: dict[str, Column], missing: str = "pairwise",
                      ordered: bool = True, by: str | None = None,
                      diagonal: bool = True) -> DataFrame:
    """Pearson correlation for every pair of variables.

    ``missing='pairwise'`` uses rows where both are present (``n_pairs`` counts them);
    ``'propagate'`` gives NULL for any pair touching a variable with a NULL anywhere.
    Zero variance or fewer than two rows gives NULL. With ``by``, one matrix per group.

    Two scans: means (and NULL counts) per column, then per-partition moment matrices of
    the centred values in NumPy, summed per (group, pair) by Spark. The work per row is
    one k x k product, whatever the number of pairs.
    """
    names = list(exprs)
    k = len(names)
    keys = [F.col(by)] if by else []
    src = df.select(*keys, *[e.cast("double").alias(f"v{i}") for i, e in enumerate(exprs.values())])
    first = src.agg(*[F.avg(f"v{i}").alias(f"m{i}") for i in range(k)],
                    *[F.count_if(F.col(f"v{i}").isNull()).alias(f"z{i}") for i in range(k)]).first()
    means = [first[f"m{i}"] or 0.0 for i in range(k)]
    has_null = [first[f"z{i}"] > 0 for i in range(k)]
    vnames = [f"v{i}" for i in range(k)]
    centred = src.select(*keys, *[(F.col(v) - F.lit(mu)).alias(v) for v, mu in zip(vnames, means)])
    schema = (f"`{by}` {dict(df.select(by).dtypes)[by]}, " if by else "") + \
        "i int, j int, n double, sab double, " + ", ".join(f"{m}_{side} double" for m in ("s", "ss", "lo", "hi") for side in "ab")
    parts = centred.mapInPandas(_pair_moments(vnames, by), schema)
    both = parts.groupBy(*keys, "i", "j").agg(
        *[F.sum(c).alias(c) for c in ("n", "sab", "s_a", "s_b", "ss_a", "ss_b")],
        *[F.min(c).alias(c) for c in ("lo_a", "lo_b")], *[F.max(c).alias(c) for c in ("hi_a", "hi_b")])
    n = F.col("n")
    cov = F.col("sab") - F.col("s_a") * F.col("s_b") / n
    va = F.col("ss_a") - F.col("s_a") * F.col("s_a") / n
    vb = F.col("ss_b") - F.col("s_b") * F.col("s_b") / n
    varies = (F.col("lo_a") < F.col("hi_a")) & (F.col("lo_b") < F.col("hi_b"))
    r = F.when((n >= 2) & varies, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), cov / F.sqrt(va * vb))))
    r = F.when(F.col("i") == F.col("j"), F.when((n >= 2) & varies, F.lit(1.0))).otherwise(r)
    if missing == "propagate":
        nulls = F.array(*[F.lit(x) for x in has_null])
        r = F.when(~nulls[F.col("i")] & ~nulls[F.col("j")], r)
    label = F.array(*[F.lit(x) for x in names])
    out = both.select(*keys,
                      F.col("i").alias("__i"), F.col("j").alias("__j"),
                      label[F.col("i")].alias("var_a"), label[F.col("j")].alias("var_b"),
                      n.cast("long").alias("n_pairs"), r.alias("r"))
    keep = F.col("__i") != F.col("__j") if not diagonal else F.lit(True)
    if not ordered:
        keep = keep & (F.col("__i") <= F.col("__j"))
    return out.where(keep).drop("__i", "__j")


def equal_width_histogram(df: DataFrame, cols: Sequence[str], bins: int) -> DataFrame:
    """``bins`` equal-width right-closed bins per column between its min and max; bin 1 also
    holds the minimum, and a constant column puts everything in bin 1. Empty bins are listed
    with 0 rows. Two scans: one for the ranges, one for the counts."""
    ranges = df.agg(*[F.struct(F.min(F.col(c).cast("double")).alias("lo"),
                               F.max(F.col(c).cast("double")).alias("hi")).alias(c)
                      for c in cols])
    lohi = ranges.first()
    long = df.select(stack_rows([(c, F.col(c).cast("double")) for c in cols], ["variable", "v"]))
    long = long.where(F.col("v").isNotNull())
    lo_m = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(lohi[c]["lo"]))])
    hi_m = F.create_map(*[x for c in cols for x in (F.lit(c), F.lit(lohi[c]["hi"]))])
    lo, hi = lo_m[F.col("variable")], hi_m[F.col("variable")]
    guess = F.least(F.greatest(F.ceil((F.col("v") - lo) / ((hi - lo) / bins)), F.lit(1)), F.lit(bins))
    # Division may land a value beside its bin: compare it with the edges that are reported.
    below = F.col("v") <= lo + (guess - 1) * (hi - lo) / bins
    above = F.col("v") > lo + guess * (hi - lo) / bins
    moved = guess - below.cast("int") + above.cast("int")
    b = F.when((hi == lo) | (F.col("v") == lo), F.lit(1)).otherwise(
        F.least(F.greatest(moved, F.lit(1)), F.lit(bins)))
    counts = long.groupBy("variable", b.cast("int").alias("bin")).agg(F.count(F.lit(1)).alias("rows"))
    frame = [(c, lohi[c]["lo"], lohi[c]["hi"]) for c in cols if lohi[c]["lo"] is not None]
    names = df.sparkSession.createDataFrame(frame, "variable string, lo double, hi double")
    full = names.select("variable", "lo", "hi", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin"))
    full = full.select("variable", "bin",
                       (F.col("lo") + (F.col("bin") - 1) * (F.col("hi") - F.col("lo")) / bins).alias("bin_low"),
                       (F.col("lo") + F.col("bin") * (F.col("hi") - F.col("lo")) / bins).alias("bin_high"))
    out = full.join(counts, ["variable", "bin"], "left")
    return out.withColumn("rows", F.coalesce("rows", F.lit(0)).cast("long"))


def box_stats(df: DataFrame, cols: Sequence[str], key: str | None = None
              ) -> tuple[DataFrame, DataFrame | None]:
    """Exact quartiles, 1.5 IQR whiskers and outlier counts per column.

    Returns the report and, when ``key`` is given, the (variable, key) rows of outliers.
    Quartiles are fitted first (a few numbers per column); whiskers and outliers then take
    one more scan with the fences as literals.
    """
    from tamiz.operators.quantiles import quantile_row
    q = quantile_row(df, cols, [0.25, 0.5, 0.75])
    quart = {c: q[c] for c in cols if q[c][0] is not None}
    fences = {c: (v[0] - 1.5 * (v[2] - v[0]), v[2] + 1.5 * (v[2] - v[0])) for c, v in quart.items()}
    aggs = []
    for c, (lo, hi) in fences.items():
        x = F.col(c).cast("double")
        inside = (x >= lo) & (x <= hi)
        aggs += [F.min(F.when(inside, x)).alias(f"lw_{c}"), F.max(F.when(inside, x)).alias(f"uw_{c}"),
                 F.count_if(~inside).alias(f"out_{c}")]
    if not fences:  # no column holds a value
        return (df.sparkSession.createDataFrame([], "variable string, q1 double, median double, q3 double, iqr double, "
                                                "lower_whisker double, upper_whisker double, outliers long"),
                df.select(F.lit("").alias("variable"), key).limit(0) if key else None)
    one = df.agg(*aggs)
    rows = [(c, [F.lit(quart[c][0]), F.lit(quart[c][1]), F.lit(quart[c][2]),
                 F.lit(quart[c][2] - quart[c][0]), F.col(f"lw_{c}"), F.col(f"uw_{c}"),
                 F.col(f"out_{c}")]) for c in fences]
    report = one.select(stack_rows(rows, ["variable", "q1", "median", "q3", "iqr", "lower_whisker",
                                      "upper_whisker", "outliers"]))
    outliers = None
    if key is not None:
        long = df.select(key, stack_rows([(c, F.col(c).cast("double")) for c in fences], ["variable", "v"]))
        lo_m = F.create_map(*[x for c in fences for x in (F.lit(c), F.lit(fences[c][0]))])
        hi_m = F.create_map(*[x for c in fences for x in (F.lit(c), F.lit(fences[c][1]))])
        outliers = long.where((F.col("v") < lo_m[F.col("variable")]) | (F.col("v") > hi_m[F.col("variable")])) \
            .select("variable", key)
    return report, outliers


def trend_lines(df: DataFrame, y: str, xs: Sequence[str]) -> DataFrame:
    """One least-squares line of ``y`` on each ``x`` over rows where both are present."""
    aggs = []
    for i, x in enumerate(xs):
        aggs += [F.regr_count(y, x).alias(f"n{i}"), F.regr_slope(y, x).alias(f"b{i}"),
                 F.regr_intercept(y, x).alias(f"a{i}"), F.corr(y, x).alias(f"r{i}"),
                 F.regr_sxx(y, x).alias(f"sxx{i}")]
    one = df.agg(*aggs)
    rows = []
    for i, x in enumerate(xs):
        ok = F.col(f"sxx{i}") > 0
        rows.append((x, [F.col(f"n{i}"), F.when(ok, F.col(f"b{i}")), F.when(ok, F.col(f"a{i}")),
                         F.when(ok, F.col(f"r{i}") * F.col(f"r{i}"))]))
    return one.select(stack_rows(rows, ["variable", "n", "slope", "intercept", "r_squared"]))


# Beyond this many bandwidths a Gaussian kernel term is exactly zero in double precision.
KDE_REACH = 40.0


def gaussian_kde(df: DataFrame, col: str, by: str, points: int = 512) -> DataFrame:
    """Gaussian kernel density of ``col`` per ``by`` class on a shared grid of ``points``
    between the overall minimum and maximum, with the rule-of-thumb bandwidth
    0.9 min(sd, IQR/1.34) n^-1/5 (sd when the IQR is 0).

    Values are counted per distinct value first; each only reaches the grid points within
    40 bandwidths, beyond which its kernel term is exactly zero in double precision, so the
    result is exact and the work is bounded by distinct values x reachable points.
    Returns (by, k, x, bandwidth, density). A class whose values are all equal, or with a single
    one, has no bandwidth: its bandwidth and density are NULL. An empty table gives no rows.
    """
    import math

    from tamiz.operators.quantiles import exact_quantiles
    df = df.where(F.col(col).isNotNull() & F.col(by).isNotNull())
    rng = df.agg(F.min(col).alias("lo"), F.max(col).alias("hi")).first()
    lo, hi = rng["lo"], rng["hi"]
    if lo is None:
        return df.sparkSession.createDataFrame([], f"`{by}` string, k int, x double, bandwidth double, density double")
    per = df.groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.stddev_samp(col).alias("sd"))
    quart: dict = {}
    for r in exact_quantiles(df, [col], [0.25, 0.75], by=[by]).collect():
        quart.setdefault(r[by], {})[r["p"]] = r["value"]
    params = {}
    for r in per.collect():
        iqr = quart[r[by]][0.75] - quart[r[by]][0.25]
        spread = (r["sd"] or 0.0) if iqr == 0 else min(r["sd"], iqr / 1.34)
        params[r[by]] = (r["n"], 0.9 * spread * r["n"] ** -0.2 or None)
    step = (hi - lo) / (points - 1)
    h_map = F.create_map(*[x for c, (_, h) in params.items() for x in (F.lit(c), F.lit(h).cast("double"))])
    n_map = F.create_map(*[x for c, (n, _) in params.items() for x in (F.lit(c), F.lit(n))])
    counts = df.groupBy(by, F.col(col).alias("v")).agg(F.count(F.lit(1)).alias("cnt"))
    h = h_map[F.col(by)]
    if step > 0:
        k_lo = F.greatest(F.lit(0), F.ceil((F.col("v") - KDE_REACH * h - lo) / step))
        k_hi = F.least(F.lit(points - 1), F.floor((F.col("v") + KDE_REACH * h - lo) / step))
    else:
        k_lo, k_hi = F.lit(0), F.lit(points - 1)
    near = counts.select(by, "v", "cnt", F.explode(F.sequence(k_lo.cast("int"), k_hi.cast("int"))).alias("k"))
    x = F.lit(lo) + F.col("k") * F.lit(step)
    z = (x - F.col("v")) / h
    contrib = F.col("cnt") * F.exp(-z * z / 2) / math.sqrt(2 * math.pi)
    sums = near.groupBy(by, "k").agg(F.sum(contrib).alias("__s"))
    grid = df.sparkSession.createDataFrame([(c,) for c in params], f"`{by}` string").select(
        by, F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("k"))
    out = grid.join(sums, [by, "k"], "left")
    return out.select(by, F.col("k").cast("int"), (F.lit(lo) + F.col("k") * F.lit(step)).alias("x"),
                      h.alias("bandwidth"),
                      (F.coalesce("__s", F.lit(0.0)) / (n_map[F.col(by)] * h)).alias("density"))
