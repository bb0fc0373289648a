"""Statistics operators on small hand-built rows, including odd ones (NULLs, constant
columns, a group with one row), against brute-force NumPy."""

import math

import numpy as np
from pyspark.sql import functions as F

from tamiz.operators import stats


def _pairwise_r(x, y):
    m = ~(np.isnan(x) | np.isnan(y))
    x, y = x[m], y[m]
    if len(x) < 2 or x.min() == x.max() or y.min() == y.max():
        return None, int(m.sum())
    return float(np.corrcoef(x, y)[0, 1]), int(m.sum())


def test_correlation_pairs_brute_force(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(300):
        a = float(rng.normal())
        b = None if i % 7 == 0 else a * 2 + float(rng.normal())
        c = 3.0  # constant column
        d = None if i % 3 else float(rng.normal())
        rows.append(("g1" if i < 299 else "g2", a, b, c, d))
    df = spark.createDataFrame(rows, "g string, a double, b double, c double, d double")
    exprs = {c: F.col(c) for c in "abcd"}
    got = {(r.var_a, r.var_b): (r.r, r.n_pairs)
           for r in stats.correlation_pairs(df, exprs).collect()}
    cols = {c: np.array([np.nan if r[i + 1] is None else r[i + 1] for r in rows]) for i, c in enumerate("abcd")}
    for a in "abcd":
        for b in "abcd":
            r, n = _pairwise_r(cols[a], cols[b])
            gr, gn = got[(a, b)]
            assert gn == n
            if r is None:
                assert gr is None
            else:
                assert math.isclose(gr, 1.0 if a == b else r, rel_tol=1e-9, abs_tol=1e-12)
    grouped = stats.correlation_pairs(df, exprs, by="g", ordered=False, diagonal=False).collect()
    g2 = [r for r in grouped if r.g == "g2"]
    assert all(r.r is None for r in g2) and len(g2) == 6
    prop = {(r.var_a, r.var_b): r.r for r in stats.correlation_pairs(df, exprs, missing="propagate").collect()}
    assert prop[("a", "b")] is None and prop[("a", "a")] == 1.0 and prop[("a", "c")] is None


def test_box_stats_example(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (100.0,), (None,)], "x double")
    r = stats.box_stats(df, ["x"])[0].first()
    assert (r.q1, r.median, r.q3) == (2.0, 3.0, 4.0)
    assert (r.lower_whisker, r.upper_whisker, r.outliers) == (1.0, 4.0, 1)


def test_histogram_counts_every_value(spark):
    vals = [0.0, 0.5, 1.0, 1.5, 3.0, None]
    df = spark.createDataFrame([(v, 7.0) for v in vals], "x double, c double")
    h = stats.equal_width_histogram(df, ["x", "c"], 3).toPandas()
    x = h[h.variable == "x"].sort_values("bin")
    assert list(x["rows"]) == [3, 1, 1]
    c = h[h.variable == "c"]
    assert c["rows"].sum() == 6 and c[c.bin == 1]["rows"].item() == 6


def test_exact_quantiles_equal_a_sort(spark):
    from tamiz.operators.quantiles import exact_quantiles
    rng = np.random.default_rng(2)
    rows = [((None, "a", "b")[i % 3], float(rng.integers(0, 50)) if i % 11 else None, float(rng.normal())) for i in range(700)]
    rows.append(("c", 1.5, None))
    df = spark.createDataFrame(rows, "g string, x double, y double")
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 1.0]
    for by in ([], ["g"]):
        got = {(*[r[b] for b in by], r.column_name, r.p): r.value for r in exact_quantiles(df, ["x", "y"], probs, by=by).collect()}
        expected = {}
        for group in ({r[0] for r in rows} if by else {0}):
            for at, name in ((1, "x"), (2, "y")):
                values = [r[at] for r in rows if r[at] is not None and (not by or r[0] == group)]
                expected |= {(*[group for _ in by], name, p): float(np.quantile(values, p)) for p in probs if values}
        assert got.keys() == expected.keys()
        assert all(math.isclose(got[k], v, rel_tol=1e-12, abs_tol=1e-12) for k, v in expected.items())
    assert exact_quantiles(df.limit(0), ["x"], probs).count() == 0


def test_box_stats_of_an_empty_table(spark):
    report, outliers = stats.box_stats(spark.createDataFrame([], "id long, x double"), ["x"], key="id")
    assert report.count() == 0 and outliers.count() == 0


def test_kernel_density_of_single_values(spark):
    df = spark.createDataFrame([("a", float(i % 7)) for i in range(40)] + [("b", 2.0), ("c", None)], "g string, x double")
    got = stats.gaussian_kde(df, "x", "g", 16).collect()
    assert len(got) == 32 and all((r["density"] is None) == (r["g"] == "b") == (r["bandwidth"] is None) for r in got)
    assert stats.gaussian_kde(df.limit(0), "x", "g", 16).count() == 0
