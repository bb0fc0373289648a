"""Model fits against NumPy references, and evaluation metrics on small hand-built rows."""

import hashlib
import math
import os

import numpy as np
import pytest

from tamiz.models import evaluate, glm
from tamiz.models.distributions import binomial_interval, binomial_upper, chi2_upper, normal_two_sided, t_two_sided
from tamiz.plans import bodyfat, myopia


def _irls(X, y, iters=100):
    b = np.zeros(X.shape[1])
    for _ in range(iters):
        p = 1 / (1 + np.exp(-X @ b))
        w = p * (1 - p)
        z = X @ b + (y - p) / w
        b_new = np.linalg.solve(X.T @ (X * w[:, None]), X.T @ (w * z))
        if np.max(np.abs(b_new - b)) < 1e-12:
            b = b_new
            break
        b = b_new
    p = 1 / (1 + np.exp(-X @ b))
    return b, p


@pytest.fixture(scope="module")
def myopia_np(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    d = myopia.design(myopia.myopia(spark, folder)).toPandas().sort_values("id")
    X = np.column_stack([np.ones(len(d))] + [d[c].to_numpy(float) for c in myopia.PREDICTORS])
    y = d["y"].to_numpy(float)
    b, p = _irls(X, y)
    return folder, d, X, y, b, p


def test_logistic_matches_irls(spark, myopia_np):
    folder, d, X, y, b, p = myopia_np
    t = myopia.logistic_fit(spark, folder).toPandas()
    assert list(t["term"]) == ["intercept", *myopia.PREDICTORS]
    np.testing.assert_allclose(t["estimate"], b, rtol=1e-6, atol=1e-8)
    cov = np.linalg.inv(X.T @ (X * (p * (1 - p))[:, None]))
    np.testing.assert_allclose(t["std_error"], np.sqrt(np.diag(cov)), rtol=1e-5)
    dev = -2 * np.sum(y * np.log(p) + (1 - y) * np.log(1 - p))
    assert abs(t["residual_deviance"][0] - dev) < 1e-6 * dev
    assert abs(t["aic"][0] - (dev + 16)) < 1e-6 * dev


def test_leverage_cooks_vif(spark, myopia_np):
    folder, d, X, y, b, p = myopia_np
    w = p * (1 - p)
    cov = np.linalg.inv(X.T @ (X * w[:, None]))
    h = w * np.einsum("ij,jk,ik->i", X, cov, X)
    lev = myopia.leverage(spark, folder).toPandas().sort_values("id")
    np.testing.assert_allclose(lev["leverage"], h, rtol=1e-5, atol=1e-9)
    assert abs(lev["leverage"].sum() - 8) < 1e-6
    r = (y - p) / np.sqrt(w)
    cooks = myopia.cooks_distance(spark, folder).toPandas().sort_values("id")
    np.testing.assert_allclose(cooks["cooks_distance"], (r / (1 - h)) ** 2 * h / 8, rtol=1e-4, atol=1e-12)
    v = cov[1:, 1:]
    s = np.sqrt(np.diag(v))
    expected = np.diag(np.linalg.inv(v / np.outer(s, s)))
    got = myopia.vif(spark, folder).toPandas()
    np.testing.assert_allclose(got["vif"], expected, rtol=1e-5)


def test_ols_matches_lstsq(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    d = bodyfat.body(spark, folder).toPandas().dropna(subset=bodyfat.VARIABLES)
    X = np.column_stack([np.ones(len(d))] + [d[c].to_numpy(float) for c in bodyfat.MEASURES])
    y = d["grc"].to_numpy(float)
    b, *_ = np.linalg.lstsq(X, y, rcond=None)
    resid = y - X @ b
    dof = len(y) - X.shape[1]
    se = np.sqrt(np.diag(np.linalg.inv(X.T @ X)) * (resid @ resid) / dof)
    t = bodyfat.regression_study(spark, folder).toPandas()
    np.testing.assert_allclose(t["estimate"], b, rtol=1e-6, atol=1e-8)
    np.testing.assert_allclose(t["std_error"], se, rtol=1e-6)
    r2 = 1 - resid @ resid / np.sum((y - y.mean()) ** 2)
    assert abs(t["r_squared"][0] - r2) < 1e-9


def test_tails():
    assert abs(normal_two_sided(1.959964) - 0.05) < 1e-6
    assert abs(chi2_upper(3.841459, 1) - 0.05) < 1e-6
    assert abs(chi2_upper(18.307038, 10) - 0.05) < 1e-6
    assert abs(t_two_sided(2.228139, 10) - 0.05) < 1e-6


def test_confusion_example(spark):
    rows = [(True, True)] * 13 + [(True, False)] * 6 + [(False, True)] * 8 + [(False, False)] * 20
    df = spark.createDataFrame(rows, "a boolean, p boolean")
    m = evaluate.confusion_metrics(df, "a", "p").first()
    assert (m.tp, m.fn, m.fp, m.tn) == (13, 6, 8, 20)
    assert round(m.sensitivity, 4) == 0.6842 and round(m.accuracy, 4) == 0.7021
    r = evaluate.recall_f1(df, "a", "p").first()
    assert round(r.recall, 4) == 0.6842 and round(r.f1, 4) == 0.65


def test_auc_ties_half(spark):
    df = spark.createDataFrame([(False, 0.1), (False, 0.5), (True, 0.5), (True, 0.9)],
                               "a boolean, s double")
    assert evaluate.auc(df, "a", "s").first()["auc"] == 0.875
    roc = evaluate.roc_curve(df, "a", "s").orderBy("threshold").toPandas()
    assert list(roc["sensitivity"]) == [1.0, 1.0, 0.5]
    assert list(roc["specificity"]) == [0.0, 0.5, 1.0]


def test_backward_selection_never_raises_aic(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    steps = myopia.backward_selection(spark, folder).orderBy("step").toPandas()
    assert steps["aic"].is_monotonic_decreasing
    assert steps["removed_term"][0] is None


def test_backward_selection_matches_separate_fits(spark):
    """Every step equals a search that fits each candidate model on its own."""
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = myopia.design(myopia.myopia(spark, folder)).persist()
    steps, best = glm.backward_selection(rows, myopia.KEY, "y", myopia.PREDICTORS)
    steps = sorted(steps.collect())
    for before, after in zip(steps, steps[1:]):
        subsets = [[t for t in before.terms if t != gone] for gone in before.terms]
        aics = [f.aic for f in glm.fit_many(rows, myopia.KEY, "y", subsets)]
        assert after.removed_term == before.terms[int(np.argmin(aics))]
        assert after.aic == pytest.approx(min(aics), abs=1e-6)
    alone = glm.fit_logistic(rows, myopia.KEY, "y", steps[-1].terms)
    assert len(steps) > 2 and best.predictors == steps[-1].terms
    assert np.allclose(best.coef, alone.coef, rtol=1e-5, atol=1e-6) and np.allclose(best.se, alone.se, rtol=1e-4)
    assert min(f.aic for f in glm.without_each(best)) >= best.aic


def test_hosmer_lemeshow_groups(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    hl = myopia.hosmer_lemeshow(spark, folder).toPandas()
    fit = myopia.full_fit(spark, folder)
    assert hl["n"].sum() == fit.n
    assert ((hl["p_value"] >= 0) & (hl["p_value"] <= 1)).all()


def test_model_comparison_laws(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = myopia.model_comparison(spark, folder).toPandas()
    assert set(out["model"]) == {"logistic", "naive_bayes"}
    for c in ["sensitivity", "specificity", "accuracy", "auc"]:
        assert ((out[c] >= 0) & (out[c] <= 1)).all()


def test_classifier_study(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    out = myopia.classifier_study(spark, folder).toPandas().set_index("model")
    assert set(out.index) == {"logistic_full", "logistic_step", "naive_bayes"}
    assert out.loc["logistic_full", "auc"] >= 0.75


def test_step_diagnostics_laws(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    out = myopia.step_diagnostics(spark, folder).toPandas().set_index("diagnostic")
    raw = myopia.myopia(spark, folder).toPandas()
    first = []
    for _, rows in raw.groupby("mio"):
        ids = sorted(rows["id"], key=lambda i: (hashlib.md5(str(i).encode()).hexdigest(), i))
        first += ids[:math.ceil(7 * len(ids) / 10)]
    complete = raw.dropna()
    kept = {str(i) for i in first if i in set(complete["id"])}
    assert set(out.loc["leverage", "item"]) == set(out.loc["cooks_distance", "item"]) == kept
    k = round(out.loc["leverage", "value"].sum())
    assert math.isclose(out.loc["leverage", "value"].sum(), k, rel_tol=1e-9) and k == len(out.loc[["vif"]]) + 1
    assert (out.loc["leverage", "flagged"] == (out.loc["leverage", "value"] > 2 * k / len(kept))).all()


def test_covariance_ratio_falls_for_badly_fitted_rows(spark):
    rows = [(i, i % 10 / 10.0, float(i % 10 + i % 3 > 5)) for i in range(300)] + [(999, 0.95, 0.0)]
    fit = glm.fit_logistic(spark.createDataFrame(rows, "id long, x double, y double"), "id", "y", ["x"])
    for r in glm.influence_measures(fit).collect():
        rest = (301 - 2 - 1 + r["std_pearson"] ** 2) / (301 - 2)
        assert math.isclose(r["cov_ratio"], 1 / ((1 - r["leverage"]) * rest ** 2), rel_tol=1e-9)
        assert r["id"] != 999 or r["cov_ratio"] < 1


def test_binomial_tails_against_direct_sums():
    for n, p in ((1, 0.3), (20, 0.5), (57, 0.03), (300, 0.81)):
        for k in range(n + 1):
            direct = math.fsum(math.comb(n, j) * p ** j * (1 - p) ** (n - j) for j in range(k, n + 1))
            assert math.isclose(binomial_upper(k, n, p), direct, rel_tol=1e-10, abs_tol=1e-15), (k, n, p)
    low, high = binomial_interval(8, 20)
    assert math.isclose(binomial_upper(8, 20, low), 0.025, rel_tol=1e-9) and math.isclose(binomial_upper(9, 20, high), 0.975, rel_tol=1e-9)
    assert binomial_interval(0, 5)[0] == 0.0 and binomial_interval(5, 5)[1] == 1.0
    assert 0.4999 < binomial_upper(500_000_000, 1_000_000_000, 0.5) < 0.5001


def test_confusion_tests_of_small_counts(spark):
    rows = [("m", True, True)] * 7 + [("m", True, False)] * 1 + [("m", False, True)] * 4 + [("m", False, False)] * 8 + [("sure", True, True)]
    got = {r["model"]: r for r in evaluate.confusion_tests(spark.createDataFrame(rows, "model string, a boolean, p boolean"), "model", "a", "p").collect()}
    m = got["m"]
    assert (m["n"], m["correct"], m["no_information_rate"]) == (20, 15, 0.6)
    assert math.isclose(m["p_above_rate"], math.fsum(math.comb(20, j) * 0.6 ** j * 0.4 ** (20 - j) for j in range(15, 21)), rel_tol=1e-10)
    assert math.isclose(m["mcnemar_statistic"], 0.8) and math.isclose(m["mcnemar_p"], math.erfc(math.sqrt(0.4)), rel_tol=1e-12)
    assert got["sure"]["mcnemar_statistic"] is None and got["sure"]["accuracy_high"] == 1.0 and got["sure"]["p_above_rate"] == 1.0
