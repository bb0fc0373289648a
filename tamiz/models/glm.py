"""Binomial GLM (logistic regression) on Spark ML, with the diagnostics a statistician reads:
coefficient tests, deviance and AIC tables, backward selection, Hosmer-Lemeshow, VIF,
leverage, Cook's distance and one-step deletion influence measures.

Every pass over rows runs on Spark. Only coefficient-sized values (estimates, the k x k
weighted Gram matrix, group totals) reach the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tamiz.models.distributions import chi2_upper, normal_two_sided
from tamiz.models.moments import summed

INTERCEPT = "intercept"


@dataclass
class LogisticFit:
    """A fitted logistic model and the rows it was fitted on."""
    data: DataFrame
    key: str
    label: str
    predictors: list[str]
    coef: np.ndarray
    se: np.ndarray
    deviance: float
    null_deviance: float
    n: int

    @property
    def terms(self) -> list[str]:
        return [INTERCEPT, *self.predictors]

    @property
    def k(self) -> int:
        return len(self.coef)

    @property
    def aic(self) -> float:
        return self.deviance + 2.0 * self.k

    def x(self) -> list[Column]:
        """The design vector as columns, intercept first."""
        return [F.lit(1.0)] + [F.col(c).cast("double") for c in self.predictors]

    def eta(self) -> Column:
        return sum((F.lit(float(b)) * x for b, x in zip(self.coef, self.x())), F.lit(0.0))

    def probability(self) -> Column:
        return F.lit(1.0) / (F.lit(1.0) + F.exp(-self.eta()))


def fit_logistic(data: DataFrame, key: str, label: str, predictors: Sequence[str],
                 max_iter: int = 100, tol: float = 1e-10) -> LogisticFit:
    """Unpenalised maximum-likelihood logistic regression with intercept (IRLS on Spark).

    ``label`` must be 0/1; factor codes such as 1/2 are rejected.
    """
    bad = data.where(~F.col(label).isin(0, 1) | F.col(label).isNull()).limit(1).count()
    if bad:
        raise ValueError(f"{label} must hold only 0 and 1")
    predictors = list(predictors)
    assembled = VectorAssembler(inputCols=predictors, outputCol="__x").transform(
        data.select(F.col(label).cast("double").alias("__y"), *predictors)) if predictors else \
        data.select(F.col(label).cast("double").alias("__y"))
    glr = GeneralizedLinearRegression(family="binomial", link="logit", labelCol="__y",
                                      maxIter=max_iter, tol=tol, regParam=0.0, fitIntercept=True)
    if predictors:
        model = glr.setFeaturesCol("__x").fit(assembled)
        s = model.summary
        coef = np.array([model.intercept, *model.coefficients.toArray()])
        se_raw = list(s.coefficientStandardErrors)
        se = np.array([se_raw[-1], *se_raw[:-1]])
        deviance, null_dev, n = s.deviance, s.nullDeviance, s.numInstances
    else:
        # Intercept-only model: closed form from the mean.
        row = assembled.agg(F.count(F.lit(1)).alias("n"), F.sum("__y").alias("s")).first()
        n, pos = int(row["n"]), float(row["s"])
        p = pos / n
        b0 = float(np.log(p / (1 - p)))
        deviance = -2.0 * (pos * np.log(p) + (n - pos) * np.log(1 - p))
        coef, se, null_dev = np.array([b0]), np.array([np.sqrt(1.0 / (n * p * (1 - p)))]), deviance
    return LogisticFit(data=data, key=key, label=label, predictors=predictors, coef=coef,
                       se=se, deviance=float(deviance), null_deviance=float(null_dev), n=int(n))


def fit_many(data: DataFrame, key: str, label: str, term_sets: Sequence[Sequence[str]],
             threads: int = 8) -> list[LogisticFit]:
    """Fit several models over the same (cached) rows as concurrent Spark jobs."""
    from concurrent.futures import ThreadPoolExecutor
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(term_sets)))) as pool:
        return list(pool.map(lambda t: fit_logistic(data, key, label, t), term_sets))


COEF_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("z_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("null_deviance", T.DoubleType()),
    T.StructField("residual_deviance", T.DoubleType()), T.StructField("aic", T.DoubleType()),
    T.StructField("n_obs", T.LongType())])


def coefficient_table(fit: LogisticFit) -> DataFrame:
    """Estimates, standard errors, z tests and the fit's deviances, AIC and n per term."""
    rows = []
    for t, b, e in zip(fit.terms, fit.coef, fit.se):
        z = float(b / e)
        rows.append((t, float(b), float(e), z, normal_two_sided(z), fit.null_deviance,
                     fit.deviance, fit.aic, fit.n))
    return fit.data.sparkSession.createDataFrame(rows, COEF_SCHEMA)


def odds_ratios(fit: LogisticFit, z: float = 1.959964) -> DataFrame:
    """exp(estimate) with Wald intervals, per term."""
    rows = [(t, float(b), float(np.exp(b)), float(np.exp(b - z * e)), float(np.exp(b + z * e)))
            for t, b, e in zip(fit.terms, fit.coef, fit.se)]
    return fit.data.sparkSession.createDataFrame(
        rows, "term string, estimate double, odds_ratio double, ci_low double, ci_high double")


def fitted(fit: LogisticFit) -> DataFrame:
    """Fitted rows with key, 0/1 label, predictors and probability ``p``, kept off exact 0 and 1
    so that residuals of hopeless outliers stay finite."""
    p = F.least(F.greatest(fit.probability(), F.lit(1e-15)), F.lit(1.0 - 1e-15))
    return fit.data.select(fit.key, F.col(fit.label).cast("double").alias("__y"),
                           *fit.predictors).withColumn("p", p)


def weighted_gram(fit: LogisticFit) -> np.ndarray:
    """X'WX with w = p (1 - p), summed over the fitted rows in one aggregate."""
    rows = fitted(fit).withColumn("__w", F.col("p") * (F.lit(1.0) - F.col("p")))
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in fit.predictors]
    k = len(xs)
    aggs = [F.sum(F.col("__w") * xs[i] * xs[j]).alias(f"g{i}_{j}") for i in range(k) for j in range(i, k)]
    r = rows.agg(*aggs).first()
    g = np.zeros((k, k))
    for i in range(k):
        for j in range(i, k):
            g[i, j] = g[j, i] = r[f"g{i}_{j}"]
    return g


def _quad(m: np.ndarray, xs: list[Column]) -> Column:
    """x' M x as a column expression (M symmetric)."""
    k = len(xs)
    terms = []
    for i in range(k):
        terms.append(F.lit(float(m[i, i])) * xs[i] * xs[i])
        for j in range(i + 1, k):
            terms.append(F.lit(float(2.0 * m[i, j])) * xs[i] * xs[j])
    return sum(terms, F.lit(0.0))


def leverage(fit: LogisticFit, cov: np.ndarray | None = None) -> DataFrame:
    """Hat values h = w x' (X'WX)^-1 x per fitted row, flagged above 2k/n."""
    cov = np.linalg.inv(weighted_gram(fit)) if cov is None else cov
    rows = fitted(fit)
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in fit.predictors]
    w = F.col("p") * (F.lit(1.0) - F.col("p"))
    out = rows.withColumn("leverage", w * _quad(cov, xs))
    return out.withColumn("high_leverage", F.col("leverage") > 2.0 * fit.k / fit.n)


def cooks_distance(fit: LogisticFit) -> DataFrame:
    """Pearson residuals and Cook's distance per fitted row, flagged above 1."""
    lev = leverage(fit)
    r = (F.col("__y") - F.col("p")) / F.sqrt(F.col("p") * (F.lit(1.0) - F.col("p")))
    out = lev.withColumn("pearson_residual", r)
    h = F.col("leverage")
    out = out.withColumn("cooks_distance", F.pow(F.col("pearson_residual") / (F.lit(1.0) - h), 2)
                         * h / fit.k)
    return out.withColumn("influential", F.col("cooks_distance") > 1.0)


def influence_measures(fit: LogisticFit) -> DataFrame:
    """One-step deletion influence per fitted row: DFBETAS per term, DFFITS, covariance
    ratio, standardised Pearson and deviance residuals, studentised residual, Cook's
    distance, and whether any measure flags the row (the usual cut-offs)."""
    cov = np.linalg.inv(weighted_gram(fit))
    k, n = fit.k, fit.n
    rows = leverage(fit, cov)
    xs = [F.lit(1.0)] + [F.col(c).cast("double") for c in fit.predictors]
    y, p, h = F.col("__y"), F.col("p"), F.col("leverage")
    w = p * (F.lit(1.0) - p)
    pearson = (y - p) / F.sqrt(w)
    dev_res = F.signum(y - p) * F.sqrt(-2.0 * (y * F.log(p) + (F.lit(1.0) - y) * F.log(F.lit(1.0) - p)))
    out = rows.withColumns({"pearson_residual": pearson, "deviance_residual": dev_res})
    out = out.withColumn("std_pearson", F.col("pearson_residual") / F.sqrt(F.lit(1.0) - h))
    out = out.withColumn("student_residual", F.signum(y - p) * F.sqrt(
        F.pow(F.col("deviance_residual"), 2) + h * F.pow(F.col("std_pearson"), 2)))
    se = np.sqrt(np.diag(cov))
    dfb = {}
    for j, t in enumerate(fit.terms):
        # Change in coefficient j when the row is left out, over its standard error.
        row_j = sum((F.lit(float(cov[j, i])) * xs[i] for i in range(k)), F.lit(0.0))
        dfb[f"dfbeta_{t}"] = row_j * (y - p) / (F.lit(1.0) - h) / F.lit(float(se[j]))
    out = out.withColumns(dfb)
    out = out.withColumn("dffits", F.col("std_pearson") * F.sqrt(h / (F.lit(1.0) - h)))
    rest = (F.lit(float(n - k - 1)) + F.pow(F.col("std_pearson"), 2)) / float(n - k)
    out = out.withColumn("cov_ratio", F.lit(1.0) / ((F.lit(1.0) - h) * F.pow(rest, F.lit(float(k)))))
    out = out.withColumn("cooks_distance", F.pow(F.col("std_pearson"), 2) * h / (k * (F.lit(1.0) - h)))
    flag = ((F.abs(F.col("dffits")) > 3.0 * (k / (n - k)) ** 0.5)
            | (F.abs(F.lit(1.0) - F.col("cov_ratio")) > 3.0 * k / (n - k))
            | (F.col("cooks_distance") > 1.0) | (h > 3.0 * k / n))
    for name in dfb:
        flag = flag | (F.abs(F.col(name)) > 1.0)
    out = out.withColumn("flagged", flag)
    return out.select(fit.key, *dfb, "dffits", "cov_ratio", "student_residual", "std_pearson",
                      "cooks_distance", "leverage", "flagged")


def vif(fit: LogisticFit) -> DataFrame:
    """Variance inflation factors from the coefficient covariance without the intercept,
    scaled to a correlation matrix; flagged above 5."""
    cov = np.linalg.inv(weighted_gram(fit))[1:, 1:]  # empty for a model without predictors
    d = np.sqrt(np.diag(cov))
    r = cov / np.outer(d, d)
    v = np.diag(np.linalg.inv(r))
    rows = [(t, float(x), bool(x > 5.0)) for t, x in zip(fit.predictors, v)]
    return fit.data.sparkSession.createDataFrame(rows, "term string, vif double, above_5 boolean")


def deviance_table(fits: dict[str, LogisticFit]) -> DataFrame:
    """Residual df and deviance per model, with successive differences and chi-square p."""
    rows, prev = [], None
    for name, f in fits.items():
        df_res = f.n - f.k
        if prev is None:
            rows.append((name, df_res, f.deviance, None, None, None))
        else:
            ddf = prev[0] - df_res
            ddev = prev[1] - f.deviance
            rows.append((name, df_res, f.deviance, ddf, ddev,
                         chi2_upper(ddev, ddf) if ddf > 0 else None))
        prev = (df_res, f.deviance)
    spark = next(iter(fits.values())).data.sparkSession
    return spark.createDataFrame(rows, "model string, resid_df bigint, resid_deviance double, "
                                       "df_diff bigint, deviance_diff double, p_value double")


def aic_table(fits: dict[str, LogisticFit]) -> DataFrame:
    spark = next(iter(fits.values())).data.sparkSession
    return spark.createDataFrame([(m, f.k, f.aic) for m, f in fits.items()],
                                 "model string, n_params int, aic double")


def newton_sums(fit: LogisticFit, coefs: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Gradient, information matrix and deviance of every row of ``coefs``, coefficients of one model
    over the terms of ``fit`` (0 for terms it lacks), all in one scan."""
    m, k = coefs.shape

    def part(rows: np.ndarray) -> np.ndarray:
        y, x = rows[:, :1], rows[:, 1:]
        eta = x @ coefs.T
        p = np.exp(-np.logaddexp(0.0, -eta))
        w = p * (1.0 - p)
        information = [(x * w[:, [i]]).T @ x for i in range(m)]
        deviance = 2.0 * (np.logaddexp(0.0, eta) - y * eta).sum(axis=0)
        return np.concatenate([((y - p).T @ x).ravel(), np.ravel(information), deviance])

    sums = summed(fit.data, [F.col(fit.label), *fit.x()], part, m * k + m * k * k + m)
    return sums[:m * k].reshape(m, k), sums[m * k:-m].reshape(m, k, k), sums[-m:]


def without_each(fit: LogisticFit, max_iter: int = 100, tol: float = 1e-10) -> list[LogisticFit]:
    """The models that lack one predictor of ``fit`` each, in its order, all fitted together.

    Every Newton step of all models takes one scan. They start where the quadratic approximation
    at ``fit`` puts their optimum, so that few steps are left."""
    cov = np.linalg.pinv(newton_sums(fit, fit.coef[None])[1][0])
    terms = range(1, fit.k)
    kept = [np.delete(np.arange(fit.k), j) for j in terms]
    coefs = np.array([fit.coef - (fit.coef[j] / cov[j, j] * cov[j] if cov[j, j] > 0 else 0.0) for j in terms])
    coefs[np.arange(len(terms)), list(terms)] = 0.0
    before = np.full(len(terms), np.inf)
    for _ in range(max_iter):
        gradient, information, deviance = newton_sums(fit, coefs)
        inverse = [np.linalg.pinv(h[np.ix_(at, at)], hermitian=True) for h, at in zip(information, kept)]
        if (np.abs(before - deviance) <= tol * (deviance + 0.1)).all():
            break
        before = deviance
        for c, g, v, at in zip(coefs, gradient, inverse, kept):
            c[at] += v @ g[at]
    return [replace(fit, predictors=[fit.terms[i] for i in at[1:]], coef=c[at], se=np.sqrt(np.diag(v)), deviance=float(d))
            for c, v, d, at in zip(coefs, inverse, deviance, kept)]


def backward_selection(data: DataFrame, key: str, label: str, predictors: Sequence[str]
                       ) -> tuple[DataFrame, LogisticFit]:
    """Backward elimination on AIC: at each step drop the predictor whose removal lowers AIC
    most (ties: the earliest listed), until no removal lowers it. The design rows are
    cached once; the candidates of a step are fitted together."""
    best = fit_logistic(data.persist(), key, label, predictors)
    steps = [(0, None, best.aic, best.predictors)]
    while best.predictors:
        fits = without_each(best)
        i = min(range(len(fits)), key=lambda i: fits[i].aic)
        if fits[i].aic >= best.aic:
            break
        steps.append((len(steps), best.predictors[i], fits[i].aic, fits[i].predictors))
        best = fits[i]
    table = data.sparkSession.createDataFrame(
        steps, "step int, removed_term string, aic double, terms array<string>")
    return table, best


def hosmer_lemeshow(scored: DataFrame, label: str = "__y", prob: str = "p", groups: int = 10
                    ) -> DataFrame:
    """Observed against expected counts in groups cut at exact quantiles of the fitted
    probabilities; chi-square on groups - 2 degrees of freedom."""
    from tamiz.operators.quantiles import quantile_row
    cuts = quantile_row(scored, [prob], [i / groups for i in range(groups + 1)])[prob]
    p = F.col(prob)
    g = F.when((p >= cuts[0]) & (p <= cuts[1]), F.lit(1))
    for i in range(2, groups + 1):
        g = g.when((p > cuts[i - 1]) & (p <= cuts[i]), F.lit(i))
    per = scored.groupBy(g.alias("group")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.col(label)).cast("long").alias("observed_1"),
        F.sum(p).alias("expected_1")).where(F.col("group").isNotNull())
    per = per.withColumns({"observed_0": F.col("n") - F.col("observed_1"),
                           "expected_0": F.col("n") - F.col("expected_1")})
    local = per.collect()
    stat = sum((r["observed_1"] - r["expected_1"]) ** 2 / r["expected_1"]
               + (r["observed_0"] - r["expected_0"]) ** 2 / r["expected_0"] for r in local)
    pval = chi2_upper(stat, len(local) - 2) if len(local) > 2 else None
    return per.select(F.col("group").cast("int"), "n", "observed_1", "expected_1", "observed_0",
                      "expected_0", F.lit(float(stat)).alias("statistic"),
                      F.lit(pval).cast("double").alias("p_value"))
