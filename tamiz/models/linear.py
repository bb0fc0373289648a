"""Ordinary least squares on Spark ML with the classic summary table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from tamiz.models.distributions import t_two_sided

OLS_SCHEMA = T.StructType([
    T.StructField("term", T.StringType()), T.StructField("estimate", T.DoubleType()),
    T.StructField("std_error", T.DoubleType()), T.StructField("t_value", T.DoubleType()),
    T.StructField("p_value", T.DoubleType()), T.StructField("r_squared", T.DoubleType()),
    T.StructField("adj_r_squared", T.DoubleType()), T.StructField("f_statistic", T.DoubleType()),
    T.StructField("n_obs", T.LongType())])


def fit_ols(df: DataFrame, label: str, terms: Sequence[str]) -> DataFrame:
    """Unweighted, unpenalised least squares with intercept (normal equations, one pass).

    One row per term, intercept first: estimate, standard error from the residual variance
    on n - k - 1 degrees of freedom, t value, two-sided p value; plus R², adjusted R², the
    overall F statistic and n on every row.
    """
    data = VectorAssembler(inputCols=list(terms), outputCol="__x").transform(df.select(label, *terms))
    lr = LinearRegression(featuresCol="__x", labelCol=label, solver="normal", regParam=0.0,
                          elasticNetParam=0.0, fitIntercept=True, standardization=False)
    model = lr.fit(data)
    s = model.summary
    k = len(terms)
    n = s.numInstances
    est = [model.intercept, *model.coefficients.toArray().tolist()]
    se_raw = list(s.coefficientStandardErrors)
    se = [se_raw[-1], *se_raw[:-1]]
    dof = n - k - 1
    r2 = s.r2
    f_stat = (r2 / k) / ((1.0 - r2) / dof) if dof > 0 and r2 < 1 else None
    rows = []
    for name, b, e in zip(["intercept", *terms], est, se):
        t = b / e if e else None
        rows.append((name, float(b), float(e), t, t_two_sided(t, dof) if t is not None else None,
                     float(r2), float(s.r2adj), f_stat, int(n)))
    return df.sparkSession.createDataFrame(rows, OLS_SCHEMA)
