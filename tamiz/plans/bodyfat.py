"""Body-fat study jobs (``body_measures``): missing data, distributions, correlations and
the least-squares regression of body fat on the body measures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.models.linear import fit_ols
from tamiz.operators import stats
from tamiz.operators.clean import drop_incomplete, missing_columns
from tamiz.operators.profile import stack_rows
from tamiz.operators.tables import any_null
from tamiz.session import run_dir, write_reports
from tamiz.sources.tables import load

TABLE = "body_measures"
KEY = "id"
RESPONSE = "grc"
MEASURES = ["altura", "pecho", "abdomen", "cadera", "muslo", "rodilla", "tobillo", "munieca"]
VARIABLES = [RESPONSE, *MEASURES]


def body(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, TABLE)


def missing_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with missing values, by key, naming the missing columns."""
    return missing_columns(body(spark, data_dir), KEY)


def histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty-bin equal-width right-closed histograms of every variable."""
    return stats.equal_width_histogram(body(spark, data_dir), VARIABLES, 30)


def box_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier counts of every variable. The outlier rows, as (variable,
    id), are written as the report ``outliers``."""
    report, outliers = stats.box_stats(body(spark, data_dir), VARIABLES, key=KEY)
    write_reports(run_dir(spark, "bodyfat_box_stats"), outliers=outliers)
    return report


def trend_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """One simple regression line of body fat on each measure."""
    return stats.trend_lines(body(spark, data_dir), RESPONSE, MEASURES)


def correlation_propagate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation matrix where a NULL anywhere voids every pair it touches."""
    exprs = {c: F.col(c) for c in VARIABLES}
    return stats.correlation_pairs(body(spark, data_dir), exprs, missing="propagate").drop("n_pairs")


def width_histogram(spark: SparkSession, data_dir: str, width: float = 5.0) -> DataFrame:
    """Histograms with bins ``width`` units wide, centred on its multiples and closed on the right,
    so that bins mean the same for all variables. Only bins with values are listed."""
    long = body(spark, data_dir).select(stack_rows([(c, F.col(c).cast("double")) for c in VARIABLES], ["variable", "v"]))
    center = F.ceil((F.col("v") - width / 2) / width) * width
    return long.where(F.col("v").isNotNull()).groupBy("variable", center.alias("center")).agg(F.count(F.lit(1)).alias("rows")).select(
        "variable", (F.col("center") - width / 2).alias("bin_low"), (F.col("center") + width / 2).alias("bin_high"), "rows")


def regression_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """OLS of body fat on all eight measures over complete rows, with its summary. The keys of the
    incomplete rows (``dropped_keys``) and the correlation matrix of the complete ones
    (``correlations``) are written as reports."""
    df = body(spark, data_dir)
    complete = drop_incomplete(df, VARIABLES)
    write_reports(run_dir(spark, "bodyfat_regression"), dropped_keys=df.where(any_null(VARIABLES)).select(KEY),
                  correlations=stats.correlation_pairs(complete, {c: F.col(c) for c in VARIABLES}))
    return fit_ols(complete, RESPONSE, MEASURES)
