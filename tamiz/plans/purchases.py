"""Retail purchase jobs (``purchases``): description, redundancy check and preparation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tamiz.functions.bands import cut
from tamiz.functions.text import map_values
from tamiz.operators import profile
from tamiz.operators.clean import impute_group_median
from tamiz.session import run_dir, write_reports
from tamiz.sources.tables import load

TABLE = "purchases"
# Purchase frequency words and their length in days.
FREQUENCY_DAYS = {"Weekly": 7, "Fortnightly": 14, "Bi-Weekly": 14, "Monthly": 30,
                  "Quarterly": 90, "Every 3 Months": 90, "Annually": 365}
AGE_GROUPS = ["Young Adult", "Adult", "Middle-aged", "Senior"]


def purchases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, TABLE)


def columns_equal(df: DataFrame, a: str, b: str) -> DataFrame:
    """One row: rows where ``a`` and ``b`` differ (a NULL on either side differs), and
    whether there are none."""
    differ = ~F.coalesce(F.col(a) == F.col(b), F.lit(False))
    out = df.agg(F.count_if(differ).alias("mismatches"))
    return out.select((F.col("mismatches") == 0).alias("all_equal"), "mismatches")


def discount_promo_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Are the discount and promo-code columns equal on every row?"""
    return columns_equal(purchases(spark, data_dir), "discount_applied", "promo_code_used")


def describe_all(df: DataFrame) -> DataFrame:
    """Per column: count; for text unique, top and freq; for numbers mean, sd, min,
    exact quartiles and max."""
    numeric = profile.numeric_columns(df)
    text = [c for c in df.columns if c not in numeric]
    counts = profile.value_counts(df, text, keep_null=False)
    per_text = counts.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("unique"), F.sum("cases").alias("tcount"),
        F.min_by(F.struct("value", "cases"), F.struct(-F.col("cases"), F.col("value"))).alias("__top"))
    per_text = per_text.select("column_name", "tcount", "unique", F.col("__top.value").alias("top"),
                               F.col("__top.cases").alias("freq"))
    from tamiz.operators.stats import describe_numeric
    num = describe_numeric(df, numeric).withColumnRenamed("count", "ncount")
    names = df.columns
    base = df.sparkSession.createDataFrame([(c,) for c in names], "column_name string")
    out = base.join(per_text, "column_name", "left").join(num, "column_name", "left")
    count = F.coalesce("tcount", "ncount", F.lit(0)).cast("long")
    unique = F.when(F.col("column_name").isin(text), F.coalesce("unique", F.lit(0)).cast("long"))
    return out.select("column_name", count.alias("count"), unique.alias("unique"), "top", "freq", "mean", "std", "min", "q1", "median", "q3", "max")


def describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Description of every purchase column."""
    return describe_all(purchases(spark, data_dir))


def age_quartile_edges(df: DataFrame, col: str = "age") -> list[float]:
    """Fit step: exact interpolated 0, 25, 50, 75 and 100 percentiles."""
    from tamiz.operators.quantiles import quantile_row
    return quantile_row(df, [col], [0.0, 0.25, 0.5, 0.75, 1.0])[col]


def prepare(raw: DataFrame) -> DataFrame:
    """Impute ratings by category median, rename the amount, add age quartile groups and
    purchase frequency in days, drop the redundant promo column."""
    df = impute_group_median(raw, "review_rating", "category")
    edges = age_quartile_edges(df)
    df = df.withColumnRenamed("purchase_amount_usd", "purchase_amount")
    df = df.withColumns({
        "age_group": cut("age", edges, AGE_GROUPS),
        "purchase_frequency_days": map_values("frequency_of_purchases", FREQUENCY_DAYS).cast("int")})
    return df.drop("promo_code_used")


GROUPINGS = ["gender", "age_group", "category", "item_purchased", "location", "season", "subscription_status",
             "discount_applied", "shipping_type", "payment_method"]


def spend_by_group(prepared: DataFrame) -> DataFrame:
    """What the customers of every group of every grouping spend in a year, from amount and frequency.

    Customers of unknown frequency count as customers only. ``spend_share`` is the group's part of
    all spending. Sums and shares are NULL for groups without a known customer."""
    spend = F.col("purchase_amount") * 365 / F.col("purchase_frequency_days")
    rows = prepared.select(spend.alias("spend"), "review_rating", profile.stack_rows(
        [(c, F.col(c).cast("string")) for c in GROUPINGS], ["grouping", "group_value"]))
    groups = rows.groupBy("grouping", "group_value").agg(
        F.count(F.lit(1)).alias("customers"), F.count("spend").alias("known_customers"), F.sum("spend").alias("yearly_spend"),
        F.avg("spend").alias("mean_yearly_spend"), F.avg("review_rating").alias("mean_rating"))
    # Every grouping holds all customers, so its groups sum to all spending.
    share = F.try_divide("yearly_spend", F.sum("yearly_spend").over(Window.partitionBy("grouping")))
    return groups.select("grouping", "group_value", "customers", "known_customers", "yearly_spend", "mean_yearly_spend",
                         share.alias("spend_share"), "mean_rating")


def yearly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated yearly spending of every customer group."""
    return spend_by_group(prepare(purchases(spark, data_dir)))


def preparation(spark: SparkSession, data_dir: str, export: bool = True) -> DataFrame:
    """The prepared purchase table, exported as headed CSV and read back from Parquet. Whether the
    dropped promo column repeats the discount column on every row is the report ``redundancy``."""
    from tamiz.sources.files import write_csv
    prepared = prepare(purchases(spark, data_dir))
    if not export:
        return prepared
    folder = run_dir(spark, "purchases_prepared")
    prepared.write.parquet(f"{folder}/parquet")
    out = spark.read.parquet(f"{folder}/parquet")
    write_csv(out, f"{folder}/csv")
    write_reports(folder, redundancy=discount_promo_equal(spark, data_dir))
    return out
