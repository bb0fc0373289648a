"""How much each passenger trait and each service moves the odds of satisfaction, all else equal."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.models.glm import INTERCEPT, fit_logistic
from tamiz.plans import survey as S
from tamiz.session import cut_lineage

Z_95 = 1.959964


def terms() -> dict[str, Column]:
    """The model's terms over the cleaned survey: ratings and delay as numbers, traits as 0/1."""
    numbers = {c: F.col(c) for c in [*S.RATINGS, "arrival_delay_in_minutes"]}
    age, distance = S.age_band(), S.distance_band()
    traits = {"female": F.col("gender") == "female", "loyal_customer": F.col("customer_type") == "loyal customer",
              "business_travel": F.col("type_of_travel") == "business travel",
              "eco": F.col("travel_class") == "eco", "eco_plus": F.col("travel_class") == "eco plus",
              "age_jovenes": age == S.AGE_LABELS[0], "age_adultos_mayores": age == S.AGE_LABELS[2],
              "distance_medio": distance == S.DISTANCE_LABELS[1], "distance_largo": distance == S.DISTANCE_LABELS[2]}
    return {name: c.cast("double") for name, c in (numbers | traits).items()}


def satisfaction_odds(cleaned: DataFrame) -> DataFrame:
    """Logistic regression of satisfaction on all terms that vary over the rows: one row per term with
    its odds ratio, a 95% interval, and its effect per standard deviation, which makes terms
    comparable. A table without rows gives none; one where all or none are satisfied has no
    finite estimates."""
    x = terms()
    rows = cut_lineage(cleaned.select(S.target().alias("y"), *[c.alias(name) for name, c in x.items()]))
    spread = rows.agg(*[F.struct(F.stddev_pop(c).alias("sd"), (F.min(c) < F.max(c)).alias("varies")).alias(c) for c in x]).first()
    schema = ("term string, estimate double, std_error double, odds_ratio double, odds_low double, odds_high double, "
              "effect double")
    if rows.isEmpty():
        return cleaned.sparkSession.createDataFrame([], schema)
    fit = fit_logistic(rows, "y", "y", [c for c in x if spread[c]["varies"]])
    out = [(term, float(b), float(e), math.exp(b), math.exp(b - Z_95 * e), math.exp(b + Z_95 * e),
            None if term == INTERCEPT else float(b) * spread[term]["sd"]) for term, b, e in zip(fit.terms, fit.coef, fit.se)]
    return cleaned.sparkSession.createDataFrame(out, schema)


def satisfaction_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """What moves the odds of satisfaction among the cleaned survey's passengers."""
    return satisfaction_odds(S.clean(S.survey(spark, data_dir))[0])
