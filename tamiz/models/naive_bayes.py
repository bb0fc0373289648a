"""Naive Bayes mixing Gaussian terms for numeric features and frequency tables for
categorical ones, which MLlib's NaiveBayes cannot combine. Fitting is one grouped aggregate;
scoring is a column expression with the fitted statistics as literals."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tamiz.operators.profile import stack_rows

# Probability used in place of a zero frequency when scoring.
ZERO_FLOOR = 0.001


@dataclass
class MixedNaiveBayes:
    label: str
    numeric: list[str]
    categorical: list[str]
    stats: DataFrame
    local: dict

    def posterior(self, positive: str) -> Column:
        """Posterior probability of class ``positive``; NULL features are skipped."""
        logs = {}
        for cls, s in self.local.items():
            lp = F.lit(math.log(s["prior"]))
            for c in self.numeric:
                mu, sd = s["mean"][c], s["sd"][c]
                if mu is None or not sd:
                    continue
                x = F.col(c).cast("double")
                term = F.lit(-math.log(sd * math.sqrt(2 * math.pi))) - F.pow((x - mu) / sd, 2) / 2
                lp = lp + F.coalesce(term, F.lit(0.0))
            for c in self.categorical:
                probs = s["prob"][c]
                pairs = []
                for lv, pr in probs.items():
                    pairs += [F.lit(lv), F.lit(math.log(pr or ZERO_FLOOR))]
                logp = F.try_element_at(F.create_map(*pairs), F.col(c)) if pairs else F.lit(None)
                seen = F.col(c).isNotNull()
                lp = lp + F.when(seen, F.coalesce(logp, F.lit(math.log(ZERO_FLOOR)))).otherwise(0.0)
            logs[cls] = lp
        top = F.greatest(*logs.values()) if len(logs) > 1 else list(logs.values())[0]
        denom = sum((F.exp(v - top) for v in logs.values()), F.lit(0.0))
        return F.exp(logs[positive] - top) / denom


def fit_mixed_naive_bayes(df: DataFrame, label: str, numeric: Sequence[str],
                          categorical: Sequence[str]) -> MixedNaiveBayes:
    """Priors, per-class mean and sample sd of numeric features, and per-class level
    frequencies (no smoothing) of categorical features, over rows with a label."""
    df = df.where(F.col(label).isNotNull())
    aggs = [F.count(F.lit(1)).alias("__n")]
    for c in numeric:
        aggs += [F.avg(F.col(c).cast("double")).alias(f"mean_{c}"),
                 F.stddev_samp(F.col(c).cast("double")).alias(f"sd_{c}")]
    per = df.groupBy(label).agg(*aggs)
    total = F.sum("__n").over(Window.partitionBy())
    # ``per`` holds one row per class, so this total is over a handful of rows.
    per = per.withColumn("__prior", F.col("__n") / total)
    rows = [("prior", [F.lit(None).cast("string"), F.lit(None).cast("string"), F.col("__prior")])]
    for c in numeric:
        rows.append(("mean", [F.lit(c), F.lit(None).cast("string"), F.col(f"mean_{c}")]))
        rows.append(("sd", [F.lit(c), F.lit(None).cast("string"), F.col(f"sd_{c}")]))
    cont = per.select(F.col(label).alias("class"),
                      stack_rows(rows, ["statistic", "variable", "level", "value"]))
    cat = None
    for c in categorical:
        counts = df.where(F.col(c).isNotNull()).groupBy(label, F.col(c).cast("string").alias("level")) \
            .agg(F.count(F.lit(1)).alias("__k"))
        w = Window.partitionBy(label)
        part = counts.select(F.col(label).alias("class"), F.lit("prob").alias("statistic"),
                             F.lit(c).alias("variable"), "level",
                             (F.col("__k") / F.sum("__k").over(w)).alias("value"))
        cat = part if cat is None else cat.unionByName(part)
    stats = cont if cat is None else cont.unionByName(cat)
    stats = stats.select("class", "variable", "level", "statistic", "value")
    local: dict = {}
    for r in stats.collect():
        s = local.setdefault(r["class"], {"prior": None, "mean": {}, "sd": {}, "prob": {}})
        if r["statistic"] == "prior":
            s["prior"] = r["value"]
        elif r["statistic"] in ("mean", "sd"):
            s[r["statistic"]][r["variable"]] = r["value"]
        else:
            s["prob"].setdefault(r["variable"], {})[r["level"]] = r["value"]
    for s in local.values():
        for c in categorical:
            s["prob"].setdefault(c, {})
    return MixedNaiveBayes(label, list(numeric), list(categorical), stats, local)
