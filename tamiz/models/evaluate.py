"""Classifier evaluation as aggregates: confusion counts and their metrics, ROC curves and
the area under them (ties counted half)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tamiz.models.distributions import binomial_interval, binomial_upper, chi2_upper
from tamiz.operators.ordering import running_totals


def _div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a.cast("double") / b)


def confusion_metrics(scored: DataFrame, actual: str, predicted: str,
                      by: Sequence[str] = ()) -> DataFrame:
    """One row (per ``by`` group): tp, fn, fp, tn and accuracy, kappa, sensitivity,
    specificity, ppv, npv, prevalence and balanced accuracy. ``actual`` and ``predicted``
    are booleans (positive is true). A zero denominator gives NULL."""
    a, p = F.col(actual), F.col(predicted)
    grouped = scored.groupBy(*by) if by else scored
    c = grouped.agg(F.count_if(a & p).alias("tp"), F.count_if(a & ~p).alias("fn"),
                    F.count_if(~a & p).alias("fp"), F.count_if(~a & ~p).alias("tn"))
    # Doubles: products of counts overflow a bigint beyond some billion rows.
    tp, fn, fp, tn = (F.col(x).cast("double") for x in ("tp", "fn", "fp", "tn"))
    n = tp + fn + fp + tn
    acc = _div(tp + tn, n)
    pe = _div((tp + fp) * (tp + fn) + (fn + tn) * (fp + tn), n * n)
    sens, spec = _div(tp, tp + fn), _div(tn, tn + fp)
    return c.select(*by, "tp", "fn", "fp", "tn", acc.alias("accuracy"),
                    F.when(pe != 1, (acc - pe) / (F.lit(1.0) - pe)).alias("kappa"),
                    sens.alias("sensitivity"), spec.alias("specificity"),
                    _div(tp, tp + fp).alias("ppv"), _div(tn, tn + fn).alias("npv"),
                    _div(tp + fn, n).alias("prevalence"),
                    ((sens + spec) / 2).alias("balanced_accuracy"))


def recall_f1(scored: DataFrame, actual: str, predicted: str) -> DataFrame:
    """Recall, precision and F1 of the positive class only."""
    a, p = F.col(actual), F.col(predicted)
    c = scored.agg(F.count_if(a & p).alias("tp"), F.count_if(a & ~p).alias("fn"),
                   F.count_if(~a & p).alias("fp"))
    tp, fn, fp = F.col("tp"), F.col("fn"), F.col("fp")
    return c.select(_div(tp, tp + fn).alias("recall"), _div(tp, tp + fp).alias("precision"),
                    _div(2 * tp, 2 * tp + fp + fn).alias("f1"))


def _score_counts(scored: DataFrame, actual: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Positives and negatives per distinct score, with running totals in score order."""
    per = scored.groupBy(*by, F.col(score).alias("t")).agg(
        F.count_if(F.col(actual)).alias("pos"), F.count_if(~F.col(actual)).alias("neg"))
    return running_totals(per, [F.col("t")], ["pos", "neg"], group=by)


def roc_curve(scored: DataFrame, actual: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Sensitivity (score >= t) and specificity (score < t) at every distinct score t."""
    keys = list(by) or ["__all"]
    if not by:
        scored = scored.withColumn("__all", F.lit(0))
    cum = _score_counts(scored, actual, score, keys)
    # One row per group: the class totals every threshold is divided by.
    tot = cum.groupBy(*keys).agg(F.sum("pos").alias("__P"), F.sum("neg").alias("__N"))
    out = cum.join(F.broadcast(tot), keys, "inner")
    return out.select(*by, F.col("t").alias("threshold"),
                      ((F.col("__P") - F.col("pos_cum") + F.col("pos")) / F.col("__P")).alias("sensitivity"),
                      ((F.col("neg_cum") - F.col("neg")) / F.col("__N")).alias("specificity"))


def auc(scored: DataFrame, actual: str, score: str, by: Sequence[str] = ()) -> DataFrame:
    """Probability that a positive outscores a negative, ties counting half."""
    cum = _score_counts(scored, actual, score, by)
    below = F.col("neg_cum") - F.col("neg")
    grouped = cum.groupBy(*by) if by else cum
    out = grouped.agg(F.sum(F.col("pos").cast("double") * (below + 0.5 * F.col("neg"))).alias("__s"),
                      F.sum("pos").alias("__p"), F.sum("neg").alias("__n"))
    return out.select(*by, _div(F.col("__s"), F.col("__p").cast("double") * F.col("__n")).alias("auc"))


def compare_models(scored: DataFrame, model: str, actual: str, predicted: str, score: str
                   ) -> DataFrame:
    """One row per model: sensitivity, specificity, accuracy, kappa and AUC."""
    cm = confusion_metrics(scored, actual, predicted, by=[model]).select(
        model, "sensitivity", "specificity", "accuracy", "kappa")
    a = auc(scored, actual, score, by=[model])
    return cm.join(a, model, "inner").select(model, "sensitivity", "specificity", "accuracy",
                                            "kappa", "auc")


def confusion_tests(scored: DataFrame, model: str, actual: str, predicted: str) -> DataFrame:
    """One row per model: does it beat guessing, and do its two kinds of error balance?

    Accuracy with exact 95% limits, the share of the larger class (``no_information_rate``) with
    the chance of at least as many right answers by always naming it, and McNemar's test with
    continuity correction, NULL without errors. Models without rows are left out."""
    rows = []
    for r in confusion_metrics(scored, actual, predicted, by=[model]).collect():
        tp, fn, fp, tn = (r[c] for c in ("tp", "fn", "fp", "tn"))
        n, correct, errors = tp + fn + fp + tn, tp + tn, fp + fn
        if n:
            rate = max(tp + fn, fp + tn) / n
            statistic = (0.0 if fp == fn else (abs(fp - fn) - 1) ** 2 / errors) if errors else None
            rows.append((r[model], n, correct, correct / n, *binomial_interval(correct, n), rate, binomial_upper(correct, n, rate),
                         statistic, chi2_upper(statistic, 1) if errors else None))
    return scored.sparkSession.createDataFrame(rows, f"{model} string, n long, correct long, accuracy double, accuracy_low double, "
        "accuracy_high double, no_information_rate double, p_above_rate double, mcnemar_statistic double, mcnemar_p double")
