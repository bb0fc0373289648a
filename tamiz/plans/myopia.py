"""Child-myopia study jobs (``myopia_study``): logistic model with tests and diagnostics,
mixed naive Bayes, evaluation, distributions and a stratified train/test study."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.models import evaluate, glm
from tamiz.models.naive_bayes import fit_mixed_naive_bayes
from tamiz.models.split import split_sizes, stratified_split
from tamiz.operators import stats
from tamiz.operators.clean import duplicate_counts
from tamiz.operators.ordering import running_totals
from tamiz.session import run_dir, write_reports
from tamiz.sources.tables import load

TABLE = "myopia_study"
KEY = "id"
LABEL = "mio"
POSITIVE, NEGATIVE = "Si", "No"
MEASURES = ["spheq", "al", "acd", "vcd", "sporthr", "tvhr"]
FACTOR = "ma"
FACTOR_DUMMY = "ma_Si"
PREDICTORS = [*MEASURES, FACTOR_DUMMY]
# Nested models compared by deviance and AIC.
NESTED = {"m1": ["spheq"], "m2": ["spheq", FACTOR_DUMMY], "m3": PREDICTORS}
THRESHOLD = 0.5
TRAIN_FRACTION = 0.7
SPLIT_SEED = 666
KDE_POINTS = 512


def myopia(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, TABLE)


def design(df: DataFrame) -> DataFrame:
    """Complete rows coded for the model: y (1 for 'Si'), the measures and ma_Si."""
    complete = df.na.drop("any", subset=[LABEL, *MEASURES, FACTOR])
    return complete.select(KEY, (F.col(LABEL) == POSITIVE).cast("int").alias("y"),
                           *[F.col(c).cast("double") for c in MEASURES],
                           (F.col(FACTOR) == POSITIVE).cast("double").alias(FACTOR_DUMMY))


def full_fit(spark: SparkSession, data_dir: str, predictors=PREDICTORS) -> glm.LogisticFit:
    return glm.fit_logistic(design(myopia(spark, data_dir)).persist(), KEY, "y", predictors)


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric design rows: intercept, measures and ma_Si as an array, with the label."""
    d = design(myopia(spark, data_dir))
    return d.select(KEY, F.array(F.lit(1.0), *[F.col(c) for c in PREDICTORS]).alias("features"),
                    F.col("y").cast("double").alias("label"))


def logistic_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full logistic model: coefficients, standard errors, z tests, deviances and AIC."""
    return glm.coefficient_table(full_fit(spark, data_dir))


def odds_ratios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Odds ratios with Wald 95% intervals for every term."""
    return glm.odds_ratios(full_fit(spark, data_dir))


def scored(fit: glm.LogisticFit) -> DataFrame:
    out = glm.fitted(fit)
    return out.select(KEY, (F.col("__y") == 1).alias("actual"), F.col("p").alias("probability"),
                      (F.col("p") >= THRESHOLD).alias("positive"))


def predict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fitted probability of myopia per complete child, classified at 0.5."""
    s = scored(full_fit(spark, data_dir))
    return s.select(KEY, "probability",
                    F.when(F.col("positive"), POSITIVE).otherwise(NEGATIVE).alias("predicted"))


def confusion_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Confusion counts and derived metrics of the full model at 0.5."""
    return evaluate.confusion_metrics(scored(full_fit(spark, data_dir)), "actual", "positive")


def recall_f1(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recall, precision and F1 of the myopic class."""
    return evaluate.recall_f1(scored(full_fit(spark, data_dir)), "actual", "positive")


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """ROC points at every distinct fitted probability."""
    return evaluate.roc_curve(scored(full_fit(spark, data_dir)), "actual", "probability")


def auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Area under the ROC curve of the full model."""
    return evaluate.auc(scored(full_fit(spark, data_dir)), "actual", "probability")


def nested_fits(spark: SparkSession, data_dir: str) -> dict[str, glm.LogisticFit]:
    d = design(myopia(spark, data_dir)).persist()
    fits = glm.fit_many(d, KEY, "y", list(NESTED.values()))
    return dict(zip(NESTED, fits))


def deviance_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Analysis of deviance of three nested logistic models."""
    return glm.deviance_table(nested_fits(spark, data_dir))


def aic_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parameter count and AIC of three logistic models."""
    return glm.aic_table(nested_fits(spark, data_dir))


def backward_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backward elimination on AIC from the full model."""
    table, _ = glm.backward_selection(design(myopia(spark, data_dir)), KEY, "y", PREDICTORS)
    return table


def hosmer_lemeshow(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hosmer-Lemeshow test of the full model over ten probability groups."""
    return glm.hosmer_lemeshow(glm.fitted(full_fit(spark, data_dir)))


def vif(spark: SparkSession, data_dir: str) -> DataFrame:
    """Variance inflation factors of the full model's predictors."""
    return glm.vif(full_fit(spark, data_dir))


def leverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leverage per fitted child, flagged above 2k/n."""
    return glm.leverage(full_fit(spark, data_dir)).select(KEY, "leverage", "high_leverage")


def cooks_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cook's distance per fitted child, flagged above 1."""
    return glm.cooks_distance(full_fit(spark, data_dir)).select(
        KEY, "pearson_residual", "cooks_distance", "influential")


def influence_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """DFBETAS, DFFITS, covariance ratio and studentised residuals per child."""
    return glm.influence_measures(full_fit(spark, data_dir))


def fit_bayes(df: DataFrame):
    return fit_mixed_naive_bayes(df, LABEL, MEASURES, [FACTOR])


def naive_bayes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mixed naive Bayes statistics: priors, Gaussian terms and ma frequencies per class."""
    return fit_bayes(myopia(spark, data_dir)).stats


def both_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows scored by the full logistic model and by mixed naive Bayes, on the former's rows."""
    raw = myopia(spark, data_dir)
    fit = full_fit(spark, data_dir)
    nb = fit_bayes(raw)
    logit = scored(fit).withColumn("model", F.lit("logistic"))
    rows = raw.join(fit.data.select(KEY), KEY, "left_semi")
    bayes = rows.select(KEY, (F.col(LABEL) == POSITIVE).alias("actual"),
                        nb.posterior(POSITIVE).alias("probability"))
    bayes = bayes.withColumn("positive", F.col("probability") >= THRESHOLD) \
        .withColumn("model", F.lit("naive_bayes"))
    return logit.unionByName(bayes.select(*logit.columns))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Full logistic model against mixed naive Bayes on the logistic model's rows."""
    return evaluate.compare_models(both_models(spark, data_dir), "model", "actual", "positive", "probability")


def confusion_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whether both classifiers beat guessing, and whether their errors lean to one side."""
    return evaluate.confusion_tests(both_models(spark, data_dir), "model", "actual", "positive")


def kde(spark: SparkSession, data_dir: str, col: str = "spheq") -> DataFrame:
    """Gaussian kernel density of refraction per class on a shared 512-point grid."""
    return stats.gaussian_kde(myopia(spark, data_dir), col, LABEL, KDE_POINTS)


def pair_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise correlations of the measurements overall and within each class."""
    df = myopia(spark, data_dir)
    exprs = {c: F.col(c).cast("double") for c in MEASURES}
    overall = stats.correlation_pairs(df, exprs, ordered=False, diagonal=False) \
        .withColumn("group", F.lit("all"))
    per = stats.correlation_pairs(df.where(F.col(LABEL).isNotNull()), exprs, ordered=False,
                                  by=LABEL, diagonal=False).withColumnRenamed(LABEL, "group")
    cols = ["group", "var_a", "var_b", "n_pairs", "r"]
    return overall.select(*cols).unionByName(per.select(*cols))


def long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per child and measured variable, NULL values kept."""
    df = myopia(spark, data_dir).select(KEY, LABEL, *[F.col(c).cast("double") for c in MEASURES])
    return df.unpivot([KEY, LABEL], MEASURES, "variable", "valor")


def duplicate_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Children whose measurements repeat an earlier child's, ignoring the row number."""
    out = duplicate_counts(myopia(spark, data_dir), ignore=[KEY])
    return out.select("rows", F.col("duplicates_without").alias("duplicates"))


def split(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """70/30 split stratified by class with exact per-class sizes, which are written as the report
    ``split_sizes``."""
    parts = stratified_split(myopia(spark, data_dir).select(KEY, LABEL), LABEL, KEY, TRAIN_FRACTION, seed=seed)
    write_reports(run_dir(spark, "myopia_split"), split_sizes=split_sizes(parts, LABEL))
    return parts


def split_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and test sizes per class."""
    return split_sizes(split(spark, data_dir), LABEL)


def classifier_study(spark: SparkSession, data_dir: str, seed: int = SPLIT_SEED) -> DataFrame:
    """Split, fit and prune a logistic model, fit mixed naive Bayes, and compare all three
    on the complete test rows. The reports of ``diagnostics`` are written to a new folder."""
    raw = myopia(spark, data_dir)
    parts = stratified_split(raw, LABEL, KEY, TRAIN_FRACTION, seed=seed).persist()
    train = parts.where(F.col("split") == "train").drop("split")
    test = parts.where(F.col("split") == "test").drop("split")
    d_train = design(train).persist()
    d_test = design(test).persist()
    full = glm.fit_logistic(d_train, KEY, "y", PREDICTORS)
    steps, step = glm.backward_selection(d_train, KEY, "y", PREDICTORS)
    write_reports(run_dir(spark, "myopia_study"), **diagnostics(steps, step, full))
    train_complete = train.join(d_train.select(KEY), KEY, "left_semi")
    nb = fit_bayes(train_complete)
    frames = []
    for name, f in (("logistic_full", full), ("logistic_step", step)):
        p = f.probability()
        frames.append(d_test.select(F.lit(name).alias("model"), (F.col("y") == 1).alias("actual"),
                                    p.alias("probability"), (p >= THRESHOLD).alias("positive")))
    test_complete = test.join(d_test.select(KEY), KEY, "left_semi")
    pb = nb.posterior(POSITIVE)
    frames.append(test_complete.select(F.lit("naive_bayes").alias("model"),
                                       (F.col(LABEL) == POSITIVE).alias("actual"),
                                       pb.alias("probability"), (pb >= THRESHOLD).alias("positive")))
    scored_all = frames[0].unionByName(frames[1]).unionByName(frames[2])
    return evaluate.compare_models(scored_all, "model", "actual", "positive", "probability")


def diagnostics(steps: DataFrame, step: glm.LogisticFit, full: glm.LogisticFit) -> dict[str, DataFrame]:
    """Reports on a pruned model: the steps, deviance and AIC tables against the full model,
    Hosmer-Lemeshow, VIF, and the rows flagged by leverage and by Cook's distance."""
    fits = {"logistic_step": step, "logistic_full": full}
    return {"steps": steps, "deviance": glm.deviance_table(fits), "aic": glm.aic_table(fits),
            "hosmer_lemeshow": glm.hosmer_lemeshow(glm.fitted(step)), "vif": glm.vif(step),
            "leverage": glm.leverage(step).where("high_leverage").select(KEY, "leverage"),
            "cooks": glm.cooks_distance(step).where("influential").select(KEY, "cooks_distance")}


def first_by_digest(df: DataFrame, share: tuple[int, int] = (7, 10)) -> DataFrame:
    """Of every class the first rows in the order of the MD5 digest of their key: ``share`` of
    them, rounded up."""
    counted = df.withColumns({"__digest": F.md5(F.col(KEY).cast("string").cast("binary")), "__one": F.lit(1)})
    ranked = running_totals(counted, [F.col("__digest"), F.col(KEY)], ["__one"], suffix="_rank", group=[LABEL])
    last = df.groupBy(LABEL).agg(F.ceil(F.count(F.lit(1)) * share[0] / share[1]).alias("__last"))
    return ranked.join(last, LABEL).where(F.col("__one_rank") <= F.col("__last")).select(*df.columns)


def step_diagnostics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Goodness of fit, collinearity, leverage and influence of the pruned logistic model on its
    training rows: one row per diagnostic and item, with its value and whether it is flagged."""
    rows = design(first_by_digest(myopia(spark, data_dir))).persist()
    _, fit = glm.backward_selection(rows, KEY, "y", PREDICTORS)
    test = glm.hosmer_lemeshow(glm.fitted(fit)).select("statistic", "p_value").first()
    tests = [("hosmer_lemeshow", name, test[name], test["p_value"] is not None and test["p_value"] < 0.05) for name in ("statistic", "p_value")]
    out = spark.createDataFrame(tests, "diagnostic string, item string, value double, flagged boolean")
    out = out.union(glm.vif(fit).select(F.lit("vif"), "term", "vif", "above_5"))
    influence = glm.cooks_distance(fit)
    for name, flag in (("leverage", "high_leverage"), ("cooks_distance", "influential")):
        out = out.union(influence.select(F.lit(name), F.col(KEY).cast("string"), name, flag))
    return out
