"""Following up on cases: which open ones will likely stay unreported, which features tell most
about it, and which spellings of the case table want a recoding rule."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.bands import cut
from tamiz.functions.text import to_flag
from tamiz.models.moments import cross_products, forward_selection, ridge
from tamiz.operators.features import fit_levels_many
from tamiz.operators.spelling import suggestions
from tamiz.plans import case_groups as G
from tamiz.plans import cases as C
from tamiz.plans.neighbourhoods import commune_dictionary

PENALTY = 1.0
# Steps of the feature selection.
CHOSEN = 15
# Columns of which every value is a candidate, and those of which one value is.
BY_VALUE = ["canal", "prestacion", "educacion", "trabajo", "vivienda", "zona", "edad_band", "dependants_band",
            "red_vincular", "personas_a_cargo"]
ONE_VALUE = {"nacionalidad": "ARGENTINA", "genero": "MUJER", "obra_social": 1}


def open_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every case without a recorded report label, scored by how likely it stays unreported.

    A ridge classifier is fitted on the cases with a recorded label, coded -1 and 1 and weighted so
    that both labels count the same. Labels set by the repair rule are never learnt from."""
    rows = G.labelled_cases(C.cases(spark, data_dir)).select(C.KEY, "label", "recorded", G.feature_vector().alias("features"))
    x = [F.lit(1.0), *[F.col("features")[i] for i in range(len(G.model_features()))]]
    known = [cross_products(rows.where(F.col("recorded") & (F.col("label") == label)), x) for label in (0, 1)]
    cases = sum(m[0, 0] for m in known)
    weighted = [m * cases / (2 * m[0, 0]) if m[0, 0] else m for m in known]
    fitted = ridge(weighted[0] + weighted[1], weighted[1][0] - weighted[0][0], PENALTY)
    score = sum((F.lit(float(b)) * v for b, v in zip(fitted, x)), F.lit(0.0))
    return rows.where(~F.col("recorded")).select(
        C.KEY, F.col("label").alias("rule_label"), score.alias("score"), (score > 0).cast("int").alias("predicted"))


def candidate_columns() -> dict[str, Column]:
    """The candidate features of a case with its ``zona``, by column."""
    groups = {name: rules.label(G.MISSING) for name, rules in G.RISK_GROUPS.items()}
    out = {name: groups[name] for name in BY_VALUE[:5]} | {"zona": F.col("zona")}
    out |= {"edad_band": cut("edad", C.AGE_EDGES, C.AGE_LABELS), "dependants_band": C.dependants_group()}
    out |= {c: F.when(G.missing(c), "desconocido").otherwise(G.joined_words(c)) for c in ("red_vincular", "personas_a_cargo")}
    out |= {name: groups[name] == value for name, value in ONE_VALUE.items()}
    out |= {c: C.clinical_clean(c, "desconocido", C.CLINICAL_MISSING) == "si" for c in C.CLINICAL_COLUMNS}
    out |= {c: C.clinical_clean(c, "no", C.FAMILY_MISSING) == "si" for c in C.FAMILY_COLUMNS}
    flags = {c: to_flag(c) for c in C.VIOLENCE_FLAGS}
    return out | flags | {"suma_violencia": sum(flags.values(), F.lit(0))}


def feature_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """The features that together tell most about whether a case goes unreported, in the order in
    which greedy least squares adds them, with r_squared after each.

    All steps work on one matrix of sums of products, so the cases are read for it only once."""
    rows = C.with_zone(G.labelled_cases(C.cases(spark, data_dir)), commune_dictionary(spark, data_dir))
    rows = rows.select("label", *[c.alias(name) for name, c in candidate_columns().items()]).persist()
    levels = fit_levels_many(rows, BY_VALUE)
    candidates = {f"{c}={v}": F.col(c) == v for c in BY_VALUE for v in levels[c]}
    candidates |= {c: F.col(c) for c in rows.columns if c not in ("label", *BY_VALUE)}
    products = cross_products(rows, [F.lit(1), F.col("label"), *candidates.values()])
    rows.unpersist()
    steps = forward_selection(products, list(candidates), CHOSEN)
    return spark.createDataFrame([(i, *s) for i, s in enumerate(steps, 1)], "step int, feature string, r_squared double")


def spelling_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely misspellings in the text columns of the case table, with the usual spelling."""
    raw = C.cases(spark, data_dir)
    return suggestions(raw, [name for name, kind in raw.dtypes if kind == "string"])
