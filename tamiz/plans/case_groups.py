"""Functional groups of the case records: risk groups by ordered rules, neighbourhoods resolved by
name, and the numeric features that the final case model is fitted on."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.rules import Rules, plain_text
from tamiz.functions.text import replace_chars, to_flag
from tamiz.operators.dictionary import resolve_names
from tamiz.plans import cases as C
from tamiz.plans.case_model import distinct_cases
from tamiz.plans.neighbourhoods import commune_dictionary

# Spellings that mean a value is missing.
MISSING = ["nan", "s/d", "sin dato", "sin datos", "nulo (sin dato)"]
UNKNOWN = "DESCONOCIDO"
# Output column -> source column, kind of comparison, words and labels in order, label of the rest.
RISK_GROUPS = {
    "canal": Rules("medio_por_el_que_ingresa", "contains", [
        (["judicial"], "CANAL_JUDICIAL"), (["espontánea"], "CANAL_ESPONTANEO"), (["otra"], "CANAL_TERCERO"),
        (["turno", "comisaría", "sanitaria", "social", "educativa", "hospital"], "CANAL_ASISTENCIAL")], "OTROS_A_REVISAR", UNKNOWN),
    "prestacion": Rules("percibe_prestacion_estatal", "contains", [
        (["auh", "suaf"], "BENEFICIO_CLAVE"), (["no percibe", "cuota alimentaria"], "NO_PERCIBE")], "OTROS_BENEFICIOS", UNKNOWN),
    "educacion": Rules("nivel_educativo", "starts", [
        (["primari"], "PRIMARIO"), (["secund"], "SECUNDARIO"), (["terciari", "universitari"], "SUPERIOR")], "OTROS", UNKNOWN),
    "trabajo": Rules("situacion_laboral", "starts", [
        (["trabajo formal"], "FORMAL"), (["trabajo informal", "cuenta propista", "esporádico"], "INFORMAL"),
        (["no trabaja", "ama de casa", "desocupad"], "DESEMPLEO"), (["jubilad", "pensionad"], "JUB_PEN")], "OTROS", UNKNOWN),
    "vivienda": Rules("vivienda", "equals", [
        (["propia"], "PROPIA"), (["alquilada"], "ALQUILADA"), (["prestada", "compartida"], "PRESTADA_COMPARTIDA")], "RIESGO_ALTO", UNKNOWN),
    "nacionalidad": Rules("nacionalidad", "equals", [(["argentina"], "ARGENTINA")], "NO_ARGENTINA"),
    "genero": Rules("genero", "equals", [(["mujer"], "MUJER")], "NO_MUJER"),
    "obra_social": Rules("obra_social", "equals", [(["si"], 1)], 0),
}


def risk_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Intake, origin, household and support of every case in the few groups of the risk model."""
    return C.cases(spark, data_dir).select(C.KEY, *[r.label(MISSING).alias(name) for name, r in RISK_GROUPS.items()])


def place_name(c: str) -> Column:
    """A neighbourhood's name as it is compared, with '_' read as a space."""
    return plain_text(F.translate(c, "_", " "))


def barrio_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every spelling of a neighbourhood with its number of cases and its commune, by exact name, by
    name without accents, or by a name within it; what stays unresolved has the match 'none'."""
    spellings = C.cases(spark, data_dir).groupBy(place_name("barrio").alias("barrio")).agg(F.count(F.lit(1)).alias("cases"))
    spellings = spellings.where(F.col("barrio").isNotNull() & ~F.col("barrio").isin("", *MISSING))
    names = commune_dictionary(spark, data_dir).select(place_name("__key").alias("name"), F.col("__comuna").alias("comuna"))
    return resolve_names(spellings, names.where(F.col("name") != ""), "barrio", "name", "comuna")


def missing(c: str, *more: str) -> Column:
    """Whether a value of the final model's inputs is missing."""
    return plain_text(c).isNull() | plain_text(c).isin("nan", "sin datos", "nulo (sin dato)", *more)


def joined_words(c: str) -> Column:
    """Text with each space and slash as '_'."""
    return replace_chars(plain_text(c), " /", "_")


def model_features() -> list[Column]:
    """The fifteen features of the final case model, in its order."""
    group = {name: rules.label(MISSING) for name, rules in RISK_GROUPS.items()}
    return [group["vivienda"] == UNKNOWN, F.col("psicologica"), missing("barrio", "s/d", "sin dato"),
            group["educacion"] == "SECUNDARIO", group["trabajo"] == "INFORMAL", plain_text("convivencia_pea") == "si",
            group["trabajo"] == UNKNOWN, joined_words("red_vincular") == "parientes_convivientes",
            plain_text("tratamiento") == "si", plain_text("diagnostico").isin("si", "consum antidep.", "enfermedad crónica"),
            sum((to_flag(c) for c in C.VIOLENCE_FLAGS), F.lit(0)), F.col("fisica"), missing("red_vincular"),
            missing("personas_a_cargo"), group["educacion"] == "OTROS"]


def labelled_cases(raw: DataFrame) -> DataFrame:
    """Every distinct case with a label: the case's columns, ``label`` (1: not reported) and
    ``recorded`` (false where the repair rule set the label)."""
    repaired, unrecorded = C.repaired_label()
    label = F.when(repaired == "no", 1).when(repaired == "si", 0)
    return distinct_cases(raw).withColumns({"label": label, "recorded": ~unrecorded}).where(F.col("label").isNotNull())


def feature_vector() -> Column:
    return F.array(*[F.coalesce(f.cast("double"), F.lit(0.0)) for f in model_features()])


def design_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label (1: not reported) and feature vector of every distinct case with a label."""
    return labelled_cases(C.cases(spark, data_dir)).select(C.KEY, "label", feature_vector().alias("features"))
