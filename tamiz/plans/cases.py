"""Case-records jobs: profiling, column cleaning, label repair and feature building for the
intake table of a support service (``case_records``).

Every job reads the whole table and returns a DataFrame; nothing is collected except fitted
scalars (a median) that a later step uses as a literal.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tamiz.functions.bands import cut, serial_to_date
from tamiz.functions.text import (fold_tokens, is_decimal, lower_strip, parse_decimal, recode,
                                  replace_chars, spaces_to_blank, strip, to_flag)
from tamiz.operators import profile
from tamiz.operators.clean import exact_median, impute_median, repeated_rows
from tamiz.plans.neighbourhoods import commune_dictionary, name_key
from tamiz.session import run_dir, write_reports
from tamiz.operators.features import one_hot
from tamiz.sources.tables import load

TABLE = "case_records"
KEY = "case_id"

# Violence-type flags recorded per case.
VIOLENCE_FLAGS = ["fisica", "psicologica", "sexual", "economica", "simbolica", "ambiental",
                  "politica", "digital"]
LOCATION_COLUMNS = ["nacionalidad", "barrio", "municipio", "localidad"]
# Missing-data spellings folded into 'desconocida' for the location columns.
LOCATION_MISSING = ["nan", "nulo (sin dato)", "s/d", "sin datos", "sin dato"]
CLINICAL_COLUMNS = ["diagnostico", "tratamiento", "posee_cud"]
FAMILY_COLUMNS = ["hijos_pea", "convivencia_pea"]
# Missing-data spellings of the clinical columns (-> 'desconocido') and the family columns (-> 'no').
CLINICAL_MISSING = ["nan", "nulo (sin dato)", "opción 1", "sin datos"]
FAMILY_MISSING = ["nan", "nulo (sin dato)", "sin datos"]
INTAKE_COLUMNS = ["profesionales", "motivo_de_consulta"]
# Missing-data spellings of the staff and reason columns.
INTAKE_MISSING = ["nan", "nulo (sin dato)", "sin datos", "otra"]
LEVEL_COLUMNS = ["nivel_educativo", "situacion_laboral"]
# Missing-data spellings of the education and employment columns.
LEVEL_MISSING = ["nan", "nulo (sin dato)", "sin datos", "sin dato", "s/d"]
# Known misspellings of education and employment levels and their corrections.
LEVEL_TYPOS = {
    "primario imcompleto": "primario incompleto",
    "secundaro completo": "secundario completo",
    "universitario incompelto": "universitario incompleto",
    "trabajo  formal": "trabajo formal",
}
# Label values that mean the report label is missing.
LABEL_MISSING = ["", "sin datos", "sin dato"]
# Protective-measure values that carry no evidence.
MEASURE_NEGATIVE = ["no", "nulo (sin dato)", "sin datos", "desconocida", ""]
# Evidence columns audited per label cohort.
EVIDENCE_COLUMNS = ["medidas_de_proteccion", "fecha_fin_de_vigencia"]
# First spreadsheet serial of a current protective measure (2024-07-01), and the serial that
# free text naming June maps to (2025-06-01).
CURRENT_FROM_SERIAL = 45474
JUNE_SERIAL = 45809
# Case age edges and labels: right-closed bins, the first closed on both sides.
AGE_EDGES = [17, 29.5, 36, 45, 85]
AGE_LABELS = ["17_a_29", "30_a_36", "37_a_45", "46_a_85"]
# Marital-status regrouping and its persisted one-hot levels.
MARITAL_MISSING = ["nan", "nulo (sin dato)", "sin datos", "sin dato", "s/d"]
MARITAL_REGROUP = {"unión convivencial": "casada", "separada": "separada_divorciada",
                   "divorciada": "separada_divorciada"}
MARITAL_LEVELS = ["casada", "desconocido", "separada_divorciada", "soltera", "viuda"]


def cases(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, TABLE)


# ---------------------------------------------------------------- column cleaning rules

def location_clean(c: str):
    """Location text: lower-case, strip, every missing spelling becomes 'desconocida'."""
    return fold_tokens(lower_strip(c), LOCATION_MISSING, "desconocida")


def clinical_clean(c: str, missing_to: str, tokens: list[str]):
    """Yes/no text: lower-case, unify whitespace (no collapsing), strip, fold missing."""
    return fold_tokens(strip(spaces_to_blank(F.lower(F.col(c)))), tokens, missing_to)


def intake_clean(c: str):
    """Staff/reason text: normalise, fold missing, then '/' and ' ' become '_' one for one."""
    return replace_chars(fold_tokens(lower_strip(c), INTAKE_MISSING, "desconocido"), "/ ", "_")


def level_clean(c: str):
    """Education/employment level: normalise, fold missing, fix known typos by whole value."""
    return recode(fold_tokens(lower_strip(c), LEVEL_MISSING, "desconocido"), LEVEL_TYPOS)


def dependants_count(c: str = "cant_personas_a_cargo"):
    """Dependants as int: trimmed 'NO' (any case) is 0, decimals truncate, anything else 0."""
    v = strip(F.col(c))
    number = F.when(is_decimal(v), v.try_cast("double"))
    return F.when(F.upper(v) == "NO", F.lit(0)) \
        .otherwise(F.coalesce(number.try_cast("int"), F.lit(0))).cast("int")


def end_serial(c: str = "fecha_fin_de_vigencia"):
    """Protective-measure end as a day serial: June free text -> 45809, decimals parse,
    everything else NULL, serials before 45474 are stale and become NULL."""
    v = lower_strip(c)
    june = v.contains("hasta") & v.contains("junio")
    serial = F.when(june, F.lit(float(JUNE_SERIAL))).otherwise(parse_decimal(v, exponent=True))
    return F.when(serial >= CURRENT_FROM_SERIAL, serial)


def label_normalised(c: str = "denuncio"):
    return lower_strip(c)


def label_missing(label):
    return label.isNull() | label.isin(LABEL_MISSING)


def measure_normalised(c: str = "medidas_de_proteccion"):
    m = lower_strip(c)
    return F.when(m.isNull() | (m == "nulo (sin dato)"), F.lit("desconocida")).otherwise(m)


def repaired_label():
    """(denuncio_repaired, was_missing): a missing label becomes 'si' when a valid measure
    with a current end date exists, else 'no'; recorded labels never change."""
    label = label_normalised()
    measure = measure_normalised()
    evidence = (~measure.isin("no", "desconocida")) & end_serial().isNotNull()
    missing = label_missing(label)
    repaired = F.when(missing, F.when(evidence, F.lit("si")).otherwise(F.lit("no"))).otherwise(label)
    return repaired, missing


def informative(c: str):
    v = lower_strip(c)
    return v.isNotNull() & ~v.isin(MEASURE_NEGATIVE)


def label_cohort():
    label = label_normalised()
    return F.when(label == "no", F.lit("no")).when(label_missing(label), F.lit("missing"))


# ---------------------------------------------------------------- jobs

def location_missing_unify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Location columns normalised, every missing-data spelling folded into 'desconocida'."""
    df = cases(spark, data_dir)
    return df.select(KEY, *[location_clean(c).alias(c) for c in LOCATION_COLUMNS])


def clinical_whitespace_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clinical and family yes/no columns with unified whitespace and case; missing tokens go
    to 'desconocido' (clinical) or 'no' (family)."""
    df = cases(spark, data_dir)
    return df.select(KEY,
                     *[clinical_clean(c, "desconocido", CLINICAL_MISSING).alias(c)
                       for c in CLINICAL_COLUMNS],
                     *[clinical_clean(c, "no", FAMILY_MISSING).alias(c) for c in FAMILY_COLUMNS])


def intake_separators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staff and reason columns ready for encoding: spaces and slashes become underscores."""
    df = cases(spark, data_dir)
    return df.select(KEY, *[intake_clean(c).alias(c) for c in INTAKE_COLUMNS])


def typo_recode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Education and employment levels with known misspellings fixed by whole value."""
    df = cases(spark, data_dir)
    return df.select(KEY, *[level_clean(c).alias(c) for c in LEVEL_COLUMNS])


def dependants(spark: SparkSession, data_dir: str) -> DataFrame:
    """The mixed-text dependants count as an integer."""
    df = cases(spark, data_dir)
    return df.select(KEY, dependants_count().alias("cant_personas_a_cargo"))


def end_date_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Non-numeric end-date values with their frequencies: the input to repair rules."""
    df = cases(spark, data_dir)
    v = lower_strip("fecha_fin_de_vigencia")
    return (df.select(v.alias("token")).where(F.col("token").isNotNull()
                                               & ~is_decimal("token", exponent=True))
            .groupBy("token").agg(F.count(F.lit(1)).alias("cases")))


def violence_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """The eight violence flags as 0/1 (missing 0) and their row sum."""
    df = cases(spark, data_dir)
    flags = {c: to_flag(c) for c in VIOLENCE_FLAGS}
    total = sum((flags[c] for c in VIOLENCE_FLAGS), F.lit(0))
    return df.select(KEY, *[e.alias(c) for c, e in flags.items()],
                     total.cast("int").alias("suma_violencia"))


def total_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each recorded violence-type total against the number of true flags. The numbers of matches
    and mismatches are written as the report ``total_summary``."""
    out = reconciled_totals(cases(spark, data_dir))
    write_reports(run_dir(spark, "case_total_reconcile"), total_summary=reconcile_summary(out))
    return out


def reconciled_totals(df: DataFrame) -> DataFrame:
    df = df.where(F.col("cant_tipos_violencias_por_persona").isNotNull())
    computed = sum((to_flag(c) for c in VIOLENCE_FLAGS), F.lit(0)).cast("int")
    out = df.select(KEY, F.col("cant_tipos_violencias_por_persona").alias("recorded"),
                    computed.alias("computed"))
    out = out.withColumn("difference", F.col("computed") - F.col("recorded"))
    return out.withColumn("matches", F.col("difference") == 0)


def reconcile_summary(reconciled: DataFrame) -> DataFrame:
    """Match and mismatch counts of a reconciliation report."""
    return reconciled.agg(F.count_if("matches").alias("matches"),
                          F.count_if(~F.col("matches")).alias("mismatches"))


def age_impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing ages filled with the exact median age, stored as an integer."""
    df = cases(spark, data_dir)
    return impute_median(df, "edad", as_int=True).select(KEY, "edad")


def end_date_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """End dates as serials and calendar dates after the repair rules."""
    df = cases(spark, data_dir)
    return df.select(KEY, end_serial().alias("fin_serial")) \
        .withColumn("fecha_fin", serial_to_date("fin_serial"))


def label_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing report labels repaired from protective-measure evidence."""
    df = cases(spark, data_dir)
    repaired, missing = repaired_label()
    return df.select(KEY, repaired.alias("denuncio_repaired"), missing.alias("was_missing"))


def target_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inverted model target: not reported ('no') is 1, reported ('si') is 0."""
    df = cases(spark, data_dir)
    repaired, _ = repaired_label()
    target = F.when(repaired == "no", 1).when(repaired == "si", 0).cast("int")
    return df.select(KEY, target.alias("denuncio_target"))


def evidence_by_cohort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per label cohort ('no', 'missing') and evidence column, how many cases carry
    informative protective-measure evidence."""
    df = cases(spark, data_dir).select(label_cohort().alias("cohort"),
                                       *[informative(c).alias(c) for c in EVIDENCE_COLUMNS])
    df = df.where(F.col("cohort").isNotNull())
    long = df.select("cohort", F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).alias("hit")) for c in EVIDENCE_COLUMNS])))
    out = long.groupBy("cohort", "column_name").agg(
        F.count(F.lit(1)).alias("cohort_cases"), F.count_if("hit").alias("informative_cases"))
    return out.withColumn("percent", F.bround(
        F.col("informative_cases") * 100.0 / F.col("cohort_cases"), 2))


def label_contradictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Negative or missing labels contradicted by an informative protective measure."""
    df = cases(spark, data_dir)
    rows = df.select(KEY, label_cohort().alias("cohort"),
                     lower_strip("medidas_de_proteccion").alias("medida"),
                     informative("medidas_de_proteccion").alias("hit"))
    rows = rows.where(F.col("cohort").isNotNull() & F.col("hit"))
    return rows.groupBy("medida", "cohort").agg(F.count(F.lit(1)).alias("cases"),
                                                F.min(KEY).alias("first_case_id"))


def age_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw ages cut into four labelled right-closed bands."""
    df = cases(spark, data_dir)
    return df.select(KEY, cut("edad", AGE_EDGES, AGE_LABELS).alias("edad_band"))


def dependants_group():
    """Risk band of the cleaned dependants count."""
    n = dependants_count()
    return (F.when(n < 0, "ERROR_LOGICO").when(n == 0, "CERO").when(n <= 2, "BAJO_RIESGO")
            .when(n <= 4, "MEDIO_RIESGO").otherwise("ALTO_RIESGO"))


def dependants_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned dependants count grouped into risk bands."""
    return cases(spark, data_dir).select(KEY, dependants_group().alias("dependants_band"))


def marital_regrouped(c: str = "estado_civil"):
    v = fold_tokens(lower_strip(c), MARITAL_MISSING, "desconocido")
    return recode(v, MARITAL_REGROUP)


def marital_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regrouped marital status one-hot encoded on persisted levels."""
    df = cases(spark, data_dir).select(KEY, marital_regrouped().alias("estado_civil"))
    return one_hot(df, "estado_civil", "EC", MARITAL_LEVELS).drop("estado_civil")


def indicator_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases with each violence type, and their share of all cases."""
    df = cases(spark, data_dir)
    agg = df.agg(F.count(F.lit(1)).alias("total_cases"),
                 *[F.count_if(F.col(c)).alias(c) for c in VIOLENCE_FLAGS])
    long = agg.select("total_cases", F.inline(F.array(*[
        F.struct(F.lit(c).alias("flag"), F.col(c).alias("cases_true")) for c in VIOLENCE_FLAGS])))
    return long.select("flag", "cases_true", "total_cases",
                       F.try_divide("cases_true", "total_cases").alias("share"))


def repeated_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cases whose content repeats an earlier case, with the first case id of the group."""
    df = cases(spark, data_dir)
    return repeated_rows(df, KEY, "first_case_id")


def schema_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Type, non-null and null counts of every case column."""
    return profile.schema_profile(cases(spark, data_dir))


def distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct values per case column: all when at most 50, else the five most frequent."""
    df = cases(spark, data_dir)
    return profile.distinct_profile(df, df.columns)


def frequency_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of every text column, NULL as its own level."""
    df = cases(spark, data_dir)
    return profile.frequency_table(df, profile.string_columns(df))


def top_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five most frequent values of every case column except the key."""
    df = cases(spark, data_dir)
    return profile.top_values(df, [c for c in df.columns if c != KEY], 5)


# Normalised neighbourhood values that mean the neighbourhood is unknown.
ZONE_MISSING = ["sin datos", "sin dato", "s/d", "nulo (sin dato)"]


def with_zone(df: DataFrame, communes: DataFrame) -> DataFrame:
    """``df`` with ``zona``: 'comuna_N' when the neighbourhood is a key of ``communes``,
    'desconocida' when it is unknown, else 'otra'."""
    joined = df.withColumn("__b", name_key("barrio")).join(communes, F.col("__b") == F.col("__key"), "left")
    zona = (F.when(F.col("__b").isNull() | F.col("__b").isin(ZONE_MISSING), F.lit("desconocida"))
            .when(F.col("__comuna").isNotNull(), F.concat(F.lit("comuna_"), F.col("__comuna").cast("string")))
            .otherwise(F.lit("otra")))
    return joined.select(*df.columns, zona.alias("zona"))


def zone_classify(spark: SparkSession, data_dir: str) -> DataFrame:
    """Commune of each case's neighbourhood from the JSON neighbourhood dictionary."""
    return with_zone(cases(spark, data_dir), commune_dictionary(spark, data_dir)).select(KEY, "zona")


# ---------------------------------------------------------------- end-to-end jobs

OTHER_TEXT = ["medio_por_el_que_ingresa", "genero", "estado_civil", "percibe_prestacion_estatal",
              "vivienda", "obra_social", "modalidad_de_violencia", "personas_a_cargo", "red_vincular"]


def clean_records(df: DataFrame, median_age: float | None = None) -> DataFrame:
    """Every cleaning rule in one projection: location, clinical, intake and level text,
    dependants as int, ages imputed with the exact median, flags as 0/1, end dates repaired
    and the report label filled from evidence."""
    m = exact_median(df, "edad") if median_age is None else median_age
    repaired, missing = repaired_label()
    other = {c: fold_tokens(strip(spaces_to_blank(F.lower(F.col(c)))), LEVEL_MISSING, "desconocido")
             for c in OTHER_TEXT}
    return df.select(
        KEY,
        *[intake_clean(c).alias(c) for c in INTAKE_COLUMNS],
        *[location_clean(c).alias(c) for c in LOCATION_COLUMNS],
        F.coalesce(F.col("edad"), F.lit(m)).try_cast("int").alias("edad"),
        *[level_clean(c).alias(c) for c in LEVEL_COLUMNS],
        *[clinical_clean(c, "desconocido", CLINICAL_MISSING).alias(c) for c in CLINICAL_COLUMNS],
        *[clinical_clean(c, "no", FAMILY_MISSING).alias(c) for c in FAMILY_COLUMNS],
        *[e.alias(c) for c, e in other.items()],
        dependants_count().alias("cant_personas_a_cargo"),
        *[to_flag(c).alias(c) for c in VIOLENCE_FLAGS],
        F.col("cant_tipos_violencias_por_persona"),
        measure_normalised().alias("medidas_de_proteccion"),
        end_serial().alias("fin_serial"), serial_to_date(end_serial()).alias("fecha_fin"),
        repaired.alias("denuncio"), missing.alias("denuncio_was_missing"))


def records_cleaning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw case records and write the cleaned table for feature building."""
    path = run_dir(spark, "case_records_clean")
    clean_records(cases(spark, data_dir)).write.parquet(path)
    return spark.read.parquet(path)


def intake_profiling(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per column of the raw intake table: type, nulls, distinct values, the most
    frequent value with its count, and the consistency findings that drive the cleaning
    rules (repeated cases, totals that disagree with their flags, contradicted labels)."""
    df = cases(spark, data_dir)
    schema = profile.schema_profile(df)
    counts = profile.value_counts(df, df.columns, keep_null=True)
    per = counts.groupBy("column_name").agg(
        F.count("value").alias("distinct_values"),
        F.min_by(F.struct("value", "cases"), F.struct(
            F.when(F.col("value").isNull(), F.lit(1)).otherwise(F.lit(0)), -F.col("cases"),
            F.col("value"))).alias("__top"))
    report = schema.join(per, "column_name", "left").select(
        "position", "column_name", "data_type", "row_count", "non_null", "nulls", "distinct_values",
        F.col("__top.value").alias("top_value"), F.col("__top.cases").alias("top_count"))
    recon = reconcile_summary(reconciled_totals(df))
    repeats = repeated_entries(spark, data_dir).agg(F.count(F.lit(1)).alias("repeated_cases"))
    contra = label_contradictions(spark, data_dir).agg(
        F.coalesce(F.sum("cases"), F.lit(0)).alias("contradicted_labels"))
    audit = (recon.select(F.lit("total_matches").alias("check"), F.col("matches").alias("value"))
             .unionByName(recon.select(F.lit("total_mismatches").alias("check"), F.col("mismatches").alias("value")))
             .unionByName(repeats.select(F.lit("repeated_cases").alias("check"), F.col("repeated_cases").alias("value")))
             .unionByName(contra.select(F.lit("contradicted_labels").alias("check"),
                                        F.col("contradicted_labels").alias("value"))))
    audit = audit.select(F.lit(None).cast("int").alias("position"), F.col("check").alias("column_name"),
                         F.lit("audit").alias("data_type"), F.lit(None).cast("long").alias("row_count"),
                         F.col("value").cast("long").alias("non_null"), F.lit(None).cast("long").alias("nulls"),
                         F.lit(None).cast("long").alias("distinct_values"),
                         F.lit(None).cast("string").alias("top_value"), F.lit(None).cast("long").alias("top_count"))
    return report.unionByName(audit)
