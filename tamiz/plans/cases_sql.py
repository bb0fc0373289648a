"""Reference SQL (DuckDB) stating what the case-records jobs return; tests compare each job
with its statement over the same tables."""

from __future__ import annotations

from tamiz.plans import cases as C
from tamiz.plans.sqltext import (DECIMAL, DECIMAL_EXP, WS_NO_BREAK, in_list, long_text,
                                 lower_strip, strip)

# Stored schema of case_records, in order.
CASE_SCHEMA = [
    ("case_id", "bigint"), ("profesionales", "string"), ("motivo_de_consulta", "string"),
    ("medio_por_el_que_ingresa", "string"), ("nacionalidad", "string"), ("barrio", "string"),
    ("municipio", "string"), ("localidad", "string"), ("edad", "double"), ("genero", "string"),
    ("estado_civil", "string"), ("nivel_educativo", "string"), ("situacion_laboral", "string"),
    ("percibe_prestacion_estatal", "string"), ("vivienda", "string"), ("obra_social", "string"),
    ("diagnostico", "string"), ("tratamiento", "string"), ("posee_cud", "string"),
    ("hijos_pea", "string"), ("convivencia_pea", "string"), ("cant_personas_a_cargo", "string"),
    ("modalidad_de_violencia", "string"), ("fisica", "boolean"), ("psicologica", "boolean"),
    ("sexual", "boolean"), ("economica", "boolean"), ("simbolica", "boolean"),
    ("ambiental", "boolean"), ("politica", "boolean"), ("digital", "boolean"),
    ("cant_tipos_violencias_por_persona", "double"), ("denuncio", "string"),
    ("medidas_de_proteccion", "string"), ("fecha_fin_de_vigencia", "string"),
    ("personas_a_cargo", "string"), ("red_vincular", "string"),
]
_ALL = [c for c, _ in CASE_SCHEMA]
_TEXT = [c for c, t in CASE_SCHEMA if t == "string"]


def _fold(x: str, tokens, to: str) -> str:
    return f"CASE WHEN {x} IS NULL OR {x} IN {in_list(tokens)} THEN '{to}' ELSE {x} END"


LOCATION_MISSING_UNIFY_SQL = "SELECT case_id, " + ", ".join(
    f"{_fold(lower_strip(c), C.LOCATION_MISSING, 'desconocida')} AS {c}"
    for c in C.LOCATION_COLUMNS) + " FROM case_records"


def _clin(c: str) -> str:
    return strip(f"regexp_replace(lower({c}), '{WS_NO_BREAK}', ' ', 'g')")


CLINICAL_WHITESPACE_CLEAN_SQL = "SELECT case_id, " + ", ".join(
    [f"{_fold(_clin(c), C.CLINICAL_MISSING, 'desconocido')} AS {c}" for c in C.CLINICAL_COLUMNS]
    + [f"{_fold(_clin(c), C.FAMILY_MISSING, 'no')} AS {c}" for c in C.FAMILY_COLUMNS]
) + " FROM case_records"

INTAKE_SEPARATORS_SQL = "SELECT case_id, " + ", ".join(
    f"translate({_fold(lower_strip(c), C.INTAKE_MISSING, 'desconocido')}, '/ ', '__') AS {c}"
    for c in C.INTAKE_COLUMNS) + " FROM case_records"


def _typo(c: str) -> str:
    v = _fold(lower_strip(c), C.LEVEL_MISSING, "desconocido")
    cases = " ".join(f"WHEN '{k}' THEN '{w}'" for k, w in C.LEVEL_TYPOS.items())
    return f"CASE {v} {cases} ELSE {v} END"


TYPO_RECODE_SQL = "SELECT case_id, " + ", ".join(
    f"{_typo(c)} AS {c}" for c in C.LEVEL_COLUMNS) + " FROM case_records"

_DEP = strip("cant_personas_a_cargo")
_DEP_N = (f"CASE WHEN upper({_DEP}) = 'NO' THEN 0 "
          f"WHEN regexp_matches({_DEP}, '{DECIMAL}') THEN CAST(trunc(CAST({_DEP} AS DOUBLE)) AS INTEGER) "
          f"ELSE 0 END")
DEPENDANTS_COUNT_SQL = f"SELECT case_id, {_DEP_N} AS cant_personas_a_cargo FROM case_records"

DEPENDANTS_BAND_SQL = f"""
SELECT case_id, CASE WHEN n < 0 THEN 'ERROR_LOGICO' WHEN n = 0 THEN 'CERO'
  WHEN n <= 2 THEN 'BAJO_RIESGO' WHEN n <= 4 THEN 'MEDIO_RIESGO' ELSE 'ALTO_RIESGO' END
  AS dependants_band
FROM (SELECT case_id, {_DEP_N} AS n FROM case_records)
"""

_END = lower_strip("fecha_fin_de_vigencia")
END_DATE_TOKENS_SQL = f"""
SELECT token, count(*) AS cases FROM (SELECT {_END} AS token FROM case_records)
WHERE token IS NOT NULL AND NOT regexp_matches(token, '{DECIMAL_EXP}') GROUP BY token
"""

_SERIAL_RAW = (f"CASE WHEN contains({_END}, 'hasta') AND contains({_END}, 'junio') THEN {float(C.JUNE_SERIAL)} "
               f"WHEN regexp_matches({_END}, '{DECIMAL_EXP}') THEN CAST({_END} AS DOUBLE) END")
_SERIAL = f"CASE WHEN ({_SERIAL_RAW}) >= {C.CURRENT_FROM_SERIAL} THEN ({_SERIAL_RAW}) END"

END_DATE_REPAIR_SQL = f"""
SELECT case_id, fin_serial,
  CAST(DATE '1899-12-30' + CAST(floor(fin_serial) AS INTEGER) AS DATE) AS fecha_fin
FROM (SELECT case_id, {_SERIAL} AS fin_serial FROM case_records)
"""

_FLAGS = " + ".join(f"CAST(coalesce({c}, false) AS INTEGER)" for c in C.VIOLENCE_FLAGS)
VIOLENCE_FLAGS_SQL = ("SELECT case_id, " + ", ".join(
    f"CAST(coalesce({c}, false) AS INTEGER) AS {c}" for c in C.VIOLENCE_FLAGS)
    + f", {_FLAGS} AS suma_violencia FROM case_records")

TOTAL_RECONCILE_SQL = f"""
SELECT case_id, recorded, computed, computed - recorded AS difference,
  computed - recorded = 0 AS matches
FROM (SELECT case_id, cant_tipos_violencias_por_persona AS recorded, {_FLAGS} AS computed
      FROM case_records WHERE cant_tipos_violencias_por_persona IS NOT NULL)
"""

AGE_IMPUTE_MEDIAN_SQL = """
SELECT case_id, CAST(trunc(coalesce(edad, (SELECT median(edad) FROM case_records))) AS INTEGER) AS edad
FROM case_records
"""

_LABEL = lower_strip("denuncio")
_LABEL_MISSING = f"({_LABEL} IS NULL OR {_LABEL} IN {in_list(C.LABEL_MISSING)})"
_MEASURE = (f"CASE WHEN {lower_strip('medidas_de_proteccion')} IS NULL "
            f"OR {lower_strip('medidas_de_proteccion')} = 'nulo (sin dato)' THEN 'desconocida' "
            f"ELSE {lower_strip('medidas_de_proteccion')} END")
_EVIDENCE = f"(({_MEASURE}) NOT IN ('no', 'desconocida') AND ({_SERIAL}) IS NOT NULL)"
_REPAIRED = (f"CASE WHEN {_LABEL_MISSING} THEN CASE WHEN {_EVIDENCE} THEN 'si' ELSE 'no' END "
             f"ELSE {_LABEL} END")

LABEL_REPAIR_SQL = (f"SELECT case_id, {_REPAIRED} AS denuncio_repaired, "
                    f"{_LABEL_MISSING} AS was_missing FROM case_records")

TARGET_ENCODE_SQL = f"""
SELECT case_id, CAST(CASE r WHEN 'no' THEN 1 WHEN 'si' THEN 0 END AS INTEGER) AS denuncio_target
FROM (SELECT case_id, {_REPAIRED} AS r FROM case_records)
"""

_COHORT = f"CASE WHEN {_LABEL} = 'no' THEN 'no' WHEN {_LABEL_MISSING} THEN 'missing' END"


def _informative(c: str) -> str:
    return f"({lower_strip(c)} IS NOT NULL AND {lower_strip(c)} NOT IN {in_list(C.MEASURE_NEGATIVE)})"


EVIDENCE_BY_COHORT_SQL = " UNION ALL ".join(f"""
SELECT cohort, '{c}' AS column_name, count(*) AS cohort_cases,
  count(*) FILTER (WHERE hit) AS informative_cases,
  round_even(100.0 * count(*) FILTER (WHERE hit) / count(*), 2) AS percent
FROM (SELECT {_COHORT} AS cohort, {_informative(c)} AS hit FROM case_records)
WHERE cohort IS NOT NULL GROUP BY cohort""" for c in C.EVIDENCE_COLUMNS)

LABEL_CONTRADICTIONS_SQL = f"""
SELECT medida, cohort, count(*) AS cases, min(case_id) AS first_case_id
FROM (SELECT case_id, {_COHORT} AS cohort, {lower_strip('medidas_de_proteccion')} AS medida,
        {_informative('medidas_de_proteccion')} AS hit FROM case_records)
WHERE cohort IS NOT NULL AND hit GROUP BY medida, cohort
"""

AGE_BANDS_SQL = """
SELECT case_id, CASE WHEN edad >= 17 AND edad <= 29.5 THEN '17_a_29'
  WHEN edad > 29.5 AND edad <= 36 THEN '30_a_36' WHEN edad > 36 AND edad <= 45 THEN '37_a_45'
  WHEN edad > 45 AND edad <= 85 THEN '46_a_85' END AS edad_band
FROM case_records
"""

_MARITAL_F = _fold(lower_strip("estado_civil"), C.MARITAL_MISSING, "desconocido")
_MARITAL = ("CASE m " + " ".join(f"WHEN '{k}' THEN '{v}'" for k, v in C.MARITAL_REGROUP.items())
            + " ELSE m END")
MARITAL_ONE_HOT_SQL = ("SELECT case_id, " + ", ".join(
    f"CAST(coalesce(g = '{lv}', false) AS INTEGER) AS EC_{lv}" for lv in C.MARITAL_LEVELS)
    + f" FROM (SELECT case_id, {_MARITAL} AS g FROM (SELECT case_id, {_MARITAL_F} AS m FROM case_records))")

INDICATOR_TOTALS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS flag, count(*) FILTER (WHERE {c}) AS cases_true, count(*) AS total_cases, "
    f"count(*) FILTER (WHERE {c}) / count(*) AS share FROM case_records"
    for c in C.VIOLENCE_FLAGS)

_CONTENT = [c for c in _ALL if c != "case_id"]
REPEATED_ENTRIES_SQL = f"""
SELECT case_id, first_case_id FROM (
  SELECT case_id, min(case_id) OVER (PARTITION BY {', '.join(_CONTENT)}) AS first_case_id
  FROM case_records) WHERE case_id <> first_case_id
"""

SCHEMA_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT CAST({i + 1} AS INTEGER) AS position, '{c}' AS column_name, '{t}' AS data_type, "
    f"count(*) AS row_count, count({c}) AS non_null, count(*) - count({c}) AS nulls FROM case_records"
    for i, (c, t) in enumerate(CASE_SCHEMA))

FREQUENCY_TABLE_SQL = f"""
WITH long AS ({long_text('case_records', _TEXT)}),
counts AS (SELECT column_name, value, count(*) AS cases FROM long GROUP BY column_name, value)
SELECT column_name, value, cases,
  round_even(100.0 * cases / sum(cases) OVER (PARTITION BY column_name), 2) AS percent
FROM counts
"""

TOP_VALUES_SQL = f"""
WITH long AS ({long_text('case_records', _CONTENT)}),
counts AS (SELECT column_name, value, count(*) AS cases FROM long WHERE value IS NOT NULL
           GROUP BY column_name, value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cases DESC, value) AS rank
           FROM counts)
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, cases FROM ranked WHERE rank <= 5
"""

DISTINCT_PROFILE_SQL = f"""
WITH long AS ({long_text('case_records', _ALL)}),
counts AS (SELECT column_name, value, count(*) AS cases FROM long GROUP BY column_name, value),
ranked AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY cases DESC, value) AS rk,
             count(value) OVER (PARTITION BY column_name) AS dv
           FROM counts WHERE value IS NOT NULL),
listed AS (SELECT column_name, list(value ORDER BY rk) FILTER (WHERE dv <= 50 OR rk <= 5) AS sample
           FROM ranked GROUP BY column_name),
dv AS (SELECT column_name, count(value) AS distinct_values FROM counts GROUP BY column_name)
SELECT dv.column_name, dv.distinct_values, coalesce(listed.sample, []) AS sample
FROM dv LEFT JOIN listed USING (column_name)
"""
