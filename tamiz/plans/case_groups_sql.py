"""Reference SQL (DuckDB) for the functional groups of the case records."""

from tamiz.plans.cases_sql import REPEATED_ENTRIES_SQL, TARGET_ENCODE_SQL

_PLAIN = r"trim(regexp_replace(lower({}), '[\s\x0B\x1C-\x1F\x85\p{{Z}}]+', ' ', 'g'))".format
_MISSING = "{0} IS NULL OR {0} IN ('nan', 's/d', 'sin dato', 'sin datos', 'nulo (sin dato)')".format

RISK_GROUPS_SQL = f"""
WITH t AS (SELECT case_id, {_PLAIN('medio_por_el_que_ingresa')} AS medio, {_PLAIN('percibe_prestacion_estatal')} AS pre,
    {_PLAIN('nivel_educativo')} AS edu, {_PLAIN('situacion_laboral')} AS tra, {_PLAIN('vivienda')} AS viv,
    {_PLAIN('nacionalidad')} AS nac, {_PLAIN('genero')} AS gen, {_PLAIN('obra_social')} AS obra FROM case_records)
SELECT case_id,
    CASE WHEN {_MISSING('medio')} THEN 'DESCONOCIDO' WHEN medio LIKE '%judicial%' THEN 'CANAL_JUDICIAL'
        WHEN medio LIKE '%espontánea%' THEN 'CANAL_ESPONTANEO' WHEN medio LIKE '%otra%' THEN 'CANAL_TERCERO'
        WHEN regexp_matches(medio, 'turno|comisaría|sanitaria|social|educativa|hospital') THEN 'CANAL_ASISTENCIAL'
        ELSE 'OTROS_A_REVISAR' END AS canal,
    CASE WHEN {_MISSING('pre')} THEN 'DESCONOCIDO' WHEN regexp_matches(pre, 'auh|suaf') THEN 'BENEFICIO_CLAVE'
        WHEN regexp_matches(pre, 'no percibe|cuota alimentaria') THEN 'NO_PERCIBE' ELSE 'OTROS_BENEFICIOS' END AS prestacion,
    CASE WHEN {_MISSING('edu')} THEN 'DESCONOCIDO' WHEN edu LIKE 'primari%' THEN 'PRIMARIO' WHEN edu LIKE 'secund%' THEN 'SECUNDARIO'
        WHEN regexp_matches(edu, '^(terciari|universitari)') THEN 'SUPERIOR' ELSE 'OTROS' END AS educacion,
    CASE WHEN {_MISSING('tra')} THEN 'DESCONOCIDO' WHEN tra LIKE 'trabajo formal%' THEN 'FORMAL'
        WHEN regexp_matches(tra, '^(trabajo informal|cuenta propista|esporádico)') THEN 'INFORMAL'
        WHEN regexp_matches(tra, '^(no trabaja|ama de casa|desocupad)') THEN 'DESEMPLEO'
        WHEN regexp_matches(tra, '^(jubilad|pensionad)') THEN 'JUB_PEN' ELSE 'OTROS' END AS trabajo,
    CASE WHEN {_MISSING('viv')} THEN 'DESCONOCIDO' WHEN viv = 'propia' THEN 'PROPIA' WHEN viv = 'alquilada' THEN 'ALQUILADA'
        WHEN viv IN ('prestada', 'compartida') THEN 'PRESTADA_COMPARTIDA' ELSE 'RIESGO_ALTO' END AS vivienda,
    CASE WHEN nac = 'argentina' THEN 'ARGENTINA' ELSE 'NO_ARGENTINA' END AS nacionalidad,
    CASE WHEN gen = 'mujer' THEN 'MUJER' ELSE 'NO_MUJER' END AS genero,
    CASE WHEN obra = 'si' THEN 1 ELSE 0 END AS obra_social
FROM t
"""


def _name(value: str) -> str:
    return _PLAIN(f"replace({value}, '_', ' ')")


BARRIO_RESOLUTION_SQL = f"""
WITH features AS (
    SELECT unnest(json_extract(content, '$.features[*]')) AS f FROM source_files WHERE format = 'json'
), names AS (
    SELECT {_name("json_extract_string(f, '$.properties.nombre')")} AS name,
        min(TRY_CAST(json_extract_string(f, '$.properties.comuna') AS INT)) AS comuna
    FROM features WHERE regexp_matches(json_extract_string(f, '$.properties.comuna'), '^[+-]?[0-9]+$')
    GROUP BY 1 HAVING name <> ''
), spellings AS (
    SELECT {_name('barrio')} AS barrio, count(*) AS cases FROM case_records GROUP BY 1
    HAVING NOT ({_MISSING('barrio')} OR barrio = '')
), fits AS (
    SELECT barrio, name, comuna, CASE WHEN barrio = name THEN 1 WHEN strip_accents(barrio) = strip_accents(name) THEN 2 ELSE 3 END AS rule
    FROM spellings JOIN names ON contains(' ' || strip_accents(barrio) || ' ', ' ' || strip_accents(name) || ' ')
), best AS (
    SELECT * FROM fits QUALIFY row_number() OVER (PARTITION BY barrio ORDER BY rule, length(name) DESC, comuna) = 1
)
SELECT barrio, cases, CASE rule WHEN 1 THEN 'exact' WHEN 2 THEN 'accents' WHEN 3 THEN 'contained' ELSE 'none' END AS match, comuna
FROM spellings LEFT JOIN best USING (barrio)
"""

_ABSENT = "({0} IS NULL OR {0} IN ('nan', 'sin datos', 'nulo (sin dato)'))".format

DESIGN_MATRIX_SQL = f"""
WITH groups AS ({RISK_GROUPS_SQL}), labels AS ({TARGET_ENCODE_SQL}), later AS ({REPEATED_ENTRIES_SQL})
SELECT case_id, denuncio_target AS label, list_transform([
    g.vivienda = 'DESCONOCIDO', psicologica,
    {_ABSENT(_PLAIN('barrio'))} OR {_PLAIN('barrio')} IN ('s/d', 'sin dato'), educacion = 'SECUNDARIO', trabajo = 'INFORMAL',
    {_PLAIN('convivencia_pea')} = 'si', trabajo = 'DESCONOCIDO',
    translate({_PLAIN('red_vincular')}, ' /', '__') = 'parientes_convivientes', {_PLAIN('tratamiento')} = 'si',
    {_PLAIN('diagnostico')} IN ('si', 'consum antidep.', 'enfermedad crónica')], lambda x: coalesce(x::INT, 0)::DOUBLE)
    || [(coalesce(fisica::INT, 0) + coalesce(psicologica::INT, 0) + coalesce(sexual::INT, 0) + coalesce(economica::INT, 0)
        + coalesce(simbolica::INT, 0) + coalesce(ambiental::INT, 0) + coalesce(politica::INT, 0) + coalesce(digital::INT, 0))::DOUBLE]
    || list_transform([fisica, {_ABSENT(_PLAIN('red_vincular'))}, {_ABSENT(_PLAIN('personas_a_cargo'))}, educacion = 'OTROS'],
        lambda x: coalesce(x::INT, 0)::DOUBLE) AS features
FROM case_records JOIN groups g USING (case_id) JOIN labels USING (case_id)
WHERE denuncio_target IS NOT NULL AND case_id NOT IN (SELECT case_id FROM later)
"""
