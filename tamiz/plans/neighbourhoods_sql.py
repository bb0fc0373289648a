"""Reference SQL (DuckDB) for the neighbourhood loads and the commune classification."""

from __future__ import annotations

from tamiz.plans.sqltext import in_list, lower_strip

_RECORDS = """
WITH f AS (SELECT path, unnest(json_extract(content, '$.features[*]')) AS j FROM source_files WHERE format = 'json'),
raw AS (SELECT path, json_extract_string(j, '$.properties.id') AS id, json_extract_string(j, '$.properties.nombre') AS nombre,
          json_extract_string(j, '$.properties.comuna') AS comuna FROM f),
recs AS (SELECT path,
  CASE WHEN regexp_matches(id, '^[+-]?[0-9]+$') THEN TRY_CAST(id AS INTEGER) END AS id_barrio, nombre AS nombre_barrio,
  CASE WHEN regexp_matches(comuna, '^[+-]?[0-9]+$') THEN TRY_CAST(comuna AS INTEGER) END AS comuna FROM raw)
"""

NEIGHBOURHOODS_JSON_LOAD_SQL = _RECORDS + """,
d AS (SELECT DISTINCT id_barrio, nombre_barrio, comuna FROM recs)
SELECT * FROM d WHERE id_barrio IS NOT NULL AND id_barrio IN (
  SELECT id_barrio FROM d GROUP BY id_barrio HAVING count(*) = 1)
"""



def _key(x: str) -> str:
    return "translate(" + lower_strip(x) + ", '_', ' ')"


CASE_ZONE_CLASSIFY_SQL = _RECORDS + f""",
dict AS (SELECT {_key('nombre_barrio')} AS k, min(comuna) AS c FROM recs
         WHERE nombre_barrio IS NOT NULL AND comuna IS NOT NULL GROUP BY k),
b AS (SELECT case_id, {_key('barrio')} AS v FROM case_records)
SELECT case_id, CASE WHEN v IS NULL OR v IN {in_list(['sin datos', 'sin dato', 's/d', 'nulo (sin dato)'])} THEN 'desconocida'
  WHEN dict.c IS NOT NULL THEN 'comuna_' || CAST(dict.c AS VARCHAR) ELSE 'otra' END AS zona
FROM b LEFT JOIN dict ON b.v = dict.k
"""
