"""Reference SQL (DuckDB) stating what the club jobs return."""

from __future__ import annotations

_TOP_LOCALITY = """(SELECT localidad FROM members WHERE localidad IS NOT NULL GROUP BY localidad
  ORDER BY count(*) DESC, localidad LIMIT 1)"""

MEMBERS_BY_LOCALITY_SQL = f"""
SELECT dni, nombre, apellido, email FROM members WHERE localidad = {_TOP_LOCALITY}
"""

MEMBER_AGE_REPORT_SQL = f"""
SELECT dni, nombre, apellido, CAST(2025 - year(fecha_nacimiento) AS INTEGER) AS edad,
  'Socio: ' || nombre || ' ' || apellido || ' (DNI: ' || CAST(dni AS VARCHAR) || ') - Edad: '
    || CAST(2025 - year(fecha_nacimiento) AS VARCHAR) || ' años.' AS linea
FROM members WHERE localidad = {_TOP_LOCALITY}
"""

MEMBER_REGISTRATION_SQL = """
WITH j AS (
  SELECT s.*, (dni IS NULL OR nombre IS NULL OR apellido IS NULL OR email IS NULL) AS missing,
    dni IN (SELECT dni FROM members) AS known FROM member_signups s),
first AS (SELECT dni, arg_min(request_id, (requested_at, request_id)) AS winner
          FROM j WHERE NOT missing AND NOT coalesce(known, false) GROUP BY dni)
SELECT request_id, j.dni, CASE WHEN missing THEN 'missing_required'
  WHEN request_id IN (SELECT winner FROM first) THEN 'inserted' ELSE 'already_registered' END AS outcome
FROM j
"""

ENROLLMENT_AUDIT_LOG_SQL = """
SELECT row_number() OVER (ORDER BY fecha_inscripcion, dni_socio, cod_clase, nro_sesion,
    estado NULLS FIRST, id_membresia NULLS FIRST) AS log_id,
  dni_socio, cod_clase, nro_sesion, 'loader' AS usuario_accion,
  TIMESTAMP '2026-01-02 00:00:00' AS fecha_accion, 'Nueva Inscripción' AS accion
FROM enrollments
"""

ENROLLMENT_KEY_VIOLATIONS_SQL = """
SELECT dni_socio, cod_clase, nro_sesion, count(*) AS row_count,
  CASE WHEN dni_socio IS NULL OR cod_clase IS NULL OR nro_sesion IS NULL THEN 'null_key' ELSE 'repeated' END AS reason
FROM enrollments GROUP BY ALL
HAVING dni_socio IS NULL OR cod_clase IS NULL OR nro_sesion IS NULL OR count(*) > 1
"""

ENROLLMENT_FORBIDDEN_TRANSITIONS_SQL = """
SELECT c.change_id, c.dni_socio, c.cod_clase, c.nro_sesion, e.estado AS old_estado, c.estado AS new_estado
FROM enrollment_changes c JOIN enrollments e USING (dni_socio, cod_clase, nro_sesion)
WHERE e.estado = 'Confirmada' AND c.estado IS NOT NULL AND c.estado <> 'Confirmada'
"""

SESSION_OCCUPANCY_SQL = """
WITH taken AS (SELECT cod_clase, nro_sesion, count(DISTINCT dni_socio) AS n FROM enrollments
    WHERE lower(trim(estado)) = 'confirmada' GROUP BY ALL)
SELECT s.cod_clase, s.nro_sesion, fecha_hora, sala, cupo, coalesce(n, 0) AS confirmed, cupo - coalesce(n, 0) AS free_places,
    coalesce(n, 0) > cupo AS overbooked
FROM sessions s LEFT JOIN taken t ON t.cod_clase = s.cod_clase AND t.nro_sesion = s.nro_sesion
LEFT JOIN classes c ON c.cod_clase = s.cod_clase
"""


def _orphans(link: str, child: str, key: str, parent: str, parent_key: str) -> str:
    lost = f"({key}) NOT IN (SELECT ({parent_key}) FROM {parent})"
    return (f"SELECT '{link}' AS link, count(*) AS child_rows, count(*) FILTER (WHERE {lost}) AS orphan_rows, "
            f"count(DISTINCT ({key})) FILTER (WHERE {lost}) AS orphan_keys FROM {child}")


_ENROLLMENT = "dni_socio, cod_clase, nro_sesion"
REFERENTIAL_AUDIT_SQL = " UNION ALL ".join([
    _orphans("sessions_classes", "sessions", "cod_clase", "classes", "cod_clase"),
    _orphans("enrollments_members", "enrollments", "dni_socio", "members", "dni"),
    _orphans("enrollments_sessions", "enrollments", "cod_clase, nro_sesion", "sessions", "cod_clase, nro_sesion"),
    _orphans("changes_enrollments", "enrollment_changes", _ENROLLMENT, "enrollments", _ENROLLMENT)])
