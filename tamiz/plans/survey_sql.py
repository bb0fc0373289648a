"""Reference SQL (DuckDB) stating what the passenger-survey jobs return."""

from __future__ import annotations

from itertools import combinations

from tamiz.plans import survey as S
from tamiz.plans.sqltext import long_text, lower_strip

# Stored columns of flight_survey, in order.
SURVEY_COLUMNS = ["export_row", "id", "gender", "customer_type", "age", "type_of_travel",
                  "travel_class", "flight_distance", *S.RATINGS, *S.DELAYS, "satisfaction"]
_NUMERIC_ALL = ["export_row", "id", "age", "flight_distance", *S.RATINGS, *S.DELAYS]


def _ladder(x: str, bounds, labels, zero: str | None = None) -> str:
    whens = (f"WHEN {x} = 0 THEN '{zero}' " if zero else "") + " ".join(
        f"WHEN {x} <= {b} THEN '{lab}'" for b, lab in zip(bounds, labels))
    return f"CASE WHEN {x} IS NULL THEN NULL {whens} ELSE '{labels[-1]}' END"


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS count, avg({c}) AS mean, "
    f"stddev_samp({c}) AS std, CAST(min({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q1, "
    f"quantile_cont({c}, 0.5) AS median, quantile_cont({c}, 0.75) AS q3, "
    f"CAST(max({c}) AS DOUBLE) AS max FROM flight_survey" for c in S.NUMERIC)

_ALL = ", ".join(SURVEY_COLUMNS)
_REST = ", ".join(c for c in SURVEY_COLUMNS if c != "export_row")
DUPLICATE_COUNT_SQL = f"""
SELECT (SELECT count(*) FROM flight_survey) AS rows,
  (SELECT count(*) FROM flight_survey) - (SELECT count(*) FROM (SELECT DISTINCT {_ALL} FROM flight_survey)) AS duplicates_all,
  (SELECT count(*) FROM flight_survey) - (SELECT count(*) FROM (SELECT DISTINCT {_REST} FROM flight_survey)) AS duplicates_without_row_number
"""

CONSTANT_COLUMNS_SQL = f"""
WITH long AS ({long_text('flight_survey', SURVEY_COLUMNS)}),
counts AS (SELECT column_name, value, count(*) AS n FROM long WHERE value IS NOT NULL GROUP BY ALL),
per AS (SELECT column_name, count(*) AS distinct_values, max(n) AS top FROM counts GROUP BY ALL),
sd AS ({" UNION ALL ".join(
    (f"SELECT '{c}' AS column_name, stddev_samp({c}) AS std FROM flight_survey" if c in _NUMERIC_ALL
     else f"SELECT '{c}' AS column_name, CAST(NULL AS DOUBLE) AS std")
    for c in SURVEY_COLUMNS)})
SELECT sd.column_name, coalesce(distinct_values, 0) AS distinct_values,
  coalesce(top, 0) / (SELECT count(*) FROM flight_survey) AS top_share, std,
  coalesce(distinct_values, 0) <= 1 OR coalesce(std = 0, false) AS is_constant,
  coalesce(coalesce(top, 0) / (SELECT count(*) FROM flight_survey) >= 0.95, false) AS is_near_constant
FROM sd LEFT JOIN per USING (column_name)
"""

CLEANED_ROWS_SQL = f"""
SELECT {", ".join(lower_strip(c) + " AS " + c if c in S.TEXT else c for c in SURVEY_COLUMNS if c != "export_row")}
FROM (SELECT DISTINCT {_REST} FROM flight_survey WHERE {" AND ".join(c + " IS NOT NULL" for c in SURVEY_COLUMNS)})
WHERE age >= 18
"""

BANDS_SQL = f"""
SELECT export_row,
  {_ladder('age', S.AGE_BOUNDS, S.AGE_LABELS)} AS age_band,
  {_ladder('flight_distance', S.DISTANCE_BOUNDS, S.DISTANCE_LABELS)} AS distance_band,
  {_ladder('departure_delay_in_minutes', S.DELAY_BOUNDS, S.DELAY_LABELS, S.DELAY_ZERO)} AS departure_delay_band,
  {_ladder('arrival_delay_in_minutes', S.DELAY_BOUNDS, S.DELAY_LABELS, S.DELAY_ZERO)} AS arrival_delay_band,
  {_ladder('online_boarding', S.RATING_BOUNDS, S.RATING_LABELS)} AS boarding_level,
  {_ladder('inflight_entertainment', S.RATING_BOUNDS, S.RATING_LABELS)} AS entertainment_level
FROM (SELECT DISTINCT ON (export_row) * FROM flight_survey)
"""

COUNT_BY_SQL = """
SELECT travel_class, satisfaction, count(*) AS respondents FROM flight_survey GROUP BY ALL
"""

CROSSTAB_PCT_SQL = """
SELECT type_of_travel,
  100.0 * count(*) FILTER (WHERE satisfaction = 'neutral or dissatisfied') / count(*) AS pct_neutral_or_dissatisfied,
  100.0 * count(*) FILTER (WHERE satisfaction = 'satisfied') / count(*) AS pct_satisfied
FROM flight_survey WHERE type_of_travel IS NOT NULL AND satisfaction IS NOT NULL GROUP BY ALL
"""

SEGMENT_RATES_ALL_PAIRS_SQL = " UNION ALL ".join(f"""
SELECT '{a}' AS segment_a, {a} AS value_a, '{b}' AS segment_b, {b} AS value_b,
  count(*) AS respondents, avg(CAST(satisfaction = 'satisfied' AS INTEGER)) AS satisfaction_rate
FROM flight_survey WHERE {a} IS NOT NULL AND {b} IS NOT NULL GROUP BY {a}, {b}"""
    for a, b in combinations(S.SEGMENTS, 2))

PIVOT_MEAN_SQL = f"""
SELECT age_band,
  avg(t) FILTER (WHERE type_of_travel = 'Business travel') AS business_travel,
  avg(t) FILTER (WHERE type_of_travel = 'Personal Travel') AS personal_travel
FROM (SELECT {_ladder('age', S.AGE_BOUNDS, S.AGE_LABELS)} AS age_band, type_of_travel,
        CAST(satisfaction = 'satisfied' AS INTEGER) AS t FROM flight_survey)
GROUP BY age_band
"""

_CORR_VARS = {c: f"CAST({c} AS DOUBLE)" for c in S.NUMERIC}
_CORR_VARS["target"] = "CAST(CAST(satisfaction = 'satisfied' AS INTEGER) AS DOUBLE)"


def correlation_sql(table: str, exprs: dict[str, str], propagate: bool = False,
                    ordered: bool = True, with_n: bool = True) -> str:
    names = list(exprs)
    pairs = [(a, b) for a in names for b in names] if ordered else \
        [(a, a) for a in names] + list(combinations(names, 2))
    parts = []
    for a, b in pairs:
        xa, xb = exprs[a], exprs[b]
        both = f"{xa} IS NOT NULL AND {xb} IS NOT NULL"
        varies = (f"min({xa}) FILTER (WHERE {both}) < max({xa}) FILTER (WHERE {both}) AND "
                  f"min({xb}) FILTER (WHERE {both}) < max({xb}) FILTER (WHERE {both})")
        r = f"CASE WHEN {varies} THEN {'corr(' + xb + ', ' + xa + ')' if a != b else '1.0'} END"
        if propagate:
            r = f"CASE WHEN count(*) = count({xa}) AND count(*) = count({xb}) THEN {r} END"
        n = f", count(*) FILTER (WHERE {xa} IS NOT NULL AND {xb} IS NOT NULL) AS n_pairs" if with_n else ""
        parts.append(f"SELECT '{a}' AS var_a, '{b}' AS var_b{n}, {r} AS r FROM {table}")
    return " UNION ALL ".join(parts)


CORRELATION_MATRIX_SQL = correlation_sql("flight_survey", _CORR_VARS)

DENSITY_HISTOGRAM_SQL = """
WITH b AS (SELECT satisfaction, CAST(floor(flight_distance / 250) * 250 AS BIGINT) AS bin_start
           FROM flight_survey WHERE flight_distance IS NOT NULL AND satisfaction IS NOT NULL)
SELECT satisfaction, bin_start, count(*) AS rows,
  count(*) / ((SELECT count(*) FROM b) * 250.0) AS density FROM b GROUP BY ALL
"""

LONGEST_DELAYS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY departure_delay_in_minutes DESC, export_row) AS INTEGER) AS rank,
  export_row, id, departure_delay_in_minutes, arrival_delay_in_minutes
FROM flight_survey ORDER BY departure_delay_in_minutes DESC, export_row LIMIT 20
"""

_CLEAN = f"""
SELECT *, CAST(satisfaction = 'satisfied' AS INTEGER) AS target,
  {_ladder('age', S.AGE_BOUNDS, S.AGE_LABELS)} AS age_band,
  {_ladder('flight_distance', S.DISTANCE_BOUNDS, S.DISTANCE_LABELS)} AS distance_band,
  {_ladder('online_boarding', S.RATING_BOUNDS, S.RATING_LABELS)} AS ob,
  {_ladder('inflight_entertainment', S.RATING_BOUNDS, S.RATING_LABELS)} AS ie
FROM ({CLEANED_ROWS_SQL})
"""
DRIVERS_SQL = "WITH c AS (" + _CLEAN + ") " + " UNION ALL ".join(
    f"SELECT '{seg}' AS segment, {seg} AS segment_value, '{svc}' AS service, "
    f"{'ob' if svc == 'online_boarding' else 'ie'} AS service_level, count(*) AS respondents, "
    f"avg(target) AS satisfaction_rate FROM c GROUP BY {seg}, service_level"
    for seg in S.DRIVER_SEGMENTS for svc in S.DRIVER_SERVICES)

SEGMENT_RATES_BY_SERVICE_SQL = "WITH c AS (" + _CLEAN + ") " + " UNION ALL ".join(
    f"SELECT '{seg}' AS segment, {seg} AS segment_value, '{svc}' AS service, "
    f"{_ladder(svc, S.RATING_BOUNDS, S.RATING_LABELS)} AS service_level, count(*) AS respondents, "
    f"avg(target) AS satisfaction_rate FROM c GROUP BY {seg}, service_level"
    for seg in S.DRIVER_SEGMENTS for svc in S.RATINGS)
