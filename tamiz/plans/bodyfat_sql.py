"""Reference SQL (DuckDB) stating what the body-fat jobs return."""

from __future__ import annotations

from tamiz.plans import bodyfat as B
from tamiz.plans.survey_sql import correlation_sql

MISSING_ROWS_SQL = """
SELECT id, list_filter([""" + ", ".join(
    f"CASE WHEN {c} IS NULL THEN '{c}' END" for c in B.VARIABLES) + """], lambda x: x IS NOT NULL) AS missing_columns
FROM body_measures WHERE """ + " OR ".join(f"{c} IS NULL" for c in B.VARIABLES)

HISTOGRAM_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS variable, CAST(b AS INTEGER) AS bin, lo + (b - 1) * (hi - lo) / 30 AS bin_low,
  lo + b * (hi - lo) / 30 AS bin_high,
  (SELECT count(*) FROM body_measures WHERE {c} IS NOT NULL AND
     (b = 1 OR {c} > lo + (b - 1) * (hi - lo) / 30) AND (b = 30 OR {c} <= lo + b * (hi - lo) / 30)) AS rows
FROM (SELECT min({c}) AS lo, max({c}) AS hi FROM body_measures), range(1, 31) t(b)
WHERE lo IS NOT NULL""" for c in B.VARIABLES)

BOX_STATS_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS variable, q1, med AS median, q3, q3 - q1 AS iqr,
  (SELECT min({c}) FROM body_measures WHERE {c} >= q1 - 1.5 * (q3 - q1) AND {c} <= q3 + 1.5 * (q3 - q1)) AS lower_whisker,
  (SELECT max({c}) FROM body_measures WHERE {c} >= q1 - 1.5 * (q3 - q1) AND {c} <= q3 + 1.5 * (q3 - q1)) AS upper_whisker,
  (SELECT count(*) FROM body_measures WHERE {c} < q1 - 1.5 * (q3 - q1) OR {c} > q3 + 1.5 * (q3 - q1)) AS outliers
FROM (SELECT quantile_cont({c}, 0.25) AS q1, quantile_cont({c}, 0.5) AS med,
        quantile_cont({c}, 0.75) AS q3 FROM body_measures)""" for c in B.VARIABLES)

TREND_LINES_SQL = " UNION ALL ".join(f"""
SELECT '{x}' AS variable, regr_count(grc, {x}) AS n,
  CASE WHEN regr_sxx(grc, {x}) > 0 THEN regr_slope(grc, {x}) END AS slope,
  CASE WHEN regr_sxx(grc, {x}) > 0 THEN regr_intercept(grc, {x}) END AS intercept,
  CASE WHEN regr_sxx(grc, {x}) > 0 THEN power(corr(grc, {x}), 2) END AS r_squared
FROM body_measures""" for x in B.MEASURES)

CORRELATION_PROPAGATE_SQL = correlation_sql("body_measures", {c: c for c in B.VARIABLES},
                                            propagate=True, with_n=False)

WIDTH_HISTOGRAM_SQL = " UNION ALL ".join(f"""
SELECT '{c}' AS variable, 5 * ceil(({c} - 2.5) / 5) - 2.5 AS bin_low, 5 * ceil(({c} - 2.5) / 5) + 2.5 AS bin_high, count(*) AS rows
FROM body_measures WHERE {c} IS NOT NULL GROUP BY ALL""" for c in B.VARIABLES)
